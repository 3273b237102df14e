"""Tests that distributed key counts match a local Counter for any number of shuffle hops, with bounded task fan-in."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skyferry.llm.arrays import mix64
from skyferry.llm.blocks import BLOCK_BYTES, HOP_BITS, Layout, map_blocks
from skyferry.llm.polls import _KeyCounter, read_corpus_counts, count_repeated_keys


@pytest.mark.parametrize("hop_bits", [5, 3, 2])
def test_key_counts_are_independent_of_hop_count(spark, hop_bits):
    layout = Layout(blocks=70, bucket_bits=5, hop_bits=hop_bits)
    rng = np.random.default_rng(1)
    keys = layout.keys(mix64(rng.integers(1, 4000, 6000).astype(np.uint64)))
    # Add a hot key covering a third of the rows, plus keys that differ only in their bucket bits.
    keys[:2000], keys[2000:2040] = keys[0], np.arange(40) % 32 << 32 | 7
    tokens_df = spark.createDataFrame(
        pa.table({"block": rng.integers(0, 70, len(keys), np.int32), "token": keys})
    )

    def look_up_counts(_, rows, messages):
        counts = read_corpus_counts(rows["token"].to_numpy(), messages).astype(np.int64)
        return pa.table(
            {
                "token": rows["token"],
                "n": counts,
                "senders": np.full(len(counts), messages.num_rows),
            }
        )

    messages_df = count_repeated_keys(
        tokens_df, layout, lambda rows: rows["token"].to_numpy()
    )
    actual = map_blocks(
        tokens_df, messages_df, look_up_counts, "token long, n long, senders long"
    ).collect()
    expected = Counter(keys.tolist())
    assert sorted(row[:2] for row in actual) == sorted(
        (key, expected[key]) for key in keys.tolist()
    )
    assert max(row.senders for row in actual) <= 2**hop_bits


@pytest.mark.parametrize("terabytes", [0.03, 5, 100, 1000])
def test_shuffle_rows_batch_many_keys_at_any_corpus_size(spark, terabytes):
    layout = Layout.of(spark, int(terabytes * 10**12), BLOCK_BYTES)
    assert sum(layout.hops) == 2**layout.bucket_bits - 1
    assert max(mask.bit_count() for mask in layout.hops) <= HOP_BITS
    keys = np.unique(layout.keys(mix64(np.arange(600_000, dtype=np.uint64))))
    messages = _KeyCounter(layout).report(
        layout.blocks - 1,
        {"bucket": keys >> 32, "key": keys, "value": np.ones_like(keys)},
    )
    assert len(keys) / messages.num_rows > 100


def test_intermediate_hop_merges_partial_counts_by_key():
    counter = _KeyCounter(Layout(blocks=32, bucket_bits=4, hop_bits=2))
    entry = {"bucket": np.array([9]), "key": np.array([5]), "value": np.array([3])}
    partial_counts = pa.concat_tables(
        counter.report(sender, entry) for sender in range(2, 32, 4)
    )
    assert set(partial_counts["block"].to_pylist()) == {10}
    merged = {
        name: column.tolist()
        for name, column in counter._merged(partial_counts).items()
    }
    assert merged == {"bucket": [9], "key": [5], "value": [24]}
