"""Tests that bin packing matches item-by-item best-fit decreasing and that groups are never split across shards."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyferry.llm import sharding
from skyferry.llm.packing import best_fit_decreasing, pack_into
from skyferry.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, sort_rows, assign_random_ids


def naive_bin_pack(sizes, capacity):
    bins = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            bin_items for bin_items in bins if sum(bin_items) + size <= capacity
        ]
        if not candidate_bins:
            bins.append([])
        max(candidate_bins or bins[-1:], key=sum).append(size)
    return bins


def expand_quotas(quotas):
    bins = defaultdict(list)
    for quota in quotas:
        bins[quota.shard] += [quota.size] * (quota.stop - quota.first)
    return [bins[shard] for shard in range(len(bins))]


def build_corpus():
    rng = random.Random(11)
    texts = [
        f"{i:04}" + "é" * rng.choice([5, 5, 5, rng.randrange(400)]) for i in range(900)
    ]
    rows = assign_random_ids(
        rng,
        [*texts, *EDGE_CASE_TEXTS[:5], *EDGE_CASE_TEXTS[:5], *["a copied text"] * 30],
    )
    return [*rows, rows[1], rows[1], (None, texts[2]), (None, None)]


def validate_and_get_shard_sizes(sharded_rows, input_rows):
    assert sort_rows((row.doc_id, row.text) for row in sharded_rows) == sort_rows(
        input_rows
    )
    assert all(
        row["size"] == len((row.text or "").encode()) + 1 for row in sharded_rows
    )
    assert len({(row.text, row.shard) for row in sharded_rows}) == len(
        {text for _, text in input_rows}
    )
    counts = Counter(row.shard for row in sharded_rows)
    contiguous_slots = {
        (shard, slot) for shard in counts for slot in range(counts[shard])
    }
    assert {(row.shard, row.slot) for row in sharded_rows} == contiguous_slots
    return [
        sum(row["size"] for row in sharded_rows if row.shard == shard)
        for shard in range(len(counts))
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 40), max_size=60), st.integers(1, 100))
def test_histogram_packing_matches_per_item_packing(sizes, capacity):
    assert expand_quotas(
        best_fit_decreasing(Counter(sizes), capacity)
    ) == naive_bin_pack(sizes, capacity)
    num_shards = capacity % 8 + 1
    bins = expand_quotas(pack_into(Counter(sizes), num_shards))
    assert len(bins) <= num_shards
    assert sorted(size for bin_items in bins for size in bin_items) == sorted(sizes)
    assert all(
        sum(bin_items) <= sum(sizes) / num_shards + max(sizes) for bin_items in bins
    )


def test_sharding_by_capacity_matches_best_fit_decreasing(spark):
    rows = [*build_corpus(), (10**6, EDGE_CASE_TEXTS[-1])]
    group_sizes = Counter()
    for _, text in rows:
        group_sizes[text or ""] += len((text or "").encode()) + 1
    shard_sizes = validate_and_get_shard_sizes(
        assign_shards(create_df(spark, rows), capacity=5000).collect(), rows
    )
    assert shard_sizes == list(map(sum, naive_bin_pack(group_sizes.values(), 5000)))


def test_sharding_by_count_is_balanced_and_deterministic(spark, configure, tmp_path):
    rows = build_corpus()
    sharded_df = assign_shards(create_df(spark, rows), shards=16).select(
        "doc_id", "text", "size", "shard", "slot"
    )
    shard_sizes = validate_and_get_shard_sizes(baseline := sharded_df.collect(), rows)
    assert len(shard_sizes) == 16
    assert max(shard_sizes) - min(shard_sizes) < 0.03 * max(shard_sizes)

    configure("spark.sql.shuffle.partitions", 5)
    rerun_df = assign_shards(create_df(spark, rows[::-1]), shards=16).select(
        *sharded_df.columns
    )
    write_shards(rerun_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        *sharded_df.columns
    )
    assert sort_rows(written_df.collect()) == sort_rows(baseline)


@pytest.mark.parametrize("count", [5, 17, 100, 1000, 10**9 + 1])
def test_shards_differ_by_at_most_one_group_for_equal_sizes(count):
    groups_per_shard = Counter(dict.fromkeys(range(16), 0))
    for quota in pack_into({7: count}, 16):
        groups_per_shard[quota.shard] += quota.stop - quota.first
    assert (
        groups_per_shard.total() == count
        and max(groups_per_shard.values()) - min(groups_per_shard.values()) == 1
    )


def test_skewed_duplicates_are_spread_across_tasks_without_changing_slots(
    spark, configure, monkeypatch
):
    configure("spark.sql.shuffle.partitions", 8)
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    rows = [*build_corpus(), *[(10**6, "flood")] * 4000, *[(None, "flood")] * 1500]
    results = []
    for max_copies in (sharding.MOST_COPIES_PER_TASK, len(rows)):
        monkeypatch.setattr(sharding, "MOST_COPIES_PER_TASK", max_copies)
        sharded_df = assign_shards(create_df(spark, rows), shards=4)
        results.append(
            sharded_df.selectExpr(
                "doc_id", "text", "size", "shard", "slot", "spark_partition_id()"
            ).collect()
        )
    validate_and_get_shard_sizes(results[0], rows)
    assert sort_rows(row[:5] for row in results[0]) == sort_rows(
        row[:5] for row in results[1]
    )
    assert max(Counter(row[5] for row in results[0]).values()) < 1000


def test_oversized_group_leaves_other_shards_balanced():
    assert [
        sum(bin_items) for bin_items in expand_quotas(pack_into({1000: 1, 10: 30}, 4))
    ] == [1000, 100, 100, 100]


def test_empty_input_and_missing_sizing_argument(spark):
    assert assign_shards(create_df(spark, []), shards=16).collect() == []
    with pytest.raises(ValueError, match="either"):
        assign_shards(create_df(spark, []))
