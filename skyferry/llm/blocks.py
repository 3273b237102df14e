"""Split a corpus and its hashes into partitions whose size is independent of the corpus size.

Documents are partitioned into *blocks* and hashes into *buckets*; the number of each scales with the corpus.
Texts stay in their blocks, which exchange messages. See ``polls`` for how blocks query the buckets.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

BLOCK_BYTES = 4 * 2**20

# Per-row overhead in a task, excluding the text.
ROW_BYTES = 64

# Each task fans its hashes out to at most 2 ** HOP_BITS tasks. Two hops support over 100 TB of text.
HOP_BITS = 12

_MIN_BLOCK_BYTES = 2**17


@dataclass(frozen=True)
class Layout:
    """Block and bucket counts for a corpus. A *key* is a bucket id followed by the next 32 bits of the hash."""

    blocks: int
    bucket_bits: int
    hop_bits: int

    @classmethod
    def of(cls, spark: SparkSession, corpus_bytes: int, block_bytes: int) -> "Layout":
        parallelism = min(
            spark.sparkContext.defaultParallelism, corpus_bytes // _MIN_BLOCK_BYTES
        )
        num_blocks = max(1, parallelism, math.ceil(corpus_bytes / block_bytes))
        return cls(num_blocks, max(0, round(math.log2(num_blocks / 2))), HOP_BITS)

    @property
    def hops(self) -> list[int]:
        """Masks of the bucket id bits used for routing at each shuffle hop, most significant first."""
        num_hops = max(1, math.ceil(self.bucket_bits / self.hop_bits))
        bit_boundaries = (
            self.bucket_bits * remaining // num_hops
            for remaining in range(num_hops, -1, -1)
        )
        return [2**high - 2**low for high, low in pairwise(bit_boundaries)]

    def block_of(self, *columns: str) -> Column:
        return pmod(xxhash64(*columns), lit(self.blocks)).cast("int").alias("block")

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Truncate hashes to keys. Equal hashes get equal keys, and fewer than 0.1% of hashes collide by chance."""
        return (hashes >> (32 - self.bucket_bits)).view(np.int64)

    def buckets(self, hashes: np.ndarray) -> np.ndarray:
        return self.keys(hashes) >> 32


def map_blocks(
    texts: DataFrame,
    messages: DataFrame,
    func: Callable[[int, pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup texts and messages by block and call ``func`` with each block's id, texts and incoming messages.

    All calls within one query reuse the same shuffle of the texts.
    """
    # Re-alias the columns to avoid ambiguous references to the columns that the messages were derived from.
    aliased_df = texts.select(*(col(name).alias(name) for name in texts.columns))
    cogrouped = aliased_df.groupBy("block").cogroup(messages.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda key, block_texts, block_messages: func(
            key[0].as_py(), block_texts, block_messages
        ),
        schema,
    )


def with_sender(block: int, columns: dict[str, pa.Array]) -> pa.Table:
    table = pa.table(columns)
    return table.append_column(
        "sender", pa.array(np.full(table.num_rows, block, dtype=np.int32))
    )
