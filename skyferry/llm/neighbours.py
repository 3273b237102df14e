"""Nearest-neighbour search by inner product, using one vantage-point tree per shard.

Vectors are hash-partitioned into shards by id, so duplicate vectors are spread evenly. Each tree is built once, and
queries are packed into blocks. Every block is joined with every tree without a shuffle: the larger side is read from
its files, and the smaller side is broadcast in size-limited batches.

Shards are searched in rounds, each of which quadruples the number covered. A query's current k-th best score is its
threshold (the ``bar`` column) in the next round, whose trees prune by it from the start and return only results that
reach it. The number of rows to rank per query therefore grows only logarithmically with the number of shards.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, row_number, xxhash64

from skyferry.llm.arrays import unpack_column
from skyferry.llm.frames import IS_VALID_EMBEDDING
from skyferry.llm.vantage_tree import VantageTree
from skyferry.operators.relational import aggregate
from skyferry.settings import broadcast_bytes
from skyferry.sources.scratch import materialize, scratch_path

# Split a small table into at most this many shards or blocks, provided each has enough rows to be worthwhile.
_SMALL_TABLE_BUCKETS = 8
_MIN_BUCKET_ROWS = 1024

_GROWTH_PER_ROUND = 4
_QUERIES_PER_TRAVERSAL = 1024

_TREE_SCHEMA = (
    "length int, pile int, bytes long, ids binary, vectors binary, nodes binary"
)
_QUERY_BLOCK_SCHEMA = (
    "length int, pile int, bytes long, query_ids binary, queries binary, bars binary"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double"


class VectorIndex:
    """A nearest-neighbour index over ``vectors``, which have an integer ``vec_id`` and an array ``embedding``.

    Rows with a null id, and vectors that are null, empty, zero or have a null or non-finite component, are excluded
    from both the index and the queries. Only vectors of the same dimension are compared. Duplicate rows count once,
    and an id with several vectors is ranked by its best score. Other columns are ignored, and empty input produces an
    empty result.

    ``shard_rows`` limits the vectors per tree and ``leaf_size`` the vectors per leaf. The trees, and therefore the
    results, depend only on these parameters and the input rows, not on the cluster configuration.
    """

    def __init__(
        self, vectors: DataFrame, shard_rows: int = 16_384, leaf_size: int = 128
    ):
        if leaf_size < 2:
            raise ValueError("A leaf must have room for two vectors")
        valid_vectors = _filter_valid_vectors(vectors)
        self._shards = _num_buckets(valid_vectors.count(), shard_rows)

        def build_tree(key, rows):
            rows, embeddings = _deduplicate_vectors(rows)
            tree = VantageTree.build(rows["vec_id"].to_numpy(), embeddings, leaf_size)
            return _pack_row(key, ids=tree.ids, vectors=tree.vectors, nodes=tree.nodes)

        self.trees = materialize(
            _group_by_bucket(valid_vectors, self._shards).applyInArrow(
                build_tree, _TREE_SCHEMA
            )
        )

    def search(
        self,
        queries: DataFrame,
        count: int = 20,
        relaxation: float = 2.0,
        block_rows: int = 16_384,
    ) -> DataFrame:
        """Return query_id, rank (1-based), vec_id and score for the ``count`` nearest neighbours found per query.

        ``queries`` has the same columns as the indexed table, and a query never matches its own id. The score is the
        double-precision inner product of the original vectors, with ties broken by the smaller id. A branch is pruned
        if ``relaxation`` times its distance lower bound exceeds the current k-th best distance; 1 is an exact search.
        """
        if relaxation < 1 or count < 1:
            raise ValueError("count and relaxation must be 1 or more")
        valid_queries = _filter_valid_vectors(queries)
        num_blocks = _num_buckets(valid_queries.count(), block_rows)

        def search_shards(
            query_df: DataFrame, start_shard: int, stop_shard: int
        ) -> DataFrame:
            blocks = materialize(
                _group_by_bucket(query_df, num_blocks).applyInArrow(
                    _pack_queries, _QUERY_BLOCK_SCHEMA
                )
            )
            trees = self.trees.where(col("pile").between(start_shard, stop_shard - 1))
            return _search_in_batches(
                trees, blocks, partial(_search_tree_block_pairs, count, relaxation)
            )

        def find_top_k(num_shards: int) -> DataFrame:
            if not (prev_shards := num_shards // _GROWTH_PER_ROUND):
                return _rank_top_k(
                    search_shards(
                        valid_queries.withColumn("bar", lit(-math.inf)), 0, num_shards
                    ),
                    count,
                )
            top_k = materialize(find_top_k(prev_shards))
            thresholds = top_k.where(col("rank") == count).selectExpr(
                "query_id AS vec_id", "score AS bar"
            )
            candidates = search_shards(
                valid_queries.join(thresholds.hint("merge"), "vec_id", "left"),
                prev_shards,
                num_shards,
            )
            return _rank_top_k(candidates.unionByName(top_k.drop("rank")), count)

        return find_top_k(self._shards)


def _search_in_batches(
    trees: DataFrame, blocks: DataFrame, search_fn: Callable
) -> DataFrame:
    """Apply ``search_fn`` to each tree and block of equal dimension, with one broadcast batch in memory at a time."""
    spark, paths = trees.sparkSession, []
    sized_sides = (
        (side, sorted(aggregate(side, ["pile"], "sum(bytes)").collect()))
        for side in (trees, blocks)
    )
    (small_df, sizes), (large_df, _) = sorted(
        sized_sides, key=lambda side: sum(size for _, size in side[1])
    )
    for batch in _batch_buckets(sizes, broadcast_bytes(spark)):
        batch_df = small_df.where(col("pile").isin(batch)).drop("pile", "bytes")
        paths.append(scratch_path(spark, "found"))
        large_df.join(broadcast(batch_df), "length").mapInArrow(
            search_fn, _RESULT_SCHEMA
        ).write.parquet(paths[-1])
    return spark.read.schema(_RESULT_SCHEMA).parquet(*paths)


def _batch_buckets(sizes: Iterable[tuple[int, int]], max_bytes: int) -> list[list[int]]:
    """Group buckets into batches of at most ``max_bytes``.

    An oversized bucket gets its own batch; its row count is still bounded.
    """
    batches, remaining_bytes = [], 0
    for bucket, size in sizes:
        if size > remaining_bytes:
            batches.append([])
            remaining_bytes = max_bytes
        batches[-1].append(bucket)
        remaining_bytes -= size
    return batches


def _num_buckets(rows: int, rows_per_bucket: int) -> int:
    return max(
        1,
        math.ceil(rows / rows_per_bucket),
        min(_SMALL_TABLE_BUCKETS, rows // _MIN_BUCKET_ROWS),
    )


def _rank_top_k(candidates: DataFrame, count: int) -> DataFrame:
    best_scores = (
        candidates.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return best_scores.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= count
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    return df.where(f"vec_id IS NOT NULL AND {IS_VALID_EMBEDDING}")


def _group_by_bucket(vectors: DataFrame, num_buckets: int):
    bucket = pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int")
    return vectors.withColumns({"length": F.size("embedding"), "pile": bucket}).groupBy(
        "length", "pile"
    )


def _deduplicate_vectors(rows: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Deduplicate rows by id and vector, returning the non-embedding columns and the embedding matrix."""
    ids = rows["vec_id"].to_numpy()
    vectors = pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(ids), -1)
    indices = list(
        {
            (vec_id, vector.tobytes()): i
            for i, (vec_id, vector) in enumerate(zip(ids, vectors))
        }.values()
    )
    return rows.drop_columns("embedding").take(indices), vectors[indices]


def _pack_queries(key: tuple[pa.Scalar, pa.Scalar], rows: pa.Table) -> pa.Table:
    rows, embeddings = _deduplicate_vectors(rows)
    return _pack_row(
        key,
        query_ids=rows["vec_id"].to_numpy(),
        queries=embeddings,
        bars=rows["bar"].to_numpy(),
    )


def _pack_row(key: tuple[pa.Scalar, pa.Scalar], **arrays: np.ndarray) -> pa.Table:
    metadata = {
        "length": [key[0]],
        "pile": [key[1]],
        "bytes": [sum(array.nbytes for array in arrays.values())],
    }
    return pa.table(
        metadata | {name: [array.tobytes()] for name, array in arrays.items()}
    )


def _search_tree_block_pairs(
    count: int, relaxation: float, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pair in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        dim = pair["length"][0].as_py()
        tree = VantageTree(
            unpack_column(pair["ids"], np.int64),
            unpack_column(pair["vectors"], np.float64).reshape(-1, dim),
            unpack_column(pair["nodes"], np.float64).reshape(-1, dim + 2),
        )
        query_ids = unpack_column(pair["query_ids"], np.int64)
        thresholds = unpack_column(pair["bars"], np.float64)
        queries = unpack_column(pair["queries"], np.float64).reshape(-1, dim)
        # Over-fetch to allow for the query's self-match and for ids that have multiple vectors.
        fetch_count = count + 1 + len(tree.ids) - len(np.unique(tree.ids))
        for start in range(0, len(queries), _QUERIES_PER_TRAVERSAL):
            chunk = slice(start, start + _QUERIES_PER_TRAVERSAL)
            query_indices, ids, scores = tree.search(
                queries[chunk], fetch_count, relaxation, thresholds[chunk]
            )
            hit_query_ids = query_ids[start + query_indices]
            yield pa.record_batch(
                {"query_id": hit_query_ids, "vec_id": ids, "score": scores}
            ).filter(hit_query_ids != ids)
