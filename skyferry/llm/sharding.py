"""Bin-pack documents into shards with best-fit decreasing, keeping each group in a single shard.

Spark computes a histogram of group sizes, and only that histogram is packed on the driver: a corpus of ``n`` bytes
has fewer than ``sqrt(2 n)`` distinct sizes. The resulting quotas are joined back to the groups. All of this runs on
narrow rows; the full documents are shuffled only once, to assign their slots.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
)

from skyferry.functions.sql import quoted
from skyferry.llm.frames import PassthroughColumns, salted_join, with_offsets
from skyferry.llm.packing import Quota, best_fit_decreasing, pack_into
from skyferry.operators.lookup import Lookup, expected_count_expr, join_lookup
from skyferry.operators.relational import aggregate, shuffle_join, union_all
from skyferry.sources.scratch import materialize

# Row numbering within a size or shard is salted. The bucket count depends only on the data, so it is deterministic.
_MIN_SALT_BUCKETS = 64
_ROWS_PER_SALT_BUCKET = 1_000_000

# Groups of the same size are joined to their quotas in pages of this many groups.
_PAGE_SIZE = 256

# Rows with more duplicates than this are treated as skewed, and their copies are also numbered with salting.
MOST_COPIES_PER_TASK = 1000

_DOCUMENT_KEY = ["digest", "doc_id"]


def assign_shards(
    documents: DataFrame,
    capacity: int | None = None,
    shards: int | None = None,
    group_by: str = "text",
) -> DataFrame:
    """Add ``size`` (text bytes plus one), a zero-based ``shard`` and a zero-based ``slot`` within it to every row.

    Pass either ``capacity``, to pack into few shards of at most that many bytes, or ``shards``, to get at most that
    many shards of nearly equal size. Rows with the same ``group_by`` value share a shard; a group that exceeds the
    capacity gets its own shard. Slots are contiguous and follow a deterministic pseudorandom order. Ties between
    groups of equal size are broken by hash, and ties between equally full shards by the lower shard number.

    Null text and group keys are treated as empty strings. Duplicate rows and rows with a null id each get their own
    slot. Input columns are preserved unless one of the three new columns replaces them. Empty input stays empty.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards"
        )
    passthrough = PassthroughColumns(documents)
    rows = documents.select(
        *passthrough.hidden(),
        expr(f"unhex(sha2(coalesce(string({quoted(group_by)}), ''), 256)) AS digest"),
        col("doc_id").cast("long"),
        expr("coalesce(octet_length(text), 0) + 1L AS size"),
    )
    members = materialize(
        aggregate(rows, _DOCUMENT_KEY, "sum(size) AS size", "count(*) AS copies")
    )
    groups = materialize(
        aggregate(members, ["digest"], "sum(size) AS size", "sum(copies) AS copies")
    )
    size_counts = (
        aggregate(groups, ["size"], "count(*) AS groups", "sum(copies) AS copies")
        .toArrow()
        .to_pydict()
    )
    histogram = dict(zip(size_counts["size"], size_counts["groups"]))
    quotas = (
        pack_into(histogram, shards)
        if shards
        else best_fit_decreasing(histogram, capacity)
    )
    salt_buckets = max(
        _MIN_SALT_BUCKETS, sum(size_counts["copies"]) // _ROWS_PER_SALT_BUCKET
    )

    sharded_members = salted_join(
        members,
        _assign_groups_to_shards(groups, quotas, salt_buckets),
        ["digest"],
        ["doc_id"],
    )
    copies = materialize(
        sharded_members.selectExpr(
            *_DOCUMENT_KEY, "shard", "explode(sequence(1L, copies)) AS copy"
        )
    )
    slots = with_offsets(
        copies, "shard", [*_DOCUMENT_KEY, "copy"], lit(1), salt_buckets
    ).withColumnRenamed("offset", "slot")
    skewed_keys = Lookup.of(
        members.where(f"copies > {MOST_COPIES_PER_TASK}").selectExpr(
            *_DOCUMENT_KEY, expected_count_expr("copies")
        )
    )
    if skewed_keys.row_count:
        regular = (
            join_lookup(df, skewed_keys, _DOCUMENT_KEY, "anti") for df in (slots, rows)
        )
        skewed = (
            join_lookup(df, skewed_keys, _DOCUMENT_KEY, "semi") for df in (slots, rows)
        )
        assigned = union_all(
            _assign_slots(*regular), _assign_slots_salted(*skewed, salt_buckets)
        )
    else:
        assigned = _assign_slots(slots, rows)
    return assigned.select(*passthrough.restored("size", "shard", "slot"))


def write_shards(assigned: DataFrame, path: str, rows_per_part: int = 100_000) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned as ``shard=N/part=M`` and sorted by slot."""
    parts = assigned.withColumn("part", floor(col("slot") / rows_per_part))
    ordered = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    ordered.write.partitionBy("shard", "part").parquet(path)


def _assign_groups_to_shards(
    groups: DataFrame, quotas: list[Quota], salt_buckets: int
) -> DataFrame:
    """Map each digest to a shard by numbering the groups of each size and range-joining them to the quotas."""
    columns = {
        name: pa.array([getattr(quota, name) for quota in quotas], pa.int64())
        for name in Quota._fields
    }
    quota_pages = groups.sparkSession.createDataFrame(pa.table(columns)).selectExpr(
        "*",
        f"explode(sequence(first div {_PAGE_SIZE}, (stop - 1) div {_PAGE_SIZE})) AS page",
    )
    numbered = with_offsets(
        groups, "size", ["digest"], lit(1), salt_buckets
    ).selectExpr("*", f"offset div {_PAGE_SIZE} AS page")
    matched = numbered.join(quota_pages, ["size", "page"]).where(
        "first <= offset AND offset < stop"
    )
    return matched.selectExpr("digest", "int(shard) AS shard")


def _assign_slots(slots: DataFrame, rows: DataFrame) -> DataFrame:
    """Assign each key's n-th duplicate to its n-th slot. Union and window avoid the second shuffle a join would need."""
    combined = union_all(rows, slots).repartition(*_DOCUMENT_KEY)
    # Slot records have a null size, so document rows sort first and are numbered from 1.
    row_number = F.row_number().over(
        Window.partitionBy(*_DOCUMENT_KEY).orderBy(asc_nulls_last("size"))
    )
    copy_window = Window.partitionBy(*_DOCUMENT_KEY, "copy")
    return (
        combined.withColumn("copy", coalesce("copy", row_number))
        .withColumns(
            {
                "shard": F.max("shard").over(copy_window),
                "slot": F.max("slot").over(copy_window),
            }
        )
        .where("size IS NOT NULL")
    )


def _assign_slots_salted(
    slots: DataFrame, rows: DataFrame, salt_buckets: int
) -> DataFrame:
    """Like ``_assign_slots``, for skewed keys. Rows are materialized with a unique id to spread them across tasks."""
    rows_with_id = materialize(rows.withColumn("serial", monotonically_increasing_id()))
    row_ids = rows_with_id.select(struct(*_DOCUMENT_KEY).alias("document"), "serial")
    copies = with_offsets(
        row_ids, "document", ["serial"], lit(1), salt_buckets
    ).selectExpr("document.*", "serial", "offset + 1 AS copy")
    assignments = shuffle_join(copies, slots, [*_DOCUMENT_KEY, "copy"]).select(
        "serial", "shard", "slot"
    )
    return rows_with_id.join(assignments.hint("merge"), "serial")
