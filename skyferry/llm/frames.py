"""Skew-tolerant DataFrame helpers shared by several operators. None requires all rows of a key to fit in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from skyferry.functions.sql import quoted
from skyferry.operators.lookup import Lookup
from skyferry.operators.relational import null_safe_join

# Sentinel for null ids, so that documents without an id sort last.
MAX_ID = 2**63 - 1

# True for a non-zero, finite ``embedding`` without nulls. Spark sorts NaN above all other numbers, so NaN fails too.
IS_VALID_EMBEDDING = (
    "size(array_compact(embedding)) = size(embedding)"
    " AND greatest(array_max(embedding), -array_min(embedding)) > 0"
    " AND greatest(array_max(embedding), -array_min(embedding)) < double('infinity')"
)


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only doc_id and text, so that other input columns cannot collide with intermediate columns."""
    return documents.select(col("doc_id").cast("long"), col("text").cast("string"))


class PassthroughColumns:
    """Passes input columns through an operator under temporary aliases to avoid name collisions."""

    def __init__(self, rows: DataFrame):
        self._names = {
            f"_carried_{index}": name for index, name in enumerate(rows.columns)
        }

    def hidden(self) -> list[Column]:
        return [col(quoted(name)).alias(alias) for alias, name in self._names.items()]

    def restored(self, *new_cols: str) -> list[Column]:
        """Return the columns under their original names, then ``new_cols``, which replace any with the same name."""
        input_cols = [
            col(alias).alias(name)
            for alias, name in self._names.items()
            if name.lower() not in new_cols
        ]
        return [*input_cols, *map(col, new_cols)]


def salted_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], salt_cols: Sequence[str]
) -> DataFrame:
    """Inner join to a table with few rows per key, using salting to distribute hot keys across tasks.

    The salt is a hash of ``salt_cols``, and each lookup row is replicated only for the salt values that occur with its
    key. ``rows`` is read twice, so it should be cheap to read.
    """
    salted_df = rows.withColumn(
        "_share", pmod(xxhash64(*salt_cols), lit(get_shuffle_partitions(rows)))
    )
    replicated_df = (
        salted_df.select(*keys, "_share").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_share"]).drop("_share")


def size_aware_join(
    rows: DataFrame, lookup: Lookup, keys: Sequence[str], how: str
) -> DataFrame:
    """Join wide rows on an identifying key, shuffling them only if the lookup table is too large to broadcast."""
    return null_safe_join(
        rows,
        lookup.rows.hint("broadcast" if lookup.fits_broadcast else "merge"),
        keys,
        how,
    )


def with_offsets(
    rows: DataFrame, key: str, id_cols: Sequence[str], amount: Column, num_buckets: int
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` within each ``key``, in a deterministic order.

    Each key's rows are hashed on ``id_cols`` into ``num_buckets`` buckets. Buckets are summed independently, so only
    their totals are combined in a single task. ``rows`` is read twice.
    """
    bucketed_df = rows.withColumns(
        {"_lane": pmod(xxhash64(*id_cols), lit(num_buckets)), "_amount": amount}
    )

    def exclusive_prefix_sum(
        partition_cols: Sequence[str], order_cols: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum("_amount").over(window) - col("_amount")

    bucket_totals_df = bucketed_df.groupBy(key, "_lane").agg(
        F.sum("_amount").alias("_amount")
    )
    bucket_starts_df = bucket_totals_df.select(
        key, "_lane", exclusive_prefix_sum([key], ["_lane"]).alias("_start")
    )
    offset = col("_start") + exclusive_prefix_sum([key, "_lane"], id_cols)
    return bucketed_df.join(bucket_starts_df, [key, "_lane"]).select(
        *rows.columns, offset.alias("offset")
    )
