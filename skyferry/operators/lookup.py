"""Joins of many rows to a table with few rows per key, safe when one key holds most of the rows."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import ArrayType, StringType, StructType

from skyferry.functions.sql import join_with_commas, literal, quoted
from skyferry.operators.relational import aggregate, null_safe_join
from skyferry.schemas import Schema
from skyferry.settings import broadcast_bytes, rows_per_task
from skyferry.sources.scratch import checkpoint

MAX_HOT_KEYS = 100_000
SAMPLES_PER_TASK = 1_000

_EXPECTED_COUNT_COLUMN = "_expected"
_HASH_ROW_SIZE = 16


@dataclass(frozen=True)
class Lookup:
    """A table that has been computed once and measured. After narrowing, the measures are upper bounds."""

    rows: DataFrame
    row_count: int
    size: int
    measures: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of(cls, rows: DataFrame, *measures: str) -> "Lookup":
        """Save the rows. Further named aggregates are taken in the same pass and end up in ``measures``."""
        columns = rows.schema.fields
        widths = [
            f"coalesce(octet_length(CAST({quoted(column.name)} AS string)), 0)"
            for column in columns
            if isinstance(column.dataType, StringType | ArrayType | StructType)
        ]
        row_size = " + ".join([f"{8 * (len(columns) + 1)}L", *widths])
        observation = Observation()
        wanted = (
            "count(1) AS row_count",
            f"coalesce(sum({row_size}), 0) AS size",
            *measures,
        )
        saved = checkpoint(rows.observe(observation, *map(expr, wanted)))
        observed = observation.get
        return cls(saved, observed.pop("row_count"), observed.pop("size"), observed)

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= broadcast_bytes(self.rows.sparkSession)

    @property
    def hashes_fit_broadcast(self) -> bool:
        return self.row_count * _HASH_ROW_SIZE <= broadcast_bytes(
            self.rows.sparkSession
        )

    def where(self, condition: str) -> "Lookup":
        return replace(self, rows=self.rows.where(condition))

    def select(self, *columns: str) -> "Lookup":
        return replace(self, rows=self.rows.selectExpr(*columns))

    def distinct(self) -> "Lookup":
        return replace(self, rows=self.rows.distinct())


def expected_count_expr(count: str) -> str:
    """A column for a lookup that knows about how many rows will meet each key. ``join_lookup`` uses it up."""
    return f"{count} AS {_EXPECTED_COUNT_COLUMN}"


def join_lookup(
    rows: DataFrame, lookup: Lookup, keys: Iterable[str], how: str = "inner"
) -> DataFrame:
    """Join like ``join_on``: by broadcast if the lookup measured small, else by a shuffle that splits hot keys.

    Finding these keys takes one more pass over the rows, unless the lookup tells what it is ``expecting``.
    """
    keys = list(keys)
    table = lookup.rows.drop(_EXPECTED_COUNT_COLUMN)
    if lookup.fits_broadcast:
        return null_safe_join(rows, broadcast(table), keys, how)
    expected = (
        lookup.rows
        if _EXPECTED_COUNT_COLUMN in lookup.rows.columns
        else _estimate_key_counts(rows, keys)
    )
    return _join_salting_hot_keys(
        rows, table, _find_hot_keys(expected, keys), keys, how
    )


def prefilter_by_coarse_key(
    rows: DataFrame, others: DataFrame, keys: Iterable[str]
) -> DataFrame:
    """The rows whose coarse key occurs in a smaller table, so that only these need to meet it on a finer key."""
    return join_lookup(
        rows, Lookup.of(others.selectExpr(*keys).distinct()), keys, "semi"
    )


def prefilter_by_key_hash(
    rows: DataFrame, lookup: Lookup, keys: Iterable[str], how: str = "semi"
) -> DataFrame:
    """The rows whose key may be in the lookup, or with 'anti' all others, whose key certainly is not.

    This is a first step before an exact comparison. Hashes are smaller to broadcast and faster to find than keys.
    """
    if not lookup.hashes_fit_broadcast:
        return join_lookup(rows, lookup, keys, how)
    key_hash = f"xxhash64({join_with_commas(keys)})"
    return rows.join(
        broadcast(lookup.rows.selectExpr(f"{key_hash} AS _hash")),
        expr(f"{key_hash} = _hash"),
        how,
    )


def key_range_exprs(keys: Iterable[str]) -> list[str]:
    """The measures that ``with_keys_of`` needs: both ends of each key column, as text if text can hold them."""
    return [
        f"transform(array(min({key}), max({key})), bound -> try_validate_utf8(string(bound))) AS {key}_range"
        for key in keys
    ]


def filter_by_lookup_keys(rows: DataFrame, lookup: Lookup, keys: Schema) -> DataFrame:
    """The stored rows whose key is in a lookup with ``key_ranges``. The scan skips row groups outside these ranges."""
    return join_lookup(
        filter_by_key_ranges(rows, lookup.measures, keys), lookup, keys, "semi"
    )


def filter_by_key_ranges(
    rows: DataFrame, measures: Mapping[str, Any], keys: Schema
) -> DataFrame:
    for key, kind in keys.items():
        bounds = measures[f"{key}_range"]
        if None not in bounds:
            least, greatest = (f"CAST({literal(bound)} AS {kind})" for bound in bounds)
            rows = rows.where(
                f"{key} IS NULL OR {key} >= {least} AND {key} <= {greatest}"
            )
    return rows


def has_hot_key(rows: DataFrame, keys: Iterable[str]) -> bool:
    """Whether some key seems to have more rows than one task should take. This scans the rows but shuffles few."""
    counts = _estimate_key_counts(rows, list(keys))
    return (
        counts.where(
            f"{_EXPECTED_COUNT_COLUMN} > {rows_per_task(rows.sparkSession)}"
        ).count()
        > 0
    )


def _join_salting_hot_keys(
    rows: DataFrame, table: DataFrame, hot: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Deal the rows of each hot key into shares, and give every share a copy of the key's lookup rows.

    A row's share follows from the partition that it comes from, so a task that runs again deals alike.
    """

    def with_share(side: DataFrame, share: str) -> DataFrame:
        return null_safe_join(side, broadcast(hot), keys, "left").selectExpr(
            "* EXCEPT (_shares)", f"{share} AS _share"
        )

    dealt = with_share(rows, "spark_partition_id() % coalesce(_shares, 1)")
    copied = with_share(table, "explode(sequence(0, coalesce(_shares, 1) - 1))")
    return null_safe_join(dealt, copied, [*keys, "_share"], how).drop("_share")


def _estimate_key_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    limit = rows_per_task(rows.sparkSession)
    probes = min(SAMPLES_PER_TASK, limit)
    return aggregate(
        rows.sample(probes / limit, seed=0),
        keys,
        expected_count_expr(f"count(*) * {limit} / {probes}"),
    )


def _find_hot_keys(expected: DataFrame, keys: list[str]) -> DataFrame:
    """The keys that need more than one task. A wrong estimate costs balance, never rows."""
    limit = rows_per_task(expected.sparkSession)
    shares = aggregate(
        expected, keys, f"int(ceil(max({_EXPECTED_COUNT_COLUMN}) / {limit})) AS _shares"
    )
    return checkpoint(
        shares.where("_shares > 1").orderBy(desc("_shares")).limit(MAX_HOT_KEYS)
    )
