"""Bringing facts together by a coarse key, so that all steps on finer keys share one small shuffle.

Facts of one run or series lie side by side and differ in few bytes. Shuffled together they compress far better than
when their whole key scatters them, and merging them beforehand gains nothing, since nearly every key occurs once.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyferry.functions.sql import join_with_commas, quoted
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import aggregate, union_all
from skyferry.schemas import FACT_KEY
from skyferry.settings import rows_per_task

# A forecast run, in whichever namespace.
RUN = ("reference_time", "placename", "dataprovider")

# A task holds its rows several times over, in the tables and sorts of the steps that share the shuffle.
_MEMORY_OVERHEAD_FACTOR = 2.5


@dataclass(frozen=True)
class Volume:
    """Upper bounds for a number of rows, and for those that share one key."""

    rows: int
    largest_group: int

    @classmethod
    def of(cls, rows: DataFrame, keys: Iterable[str], weight: str = "1") -> "Volume":
        """Count in one pass, in which each row stands for ``weight`` rows."""
        groups = aggregate(
            rows, [f"xxhash64({join_with_commas(keys)})"], f"sum({weight}) AS size"
        )
        return cls(
            *groups.selectExpr(
                "coalesce(sum(size), 0)", "coalesce(max(size), 0)"
            ).first()
        )

    def __add__(self, other: "Volume") -> "Volume":
        return Volume(self.rows + other.rows, self.largest_group + other.largest_group)


def repartition_by_keys(
    rows: DataFrame, keys: Iterable[str], volume: Volume | None = None
) -> DataFrame:
    """Shuffle rows so that aggregates and windows on any keys that include these need no shuffle of their own.

    Tasks are sized by rows, because by their compressed bytes they would get more than fits in memory. If a key has
    too many rows for one task, all stay where they are, and later steps merge and shuffle them by their finer keys.
    """
    spark, keys = rows.sparkSession, list(keys)
    volume = volume or Volume.of(rows, keys)
    limit = rows_per_task(spark)
    if volume.largest_group > limit:
        return rows
    tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(volume.rows * _MEMORY_OVERHEAD_FACTOR / limit),
    )
    return rows.repartition(tasks, *keys)


def flag_matching_keys(
    rows: DataFrame,
    keys: Lookup,
    name: str,
    measure: Callable[[], Volume] | None = None,
) -> DataFrame:
    """Add the column ``name``: whether the row's fact key is among the keys.

    Keys that are too many to broadcast meet the rows run by run. That takes the rows' volume by ``RUN``, for which
    they are read once more unless there is a cheaper way to ``measure`` it.
    """
    marks = keys.select(*FACT_KEY, f"true AS {name}")
    own = [*map(quoted, rows.columns), f"{name} IS NOT NULL AS {name}"]
    if not marks.fits_broadcast:
        volume = (measure() if measure else Volume.of(rows, RUN)) + Volume.of(
            marks.rows, RUN
        )
        if volume.largest_group <= rows_per_task(rows.sparkSession):
            both = repartition_by_keys(
                union_all(rows, marks.rows.withColumnRenamed(name, "_mark")),
                RUN,
                volume,
            )
            marked = f"max(_mark) OVER (PARTITION BY {join_with_commas(dict.fromkeys([*RUN, *FACT_KEY]))}) AS {name}"
            return both.selectExpr("*", marked).where("_mark IS NULL").selectExpr(*own)
    return join_lookup(rows, marks.distinct(), FACT_KEY, "left").selectExpr(*own)


def filter_by_fact_keys(rows: DataFrame, keys: Lookup) -> DataFrame:
    """The rows that have one of the fact keys. While the keys' runs can be broadcast, no other run is shuffled."""
    if keys.fits_broadcast:
        return join_lookup(rows, keys, FACT_KEY, "semi")
    runs = Lookup.of(keys.rows.selectExpr(*RUN).distinct())
    nearby = join_lookup(rows, runs, RUN, "semi") if runs.fits_broadcast else rows
    return flag_matching_keys(nearby, keys, "wanted").where("wanted").drop("wanted")
