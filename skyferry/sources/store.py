"""The fact store and the job reports written alongside it."""

import uuid
from collections.abc import Collection
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from skyferry.functions.sql import is_in, quoted
from skyferry.functions.times import (
    LEAD_HOURS,
    VALID_YEAR,
    consecutive_year_ranges,
    valid_in_years,
)
from skyferry.operators.gathering import flag_matching_keys
from skyferry.operators.lookup import (
    Lookup,
    join_lookup,
    key_range_exprs,
    prefilter_by_key_hash,
    filter_by_lookup_keys,
    filter_by_key_ranges,
)
from skyferry.operators.relational import (
    aggregate,
    empty,
    join_by_hash,
    shuffle_join,
    union_all,
)
from skyferry.schemas import (
    FACT_SCHEMA,
    FACT_KEY,
    GROUP_SCHEMA,
    PLACE_KEY,
    RUN_KEY,
    STORED_FACT_SCHEMA,
    Schema,
    to_ddl,
)
from skyferry.settings import rows_per_task
from skyferry.sources.filesystem import Folder, glob_escape
from skyferry.sources.key_index import KeyIndex
from skyferry.sources.scratch import checkpoint
from skyferry.sources.table import WriteTransaction, Table

# A row's origin and change type; null in rows from other writers. The last two columns are set
# by compaction and summarize the rows that were merged into it.
PROVENANCE_SCHEMA = {
    "origin": "string",
    "change": "string",
    "row_count": "bigint",
    "distinct_values": "bigint",
}

GROUP_KEY_EXPRS = [
    f"{LEAD_HOURS} AS {column}" if column == "lead_hours" else column
    for column in GROUP_SCHEMA
]


class FactStore(Table):
    """Facts partitioned by valid year and clustered by provider and place, so single-series reads skip most data."""

    # Small pages enable data skipping within a row group. The Bloom filter prunes row groups whose min/max range
    # covers a place they do not contain, even when there are too many places for Parquet dictionary filtering.
    parquet_options = {
        "parquet.page.row.count.limit": 4096,
        "parquet.bloom.filter.enabled#placename": True,
        "parquet.bloom.filter.expected.ndv#placename": 50_000,
    }

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            STORED_FACT_SCHEMA | PROVENANCE_SCHEMA,
            VALID_YEAR,
            cluster_by=PLACE_KEY,
        )
        self._register = Table(
            spark, self.folder / "groups", GROUP_SCHEMA, cluster_by=PLACE_KEY
        )
        self.keys = KeyIndex(self)

    @property
    def groups(self) -> Table:
        """The registry of metadata combinations that facts may have. It includes the group of every stored fact.

        It is backfilled from the store on first access. After that, every write registers its groups
        before its rows become visible.
        """
        if not self._register.version:
            self._register.append(self.read().selectExpr(*GROUP_KEY_EXPRS).distinct())
        return self._register

    def measure_groups(self, *agg_exprs: str) -> DataFrame:
        """Aggregate the current facts by group. The same scan backfills the registry if it is uninitialized."""
        group_stats_df = checkpoint(aggregate(self.read(), GROUP_KEY_EXPRS, *agg_exprs))
        if not self._register.version:
            self._register.append(group_stats_df)
        return group_stats_df

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
        step: WriteTransaction | None = None,
        kept: DataFrame | None = None,
        *,
        groups_known: bool = False,
    ) -> None:
        """Run ``Table.replace`` and register new groups, unless ``groups_known`` says they are already registered."""

        def register_groups(written_df: DataFrame) -> None:
            # The aggregation stops Spark from pushing the join down to the facts, as it might with a plain distinct.
            groups_df = (
                written_df.selectExpr(*GROUP_KEY_EXPRS)
                .groupBy(*GROUP_SCHEMA)
                .count()
                .where("count > 0")
            )
            self._register.append(
                shuffle_join(groups_df, self._register.read(), GROUP_SCHEMA, "anti")
            )

        super().replace(
            rows,
            partitions,
            step,
            kept,
            None if groups_known or not self._register.version else register_groups,
        )

    def mark_new(
        self, facts_df: DataFrame, parameters: Collection[str] | None = None
    ) -> DataFrame:
        """Add ``is_new``, which is true if the fact's key is not in the store.

        Only the years, providers and places that the facts span are read, and only their runs are compared key by
        key, so a small load into a large store scans and shuffles little stored data. Pass the names of all the
        facts' ``parameters``, if known, to narrow the scan further. Facts whose runs are not in the store are
        marked as new without a shuffle.
        """
        runs = build_run_lookup(facts_df)
        candidates_df = prefilter_by_key_hash(
            filter_by_key_ranges(
                self.read(runs.measures["years"]), runs.measures, RUN_KEY
            ),
            runs,
            RUN_KEY,
        )
        if parameters is not None:
            candidates_df = candidates_df.where(is_in("value_parameter", parameters))
        existing_keys = Lookup.of(
            candidates_df.selectExpr(*FACT_KEY)
            .distinct()
            .selectExpr("*", "true AS known")
        )
        may_have_hot_key = runs.measures["largest"] > rows_per_task(self.spark)

        def flag_new_rows(df: DataFrame) -> DataFrame:
            if existing_keys.fits_broadcast or may_have_hot_key:
                joined_df = join_lookup(df, existing_keys, FACT_KEY, "left")
            else:
                joined_df = join_by_hash(df, existing_keys.rows, FACT_KEY, "left")
            return joined_df.selectExpr("* EXCEPT (known)", "known IS NULL AS is_new")

        if existing_keys.fits_broadcast:
            return flag_new_rows(facts_df)
        existing_runs = Lookup.of(existing_keys.rows.selectExpr(*RUN_KEY).distinct())
        if not existing_runs.hashes_fit_broadcast:
            return flag_new_rows(facts_df)
        new_facts_df = prefilter_by_key_hash(
            facts_df, existing_runs, RUN_KEY, "anti"
        ).selectExpr("*", "true AS is_new")
        return union_all(
            new_facts_df,
            flag_new_rows(prefilter_by_key_hash(facts_df, existing_runs, RUN_KEY)),
        )

    def read_around(self, keys: Lookup) -> DataFrame:
        """Read a superset of the stored rows for the keys' runs and years, for inspection before ``replace_keys``.

        If ``replace_keys`` would need a separate scan to select these runs, they are checkpointed so it can reuse them.
        """
        runs = build_run_lookup(keys.rows)
        stored_df = self.read(runs.measures["years"])
        if keys.fits_broadcast or not runs.fits_broadcast:
            return stored_df
        return checkpoint(filter_by_lookup_keys(stored_df, runs, RUN_KEY))

    def replace_keys(
        self, keys: Lookup, rows: DataFrame, around: DataFrame | None = None
    ) -> None:
        """Atomically replace all stored rows that match the given fact keys with ``rows``.

        Only the keys' year partitions are rewritten, and they are scanned at most twice unless a run is too large for
        one task. If the runs can be broadcast but the keys cannot, only the stored rows of those runs are shuffled
        for the join. They come from ``around`` if given: the result of ``read_around`` for these keys or a superset.
        """
        runs = build_run_lookup(keys.rows)
        if not runs.row_count:
            return
        stored_df = self.read(runs.measures["years"])
        if keys.fits_broadcast:
            retained_df = join_lookup(stored_df, keys, FACT_KEY, "anti")
        elif not runs.fits_broadcast:
            retained_df = flag_matching_keys(stored_df, keys, "replaced").where(
                "NOT replaced"
            )
        else:
            around = (
                stored_df
                if around is None
                else around.where(self._in_partitions(runs.measures["years"]))
            )
            candidates_df = filter_by_lookup_keys(around, runs, RUN_KEY)
            unaffected_df = join_lookup(stored_df, runs, RUN_KEY, "anti")
            # Adaptive query execution handles key skew in this join.
            retained_df = union_all(
                unaffected_df, shuffle_join(candidates_df, keys.rows, FACT_KEY, "anti")
            )
        self.replace(rows, runs.measures["years"], kept=retained_df)

    def unused_folders(self) -> list[str]:
        return [*super().unused_folders(), *self.keys.unused_folders()]

    def _in_partitions(self, partitions: Collection[int]) -> str:
        """Build a range predicate that, unlike a year comparison, is pushed down to the scan of adopted files."""
        return f"({' OR '.join(valid_in_years(*year_range) for year_range in consecutive_year_ranges(partitions)) or 'false'})"


def build_run_lookup(facts_df: DataFrame) -> Lookup:
    """Build a lookup of the facts' runs.

    Its statistics are the valid ``years``, the ``largest`` run size within a year, and the key ranges for
    ``filter_by_lookup_keys``.
    """
    runs_df = aggregate(
        facts_df, [*RUN_KEY, f"{VALID_YEAR} AS year"], "count(*) AS run_size"
    )
    return Lookup.of(
        runs_df,
        "collect_set(year) AS years",
        "coalesce(max(run_size), 0) AS largest",
        *key_range_exprs(RUN_KEY),
    )


def add_audit_columns(
    facts_df: DataFrame, origin: str, change_expr: str = "'added'"
) -> DataFrame:
    """Convert facts to store rows stamped with the current time. ``origin`` and ``change_expr`` are SQL expressions."""
    now = datetime.now(UTC).strftime("%Y-%m-%d %H:%M:%S.%f")
    return facts_df.selectExpr(
        *FACT_SCHEMA,
        f"TIMESTAMP_NTZ '{now}' AS stored_at",
        f"{origin} AS origin",
        f"{change_expr} AS change",
    )


class Reports:
    """Reports for one job run, stored as Parquet at ``<folder>/<report>/run=<time and id>``. Past runs are retained."""

    def __init__(self, folder: str):
        self._folder = folder.rstrip("/")
        self.paths: dict[str, str] = {}

    def write(self, name: str, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write a report and return a DataFrame backed by the written files."""
        path = f"{self._folder}/{name}/run={datetime.now(UTC):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
        rows.write.partitionBy(*partition_by).parquet(path)
        self.paths[name] = path
        return (
            rows.sparkSession.read.schema(rows.schema)
            .parquet(path)
            .selectExpr(*map(quoted, rows.columns))
        )

    def history(self, spark: SparkSession, name: str, schema: Schema) -> DataFrame:
        """Read all runs of a report. The ``run`` column sorts chronologically."""
        report_folder = Folder(spark, f"{self._folder}/{name}")
        schema = {**schema, "run": "string"}
        if not report_folder.glob("run=*"):
            return empty(spark, schema)
        return spark.read.schema(to_ddl(schema)).parquet(
            glob_escape(report_folder.path)
        )
