"""Load rules that normalize wide forecast rows into facts.

Each distinct row of an accepted table, if issued after its station's start time, yields one fact per non-null
value in a catalogued column, converted to the catalog's unit. Source tables, spools and streams all pass
through the same three steps: ``attach_row_context``, ``unpivot`` and ``cells_to_facts``.
"""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr

from skyferry.catalogs import Catalogs
from skyferry.functions.sql import join_with_commas, literal, quoted, string_array
from skyferry.functions.times import VALID_TIME
from skyferry.functions.units import LEVEL_IN_CATALOG_UNIT, TO_CATALOG_UNIT
from skyferry.operators.columns import code_of, add_source_prefix, value_columns
from skyferry.operators.gathering import RUN, Volume, flag_matching_keys
from skyferry.operators.lookup import (
    Lookup,
    expected_count_expr,
    join_lookup,
    key_range_exprs,
    prefilter_by_coarse_key,
)
from skyferry.operators.relational import aggregate, add_columns_without_inlining
from skyferry.operators.screening import IS_ACCEPTED, validate_tables
from skyferry.schemas import FACT_SCHEMA, RUN_KEY
from skyferry.settings import DEFAULTS, Settings
from skyferry.sources.archive import UnionedSource

# Table-level metadata needed for the conversion, and the row-level columns that ``attach_row_context`` derives.
TABLE_CONTEXT_COLUMNS = ("dataprovider", "station", "fromtime", "geom", "sixth_column")
ROW_CONTEXT_COLUMNS = (
    "dataprovider",
    "placename",
    "reference_time",
    "valid_time",
    "level_name",
    "level_value",
)

AFTER_START = "reference_time > CAST(fromtime AS timestamp_ntz)"

# Surrogate for table_name in aggregations, where a string would force a sort-based aggregate.
TABLE_HASH = "xxhash64(table_name) AS table_hash"


def catalogued_columns(df: DataFrame, catalogs: Catalogs) -> list[str]:
    """Return the value columns whose uppercased name is a code in the parameter catalog."""
    return [column for column in value_columns(df) if code_of(column) in catalogs.codes]


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns, counting occurrences in ``copies``. Rows sharing only a time and level are kept."""
    return aggregate(df, map(quoted, df.columns), "count(*) AS copies")


def add_time_columns(df: DataFrame) -> DataFrame:
    """Add valid_time and reference_time (the run's issue time). Both are null if the time is invalid."""
    with_valid_time_df = add_columns_without_inlining(df, f"{VALID_TIME} AS valid_time")
    return with_valid_time_df.selectExpr(
        "*", "valid_time - prog * INTERVAL 1 HOUR AS reference_time"
    )


def place_name_expr(settings: Settings) -> str:
    """Build the SQL for a station's stored place name. Only ASCII letters are lowercased, to be locale-independent."""
    lowercase_geom = (
        "translate(geom, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )
    return lowercase_geom if settings.place_by_geometry else "station"


def attach_row_context(
    df: DataFrame, catalogs: Catalogs, settings: Settings
) -> DataFrame:
    """Replace ``TABLE_CONTEXT_COLUMNS`` with ``ROW_CONTEXT_COLUMNS``.

    Only rows that have a place name and were issued strictly after their station's start time are kept.
    """
    passthrough_columns = [
        quoted(column) for column in df.columns if column not in TABLE_CONTEXT_COLUMNS
    ]
    return (
        add_time_columns(df)
        .join(catalogs.levels, "sixth_column", "left")
        .selectExpr(
            "*",
            f"{place_name_expr(settings)} AS placename",
            f"{LEVEL_IN_CATALOG_UNIT} AS level_value",
        )
        .where(f"{AFTER_START} AND placename IS NOT NULL")
        .selectExpr(*passthrough_columns, *ROW_CONTEXT_COLUMNS)
    )


def unpivot(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    keep_partitioning: bool = False,
) -> DataFrame:
    """Unpivot ``columns`` into ``code`` and ``source_value`` rows, retaining ``id_columns`` and null values."""
    if not columns:
        return df.selectExpr(
            *id_columns, "string(NULL) AS code", "double(NULL) AS source_value"
        ).where("false")
    if not keep_partitioning:
        aliased_columns = [
            expr(f"{quoted(column)} AS {quoted(code_of(column))}") for column in columns
        ]
        return df.unpivot(list(id_columns), aliased_columns, "code", "source_value")
    # Unlike DataFrame.unpivot, a generator preserves the plan's output partitioning.
    cells_df = df.selectExpr(
        *id_columns,
        f"posexplode(array({join_with_commas(map(quoted, columns))})) AS (_index, source_value)",
    )
    return cells_df.selectExpr(
        *id_columns,
        f"{string_array(map(code_of, columns))}[_index] AS code",
        "source_value",
    )


def cells_to_facts(
    cells_df: DataFrame, catalogs: Catalogs, settings: Settings
) -> DataFrame:
    """Convert cells to facts by resolving their parameter, level and unit. Nulls and unknown codes are dropped.

    An upper-air row uses its own level, even if null; a surface row uses the parameter's level. The output also
    retains code, source_value, factor, addend and any column not in ``ROW_CONTEXT_COLUMNS``.
    """
    passthrough_columns = [
        column for column in cells_df.columns if column not in ROW_CONTEXT_COLUMNS
    ]
    level_expr = "IF(level_name IS NULL, ground_level, level_value)"
    return (
        cells_df.where("source_value IS NOT NULL")
        .join(catalogs.parameters, "code")
        .selectExpr(
            *passthrough_columns,
            "factor",
            "addend",
            "dataprovider",
            f"{literal(settings.namespace)} AS namespace",
            "placename",
            "reference_time",
            "valid_time AS valid_from",
            "valid_time AS valid_to",
            "value_parameter",
            "coalesce(level_name, ground_name) AS level_parameter",
            f"{level_expr} AS level_from",
            f"{level_expr} AS level_to",
            f"{TO_CATALOG_UNIT} AS value",
        )
    )


class Normalization:
    """Validates a source once and derives its facts according to the load rules."""

    def __init__(
        self, source: UnionedSource, catalogs: Catalogs, settings: Settings = DEFAULTS
    ):
        catalogs.check()
        self.source = source
        self.catalogs = catalogs
        self.settings = settings
        self._rows = add_source_prefix(source.rows)
        self.tables = Lookup.of(validate_tables(self._rows, source.columns, catalogs))
        self._columns = catalogued_columns(self._rows, catalogs)

    def rejected_tables(self) -> DataFrame:
        return self.tables.rows.where(f"NOT {IS_ACCEPTED}").selectExpr(
            "table_name", "status AS reason", "row_count"
        )

    def facts(self) -> DataFrame:
        return self.traced_facts().selectExpr("table_name", *FACT_SCHEMA)

    def traced_facts(
        self, repartition: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the facts with lineage columns: table_name, code, source_value, factor, addend and row_hash.

        ``repartition`` may partition the wide rows by ``RUN``. The resulting facts keep that partitioning.
        """
        wide_df = self._placed_rows()
        return (
            self._facts_of(repartition(wide_df), keep_partitioning=True)
            if repartition
            else self._facts_of(wide_df)
        )

    def facts_with_keys(self, keys: Lookup) -> DataFrame:
        """Return the traced facts whose key is in ``keys``. Only rows of matching runs are shuffled and converted."""
        prefiltered_df = prefilter_by_coarse_key(
            self._placed_rows(),
            keys.rows,
            ["dataprovider", "placename", "reference_time"],
        )
        flagged_df = flag_matching_keys(
            self._facts_of(prefiltered_df), keys, "wanted", lambda: self.volume
        )
        return flagged_df.where("wanted").drop("wanted")

    @cached_property
    def volume(self) -> Volume:
        """The fact volume by run, computed from the wide rows."""
        return Volume.of(self._placed_rows(), RUN, self._filled_cells())

    def extent(self) -> Row:
        """Summarize the runs that yield facts: valid ``years``, key ranges and the row count of the ``largest_run``."""
        context_df = self._placed_rows().selectExpr(
            *ROW_CONTEXT_COLUMNS, f"{literal(self.settings.namespace)} AS namespace"
        )
        runs_df = aggregate(
            context_df, [*RUN_KEY, "year(valid_time) AS year"], "count(*) AS row_count"
        )
        largest_run_expr = "coalesce(max(row_count), 0) AS largest_run"
        return runs_df.selectExpr(
            "collect_set(year) AS years", largest_run_expr, *key_range_exprs(RUN_KEY)
        ).first()

    def own_part_of(self, stored_df: DataFrame) -> DataFrame:
        """Filter stored rows to this migration's scope: its namespace and its accepted tables' providers and places."""
        places = self.tables.where(IS_ACCEPTED).select(
            "dataprovider", f"{place_name_expr(self.settings)} AS placename"
        )
        namespace_df = stored_df.where(
            f"namespace = {literal(self.settings.namespace)}"
        )
        return join_lookup(namespace_df, places, ["dataprovider", "placename"], "semi")

    def with_table_name(self, facts_df: DataFrame) -> DataFrame:
        """Add table_name by looking up each fact's ``TABLE_HASH``. It is null on a hash collision within a place."""
        key_exprs = [
            "dataprovider",
            f"{place_name_expr(self.settings)} AS placename",
            TABLE_HASH,
        ]
        unique_name_expr = "IF(count(*) = 1, max(table_name), NULL) AS table_name"
        tables = Lookup.of(
            aggregate(self.tables.rows.where(IS_ACCEPTED), key_exprs, unique_name_expr)
        )
        return join_lookup(
            facts_df, tables, ["dataprovider", "placename", "table_hash"], "left"
        )

    def account_for_cells(self) -> DataFrame:
        """Count each non-empty table's catalogued values by outcome: rejected, duplicate, too early or converted."""
        deduplicated_df = add_time_columns(
            deduplicate_with_counts(self._rows)
        ).selectExpr("*", f"{self._filled_cells()} AS cells")
        tables = self.tables.select(
            "table_name",
            f"{IS_ACCEPTED} AS accepted",
            "fromtime",
            expected_count_expr("row_count"),
        )
        return aggregate(
            join_lookup(deduplicated_df, tables, ["table_name"]),
            ["table_name"],
            "sum(cells * copies) AS cell_count",
            "sum(IF(accepted, 0, cells * copies)) AS rejected_cells",
            "sum(IF(accepted, cells * (copies - 1), 0)) AS repeated_cells",
            f"sum(IF(accepted AND ({AFTER_START}) IS NOT TRUE, cells, 0)) AS early_cells",
            f"sum(IF(accepted AND {AFTER_START}, cells, 0)) AS fact_count",
        )

    def _filled_cells(self) -> str:
        return " + ".join(
            ["0", *(f"int({quoted(name)} IS NOT NULL)" for name in self._columns)]
        )

    def _placed_rows(self) -> DataFrame:
        accepted = self.tables.where(IS_ACCEPTED).select(
            "table_name", *TABLE_CONTEXT_COLUMNS, expected_count_expr("row_count")
        )
        return attach_row_context(
            join_lookup(self._rows, accepted, ["table_name"]),
            self.catalogs,
            self.settings,
        )

    def _facts_of(
        self, wide_df: DataFrame, keep_partitioning: bool = False
    ) -> DataFrame:
        deduplicated_df = wide_df.distinct().selectExpr("*", "xxhash64(*) AS row_hash")
        cells_df = unpivot(
            deduplicated_df,
            ["table_name", "row_hash", *ROW_CONTEXT_COLUMNS],
            self._columns,
            keep_partitioning,
        )
        return cells_to_facts(cells_df, self.catalogs, self.settings)
