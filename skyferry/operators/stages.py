"""Reconcile consecutive migration stages to locate where the source and the store diverged."""

from pyspark.sql import DataFrame

from skyferry.functions.names import FILE_TABLE
from skyferry.functions.sql import join_with_commas, quoted
from skyferry.operators.columns import add_source_prefix, value_columns
from skyferry.operators.lookup import Lookup, join_lookup, prefilter_by_coarse_key
from skyferry.operators.relational import aggregate, shuffle_join, union_all
from skyferry.operators.screening import IS_ACCEPTED
from skyferry.schemas import (
    FACT_KEY,
    LEVEL_COLUMN,
    LEVEL_KEY,
    PLACE_KEY,
    RUN_KEY,
    TIME_COLUMNS,
)
from skyferry.sources.load_files import IS_VALID_FILE

# Relative tolerance: the store retains about seven significant digits.
STORE_PRECISION = 1e-6


def compare_spools_with_source(
    spool_rows: DataFrame, source_rows: DataFrame
) -> DataFrame:
    """Count the lines in each spool that match the source to two decimals, differ from it, or have no source row.

    All value columns from both sides are compared; a column missing from one side is treated as null.
    """
    source_rows = add_source_prefix(source_rows)
    forecast_keys = ["table_name", *TIME_COLUMNS, LEVEL_COLUMN]
    column_names = sorted(
        {*value_columns(spool_rows.drop("file_path")), *value_columns(source_rows)}
    )

    def value_array_expr(df: DataFrame, template: str) -> str:
        columns = (
            template.format(quoted(name)) if name in df.columns else "double(NULL)"
            for name in column_names
        )
        return f"array({join_with_commas(columns)}) AS numbers"

    candidate_rows = prefilter_by_coarse_key(
        source_rows, spool_rows, ["table_name", "aar", "mnd", "dag"]
    )
    source_lookup = Lookup.of(
        candidate_rows.selectExpr(
            *forecast_keys, value_array_expr(source_rows, "round({}, 2)")
        ).distinct()
    )
    lines = spool_rows.selectExpr(
        "file_path", *forecast_keys, value_array_expr(spool_rows, "{}")
    )
    lines = join_lookup(
        lines,
        source_lookup.select("*", "true AS same"),
        [*forecast_keys, "numbers"],
        "left",
    )
    lines = join_lookup(
        lines,
        source_lookup.select(*forecast_keys, "true AS in_source").distinct(),
        forecast_keys,
        "left",
    )
    return aggregate(
        lines,
        ["file_path", "table_name"],
        "count(*) AS data_lines",
        "count(same) AS same_lines",
        "count(in_source) - count(same) AS changed_lines",
        "count(*) - count(in_source) AS unknown_lines",
    )


def compare_load_files_with_store(
    facts: DataFrame, stored_facts: DataFrame
) -> DataFrame:
    """Count the facts in each load file whose key is stored with a matching value, only other values, or not at all.

    Values are grouped into buckets as wide as the tolerance, and each fact is compared only with the min and max of
    its own and the two adjacent buckets. This avoids a join explosion for keys with many values on both sides.
    """
    bucket_expr = f"coalesce(floor(ln(abs(value)) / {STORE_PRECISION!r}D) + 1000000000, 0) * bigint(signum(value)) AS band"
    min_max_expr = "array(min(value), max(value)) AS ends"
    buckets = Lookup.of(
        aggregate(
            prefilter_by_coarse_key(stored_facts, facts, RUN_KEY),
            [*FACT_KEY, bucket_expr],
            min_max_expr,
        )
    )
    expanded_buckets = buckets.rows.selectExpr(
        *FACT_KEY, "ends", "explode(sequence(band - 1, band + 1)) AS band"
    )
    candidate_values = Lookup.of(
        aggregate(
            expanded_buckets, [*FACT_KEY, "band"], "flatten(collect_list(ends)) AS near"
        )
    )
    joined = join_lookup(
        facts.selectExpr("*", bucket_expr),
        candidate_values,
        [*FACT_KEY, "band"],
        "left",
    )
    match_count_expr = f"count_if(exists(near, held -> abs(held - value) <= {STORE_PRECISION!r}D * abs(value)))"
    return aggregate(
        join_lookup(
            joined,
            buckets.select(*FACT_KEY, "true AS known").distinct(),
            FACT_KEY,
            "left",
        ),
        ["file_path"],
        "count(*) AS fact_count",
        f"{match_count_expr} AS same_count",
        f"count(known) - {match_count_expr} AS changed_count",
        "count(*) - count(known) AS missing_count",
    )


def summarize_load_status(
    tables: DataFrame,
    spools: DataFrame,
    load_files: DataFrame,
    facts: DataFrame,
    stored_facts: DataFrame,
) -> DataFrame:
    """Derive each table's migration stage and first ``problem`` from its validated source rows, spools and load files.

    ``facts`` holds the facts expected from those three inputs, with table_name, and defines each table's *series*:
    its parameters and levels at its place. The ``stage`` is 'loaded' if the store has facts for every series and
    'partly_loaded' if only for some. Matching by series avoids counting facts from another model of the same provider.
    Otherwise the stage is 'converted' if a valid load file exists, 'extracted' if a spool exists, or else 'waiting'.
    """
    series_keys = [*PLACE_KEY, "value_parameter", *LEVEL_KEY]
    stored_counts = shuffle_join(
        facts.select("table_name", *series_keys).distinct(),
        aggregate(stored_facts, series_keys, "count(*) AS facts"),
        series_keys,
        "left",
    )
    table_stats = aggregate(
        union_all(
            stored_counts.selectExpr("table_name", "coalesce(facts, 0) AS facts"),
            tables.selectExpr(
                "table_name",
                "row_count",
                "IF(status IN ('accepted', 'no_rows'), NULL, status) AS table_fault",
            ),
            spools.selectExpr(
                "table_name",
                f"{IS_ACCEPTED} AS spool_ok",
                f"IF({IS_ACCEPTED}, NULL, status) AS spool_fault",
            ),
            load_files.selectExpr(
                f"{FILE_TABLE} AS table_name",
                f"{IS_VALID_FILE} AS load_ok",
                f"IF({IS_VALID_FILE}, NULL, status) AS load_fault",
            ),
        ),
        ["table_name"],
        "coalesce(sum(row_count), 0) AS source_rows",
        "count(spool_ok) AS spools",
        "count(spool_fault) AS rejected_spools",
        "count(load_ok) AS load_files",
        "count(load_fault) AS rejected_load_files",
        """coalesce('source: ' || min(table_fault), 'spool: ' || min(spool_fault), 'load file: ' || min(load_fault))
           AS problem""",
        "coalesce(sum(facts), 0) AS stored_count",
        "min(facts) AS fewest",
    )
    stage_expr = """CASE WHEN fewest > 0 THEN 'loaded'
                    WHEN stored_count > 0 THEN 'partly_loaded'
                    WHEN load_files > rejected_load_files THEN 'converted'
                    WHEN spools > 0 THEN 'extracted' ELSE 'waiting' END"""
    return table_stats.selectExpr("* EXCEPT (fewest)", f"{stage_expr} AS stage")
