"""Time series queries over the store: current values, wide tables, forecast runs and run gaps."""

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.functions.sql import join_with_commas, is_in
from skyferry.functions.times import format_iso_time, hours_between
from skyferry.functions.units import TO_SOURCE_UNIT
from skyferry.operators.gathering import RUN, repartition_by_keys
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import aggregate, null_safe_join, union_all
from skyferry.schemas import FACT_KEY, LEVEL_KEY, VALUE_COLUMNS
from skyferry.sources.scratch import checkpoint

SURFACE_COLUMNS = tuple(column for column in VALUE_COLUMNS if column != "xx")
RUNS_PER_STRATUM = 5

# Duplicate keys resolve to the latest stored_at, with ties broken by the greatest value.
_LATEST_VALUE_EXPR = "max(struct(stored_at, value))"


def get_current_values(stored_facts: DataFrame) -> DataFrame:
    """Return the latest value and its stored_at timestamp for each fact key."""
    return aggregate(
        stored_facts, FACT_KEY, f"{_LATEST_VALUE_EXPR} AS newest"
    ).selectExpr(*FACT_KEY, "newest.value", "newest.stored_at")


def deduplicate_facts(stored_facts: DataFrame) -> DataFrame:
    """Return the same rows as ``get_current_values``, plus each key's row count and distinct value count."""
    value_counts = aggregate(
        repartition_by_keys(stored_facts, RUN),
        [*FACT_KEY, "value"],
        "max(stored_at) AS stored_at",
        "count(*) AS copies",
    )
    key_stats = aggregate(
        value_counts,
        FACT_KEY,
        f"{_LATEST_VALUE_EXPR} AS newest",
        "sum(copies) AS row_count",
        "count(*) AS distinct_values",
    )
    return key_stats.selectExpr(
        *FACT_KEY, "newest.value", "newest.stored_at", "row_count", "distinct_values"
    )


def get_latest_forecasts(stored_facts: DataFrame) -> DataFrame:
    """Return the most recently issued run's value and the run count for each series and valid time."""
    group_keys = [column for column in FACT_KEY if column != "reference_time"]
    return aggregate(
        get_current_values(stored_facts),
        group_keys,
        "max(reference_time) AS reference_time",
        "max_by(value, reference_time) AS value",
        "count(*) AS run_count",
    )


def pivot_surface_facts(stored_facts: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Pivot surface facts to wide rows in source units, one per provider, place, run and valid time."""
    join_keys = ["value_parameter", *LEVEL_KEY]
    surface_parameters = catalogs.parameters.where(
        is_in("code", map(str.upper, SURFACE_COLUMNS))
    ).selectExpr(
        "code",
        "factor",
        "addend",
        "value_parameter",
        "ground_name AS level_parameter",
        "ground_level AS level_from",
        "ground_level AS level_to",
    )
    surface_facts = null_safe_join(
        stored_facts.where("valid_from = valid_to"), surface_parameters, join_keys
    ).selectExpr("* EXCEPT (value)", f"{TO_SOURCE_UNIT} AS value")
    return aggregate(
        surface_facts,
        ["dataprovider", "placename", "reference_time", "valid_from AS valid_time"],
        *(
            f"({_LATEST_VALUE_EXPR} FILTER (WHERE code = '{column.upper()}')).value AS {column}"
            for column in SURFACE_COLUMNS
        ),
    )


def compare_providers(stored_facts: DataFrame) -> DataFrame:
    """Compute the means and mean absolute difference of shared forecasts per provider pair, place and parameter.

    Facts are deduplicated first, so each forecast has one row per provider and its pair count stays bounded.
    """
    forecast_keys = [column for column in FACT_KEY if column != "dataprovider"]
    provider_values = aggregate(
        get_current_values(stored_facts),
        forecast_keys,
        "sort_array(collect_list(struct(dataprovider, value))) AS offers",
    )
    pairs = (
        provider_values.where("size(offers) > 1")
        .selectExpr(
            "placename", "value_parameter", "offers", "posexplode(offers) AS (index, a)"
        )
        .selectExpr(
            "placename",
            "value_parameter",
            "a",
            "explode(slice(offers, index + 2, size(offers))) AS b",
        )
    )
    return aggregate(
        pairs,
        [
            "a.dataprovider AS provider_a",
            "b.dataprovider AS provider_b",
            "placename",
            "value_parameter",
        ],
        "count(*) AS pair_count",
        "avg(a.value) AS mean_a",
        "avg(b.value) AS mean_b",
        "avg(abs(a.value - b.value)) AS mean_abs_difference",
    )


def find_run_gaps(stored_facts: DataFrame) -> DataFrame:
    """Find gaps between consecutive runs for a provider and place that exceed the provider's most common interval."""
    intervals = checkpoint(_get_run_intervals(stored_facts))
    frequencies = aggregate(
        intervals.where("hours > 0"), ["dataprovider", "hours"], "count(*) AS times"
    )
    cadences = Lookup.of(
        aggregate(
            frequencies,
            ["dataprovider"],
            "max_by(hours, struct(times, -hours)) AS cadence_hours",
        )
    )
    return (
        join_lookup(intervals, cadences, ["dataprovider"])
        .where("hours > cadence_hours")
        .selectExpr("* EXCEPT (hours)", "(hours - 1) DIV cadence_hours AS missing_runs")
    )


def _get_run_intervals(stored_facts: DataFrame) -> DataFrame:
    """Compute intervals between consecutive runs, within and then across months so no task sorts a whole series."""
    place_keys = ["dataprovider", "placename"]
    runs = stored_facts.selectExpr(*place_keys, "reference_time").distinct()
    runs = runs.selectExpr("*", "trunc(date(reference_time), 'month') AS month")
    within_month = runs.selectExpr(
        *place_keys,
        f"lag(reference_time) OVER (PARTITION BY {join_with_commas(place_keys)}, month ORDER BY reference_time) AS last_run",
        "reference_time AS next_run",
    )
    month_bounds = aggregate(
        runs,
        [*place_keys, "month"],
        "min(reference_time) AS earliest",
        "max(reference_time) AS latest",
    )
    across_months = month_bounds.selectExpr(
        *place_keys,
        f"lag(latest) OVER (PARTITION BY {join_with_commas(place_keys)} ORDER BY month) AS last_run",
        "earliest AS next_run",
    )
    intervals = union_all(within_month, across_months).where("last_run IS NOT NULL")
    return intervals.selectExpr(
        "*", f"{hours_between('last_run', 'next_run')} AS hours"
    )


def sample_runs(
    stored_facts: DataFrame, per_stratum: int = RUNS_PER_STRATUM
) -> DataFrame:
    """Sample whole runs deterministically, stratified by provider and year, taking the lowest place/time hashes."""
    stratum_keys = ["dataprovider", "run_year"]
    runs = aggregate(
        stored_facts,
        ["dataprovider", "placename", "reference_time"],
        "count(*) AS fact_count",
    )
    runs = checkpoint(runs.selectExpr("*", "year(reference_time) AS run_year"))
    hash_expr = f"sha2(placename || '|' || {format_iso_time('reference_time')}, 256)"
    # Spark applies the limit in each task before the shuffle, so no task receives all rows of a large stratum.
    sampled_runs = runs.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {join_with_commas(stratum_keys)} ORDER BY {hash_expr}, reference_time) AS draw",
    ).where(f"draw <= {per_stratum}")
    return sampled_runs.join(
        aggregate(runs, stratum_keys, "count(*) AS stratum_runs"), stratum_keys
    ).selectExpr(
        "dataprovider",
        "placename",
        "reference_time",
        "run_year",
        "fact_count",
        "stratum_runs",
    )
