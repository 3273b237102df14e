"""Queries that read the fact store and run data quality checks that do not require the source."""

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skyferry.catalogs import Catalogs
from skyferry.operators import outliers, places, series, sketches, slices, suspects
from skyferry.operators.relational import create_small_df, union_all
from skyferry.plans import export
from skyferry.queries.workspace import Workspace
from skyferry.schemas import FACT_SCHEMA, UNIT_RULE_SCHEMA
from skyferry.settings import DEFAULTS

# Aviation and maritime units, and their conversion rules as (source unit, target unit, factor, addend).
NAVIGATION_UNITS = ("fahrenheit", "inches", "knots", "hPa", "degrees")
NAVIGATION_RULES = (
    ("cm", "m", 0.01, 0.0),
    ("inches", "cm", 2.54, 0.0),
    ("knots", "km/h", 1.852, 0.0),
    ("m/s", "km/h", 3.6, 0.0),
    ("celsius", "fahrenheit", 1.8, 32.0),
)


def read_fact_slice(
    spark: SparkSession,
    data_dir: str,
    dataprovider: str = "velda40",
    placename: str = "700100",
    first_year: int = DEFAULTS.first_year,
    last_year: int = DEFAULTS.last_year,
    **filters: str | float,
) -> DataFrame:
    """Read stored facts for one provider, place and year range, optionally filtered by parameter and level."""
    stored_facts = Workspace(spark, data_dir)["stored_facts"]
    return slices.read_slice(
        stored_facts, dataprovider, placename, first_year, last_year, **filters
    ).selectExpr(*FACT_SCHEMA)


def count_fact_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and value range of each slice in a batch of slice requests."""
    ws = Workspace(spark, data_dir)
    return slices.count_slices(ws["slice_requests"], ws["stored_facts"])


def count_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored facts per provider, place, year, parameter and level, and how many a yearly read would miss."""
    return slices.count_facts(Workspace(spark, data_dir)["stored_facts"])


def facts_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot surface facts to wide tables in source units, the format users need for forecast verification."""
    return series.pivot_surface_facts(
        _read_migrated_facts(spark, data_dir), Workspace(spark, data_dir).catalogs
    )


def export_in_units(
    spark: SparkSession,
    data_dir: str,
    target_units: Sequence[str] = NAVIGATION_UNITS,
    rules: Sequence[tuple[str, str, float, float]] = NAVIGATION_RULES,
) -> DataFrame:
    """Export migrated facts in the target units, using ``rules`` together with the archive's conversion rules."""
    ws = Workspace(spark, data_dir)
    rules_df = create_small_df(spark, UNIT_RULE_SCHEMA, rules)
    catalogs = Catalogs(
        ChainMap(
            {
                "unit_catalog": union_all(
                    rules_df, ws.get("unit_catalog", rules_df.limit(0))
                )
            },
            ws,
        )
    )
    return export.export_in_units(
        ws["stored_facts"], catalogs, target_units, f"{ws.output}/export", ws.reports
    )


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently issued forecast for each valid time in each provider's time series."""
    return series.get_latest_forecasts(_read_migrated_facts(spark, data_dir)).drop(
        "namespace"
    )


def find_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges with missing forecast runs for each provider and place."""
    return series.find_run_gaps(_read_migrated_facts(spark, data_dir))


def sample_runs_for_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample five whole runs per provider and year for spot checks across all seasons."""
    return series.sample_runs(_read_migrated_facts(spark, data_dir))


def compare_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare providers' forecasts for the same place and time to detect shifted or unconverted loads."""
    return series.compare_providers(_read_migrated_facts(spark, data_dir))


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plausible range per parameter and level, excluding sentinels and unconverted values."""
    return outliers.clip_outliers(_read_migrated_facts(spark, data_dir))


def detect_suspect_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stored series by the likelihood of a faulty load, based on other providers and stations."""
    return suspects.rank_suspect_series(
        _read_migrated_facts(spark, data_dir), Workspace(spark, data_dir).catalogs
    )


def find_duplicate_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find place names registered more than once in the store, and count the affected facts."""
    ws = Workspace(spark, data_dir)
    return places.find_duplicate_places(ws["store_places"], ws["stored_facts"])


def place_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve duplicate place registrations into alias groups and count the facts in each group."""
    ws = Workspace(spark, data_dir)
    return places.find_alias_groups(ws["store_places"], ws["stored_facts"])


def find_orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts whose provider, place or parameter is missing from the catalogs."""
    ws = Workspace(spark, data_dir)
    return places.find_orphans(ws["stored_facts"], ws["store_places"], ws.catalogs)


def find_geometry_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stations would merge and how many facts would collide if places were named by geometry."""
    ws = Workspace(spark, data_dir)
    return places.find_geometry_collisions(ws["stored_facts"], ws.catalogs)


def approx_store_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts with approximate distinct key and run counts per provider to quickly spot duplicate loads."""
    return sketches.estimate_cardinalities(Workspace(spark, data_dir)["stored_facts"])


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles per provider, parameter and level to detect wrong units and sentinel values."""
    return sketches.estimate_quantiles(_read_migrated_facts(spark, data_dir))


def approx_already_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a membership sketch of the store's keys and use it alone to identify definitely new staged facts."""
    ws = Workspace(spark, data_dir)
    key_summary = sketches.KeySummary.write(
        ws["stored_facts"], f"{ws.output}/key_summary"
    )
    return key_summary.mark(ws.staged_load_files().facts()).selectExpr(
        "file_path", "line_no", "maybe_stored"
    )


def _read_migrated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return slices.filter_by_namespace(Workspace(spark, data_dir)["stored_facts"])
