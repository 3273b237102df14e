"""Queries that profile and validate the source before a migration."""

from pyspark.sql import DataFrame, SparkSession

from skyferry.operators import profile, screening
from skyferry.operators.columns import add_source_prefix, strip_source_prefix
from skyferry.operators.normalize import deduplicate_with_counts
from skyferry.operators.relational import aggregate
from skyferry.queries.workspace import Workspace
from skyferry.schemas import TIME_COLUMNS


def discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each model's tables from the source data dictionary."""
    ws = Workspace(spark, data_dir)
    return screening.discover_tables(ws["source_columns"], ws.catalogs.models)


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each source column as a time key, level, migrated parameter or ignored column."""
    ws = Workspace(spark, data_dir)
    return screening.describe_columns(ws["source_columns"], ws.catalogs)


def screen_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source table for migration and report its first failed check, if any."""
    ws = Workspace(spark, data_dir)
    tables = screening.validate_tables(
        ws["forecast_rows"], ws["source_columns"], ws.catalogs
    )
    return tables.selectExpr(
        "table_name", "model", "station", "dataprovider", "status", "row_count"
    )


def quarantine_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows whose invalid times get a table rejected, and count them per table, time and reason."""
    ws = Workspace(spark, data_dir)
    quarantined = ws.reports.write(
        "quarantined_rows", screening.find_invalid_time_rows(ws["forecast_rows"])
    )
    return aggregate(
        quarantined, ["table_name", *TIME_COLUMNS, "reason"], "count(*) AS row_count"
    )


def dedupe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each source table and return the distinct rows with their occurrence counts."""
    return strip_source_prefix(
        deduplicate_with_counts(
            add_source_prefix(Workspace(spark, data_dir)["forecast_rows"])
        )
    )


def count_source_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source table's rows per year and in total over the verification period."""
    ws = Workspace(spark, data_dir)
    return profile.count_source_rows(ws["forecast_rows"], ws["source_columns"])


def distinct_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lead times used to verify each source table's values: non-zero multiples of three hours."""
    return profile.distinct_lead_times(Workspace(spark, data_dir)["forecast_rows"])


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each upper-air table's distinct levels in both source and store units."""
    ws = Workspace(spark, data_dir)
    return profile.distinct_levels(
        ws["forecast_rows"], ws["source_columns"], ws.catalogs
    )


def profile_source_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each source table's value columns: missing values, distinct values, range and mean."""
    ws = Workspace(spark, data_dir)
    return profile.profile_columns(ws["forecast_rows"], ws["source_columns"])


def find_conflicting_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find forecasts with conflicting values within a source table. A migration would load all of these values."""
    ws = Workspace(spark, data_dir)
    return profile.find_conflicts(ws["forecast_rows"], ws.catalogs)


def account_for_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each source table's values by outcome: rejected, duplicate, issued too early or loaded."""
    return Workspace(spark, data_dir).normalization().account_for_cells()
