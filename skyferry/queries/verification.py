"""Queries that reconcile the fact store with the source and the staged files."""

from pyspark.sql import DataFrame, SparkSession

from skyferry.functions.names import FILE_TABLE
from skyferry.operators import diff, samples, stages, staging
from skyferry.operators.lookup import Lookup
from skyferry.operators.reconcile import Reconciliation
from skyferry.operators.relational import union_all
from skyferry.plans.migrate import Conversion
from skyferry.plans.verify import Verdict, Verification
from skyferry.queries.workspace import Workspace
from skyferry.settings import DEFAULTS
from skyferry.sources.scratch import checkpoint
from skyferry.sources.spools import validate_spools, spools_to_source_rows


def verify_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every model's tables against the store by presence, counts and sampled values, and list each failure."""
    return _verify(spark, data_dir).findings


def summarize_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ``verify_migration`` failures into a status per table, per model and overall."""
    return _verify(spark, data_dir).summary


def check_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the store contains any facts for each source table, overall and per year."""
    return (
        _reconcile(spark, data_dir)
        .presence()
        .selectExpr(
            "table_name",
            f"coalesce(valid_year, {DEFAULTS.first_year}) AS first_year",
            f"coalesce(valid_year, {DEFAULTS.last_year}) AS last_year",
            "source_rows",
            "fact_count",
            "ok",
        )
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source row counts with stored fact counts per table, year and parameter."""
    return _reconcile(spark, data_dir).counts()


def select_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select midnight-run forecasts for the first week of each year from both source and store, in source units."""
    return _reconcile(spark, data_dir).samples()


def compare_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each sample's stored values match the source within a tolerance of 0.01 source units."""
    return samples.compare_samples(select_samples(spark, data_dir))


def preview_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first source and store rows of each sample, and all rows of failed samples."""
    return samples.preview_samples(select_samples(spark, data_dir))


def audit_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile spool line, load file line and stored fact counts per table, and write one report per model."""
    ws = Workspace(spark, data_dir)
    audit = staging.audit_files(ws.staged_files(), ws["stored_facts"], ws.catalogs)
    return ws.reports.write("file_audit", audit, "tablemodelname").drop(
        "tablemodelname"
    )


def reconcile_expected_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored counts with the counts expected after applying the load rules.

    This avoids false positives from duplicates, nulls and early rows that the load drops by design.
    """
    ws = Workspace(spark, data_dir)
    return diff.compare_counts(ws.normalization(), ws["stored_facts"])


def diff_source_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full source-to-store diff and return the fact keys that are missing, extra, or differ in count or value."""
    ws = Workspace(spark, data_dir)
    return diff.diff_facts(ws.normalization(), ws["stored_facts"])


def estimate_mismatch_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate from a sample the fraction of each provider's source data that is missing or incorrect in the store."""
    ws = Workspace(spark, data_dir)
    return diff.estimate_mismatch_rate(ws.normalization(), ws["stored_facts"])


def learn_unit_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the unit conversion each load applied and compare it with the catalog to detect omissions and shifts."""
    ws = Workspace(spark, data_dir)
    return diff.fit_conversions(ws.normalization(), ws["stored_facts"])


def verify_spools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each valid spool that match, differ from or are missing from the source."""
    ws = Workspace(spark, data_dir)
    lines = ws.staged_spools()
    spool_rows = spools_to_source_rows(
        lines, Lookup.of(validate_spools(lines, ws.catalogs))
    )
    return stages.compare_spools_with_source(
        checkpoint(spool_rows), ws["forecast_rows"]
    )


def verify_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the facts in each valid load file that match, differ from or are missing from the store."""
    ws = Workspace(spark, data_dir)
    return stages.compare_load_files_with_store(
        ws.staged_load_files().facts(), ws["stored_facts"]
    )


def report_load_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per table with its migration progress and any blocking issue."""
    ws = Workspace(spark, data_dir)
    source = ws.normalization()
    load_files = ws.staged_load_files()
    spools = Conversion(ws.staged_spools(), ws.catalogs)
    staged_facts = union_all(spools.facts, load_files.facts()).selectExpr(
        "*", f"{FILE_TABLE} AS table_name"
    )
    facts = union_all(source.facts(), staged_facts)
    return stages.summarize_load_status(
        source.tables.rows,
        spools.files.rows,
        load_files.files.rows,
        facts,
        ws["stored_facts"],
    )


def _reconcile(spark: SparkSession, data_dir: str) -> Reconciliation:
    ws = Workspace(spark, data_dir)
    return Reconciliation(ws.source, ws["stored_facts"], ws.catalogs)


def _verify(spark: SparkSession, data_dir: str) -> Verdict:
    ws = Workspace(spark, data_dir)
    return Verification(
        ws.source, ws["stored_facts"], ws.catalogs, ws.reports
    ).all_models()
