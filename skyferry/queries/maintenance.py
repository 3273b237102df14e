"""Maintenance queries that modify the fact store after a migration."""

from pyspark.sql import DataFrame, SparkSession

from skyferry.operators.gathering import flag_matching_keys
from skyferry.operators.lookup import Lookup
from skyferry.plans import maintain, restate
from skyferry.queries.workspace import Workspace
from skyferry.schemas import FACT_SCHEMA, FACT_KEY, STORED_FACT_SCHEMA
from skyferry.sources.catalog_files import LEVELS, PARAMETERS, validate_entries


def repair_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing facts and replace incorrect or duplicate ones from the source, then return the full store."""
    ws = Workspace(spark, data_dir)
    store = ws.store_copy()
    maintain.repair_store(store, ws.normalization())
    return store.read().selectExpr(*FACT_SCHEMA, "change IS NOT NULL AS repaired")


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert facts from valid load files, keeping the latest file's value per key, and return the full store."""
    ws = Workspace(spark, data_dir)
    store = ws.store_copy()
    load_files = ws.staged_load_files()
    ws.reports.write("rejected_load_files", load_files.rejected())
    maintain.upsert_facts(store, load_files.facts())
    return store.read().selectExpr(*FACT_SCHEMA, "coalesce(change, 'kept') AS outcome")


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the store to one current value per fact key and return the result."""
    store = Workspace(spark, data_dir).store_copy()
    maintain.compact_store(store)
    return store.read().selectExpr(*STORED_FACT_SCHEMA, "row_count", "distinct_values")


def reload_year(spark: SparkSession, data_dir: str, year: int = 2001) -> DataFrame:
    """Overwrite one year of the store from the source, preserving other years and other writers' series."""
    ws = Workspace(spark, data_dir)
    return maintain.reload_year(ws.store_copy(), ws.normalization(), year)


def purge_before_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete facts issued on or before their station's start date, and return the deleted and retained counts."""
    ws = Workspace(spark, data_dir)
    return maintain.purge_before_start(ws.store_copy(), ws.catalogs)


def rename_places_by_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename places from station id to geometry, and return the store with old names and key collision flags."""
    ws = Workspace(spark, data_dir)
    store = ws.store_copy()
    colliding_keys = restate.rename_places(store, ws.catalogs, ws.reports).selectExpr(
        *FACT_KEY
    )
    renamed_facts = store.read().selectExpr(
        *STORED_FACT_SCHEMA, f"{restate.OLD_PLACENAME} AS old_placename"
    )
    return flag_matching_keys(renamed_facts, Lookup.of(colliding_keys), "clash")


def restate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the draft catalogs' names, default levels and units to stored facts, and return them with their codes."""
    ws = Workspace(spark, data_dir)
    store = ws.store_copy()
    catalog_updates, rejected_entries = validate_entries(
        ws["catalog_lines"], PARAMETERS, LEVELS
    )
    ws.reports.write("refused_entries", rejected_entries)
    restate.Restatement(store, ws["parameter_catalog"], ws["level_catalog"]).apply(
        catalog_updates
    )
    return store.read().selectExpr(
        *STORED_FACT_SCHEMA, f"{restate.RESTATED_CODE} AS code"
    )
