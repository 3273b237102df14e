"""Read, validate and merge the manually edited catalogs."""

from pyspark.sql import DataFrame, SparkSession

from skyferry.operators.relational import union_all
from skyferry.plans import stations
from skyferry.queries.workspace import Workspace
from skyferry.schemas import FACT_SCHEMA
from skyferry.sources.catalog_files import (
    LEVELS,
    PARAMETERS,
    PROVIDERS,
    STATIONS,
    find_catalog_errors,
    read_catalog_lines,
    read_entries,
)
from skyferry.sources.text_writer import write_lines_as_files


def read_station_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the station list into typed rows, trimming fields, padding short rows and nulling invalid fields."""
    return read_entries(_read_lines_from_disk(spark, data_dir), STATIONS).selectExpr(
        "line_no", *STATIONS.schema
    )


def read_provider_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the model-to-provider mapping file into typed rows."""
    return read_entries(_read_lines_from_disk(spark, data_dir), PROVIDERS).selectExpr(
        "line_no", *PROVIDERS.schema
    )


def read_parameter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the value and level parameter files into typed rows with names, units and default levels."""
    lines = _read_lines_from_disk(spark, data_dir)
    entries = union_all(read_entries(lines, PARAMETERS), read_entries(lines, LEVELS))
    return entries.selectExpr("file_name", "line_no", *PARAMETERS.schema)


def validate_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the draft catalog entries that would fail a migration or corrupt its output, each with its error."""
    return find_catalog_errors(Workspace(spark, data_dir)["catalog_lines"])


def merge_station_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the edited station list into the catalog, quarantining entries without a valid id or start date."""
    workspace = Workspace(spark, data_dir)
    entries = read_entries(workspace["catalog_lines"], STATIONS)
    workspace.reports.write(
        "unusable_entries", entries.where(f"NOT ({stations.IS_VALID_ENTRY})")
    )
    return workspace.reports.write(
        "station_catalog",
        stations.merge_stations(workspace["station_catalog"], entries),
    )


def backfill_station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the facts to add or delete for new stations and changed start dates in the edited station list."""
    workspace = Workspace(spark, data_dir)
    merged = stations.merge_stations(
        workspace["station_catalog"], read_entries(workspace["catalog_lines"], STATIONS)
    )
    return workspace.reports.write(
        "station_changes",
        stations.compute_station_changes(workspace.source, workspace.catalogs, merged),
    )


def apply_station_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the result of ``backfill_station_changes`` to the store, and return all facts in the updated store."""
    store = Workspace(spark, data_dir).store_copy()
    stations.apply_station_changes(store, backfill_station_changes(spark, data_dir))
    return store.read().selectExpr(*FACT_SCHEMA, "change IS NOT NULL AS backfilled")


def _read_lines_from_disk(spark: SparkSession, data_dir: str) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    files = workspace.text_folder("catalogs")
    write_lines_as_files(
        files,
        workspace["catalog_lines"].selectExpr(
            "'catalogs/' || file_name AS file_path", "line_no", "line"
        ),
    )
    return read_catalog_lines(spark, files.folder.path)
