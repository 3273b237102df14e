"""Queries that read, validate and write the text files staged between the source and the store."""

from pyspark.sql import DataFrame, SparkSession

from skyferry.functions.names import MODEL, FileKind
from skyferry.operators.columns import strip_source_prefix, value_columns
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import union_all
from skyferry.operators.staging import (
    get_conversion_status,
    files_by_model,
    list_staged_files,
    staged_files_glob,
)
from skyferry.queries.workspace import Workspace
from skyferry.sources import load_files, spools


def scan_model_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the spools and load files in each model's folders with line counts, including models with no files."""
    ws = Workspace(spark, data_dir)
    folders = (ws.unpacked(kind, keep_numbers=False) for kind in FileKind)
    return files_by_model(
        list_staged_files(*folders, ws.catalogs.models), ws.catalogs.models
    )


def find_stale_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan an incremental conversion by flagging missing or stale load files per batch and table."""
    return get_conversion_status(Workspace(spark, data_dir).staged_files())


def read_spools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each staged spool value with its file's column name, quarantining lines with the wrong field count."""
    ws = Workspace(spark, data_dir)
    values, malformed_lines = spools.read_tokens(ws.spools_on_disk())
    ws.reports.write("ragged_lines", malformed_lines)
    return values


def union_spool_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the valid spools, whose schemas may differ, and write them as one typed wide table."""
    ws = Workspace(spark, data_dir)
    lines = ws.spools_on_disk()
    files = Lookup.of(spools.validate_spools(lines, ws.catalogs))
    return ws.reports.write(
        "spool_rows", spools.union_spools(lines, files, ws.catalogs)
    )


def screen_spools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each staged spool for conversion and report its first failed check, if any."""
    ws = Workspace(spark, data_dir)
    files = spools.validate_spools(ws.staged_spools(), ws.catalogs)
    return files.selectExpr("file_path", "table_name", "status", "data_lines")


def read_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse valid load files into typed facts with each file's provider and namespace, and report rejected files."""
    ws = Workspace(spark, data_dir)
    lines = ws.unpacked(FileKind.LOAD).read_lines(
        staged_files_glob(FileKind.LOAD, ws.catalogs.models)
    )
    staged_files = load_files.LoadFiles.staged(lines, ws.catalogs.models)
    ws.reports.write("rejected_load_files", staged_files.rejected())
    return staged_files.facts().drop("modified_at")


def locate_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the lines that cause staged spools and load files to fail validation, so they can be corrected."""
    ws = Workspace(spark, data_dir)
    invalid_lines = union_all(
        spools.find_invalid_spool_lines(ws.staged_spools()),
        load_files.find_invalid_load_lines(
            load_files.staged_load_files(ws["load_lines"], ws.catalogs.models)
        ),
    )
    return ws.reports.write("quarantined_lines", invalid_lines)


def write_spools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each source table as a spool in its model's folder, and return the rows read back from the files."""
    ws = Workspace(spark, data_dir)
    folder = ws.text_folder(FileKind.SPOOL)
    written_files = spools.write_spools(
        folder, ws.source.rows, ws.source.columns, spools.spool_path_expr(MODEL)
    )
    rows = spools.read_written_spools(
        folder.read_lines(), value_columns(ws.source.rows)
    )
    rows_with_table_name = join_lookup(
        rows, written_files.select("file_path", "table_name"), ["file_path"]
    )
    return strip_source_prefix(
        rows_with_table_name.selectExpr(
            "table_name", "* EXCEPT (table_name, file_path)"
        )
    )


def write_load_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as one load file per provider, namespace and place, and return a summary of the files."""
    ws = Workspace(spark, data_dir)
    folder = ws.text_folder(FileKind.LOAD)
    load_files.export_facts(folder, ws["stored_facts"])
    return load_files.summarize_export(folder)
