"""Streaming queries. Each replays its input in two batches, stopping and restarting the job in between."""

from pyspark.sql import DataFrame, SparkSession

from skyferry.queries.workspace import Workspace
from skyferry.streaming.ingest import LoadUpsert, RowNormalizer, SpoolIngest
from skyferry.streaming.monitor import (
    LoadConfirmation,
    LoadProgress,
    LoadSessions,
    RunCompleteness,
)
from skyferry.streaming.replay import replay


def stream_spool_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert and load spools as they arrive, and return the resulting store."""
    ws = Workspace(spark, data_dir)
    return replay(SpoolIngest(spark, ws.output, ws.catalogs), ws["spool_lines"])


def stream_load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming load files into a table of current values, handling reissued and late-arriving files."""
    ws = Workspace(spark, data_dir)
    return replay(LoadUpsert(spark, ws.output, ws.catalogs), ws["load_lines"])


def stream_normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize incoming source rows into facts, quarantining invalid rows instead of rejecting whole tables."""
    ws = Workspace(spark, data_dir)
    return replay(
        RowNormalizer(spark, ws.output, ws["source_columns"], ws.catalogs),
        ws["forecast_rows"],
    )


def stream_load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor migration progress by counting the facts stored per provider and hour."""
    ws = Workspace(spark, data_dir)
    return replay(
        LoadProgress(spark, ws.output),
        ws["stored_facts"].select("dataprovider", "valid_from", "stored_at"),
    )


def stream_load_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize store writes per provider and place to detect reloads and interrupted loads."""
    ws = Workspace(spark, data_dir)
    return replay(
        LoadSessions(spark, ws.output),
        ws["stored_facts"].select(
            "dataprovider", "namespace", "placename", "stored_at"
        ),
    )


def stream_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the completeness of each forecast run in the source and flag incomplete runs."""
    ws = Workspace(spark, data_dir)
    return replay(RunCompleteness(spark, ws.output), ws["forecast_rows"])


def stream_confirm_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the streams of staged facts and store writes to find load files that were not stored in time."""
    ws = Workspace(spark, data_dir)
    return replay(
        LoadConfirmation(spark, ws.output, ws.catalogs),
        ws["load_lines"],
        ws["stored_facts"],
    )
