"""Streaming ingestion of spools, load files and source rows."""

from pyspark.sql import DataFrame, SparkSession

from skyferry.catalogs import Catalogs
from skyferry.functions.sql import quoted
from skyferry.functions.times import TIME_ERROR, VALID_YEAR
from skyferry.operators.columns import add_source_prefix, strip_source_prefix
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.normalize import (
    ROW_CONTEXT_COLUMNS,
    TABLE_CONTEXT_COLUMNS,
    catalogued_columns,
    cells_to_facts,
    attach_row_context,
    unpivot,
)
from skyferry.operators.relational import aggregate
from skyferry.operators.screening import (
    TABLE_NAME_ERROR_EXPR,
    attach_table_metadata,
    get_table_layouts,
)
from skyferry.plans.migrate import Conversion
from skyferry.schemas import FACT_SCHEMA, PLACE_KEY, SOURCE_ROW_SCHEMA
from skyferry.settings import DEFAULTS, Settings
from skyferry.sources.load_files import LoadFiles, newest_per_key
from skyferry.sources.scratch import checkpoint
from skyferry.sources.spools import staged_spools
from skyferry.sources.store import FactStore, add_audit_columns
from skyferry.sources.table import WriteTransaction, Table
from skyferry.streaming.job import StreamJob, append_delta

REJECTED_FILE_SCHEMA = {"file_path": "string", "reason": "string"}
CURRENT_VALUE_SCHEMA = {
    **FACT_SCHEMA,
    "file_path": "string",
    "modified_at": "timestamp_ntz",
    "line_no": "bigint",
}


def record_rejected(
    table: Table, rejected_df: DataFrame, step: WriteTransaction
) -> None:
    """Append only rejections not already recorded, since an inbox reports its empty files in every micro-batch."""
    table.append(
        rejected_df.join(table.read(), list(REJECTED_FILE_SCHEMA), "anti"), step
    )


class SpoolIngest(StreamJob):
    """Convert incoming spools. Each file's facts are written to ``store`` atomically; bad files go to ``rejected``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        catalogs: Catalogs,
        settings: Settings = DEFAULTS,
        store: FactStore | None = None,
    ):
        super().__init__(spark, folder)
        catalogs.check()
        self.catalogs = catalogs
        self.settings = settings
        self.store = store or FactStore(spark, f"{self.folder}/store")
        self.rejected = self.table("rejected", REJECTED_FILE_SCHEMA)

    def apply(self, batch: DataFrame, step: WriteTransaction) -> None:
        conversion = Conversion(
            staged_spools(batch, self.catalogs.models), self.catalogs, self.settings
        )
        self.store.append(add_audit_columns(conversion.facts, origin="file_path"), step)
        record_rejected(self.rejected, conversion.rejected(), step)

    def result(self) -> DataFrame:
        return self.store.read().selectExpr("origin AS file_path", *FACT_SCHEMA)


class LoadUpsert(StreamJob):
    """Upsert facts by key, keeping the latest file's value. A late-arriving older file only inserts new keys.

    Each micro-batch is deduplicated and appended to ``values``; ``result`` then deduplicates across all batches.
    """

    def __init__(self, spark: SparkSession, folder: str, catalogs: Catalogs):
        super().__init__(spark, folder)
        self.models = catalogs.models
        self.values = self.table("values", CURRENT_VALUE_SCHEMA, VALID_YEAR, PLACE_KEY)
        self.rejected = self.table("rejected", REJECTED_FILE_SCHEMA)

    def apply(self, batch: DataFrame, step: WriteTransaction) -> None:
        load_files = LoadFiles.staged(batch, self.models)
        append_delta(
            self.values, newest_per_key(load_files.facts()), newest_per_key, step
        )
        record_rejected(self.rejected, load_files.rejected(), step)

    def result(self) -> DataFrame:
        return (
            newest_per_key(self.values.read())
            .select(*CURRENT_VALUE_SCHEMA)
            .drop("line_no")
        )


class RowNormalizer(StreamJob):
    """Normalize incoming source rows into facts.

    A stream cannot retract facts already written for a table, so an invalid time sends only the affected row to
    ``quarantine``. Identical rows are deduplicated no matter how far apart they arrive, which requires one state
    entry per distinct row: use the RocksDB state store, as ``skyferry.session`` does.
    """

    keeps_state = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: DataFrame,
        catalogs: Catalogs,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, folder)
        catalogs.check()
        self.catalogs = catalogs
        self.settings = settings
        self.layouts = Lookup.of(get_table_layouts(columns))
        self.store = FactStore(spark, f"{self.folder}/store")
        self.quarantine = self.table(
            "quarantine", {**SOURCE_ROW_SCHEMA, "reason": "string"}
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Deduplicate the stream, emitting each row only in the first micro-batch that contains it.

        Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a heavily repeated
        row does not cause skew. ``current_timestamp()`` is the batch timestamp, which is unchanged on replay.
        """
        stream_df = add_source_prefix(stream_df)
        self.quarantine.schema = dict(
            strip_source_prefix(stream_df.selectExpr("*", "'' AS reason")).dtypes
        )
        timestamped_df = stream_df.selectExpr("*", "current_timestamp() AS batch_time")
        distinct_df = aggregate(
            timestamped_df,
            map(quoted, stream_df.columns),
            "min(batch_time) = max(batch_time) AS is_new",
        )
        return distinct_df.where("is_new").drop("is_new")

    def apply(self, batch: DataFrame, step: WriteTransaction) -> None:
        reason_expr = f"coalesce({TABLE_NAME_ERROR_EXPR}, IF(header_ok, NULL, 'bad_header'), {TIME_ERROR}) AS reason"
        enriched_df = attach_table_metadata(
            join_lookup(checkpoint(batch), self.layouts, ["table_name"], "left"),
            self.catalogs,
        )
        checked_df = enriched_df.selectExpr(
            *map(quoted, batch.columns), *TABLE_CONTEXT_COLUMNS, reason_expr
        )
        valid_df = attach_row_context(
            checked_df.where("reason IS NULL"), self.catalogs, self.settings
        )
        cells_df = unpivot(
            valid_df,
            ["table_name", *ROW_CONTEXT_COLUMNS],
            catalogued_columns(batch, self.catalogs),
        )
        self.store.append(
            add_audit_columns(
                cells_to_facts(cells_df, self.catalogs, self.settings),
                origin="table_name",
            ),
            step,
        )
        self.quarantine.append(
            strip_source_prefix(
                checked_df.where("reason IS NOT NULL").drop(*TABLE_CONTEXT_COLUMNS)
            ),
            step,
        )

    def result(self) -> DataFrame:
        return self.store.read().selectExpr("origin AS table_name", *FACT_SCHEMA)
