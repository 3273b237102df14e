"""A migration that can be interrupted and resumed at any point, loading every spool exactly once."""

import math

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import aggregate
from skyferry.operators.screening import IS_ACCEPTED
from skyferry.plans.migrate import Conversion
from skyferry.settings import DEFAULTS, Settings
from skyferry.sources.scratch import materialize
from skyferry.sources.spools import staged_spools
from skyferry.sources.store import FactStore, add_audit_columns
from skyferry.sources.table import WriteTransaction, Table

LEDGER_SCHEMA = {
    "file_path": "string",
    "status": "string",
    "finished_in": "int",
    "wave": "int",
}

_WRITER_ID = "resumable-migration"


class ResumableMigration:
    """Load spools in numbered batches (waves), tracking processed files in a ledger table alongside the store.

    Each batch writes its files to the ledger before writing its facts to the store. The store commits the facts
    and batch number atomically, and ledger rows for uncommitted batches are ignored. An interruption therefore
    leaves each file either fully processed or unprocessed, and readers never see a partially loaded file.
    """

    def __init__(
        self,
        store: FactStore,
        catalogs: Catalogs,
        settings: Settings = DEFAULTS,
        files_per_wave: int = 5_000,
    ):
        self.store = store
        self.catalogs = catalogs
        self.settings = settings
        self.files_per_wave = files_per_wave
        self._ledger = Table(
            store.spark, store.folder / "ledger", LEDGER_SCHEMA, partition_by="wave"
        )

    def finished(self) -> DataFrame:
        """Return the file_path, status and 1-based run number of each processed file."""
        return self._ledger.read(range(self.store.last_step(_WRITER_ID) + 1)).drop(
            "wave"
        )

    def run(self, spool_lines: DataFrame) -> None:
        """Migrate every staged spool that has not been processed yet."""
        self.catalogs.check()
        processed_files = Lookup.of(
            self.finished(), "coalesce(max(finished_in), 0) AS runs"
        )
        lines = join_lookup(
            staged_spools(spool_lines, self.catalogs.models),
            processed_files,
            ["file_path"],
            "anti",
        )
        num_batches = math.ceil(
            lines.select("file_path").distinct().count() / self.files_per_wave
        )
        lines = lines.selectExpr(
            "*", f"pmod(xxhash64(file_path), {max(num_batches, 1)}) AS wave"
        )
        if num_batches > 1:
            lines = materialize(lines, "wave")
        for batch_index in range(num_batches):
            self._settle(
                lines.where(f"wave = {batch_index}"),
                run=processed_files.measures["runs"] + 1,
            )

    def outcomes(self) -> DataFrame:
        """Return each processed file with the count and value sum of its stored facts."""
        file_totals = aggregate(
            self.store.read(),
            ["origin AS file_path"],
            "count(*) AS facts",
            "sum(value) AS value_sum",
        )
        return (
            self.finished()
            .join(file_totals, "file_path", "left")
            .selectExpr(
                "file_path",
                "status",
                "coalesce(facts, 0) AS fact_count",
                "value_sum",
                "finished_in",
            )
        )

    def _settle(self, lines: DataFrame, run: int) -> None:
        transaction = WriteTransaction(_WRITER_ID, self.store.last_step(_WRITER_ID) + 1)
        conversion = Conversion(lines, self.catalogs, self.settings)
        ledger_entries = conversion.files.rows.selectExpr(
            "file_path",
            f"IF({IS_ACCEPTED}, 'loaded', status) AS status",
            f"{run} AS finished_in",
            f"{transaction.number} AS wave",
        )
        self._ledger.replace(ledger_entries, partitions=[transaction.number])
        self.store.append(
            add_audit_columns(conversion.facts, origin="file_path"), transaction
        )
