"""Input tables and output directory for a single query."""

from functools import cached_property

from pyspark.sql import DataFrame

from skyferry.functions.names import FileKind
from skyferry.operators.normalize import Normalization
from skyferry.operators.staging import list_staged_files, staged_files_glob
from skyferry.settings import OUTPUT_DIR
from skyferry.sources.archive import Archive
from skyferry.sources.load_files import LoadFiles
from skyferry.sources.scratch import scratch_path
from skyferry.sources.spools import staged_spools
from skyferry.sources.store import FactStore, Reports
from skyferry.sources.text_reader import LineTable, TextFolder
from skyferry.sources.text_writer import write_lines_as_files

LINE_TABLES = {FileKind.SPOOL: "spool_lines", FileKind.LOAD: "load_lines"}


class Workspace(Archive):
    """An input archive plus the reports, text folders and store that a query writes under ``output``."""

    @cached_property
    def output(self) -> str:
        """The output directory: ``spark.skyferry.outputDir`` if set, else a new scratch directory on shared storage."""
        return self.spark.conf.get(OUTPUT_DIR, "").rstrip("/") or scratch_path(
            self.spark, "job"
        )

    @cached_property
    def reports(self) -> Reports:
        return Reports(f"{self.output}/reports")

    def empty_store(self) -> FactStore:
        return FactStore(self.spark, f"{self.output}/store")

    def store_copy(self) -> FactStore:
        """Return a copy-on-write store initialized from ``stored_facts``. A year is copied only when modified.

        If an earlier query already initialized such a store in ``output``, it is reused in its current state.
        """
        store = self.empty_store()
        if not store.started_as(self.path("stored_facts")):
            store.adopt(self.path("stored_facts"))
        return store

    def text_folder(self, label: str) -> TextFolder:
        return TextFolder(self.spark, f"{self.output}/{label}", label)

    def unpacked(self, kind: FileKind, keep_numbers: bool = True) -> TextFolder:
        """Extract the archived spools or load files to their folders as text files, including unrecognized files."""
        folder = self.text_folder(kind)
        write_lines_as_files(folder, self[LINE_TABLES[kind]], keep_numbers)
        return folder

    def spools_on_disk(self, with_line_numbers: bool = True) -> DataFrame:
        pattern = staged_files_glob(FileKind.SPOOL, self.catalogs.models)
        return staged_spools(
            self.unpacked(FileKind.SPOOL).read_lines(pattern, with_line_numbers),
            self.catalogs.models,
        )

    def staged_files(self) -> DataFrame:
        return list_staged_files(
            *(LineTable(self[table]) for table in LINE_TABLES.values()),
            self.catalogs.models,
        )

    def staged_spools(self) -> DataFrame:
        return staged_spools(self["spool_lines"], self.catalogs.models)

    def staged_load_files(self) -> LoadFiles:
        return LoadFiles.staged(self["load_lines"], self.catalogs.models)

    def normalization(self) -> Normalization:
        return Normalization(self.source, self.catalogs)
