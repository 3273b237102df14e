"""Migration: convert spools to load files and load their facts into the store."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.functions.names import FileKind, counterpart_path
from skyferry.functions.sql import literal
from skyferry.functions.times import format_utc_time
from skyferry.operators.lookup import Lookup, expected_count_expr, join_lookup
from skyferry.operators.relational import add_columns_without_inlining, sum_by_key
from skyferry.operators.screening import IS_ACCEPTED
from skyferry.operators.staging import find_models_without_files, staged_files_glob
from skyferry.schemas import FACT_SCHEMA, KEY_HEADER
from skyferry.settings import DEFAULTS, Settings
from skyferry.sources.editions import starting_sink
from skyferry.sources.filesystem import glob_escape
from skyferry.sources.load_files import (
    FACT_FIELDS,
    HEADER_LINE,
    LoadFiles,
    format_line_expr,
    prefilter_by_parameters,
)
from skyferry.sources.scratch import checkpoint
from skyferry.sources.spools import (
    spool_rows_to_facts,
    parse_spool_rows_with_context,
    validate_spools,
    staged_spools,
)
from skyferry.sources.store import FactStore, Reports, add_audit_columns
from skyferry.sources.text_reader import LineSource, TextFolder
from skyferry.sources.text_writer import write_snapshot

_MAX_FACTS_EXPR = f"data_lines * (size(columns) - {len(KEY_HEADER)})"


class Conversion:
    """Validate spools once and convert them. ``files`` has each spool's status; ``facts`` covers accepted spools."""

    def __init__(
        self, lines: DataFrame, catalogs: Catalogs, settings: Settings = DEFAULTS
    ):
        catalogs.check()
        self.settings = settings
        self._catalogs = catalogs
        self._load_file_names = staged_files_glob(FileKind.LOAD, catalogs.models)
        self.files = Lookup.of(validate_spools(lines, catalogs, settings))
        self._rows = parse_spool_rows_with_context(
            lines, self.files, catalogs, settings
        )

    @property
    def facts(self) -> DataFrame:
        return spool_rows_to_facts(
            self._rows, self._catalogs, self.settings
        ).selectExpr("file_path", *FACT_SCHEMA)

    def save_facts(self) -> None:
        """Checkpoint the parsed rows, one per spool line, for jobs that use the facts more than once."""
        self._rows = checkpoint(self._rows)

    def rejected(self) -> DataFrame:
        return self.files.rows.where(f"NOT {IS_ACCEPTED}").selectExpr(
            "file_path", "table_name", "status AS reason"
        )

    def write_load_files(self, load_files: TextFolder) -> None:
        """Publish a snapshot with one load file per accepted spool, under the same batch, model and name.

        Any existing load file of a rejected spool is dropped from the snapshot. The files of spools outside this
        conversion are unchanged. If the job fails, the previous snapshot remains current and intact.
        """
        files = self.files.select(
            "* EXCEPT (file_path)",
            "file_path AS spool",
            f"{counterpart_path(FileKind.LOAD)} AS file_path",
            f"{literal(self.settings.namespace)} AS namespace",
        )
        line_count_expr = f"{_MAX_FACTS_EXPR} AS line_count"
        write_snapshot(
            load_files,
            files.where(IS_ACCEPTED).select(
                "spool", "file_path", f"{HEADER_LINE} AS header", line_count_expr
            ),
            self._fact_lines(),
            ["spool"],
            withdrawn=files.rows.where(f"NOT {IS_ACCEPTED}").selectExpr(
                "file_path", "status AS reason"
            ),
        )

    def read_back(
        self,
        load_files: TextFolder,
        parameters: Sequence[str] | None = None,
        models: Sequence[str] | None = None,
    ) -> LoadFiles:
        """Read the load files of the accepted spools from disk, keyed by spool path.

        If ``parameters`` is given, facts for other parameters are validated but may be omitted and not counted.
        If ``models`` is given, the files of other models are not opened.
        """
        spools = self.files.where(IS_ACCEPTED).select(
            "file_path AS spool",
            f"{counterpart_path(FileKind.LOAD)} AS file_path",
            expected_count_expr(_MAX_FACTS_EXPR),
        )
        file_glob = (
            self._load_file_names
            if models is None
            else staged_files_glob(FileKind.LOAD, models)
        )
        lines = load_files.read_lines(file_glob, numbered=False)
        if parameters is not None:
            lines = prefilter_by_parameters(lines, parameters)
        lines = join_lookup(lines, spools, ["file_path"])
        return LoadFiles(
            lines.selectExpr("spool AS file_path", "line_no", "line", "modified_at")
        )

    def _fact_lines(self) -> DataFrame:
        """Format facts as load file lines. Timestamps are formatted once per spool line, as its facts share them."""
        formatted_rows = add_columns_without_inlining(
            self._rows,
            f"{format_utc_time('reference_time')} AS issued",
            f"{format_utc_time('valid_time')} AS due",
        )
        line_expr = format_line_expr(
            FACT_FIELDS, reference_time="issued", valid_from="due", valid_to="due"
        )
        return spool_rows_to_facts(
            formatted_rows, self._catalogs, self.settings
        ).selectExpr("file_path AS spool", f"{line_expr} AS line")


@dataclass(frozen=True)
class Migration:
    """Convert staged spools into load files and, unless it is a dry run, append their new facts to the store.

    Every entry point writes and returns the ``migration`` report, with one row per spool: file_path,
    table_name, status ('loaded', 'dry_run' or the rejection reason), fact_count and added_count. Facts whose
    key is already in the store are skipped, so reruns are idempotent.
    """

    spools: LineSource
    catalogs: Catalogs
    load_files: TextFolder
    store: FactStore
    reports: Reports
    settings: Settings = DEFAULTS
    dry_run: bool = True

    def spool(self, file_path: str) -> DataFrame:
        lines = self.spools.read_lines(
            glob_escape("/".join(file_path.split("/")[1:][-2:])), numbered=False
        )
        return self._migrate(lines.where(f"file_path = {literal(file_path)}"))

    def model(self, name: str) -> DataFrame:
        return self.models([name])

    def models(self, names: Sequence[str]) -> DataFrame:
        """Migrate the given models. Those with no staged spool are listed in the ``models_without_spools`` report."""
        lines = self.spools.read_lines(
            staged_files_glob(FileKind.SPOOL, names), numbered=False
        )
        outcomes = self._migrate(staged_spools(lines, names))
        self.reports.write(
            "models_without_spools", find_models_without_files(outcomes, names)
        )
        return outcomes

    def all_models(self) -> DataFrame:
        self.catalogs.check()
        return self.models(self.catalogs.models)

    def _migrate(self, lines: DataFrame) -> DataFrame:
        with starting_sink(lines.sparkSession):
            conversion = Conversion(lines, self.catalogs, self.settings)
            conversion.save_facts()
            conversion.write_load_files(self.load_files)
        status_expr = f"IF({IS_ACCEPTED}, '{'dry_run' if self.dry_run else 'loaded'}', status) AS status"
        files = conversion.files.rows.selectExpr("file_path", "table_name", status_expr)
        fact_counts = conversion.facts.selectExpr(
            "file_path", "1L AS fact_count", "0L AS added_count"
        )
        added_counts = (
            [] if self.dry_run else [append_new_facts(self.store, conversion.facts)]
        )
        return self.reports.write(
            "migration", with_counts(files, fact_counts, *added_counts)
        )


def append_new_facts(
    store: FactStore, facts: DataFrame, groups_known: bool = False
) -> DataFrame:
    """Append materialized facts whose key is not in the store. Returns file_path and an added_count of 1 for each."""
    new_facts = add_audit_columns(
        store.mark_new(facts).where("is_new"), origin="file_path"
    )
    store.replace(new_facts, partitions=(), groups_known=groups_known)
    return store.last_written().selectExpr("origin AS file_path", "1L AS added_count")


def with_counts(files: DataFrame, *count_dfs: DataFrame) -> DataFrame:
    """Sum the columns of ``count_dfs`` by file_path and left join the totals to ``files``, filling nulls with 0."""
    return files.join(
        sum_by_key(["file_path"], *count_dfs), "file_path", "left"
    ).fillna(0)
