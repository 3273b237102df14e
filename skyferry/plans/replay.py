"""Replay previously staged load files into the store, registering their groups first."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.functions.names import FileKind
from skyferry.operators.relational import aggregate, shuffle_join
from skyferry.operators.staging import find_models_without_files, staged_files_glob
from skyferry.plans.migrate import append_new_facts, with_counts
from skyferry.schemas import FACT_SCHEMA, GROUP_SCHEMA
from skyferry.sources.load_files import IS_VALID_FILE, LoadFiles
from skyferry.sources.scratch import checkpoint
from skyferry.sources.store import GROUP_KEY_EXPRS, FactStore, Reports
from skyferry.sources.text_reader import LineSource


def register_new_groups(store: FactStore, facts: DataFrame) -> DataFrame:
    """Add the distinct new groups in ``facts`` to the store's group registry, without loading any values.

    Returns one row per new group and ``file_path`` that references it, with the corresponding ``fact_count``.
    """
    registry = store.groups
    # Without the filter, Spark may push the join below the aggregation and send all facts of a group to one task.
    group_counts = aggregate(
        facts, ["file_path", *GROUP_KEY_EXPRS], "count(*) AS fact_count"
    ).where("fact_count > 0")
    new_groups = checkpoint(
        shuffle_join(group_counts, registry.read(), GROUP_SCHEMA, "anti")
    )
    registry.append(new_groups.selectExpr(*GROUP_SCHEMA).distinct())
    return new_groups


@dataclass(frozen=True)
class Replay:
    """Ingest staged load files. Invalid files are skipped without affecting the others.

    Every entry point writes and returns the ``replay`` report, with one row per file: file_path, status
    ('loaded', 'no_header' or 'malformed_line'), fact_count, added_count and new_groups. Facts whose key is
    already in the store are skipped, so reruns are idempotent.
    """

    load_files: LineSource
    catalogs: Catalogs
    store: FactStore
    reports: Reports

    def model(self, name: str) -> DataFrame:
        return self.models([name])

    def all_models(self) -> DataFrame:
        return self.models(self.catalogs.models)

    def models(self, names: Sequence[str]) -> DataFrame:
        """Replay the given models. Those with no load file are listed in the ``models_without_load_files`` report."""
        lines = self.load_files.read_lines(
            staged_files_glob(FileKind.LOAD, names), numbered=False
        )
        staged = LoadFiles.staged(lines, names)
        self.reports.write(
            "models_without_load_files",
            find_models_without_files(staged.files.rows, names),
        )
        facts = staged.facts().selectExpr("file_path", *FACT_SCHEMA)
        new_group_counts = register_new_groups(self.store, facts).selectExpr(
            "file_path", "1L AS new_groups"
        )
        added_counts = append_new_facts(self.store, facts, groups_known=True)
        files = staged.files.rows.selectExpr(
            "file_path",
            f"IF({IS_VALID_FILE}, 'loaded', status) AS status",
            "fact_count",
        )
        return self.reports.write(
            "replay", with_counts(files, added_counts, new_group_counts)
        )
