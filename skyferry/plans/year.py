"""End-to-end migration of one year: from the source through spools and load files into the store."""

from dataclasses import replace

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.functions.names import FileKind
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import aggregate, sum_by_key
from skyferry.operators.screening import IS_ACCEPTED
from skyferry.operators.staging import staged_files_glob
from skyferry.plans.extract import Extraction
from skyferry.plans.migrate import Conversion
from skyferry.settings import DEFAULTS, Settings
from skyferry.sources.archive import Source
from skyferry.sources.scratch import checkpoint
from skyferry.sources.spools import staged_spools
from skyferry.sources.store import FactStore, Reports, add_audit_columns
from skyferry.sources.table import WriteTransaction
from skyferry.sources.text_reader import TextFolder


def migrate_year(
    source: Source,
    catalogs: Catalogs,
    year: int,
    staging_dir: str,
    store: FactStore,
    reports: Reports,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Extract, convert and load one year of source rows. Each stage reads the files written by the previous stage.

    Files are staged under ``<staging_dir>/<year>``. Each table's year is loaded once, so a rerun adds only tables
    that were previously unreadable or rejected. Use ``reload_year`` to reload the others.

    The ``load_check`` report reconciles each load file's fact count with the store. Writes and returns
    the ``table_outcomes`` report, with each table's status, rows_written and fact_count.
    """
    catalogs.check()
    spools, load_files = (
        TextFolder(store.spark, f"{staging_dir}/{year}/{kind}", kind)
        for kind in FileKind
    )
    extraction_results = Extraction(
        source,
        catalogs,
        spools,
        reports,
        replace(settings, row_filter=f"aar = {year:d}"),
    ).all_models()

    lines = spools.read_lines(
        staged_files_glob(FileKind.SPOOL, catalogs.models), numbered=False
    )
    conversion = Conversion(staged_spools(lines, catalogs.models), catalogs, settings)
    conversion.write_load_files(load_files)

    staged = conversion.read_back(load_files)
    origin_expr = f"'{year}/' || file_path"

    def count_stored_facts() -> DataFrame:
        # Hour 24 of 31 December has a valid time in the next year.
        facts = store.read([year, year + 1]).where(f"startswith(origin, '{year}/')")
        return aggregate(facts, ["origin"], "count(*) AS stored_count")

    transaction, facts = WriteTransaction(
        f"year-{year}", store.last_step(f"year-{year}") + 1
    ), add_audit_columns(staged.facts(), origin_expr)
    if transaction.number:
        # Check keys as well as origins: later writes may have replaced a file's facts under a different origin.
        pending_facts = checkpoint(
            join_lookup(facts, Lookup.of(count_stored_facts()), ["origin"], "anti")
        )
        facts = store.mark_new(pending_facts).where("is_new")
    if not transaction.number or not facts.isEmpty():
        store.append(facts, transaction)

    reconciliation = sum_by_key(
        ["origin"],
        staged.files.rows.selectExpr(f"{origin_expr} AS origin", "fact_count"),
        count_stored_facts(),
    )
    reconciliation = reports.write(
        "load_check", reconciliation.selectExpr("*", "fact_count = stored_count AS ok")
    )

    conversion_results = conversion.files.rows.selectExpr(
        "table_name",
        f"{origin_expr} AS origin",
        f"IF({IS_ACCEPTED}, 'loaded', status) AS outcome",
    )
    outcomes = extraction_results.join(
        conversion_results.join(reconciliation, "origin", "left"), "table_name", "left"
    ).selectExpr(
        "table_name",
        """CASE WHEN status != 'extracted' THEN status
                WHEN NOT ok THEN 'incomplete' ELSE coalesce(outcome, 'no_rows') END AS status""",
        "rows_written",
        "coalesce(stored_count, 0) AS fact_count",
    )
    return reports.write("table_outcomes", outcomes)
