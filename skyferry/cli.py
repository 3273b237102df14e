"""The command line. Each command is a function of a deployment and its arguments that returns rows to show."""

import argparse
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skyferry.deployment import Deployment
from skyferry.functions.names import FileKind, is_staged_file
from skyferry.operators.lookup import Lookup
from skyferry.operators.normalize import Normalization
from skyferry.operators.staging import audit_files, list_staged_files, staged_files_glob
from skyferry.plans import maintain
from skyferry.plans.database_load import load_into_database, read_loaded_facts
from skyferry.plans.export import export_in_units
from skyferry.plans.extract import Extraction
from skyferry.plans.migrate import Migration
from skyferry.plans.replay import Replay
from skyferry.plans.resume import ResumableMigration
from skyferry.plans.verify import Verification
from skyferry.queries.index import all_queries
from skyferry.session import build_session
from skyferry.settings import OUTPUT_DIR
from skyferry.sources.archive import SourceCopy
from skyferry.sources.catalog_files import validate_catalog_lines, read_catalog_lines
from skyferry.sources.load_files import LoadFiles, export_facts, summarize_export
from skyferry.sources.scratch import materialize, temporary_scratch
from skyferry.sources.text_reader import TextFolder
from skyferry.streaming.ingest import SpoolIngest

MAX_DISPLAY_ROWS = 50

FILTER_OPTIONS = {
    "--models": {"nargs": "+", "help": "only these models; by default all"},
    "--table": {"help": "only this table"},
    "--spool": {"help": "only this spool"},
    "--failed": {
        "action": "store_true",
        "help": "only the tables that could not be read for this batch before",
    },
}


class ChecksFailed(Exception):
    """A check found something wrong; ``rows`` tell what."""

    def __init__(self, rows: DataFrame):
        super().__init__()
        self.rows = rows


def check_catalogs(site: Deployment, _: Namespace) -> DataFrame:
    """Find the faults in the catalog files."""
    return _require_no_errors(
        validate_catalog_lines(read_catalog_lines(site.spark, site.config["catalogs"]))
    )


def extract(site: Deployment, arguments: Namespace) -> DataFrame:
    """Write the source's tables as a batch of spools, carrying on past those that cannot be read."""
    job = Extraction(
        site.source,
        site.catalogs,
        site.spools(arguments.batch),
        site.reports,
        site.settings,
    )
    if arguments.failed:
        outcomes = job.failed_tables()
    else:
        outcomes = (
            job.table(arguments.table)
            if arguments.table
            else job.models(_resolve_models(site, arguments))
        )
    if not outcomes.where("status = 'failed'").isEmpty():
        raise ChecksFailed(_count_by_status(outcomes))
    return _count_by_status(outcomes)


def migrate(site: Deployment, arguments: Namespace) -> DataFrame:
    """Convert spools into load files and, with --load, add their new facts to the store."""
    job = Migration(
        site.spools(),
        site.catalogs,
        site.load_files,
        site.store,
        site.reports,
        site.settings,
        not arguments.load,
    )
    return _count_by_status(
        job.spool(arguments.spool)
        if arguments.spool
        else job.models(_resolve_models(site, arguments))
    )


def resume(site: Deployment, _: Namespace) -> DataFrame:
    """Load every spool that no earlier run of this command has finished."""
    job = ResumableMigration(site.store, site.catalogs, site.settings)
    job.run(
        site.spools().read_lines(
            staged_files_glob(FileKind.SPOOL, site.catalogs.models), numbered=False
        )
    )
    return _count_by_status(job.finished())


def watch(site: Deployment, arguments: Namespace) -> DataFrame:
    """Load the spools that have appeared since this command last ran and, with --every, keep doing so."""
    job = SpoolIngest(
        site.spark,
        site.store.folder / "watch",
        site.catalogs,
        site.settings,
        site.store,
    )
    job.start(inbox=site.spools(), interval=arguments.every).awaitTermination()
    return job.rejected.read()


def list_load_files(site: Deployment, arguments: Namespace) -> DataFrame:
    """Tell where the load files of the current edition lie, for a loader other than this one."""
    models = _resolve_models(site, arguments)
    return site.load_files.list_files(staged_files_glob(FileKind.LOAD, models)).where(
        is_staged_file(FileKind.LOAD, models)
    )


def replay(site: Deployment, arguments: Namespace) -> DataFrame:
    """Add the new facts of staged load files to the store."""
    return _count_by_status(
        Replay(site.load_files, site.catalogs, site.store, site.reports).models(
            _resolve_models(site, arguments)
        )
    )


def upsert(site: Deployment, arguments: Namespace) -> DataFrame:
    """Merge staged load files into the store, the newest file's value winning."""
    staged = _read_load_files(site, _resolve_models(site, arguments))
    maintain.upsert_facts(site.store, staged.facts())
    return _count_by_status(site.reports.write("upsert", staged.files.rows))


def load_database(site: Deployment, arguments: Namespace) -> DataFrame:
    """Bulk-load staged load files into the target database."""
    staged = _read_load_files(site, _resolve_models(site, arguments))
    return _count_by_status(
        site.reports.write(
            "database_load", load_into_database(site.target_database, staged)
        )
    )


def verify(site: Deployment, arguments: Namespace) -> DataFrame:
    """Check the store against the source by presence, counts and sampled values."""
    stored = (
        materialize(read_loaded_facts(site.target_database))
        if arguments.database
        else _read_configured_years(site)
    )
    job = Verification(site.source, stored, site.catalogs, site.reports, site.settings)
    verdict = (
        job.table(arguments.table)
        if arguments.table
        else job.models(_resolve_models(site, arguments))
    )
    overview = verdict.summary.where("grain != 'table'")
    if not verdict.ok:
        raise ChecksFailed(overview)
    return overview


def audit(site: Deployment, arguments: Namespace) -> DataFrame:
    """Check the line counts of the staged files against the store."""
    files = list_staged_files(
        site.spools(), site.load_files, _resolve_models(site, arguments)
    )
    tables = site.reports.write(
        "file_audit",
        audit_files(files, _read_configured_years(site), site.catalogs, site.settings),
        "tablemodelname",
    )
    _require_no_errors(tables.where("NOT ok"))
    return tables


def repair(site: Deployment, _: Namespace) -> DataFrame:
    """Store anew every fact key that is missing or wrong."""
    return (
        site.reports.write(
            "repairs", maintain.repair_store(site.store, _build_normalization(site))
        )
        .groupBy("problem")
        .count()
    )


def reload_year(site: Deployment, arguments: Namespace) -> DataFrame:
    """Replace one year of the store with a fresh conversion."""
    return site.reports.write(
        "reload",
        maintain.reload_year(site.store, _build_normalization(site), arguments.year),
    )


def purge(site: Deployment, _: Namespace) -> DataFrame:
    """Delete the facts that were issued on or before their station's start."""
    return site.reports.write(
        "purge", maintain.purge_before_start(site.store, site.catalogs, site.settings)
    ).where("rows_deleted > 0")


def compact(site: Deployment, _: Namespace) -> DataFrame:
    """Rewrite the store with one row per fact key."""
    maintain.compact_store(site.store)
    return site.store.read().selectExpr(
        "sum(row_count) AS rows_before", "count(*) AS rows_after"
    )


def adopt(site: Deployment, arguments: Namespace) -> DataFrame:
    """Start the store with the facts in existing Parquet files, without copying or changing them."""
    site.store.adopt(arguments.folder)
    return site.store.read().selectExpr("count(*) AS fact_count")


def export(site: Deployment, arguments: Namespace) -> DataFrame:
    """Write the store as load files that another store can load."""
    folder = TextFolder(site.spark, arguments.folder, FileKind.LOAD)
    export_facts(folder, site.store.read())
    return site.reports.write("export", summarize_export(folder))


def deliver(site: Deployment, arguments: Namespace) -> DataFrame:
    """Write the migrated facts as a table in the given units."""
    stored = site.store.read()
    facts = export_in_units(
        stored,
        site.catalogs,
        arguments.units,
        arguments.folder,
        site.reports,
        site.settings,
    )
    return facts.groupBy("value_parameter", "value_unit").count()


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if a check found something wrong."""
    arguments = _build_parser().parse_args(argv)
    spark = build_session()
    if arguments.command == "query":
        if arguments.keep_in:
            spark.conf.set(OUTPUT_DIR, arguments.keep_in)
        _write_or_show(
            all_queries()[arguments.name](spark, arguments.data_dir), arguments.output
        )
        return 0
    with temporary_scratch(spark):
        try:
            _write_or_show(
                arguments.run(Deployment(spark, arguments.config), arguments),
                arguments.output,
            )
        except ChecksFailed as failure:
            _write_or_show(failure.rows, arguments.output)
            return 1
    return 0


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="skyferry",
        description="Migrate and verify an archive of station forecasts.",
    )
    parser.add_argument(
        "--config",
        default="migration.toml",
        help="the deployment's places and settings",
    )
    parser.add_argument(
        "--output",
        help="write the result as Parquet to this new folder instead of showing it",
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run: Callable[[Deployment, Namespace], DataFrame], *selectors: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        subparser.set_defaults(run=run)
        selection = subparser.add_mutually_exclusive_group()
        for selector in selectors:
            selection.add_argument(selector, **FILTER_OPTIONS[selector])
        return subparser

    command(check_catalogs)
    command(extract, "--models", "--table", "--failed").add_argument(
        "batch", help="the folder below the spools that this run fills"
    )
    command(migrate, "--models", "--spool").add_argument(
        "--load", action="store_true", help="without this, a dry run"
    )
    command(verify, "--models", "--table").add_argument(
        "--database", action="store_true", help="the target database"
    )
    command(watch).add_argument("--every", help="an interval such as '5 minutes'")
    command(reload_year).add_argument("year", type=int)
    for run in (list_load_files, replay, upsert, load_database, audit):
        command(run, "--models")
    for run in (adopt, export):
        command(run).add_argument("folder")
    delivery = command(deliver)
    delivery.add_argument("folder")
    delivery.add_argument(
        "units",
        nargs="+",
        help="the wanted units; of two that a value can reach, the first",
    )
    for run in (resume, repair, purge, compact):
        command(run)
    query = commands.add_parser(
        "query", help="Run a query on a folder of Parquet tables."
    )
    query.add_argument("name", choices=sorted(all_queries()), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--keep-in",
        help="a folder for the reports, files, models and store that the query writes",
    )
    return parser


def _resolve_models(site: Deployment, arguments: Namespace) -> list[str]:
    return arguments.models or site.catalogs.models


def _read_load_files(site: Deployment, models: Sequence[str]) -> LoadFiles:
    return LoadFiles.staged(
        site.load_files.read_lines(staged_files_glob(FileKind.LOAD, models)), models
    )


def _read_configured_years(site: Deployment) -> DataFrame:
    return site.store.read(range(site.settings.first_year, site.settings.last_year + 1))


def _build_normalization(site: Deployment) -> Normalization:
    tables = Lookup.of(site.source.columns.select("table_name").distinct())
    return Normalization(
        SourceCopy(site.source.read(tables), site.source.columns),
        site.catalogs,
        site.settings,
    )


def _count_by_status(outcomes: DataFrame) -> DataFrame:
    return outcomes.groupBy("status").count().orderBy("status")


def _require_no_errors(faults: DataFrame) -> DataFrame:
    if not faults.isEmpty():
        raise ChecksFailed(faults)
    return faults
