"""Backfill source columns that were skipped because they had no catalog entry."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.functions.names import FILE_FOLDER, FILE_TABLE, FileKind
from skyferry.functions.sql import string_array
from skyferry.operators.lookup import Lookup, expected_count_expr, join_lookup
from skyferry.operators.relational import union_all
from skyferry.operators.staging import staged_files_glob
from skyferry.plans.extract import Extraction
from skyferry.plans.migrate import Conversion
from skyferry.schemas import FACT_SCHEMA
from skyferry.settings import DEFAULTS, Settings
from skyferry.sources.archive import Source
from skyferry.sources.scratch import checkpoint
from skyferry.sources.spools import spools_to_facts, staged_spools
from skyferry.sources.store import FactStore, Reports, add_audit_columns
from skyferry.sources.text_reader import TextFolder


def migrate_parameters(
    source: Source,
    catalogs: Catalogs,
    parameters: DataFrame,
    staging_dir: str,
    store: FactStore,
    reports: Reports,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Backfill all years of the columns named by the catalog rows in ``parameters``, staging files in ``staging_dir``.

    The spools contain every column, since deduplication depends on all of them. The load files contain both existing
    and new parameters, but only the new ones are loaded. Returns their facts with table_name and an ``added`` flag,
    which is false if the key was already stored. Skipped and rejected tables go to the ``rejected_tables`` report.
    """
    spools, load_files = (
        TextFolder(store.spark, f"{staging_dir}/{kind}", kind) for kind in FileKind
    )
    extraction_results = Extraction(
        source, catalogs, spools, reports, replace(settings, row_filter=None)
    ).all_models()
    conversion = Conversion(
        _spool_lines(spools, catalogs.models),
        catalogs.with_more_parameters(parameters),
        settings,
    )
    skipped_tables = extraction_results.where("status != 'extracted'").selectExpr(
        "table_name", "status AS reason"
    )
    reports.write(
        "rejected_tables",
        union_all(skipped_tables, conversion.rejected().drop("file_path")),
    )
    conversion.write_load_files(load_files)

    # Load files have no parameter codes, and a new parameter may share its name and level with an existing one.
    new_catalogs = catalogs.with_parameters(parameters)
    new_parameter_names = [
        name
        for (name,) in new_catalogs.parameters.select("value_parameter")
        .dropna()
        .distinct()
        .collect()
    ]
    # Only spools with a new column produce facts to load, so skip rereading the files of models without one.
    files_with_new_columns = conversion.files.rows.where(
        f"arrays_overlap(columns, {string_array(new_catalogs.codes)})"
    )
    files = Lookup.of(files_with_new_columns, f"collect_set({FILE_FOLDER}) AS models")
    models = files.measures["models"]
    staged_files = conversion.read_back(load_files, new_parameter_names, models)
    staged_facts = staged_files.facts().join(
        new_catalogs.parameters, "value_parameter", "semi"
    )
    lines = _spool_lines(spools, models)
    matching_lines = join_lookup(
        lines,
        files.select("file_path", expected_count_expr("data_lines")),
        ["file_path"],
        "semi",
    )
    new_column_facts = checkpoint(
        spools_to_facts(matching_lines, files, new_catalogs, settings).select(
            "file_path", *FACT_SCHEMA
        )
    )
    matching_facts = staged_facts.select("file_path", *FACT_SCHEMA).intersectAll(
        new_column_facts
    )
    facts = checkpoint(
        matching_facts.selectExpr(f"{FILE_TABLE} AS table_name", *FACT_SCHEMA)
    )
    flagged_facts = store.mark_new(facts, new_parameter_names).withColumnRenamed(
        "is_new", "added"
    )
    store.append(add_audit_columns(flagged_facts.where("added"), origin="table_name"))
    return flagged_facts


def _spool_lines(spools: TextFolder, models: Sequence[str]) -> DataFrame:
    return staged_spools(
        spools.read_lines(staged_files_glob(FileKind.SPOOL, models), numbered=False),
        models,
    )
