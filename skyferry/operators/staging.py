"""List and audit staged spools and load files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.functions.names import (
    FILE_BATCH,
    FILE_FOLDER,
    FILE_TABLE,
    NUMERIC_STATION,
    FileKind,
    is_staged_file,
)
from skyferry.functions.sql import string_array
from skyferry.operators.normalize import place_name_expr
from skyferry.operators.relational import aggregate, sum_by_key, union_all
from skyferry.operators.screening import attach_table_metadata
from skyferry.operators.slices import filter_by_year_range
from skyferry.settings import DEFAULTS, Settings
from skyferry.sources.filesystem import glob_escape
from skyferry.sources.scratch import checkpoint
from skyferry.sources.text_reader import LineSource


def staged_files_glob(kind: FileKind, models: Sequence[str]) -> str:
    """Build a glob for the models' directories and staged files, so that no others are listed or opened."""
    model_pattern = f"{{{','.join(map(glob_escape, models))}}}"
    return f"{model_pattern}/{model_pattern}_*.{kind}"


def list_staged_files(
    spools: LineSource, load_files: LineSource, models: Sequence[str]
) -> DataFrame:
    """List staged files with kind ('spool' or 'load'), tablemodelname, batch, table_name, line_count and modified_at."""

    def list_files(source: LineSource, kind: FileKind) -> DataFrame:
        files = source.count_lines(staged_files_glob(kind, models)).where(
            is_staged_file(kind, models)
        )
        return files.selectExpr("*", f"'{kind.name.lower()}' AS kind")

    return union_all(
        list_files(spools, FileKind.SPOOL), list_files(load_files, FileKind.LOAD)
    ).selectExpr(
        "*",
        f"{FILE_FOLDER} AS tablemodelname",
        f"{FILE_BATCH} AS batch",
        f"{FILE_TABLE} AS table_name",
    )


def files_by_model(files: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each model's staged files, with a null-filled row for each missing file kind."""
    expected = _create_models_df(files, models).selectExpr(
        "*", "explode(array('spool', 'load')) AS kind"
    )
    files = checkpoint(
        files.select(*expected.columns, "file_path", "table_name", "line_count")
    )
    return union_all(
        files,
        expected.join(
            files.select(*expected.columns).distinct(), expected.columns, "anti"
        ),
    )


def find_models_without_files(files: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the models, as tablemodelname, whose directories contain none of the given files."""
    file_models = files.selectExpr(f"{FILE_FOLDER} AS tablemodelname", "1L AS files")
    return (
        sum_by_key(["tablemodelname"], _create_models_df(files, models), file_models)
        .where("files = 0")
        .drop("files")
    )


def _create_models_df(files: DataFrame, models: Sequence[str]) -> DataFrame:
    return files.sparkSession.sql(
        f"SELECT explode({string_array(models)}) AS tablemodelname"
    )


def get_conversion_status(files: DataFrame) -> DataFrame:
    """Report per batch and table whether the load file is missing, has no spool, predates the spool, or is current."""
    modification_times = aggregate(
        files,
        ["batch", "table_name"],
        "max(modified_at) FILTER (WHERE kind = 'spool') AS spool_time",
        "max(modified_at) FILTER (WHERE kind = 'load') AS load_time",
    )
    return modification_times.selectExpr(
        "*",
        """CASE WHEN load_time IS NULL THEN 'unconverted'
                WHEN spool_time IS NULL THEN 'no_spool'
                WHEN load_time < spool_time THEN 'stale' ELSE 'current' END AS status""",
    )


def audit_files(
    files: DataFrame,
    stored_facts: DataFrame,
    catalogs: Catalogs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Reconcile file and line counts with the stored fact count for each table that has a spool.

    The counts match if the load files have one line per stored fact plus one header each. The store does not track
    source tables, so models that share a provider are counted together.
    """
    tables = aggregate(
        files,
        ["table_name"],
        "max(tablemodelname) FILTER (WHERE kind = 'spool') AS tablemodelname",
        "count_if(kind = 'spool') AS spool_files",
        "sum(IF(kind = 'spool', line_count, 0)) AS spool_line_count",
        "count_if(kind = 'load') AS load_files",
        "sum(IF(kind = 'load', line_count, 0)) AS load_line_count",
    ).where("spool_files > 0")
    facts_in_range = filter_by_year_range(
        stored_facts, settings.first_year, settings.last_year, settings
    )
    stored_counts = aggregate(
        facts_in_range, ["dataprovider", "placename"], "count(*) AS stored"
    )
    return (
        attach_table_metadata(tables, catalogs)
        .selectExpr("*", f"{place_name_expr(settings)} AS placename")
        .join(stored_counts, ["dataprovider", "placename"], "left")
        .selectExpr(
            "*",
            f"IF(dataprovider IS NOT NULL AND {NUMERIC_STATION}, coalesce(stored, 0), NULL) AS fact_count",
        )
        .selectExpr(
            *tables.columns,
            "fact_count",
            "load_files > 0 AND load_line_count - fact_count <=> load_files AS ok",
            "fromtime",
        )
    )
