"""Read and validate catalogs stored as hand-edited text files.

``#`` starts a comment. The first non-blank line is the header, and each subsequent one is an entry with
comma-separated, positional fields. Readers keep every entry and parse invalid values as null;
``find_catalog_errors`` reports the errors.
"""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from skyferry import schemas
from skyferry.catalogs import Catalogs
from skyferry.functions.names import FILE_NAME
from skyferry.functions.sql import join_with_commas, literal, matches_regex
from skyferry.functions.text import parse_number, trim_whitespace
from skyferry.functions.times import parse_date
from skyferry.functions.units import STANDARD_FACTOR
from skyferry.operators.lookup import Lookup
from skyferry.operators.relational import aggregate, union_all
from skyferry.sources.scratch import checkpoint
from skyferry.sources.text_reader import TextFolder
from skyferry.units import Units


@dataclass(frozen=True)
class CatalogFile:
    """The layout of a catalog file: its ordered fields, key field and required value field."""

    name: str
    schema: schemas.Schema
    key: str
    required: str
    padded: bool = False


STATIONS = CatalogFile(
    "stations.txt",
    schemas.STATION_SCHEMA,
    key="synop",
    required="fromtime",
    padded=True,
)
PROVIDERS = CatalogFile(
    "providers.txt",
    schemas.PROVIDER_SCHEMA,
    key="tablemodelname",
    required="dataprovider",
)
PARAMETERS = CatalogFile(
    "parameters.txt",
    schemas.PARAMETER_SCHEMA,
    key="code",
    required="valueparametername",
)
LEVELS = CatalogFile(
    "levels.txt", schemas.LEVEL_SCHEMA, key="code", required="levelparametername"
)
UNITS = CatalogFile(
    "units.txt", schemas.UNIT_RULE_SCHEMA, key="source_unit", required="factor"
)

FILES: Mapping[str, CatalogFile] = {
    "station_catalog": STATIONS,
    "provider_catalog": PROVIDERS,
    "parameter_catalog": PARAMETERS,
    "level_catalog": LEVELS,
}


def read_catalog_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the catalog files in a folder as (file_name, line_no, line) rows."""
    lines = TextFolder(spark, folder, "catalogs").read_lines("*.txt")
    return lines.where(f"file_path = 'catalogs/' || {FILE_NAME}").selectExpr(
        f"{FILE_NAME} AS file_name", "line_no", "line"
    )


def read_catalogs(spark: SparkSession, folder: str) -> Catalogs:
    """Load a job's catalogs from a folder."""
    lines = checkpoint(read_catalog_lines(spark, folder))
    entries = Lookup.of(
        union_all(
            *(read_entries(lines, file) for file in FILES.values()), _unit_rules(lines)
        ),
        f"count_if(file_name = '{UNITS.name}') AS rules",
    )
    files = {**FILES, "unit_catalog": UNITS} if entries.measures["rules"] else FILES
    return Catalogs(
        {
            table: entries.rows.where(f"file_name = '{file.name}'").select(*file.schema)
            for table, file in files.items()
        }
    )


def validate_catalog_lines(lines: DataFrame) -> DataFrame:
    """Return unit rule errors or, if there are none, run ``find_catalog_errors`` with all derived conversions."""
    lines = checkpoint(lines)
    units = Units(lines.sparkSession, _unit_rules(lines))
    rule_errors = (
        units.with_faults(_unit_rules(lines))
        .selectExpr("file_name", "line_no", "fault AS problem")
        .dropna()
    )
    return (
        find_catalog_errors(lines, units=units)
        if rule_errors.isEmpty()
        else rule_errors
    )


def _unit_rules(lines: DataFrame) -> DataFrame:
    """Parse the unit rules. A rule without all four fields gets a null factor so that it fails validation."""
    factor_expr = "IF(complete AND addend IS NOT NULL, factor, NULL) AS factor"
    return read_entries(lines, UNITS).selectExpr("* EXCEPT (factor)", factor_expr)


def read_entries(lines: DataFrame, file: CatalogFile) -> DataFrame:
    """Parse each entry into a typed row with file_name, line_no and ``complete`` (field count matches the header)."""
    content = lines.where(f"file_name = {literal(file.name)}").selectExpr(
        "file_name", "line_no", "substring_index(line, '#', 1) AS text"
    )
    content = content.where(f"{trim_whitespace('text')} != ''").selectExpr(
        "file_name", "line_no", "split(text, ',') AS fields"
    )
    header = aggregate(
        content,
        ["file_name"],
        "min(line_no) AS header_no",
        "min_by(size(fields), line_no) AS width",
    )
    entries = content.join(broadcast(header), "file_name").where("line_no > header_no")
    return entries.selectExpr(
        "file_name",
        "line_no",
        "size(fields) = width AS complete",
        *(
            f"{_typed_field_expr(file, position, name)} AS {name}"
            for position, name in enumerate(file.schema)
        ),
    )


def _typed_field_expr(file: CatalogFile, position: int, name: str) -> str:
    raw_expr = f"get(fields, {position})"
    raw_expr = trim_whitespace(raw_expr) if file.padded else raw_expr
    if name == STATIONS.key:
        return f"CASE WHEN {matches_regex(raw_expr, '[0-9]+')} THEN regexp_replace({raw_expr}, '^0+(?=.)', '') END"
    if file.schema[name] == "date":
        return parse_date(raw_expr)
    if file.schema[name] == "double":
        return parse_number(f"trim({raw_expr})")
    return f"CASE WHEN {raw_expr} NOT IN ('', 'NA') THEN {raw_expr} END"


def find_catalog_errors(
    lines: DataFrame,
    files: Iterable[CatalogFile] = FILES.values(),
    units: Units | None = None,
) -> DataFrame:
    """Return (file_name, line_no, problem) for each catalog error that would break or corrupt a migration.

    Without ``units``, any conversion that does not directly match a standard rule is reported as unknown.
    """
    entries = union_all(*(_flag_entry_errors(lines, file, units) for file in files))
    duplicate_flags = aggregate(
        entries, ["file_name", "key"], "count(*) > 1 AS repeated_key"
    )
    error_types = (
        "field_count",
        "missing_key",
        "repeated_key",
        "missing_value",
        "unknown_conversion",
    )
    stack_args = join_with_commas(
        f"'{error_type}', {error_type}" for error_type in error_types
    )
    return (
        entries.join(duplicate_flags, ["file_name", "key"], "left")
        .selectExpr(
            "file_name",
            "line_no",
            f"stack({len(error_types)}, {stack_args}) AS (problem, found)",
        )
        .where("found")
        .drop("found")
    )


def validate_entries(
    lines: DataFrame, *files: CatalogFile
) -> tuple[DataFrame, DataFrame]:
    """Return the valid entries of the given files and the errors for the invalid ones."""
    errors = checkpoint(find_catalog_errors(lines, files))
    entries = union_all(*(read_entries(lines, file) for file in files))
    return checkpoint(entries.join(errors, ["file_name", "line_no"], "anti")), errors


def _flag_entry_errors(
    lines: DataFrame, file: CatalogFile, units: Units | None
) -> DataFrame:
    entries = read_entries(lines, file)
    if "unit" in file.schema:
        entries = (
            units.attach(entries)
            if units
            else entries.selectExpr("*", f"{STANDARD_FACTOR} AS factor")
        )
    return entries.selectExpr(
        "file_name",
        "line_no",
        f"{file.key} AS key",
        "NOT complete AS field_count",
        f"{file.key} IS NULL AS missing_key",
        f"{file.required} IS NULL AS missing_value",
        (
            "factor IS NULL AS unknown_conversion"
            if "unit" in file.schema
            else "false AS unknown_conversion"
        ),
    )
