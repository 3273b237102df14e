"""Read and write load files, the text format used to bulk load facts.

Fields are tab-terminated. Line 1 holds the provider and namespace for the whole file. Each subsequent line
holds a value, a place, the reference time, the valid time range, the parameter and level names, and the
level range. ``NA`` represents a null level field. Loading is all-or-nothing per file.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from skyferry.functions.names import FileKind, is_staged_file
from skyferry.functions.sql import join_with_commas, literal, matches_regex
from skyferry.functions.text import (
    NUMBER_PATTERN,
    is_finite,
    parse_nullable_number,
    format_or_na,
)
from skyferry.functions.times import (
    DATE_PATTERN,
    UTC_TIME_PATTERN,
    parse_utc_time,
    format_utc_time,
)
from skyferry.operators.lookup import Lookup, expected_count_expr, join_lookup
from skyferry.operators.relational import aggregate, add_columns_without_inlining
from skyferry.schemas import FACT_SCHEMA, FACT_KEY, LEVEL_KEY, PLACE_KEY
from skyferry.sources.scratch import materialize
from skyferry.sources.text_reader import TextFolder
from skyferry.sources.text_writer import write_snapshot

HEADER_FIELDS = ("dataprovider", "namespace")
FACT_FIELDS = (
    "value",
    "placename",
    "reference_time",
    "valid_from",
    "valid_to",
    "value_parameter",
    *LEVEL_KEY,
)

IS_VALID_FILE = "status = 'good'"

_TEXT_PATTERN = r"[^\t]++"

# Match only numbers guaranteed to be finite and dates guaranteed to exist. Leap days and huge numbers need parsing.
_STRICT_NUMBER_PATTERN = "-?+[0-9]{1,30}+[.][0-9]++(?:E-?+[0-9]{1,2}+)?+"
_STRICT_DAY_PATTERN = "(?:0[1-9]|1[0-2])-(?:0[1-9]|1[0-9]|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_STRICT_TIME_PATTERN = UTC_TIME_PATTERN.replace(
    DATE_PATTERN, f"(?!0000)[0-9]{{4}}-(?:{_STRICT_DAY_PATTERN})"
)

_FIELDS_EXPR = r"split(line, '\t') AS fields"


def _header_field_exprs(line: str) -> list[str]:
    return [
        rf"split_part({line}, '\t', {index}) AS {name}"
        for index, name in enumerate(HEADER_FIELDS, 1)
    ]


def _build_line_pattern(
    columns: Iterable[str],
    number_pattern: str = NUMBER_PATTERN,
    time_pattern: str = UTC_TIME_PATTERN,
) -> str:
    """Build a regex that matches a line containing the given columns."""

    def field_pattern(name: str) -> str:
        double_pattern = (
            f"(?:NA|{number_pattern})" if name in LEVEL_KEY else number_pattern
        )
        return {
            "string": _TEXT_PATTERN,
            "double": double_pattern,
            "timestamp_ntz": time_pattern,
        }[FACT_SCHEMA[name]]

    return "".join(field_pattern(name) + r"\t" for name in columns)


def _parse_field_expr(name: str) -> str:
    """Return SQL that parses a typed fact column from the ``fields`` of a well-formed line."""
    raw_expr = f"get(fields, {FACT_FIELDS.index(name)})"
    string_expr = f"nullif({raw_expr}, 'NA')" if name in LEVEL_KEY else raw_expr
    return {
        "string": string_expr,
        "double": parse_nullable_number(raw_expr),
        "timestamp_ntz": parse_utc_time(raw_expr),
    }[FACT_SCHEMA[name]]


def format_line_expr(columns: Iterable[str], **overrides: str) -> str:
    """Return SQL that formats the columns as a line. ``overrides`` maps columns to preformatted string expressions."""
    fields = (
        overrides.get(
            name,
            (
                format_utc_time(name)
                if FACT_SCHEMA[name] == "timestamp_ntz"
                else format_or_na(name)
            ),
        )
        for name in columns
    )
    return rf"concat_ws('\t', {join_with_commas(fields)}, '')"


HEADER_LINE = format_line_expr(HEADER_FIELDS)
FACT_LINE = format_line_expr(FACT_FIELDS)

_IS_HEADER = matches_regex("line", _build_line_pattern(HEADER_FIELDS))
_IN_BODY = "line_no > 1 AND line != ''"

# Strings that are empty or contain a delimiter would not round-trip.
IS_WRITABLE = " AND ".join(
    rf"({name} = '' OR contains({name}, '\t') OR contains({name}, '\n') OR contains({name}, '\r')) IS NOT TRUE"
    for name, data_type in FACT_SCHEMA.items()
    if data_type == "string"
)


def staged_load_files(lines: DataFrame, models: Iterable[str]) -> DataFrame:
    """Keep only lines from the given models' staged load files."""
    return lines.where(is_staged_file(FileKind.LOAD, models))


def prefilter_by_parameters(lines: DataFrame, parameters: Iterable[str]) -> DataFrame:
    """Drop lines that are clearly valid facts for other parameters, to avoid the cost of parsing them.

    Every line is still validated, so each file keeps its status and all its facts for the requested parameters.
    """
    has_parameter = " OR ".join(
        [
            "false",
            *(
                rf"contains(line, '\t' || {literal(name)} || '\t')"
                for name in parameters
            ),
        ]
    )
    is_valid = matches_regex(
        "line",
        _build_line_pattern(FACT_FIELDS, _STRICT_NUMBER_PATTERN, _STRICT_TIME_PATTERN),
    )
    return lines.where(f"{has_parameter} OR ({_IN_BODY} AND {is_valid}) IS NOT TRUE")


def _parse_fact_lines(lines: DataFrame) -> DataFrame:
    """Add typed ``FACT_FIELDS`` columns and ``is_fact``, which is true for body lines whose fields are all valid."""
    is_well_formed = matches_regex("line", _build_line_pattern(FACT_FIELDS))
    tokenized = add_columns_without_inlining(
        lines,
        rf"IF({_IN_BODY} AND {is_well_formed}, split(line, '\t'), NULL) AS fields",
    )
    parsed = add_columns_without_inlining(
        tokenized, *(f"{_parse_field_expr(name)} AS {name}" for name in FACT_FIELDS)
    )
    checks = [
        *(
            f"{name} IS NOT NULL"
            for name in FACT_FIELDS
            if FACT_SCHEMA[name] == "timestamp_ntz"
        ),
        *(
            f"({is_finite(name)}) IS NOT FALSE"
            for name in FACT_FIELDS
            if FACT_SCHEMA[name] == "double"
        ),
    ]
    return parsed.selectExpr("* EXCEPT (fields)", f"{' AND '.join(checks)} AS is_fact")


def find_invalid_load_lines(lines: DataFrame) -> DataFrame:
    """Return the lines that cause a file to be rejected, each with its reason."""
    return (
        _parse_fact_lines(lines)
        .where(f"IF(line_no = 1, NOT {_IS_HEADER}, {_IN_BODY} AND NOT is_fact)")
        .selectExpr(
            "file_path",
            "line_no",
            "IF(line_no = 1, 'bad_header', 'malformed_line') AS reason",
            "line",
        )
    )


class LoadFiles:
    """Load file lines, parsed and materialized once. The input's line_no only needs to preserve line order.

    ``files`` has one row per file: dataprovider, namespace, modified_at, fact_count and status ('good',
    'no_header' or 'malformed_line').
    """

    def __init__(self, lines: DataFrame):
        self._lines = materialize(
            _parse_fact_lines(lines).selectExpr(
                "file_path",
                "line_no",
                "modified_at",
                *FACT_FIELDS,
                "is_fact",
                "line = '' AS is_blank",
                f"CASE WHEN NOT is_fact AND {_IS_HEADER} THEN line END AS header",
            )
        )
        # Group by the header instead of aggregating it, to avoid a sort-based aggregation.
        partial_stats = aggregate(
            self._lines,
            ["file_path", "modified_at", "header"],
            "min(line_no) FILTER (WHERE line_no > 0) AS first_line",
            "max(line_no) FILTER (WHERE NOT is_fact AND NOT is_blank) AS last_other_line",
            "count_if(is_fact) AS fact_lines",
        )
        file_stats = aggregate(
            partial_stats,
            ["file_path"],
            "max(struct(-first_line, header)).header AS header",
            "max(last_other_line) > min(first_line) AS malformed",
            "sum(fact_lines) AS fact_lines",
            "max(modified_at) AS modified_at",
        )
        status_expr = "CASE WHEN header IS NULL THEN 'no_header' WHEN malformed THEN 'malformed_line' ELSE 'good' END"
        self.files = Lookup.of(
            file_stats.selectExpr(
                "file_path",
                f"{status_expr} AS status",
                f"IF({status_expr} = 'good', fact_lines, 0) AS fact_count",
                "modified_at",
                *_header_field_exprs("header"),
            )
        )

    @classmethod
    def staged(cls, lines: DataFrame, models: Iterable[str]) -> "LoadFiles":
        return cls(staged_load_files(lines, models))

    def rejected(self) -> DataFrame:
        return self.files.rows.where(f"NOT {IS_VALID_FILE}").selectExpr(
            "file_path", "status AS reason"
        )

    def facts(self) -> DataFrame:
        """Return the facts from valid files, including duplicates, with file_path, line_no and modified_at.

        The result can be reused without reparsing or shuffling.
        """
        valid_files = self.files.where(IS_VALID_FILE).select(
            "file_path", *HEADER_FIELDS, expected_count_expr("fact_count")
        )
        joined = join_lookup(self._lines.where("is_fact"), valid_files, ["file_path"])
        facts = joined.selectExpr("file_path", "line_no", *FACT_SCHEMA, "modified_at")
        return facts if valid_files.fits_broadcast else materialize(facts)


def export_facts(target: TextFolder, facts: DataFrame) -> None:
    """Write one load file per provider, namespace and place, skipping facts that fail ``IS_WRITABLE``.

    File names end in a hash of these three values, so names differing only in case or spacing do not collide.
    The files form one snapshot, so a rerun replaces them atomically and drops files for places no longer present.
    """
    provider_slug, place_slug = (
        f"left(regexp_replace({column}, '[^A-Za-z0-9]+', '-'), 60)"
        for column in ("dataprovider", "placename")
    )
    digest = rf"left(sha2(concat_ws('\t', {join_with_commas(PLACE_KEY)}), 256), 24)"
    writable = facts.where(IS_WRITABLE)
    files = aggregate(writable, PLACE_KEY, "count(*) AS line_count").selectExpr(
        "*",
        f"format_string('load/%s/%s.%s.load', {provider_slug}, {place_slug}, {digest}) AS file_path",
        f"{HEADER_LINE} AS header",
    )
    write_snapshot(
        target,
        Lookup.of(files),
        writable.selectExpr(*PLACE_KEY, f"{FACT_LINE} AS line"),
        list(PLACE_KEY),
    )


def summarize_export(folder: TextFolder) -> DataFrame:
    """Compute one row of control totals per exported file from its raw text."""

    def field_expr(name: str) -> str:
        return f"IF(is_header, NULL, get(fields, {FACT_FIELDS.index(name)}))"

    file_stats = folder.summarize(
        "max(line) FILTER (WHERE is_header) AS header",
        f"max({field_expr('placename')}) AS placename",
        "count(*) AS line_count",
        f"min({field_expr('valid_from')}) AS first_valid_text",
        f"count_if({field_expr('level_from')} = 'NA') AS na_levels",
        f"sum({parse_nullable_number(field_expr('value'))}) AS value_sum",
        columns=(_FIELDS_EXPR, f"size(fields) = {len(HEADER_FIELDS) + 1} AS is_header"),
        names="*.load",
    )
    return file_stats.selectExpr(
        *_header_field_exprs("header"), "placename", "* EXCEPT (file_path, placename)"
    )


def newest_per_key(facts: DataFrame) -> DataFrame:
    """Deduplicate facts by key, keeping the latest modified_at. Break ties by greatest file_path, then line_no."""
    latest = aggregate(
        facts, FACT_KEY, "max(struct(modified_at, file_path, line_no, value)) AS newest"
    )
    return latest.selectExpr(*FACT_KEY, "newest.*")
