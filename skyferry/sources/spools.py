"""Read, validate and write spools, which are text extracts of one source table each.

A spool is a paginated report. Any line that contains ``AAR`` is a header, and the first one names the
columns; any other non-blank line is a data line. Tokens are separated by spaces or tabs, and ``NA`` is
null. Because each file has its own columns, its header is found by aggregation and joined back to its
lines, so parsing does not depend on row order or input splits.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.functions.names import (
    FILE_TABLE,
    FileKind,
    is_staged_file,
    escape_path_segment,
)
from skyferry.functions.sql import (
    join_with_commas,
    literal,
    matches_regex,
    is_in,
    quoted,
    string_array,
)
from skyferry.functions.text import (
    DECIMAL_PATTERN,
    parse_nullable_number,
    format_or_na,
    parse_number,
    split_tokens,
    format_two_decimals,
    parse_integer,
)
from skyferry.functions.times import VALID_TIME
from skyferry.operators.columns import (
    code_of,
    add_source_prefix,
    shielded_name,
    value_columns,
)
from skyferry.operators.gathering import Volume, repartition_by_keys
from skyferry.operators.lookup import Lookup, expected_count_expr, join_lookup
from skyferry.operators.normalize import (
    ROW_CONTEXT_COLUMNS,
    TABLE_CONTEXT_COLUMNS,
    cells_to_facts,
    attach_row_context,
)
from skyferry.operators.relational import aggregate, add_columns_without_inlining
from skyferry.operators.screening import (
    IS_ACCEPTED,
    TABLE_NAME_ERROR_EXPR,
    attach_table_metadata,
)
from skyferry.schemas import (
    KEY_HEADER,
    LEVEL_COLUMN,
    SOURCE_ROW_SCHEMA,
    TIME_COLUMNS,
    VALUE_COLUMNS,
)
from skyferry.settings import DEFAULTS, Settings
from skyferry.sources.text_reader import TextFolder
from skyferry.sources.text_writer import write_files

# Maps source column names to spool header names where the two differ.
HEADER_ALIASES = {"TT_K": "TT.K"}

_INTEGER_COLUMNS = (*TIME_COLUMNS, LEVEL_COLUMN)

_IS_HEADER = f"contains(line, '{KEY_HEADER[0]}')"
_HAS_TOKEN = r"line RLIKE '[^ \t]'"
_IS_DATA = f"(NOT {_IS_HEADER} AND {_HAS_TOKEN})"

_TOKENS_EXPR = f"{split_tokens('line')} AS tokens"
_NUMBERS_EXPR = (
    f"transform(tokens, token -> {parse_nullable_number('token')}) AS numbers"
)
_HAS_INVALID_TOKEN = "NOT " + matches_regex(
    "line", rf"[ \t]*+(?:(?:NA|{DECIMAL_PATTERN})(?:[ \t]++|\z))*+"
)
_EXPECTED_LINES = expected_count_expr("data_lines")
_SIXTH_TOKEN = f"get(tokens, {len(KEY_HEADER)})"
_STARTS_WITH_KEY_HEADER = (
    f"slice(columns, 1, {len(KEY_HEADER)}) = {string_array(KEY_HEADER)}"
)
_IS_VALID_HEADER = (
    f"({_STARTS_WITH_KEY_HEADER} AND size(array_distinct(columns)) = size(columns))"
)


def staged_spools(lines_df: DataFrame, models: Iterable[str]) -> DataFrame:
    """Filter lines to the given models' staged spools, excluding unrelated files."""
    return lines_df.where(is_staged_file(FileKind.SPOOL, models))


def _with_time_columns(lines_df: DataFrame) -> DataFrame:
    """Add ``tokens`` and parse the first five into the time columns. Non-integer values become null."""
    token_exprs = (
        f"get(tokens, {index}) AS {name}_token"
        for index, name in enumerate(TIME_COLUMNS)
    )
    integer_exprs = (
        f"{parse_integer(f'{name}_token')} AS {name}" for name in TIME_COLUMNS
    )
    tokenized_df = add_columns_without_inlining(lines_df, _TOKENS_EXPR).selectExpr(
        "*", *token_exprs
    )
    return add_columns_without_inlining(tokenized_df, *integer_exprs).selectExpr(
        *map(quoted, lines_df.columns), "tokens", *TIME_COLUMNS
    )


def _get_first_headers(lines_df: DataFrame) -> Lookup:
    """Return the line number and ``columns`` of the first header in each file that has one."""
    headers_df = aggregate(
        lines_df.where(_IS_HEADER),
        ["file_path"],
        "min(line_no) AS header_no",
        "min_by(line, line_no) AS header",
    )
    return Lookup.of(
        headers_df.selectExpr(
            "file_path", "header_no", f"{split_tokens('header')} AS columns"
        )
    )


def read_tokens(lines_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Explode data lines into one row per token, returning lines that do not match the header width separately."""
    data_df = add_columns_without_inlining(
        join_lookup(
            lines_df.where(_IS_DATA), _get_first_headers(lines_df), ["file_path"]
        ),
        _TOKENS_EXPR,
    )
    matches_header_width = "size(tokens) = size(columns)"
    cells_df = data_df.where(matches_header_width).selectExpr(
        "file_path",
        "line_no",
        "posexplode(arrays_zip(columns, tokens)) AS (index, cell)",
    )
    values_df = cells_df.selectExpr(
        "file_path",
        "line_no",
        "index + 1 AS column_no",
        "cell.columns AS column_name",
        f"{parse_number('cell.tokens', DECIMAL_PATTERN)} AS value",
    )
    malformed_df = data_df.where(f"NOT {matches_header_width}").selectExpr(
        "file_path",
        "line_no",
        "line",
        "size(tokens) AS token_count",
        "size(columns) AS column_count",
    )
    return values_df, malformed_df


def validate_spools(
    lines_df: DataFrame, catalogs: Catalogs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one row per file with its table metadata, columns, data_lines and status ('accepted' or the first error).

    A single pass is enough: all data lines match the header width if the minimum and maximum token counts do.
    """
    parsed_df = _with_time_columns(
        lines_df.selectExpr(
            "file_path",
            "line_no",
            f"IF({_IS_HEADER}, line, NULL) AS header",
            f"IF({_IS_DATA}, line, NULL) AS line",
        )
    )
    # Each file has one group for its data lines and one for each distinct header.
    group_stats_df = aggregate(
        parsed_df,
        ["file_path", "header"],
        "min(line_no) AS line_no",
        "count(line) AS data_lines",
        "min(array_size(tokens)) AS narrowest",
        "max(array_size(tokens)) AS widest",
        f"bool_or({_HAS_INVALID_TOKEN}) AS bad_token",
        f"bool_or(line IS NOT NULL AND {VALID_TIME} IS NULL) AS invalid_time",
    )
    file_stats_df = aggregate(
        group_stats_df.selectExpr("*", f"{split_tokens('header')} AS names"),
        ["file_path"],
        "min_by(names, line_no) FILTER (WHERE header IS NOT NULL) AS columns",
        "min(names) != max(names) AS headers_differ",
        "sum(data_lines) AS data_lines",
        "min(narrowest) AS narrowest",
        "max(widest) AS widest",
        "bool_or(bad_token) AS bad_token",
        "bool_or(invalid_time) AS invalid_time",
    )
    status_expr = f"""coalesce({TABLE_NAME_ERROR_EXPR}, CASE
        WHEN columns IS NULL THEN 'no_header'
        WHEN data_lines = 0 THEN 'no_rows'
        WHEN bad_token OR narrowest != size(columns) OR widest != size(columns) THEN 'malformed_row'
        WHEN headers_differ OR NOT {_IS_VALID_HEADER} THEN 'bad_header'
        WHEN invalid_time THEN 'invalid_time'
        WHEN {settings.place_by_geometry} AND geom IS NULL THEN 'no_geometry'
        ELSE 'accepted' END)"""
    tables_df = file_stats_df.selectExpr(
        "*",
        f"{FILE_TABLE} AS table_name",
        f"get(columns, {len(KEY_HEADER)}) AS sixth_column",
    )
    return attach_table_metadata(tables_df, catalogs).selectExpr(
        "file_path",
        "table_name",
        f"{status_expr} AS status",
        "data_lines",
        "columns",
        *TABLE_CONTEXT_COLUMNS,
    )


def find_invalid_spool_lines(lines_df: DataFrame) -> DataFrame:
    """Return the lines that make ``validate_spools`` reject a file that has a header, each with its reason."""
    reason_expr = f"""CASE
        WHEN line_no = header_no THEN IF({_IS_VALID_HEADER}, NULL, 'bad_header')
        WHEN {_IS_HEADER} THEN IF(tokens = columns, NULL, 'bad_header')
        WHEN size(tokens) != size(columns) OR {_HAS_INVALID_TOKEN} THEN 'malformed_row'
        WHEN {_STARTS_WITH_KEY_HEADER} AND {VALID_TIME} IS NULL THEN 'invalid_time' END"""
    non_blank_df = join_lookup(
        lines_df.where(_HAS_TOKEN), _get_first_headers(lines_df), ["file_path"]
    )
    validated_df = add_columns_without_inlining(
        _with_time_columns(non_blank_df), f"{reason_expr} AS reason"
    )
    return validated_df.where("reason IS NOT NULL").selectExpr(
        "file_path", "line_no", "reason", "line"
    )


def spools_to_facts(
    lines_df: DataFrame,
    files: Lookup,
    catalogs: Catalogs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Convert files accepted by ``validate_spools`` to facts with file_path, deduplicating lines within each file."""
    return spool_rows_to_facts(
        parse_spool_rows_with_context(lines_df, files, catalogs, settings),
        catalogs,
        settings,
    )


def parse_spool_rows_with_context(
    lines_df: DataFrame,
    files: Lookup,
    catalogs: Catalogs,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Parse distinct accepted lines into file_path, ``ROW_CONTEXT_COLUMNS``, and catalogued ``codes`` and ``numbers``.

    A file's lines stay co-located unless it is too large for one task, which speeds up downstream sorts and counts.
    """
    codes_expr = f"filter(columns, name -> {is_in('name', catalogs.codes)})"
    indexes_expr = f"transform({codes_expr}, name -> int(array_position(columns, name)) - 1) AS indexes"
    accepted_files = files.where(IS_ACCEPTED).select(
        "file_path",
        f"{codes_expr} AS codes",
        indexes_expr,
        *TABLE_CONTEXT_COLUMNS,
        _EXPECTED_LINES,
    )
    volume = Volume.of(
        files.rows, ["file_path"], f"data_lines * greatest(size({codes_expr}), 1)"
    )
    deduplicated_df = repartition_by_keys(
        lines_df.where(_IS_DATA).select("file_path", "line"), ["file_path"], volume
    ).distinct()
    parsed_df = _with_time_columns(
        join_lookup(deduplicated_df, accepted_files, ["file_path"])
    )
    enriched_df = attach_row_context(
        parsed_df.selectExpr(
            "*", f"{parse_nullable_number(_SIXTH_TOKEN)} AS {LEVEL_COLUMN}"
        ),
        catalogs,
        settings,
    )
    numbers_expr = f"transform(indexes, index -> {parse_nullable_number('get(tokens, index)')}) AS numbers"
    return add_columns_without_inlining(enriched_df, numbers_expr).selectExpr(
        "file_path", *ROW_CONTEXT_COLUMNS, "codes", "numbers"
    )


def spool_rows_to_facts(
    parsed_df: DataFrame, catalogs: Catalogs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Convert the output of ``parse_spool_rows_with_context`` to facts, preserving file_path and any added columns."""
    cells_df = parsed_df.selectExpr(
        "* EXCEPT (numbers)", "posexplode(numbers) AS (index, source_value)"
    )
    return cells_to_facts(
        cells_df.selectExpr("* EXCEPT (codes, index)", "get(codes, index) AS code"),
        catalogs,
        settings,
    )


def union_spools(lines_df: DataFrame, files: Lookup, catalogs: Catalogs) -> DataFrame:
    """Union the data lines of files accepted by ``validate_spools`` into one wide table, even if columns differ."""
    accepted_files = files.where(IS_ACCEPTED).select(
        "file_path",
        "table_name",
        "sixth_column",
        *_column_position_exprs(VALUE_COLUMNS),
        _EXPECTED_LINES,
    )
    parsed_df = add_columns_without_inlining(
        _with_time_columns(
            join_lookup(lines_df.where(_IS_DATA), accepted_files, ["file_path"])
        ),
        _NUMBERS_EXPR,
    )
    return parsed_df.join(catalogs.levels, "sixth_column", "left").selectExpr(
        "file_path",
        "line_no",
        "table_name",
        "level_name IS NOT NULL AS upper_air",
        *TIME_COLUMNS,
        f"IF(level_name IS NULL, NULL, {parse_integer(_SIXTH_TOKEN)}) AS {LEVEL_COLUMN}",
        *(f"{_column_value_expr(column)} AS {column}" for column in VALUE_COLUMNS),
    )


def spools_to_source_rows(lines_df: DataFrame, files: Lookup) -> DataFrame:
    """Convert the data lines of accepted files back to source rows, with file_path.

    Every name in any header becomes a column; extra columns are prefixed as in ``add_source_prefix``. Unlike
    ``union_spools``, this resolves the level column by name rather than by position, as the source does.
    """
    accepted_files = files.where(IS_ACCEPTED)
    columns = (LEVEL_COLUMN, *_get_value_columns(accepted_files.rows))
    accepted_files = accepted_files.select(
        "file_path", "table_name", *_column_position_exprs(columns), _EXPECTED_LINES
    )
    parsed_df = add_columns_without_inlining(
        _with_time_columns(
            join_lookup(lines_df.where(_IS_DATA), accepted_files, ["file_path"])
        ),
        _NUMBERS_EXPR,
    )
    return parsed_df.selectExpr(
        "file_path",
        "table_name",
        *TIME_COLUMNS,
        *(f"{_column_value_expr(column)} AS {quoted(column)}" for column in columns),
    )


def _get_value_columns(files_df: DataFrame) -> list[str]:
    """Return the standard value columns plus the prefixed names of extra columns in any file's ``columns``."""
    known_columns = [*SOURCE_ROW_SCHEMA, *map(str.lower, HEADER_ALIASES.values())]
    names_df = (
        files_df.selectExpr("explode(columns) AS name")
        .selectExpr("lower(name) AS name")
        .distinct()
    )
    extra_columns = names_df.where(f"NOT {is_in('name', known_columns)}").collect()
    return [*VALUE_COLUMNS, *sorted(shielded_name(name) for (name,) in extra_columns)]


def _column_position_exprs(columns: Iterable[str]) -> list[str]:
    """Build expressions for each column's 1-based position in a file's header. Header aliases take precedence."""

    def position_expr(name: str) -> str:
        return f"int(nullif(array_position(columns, {literal(name)}), 0))"

    def aliased_position_expr(name: str) -> str:
        return (
            f"coalesce({position_expr(HEADER_ALIASES[name])}, {position_expr(name)})"
            if name in HEADER_ALIASES
            else position_expr(name)
        )

    return [
        f"{aliased_position_expr(code_of(column))} AS {quoted('at_' + column)}"
        for column in columns
    ]


def _column_value_expr(column: str) -> str:
    return f"get(numbers, {quoted('at_' + column)} - 1)"


def spool_path_expr(folder_expr: str) -> str:
    """Build the spool output path expression for ``table_name``, given an expression for its model's folder."""
    return f"'out/' || {escape_path_segment(folder_expr)} || '/' || {escape_path_segment('table_name')} || '.out'"


def write_spools(
    target: TextFolder,
    source_df: DataFrame,
    columns_df: DataFrame,
    file_path_expr: str,
    counts_df: DataFrame | None = None,
) -> Lookup:
    """Write one spool per non-empty table in the data dictionary, with that table's columns in order.

    Values are formatted to two decimals. If a table is now empty, its existing spool is overwritten with only a header.
    Pass ``counts_df`` if table_name and line_count are already known; only the tables it lists are then written.
    Returns table_name, file_path and line_count for the non-empty spools.
    """
    source_df = add_source_prefix(source_df)
    column_names = [*_INTEGER_COLUMNS, *value_columns(source_df)]
    tables_df = _get_spool_layouts(columns_df, column_names)
    if counts_df is None:
        computed_counts_df = aggregate(
            source_df, ["table_name"], "count(*) AS line_count"
        )
        tables_df = tables_df.join(computed_counts_df, "table_name", "left").fillna(
            0, ["line_count"]
        )
    else:
        tables_df = tables_df.join(counts_df, "table_name")
    spools = Lookup.of(tables_df.selectExpr("*", f"{file_path_expr} AS file_path"))

    number_expr = "get(numbers, index)"
    field_expr = format_or_na(
        f"IF(index < {len(_INTEGER_COLUMNS)}, string(int({number_expr})), {format_two_decimals(number_expr)})"
    )
    numbers_expr = f"CAST(array({join_with_commas(map(quoted, column_names))}) AS array<double>) AS _numbers"
    numbers_df = add_columns_without_inlining(source_df, numbers_expr).selectExpr(
        "table_name", "_numbers AS numbers"
    )
    layouts = spools.select("table_name", "indexes", expected_count_expr("line_count"))
    lines_df = join_lookup(numbers_df, layouts, ["table_name"]).selectExpr(
        "table_name",
        f"array_join(transform(indexes, index -> {field_expr}), ' ') AS line",
    )
    write_files(target, spools, lines_df, ["table_name"])
    return spools.where("line_count > 0").select(
        "table_name", "file_path", "line_count"
    )


def _get_spool_layouts(columns_df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Return each table's header and the ``indexes`` of its columns in ``column_names`` (-1 if not found)."""
    index_expr = f"int(array_position({string_array(map(code_of, column_names))}, column_name)) - 1"
    heading_expr = f"decode(column_name, {join_with_commas(literal(name) for pair in HEADER_ALIASES.items() for name in pair)}, column_name)"
    layout_expr = f"sort_array(collect_list(struct(column_no, {heading_expr} AS heading, {index_expr} AS index))) AS layout"
    return aggregate(columns_df, ["table_name"], layout_expr).selectExpr(
        "table_name",
        "array_join(layout.heading, ' ') AS header",
        "layout.index AS indexes",
    )


def read_written_spools(
    lines_df: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Parse spools whose only header is on line 1 into source rows with file_path and header, without validation.

    Non-standard value ``columns`` are prefixed as in ``add_source_prefix``.
    """
    headers_df = lines_df.where("line_no = 1").selectExpr(
        "file_path", f"{split_tokens('line')} AS columns"
    )
    value_column_names = list(map(shielded_name, columns))
    position_exprs = _column_position_exprs([*_INTEGER_COLUMNS, *value_column_names])
    files = Lookup.of(
        headers_df.selectExpr(
            "file_path", "array_join(columns, ' ') AS header", *position_exprs
        )
    )
    data_df = add_columns_without_inlining(
        lines_df.where("line_no > 1").selectExpr("file_path", _TOKENS_EXPR),
        _NUMBERS_EXPR,
    )
    return join_lookup(data_df, files, ["file_path"]).selectExpr(
        "file_path",
        "header",
        *(
            f"int({_column_value_expr(column)}) AS {column}"
            for column in _INTEGER_COLUMNS
        ),
        *(
            f"{_column_value_expr(column)} AS {quoted(column)}"
            for column in value_column_names
        ),
    )
