"""Discover source tables, classify their columns, and validate them for migration."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.functions.names import MODEL, NUMERIC_STATION, STATION, matching_models
from skyferry.functions.sql import string_array
from skyferry.functions.times import TIME_ERROR, VALID_TIME
from skyferry.operators.columns import add_source_prefix, strip_source_prefix
from skyferry.operators.relational import aggregate
from skyferry.schemas import KEY_HEADER

# The first validation error for a table name, or null. Both require the columns added by ``attach_table_metadata``.
STATION_ERROR_EXPR = f"""CASE WHEN NOT {NUMERIC_STATION} THEN 'non_numeric_station'
                         WHEN listed IS NULL THEN 'station_not_listed' END"""
TABLE_NAME_ERROR_EXPR = f"coalesce({STATION_ERROR_EXPR}, CASE WHEN dataprovider IS NULL THEN 'unknown_model' END)"

IS_ACCEPTED = "status = 'accepted'"


def split_table_name(tables: DataFrame) -> DataFrame:
    """Add ``model`` and ``station`` by splitting ``table_name`` on its last underscore."""
    return tables.selectExpr("*", f"{MODEL} AS model", f"{STATION} AS station")


def attach_station(tables: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Add listed, fromtime and geom. Station IDs are joined as strings, so an ID with a leading zero is unlisted."""
    return tables.join(catalogs.stations.drop("lat", "lon"), "station", "left")


def attach_provider(tables: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Add dataprovider, which is null for an unknown model."""
    return tables.join(catalogs.providers, "model", "left")


def attach_table_metadata(tables: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Parse model and station from ``table_name`` and join their catalog entries."""
    return attach_provider(attach_station(split_table_name(tables), catalogs), catalogs)


def get_table_layouts(columns: DataFrame) -> DataFrame:
    """Return whether each data dictionary table starts with the time columns in order, and the next column's name."""
    is_expected_position = (
        f"array_position({string_array(KEY_HEADER)}, column_name) = column_no"
    )
    return aggregate(
        columns,
        ["table_name"],
        f"count_if({is_expected_position}) = {len(KEY_HEADER)} AS header_ok",
        f"max(column_name) FILTER (WHERE column_no = {len(KEY_HEADER) + 1}) AS sixth_column",
    )


def discover_tables(columns: DataFrame, models: Iterable[str]) -> DataFrame:
    """Match each model to the tables whose names start with ``<model>_``.

    The prefix also matches model variants, such as ``<model>_EXP_<station>``; ``own_model`` is false for those.
    """
    return (
        columns.select("table_name")
        .distinct()
        .selectExpr(
            f"explode({matching_models(models)}) AS tablemodelname", "table_name"
        )
        .selectExpr(
            "*", f"{STATION} AS station", f"{MODEL} = tablemodelname AS own_model"
        )
    )


def describe_columns(columns: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Classify each column as a time key, the level, a migrated parameter or ignored."""
    layouts = get_table_layouts(columns).join(catalogs.levels, "sixth_column", "left")
    parameters = catalogs.parameters.selectExpr(
        "code AS column_name", "value_parameter"
    )
    role_expr = f"""CASE WHEN column_no <= {len(KEY_HEADER)} THEN 'key'
                    WHEN column_no = {len(KEY_HEADER) + 1} AND level_name IS NOT NULL THEN 'level'
                    WHEN value_parameter IS NOT NULL THEN 'parameter' ELSE 'ignored' END"""
    return (
        columns.join(layouts, "table_name")
        .join(parameters, "column_name", "left")
        .selectExpr(
            "table_name",
            "column_no",
            "column_name",
            f"{role_expr} AS column_role",
            f"CASE WHEN {role_expr} = 'parameter' THEN value_parameter END AS value_parameter",
            "level_name IS NOT NULL AS upper_air",
            "header_ok",
        )
    )


def validate_tables(
    source_rows: DataFrame, columns: DataFrame, catalogs: Catalogs
) -> DataFrame:
    """Return one row per table with its metadata, layout, row_count and status ('accepted' or the first error).

    A single invalid timestamp rejects the whole table, since it suggests that the columns are mislabelled.
    """
    table_stats = aggregate(
        source_rows,
        ["table_name"],
        "count(*) AS row_count",
        f"bool_or({VALID_TIME} IS NULL) AS invalid_time",
    )
    status_expr = f"""coalesce({TABLE_NAME_ERROR_EXPR}, CASE WHEN row_count IS NULL THEN 'no_rows'
                                             WHEN header_ok IS NOT TRUE THEN 'bad_header'
                                             WHEN invalid_time THEN 'invalid_time' ELSE 'accepted' END)"""
    return attach_table_metadata(
        get_table_layouts(columns).join(table_stats, "table_name", "full"), catalogs
    ).selectExpr(
        "table_name",
        "model",
        "station",
        "dataprovider",
        f"{status_expr} AS status",
        "coalesce(row_count, 0) AS row_count",
        "fromtime",
        "geom",
        "sixth_column",
    )


def find_invalid_time_rows(source_rows: DataFrame) -> DataFrame:
    """Return the full rows whose invalid timestamps cause their table to be rejected, with a ``reason`` column."""
    return strip_source_prefix(
        add_source_prefix(source_rows)
        .selectExpr("*", f"{TIME_ERROR} AS reason")
        .where("reason IS NOT NULL")
    )
