"""Helpers for source value columns. Extra source columns can have any name and may collide with a job's own columns."""

from pyspark.sql import DataFrame

from skyferry.schemas import LEVEL_COLUMN, SOURCE_ROW_SCHEMA, TIME_COLUMNS

_SOURCE_PREFIX = "source:"


def value_columns(df: DataFrame) -> list[str]:
    """Return all source columns except the table name, time and level columns."""
    return [
        column
        for column in df.columns
        if column not in ("table_name", *TIME_COLUMNS, LEVEL_COLUMN)
    ]


def code_of(column: str) -> str:
    """Return the code that identifies a value column in the dictionary and the parameter catalog."""
    return column.removeprefix(_SOURCE_PREFIX).upper()


def shielded_name(column: str) -> str:
    """Prefix a column that is not in ``SOURCE_ROW_SCHEMA`` to avoid name collisions with internal columns."""
    return (
        column
        if column in SOURCE_ROW_SCHEMA
        else _SOURCE_PREFIX + column.removeprefix(_SOURCE_PREFIX)
    )


def add_source_prefix(df: DataFrame) -> DataFrame:
    return df.toDF(*map(shielded_name, df.columns))


def strip_source_prefix(df: DataFrame) -> DataFrame:
    """Restore each prefixed column's original name, unless another column already uses it."""
    names = df.columns
    return df.toDF(
        *(
            (
                name
                if name.removeprefix(_SOURCE_PREFIX) in names
                else name.removeprefix(_SOURCE_PREFIX)
            )
            for name in names
        )
    )
