"""SQL expressions for parsing metadata from table names and file paths.

The model and station are only recorded in the table name, ``<model>_<station>``. Staged files are stored
at ``<out or load>/<batch>/<model>/<table>.<out or load>``. The expressions read the columns
``table_name`` and ``file_path``.
"""

from collections.abc import Iterable
from enum import StrEnum

from skyferry.functions.sql import matches_regex, is_in, string_array

STATION = "substring_index(table_name, '_', -1)"
MODEL = f"left(table_name, length(table_name) - length({STATION}) - 1)"
NUMERIC_STATION = matches_regex(STATION, "[0-9]+")

FILE_NAME = "substring_index(file_path, '/', -1)"
FILE_TABLE = f"substring_index({FILE_NAME}, '.', 1)"
FILE_FOLDER = "substring_index(substring_index(file_path, '/', -2), '/', 1)"
FILE_BATCH = "split_part(file_path, '/', 2)"


class FileKind(StrEnum):
    """Staged file type. The value is both the first path segment and the file extension."""

    SPOOL = "out"
    LOAD = "load"


def is_staged_file(kind: FileKind, models: Iterable[str]) -> str:
    """Match only files of type ``kind`` that are in a listed model's directory and prefixed with its name."""
    return (
        f"endswith(file_path, '.{kind}') AND {is_in(FILE_FOLDER, models)}"
        f" AND startswith({FILE_NAME}, {FILE_FOLDER} || '_')"
    )


def counterpart_path(kind: FileKind) -> str:
    """Build the path of the file of type ``kind`` with the same batch, model and base name."""
    return f"regexp_replace(file_path, '^[^/]*/(.*)[.][^.]*$', '{kind}/$1.{kind}')"


def matching_models(models: Iterable[str]) -> str:
    """Build an array of the models for which the table name starts with ``<model>_``."""
    return f"filter({string_array(models)}, candidate -> startswith(table_name, candidate || '_'))"


def escape_path_segment(name: str) -> str:
    """Escape a name for use as a path segment, changing it only where it would be split, hidden or empty."""
    for char in "%/:.":
        name = f"replace({name}, '{char}', '%{ord(char):02X}')"
    return f"coalesce(nullif(regexp_replace({name}, '^_', '%5F'), ''), '%')"
