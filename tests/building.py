"""Test helpers for building small inputs, reading results and injecting failures."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyferry.schemas import Schema, to_ddl
from skyferry.sources.table import Table
from skyferry.sources.text_reader import TextFolder


class Crash(Exception):
    """A failure injected by a test."""


def create_df(
    spark: SparkSession, schema: Schema, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from dicts, where missing columns are null, or from tuples in schema order."""
    spark_schema = StructType.fromDDL(to_ddl(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(schema, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, optionally selecting the given expressions first."""
    selected_df = df.selectExpr(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is None, value) for value in row],
    )


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def list_files(folder: Path) -> list[str]:
    return sorted(
        str(path.relative_to(folder)) for path in folder.rglob("*") if path.is_file()
    )


def read_committed_files(folder: TextFolder) -> dict[str, str]:
    """Return the contents of committed files as an external reader would see them, keyed by relative path."""
    files = collect_tuples(folder.list_files(), "file_path", "location")
    return {
        path.partition("/")[2]: Path(location.removeprefix("file:")).read_text()
        for path, location in files
    }


@contextmanager
def crashing_before_publish(table: Table) -> Iterator[None]:
    """Make writes to the table fail at commit time, after all their data files have been written."""
    with patch.object(table.folder, "publish_text", side_effect=Crash):
        yield
