"""Read source tables from Parquet files whose columns and column types may differ.

A row's table comes from its ``table_name`` column or from its file's ``table_name=<name>`` partition directory.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import batched
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType, StringType, StructField, StructType

from skyferry.operators.lookup import Lookup
from skyferry.operators.relational import aggregate, conform_to_schema, empty, union_all
from skyferry.schemas import SOURCE_ROW_SCHEMA
from skyferry.sources.filesystem import Folder, glob_escape
from skyferry.sources.isolation import (
    TABLE_SUMMARY_SCHEMA,
    ReadFailure,
    FetchResult,
    SourceError,
    bisect_failures,
    with_read_columns,
)
from skyferry.sources.scratch import checkpoint

# Limits the work wasted when a corrupt file fails its batch.
FILES_PER_BATCH = 10_000

_MAX_CONCURRENT_ATTEMPTS = 8
_FILE_ERROR_PATTERN = re.compile(
    r"\[(FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|CANNOT_MERGE_|PARQUET_|CAST_)"
)
_TABLE_NAME = StructField("table_name", StringType())


@dataclass(frozen=True)
class _Kind:
    """A group of files with compatible schemas, and their fields keyed by lowercase name."""

    files: Sequence[str]
    fields: dict[str, StructField]

    @property
    def numeric(self) -> list[str]:
        """The standard columns, which must cast to numbers regardless of type, plus any extra numeric columns."""
        columns = (name for name in self.fields if name != _TABLE_NAME.name)
        return [
            name
            for name in columns
            if name in SOURCE_ROW_SCHEMA
            or isinstance(self.fields[name].dataType, NumericType)
        ]

    def agrees_with(self, other: "_Kind") -> bool:
        return all(
            field.dataType == other.fields.get(name, field).dataType
            for name, field in self.fields.items()
        )


class SourceFiles:
    """Reader for the files at or under ``path``. Spark tasks read schemas and rows; only file names are collected."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = Folder(spark, path).path

    def read(self) -> DataFrame:
        """Read all rows, with the standard columns and every extra numeric column found in any file."""
        schema_groups, failures = self._sort_into_kinds([self.path])
        if failures:
            schema_groups, failures = self._sort_into_kinds(self._files)
        if failures:
            raise SourceError(
                f"{len(failures)} source files cannot be read, among them {': '.join(failures[0])}"
            )
        return self._stacked(schema_groups)

    def fetch(self, tables: Lookup, row_filter: str | None = None) -> FetchResult:
        """Fetch at least the given tables from all readable files, skipping other tables' partition directories.

        Bad files are isolated in two passes: a cheap schema check, then a full row scan.
        """
        schema_groups, failures = self._sort_into_kinds(self._files_for(tables))
        readable_groups, summary_dfs = [], []
        for group in schema_groups:
            batch_summaries, scan_failures = self._isolate(
                group.files, partial(self._contents, group.fields, row_filter)
            )
            failures += scan_failures
            summary_dfs += [summary_df for _, summary_df in batch_summaries]
            if batch_summaries:
                readable_groups.append(
                    _Kind(
                        [file for files, _ in batch_summaries for file in files],
                        group.fields,
                    )
                )
        return FetchResult(
            self._stacked(readable_groups).where(row_filter or "true"),
            union_all(empty(self.spark, TABLE_SUMMARY_SCHEMA), *summary_dfs),
            [
                ReadFailure(table, file, message)
                for file, message in failures
                for table in self._tables_in(file)
            ],
        )

    @cached_property
    def _files(self) -> list[str]:
        df = self.spark.read.schema(StructType([_TABLE_NAME])).parquet(
            glob_escape(self.path)
        )
        return sorted(
            re.sub("^file://", "file:", unquote(uri)) for uri in df.inputFiles()
        )

    def _files_for(self, tables: Lookup) -> list[str]:
        table_by_file = {file: self._folder_table(file) for file in self._files}
        if not any(table_by_file.values()):
            return self._files
        requested_tables = {
            None,
            *tables.rows.select("table_name").toArrow()[0].to_pylist(),
        }
        return [
            file for file, table in table_by_file.items() if table in requested_tables
        ]

    def _folder_table(self, file: str) -> str | None:
        match = re.search("/table_name=([^/]+)/", file.removeprefix(self.path))
        return match and unquote(match[1])

    def _tables_in(self, file: str) -> list[str | None]:
        """Identify the tables in a bad file from its partition directory or its readable data, if possible."""
        if table := self._folder_table(file):
            return [table]
        results, _ = self._isolate(
            [file], lambda files: self._read(files, [_TABLE_NAME]).distinct().collect()
        )
        return [row.table_name for _, rows in results for row in rows] or [None]

    def _sort_into_kinds(
        self, files: Sequence[str]
    ) -> tuple[list[_Kind], list[tuple[str, str]]]:
        """Group files by schema: bisect to isolate type conflicts and bad files, then merge compatible groups."""
        results, failures = self._isolate(files, self._kind_of)
        schema_groups: list[_Kind] = []
        for _, group in results:
            if compatible_group := next(
                (other for other in schema_groups if other.agrees_with(group)), None
            ):
                schema_groups.remove(compatible_group)
                group = _Kind(
                    [*compatible_group.files, *group.files],
                    group.fields | compatible_group.fields,
                )
            schema_groups.append(group)
        return schema_groups, failures

    def _kind_of(self, files: Sequence[str]) -> _Kind:
        fields = {field.name.lower(): field for field in self._read(files).schema}
        return _Kind(files, fields | {_TABLE_NAME.name: _TABLE_NAME})

    def _contents(
        self,
        fields: dict[str, StructField],
        row_filter: str | None,
        files: Sequence[str],
    ) -> DataFrame:
        """Count rows per table. Hashing the rows forces Spark to decode every value, which exposes corrupt data."""
        group = _Kind(files, fields)
        hashed_df = (
            self._stacked([group])
            .where(row_filter or "true")
            .selectExpr("table_name", "hash(*) AS row_hash")
        )
        counts_df = checkpoint(
            aggregate(
                hashed_df, ["table_name"], "count(*) AS row_count", "max(row_hash)"
            )
        )
        return with_read_columns(counts_df, group.numeric)

    def _stacked(self, schema_groups: Sequence[_Kind]) -> DataFrame:
        extra_columns = sorted(
            {name for group in schema_groups for name in group.numeric}
            - SOURCE_ROW_SCHEMA.keys()
        )
        schema = SOURCE_ROW_SCHEMA | dict.fromkeys(extra_columns, "double")
        dfs = []
        for group in schema_groups:
            df = self._read(
                group.files,
                [_TABLE_NAME, *(group.fields[name] for name in group.numeric)],
            )
            dfs.append(conform_to_schema(df.toDF(*map(str.lower, df.columns)), schema))
        return union_all(*dfs) if dfs else empty(self.spark, schema)

    def _read(
        self, files: Sequence[str], fields: list[StructField] | None = None
    ) -> DataFrame:
        reader = (
            self.spark.read.schema(StructType(fields))
            if fields
            else self.spark.read.option("mergeSchema", True)
        )
        if self.path in files or len(files) == len(self._files):
            return reader.parquet(glob_escape(self.path))
        return reader.option("basePath", self.path).parquet(*map(glob_escape, files))

    @staticmethod
    def _isolate(
        files: Sequence[str], read_batch: Callable
    ) -> tuple[list, list[tuple[str, str]]]:
        return bisect_failures(
            batched(files, FILES_PER_BATCH),
            read_batch,
            _is_file_error,
            _MAX_CONCURRENT_ATTEMPTS,
        )


def _is_file_error(cause: JavaObject) -> bool:
    return bool(_FILE_ERROR_PATTERN.match(cause.getMessage() or ""))
