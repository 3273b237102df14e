"""A directory of Parquet tables containing a snapshot of the source, staged files, store and catalogs."""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from skyferry import schemas
from skyferry.catalogs import Catalogs
from skyferry.functions.times import matches_month_day
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import aggregate
from skyferry.sources.filesystem import Folder
from skyferry.sources.isolation import ReadFailure, FetchResult, with_read_columns
from skyferry.sources.source_files import SourceFiles

TABLES = {
    "forecast_rows": schemas.SOURCE_ROW_SCHEMA,
    "source_columns": schemas.SOURCE_COLUMN_SCHEMA,
    "spool_lines": schemas.LINE_SCHEMA,
    "load_lines": schemas.LINE_SCHEMA,
    "stored_facts": schemas.STORED_FACT_SCHEMA,
    "store_places": schemas.PLACE_SCHEMA,
    "slice_requests": schemas.SLICE_REQUEST_SCHEMA,
    "station_catalog": schemas.STATION_SCHEMA,
    "provider_catalog": schemas.PROVIDER_SCHEMA,
    "parameter_catalog": schemas.PARAMETER_SCHEMA,
    "level_catalog": schemas.LEVEL_SCHEMA,
    "catalog_lines": schemas.CATALOG_LINE_SCHEMA,
}
OPTIONAL_TABLES = {"unit_catalog": schemas.UNIT_RULE_SCHEMA}


class Source(Protocol):
    """Interface for reading the wide source tables from a database or a snapshot of it."""

    @property
    def columns(self) -> DataFrame:
        """The data dictionary: table_name, column_no and column_name."""

    def read(self, tables: Lookup, row_filter: str | None = None) -> DataFrame:
        """Read the given tables' rows that match the filter into one DataFrame with a ``table_name`` column."""

    def fetch(self, tables: Lookup, row_filter: str | None = None) -> FetchResult:
        """Like ``read``, but skip unreadable data and report the failures. The result may include other tables."""

    def salvage(self, tables: Lookup) -> tuple["Source", Sequence[ReadFailure]]:
        """Return a source for the readable tables and the read failures for the rest. No rows are copied."""

    def read_days(self, tables: Lookup, days: Collection[tuple[int, int]]) -> DataFrame:
        """Read the rows that match one of the given (month, day) pairs in any year."""

    def count_rows(self, tables: Lookup) -> DataFrame:
        """Count the given tables' ``source_rows`` per table_name, aar, niva and prog, aggregating at the source."""


class UnionedSource:
    """Base class for sources with all tables unioned into ``rows`` and the data dictionary in ``columns``."""

    rows: DataFrame
    columns: DataFrame

    def read(self, tables: Lookup, row_filter: str | None = None) -> DataFrame:
        return join_lookup(
            self.rows.where(row_filter or "true"),
            tables.select("table_name"),
            ["table_name"],
            "semi",
        )

    def read_days(self, tables: Lookup, days: Collection[tuple[int, int]]) -> DataFrame:
        return self.read(tables, matches_month_day("mnd", "dag", days))

    def count_rows(self, tables: Lookup) -> DataFrame:
        return aggregate(
            self.read(tables),
            ["table_name", "aar", "niva", "prog"],
            "count(*) AS source_rows",
        )


@dataclass(frozen=True)
class SourceCopy(UnionedSource):
    """A source backed by existing DataFrames."""

    rows: DataFrame
    columns: DataFrame

    def fetch(self, tables: Lookup, row_filter: str | None = None) -> FetchResult:
        df = self.read(tables, row_filter)
        return FetchResult(
            df,
            with_read_columns(
                aggregate(df, ["table_name"], "count(*) AS row_count"), df.columns
            ),
        )

    def salvage(self, tables: Lookup) -> tuple[Source, Sequence[ReadFailure]]:
        return self, ()


class ParquetSource(UnionedSource):
    """A source backed by the Parquet files at or under ``path``. Each fetch rescans the files."""

    def __init__(self, spark: SparkSession, path: str, columns: DataFrame):
        self._files = partial(SourceFiles, spark, path)
        self.columns = columns

    @cached_property
    def rows(self) -> DataFrame:
        return self._files().read()

    def fetch(self, tables: Lookup, row_filter: str | None = None) -> FetchResult:
        return self._files().fetch(tables, row_filter)

    def salvage(self, tables: Lookup) -> tuple[Source, Sequence[ReadFailure]]:
        result = self.fetch(tables)
        return SourceCopy(result.rows, self.columns), result.failures


class Archive(Mapping[str, DataFrame]):
    """Lazy mapping from table name to ``<folder>/<name>.parquet``. A table need not exist until it is accessed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name == "forecast_rows":
            return SourceFiles(self.spark, self.path(name)).read()
        if name in OPTIONAL_TABLES and not Folder(self.spark, self.folder).glob(
            f"{name}.parquet"
        ):
            raise KeyError(name)
        return self.spark.read.schema(
            schemas.to_ddl((TABLES | OPTIONAL_TABLES)[name])
        ).parquet(self.path(name))

    def __iter__(self) -> Iterator[str]:
        return iter(TABLES)

    def __len__(self) -> int:
        return len(TABLES)

    @cached_property
    def catalogs(self) -> Catalogs:
        return Catalogs(self)

    @cached_property
    def source(self) -> ParquetSource:
        return ParquetSource(
            self.spark, self.path("forecast_rows"), self["source_columns"]
        )
