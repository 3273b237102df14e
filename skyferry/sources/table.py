"""Partitioned Parquet tables with atomic commits.

Spark writes each change to a new folder. A small versioned JSON manifest then lists the folders that make
up the table, and readers use the latest manifest. A job that fails before committing leaves the table unchanged,
and a DataFrame keeps reading the snapshot it was created from. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from skyferry.functions.sql import is_in
from skyferry.operators.relational import conform_to_schema, empty, union_all
from skyferry.schemas import Schema, to_ddl
from skyferry.settings import rows_per_task
from skyferry.sources.filesystem import Folder

_SPLITS_PER_CLUSTER = 8
_ADOPTED = "adopted"

# Spark sizes tasks by compressed bytes. These are the file and shuffle sizes of a fact that takes 250 bytes to sort.
_BYTES_PER_ROW = {
    "spark.sql.files.maxPartitionBytes": 6,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 12,
}


class WriteTransaction(NamedTuple):
    """A writer ID and sequence number for idempotent writes. A transaction is applied only once, even if retried."""

    writer: str
    number: int


@dataclass
class _Listing:
    version: int = 0
    folders: dict[str, int] = field(default_factory=dict)
    adopted_path: str | None = None
    adopted_but_replaced: list[int] = field(default_factory=list)
    last_written: list[str] = field(default_factory=list)
    last_steps: dict[str, int] = field(default_factory=dict)


@contextmanager
def sortable_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit scan and shuffle partitions to roughly ``rows_per_task`` rows each."""
    original_conf = {key: spark.conf.get(key, None) for key in _BYTES_PER_ROW}
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    try:
        for key, bytes_per_row in _BYTES_PER_ROW.items():
            spark.conf.set(
                key,
                str(
                    min(
                        parse_bytes(spark.conf.get(key)),
                        bytes_per_row * rows_per_task(spark),
                    )
                ),
            )
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class Table:
    """A table at ``path``, partitioned by the integer expression ``partition_by`` and clustered by ``cluster_by``."""

    parquet_options: Mapping[str, object] = {}

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: str = "0",
        cluster_by: Collection[str] = (),
    ):
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self.partition_by = partition_by
        self._cluster_by = cluster_by

    @property
    def version(self) -> int:
        """The number of commits so far; 0 for a table that has never been written."""
        return self._listing().version

    def last_step(self, writer_id: str) -> int:
        return self._listing().last_steps.get(writer_id, -1)

    def read(self, partitions: Collection[int] | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to the given partitions."""
        manifest = self._listing()
        folders = [
            name
            for name, partition in manifest.folders.items()
            if partitions is None or partition in partitions
        ]
        is_requested = "true" if partitions is None else self._in_partitions(partitions)
        is_replaced = is_in(self.partition_by, manifest.adopted_but_replaced)
        return self._read_folders(
            folders, manifest.adopted_path, f"{is_requested} AND NOT {is_replaced}"
        )

    def pieces(self, partitions: Collection[int]) -> dict[int, set[str]]:
        """Return the names of the immutable data segments that currently make up each partition."""
        manifest = self._listing()
        adopted_partitions = (
            set(partitions) - set(manifest.adopted_but_replaced)
            if manifest.adopted_path
            else ()
        )
        segments = {
            partition: {_ADOPTED} if partition in adopted_partitions else set()
            for partition in partitions
        }
        for name, partition in manifest.folders.items():
            segments.get(partition, set()).add(name)
        return segments

    def read_pieces(self, segments: Mapping[int, Collection[str]]) -> DataFrame:
        folders = {name for names in segments.values() for name in names} - {_ADOPTED}
        adopted_filter = self._in_partitions(
            [partition for partition, names in segments.items() if _ADOPTED in names]
        )
        return self._read_folders(
            sorted(folders), self._listing().adopted_path, adopted_filter
        )

    def adopt(self, parquet_path: str) -> None:
        """Initialize a new table from existing Parquet files, which are never copied or modified."""
        if self.version:
            raise ValueError(f"{self.folder.path} already holds a table")
        self._publish(_Listing(adopted_path=Folder(self.spark, parquet_path).path))

    def started_as(self, parquet_path: str) -> bool:
        return (
            self._listing(first=True).adopted_path
            == Folder(self.spark, parquet_path).path
        )

    def append(self, rows: DataFrame, step: WriteTransaction | None = None) -> None:
        self.replace(rows, partitions=(), step=step)

    def last_written(self) -> DataFrame:
        """Read the rows written by the latest commit."""
        return self._read_folders(self._listing().last_written)

    def last_written_to(self, partitions: Collection[int]) -> DataFrame:
        """Read the rows that the latest commit wrote to the given partitions, without opening its other folders."""
        manifest = self._listing()
        return self._read_folders(
            [
                name
                for name in manifest.last_written
                if manifest.folders[name] in partitions
            ]
        )

    def written_partitions(self) -> set[int]:
        """Return the partitions that have rows outside the adopted files. Only the manifest is read."""
        return set(self._listing().folders.values())

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[int] | None = None,
        step: WriteTransaction | None = None,
        kept: DataFrame | None = None,
        pre_commit_hook: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``. Other partitions are not rewritten.

        ``kept`` holds existing rows to retain in these partitions. They are already clustered and are not shuffled.
        ``pre_commit_hook`` is called with the written rows before they become visible to readers.
        """
        manifest = self._listing()
        if step:
            if manifest.last_steps.get(step.writer, -1) >= step.number:
                return
            manifest.last_steps[step.writer] = step.number
        if partitions is None:
            manifest.folders, manifest.adopted_path = {}, None
        else:
            manifest.folders = {
                name: partition
                for name, partition in manifest.folders.items()
                if partition not in partitions
            }
            manifest.adopted_but_replaced = sorted(
                {*manifest.adopted_but_replaced, *partitions}
            )
        written_folders = self._write(rows, kept)
        manifest.folders |= written_folders
        manifest.last_written = sorted(written_folders)
        if pre_commit_hook and written_folders:
            pre_commit_hook(self._read_folders(written_folders))
        self._publish(manifest)

    def unused_folders(self) -> list[str]:
        """List folders left by old versions and aborted writes. They can be deleted once no job is using them."""
        active_folders = self._listing().folders
        return [
            self.folder / name
            for name in self.folder.glob("data/*/part=*")
            if name not in active_folders
        ]

    def _in_partitions(self, partitions: Collection[int]) -> str:
        return is_in(self.partition_by, partitions)

    def _read_folders(
        self,
        names: Collection[str],
        adopted_path: str | None = None,
        adopted_filter: str = "true",
    ) -> DataFrame:
        """Union the named table folders with the rows of the adopted files that match ``adopted_filter``."""
        reader = self.spark.read.schema(to_ddl(self.schema))
        dfs = [reader.parquet(*(self.folder / name for name in names))] if names else []
        if adopted_path:
            dfs.append(reader.parquet(adopted_path).where(adopted_filter))
        return union_all(*dfs) if dfs else empty(self.spark, self.schema)

    def _write(self, rows: DataFrame, kept: DataFrame | None) -> dict[str, int]:
        def prepare_for_write(df: DataFrame) -> DataFrame:
            return conform_to_schema(df, self.schema).selectExpr(
                "*", f"{self.partition_by} AS part"
            )

        # Rebalancing coalesces small partitions to avoid small files, and splits any that are too large after salting.
        sort_columns = ("part", *self._cluster_by)
        rows = prepare_for_write(rows).selectExpr(
            "*", f"spark_partition_id() % {_SPLITS_PER_CLUSTER} AS _share"
        )
        rows = rows.hint("rebalance", *sort_columns, "_share").drop("_share")
        if kept is not None:
            rows = union_all(rows, prepare_for_write(kept))
        output_folder = f"data/{uuid.uuid4().hex}"
        writer = rows.sortWithinPartitions(*sort_columns).write.options(
            **self.parquet_options
        )
        with sortable_tasks(rows.sparkSession):
            writer.partitionBy("part").parquet(self.folder / output_folder)
        return {
            folder: int(folder.rpartition("=")[2])
            for folder in self.folder.glob(f"{output_folder}/part=*")
        }

    def _listing(self, first: bool = False) -> _Listing:
        manifest_paths = self.folder.glob("versions/*.json")
        return (
            _Listing(
                **json.loads(self.folder.read_text(manifest_paths[0 if first else -1]))
            )
            if manifest_paths
            else _Listing()
        )

    def _publish(self, manifest: _Listing) -> None:
        """Commit the manifest as the next version. Raises ``FileExistsError`` if another writer committed it first."""
        manifest.version += 1
        self.folder.publish_text(
            f"versions/{manifest.version:012d}.json", json.dumps(asdict(manifest))
        )
