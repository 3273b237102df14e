"""Immutable, atomically committed snapshots (editions) of a folder of text files.

A job writes its files to a new snapshot directory (``home``). Its *manifest* lists every path tracked by any snapshot,
with either the directory containing the file or the reason it is absent. Readers use the latest snapshot, so files can
be replaced or logically removed without deleting anything, and a failed job has no visible effect.

    _editions/000000000002.edition              the commit file, whose creation publishes the snapshot
    _editions/000000000002-<id>/_manifest/      the manifest, as Parquet
    _editions/000000000002-<id>/b1/M/M_1.load   a data file written by this snapshot

*Untracked* files, placed directly in the folder by other writers, are also read unless the manifest lists their path.
Concurrent writes to a folder are not supported.
"""

import json
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from skyferry.operators.relational import (
    conform_to_schema,
    empty,
    shuffle_join,
    union_all,
)
from skyferry.schemas import to_ddl
from skyferry.sources.edition_sink import SnapshotSink
from skyferry.sources.filesystem import Folder, glob_escape
from skyferry.sources.text_tasks import SNAPSHOTS_DIR

MANIFEST_SCHEMA = {
    "file_path": "string",
    "home": "string",
    "bytes": "bigint",
    "reason": "string",
}
COMMIT_FILE_SUFFIX = ".edition"


@dataclass(frozen=True)
class Edition:
    """A snapshot: its directory (``home``), all its data directories (``homes``) and manifest parts (``pieces``)."""

    folder: Folder
    number: int = 0
    home: str | None = None
    homes: Sequence[str] = ()
    pieces: Sequence[str] = ()

    @classmethod
    def newest(cls, folder: Folder) -> "Edition":
        """Return the latest snapshot. Its number is 0 if the folder has only untracked files."""
        commit_files = folder.glob(f"{SNAPSHOTS_DIR}/*{COMMIT_FILE_SUFFIX}")
        return cls.noted(folder, commit_files[-1]) if commit_files else cls(folder)

    @classmethod
    def noted(cls, folder: Folder, commit_file: str) -> "Edition":
        version = int(
            commit_file.removeprefix(f"{SNAPSHOTS_DIR}/").removesuffix(
                COMMIT_FILE_SUFFIX
            )
        )
        return cls(folder, version, **json.loads(folder.read_text(commit_file)))

    def manifest(self) -> DataFrame:
        spark = self.folder.spark
        paths = [glob_escape(self.folder / part) for part in self.pieces]
        return (
            spark.read.schema(to_ddl(MANIFEST_SCHEMA)).parquet(*paths)
            if paths
            else empty(spark, MANIFEST_SCHEMA)
        )

    def withdrawn(self) -> DataFrame:
        """Return file_path and reason for tombstones (manifest entries with no file)."""
        return self.manifest().where("home IS NULL").select("file_path", "reason")

    def unused_folders(self) -> list[str]:
        """List directories this snapshot does not reference. They can be deleted once no job reads or writes them."""
        snapshot_dirs = self.folder.glob(f"{SNAPSHOTS_DIR}/*-*")
        return [
            self.folder / path
            for path in snapshot_dirs
            if path not in (self.home, *self.homes)
        ]

    def succeed(self, changes: DataFrame, keep_others: bool) -> None:
        """Commit the next snapshot. Each change has a file_path and either draft (temp path) and bytes, or reason."""
        prefix = f"{SNAPSHOTS_DIR}/{self.number + 1:012d}"
        if keep_others and self.pieces:
            changes = union_all(
                changes, shuffle_join(self.manifest(), changes, ["file_path"], "anti")
            )
        entries = conform_to_schema(changes, MANIFEST_SCHEMA | {"draft": "string"})
        _write(
            entries,
            root=self.folder.path,
            home=f"{prefix}-{uuid.uuid4().hex}",
            note=prefix + COMMIT_FILE_SUFFIX,
        )


@contextmanager
def starting_sink(spark: SparkSession) -> Iterator[None]:
    """Warm up the sink's worker processes in the background while the wrapped job prepares a snapshot.

    Startup takes a few seconds once per session and would otherwise delay committing the completed temp files.
    """
    with ThreadPoolExecutor(1) as pool:
        pool.submit(_write, empty(spark, MANIFEST_SCHEMA))
        yield


def _write(rows: DataFrame, **options: str) -> None:
    spark = rows.sparkSession
    spark.dataSource.register(SnapshotSink)
    # Spark resolves the data source in this thread's active session, not in the DataFrame's session.
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
    rows.write.format(SnapshotSink.name()).options(**options).mode("append").save()
