"""Spark data source that commits a snapshot of a folder of text files. See ``editions`` for the format.

Tasks move completed temp files into the snapshot directory and write their part of the manifest. The directory is
invisible to readers until the whole job has succeeded and ``commit`` has written the commit file. This module is
pickled by value and shipped with the tasks.
"""

import json
import sys
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from skyferry.sources.text_tasks import rename_temp_files, open_folder

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass
class ManifestCommitMessage(WriterCommitMessage):
    """The manifest part files written by one task and the snapshot directories they reference."""

    pieces: list[str]
    homes: set[str]


@dataclass
class SnapshotWriter(DataSourceArrowWriter):
    """Writes to the new snapshot directory ``home`` under ``root``, then creates the commit file ``note``."""

    root: str
    home: str
    note: str

    def write(self, batches: Iterator[pa.RecordBatch]) -> ManifestCommitMessage:
        filesystem, folder = open_folder(self.root)
        filesystem.create_dir(f"{folder}/{self.home}/_manifest")
        message = ManifestCommitMessage([], set())
        for batch in batches:
            is_new = batch["draft"].is_valid()
            rename_temp_files(self.root, self.home, batch.filter(is_new))
            snapshot_dirs = pc.if_else(is_new, self.home, batch["home"])
            entries = (
                pa.table(batch)
                .drop_columns(["draft", "home"])
                .append_column("home", snapshot_dirs)
            )
            message.pieces.append(f"{self.home}/_manifest/{uuid.uuid4().hex}.parquet")
            message.homes.update(snapshot_dirs.drop_null().unique().to_pylist())
            pq.write_table(
                entries, f"{folder}/{message.pieces[-1]}", filesystem=filesystem
            )
        return message

    def commit(self, messages: list[ManifestCommitMessage]) -> None:
        """Publish the snapshot, including only manifest parts from task attempts that Spark accepted."""
        filesystem, folder = open_folder(self.root)
        metadata = {
            "home": self.home,
            "homes": sorted(
                {snapshot_dir for message in messages for snapshot_dir in message.homes}
            ),
            "pieces": [part for message in messages for part in message.pieces],
        }
        with filesystem.open_output_stream(f"{folder}/{self.home}/_note") as file:
            file.write(json.dumps(metadata).encode())
        if self._published_home(filesystem, folder):
            raise FileExistsError(
                f"Another job has published {folder}/{self.note} meanwhile"
            )
        filesystem.move(f"{folder}/{self.home}/_note", f"{folder}/{self.note}")

    def abort(self, messages: list[ManifestCommitMessage | None]) -> None:
        """Delete this job's output, unless its commit file was published before the failure."""
        filesystem, folder = open_folder(self.root)
        dir_exists = (
            filesystem.get_file_info(f"{folder}/{self.home}").type
            == fs.FileType.Directory
        )
        if dir_exists and self._published_home(filesystem, folder) != self.home:
            filesystem.delete_dir(f"{folder}/{self.home}")

    def _published_home(self, filesystem: fs.FileSystem, folder: str) -> str | None:
        if not filesystem.get_file_info(f"{folder}/{self.note}").is_file:
            return None
        with filesystem.open_input_stream(f"{folder}/{self.note}") as file:
            return json.loads(file.read())["home"]


class NoOpWriter(DataSourceArrowWriter):
    def write(self, batches: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        return WriterCommitMessage()


class SnapshotSink(DataSource):
    """Sink for manifest rows. New files have a temp path (``draft``) instead of a snapshot directory (``home``).

    Writing is a no-op unless the ``root`` option is set.
    """

    @classmethod
    def name(cls) -> str:
        return "skyferry_edition"

    def writer(self, schema: StructType, overwrite: bool) -> DataSourceArrowWriter:
        if "root" not in self.options:
            return NoOpWriter()
        return SnapshotWriter(
            self.options["root"], self.options["home"], self.options["note"]
        )
