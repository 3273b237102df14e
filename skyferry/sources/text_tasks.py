"""Executor-side operations that Spark's text source lacks: writing to explicit file names and listing empty files.

Lines arrive as Arrow batches and are written one buffer at a time. This module is pickled by value with the tasks,
so it imports nothing from the package. Every function is safe to retry on the same rows.
"""

import os
import posixpath
import re
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TEMP_FILE_SCHEMA = "file_path string, part bigint, draft string, bytes bigint"
LISTING_SCHEMA = {
    "name": "string",
    "is_folder": "boolean",
    "bytes": "bigint",
    "modified_millis": "bigint",
}

# Subdirectory that holds a directory's snapshots.
SNAPSHOTS_DIR = "_editions"

# Sentinel part number: write the text only if the target file already exists.
IF_PRESENT = -1

_COPY_BUFFER_BYTES = 8 * 2**20


def open_folder(root: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop directory URI to an Arrow file system and path."""
    scheme, host, path = re.fullmatch("([^:/]+):(?://([^/]*))?(.*)", root).groups()
    if scheme == "file":
        return fs.LocalFileSystem(), path
    filesystem, bucket = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{host}/"
    )
    return filesystem, bucket.rstrip("/") + path


def list_entries(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """List the direct children of each directory ``name`` as paths relative to ``root``, skipping hidden entries."""
    filesystem, root_path = open_folder(root)
    for row in _rows(batches):
        dir_path = f"{root_path}/{row['name']}".rstrip("/")
        if filesystem.get_file_info(dir_path).type != fs.FileType.Directory:
            continue
        children = filesystem.get_file_info(fs.FileSelector(dir_path))
        if entries := [
            entry for entry in children if not entry.base_name.startswith(("_", "."))
        ]:
            yield pa.record_batch(
                {
                    "name": [
                        entry.path.removeprefix(f"{root_path}/") for entry in entries
                    ],
                    "is_folder": [not entry.is_file for entry in entries],
                    "bytes": pa.array([entry.size for entry in entries], pa.int64()),
                    "modified_millis": [
                        (entry.mtime_ns or 0) // 10**6 for entry in entries
                    ],
                }
            )


def write_drafts(
    root: str, staging_dir: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write consecutive rows with the same ``target`` ("<part> <file_path>") to a new temp file in ``staging_dir``."""
    filesystem, root_path = open_folder(root)
    temp_files = []
    for target, chunks in groupby(_pieces(batches), key=itemgetter(0)):
        part, file_path = target.split(" ", 1)
        target_path = f"{root_path}/{_to_relative_path(file_path)}"
        temp_path = f"{staging_dir}/{uuid.uuid4().hex}"
        if (
            int(part) == IF_PRESENT
            and not filesystem.get_file_info(target_path).is_file
        ):
            continue
        with filesystem.open_output_stream(
            f"{root_path}/{temp_path}", compression=None
        ) as output_file:
            for _, text in chunks:
                output_file.write(text)
            temp_files.append(
                {
                    "file_path": file_path,
                    "part": int(part),
                    "draft": temp_path,
                    "bytes": output_file.tell(),
                }
            )
    if temp_files:
        yield pa.RecordBatch.from_pylist(temp_files)


def place_parts(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Copy each part file (``draft``) to its ``offset`` in the merged file (``whole``).

    Requires a mounted file system. Other tasks may write to the same merged file concurrently.
    """
    _, root_path = open_folder(root)
    for part in _rows(batches):
        fd = os.open(f"{root_path}/{part['whole']}", os.O_WRONLY | os.O_CREAT, 0o666)
        with open(fd, "wb") as merged_file, open(
            f"{root_path}/{part['draft']}", "rb"
        ) as part_file:
            merged_file.seek(part["offset"])
            shutil.copyfileobj(part_file, merged_file, _COPY_BUFFER_BYTES)
    yield from ()


def join_parts(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate part files into each merged file (``whole``). Rows must be grouped by file and sorted by part."""
    filesystem, root_path = open_folder(root)
    for merged_path, parts in groupby(_rows(batches), key=itemgetter("whole")):
        attempt_path = f"{root_path}/{merged_path}-{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            attempt_path, compression=None
        ) as merged_file:
            for part in parts:
                with filesystem.open_input_stream(
                    f"{root_path}/{part['draft']}", compression=None
                ) as part_file:
                    shutil.copyfileobj(part_file, merged_file, _COPY_BUFFER_BYTES)
        filesystem.move(attempt_path, f"{root_path}/{merged_path}")
    yield from ()


def publish_drafts(
    root: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Rename each temp file (``draft``) to its ``file_path``, overwriting any existing file."""
    for batch in batches:
        rename_temp_files(root, "", batch)
    yield from ()


def rename_temp_files(root: str, subdir: str, temp_files: pa.RecordBatch) -> None:
    """Move each temp file (``draft``) to its ``file_path`` under ``subdir``."""
    filesystem, root_path = open_folder(root)
    for row in temp_files.to_pylist():
        temp_path = f"{root_path}/{row['draft']}"
        target_path = posixpath.join(
            root_path, subdir, _to_relative_path(row["file_path"])
        )
        filesystem.create_dir(posixpath.dirname(target_path))
        # If the temp file is missing and the target exists, an earlier attempt of this task already moved it.
        if (
            filesystem.get_file_info(temp_path).is_file
            or not filesystem.get_file_info(target_path).is_file
        ):
            filesystem.move(temp_path, target_path)


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return (row for batch in batches for row in batch.to_pylist())


def _pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield (target, concatenated text) for each run of rows with the same target within a batch."""
    for batch in batches:
        runs = pc.run_end_encode(batch["target"])
        texts_by_run = pa.ListArray.from_arrays(
            [0, *runs.run_ends.to_pylist()], batch["text"]
        )
        concatenated = pc.binary_join(texts_by_run, pa.scalar("", batch["text"].type))
        yield from zip(
            runs.values.to_pylist(),
            (text.as_buffer() for text in concatenated),
            strict=True,
        )


def _to_relative_path(file_path: str) -> str:
    segments = file_path.split("/")[1:]
    if not segments or {"", ".", ".."} & set(segments):
        raise ValueError(f"{file_path!r} does not name a file inside the folder")
    if segments[0] == SNAPSHOTS_DIR:
        raise ValueError(f"{file_path!r} would lie among the folder's editions")
    return "/".join(segments)
