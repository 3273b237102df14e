"""Read directories of text files as DataFrames of numbered lines.

The same reader handles files of any size, in parallel blocks. Line feed is the only line separator, and a leading
byte-order mark is stripped from each file.

Files are selected by the glob ``names``. If it has the form ``<folders>/<files>``, only those directories are listed,
at the top level and in every batch directory regardless of its name. Otherwise the whole tree is listed, except for
names starting with ``_`` or ``.``, which Hadoop treats as hidden. If the directory has snapshots (see ``editions``),
each read uses the latest snapshot at the time of the call.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from skyferry.functions.sql import literal, string_array
from skyferry.operators.lookup import Lookup, expected_count_expr, join_lookup
from skyferry.operators.relational import (
    aggregate,
    add_columns_without_inlining,
    empty,
    union_all,
)
from skyferry.schemas import LINE_SCHEMA, to_ddl
from skyferry.settings import rows_per_task
from skyferry.sources.editions import COMMIT_FILE_SUFFIX, Edition
from skyferry.sources.filesystem import TEMP_DIR_PREFIX, Folder, glob_escape
from skyferry.sources.scratch import materialize
from skyferry.sources.text_tasks import SNAPSHOTS_DIR, LISTING_SCHEMA, list_entries

_FOLDERS_PER_TASK = 8
_TYPICAL_LINE_BYTES = 100
_SCHEME_AND_HOST = "^[^/]*:(//[^/]*)?"
_MODIFIED_AT = "TIMESTAMP_NTZ '1970-01-01' + modified_millis * INTERVAL '0.001' SECOND AS modified_at"

# Exclusive upper bound of the per-partition row index in monotonically_increasing_id().
_POSITIONS = 2**33

# Sort key for the blocks of a file. All blocks except the last have the same length.
_BLOCK = f"""IF(_metadata.file_block_start + _metadata.file_block_length < _metadata.file_size,
                _metadata.file_block_start DIV _metadata.file_block_length, {2**29}L) AS block"""


class LineSource(Protocol):
    """A storage-agnostic source of text files. Results include at least the files matching the glob ``names``."""

    def read_lines(self, names: str = "*", numbered: bool = True) -> DataFrame:
        """Return the line table, including empty files. If ``numbered`` is false, line_no may have gaps."""

    def count_lines(self, names: str = "*") -> DataFrame:
        """Return file_path, line_count and modified_at for each file, including empty files."""


@dataclass(frozen=True)
class LineTable:
    """A line source backed by an existing DataFrame."""

    lines: DataFrame

    def read_lines(self, names: str = "*", numbered: bool = True) -> DataFrame:
        return self.lines

    def count_lines(self, names: str = "*") -> DataFrame:
        return aggregate(
            self.lines,
            ["file_path"],
            "count(line) AS line_count",
            "max(modified_at) AS modified_at",
        )


class TextFolder:
    """A line source for the files under ``path``. Each ``file_path`` has the form ``<label>/<relative path>``."""

    def __init__(self, spark: SparkSession, path: str, label: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.label = label

    @property
    def edition(self) -> Edition:
        return Edition.newest(self.folder)

    def read_lines(self, names: str = "*", numbered: bool = True) -> DataFrame:
        files = self._select(names)
        return union_all(files.lines(numbered), files.empty("line_no")).select(
            *LINE_SCHEMA
        )

    def count_lines(self, names: str = "*") -> DataFrame:
        files = self._select(names)
        non_empty_df = files.summarize(
            ["count(*) AS line_count", "max(modified_at) AS modified_at"]
        )
        return union_all(non_empty_df, files.empty("line_count"))

    def list_files(self, names: str = "*") -> DataFrame:
        """List file_path, bytes, modified_at and ``location`` (for external tools) of at least the matching files."""
        return self._select(names).listing()

    def summarize(
        self, *agg_exprs: str, columns: Sequence[str] = (), names: str = "*"
    ) -> DataFrame:
        """Aggregate line, modified_at and ``columns`` by file_path in a single pass, skipping empty files."""
        return self._select(names).summarize(agg_exprs, columns)

    def arrivals(self, names: str, files_per_batch: int) -> DataFrame:
        """Stream the ``uri`` of each unversioned file in a subdirectory and of each commit; see ``read_arrived``."""
        return (
            self.spark.readStream.format("binaryFile")
            .schema(
                "path string, modificationTime timestamp, length bigint, content binary"
            )
            .options(
                recursiveFileLookup=True,
                pathGlobFilter=f"{{{names},*{COMMIT_FILE_SUFFIX}}}",
            )
            # By default Spark ignores a file that is a week older than the newest one it has seen.
            .options(maxFileAge="36500d", maxFilesPerTrigger=files_per_batch)
            .load(f"{glob_escape(self.folder.path)}/*/*")
            .selectExpr("_metadata.file_path AS uri")
        )

    def read_arrived(self, batch: DataFrame, names: str) -> DataFrame:
        """Read the lines for a micro-batch of ``arrivals``, plus all empty files, which streams never emit.

        A snapshot's files are read when its commit file arrives, unless a later snapshot has replaced or deleted them.
        """
        snapshot = self.edition
        new_paths = [
            name
            for (name,) in batch.selectExpr(_relative_path_expr(self.folder)).collect()
        ]
        unversioned = [
            name for name in new_paths if not name.startswith(f"{SNAPSHOTS_DIR}/")
        ]
        commits = [
            name
            for name in new_paths
            if re.fullmatch(rf"{SNAPSHOTS_DIR}/\d+{COMMIT_FILE_SUFFIX}", name)
        ]
        data_dirs = {
            Edition.noted(self.folder, commit).home for commit in commits
        } & set(snapshot.homes)
        committed = [
            f"{data_dir}/{name}"
            for data_dir in data_dirs
            for name in self._found(f"{data_dir}/", "*/*")
        ]
        lines_df = _Selection(
            snapshot, self.label, names, [*unversioned, *committed]
        ).lines(numbered=True)
        return union_all(
            lines_df,
            _Selection(snapshot, self.label, names, self._found("", "*")).empty(
                "line_no"
            ),
        )

    def _select(self, names: str) -> "_Selection":
        snapshot, (dir_glob, _, file_glob) = self.edition, names.rpartition("/")
        roots = ["", *(f"{data_dir}/" for data_dir in snapshot.homes)]
        paths = [
            root + name for root in roots for name in self._subfolders(root, dir_glob)
        ]
        return _Selection(snapshot, self.label, file_glob, paths)

    def _subfolders(self, root: str, dir_glob: str) -> list[str]:
        """Return the subdirectories to scan, none of which is nested in another."""
        if not dir_glob:
            return [""]
        top_level = self._found(root, dir_glob)
        matches = top_level + [
            name
            for name in self._found(root, f"*/{dir_glob}")
            if name.partition("/")[0] not in top_level
        ]
        if hidden := [
            name for name in matches if name.rpartition("/")[2].startswith(("_", "."))
        ]:
            raise ValueError(
                f"Spark cannot read {self.folder / hidden[0]}, because its name starts with '_' or '.'"
            )
        return matches

    def _found(self, root: str, pattern: str) -> list[str]:
        names = (name.removeprefix(root) for name in self.folder.glob(root + pattern))
        return [
            name
            for name in names
            if not name.startswith(TEMP_DIR_PREFIX)
            and name.partition("/")[0] != SNAPSHOTS_DIR
        ]


@dataclass(frozen=True)
class _Selection:
    """The files of one snapshot that match the glob ``names`` at or under the paths in ``places``."""

    edition: Edition
    label: str
    names: str
    places: Sequence[str]

    def lines(self, numbered: bool) -> DataFrame:
        """Return the line table, excluding empty files, which Spark's scans skip."""
        indexed_df = self._scan().selectExpr(
            "*", f"monotonically_increasing_id() % {_POSITIONS} AS position"
        )
        if numbered:
            return self._numbered(indexed_df)
        line_no_expr = f"block * {_POSITIONS} + position + 1 AS line_no"
        return self._in_force(
            indexed_df.selectExpr(
                _relative_path_expr(self._folder), line_no_expr, "line", _MODIFIED_AT
            )
        )

    def summarize(
        self, agg_exprs: Sequence[str], columns: Sequence[str] = ()
    ) -> DataFrame:
        summary_df = aggregate(
            self._scan().selectExpr("uri", "line", _MODIFIED_AT, *columns),
            ["uri"],
            *agg_exprs,
        )
        return self._in_force(
            summary_df.selectExpr(_relative_path_expr(self._folder), "* EXCEPT (uri)")
        )

    def empty(self, zero_column: str) -> DataFrame:
        """Return the empty files. Snapshots contain none, so only unversioned files are listed."""
        unversioned = replace(
            self,
            places=[
                path for path in self.places if not path.startswith(f"{SNAPSHOTS_DIR}/")
            ],
        )
        return (
            unversioned.listing()
            .where("bytes = 0")
            .selectExpr("file_path", f"bytes AS {zero_column}", "modified_at")
        )

    def listing(self) -> DataFrame:
        """List files breadth-first, repartitioning the directories found at each level across the next level's tasks."""
        spark, num_dirs = self._folder.spark, len(self.places)

        def get_num_partitions() -> int:
            return max(
                1,
                min(
                    math.ceil(num_dirs / _FOLDERS_PER_TASK),
                    spark.sparkContext.defaultParallelism,
                ),
            )

        level_dfs = [empty(spark, LISTING_SCHEMA)]
        name_expr = f"get({string_array(self.places)}, int(id)) AS name"
        dirs_df = spark.range(num_dirs, numPartitions=get_num_partitions()).selectExpr(
            name_expr
        )
        while num_dirs:
            entries_df = dirs_df.mapInArrow(
                partial(list_entries, self._folder.path), to_ddl(LISTING_SCHEMA)
            )
            level = Lookup.of(entries_df, "count_if(is_folder) AS folders")
            num_dirs = level.measures["folders"]
            dirs_df = (
                level.rows.where("is_folder")
                .select("name")
                .repartition(get_num_partitions())
            )
            level_dfs.append(
                level.rows.where("NOT is_folder").coalesce(
                    1 + level.row_count // rows_per_task(spark)
                )
            )
        location_expr = f"{literal(self._folder / '')} || name AS location"
        return self._in_force(
            union_all(*level_dfs).selectExpr(
                "name", "bytes", _MODIFIED_AT, location_expr
            )
        )

    @property
    def _folder(self) -> Folder:
        return self.edition.folder

    def _scan(self) -> DataFrame:
        return (
            self._folder.spark.read.schema("value string")
            .options(lineSep="\n", recursiveFileLookup=True, pathGlobFilter=self.names)
            .text([glob_escape(self._folder / path) for path in self.places])
            .selectExpr(
                "_metadata.file_path AS uri",
                _BLOCK,
                "unix_millis(_metadata.file_modification_time) AS modified_millis",
                "value AS line",
            )
        )

    def _numbered(self, indexed_df: DataFrame) -> DataFrame:
        """Number each line by its position in its block plus the line count of the file's preceding blocks.

        The scan is materialized first, because a second scan might split the files at different block boundaries.
        """
        lines_df = materialize(indexed_df)
        block_sizes_df = aggregate(
            lines_df, ["uri", "block"], "min(position) AS start", "count(*) AS size"
        )
        offset_expr = "sum(size) OVER (PARTITION BY uri ORDER BY block) - size - start + 1 AS shift"
        offsets_df = self._in_force(
            block_sizes_df.selectExpr(
                _relative_path_expr(self._folder), "uri", "block", offset_expr, "size"
            )
        )
        offset_lookup = Lookup.of(
            offsets_df.selectExpr("* EXCEPT (size)", expected_count_expr("size"))
        )
        return join_lookup(lines_df, offset_lookup, ["uri", "block"]).selectExpr(
            "file_path", "position + shift AS line_no", "line", _MODIFIED_AT
        )

    def _in_force(self, rows: DataFrame) -> DataFrame:
        """Replace each row's on-disk ``name`` with its file_path, and drop rows from superseded or deleted files."""
        label = literal(f"{self.label}/")
        output_columns = ["file_path", *rows.drop("name").columns]
        if not self.edition.number or all(
            path.startswith(self.edition.home) for path in self.places
        ):
            start = len(f"{self.edition.home}/") + 1 if self.edition.number else 1
            return add_columns_without_inlining(
                rows, f"{label} || substr(name, {start}) AS file_path"
            ).select(*output_columns)
        data_dir_expr = f"IF(startswith(name, '{SNAPSHOTS_DIR}/'), substring_index(name, '/', 2), NULL)"
        file_path_expr = f"{label} || substr(name, coalesce(length({data_dir_expr}) + 2, 1)) AS file_path"
        with_paths_df = add_columns_without_inlining(
            rows, file_path_expr, f"{data_dir_expr} AS found_in"
        )
        joined_df = join_lookup(with_paths_df, self._manifest, ["file_path"], "left")
        return joined_df.where("IF(decided, found_in = home, found_in IS NULL)").select(
            *output_columns
        )

    @cached_property
    def _manifest(self) -> Lookup:
        line_estimate_expr = expected_count_expr(f"bytes DIV {_TYPICAL_LINE_BYTES}")
        file_path_expr = f"{literal(self.label)} || substr(file_path, instr(file_path, '/')) AS file_path"
        return Lookup.of(
            self.edition.manifest().selectExpr(
                file_path_expr, "home", "true AS decided", line_estimate_expr
            )
        )


def _relative_path_expr(folder: Folder) -> str:
    """Build SQL for ``name``, the relative path of ``uri``. Decoding costs more than reading a line, so avoid it if possible."""
    root = folder / ""
    decoded_path_expr = f"url_decode(replace(regexp_replace(uri, '{_SCHEME_AND_HOST}', ''), '+', '%2B'))"
    return f"""IF(startswith(uri, {literal(root)}) AND NOT contains(uri, '%'), substr(uri, {len(root) + 1}),
                  substr({decoded_path_expr}, {len(re.sub(_SCHEME_AND_HOST, "", root)) + 1})) AS name"""
