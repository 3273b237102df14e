"""Many text files with chosen names, written together.

All files are drafted in a hidden folder before the first gets its name, so readers never see half a file. A file with
more lines than one task should handle is formatted and sorted in parts by several tasks, and put together afterwards.
"""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame

from skyferry.operators.lookup import Lookup, expected_count_expr, join_lookup
from skyferry.operators.relational import aggregate, union_all
from skyferry.settings import rows_per_task
from skyferry.sources import text_tasks
from skyferry.sources.filesystem import Folder
from skyferry.sources.text_reader import TextFolder

# Lines are sorted by a hash of their target first, which is much faster than by long, similar paths.
_TARGET_EXPRS = (
    "part || ' ' || file_path AS target",
    "xxhash64(part, file_path) AS target_hash",
)

# Readers drop a byte-order mark at the start of a file, so one that belongs to the first line needs another before it.
_PRESERVE_BOM_EXPR = (
    r"IF(line_no = 1 AND startswith(line, '\uFEFF'), '\uFEFF' || line, line) AS line"
)


def write_files(
    target: TextFolder, files: Lookup, lines: DataFrame, keys: Sequence[str]
) -> None:
    """Write loose files that have a header and then their lines in any order. Each replaces any file of its name.

    ``files`` has one row per file: the keys, file_path, header and about how many lines follow as line_count.
    ``lines`` has the keys and line. A line_count of 0 makes no new file, but leaves an earlier one only its header.
    """
    header_part = f"IF(line_count = 0, {text_tasks.IF_PRESENT}L, 0L)"
    _write_unversioned_files(
        target.folder, _build_texts_with_headers(files, lines, keys, header_part)
    )


def write_snapshot(
    target: TextFolder,
    files: Lookup,
    lines: DataFrame,
    keys: Sequence[str],
    withdrawn: DataFrame | None = None,
) -> None:
    """Publish the files, given as for ``write_files``, all in one step. A file without lines gets only its header.

    With ``withdrawn`` (file_path and reason), the new edition has no file under these names and keeps the other files
    of the edition before. Without, it has nothing of earlier editions.
    """
    edition = target.edition
    with _write_temp_files(
        target.folder, _build_texts_with_headers(files, lines, keys, "0L")
    ) as drafts:
        if withdrawn is None:
            edition.succeed(drafts, keep_others=False)
        else:
            edition.succeed(union_all(drafts, withdrawn), keep_others=True)


def write_lines_as_files(
    target: TextFolder, lines: DataFrame, keep_numbers: bool = True
) -> None:
    """Write a line table out as the loose files that it describes.

    Where a number has no line, a blank one is written if ``keep_numbers`` is set, so that the other lines
    keep their numbers; otherwise nothing, so that the file keeps its number of lines.
    """
    limit = rows_per_task(target.spark)
    placed = lines.selectExpr(
        "*", f"greatest(line_no - 1, 0) DIV {limit} AS part"
    ).selectExpr(
        *_TARGET_EXPRS, f"line_no - part * {limit} AS position", _PRESERVE_BOM_EXPR
    )
    skipped = "position - lag(position, 1, 0) OVER (PARTITION BY target_hash, target ORDER BY position) - 1"
    in_place = rf"IF(position = 0, '', repeat('\n', int({skipped})) || coalesce(line, '') || '\n')"
    text = in_place if keep_numbers else r"coalesce(line || '\n', '')"
    _write_unversioned_files(
        target.folder,
        placed.repartition("target_hash").selectExpr(
            "* EXCEPT (line)", f"{text} AS text"
        ),
    )


def _build_texts_with_headers(
    files: Lookup, lines: DataFrame, keys: Sequence[str], header_part: str
) -> DataFrame:
    parts = (
        f"greatest(ceil(line_count / {rows_per_task(lines.sparkSession)}), 1) AS parts"
    )
    headers = files.rows.selectExpr(
        "file_path", f"{header_part} AS part", "0L AS position", "header AS line"
    )
    # Dealing by partition of origin, unlike by content, also spreads a flood of identical lines.
    dealt = lines.selectExpr(*keys, "line", "spark_partition_id() AS origin")
    body = join_lookup(
        dealt,
        files.select(*keys, "file_path", parts, expected_count_expr("line_count")),
        keys,
    ).selectExpr("file_path", "origin % parts AS part", "1L AS position", "line")
    texts = union_all(headers, body).selectExpr(
        *_TARGET_EXPRS, "position", r"line || '\n' AS text"
    )
    return texts.repartition("target_hash")


def _write_unversioned_files(folder: Folder, texts: DataFrame) -> None:
    with _write_temp_files(folder, texts) as drafts:
        _run_on_executors(text_tasks.publish_drafts, folder, drafts)


@contextmanager
def _write_temp_files(folder: Folder, texts: DataFrame) -> Iterator[DataFrame]:
    """Write texts that are partitioned by their target, and give file_path, draft and bytes of each whole file."""
    with folder.workbench() as bench:
        ordered = texts.sortWithinPartitions(
            "target_hash", "target", "position"
        ).select("target", "text")
        drafts = ordered.mapInArrow(
            partial(text_tasks.write_drafts, folder.path, bench),
            text_tasks.TEMP_FILE_SCHEMA,
        )
        parts = Lookup.of(drafts, "count_if(part > 0) AS later_parts")
        yield (
            _concatenate_parts(folder, bench, parts.rows)
            if parts.measures["later_parts"]
            else parts.rows
        )


def _concatenate_parts(folder: Folder, bench: str, parts: DataFrame) -> DataFrame:
    """Make one draft of the parts of each file, in the way that leaves least to a single task.

    On a mounted file system, the sizes of the earlier parts add up to each part's offset, and all are put there side
    by side. HDFS joins files by itself. Only where neither works does one task copy all the parts of a file.
    """
    whole = f"IF(count(*) OVER (PARTITION BY file_path) > 1, '{bench}/' || sha2(file_path, 256), draft) AS whole"
    offset = "sum(bytes) OVER (PARTITION BY file_path ORDER BY part) - bytes AS offset"
    placed = Lookup.of(
        parts.selectExpr("*", whole, offset), "count_if(whole != draft) AS moving"
    )
    moving = placed.rows.where("whole != draft")
    tasks = max(placed.measures["moving"], 1)
    if folder.is_mounted:
        _run_on_executors(
            text_tasks.place_parts,
            folder,
            moving.repartitionByRange(tasks, "whole", "part"),
        )
    elif folder.can_concatenate:
        in_order = "sort_array(collect_list(struct(part, draft)) FILTER (WHERE bytes > 0)).draft"
        for name, drafts in aggregate(moving, ["whole"], in_order).toLocalIterator():
            folder.concatenate(drafts, name)
    else:
        together = moving.repartition(tasks, "whole").sortWithinPartitions(
            "whole", "part"
        )
        _run_on_executors(text_tasks.join_parts, folder, together)
    return aggregate(
        placed.rows, ["file_path", "whole AS draft"], "sum(bytes) AS bytes"
    )


def _run_on_executors(work: Callable, folder: Folder, rows: DataFrame) -> None:
    rows.mapInArrow(
        partial(work, folder.path), text_tasks.TEMP_FILE_SCHEMA
    ).write.format("noop").mode("append").save()
