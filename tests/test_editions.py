"""Text file snapshots (editions) commit atomically and never modify earlier snapshots. Test data is synthetic."""

from dataclasses import dataclass
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from skyferry.operators.lookup import Lookup
from skyferry.settings import BROADCAST_BYTES
from skyferry.sources.edition_sink import SnapshotWriter
from skyferry.sources.text_reader import TextFolder
from skyferry.sources.text_writer import write_snapshot
from skyferry.streaming.ingest import LoadUpsert
from tests.building import (
    list_files,
    create_df,
    write_lines,
    read_committed_files,
    collect_tuples,
)
from tests.odd_rows import build_load_line

CHANGE_SCHEMA = {"file_path": "string", "draft": "string", "reason": "string"}


@dataclass
class Publisher:
    folder: TextFolder
    path: Path

    def publish(self, line_by_name, withdrawn=(), line="line"):
        """Commit files containing a header and one line. With ``withdrawn=None``, replace all earlier files."""
        spark = self.folder.spark
        lines_df = create_df(
            spark, {"name": "string", "line": "string"}, line_by_name.items()
        )
        header_expr = r"'velda40\t1,2,3\t' AS header"
        files = Lookup.of(
            lines_df.selectExpr(
                "name", "'load/' || name AS file_path", header_expr, "1 AS line_count"
            )
        )
        if withdrawn is not None:
            withdrawn = create_df(
                spark,
                CHANGE_SCHEMA,
                [(f"load/{name}", None, "spoiled") for name in withdrawn],
            )
        write_snapshot(
            self.folder,
            files,
            lines_df.selectExpr("name", f"{line} AS line"),
            ["name"],
            withdrawn,
        )

    def in_force(self):
        return {
            name: text.splitlines()[-1]
            for name, text in read_committed_files(self.folder).items()
        }

    def on_disk(self):
        return {name: (self.path / name).read_bytes() for name in list_files(self.path)}


@pytest.fixture
def publisher(spark, tmp_path):
    path = tmp_path / "load [1] %20"
    return Publisher(TextFolder(spark, str(path), "load"), path)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_all_readers_see_latest_snapshot_and_untracked_files(
    publisher, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    folder = publisher.folder
    for name in ("b/M/loose", "b/M/replaced", "b/M/loose_withdrawn"):
        write_lines(publisher.path / name, "header", "by hand")
    write_lines(publisher.path / "b/M/kept")
    publisher.publish(
        {"b/M/kept": "first", "b/M/replaced": "first", "_redo/M/withdrawn": "first"}
    )
    previous_df = folder.read_lines("M/*", numbered=False)
    previous_files = publisher.on_disk()
    publisher.publish(
        {"b/M/replaced": "second"},
        withdrawn=["_redo/M/withdrawn", "b/M/loose_withdrawn"],
    )

    expected = [
        ("load/b/M/kept", "first"),
        ("load/b/M/loose", "by hand"),
        ("load/b/M/replaced", "second"),
    ]
    assert (
        collect_tuples(
            folder.read_lines("M/*").where("line_no != 1"), "file_path", "line"
        )
        == expected
    )
    assert collect_tuples(folder.read_lines(numbered=False), "file_path") == sorted(
        [(path,) for path, _ in expected] * 2
    )
    assert collect_tuples(folder.count_lines("M/*"), "file_path", "line_count") == [
        (path, 2) for path, _ in expected
    ]
    assert TextFolder(
        folder.spark, str(publisher.path), "other label"
    ).list_files().count() == len(expected)
    assert collect_tuples(folder.edition.withdrawn(), "count(*)", "max(reason)") == [
        (2, "spoiled")
    ]
    assert previous_df.where("line = 'first'").count() == 3
    assert previous_files.items() <= publisher.on_disk().items()


def test_withdrawn_file_can_be_republished_and_overwrite_leaves_old_snapshots_unused(
    publisher,
):
    publisher.publish({"a": "1", "b": "1"})
    publisher.publish({}, withdrawn=["a"])
    publisher.publish({"a": "3"})
    assert publisher.in_force() == {"a": "3", "b": "1"}
    assert len(publisher.folder.edition.unused_folders()) == 1
    publisher.publish({}, withdrawn=None)
    assert publisher.in_force() == {}
    assert len(publisher.folder.edition.unused_folders()) == 3


def test_failure_during_staging_or_rename_is_rolled_back(spark, publisher):
    publisher.publish({"a": "1", "b": "1"})
    files_before = publisher.on_disk()
    with pytest.raises(PySparkException, match="broken line"):
        publisher.publish(
            {"a": "2", "c": "2"},
            ["b"],
            line="IF(name = 'c', raise_error('broken line'), line)",
        )
    write_lines(publisher.path / "_drafts/a", "2")
    changes = [
        ("load/a", "_drafts/a", None),
        ("load/b", None, "spoiled"),
        ("load/c", "_drafts/lost", None),
    ]
    with pytest.raises(PySparkException, match="_drafts/lost"):
        publisher.folder.edition.succeed(
            create_df(spark, CHANGE_SCHEMA, changes).coalesce(1), keep_others=True
        )
    assert publisher.on_disk() == files_before
    assert publisher.in_force() == {"a": "1", "b": "1"}


def test_commit_from_stale_snapshot_is_rejected(spark, publisher):
    base_snapshot = publisher.folder.edition
    publisher.publish({"a": "1"})
    files_before = publisher.on_disk()
    with pytest.raises(PySparkException, match="Another job has published"):
        base_snapshot.succeed(
            create_df(spark, CHANGE_SCHEMA, [("load/a", None, "spoiled")]),
            keep_others=True,
        )
    assert publisher.on_disk() == files_before


def test_retried_task_commits_once_and_abort_after_commit_removes_nothing(publisher):
    write_lines(publisher.path / "_drafts/a", "1")
    writer = SnapshotWriter(
        publisher.folder.folder.path, "_editions/1-x", "_editions/000000000001.edition"
    )
    batch = pa.record_batch(
        {
            "file_path": ["load/a"],
            "draft": ["_drafts/a"],
            "home": pa.nulls(1, pa.string()),
        }
    )
    commit_messages = [writer.write(iter([batch])) for _ in range(2)]
    assert publisher.in_force() == {}
    writer.commit(commit_messages[1:])
    writer.abort(commit_messages[1:])
    assert publisher.in_force() == {"a": "1"}
    assert publisher.folder.edition.manifest().count() == 1


def test_stream_reads_only_committed_snapshots(spark, catalogs, tmp_path):
    publisher = Publisher(
        TextFolder(spark, str(tmp_path / "load"), "load"), tmp_path / "load"
    )
    job = LoadUpsert(spark, str(tmp_path / "job"), catalogs)
    format_name = "_redo/VELDA1/VELDA1_{}.load".format
    publisher.publish(
        {format_name(place): build_load_line(place=place) for place in "12"}
    )
    publisher.publish({}, withdrawn=[format_name(2)])
    write_lines(
        tmp_path / "load/_editions/000000000003-killed" / format_name(9),
        "velda40\t1,2,3\t",
        build_load_line(place="9"),
    )
    job.start(inbox=publisher.folder).awaitTermination()
    publisher.publish({format_name(3): build_load_line(place="3")})
    job.start(inbox=publisher.folder).awaitTermination()
    assert collect_tuples(job.result(), "placename", "file_path") == [
        (place, f"load/{format_name(place)}") for place in "13"
    ]
