"""Check text I/O against literal text so that reader and writer bugs cannot cancel out. All content is synthetic."""

import os
import uuid
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark import SparkContext
from pyspark.errors import PythonException

from skyferry.functions.names import MODEL, FileKind
from skyferry.operators.staging import staged_files_glob
from skyferry.plans.migrate import Conversion
from skyferry.schemas import (
    FACT_SCHEMA,
    LINE_SCHEMA,
    SOURCE_COLUMN_SCHEMA,
    SOURCE_ROW_SCHEMA,
    STORED_FACT_SCHEMA,
)
from skyferry.settings import ROWS_PER_TASK, Settings
from skyferry.sources import text_reader, text_tasks
from skyferry.sources.filesystem import Folder
from skyferry.sources.load_files import IS_WRITABLE, LoadFiles, export_facts
from skyferry.sources.spools import read_tokens, spool_path_expr, write_spools
from skyferry.sources.text_reader import TextFolder
from skyferry.sources.text_writer import write_lines_as_files
from tests.building import (
    list_files,
    create_df,
    write_lines,
    read_committed_files,
    collect_tuples,
)
from tests.comparison import assert_same_rows
from tests.odd_rows import build_fact, build_source_row, build_text_file_rows


def test_paginated_spool_converts_to_expected_load_file(spark, catalogs, tmp_path):
    header = "  AAR MND DAG TIM PROG         TT       TT.K         DD         RR          P         UU   XX"
    duplicate_line = " 2001   1   2  12    6       5.50         NA     180.00        .50    1013.25         NA 1.00"
    issued_at_start = " 2001   1   2   6    6       4.00       4.50      90.00        .00    1010.00      70.00 1.00"
    year_end_line = " 2001  12  31  24   48         NA      -1.00         NA         NA         NA      80.00   NA"
    write_lines(
        tmp_path / "out/b1/VELDA1/VELDA1_800002.v2.out",
        "",
        header,
        issued_at_start,
        duplicate_line,
        "",
        header,
        duplicate_line,
        year_end_line,
    )

    conversion = Conversion(
        TextFolder(spark, str(tmp_path / "out"), "out").read_lines(),
        catalogs,
        Settings(namespace="9,9"),
    )
    load_folder = TextFolder(spark, str(tmp_path / "load"), "load")
    conversion.write_load_files(load_folder)

    contents = read_committed_files(load_folder)
    assert list(contents) == ["b1/VELDA1/VELDA1_800002.v2.load"]
    load_header, *fact_lines = (
        contents["b1/VELDA1/VELDA1_800002.v2.load"].replace("\t", "|").splitlines()
    )
    noon_fields = (
        "800002|2001-01-02T06:00:00+00|2001-01-02T12:00:00+00|2001-01-02T12:00:00+00"
    )
    year_start_fields = (
        "800002|2001-12-30T00:00:00+00|2002-01-01T00:00:00+00|2002-01-01T00:00:00+00"
    )
    assert load_header == "velda40|9,9|"
    assert sorted(fact_lines) == [
        f"101325.0|{noon_fields}|reduced pressure|metres over ground|0.0|0.0|",
        f"272.15|{year_start_fields}|filtered temperature|metres over ground|1.5|1.5|",
        f"278.65|{noon_fields}|dry bulb temperature|metres over ground|1.5|1.5|",
        f"3.141592653589793|{noon_fields}|wind bearing|metres over ground|10.0|10.0|",
        f"5.0E-4|{noon_fields}|precipitation depth|metres over ground|0.0|0.0|",
        f"80.0|{year_start_fields}|moisture saturation|NA|NA|NA|",
    ]


def test_source_table_exports_to_expected_spool_and_rerun_overwrites_it(
    spark, tmp_path
):
    columns_df = create_df(
        spark,
        SOURCE_COLUMN_SCHEMA,
        [
            ("M_1", position, name)
            for position, name in enumerate(["AAR", "P", "TT_K", "NIVA"], 1)
        ],
    )
    folder = TextFolder(spark, str(tmp_path), "out")
    versions = [
        (
            [build_source_row("M_1", 2001, 1, 1, 0, 0, p=1e31, tt_k=-1.005)],
            f"2001 1{'0' * 31}.00 -1.01 NA\n",
        ),
        (
            [build_source_row("M_1", 2002, 1, 1, 0, 0, p=0.004, niva=850)],
            "2002 0.00 NA 850\n",
        ),
        ([], ""),
    ]
    for rows, expected_body in versions:
        write_spools(
            folder,
            create_df(spark, SOURCE_ROW_SCHEMA, rows),
            columns_df,
            spool_path_expr(MODEL),
        )
        assert list_files(tmp_path) == ["M/M_1.out"]
        assert (
            tmp_path / "M/M_1.out"
        ).read_text() == f"AAR P TT.K NIVA\n{expected_body}"


@pytest.mark.parametrize("block_bytes", [300, 2**20])
def test_read_lines_is_independent_of_split_size(
    spark, tmp_path, configure, block_bytes
):
    configure("spark.sql.files.maxPartitionBytes", block_bytes)
    write_lines(tmp_path / "marked.txt", "\ufefffirst", "\ufeffsecond")
    write_lines(tmp_path / "a b+c%20/å.txt", *map(str, range(1, 1001)))
    write_lines(tmp_path / "empty.txt")
    (tmp_path / "unended.txt").write_bytes(b"\n\r\nlast")
    for path in tmp_path.rglob("*.txt"):
        os.utime(path, (86_400, 86_400))
    modified_at = datetime(1970, 1, 2)
    expected = [
        *(
            ("x/a b+c%20/å.txt", line_no, str(line_no), modified_at)
            for line_no in range(1, 1001)
        ),
        ("x/empty.txt", 0, None, modified_at),
        ("x/marked.txt", 1, "first", modified_at),
        ("x/marked.txt", 2, "\ufeffsecond", modified_at),
        *(
            ("x/unended.txt", line_no, line, modified_at)
            for line_no, line in enumerate(["", "\r", "last"], 1)
        ),
    ]
    assert (
        collect_tuples(TextFolder(spark, str(tmp_path), "x").read_lines()) == expected
    )


def test_model_glob_reads_all_batches_and_excludes_other_files(spark, tmp_path):
    staged_rows = [
        *build_text_file_rows("out/_redo/M/M_1.out", "\ufeffa", "b"),
        *build_text_file_rows("out/.old/M/M_2.out"),
    ]
    excluded_rows = [
        *build_text_file_rows("out/_redo/M/M_1.out.volume-1", "stray"),
        *build_text_file_rows("out/b/N/N_1.out"),
    ]
    folder = TextFolder(spark, str(tmp_path), "out")
    model_glob = staged_files_glob(FileKind.SPOOL, ["M"])
    write_lines_as_files(
        folder, create_df(spark, LINE_SCHEMA, staged_rows + excluded_rows)
    )
    assert_same_rows(
        folder.read_lines(model_glob).drop("modified_at"),
        create_df(spark, LINE_SCHEMA, staged_rows).drop("modified_at"),
    )
    assert collect_tuples(folder.count_lines(model_glob), "line_count") == [(0,), (2,)]


def test_multipart_export_writes_single_file_and_smaller_export_overwrites_it(
    spark, tmp_path, configure
):
    configure(ROWS_PER_TASK, 10)
    for row_count in (40, 3):
        facts_df = create_df(
            spark, STORED_FACT_SCHEMA, [build_fact(1.0)] * row_count
        ).repartition(4)
        folder = TextFolder(spark, str(tmp_path), "load")
        export_facts(folder, facts_df)
        (text,) = read_committed_files(folder).values()
        header, *lines = text.splitlines()
        assert (header, len(lines), len(set(lines))) == (
            "velda40\t1,2,3\t",
            row_count,
            1,
        )


@pytest.mark.parametrize("numbered", [True, False])
def test_only_first_line_of_load_file_is_parsed_as_header(
    spark, tmp_path, configure, numbered
):
    configure("spark.sql.files.maxPartitionBytes", 1000)
    header = "velda40\t1,2,3\t"
    timestamp = "2001-01-03T06:00:00+00"
    body = [
        f"1.5\t800001\t{timestamp}\t{timestamp}\t{timestamp}\twind\tNA\tNA\tNA\t"
    ] * 30
    files = {
        "blank_first": ["", header, *body],
        "empty": [],
        "good": [header, *body, "", *body],
        "header_again": [header, *body, header],
        "header_last": [*body, header],
        "header_only": [header],
        "no_such_day": [header, body[0].replace("01-03", "02-30")],
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, *lines)
    load_files = LoadFiles(
        TextFolder(spark, str(tmp_path), "load").read_lines(numbered=numbered)
    )
    assert collect_tuples(
        load_files.files.rows, "file_path", "status", "dataprovider", "fact_count"
    ) == [
        ("load/blank_first", "no_header", None, 0),
        ("load/empty", "no_header", None, 0),
        ("load/good", "good", "velda40", 60),
        ("load/header_again", "malformed_line", "velda40", 0),
        ("load/header_last", "no_header", None, 0),
        ("load/header_only", "good", "velda40", 0),
        ("load/no_such_day", "malformed_line", "velda40", 0),
    ]
    assert (
        collect_tuples(load_files.facts(), "file_path", "value")
        == [("load/good", 1.5)] * 60
    )


def test_store_export_round_trips_exactly(spark, archive, tmp_path):
    folder = TextFolder(spark, str(tmp_path), "load")
    export_facts(folder, archive["stored_facts"])
    actual_df = LoadFiles(folder.read_lines()).facts().select(*FACT_SCHEMA)
    expected_df = archive["stored_facts"].where(IS_WRITABLE).select(*FACT_SCHEMA)
    assert (
        actual_df.count() == expected_df.count()
        and expected_df.exceptAll(actual_df).isEmpty()
    )


def test_lines_with_wrong_token_count_are_rejected(spark):
    values_df, malformed_df = read_tokens(
        create_df(
            spark,
            LINE_SCHEMA,
            build_text_file_rows("out/f.out", "AAR TT", "1 -.25", "1", "1 2 3"),
        )
    )
    assert collect_tuples(values_df, "line_no", "column_name", "value") == [
        (2, "AAR", 1.0),
        (2, "TT", -0.25),
    ]
    assert collect_tuples(malformed_df, "line_no", "token_count") == [(3, 1), (4, 3)]


def test_writer_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(PythonException, match="inside the folder"):
        write_lines_as_files(
            TextFolder(spark, str(tmp_path / "inner"), "out"),
            create_df(spark, LINE_SCHEMA, build_text_file_rows("out/../escaped", "x")),
        )
    assert list_files(tmp_path) == []


@pytest.mark.parametrize(
    "put_together", [text_tasks.place_parts, text_tasks.join_parts]
)
def test_merge_and_publish_tasks_are_idempotent(tmp_path, put_together):
    (tmp_path / "_bench").mkdir()
    root = f"file:{tmp_path}"
    batches = [
        pa.record_batch({"target": ["0 out/a", "1 out/a"], "text": ["1\n", "2\n"]}),
        pa.record_batch({"target": ["1 out/a", "0 out/b"], "text": ["3\n", ""]}),
    ]
    (temp_files,) = text_tasks.write_drafts(root, "_bench", batches)
    parts = pa.record_batch(
        {"draft": temp_files["draft"][:2], "whole": ["_bench/a"] * 2, "offset": [0, 2]}
    )
    complete_files = pa.record_batch(
        {
            "file_path": ["out/a", "out/b"],
            "draft": ["_bench/a", temp_files["draft"][2].as_py()],
        }
    )
    for task, batch in [(put_together, parts)] * 2 + [
        (text_tasks.publish_drafts, complete_files)
    ] * 2:
        list(task(root, [batch]))
    contents = {
        name: (tmp_path / name).read_text()
        for name in list_files(tmp_path)
        if not name.startswith("_bench")
    }
    assert contents == {"a": "1\n2\n3\n", "b": ""}


@pytest.mark.parametrize("way", ["in_place", "by_the_file_system", "by_copying"])
def test_all_merge_strategies_produce_identical_output(
    spark, tmp_path, configure, monkeypatch, way
):
    configure(ROWS_PER_TASK, 10)
    folder = TextFolder(spark, str(tmp_path), "out")
    monkeypatch.setattr(Folder, "is_mounted", way == "in_place")
    if way == "by_the_file_system":
        # Without the checksum wrapper, Hadoop's local file system supports concat, as HDFS does.
        folder.folder._fs = folder.folder._fs.getRawFileSystem()
    assert folder.folder.can_concatenate == (way == "by_the_file_system")
    files = {
        "large": [f"{number} {'é' * number}" for number in range(125)],
        "small": ["x"],
        "two": ["y"] * 11,
    }
    lines = [
        line
        for name in files
        for line in build_text_file_rows(f"out/{name}", *files[name])
    ]
    write_lines_as_files(folder, create_df(spark, LINE_SCHEMA, lines))
    assert {
        name: (tmp_path / name).read_text().splitlines()
        for name in list_files(tmp_path)
    } == files


def with_call_logging(task, log_dir):
    """Wrap a task so that each call writes its input row count to a new file in `log_dir`."""

    def logged_task(root, batches):
        batches = list(batches)
        (log_dir / uuid.uuid4().hex).write_text(
            str(sum(batch.num_rows for batch in batches))
        )
        return task(root, batches)

    log_dir.mkdir()
    return logged_task


def test_large_spool_is_merged_with_one_task_per_part(
    spark, tmp_path, configure, monkeypatch
):
    configure(ROWS_PER_TASK, 100)
    monkeypatch.setattr(
        text_tasks,
        "place_parts",
        with_call_logging(text_tasks.place_parts, tmp_path / "notes"),
    )
    source_df = create_df(
        spark,
        SOURCE_ROW_SCHEMA,
        [build_source_row("M_1", year, 1, 1, 0, 0) for year in range(1000)],
    ).repartition(10)
    folder = TextFolder(spark, str(tmp_path / "out"), "out")
    write_spools(
        folder,
        source_df,
        create_df(spark, SOURCE_COLUMN_SCHEMA, [("M_1", 1, "AAR")]),
        spool_path_expr(MODEL),
    )
    header, *lines = (tmp_path / "out/M/M_1.out").read_text().splitlines()
    assert (header, sorted(map(int, lines))) == ("AAR", list(range(1000)))
    assert [log_file.read_text() for log_file in (tmp_path / "notes").iterdir()] == [
        "1"
    ] * 10


def test_recursive_listing_is_parallel_and_includes_empty_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 16)
    monkeypatch.setattr(
        text_reader,
        "list_entries",
        with_call_logging(text_tasks.list_entries, tmp_path / "notes"),
    )
    names = [
        "top",
        "a/very/deep/one",
        *(f"b{batch}/M{model}/M_1.out" for batch in range(3) for model in range(40)),
    ]
    for name in [*names, "_hidden/M/x", "b0/.x"]:
        write_lines(tmp_path / "out" / name)
    files_df = TextFolder(spark, str(tmp_path / "out"), "out").list_files()
    assert collect_tuples(files_df, "file_path", "bytes") == sorted(
        (f"out/{name}", 0) for name in names
    )
    folders_per_task = [
        int(log_file.read_text()) for log_file in (tmp_path / "notes").iterdir()
    ]
    assert len(folders_per_task) >= 16 and max(folders_per_task) <= 8
