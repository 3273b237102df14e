"""Streaming jobs recover from mid-batch failures without data loss or duplicates. All input files are synthetic."""

import os
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from skyferry.schemas import LINE_SCHEMA, SOURCE_ROW_SCHEMA, STORED_FACT_SCHEMA, to_ddl
from skyferry.sources.table import WriteTransaction
from skyferry.sources.text_reader import TextFolder
from skyferry.streaming import job as job_module
from skyferry.streaming.ingest import LoadUpsert, RowNormalizer, SpoolIngest
from skyferry.streaming.monitor import (
    LoadConfirmation,
    LoadProgress,
    LoadSessions,
    RunCompleteness,
)
from tests.building import (
    crashing_before_publish,
    create_df,
    write_lines,
    collect_tuples,
)
from tests.odd_rows import (
    KEY_COLUMNS,
    WRITE_TIME,
    build_fact,
    build_load_line,
    build_source_row,
    build_text_file_rows,
)

HEADER = "velda40\t1,2,3\t"


class InputStream:
    """A Parquet-backed streaming source that tests can append rows to."""

    def __init__(self, spark, path, schema):
        path.mkdir()
        self.spark = spark
        self.path = str(path)
        self.schema = schema
        self.stream = spark.readStream.schema(to_ddl(schema)).parquet(self.path)

    def deliver(self, *rows):
        create_df(self.spark, self.schema, rows).write.mode("append").parquet(self.path)
        return self.stream


def run_until_caught_up(job, *streams, failing_at=None, inbox=None):
    """Process all available input. If `failing_at` is set, first simulate a crash just before that table's commit."""
    if failing_at:
        with crashing_before_publish(failing_at), pytest.raises(
            StreamingQueryException, match="Crash"
        ):
            job.start(*streams, inbox=inbox).awaitTermination()
    job.start(*streams, inbox=inbox).awaitTermination()


def test_spools_are_ingested_regardless_of_file_age(spark, catalogs, tmp_path):
    job = SpoolIngest(spark, str(tmp_path / "job"), catalogs)
    folder = tmp_path / "out/_redo/VELDA1"
    inbox = TextFolder(spark, str(tmp_path / "out"), "out")
    write_lines(folder / "VELDA1_800001.out.volume-1", "2001 1 3 12 12 9")
    write_lines(
        folder / "VELDA1_800001.out",
        f"{KEY_COLUMNS} FF",
        "2001 1 3 6 6 1",
        "2001 1 3 6 6 1",
        "2001 1 3 9 9 2",
    )
    write_lines(folder / "VELDA1_800003.out")
    run_until_caught_up(job, inbox=inbox, failing_at=job.rejected)

    write_lines(folder / "VELDA1_800002.out", f"{KEY_COLUMNS} FF", "2001 1 3 6 6 3")
    write_lines(folder / "VELDA1_OLD.out", f"{KEY_COLUMNS} FF", "2001 1 3 6 6 4")
    os.utime(folder / "VELDA1_800002.out", (1000, 1000))
    run_until_caught_up(job, inbox=inbox)
    assert collect_tuples(job.result(), "placename", "value") == [
        ("800001", 1.0),
        ("800001", 2.0),
        ("800002", 3.0),
    ]
    assert collect_tuples(job.rejected.read(), "reason") == [
        ("no_header",),
        ("non_numeric_station",),
    ]


def test_late_arriving_older_file_inserts_new_keys_without_overwriting(
    spark, catalogs, tmp_path
):
    job = LoadUpsert(spark, str(tmp_path / "job"), catalogs)
    source = InputStream(spark, tmp_path / "in", LINE_SCHEMA)
    run_until_caught_up(
        job,
        source.deliver(
            *build_text_file_rows(
                "load/a/VELDA1/VELDA1_1.load", HEADER, build_load_line("1")
            )
        ),
        failing_at=job.rejected,
    )
    older_file_rows = build_text_file_rows(
        "load/b/VELDA1/VELDA1_1.load",
        HEADER,
        build_load_line("2"),
        build_load_line("3", "9"),
        written=WRITE_TIME - timedelta(days=99),
    )
    run_until_caught_up(
        job,
        source.deliver(
            *older_file_rows,
            *build_text_file_rows("load/b/VELDA1/VELDA1_2.load", build_load_line("4")),
        ),
    )
    assert collect_tuples(job.result(), "value") == [(1.0,), (3.0,)]
    assert collect_tuples(job.rejected.read()) == [
        ("load/b/VELDA1/VELDA1_2.load", "no_header")
    ]


def test_deduplicates_across_batches_and_quarantines_only_invalid_rows(
    spark, archive, tmp_path
):
    job = RowNormalizer(
        spark, str(tmp_path / "job"), archive["source_columns"], archive.catalogs
    )
    source = InputStream(spark, tmp_path / "in", SOURCE_ROW_SCHEMA)
    table_name = "VELDA1_800001"
    row = build_source_row(table_name, 2001, 1, 3, 6, 6, ff=0.0)
    run_until_caught_up(
        job,
        source.deliver(
            row, row, build_source_row(table_name, 2001, 2, 30, 6, 6, ff=5.0)
        ),
        failing_at=job.quarantine,
    )
    run_until_caught_up(
        job,
        source.deliver(
            row,
            row | {"ff": -0.0},
            row | {"ff": 1.0},
            row | {"table_name": "NEW_800001"},
        ),
        failing_at=job.store,
    )
    assert collect_tuples(job.result(), "value") == [(0.0,), (1.0,)]
    assert collect_tuples(job.quarantine.read(), "reason") == [
        ("no_such_date",),
        ("unknown_model",),
    ]


def test_late_row_is_counted_in_its_event_time_window(spark, tmp_path):
    job = LoadProgress(spark, str(tmp_path / "job"))
    source = InputStream(spark, tmp_path / "in", STORED_FACT_SCHEMA)
    later_time = WRITE_TIME + timedelta(days=400)
    run_until_caught_up(
        job, source.deliver(build_fact(1.0), build_fact(1.0, stored_at=later_time))
    )
    run_until_caught_up(
        job,
        source.deliver(build_fact(1.0, stored_at=WRITE_TIME + timedelta(minutes=59))),
        failing_at=job.hours,
    )
    assert collect_tuples(job.result(), "window_start", "fact_count") == [
        (WRITE_TIME, 2),
        (later_time, 1),
    ]


def test_late_row_merges_two_sessions(spark, tmp_path):
    job = LoadSessions(spark, str(tmp_path / "job"))
    source = InputStream(spark, tmp_path / "in", STORED_FACT_SCHEMA)
    run_until_caught_up(
        job,
        source.deliver(
            *(
                build_fact(1.0, stored_at=WRITE_TIME + timedelta(minutes=minutes))
                for minutes in (0, 60, 91)
            )
        ),
    )
    assert collect_tuples(job.result(), "fact_count") == [(1,), (1,), (1,)]
    run_until_caught_up(
        job,
        source.deliver(build_fact(1.0, stored_at=WRITE_TIME + timedelta(minutes=30))),
        failing_at=job.sessions,
    )
    assert collect_tuples(job.result(), "session_start", "fact_count") == [
        (WRITE_TIME, 3),
        (WRITE_TIME + timedelta(minutes=91), 1),
    ]


def test_run_with_more_slots_marks_earlier_runs_incomplete(spark, tmp_path):
    job = RunCompleteness(spark, str(tmp_path / "job"))
    source = InputStream(spark, tmp_path / "in", SOURCE_ROW_SCHEMA)
    run_until_caught_up(
        job,
        source.deliver(
            build_source_row("A_1", 2001, 1, 1, 0, 0),
            build_source_row("A_1", 2001, 1, 2, 0, 0),
        ),
    )
    assert collect_tuples(job.result(), "complete") == [(True,), (True,)]
    run_until_caught_up(
        job,
        source.deliver(
            build_source_row("A_1", 2001, 1, 2, 0, 0),
            build_source_row("A_1", 2001, 1, 2, 3, 3),
        ),
        failing_at=job.runs,
    )
    assert collect_tuples(job.result(), "row_count", "slot_count", "complete") == [
        (1, 1, False),
        (3, 2, True),
    ]


def test_fact_is_confirmed_once_regardless_of_arrival_order(spark, catalogs, tmp_path):
    job = LoadConfirmation(spark, str(tmp_path / "job"), catalogs)
    store_writes = InputStream(spark, tmp_path / "in", STORED_FACT_SCHEMA)
    inbox = TextFolder(spark, str(tmp_path / "load"), "load")

    def stage_load_file(place):
        path = tmp_path / f"load/b/VELDA1/VELDA1_{place}.load"
        write_lines(
            path, HEADER, build_load_line(place=place), build_load_line(place=place)
        )
        os.utime(path, (WRITE_TIME.timestamp() - 86_400,) * 2)

    stage_load_file("1")
    run_until_caught_up(
        job, store_writes.deliver(build_fact(1.0, placename="2")), inbox=inbox
    )
    assert collect_tuples(job.result(), "fact_count", "confirmed_count") == [(2, 0)]
    stage_load_file("2")
    run_until_caught_up(
        job,
        store_writes.deliver(
            build_fact(1.0, placename="1"), build_fact(2.0, placename="1")
        ),
        inbox=inbox,
        failing_at=job.confirmed,
    )
    assert collect_tuples(job.result(), "fact_count", "confirmed_count") == [
        (2, 2),
        (2, 2),
    ]


def test_small_batch_writes_incrementally_until_compaction(
    spark, catalogs, tmp_path, monkeypatch
):
    completeness_job = RunCompleteness(spark, str(tmp_path / "runs"))
    upsert_job = LoadUpsert(spark, str(tmp_path / "upsert"), catalogs)
    monkeypatch.setattr(job_module, "FIRST_COMPACTION", 4)
    for batch_id, places, expected_count in [
        (0, range(300), 300),
        (2, [7], 1),
        (3, [7], 300),
    ]:
        rows = [build_source_row(f"A_{place}", 2001, 1, 1, 0, 0) for place in places]
        lines = (build_load_line(str(batch_id), str(place)) for place in places)
        completeness_job.apply(
            create_df(spark, SOURCE_ROW_SCHEMA, rows),
            WriteTransaction("test", batch_id),
        )
        file_rows = build_text_file_rows(
            f"load/{batch_id}/VELDA1/VELDA1_1.load", HEADER, *lines
        )
        upsert_job.apply(
            create_df(spark, LINE_SCHEMA, file_rows), WriteTransaction("test", batch_id)
        )
        assert [
            table.last_written().count()
            for table in (
                completeness_job.slots,
                completeness_job.runs,
                upsert_job.values,
            )
        ] == [expected_count] * 3
    assert collect_tuples(completeness_job.result(), "count(*)", "sum(row_count)") == [
        (300, 302)
    ]
    assert collect_tuples(upsert_job.result(), "count(*)", "sum(value)") == [(300, 3.0)]
