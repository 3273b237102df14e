"""Tests that load confirmation compares only the writes that could match a staged fact."""

from datetime import timedelta

import pytest

from skyferry.operators.relational import union_all
from skyferry.schemas import LEVEL_KEY, LINE_SCHEMA, STORED_FACT_SCHEMA
from skyferry.settings import BROADCAST_BYTES, ROWS_PER_TASK
from skyferry.sources.table import WriteTransaction
from skyferry.streaming.monitor import LoadConfirmation
from tests.building import create_df, collect_tuples
from tests.metering import metered, generate_stored_facts
from tests.odd_rows import WRITE_TIME, build_fact, build_load_line, build_text_file_rows

HEADER = "velda40\t1,2,3\t"


def test_unmatched_writes_are_shuffled_only_for_storage(spark, catalogs, tmp_path):
    job = LoadConfirmation(spark, str(tmp_path / "job"), catalogs)
    lines_df = create_df(
        spark,
        LINE_SCHEMA,
        build_text_file_rows(
            "load/b/VELDA1/VELDA1_1.load",
            "velda40\t1,2,3\t",
            build_load_line(place="99"),
        ),
    )
    with metered(spark) as metrics:
        job.apply(
            union_all(lines_df, generate_stored_facts(spark, 10_000)),
            WriteTransaction("test", 0),
        )
    assert metrics["shuffled"] < 12_000
    assert job.writes.read().count() == 10_000
    assert collect_tuples(job.result(), "fact_count", "confirmed_count") == [(1, 0)]


def test_writes_to_years_without_staged_facts_are_not_read_back(
    spark, catalogs, tmp_path
):
    job = LoadConfirmation(spark, str(tmp_path / "job"), catalogs)
    file_rows = build_text_file_rows(
        "load/b/VELDA1/VELDA1_1.load",
        HEADER,
        build_load_line(valid="2002-01-03T06:00:00+00"),
    )
    with metered(spark) as metrics:
        job.apply(
            union_all(
                create_df(spark, LINE_SCHEMA, file_rows),
                generate_stored_facts(spark, 10_000),
            ),
            WriteTransaction("test", 0),
        )
    assert metrics["read"] < 11_000


@pytest.mark.parametrize("rows_per_task", [1, 1_000])
def test_shuffled_facts_are_confirmed_with_nulls_and_duplicates(
    spark, catalogs, tmp_path, configure, rows_per_task
):
    job = LoadConfirmation(spark, str(tmp_path / "job"), catalogs)
    configure(BROADCAST_BYTES, 200)
    configure(ROWS_PER_TASK, rows_per_task)
    # Synthetic data: writes on and just outside both bounds of the confirmation window, with duplicates in both inputs.
    deadline = timedelta(days=14)
    second = timedelta(seconds=1)
    delays = [
        (1.0, 0 * second),
        (1.0, deadline),
        (2.0, deadline),
        (3.0, deadline + second),
        (3.0, -second),
    ]
    writes = [
        build_fact(1.0, level_from=level, level_to=level, stored_at=WRITE_TIME + delay)
        for level, delay in delays
    ]
    writes += [build_fact(1.0, **dict.fromkeys(LEVEL_KEY))] * 2
    lines = [
        *(build_load_line(level=level) for level in "1123"),
        build_load_line(level="NA").replace("metres over ground", "NA"),
    ]
    file_rows = build_text_file_rows("load/b/VELDA1/VELDA1_1.load", HEADER, *lines)
    job.apply(
        union_all(
            create_df(spark, LINE_SCHEMA, file_rows),
            create_df(spark, STORED_FACT_SCHEMA, writes),
        ),
        WriteTransaction("test", 0),
    )
    assert collect_tuples(job.result(), "fact_count", "confirmed_count") == [(5, 4)]
