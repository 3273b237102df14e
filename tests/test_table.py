"""Table writes are atomic and idempotent, and leave unrelated data unchanged."""

from pathlib import Path

import pytest

from skyferry.settings import ROWS_PER_TASK
from skyferry.sources.table import WriteTransaction, Table
from tests.building import (
    Crash,
    crashing_before_publish,
    list_files,
    create_df,
    collect_tuples,
)

SCHEMA = {"year": "int", "name": "string"}


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), SCHEMA, partition_by="year")


def test_partition_overwrite_preserves_other_partitions_and_earlier_snapshots(
    spark, table
):
    assert table.read().isEmpty()
    table.append(create_df(spark, SCHEMA, [(1, "a"), (2, "b")]))
    snapshot_df = table.read()
    table.replace(create_df(spark, SCHEMA, [(2, "c")]), [2])
    assert collect_tuples(table.read()) == [(1, "a"), (2, "c")]
    assert collect_tuples(snapshot_df) == [(1, "a"), (2, "b")]
    assert set(table.read([1]).inputFiles()) < set(snapshot_df.inputFiles())
    assert [Path(folder).name for folder in table.unused_folders()] == ["part=2"]


def test_uncommitted_write_is_not_visible(spark, table):
    table.append(create_df(spark, SCHEMA, [(1, "a")]))
    with crashing_before_publish(table), pytest.raises(Crash):
        table.replace(create_df(spark, SCHEMA, [(1, "b"), (2, "c")]))
    assert collect_tuples(table.read()) == [(1, "a")]


def test_write_transaction_is_idempotent(spark, table):
    for txn in (
        WriteTransaction("x", 0),
        WriteTransaction("x", 0),
        WriteTransaction("y", 0),
        WriteTransaction("x", 1),
        WriteTransaction("x", 0),
    ):
        table.append(create_df(spark, SCHEMA, [(txn.number, txn.writer)]), txn)
    assert collect_tuples(table.read()) == [(0, "x"), (0, "y"), (1, "x")]


def test_imported_files_are_read_in_place_and_never_modified(spark, table, tmp_path):
    create_df(spark, {"year": "int"}, [(1,), (2,)]).write.parquet(str(tmp_path / "old"))
    files_before = list_files(tmp_path / "old")
    table.adopt(str(tmp_path / "old"))
    table.replace(create_df(spark, SCHEMA, []), [1])
    assert collect_tuples(table.read()) == [(2, None)]
    table.replace(create_df(spark, SCHEMA, [(3, "c")]))
    assert collect_tuples(table.read()) == [(3, "c")]
    assert list_files(tmp_path / "old") == files_before
    with pytest.raises(ValueError, match="already holds"):
        table.adopt(str(tmp_path / "old"))


def test_retained_rows_are_sorted_in_tasks_of_bounded_size(
    spark, table, tmp_path, configure
):
    configure("spark.sql.files.minPartitionNum", 1)
    configure(ROWS_PER_TASK, 5000)
    existing_df = spark.range(60_000, numPartitions=30).selectExpr(
        "1 AS year", "string(id) AS name"
    )
    existing_df.write.parquet(str(tmp_path / "old"))
    table.adopt(str(tmp_path / "old"))
    conf_before = spark.conf.getAll
    table.replace(create_df(spark, SCHEMA, [(1, "new")]), [1], kept=table.read([1]))
    rows_per_file_df = (
        table.read().selectExpr("input_file_name() AS file").groupBy("file").count()
    )
    [(total_rows, max_rows_per_file)] = collect_tuples(
        rows_per_file_df, "sum(count)", "max(count)"
    )
    assert total_rows == 60_001 and max_rows_per_file <= 5000
    assert spark.conf.getAll == conf_before
