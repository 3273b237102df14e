"""End-to-end CLI tests using the example deployment and synthetic source data."""

import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyferry import cli
from skyferry.queries.index import all_queries
from skyferry.schemas import SOURCE_COLUMN_SCHEMA, SOURCE_ROW_SCHEMA, STORED_FACT_SCHEMA
from tests.building import create_df, write_lines, collect_tuples
from tests.odd_rows import KEY_COLUMNS, build_fact

EXAMPLES_DIR = Path(__file__).parent.parent / "examples"


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    shutil.copytree(EXAMPLES_DIR / "catalogs", tmp_path / "catalogs")
    config = (
        (EXAMPLES_DIR / "migration.toml")
        .read_text()
        .replace('"examples/', f'"{tmp_path}/')
        .replace('"work/', f'"{tmp_path}/')
    )
    (tmp_path / "migration.toml").write_text(config)
    return lambda command: cli.main(
        ["--config", str(tmp_path / "migration.toml"), *command.split()]
    )


def test_extract_fails_on_unreadable_table_and_succeeds_after_repair(
    spark, run, tmp_path
):
    columns = [
        ("ALPHA1_7001", column_no, name)
        for column_no, name in enumerate(KEY_COLUMNS.split(), 1)
    ]
    create_df(spark, SOURCE_COLUMN_SCHEMA, columns).write.parquet(
        str(tmp_path / "source/source_columns.parquet")
    )
    parquet_path = (
        tmp_path / "source/forecast_rows.parquet/table_name=ALPHA1_7001/0.parquet"
    )
    write_lines(parquet_path, "not Parquet, on purpose")
    assert run("extract first") == 1
    pq.write_table(pa.table({"aar": [2001]}), parquet_path)
    assert run("extract first --failed") == 0
    assert (
        tmp_path / "out/first/ALPHA1/ALPHA1_7001.out"
    ).read_text() == f"{KEY_COLUMNS}\n2001 NA NA NA NA\n"


def test_compact_deduplicates_overlapping_loads(spark, run, tmp_path):
    write_lines(
        tmp_path / "out/first/ALPHA1/ALPHA1_7001.out",
        f"{KEY_COLUMNS} TT",
        "2001 1 3 6 6 1",
    )
    assert [
        run(command)
        for command in ("watch", "resume", f"--output {tmp_path}/counts compact")
    ] == [0, 0, 0]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/counts")) == [(2, 1)]


def test_adopted_store_is_exported(spark, run, tmp_path):
    create_df(
        spark, STORED_FACT_SCHEMA, [build_fact(1.0), build_fact(2.0)]
    ).write.parquet(f"{tmp_path}/old")
    assert [run(f"adopt {tmp_path}/old"), run(f"export {tmp_path}/exported")] == [0, 0]
    assert [
        len(path.read_text().splitlines())
        for path in tmp_path.glob("exported/**/velda40/*.load")
    ] == [3]


def test_check_catalogs_fails_on_invalid_catalog(run, tmp_path, capsys):
    assert run("check-catalogs") == 0
    with open(tmp_path / "catalogs/levels.txt", "a") as levels_file:
        levels_file.write("ALT,feet,height,m\n")
    assert run("check-catalogs") == 1
    assert "unknown_conversion" in capsys.readouterr().out
    for rule, expected_error in [
        ("feet,inches,12,0", ""),
        ("feet,m,0.3,0", "contradiction"),
    ]:
        with open(tmp_path / "catalogs/units.txt", "a") as units_file:
            units_file.write(f"{rule}\n")
        assert run("check-catalogs") == bool(expected_error)
        assert expected_error in capsys.readouterr().out


def test_deliver_converts_to_requested_units(spark, run, tmp_path):
    create_df(
        spark, STORED_FACT_SCHEMA, [build_fact(0.254, value_parameter="precipitation")]
    ).write.parquet(f"{tmp_path}/old")
    assert [
        run(f"adopt {tmp_path}/old"),
        run(f"deliver {tmp_path}/delivered inches cm"),
    ] == [0, 0]
    delivered_df = spark.read.parquet(
        f"{tmp_path}/delivered/data", recursiveFileLookup=True
    )
    assert collect_tuples(delivered_df, "round(value, 9)", "value_unit") == [
        (10.0, "inches")
    ]


def test_query_result_can_be_written(spark, run, data_dir, tmp_path):
    assert run(f"--output {tmp_path}/leads query distinct_lead_times {data_dir}") == 0
    assert spark.read.parquet(f"{tmp_path}/leads").columns == ["table_name", "prog"]


def test_every_query_is_documented():
    query_docs = (EXAMPLES_DIR.parent / "docs/queries.md").read_text()
    assert [name for name in all_queries() if f"| `{name}` |" not in query_docs] == []
