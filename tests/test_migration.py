"""Migration job outputs: files, reports and store contents. Spool and load files are synthetic."""

from dataclasses import replace

import pytest

from skyferry.operators.staging import (
    audit_files,
    get_conversion_status,
    list_staged_files,
)
from skyferry.plans.migrate import Migration
from skyferry.plans.replay import Replay
from skyferry.plans.year import migrate_year
from skyferry.schemas import LINE_SCHEMA, STORED_FACT_SCHEMA
from skyferry.sources.text_reader import TextFolder
from tests.building import (
    Crash,
    crashing_before_publish,
    write_lines,
    read_committed_files,
    collect_tuples,
)
from tests.odd_rows import KEY_COLUMNS, build_load_line


@pytest.fixture
def migration(spark, catalogs, store, reports, tmp_path):
    write_lines(
        tmp_path / "out/b/VELDA1/VELDA1_800001.out",
        f"{KEY_COLUMNS} TT FF",
        "2001 1 3 6 6 1 2",
    )
    write_lines(
        tmp_path / "out/b/VELDA1/VELDA1_800002.out",
        f"{KEY_COLUMNS} TT",
        "2001 2 30 6 6 1",
        "2001 1 3 6 6 1",
    )
    write_lines(
        tmp_path / "out/b/VELDA1/VELDA1_800003.out",
        f"{KEY_COLUMNS} TT",
        "2001 1 3 6 6 1",
    )
    write_lines(
        tmp_path / "out/b/VELDA2/VELDA2_800001.out",
        f"{KEY_COLUMNS} NIVA TT",
        "2001 1 3 6 6 850 1",
    )
    folders = {
        kind: TextFolder(spark, str(tmp_path / kind), kind) for kind in ("out", "load")
    }
    return Migration(folders["out"], catalogs, folders["load"], store, reports)


def test_migration_defaults_to_dry_run(spark, migration, tmp_path):
    results_df = migration.models(["VELDA1", "KORVIK1"])
    assert collect_tuples(results_df.drop("file_path")) == [
        ("VELDA1_800001", "dry_run", 2, 0),
        ("VELDA1_800002", "invalid_time", 0, 0),
        ("VELDA1_800003", "dry_run", 0, 0),
    ]
    file_contents = read_committed_files(migration.load_files)
    assert list(file_contents) == [
        "b/VELDA1/VELDA1_800001.load",
        "b/VELDA1/VELDA1_800003.load",
    ]
    assert file_contents["b/VELDA1/VELDA1_800003.load"] == "velda40\t1,2,3\t\n"
    assert collect_tuples(
        spark.read.parquet(migration.reports.paths["models_without_spools"])
    ) == [("KORVIK1",)]
    assert not (tmp_path / "store").exists()


def test_models_sharing_a_provider_load_incrementally_and_idempotently(migration):
    live_migration = replace(migration, dry_run=False)
    assert collect_tuples(
        live_migration.spool("out/b/VELDA2/VELDA2_800001.out"), "status", "added_count"
    ) == [("loaded", 1)]
    assert collect_tuples(
        live_migration.all_models().where("fact_count > 0"), "table_name", "added_count"
    ) == [
        ("VELDA1_800001", 2),
        ("VELDA2_800001", 0),
    ]
    assert collect_tuples(live_migration.store.read(), "level_from") == [
        (1.5,),
        (10.0,),
        (85000.0,),
    ]


def test_invalid_spool_withdraws_only_its_load_file_for_all_readers(
    migration, tmp_path
):
    migration.all_models()
    expected_files = read_committed_files(migration.load_files)
    del expected_files["b/VELDA1/VELDA1_800001.load"]
    write_lines(
        tmp_path / "out/b/VELDA1/VELDA1_800001.out",
        f"{KEY_COLUMNS} TT FF",
        "2001 2 30 6 6 1 2",
    )
    migration.model("VELDA1")
    assert read_committed_files(migration.load_files) == expected_files

    catalogs = migration.catalogs
    store = migration.store
    Replay(migration.load_files, catalogs, store, migration.reports).model("VELDA1")
    assert store.read().isEmpty()
    files_df = list_staged_files(
        migration.spools, migration.load_files, ["VELDA1"]
    ).where("table_name = 'VELDA1_800001'")
    assert collect_tuples(get_conversion_status(files_df), "status") == [
        ("unconverted",)
    ]
    assert collect_tuples(
        audit_files(files_df, store.read(), catalogs), "load_files", "ok"
    ) == [(0, False)]


def test_group_registry_reflects_migration_between_replays(migration):
    replay = Replay(
        migration.load_files, migration.catalogs, migration.store, migration.reports
    )
    migration.model("VELDA2")
    assert collect_tuples(
        replay.all_models(), "sum(added_count)", "sum(new_groups)"
    ) == [(1, 1)]
    replace(migration, dry_run=False).model("VELDA1")
    assert migration.store.groups.read().count() == 3
    assert collect_tuples(
        replay.all_models(), "sum(added_count)", "sum(new_groups)"
    ) == [(0, 0)]


def test_replay_registers_groups_before_loading_facts_and_is_idempotent(
    spark, catalogs, store, reports, tmp_path
):
    write_lines(
        tmp_path / "load/b/VELDA1/VELDA1_1.load",
        "velda40\t1,2,3\t",
        build_load_line(),
        build_load_line(),
        build_load_line(level="1e+05"),
    )
    write_lines(
        tmp_path / "load/b/VELDA1/VELDA1_2.load",
        "velda40\t1,2,3\t",
        build_load_line(place="2"),
        "cut\t",
    )
    write_lines(tmp_path / "load/b/VELDA1/VELDA1_3.load")
    replay = Replay(
        TextFolder(spark, str(tmp_path / "load"), "load"), catalogs, store, reports
    )

    with crashing_before_publish(store), pytest.raises(Crash):
        replay.model("VELDA1")
    assert (store.groups.read().count(), store.read().count()) == (2, 0)

    for added_count in (3, 0):
        assert collect_tuples(replay.all_models(), "status", "added_count") == [
            ("loaded", added_count),
            ("malformed_line", 0),
            ("no_header", 0),
        ]
        assert (store.groups.read().count(), store.read().count()) == (2, 3)
    assert (
        spark.read.parquet(reports.paths["models_without_load_files"]).count()
        == len(catalogs.models) - 1
    )


def test_migrate_year_is_idempotent_and_verifies_every_load_file(
    spark, archive, store, reports, tmp_path
):
    for _ in range(2):
        results_df = migrate_year(
            archive.source, archive.catalogs, 1994, str(tmp_path), store, reports
        )
    assert collect_tuples(
        spark.read.parquet(reports.paths["load_check"]), "bool_and(ok)"
    ) == [(True,)]
    assert collect_tuples(results_df, "sum(fact_count)") == [(store.read().count(),)]
    assert {"loaded", "no_rows", "station_not_listed"} <= {
        status for (status,) in collect_tuples(results_df, "status")
    }
