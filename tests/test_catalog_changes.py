"""Tests that new columns, names and units are applied to the store atomically and idempotently, using synthetic rows."""

import pytest

from skyferry.plans.parameters import migrate_parameters
from skyferry.plans.restate import CATALOG_ENTRY_SCHEMA, Restatement, rename_places
from skyferry.schemas import (
    PARAMETER_SCHEMA,
    SOURCE_COLUMN_SCHEMA,
    SOURCE_ROW_SCHEMA,
    STATION_SCHEMA,
    STORED_FACT_SCHEMA,
)
from skyferry.sources.archive import Archive, SourceCopy
from skyferry.sources.text_reader import TextFolder
from tests.building import (
    Crash,
    crashing_before_publish,
    create_df,
    read_committed_files,
    collect_tuples,
)
from tests.odd_rows import KEY_COLUMNS, build_fact, build_source_row


def test_new_source_column_requires_only_a_catalog_entry(
    spark, catalogs, store, reports, tmp_path
):
    table = "VELDA1_800001"
    archive = Archive(spark, str(tmp_path))
    rows = [build_source_row(table, 2001, 1, 3, 6, 6, tt=1.0, sn=120)]
    create_df(spark, SOURCE_ROW_SCHEMA | {"sn": "int"}, rows).write.parquet(
        archive.path("forecast_rows")
    )
    columns = [
        (table, *column) for column in enumerate(f"{KEY_COLUMNS} TT SN".split(), 1)
    ]
    create_df(spark, SOURCE_COLUMN_SCHEMA, columns).write.parquet(
        archive.path("source_columns")
    )
    snow_parameter_df = create_df(
        spark,
        PARAMETER_SCHEMA,
        [("SN", "mm", "snow depth", None, "metres over ground", 0.0, "m")],
    )
    for expected_added in (True, False):
        facts_df = migrate_parameters(
            archive.source, catalogs, snow_parameter_df, str(tmp_path), store, reports
        )
        assert collect_tuples(facts_df, "table_name", "added") == [
            (table, expected_added)
        ]
        assert collect_tuples(store.read(), "value_parameter", "value") == [
            ("snow depth", 0.12)
        ]
    assert (
        tmp_path / f"out/VELDA1/{table}.out"
    ).read_text() == f"{KEY_COLUMNS} TT SN\n2001 1 3 6 6 1.00 120.00\n"


def test_loads_only_new_parameters_and_keeps_existing_ones_in_load_files(
    spark, catalogs, store, reports, tmp_path
):
    table = "VELDA1_800001"
    rows = [
        build_source_row(table, 2001, 1, day, 6, 6, tt=1.0, ff=2.0, t2=t2)
        for day, t2 in ((3, 1.0), (4, None))
    ]
    columns = [
        (table, *column) for column in enumerate(f"{KEY_COLUMNS} TT FF T2".split(), 1)
    ]
    source = SourceCopy(
        create_df(spark, SOURCE_ROW_SCHEMA | {"t2": "double"}, rows),
        create_df(spark, SOURCE_COLUMN_SCHEMA, columns),
    )
    alias_entry = (
        "T2",
        "celsius",
        "dry bulb temperature",
        None,
        "metres over ground",
        1.5,
        "kelvin",
    )
    migrate_parameters(
        source,
        catalogs,
        create_df(spark, PARAMETER_SCHEMA, [alias_entry]),
        str(tmp_path),
        store,
        reports,
    )
    assert collect_tuples(store.read(), "day(valid_from)", "value") == [(3, 274.15)]
    (text,) = read_committed_files(
        TextFolder(spark, str(tmp_path / "load"), "load")
    ).values()
    assert (text.count("dry bulb temperature"), text.count("wind strength")) == (3, 2)


def test_restatement_is_idempotent(spark, archive, store):
    store.append(
        create_df(
            spark,
            STORED_FACT_SCHEMA,
            [build_fact(283.15), build_fact(283.15, namespace="other")],
        )
    )
    job = Restatement(store, archive["parameter_catalog"], archive["level_catalog"])
    entry = (
        "parameters.txt",
        "TT",
        "celsius",
        "dry bulb temperature",
        None,
        "metres over ground",
        1.5,
        "celsius",
    )
    with crashing_before_publish(store), pytest.raises(Crash):
        job.apply(create_df(spark, CATALOG_ENTRY_SCHEMA, [entry]))
    assert collect_tuples(job.followed().where("code = 'TT'"), "unit") == [("kelvin",)]
    for _ in range(2):
        job.apply(create_df(spark, CATALOG_ENTRY_SCHEMA, [entry]))
        assert collect_tuples(store.read(), "value") == [(10.0,), (283.15,)]
    assert collect_tuples(job.followed().where("code = 'TT'")) == [entry]


def test_rename_places_is_idempotent_and_updates_registry(
    spark, catalogs, store, reports
):
    stations = [
        {"synop": "1", "geom": "POINT(1 2)"},
        {"synop": "2", "geom": "POINT(1 2)"},
        {"synop": "3"},
    ]
    catalogs = catalogs.with_stations(create_df(spark, STATION_SCHEMA, stations))
    registry = store.groups
    store.append(
        create_df(
            spark,
            STORED_FACT_SCHEMA,
            [build_fact(1.0, placename=place) for place in ("1", "2", "3", "01")],
        )
    )
    assert collect_tuples(
        rename_places(store, catalogs, reports), "old_placenames"
    ) == [(["1", "2"],)]
    version = store.version
    rename_places(store, catalogs, reports)
    assert store.version == version
    assert collect_tuples(store.read(), "placename") == [
        ("01",),
        ("3",),
        ("point(1 2)",),
        ("point(1 2)",),
    ]
    assert collect_tuples(
        spark.read.parquet(reports.paths["stations_without_geometry"])
    ) == [("3", 1)]
    assert ("point(1 2)",) in collect_tuples(registry.read(), "placename")
