"""Repair rescans the source and store only for data the diff does not provide. Forecast data is synthetic."""

from datetime import date

import pytest

from skyferry.operators.normalize import Normalization
from skyferry.operators.relational import union_all
from skyferry.plans.maintain import repair_store
from skyferry.schemas import (
    FACT_SCHEMA,
    SOURCE_COLUMN_SCHEMA,
    SOURCE_ROW_SCHEMA,
    STATION_SCHEMA,
)
from skyferry.settings import BROADCAST_BYTES, DEFAULTS, Settings
from skyferry.sources.archive import SourceCopy
from skyferry.sources.scratch import materialize
from skyferry.sources.store import add_audit_columns
from tests.building import create_df, collect_tuples
from tests.comparison import assert_same_rows
from tests.metering import metered
from tests.odd_rows import KEY_COLUMNS, build_source_row

TABLE = "VELDA2_800001"


def build_normalization(spark, catalogs, rows, settings=DEFAULTS):
    tables = {source_row["table_name"] for source_row in rows}
    columns = [
        (table, *column)
        for table in tables
        for column in enumerate(f"{KEY_COLUMNS} NIVA FF".split(), 1)
    ]
    source = SourceCopy(
        materialize(create_df(spark, SOURCE_ROW_SCHEMA, rows)),
        create_df(spark, SOURCE_COLUMN_SCHEMA, columns),
    )
    return Normalization(source, catalogs, settings)


def test_multi_valued_keys_require_no_extra_scans(spark, catalogs, store, configure):
    base_rows = [
        build_source_row(TABLE, 2001, 1, day, 6, 6, niva=level, ff=1.0)
        for day in range(1, 21)
        for level in range(200)
    ]
    # The first run below is duplicated in 2001 and extends into 2002, which is correct but has a multi-valued key.
    rows_to_duplicate = [
        build_source_row(TABLE, 2001, 12, 31, 18, 6, niva=level, ff=1.0)
        for level in range(200)
    ]
    multi_valued_rows = [
        build_source_row(TABLE, 2002, 1, 1, 6, 18, ff=value)
        for value in (1.0, 2.0, 3.0)
    ]
    normalization = build_normalization(
        spark, catalogs, base_rows + rows_to_duplicate + multi_valued_rows
    )
    facts_df = normalization.facts().localCheckpoint()
    store.append(
        add_audit_columns(
            union_all(facts_df, facts_df.where("month(valid_from) = 12")), "table_name"
        )
    )
    configure(BROADCAST_BYTES, 10_000)
    with metered(spark) as metrics:
        mismatches_df = repair_store(store, normalization)
    assert collect_tuples(mismatches_df.groupBy("problem").count()) == [("count", 200)]
    assert_same_rows(store.read().select(*FACT_SCHEMA), facts_df.select(*FACT_SCHEMA))
    # Three scans of the source and four of the store.
    assert metrics["read"] < 7.5 * facts_df.count()


def test_year_with_only_missing_facts_is_not_rewritten(spark, catalogs, store):
    normalization = build_normalization(
        spark,
        catalogs,
        [build_source_row(TABLE, 2001, 1, day, 6, 6, ff=1.0) for day in (1, 2)],
    )
    store.append(
        add_audit_columns(
            normalization.facts().where("day(valid_from) = 1"), "table_name"
        )
    )
    files_before = set(store.read().inputFiles())
    assert collect_tuples(
        repair_store(store, normalization), "problem", "expected_count", "fact_count"
    ) == [("missing", 1, 0)]
    assert collect_tuples(store.read(), "day(valid_from)", "origin", "change") == [
        (1, TABLE, "added"),
        (2, TABLE, "repaired"),
    ]
    version = store.version
    assert repair_store(store, normalization).isEmpty() and store.version == version
    assert files_before < set(store.read().inputFiles())


@pytest.mark.parametrize("broadcast_bytes", [0, 2**25])
def test_repair_handles_null_levels_duplicate_rows_and_shared_places(
    spark, catalogs, store, configure, broadcast_bytes
):
    geometries = {"1": "POINT(1 2)", "2": "POINT(1 2)", "3": "POINT(3 4)"}
    stations = [
        {"synop": synop, "geom": geom, "fromtime": date(1990, 1, 1)}
        for synop, geom in geometries.items()
    ]
    wind_speeds = {(1, 1): [1.0], (2, 2): [2.0], (3, 3): [3.0, 3.0], (3, 4): [1.0, 2.0]}
    wind_speeds |= {(3, day): [1.0, 2.0, 3.0] for day in (5, 6)}
    rows = [
        build_source_row(f"VELDA2_{station_id}", 2001, 1, day, 6, 6, ff=ff)
        for (station_id, day), speeds in wind_speeds.items()
        for ff in speeds
    ]
    catalogs = catalogs.with_stations(create_df(spark, STATION_SCHEMA, stations))
    normalization = build_normalization(
        spark, catalogs, rows, Settings(place_by_geometry=True)
    )
    corrupted_value_expr = "IF(day(valid_from) = 5 AND value = 2, 2.5, value) AS value"
    stored_df = (
        normalization.facts()
        .where("day(valid_from) >= 5")
        .selectExpr("* EXCEPT (value)", corrupted_value_expr)
    )
    store.append(add_audit_columns(stored_df, "table_name"))
    configure(BROADCAST_BYTES, broadcast_bytes)
    mismatches_df = repair_store(store, normalization)
    assert collect_tuples(mismatches_df, "day(valid_from)", "problem") == [
        *((day, "missing") for day in (1, 2, 3, 4)),
        (5, "value"),
    ]
    assert collect_tuples(
        store.read(), "day(valid_from)", "value", "level_from", "origin", "change"
    ) == [
        (day, ff, None, f"VELDA2_{station_id}", "added" if day == 6 else "repaired")
        for (station_id, day), speeds in wind_speeds.items()
        for ff in sorted(set(speeds))
    ]
