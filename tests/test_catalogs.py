"""Tests that invalid catalogs fail validation before a job starts."""

import pytest
from pyspark import TaskContext

from skyferry.catalogs import CatalogError, Catalogs
from skyferry.operators.normalize import Normalization
from skyferry.plans.stations import merge_stations
from skyferry.settings import BROADCAST_BYTES
from skyferry.sources.catalog_files import STATIONS, read_entries
from tests.building import collect_tuples
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    ("name", "change", "message"),
    [
        (
            "station_catalog",
            lambda df: df.union(df.where("synop = '800001'")),
            "repeats synop 800001",
        ),
        (
            "provider_catalog",
            lambda df: df.replace("VELDA1", None),
            "without tablemodelname",
        ),
        (
            "parameter_catalog",
            lambda df: df.replace("kelvin", "rankine"),
            "celsius to rankine",
        ),
        ("level_catalog", lambda df: df.replace("hPa", "feet"), "feet to Pa"),
    ],
)
def test_rejects_invalid_catalog(archive, name, change, message):
    with pytest.raises(CatalogError, match=message):
        Normalization(
            archive.source, Catalogs({**archive, name: change(archive[name])})
        )


def test_broadcast_threshold_changes_join_strategy_but_not_results(
    archive, configure, capsys
):
    places_df = archive["stored_facts"].selectExpr("placename AS station")
    results = []
    for threshold, strategy in [(2**20, "BroadcastHashJoin"), (1000, "SortMergeJoin")]:
        configure(BROADCAST_BYTES, threshold)
        results.append(places_df.join(Catalogs(archive).stations, "station"))
        results[-1].explain()
        assert strategy in capsys.readouterr().out
    assert_same_rows(*results)


def test_large_catalog_validation_is_distributed(spark):
    rows_read = spark.sparkContext.accumulator(0)
    first_task_rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            if TaskContext.get().partitionId() == 0:
                first_task_rows_read.add(batch.num_rows)
            yield batch

    # Only the first and last entries share a key, so the duplicate must be detected across partitions.
    stations_df = spark.range(8000, numPartitions=8).selectExpr(
        "string(id % 7999 + 1) AS synop"
    )
    with pytest.raises(CatalogError, match="repeats synop 1$"):
        Catalogs(
            {"station_catalog": stations_df.mapInArrow(count_rows, stations_df.schema)}
        ).check("station_catalog")
    assert (rows_read.value, first_task_rows_read.value) == (8000, 1000)


def test_merge_stations_is_idempotent(archive):
    entries_df = read_entries(archive["catalog_lines"], STATIONS)
    first_merge_df = merge_stations(archive["station_catalog"], entries_df)
    second_merge_df = merge_stations(first_merge_df, entries_df)
    assert collect_tuples(second_merge_df.select("outcome").distinct()) == [
        ("unchanged",)
    ]
    assert_same_rows(second_merge_df.drop("outcome"), first_merge_df.drop("outcome"))
