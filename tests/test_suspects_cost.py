"""Ranking suspect series needs only a few shuffles of the facts and their hourly aggregates."""

from skyferry.catalogs import Catalogs
from skyferry.operators.suspects import rank_suspect_series
from skyferry.schemas import STATION_SCHEMA
from tests.building import create_df, collect_tuples
from tests.metering import metered, generate_stored_facts


def test_shuffles_facts_and_hours_twice_and_skips_neighbours_without_coordinates(spark):
    stations_df = create_df(
        spark,
        STATION_SCHEMA,
        [{"synop": str(i), "lat": 60.0, "lon": 10.0} for i in range(7)],
    )
    stored_df = generate_stored_facts(spark, 10_000).localCheckpoint()
    with metered(spark) as metrics:
        ranked_df = rank_suspect_series(
            stored_df, Catalogs({"station_catalog": stations_df})
        )
        actual = collect_tuples(ranked_df, "placename", "fact_count", "compared_hours")
    assert actual == [(str(i), 1000, 1000 if i < 7 else None) for i in range(10)]
    assert metrics["shuffled"] < 45_000
