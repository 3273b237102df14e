"""Renaming places checks for key collisions only where several names map to the same new name."""

from skyferry.catalogs import Catalogs
from skyferry.plans.restate import rename_places
from skyferry.schemas import STATION_SCHEMA
from tests.building import create_df, collect_tuples
from tests.metering import metered, generate_stored_facts


def test_unmerged_places_are_shuffled_only_on_write(spark, store, reports):
    stations = [
        {"synop": str(station_id), "geom": f"POINT({max(station_id, 1)} 0)"}
        for station_id in range(20)
    ]
    store.append(generate_stored_facts(spark, 20_000))
    with metered(spark) as metrics:
        collisions_df = rename_places(
            store,
            Catalogs({"station_catalog": create_df(spark, STATION_SCHEMA, stations)}),
            reports,
        )
    assert metrics["shuffled"] < 25_000
    assert (
        collect_tuples(collisions_df, "placename", "old_placenames")
        == [("point(1 0)", ["0", "1"])] * 1000
    )
