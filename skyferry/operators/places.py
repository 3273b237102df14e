"""Data quality checks for place names: duplicate registrations, aliases, orphans and geometry collisions."""

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.functions.sql import join_with_commas
from skyferry.operators.components import connected_components
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import aggregate, sum_by_key
from skyferry.schemas import FACT_KEY, PLACE_KEY

_PLACE_NAME_KEY = ["placename", "namespace"]


def find_duplicate_places(places_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Find place names registered more than once across all namespaces, with their stored fact counts."""
    registrations_df = aggregate(
        places_df,
        ["placename"],
        "count(*) AS registrations",
        "count(DISTINCT place_id) AS place_ids",
    )
    fact_counts_df = aggregate(stored_df, ["placename"], "count(*) AS fact_count")
    return sum_by_key(["placename"], registrations_df, fact_counts_df).where(
        "registrations > 1"
    )


def find_alias_groups(places_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Map each place ID to the smallest ID transitively linked by shared names, with group size and fact count."""
    # Link each ID only to the smallest ID for its name, so a common name yields a star graph rather than all pairs.
    names = Lookup.of(
        aggregate(places_df, _PLACE_NAME_KEY, "min(place_id) AS first_id")
    )
    edges_df = join_lookup(places_df, names, _PLACE_NAME_KEY).selectExpr(
        "place_id AS a", "first_id AS b"
    )
    roots = Lookup.of(connected_components(edges_df)).select("node AS place_id", "root")

    def add_group_id(df: DataFrame) -> DataFrame:
        return join_lookup(df, roots, ["place_id"], "left").selectExpr(
            "*", "coalesce(root, place_id) AS group_id"
        )

    members_df = add_group_id(places_df.select("place_id").distinct()).select(
        "place_id", "group_id"
    )
    counts_by_name_df = join_lookup(
        aggregate(stored_df, _PLACE_NAME_KEY, "count(*) AS fact_count"),
        names,
        _PLACE_NAME_KEY,
    )
    fact_counts_df = add_group_id(
        counts_by_name_df.selectExpr("first_id AS place_id", "fact_count")
    )
    groups_df = sum_by_key(
        ["group_id"],
        members_df.selectExpr("group_id", "1L AS group_size"),
        fact_counts_df.select("group_id", "fact_count"),
    )
    return join_lookup(members_df, Lookup.of(groups_df), ["group_id"])


def find_orphans(
    stored_df: DataFrame, places_df: DataFrame, catalogs: Catalogs
) -> DataFrame:
    """Count facts that reference a missing catalog entry, per provider, namespace, place and problem."""

    def flag_matches(
        df: DataFrame, reference_df: DataFrame, flag_column: str
    ) -> DataFrame:
        return df.join(
            reference_df.distinct().selectExpr("*", f"true AS {flag_column}"),
            reference_df.columns,
            "left",
        )

    series_df = aggregate(
        stored_df, [*PLACE_KEY, "value_parameter"], "count(*) AS facts"
    )
    reference_dfs = {
        "unknown_provider": catalogs.providers.select("dataprovider"),
        "unknown_parameter": catalogs.parameters.select("value_parameter"),
        "unlisted_place": catalogs.stations.selectExpr(
            "explode(array(station, lower(geom))) AS placename"
        ),
        "unregistered_place": places_df.select(*_PLACE_NAME_KEY),
    }
    for problem, reference_df in reference_dfs.items():
        series_df = flag_matches(series_df, reference_df, f"not_{problem}")
    stack_args = join_with_commas(
        f"'{problem}', not_{problem}" for problem in reference_dfs
    )
    checks_df = series_df.selectExpr(
        *PLACE_KEY,
        "facts",
        f"stack({len(reference_dfs)}, {stack_args}) AS (problem, known)",
    )
    return aggregate(
        checks_df.where("known IS NULL"),
        [*PLACE_KEY, "problem"],
        "sum(facts) AS fact_count",
    )


def find_geometry_collisions(stored_df: DataFrame, catalogs: Catalogs) -> DataFrame:
    """For each geometry shared by stations, count facts and the keys that would collide if it were the place name."""
    stations_df = catalogs.stations.where("geom IS NOT NULL").selectExpr(
        "station AS placename", "lower(geom) AS geom"
    )
    colocated_stations = Lookup.of(
        stations_df.selectExpr(
            "*",
            "count(*) OVER (PARTITION BY geom) AS station_count",
            "row_number() OVER (PARTITION BY geom ORDER BY placename) AS member",
        ).where("station_count > 1")
    )
    key_stats_df = aggregate(
        join_lookup(stored_df, colocated_stations, ["placename"]),
        ["geom", *(column for column in FACT_KEY if column != "placename")],
        "count(*) AS facts",
        "min(member) != max(member) AS collides",
    )
    totals_df = aggregate(
        key_stats_df,
        ["geom"],
        "sum(facts) AS fact_count",
        "count_if(collides) AS colliding_keys",
    )
    return (
        colocated_stations.rows.where("member = 1")
        .join(totals_df, "geom", "left")
        .selectExpr(
            "geom",
            "station_count",
            "placename AS first_synop",
            "coalesce(fact_count, 0) AS fact_count",
            "coalesce(colliding_keys, 0) AS colliding_keys",
        )
    )
