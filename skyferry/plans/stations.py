"""Merge station catalog changes and propagate them to the stored facts."""

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.functions.names import STATION as STATION_OF_TABLE
from skyferry.functions.sql import join_with_commas
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.normalize import Normalization
from skyferry.operators.relational import aggregate
from skyferry.schemas import FACT_SCHEMA, FACT_KEY, STATION_SCHEMA
from skyferry.settings import DEFAULTS, Settings
from skyferry.sources.archive import SourceCopy
from skyferry.sources.store import FactStore, add_audit_columns

IS_VALID_ENTRY = "synop IS NOT NULL AND fromtime IS NOT NULL"

_STATION_ATTRIBUTES = f"struct({join_with_commas(column for column in STATION_SCHEMA if column != 'synop')})"


def merge_stations(catalog: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert the valid entries of a station file into the catalog, and return it with each station's ``outcome``.

    A station's last entry overwrites all its attributes, even with nulls. No station is deleted.
    """
    latest_entries = aggregate(
        entries.where(IS_VALID_ENTRY),
        ["synop"],
        f"max_by({_STATION_ATTRIBUTES}, line_no) AS new",
    )
    joined = catalog.selectExpr("synop", f"{_STATION_ATTRIBUTES} AS old").join(
        latest_entries, "synop", "full"
    )
    outcome_expr = "CASE WHEN old IS NULL THEN 'inserted' WHEN new != old THEN 'updated' ELSE 'unchanged' END"
    merged = joined.selectExpr(
        "synop", "coalesce(new, old) AS details", f"{outcome_expr} AS outcome"
    )
    return merged.select("synop", "details.*", "outcome")


def compute_station_changes(
    source: SourceCopy,
    catalogs: Catalogs,
    new_stations: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the facts produced by only one of the two station catalogs, with ``direction`` 'add' or 'remove'.

    These are the facts issued between a station's old and new start dates, where a null date means the station never
    starts. The source is therefore converted once, and only for stations whose start date changed.
    """
    old_stations = catalogs.stations.selectExpr(
        "station AS synop", "fromtime AS old", "geom AS old_geom"
    )
    starts_later = "least(fromtime, old) = old"
    changed_stations = Lookup.of(
        new_stations.join(old_stations, "synop", "full")
        .where("fromtime IS DISTINCT FROM old")
        .selectExpr(
            "synop",
            "lat",
            "lon",
            f"IF({starts_later}, old_geom, geom) AS geom",
            f"IF({starts_later}, old, fromtime) AS fromtime",
            f"IF({starts_later}, fromtime, old) AS until",
            f"IF({starts_later}, 'remove', 'add') AS direction",
        )
    )
    facts = Normalization(
        source, catalogs.with_stations(changed_stations.rows), settings
    ).facts()
    return (
        join_lookup(
            facts.selectExpr("*", f"{STATION_OF_TABLE} AS synop"),
            changed_stations,
            ["synop"],
        )
        .where("until IS NULL OR reference_time <= CAST(until AS timestamp_ntz)")
        .selectExpr("direction", "table_name", *FACT_SCHEMA)
    )


def apply_station_changes(store: FactStore, changes: DataFrame) -> None:
    """Delete the keys of the 'remove' rows from the store and upsert the 'add' rows."""
    facts_to_add = add_audit_columns(
        changes.where("direction = 'add'"), "table_name", "'backfilled'"
    )
    store.replace_keys(
        Lookup.of(changes.selectExpr(*FACT_KEY).distinct()), facts_to_add
    )
