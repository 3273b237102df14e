"""Update the names and units of stored facts without reading the source.

Each operation is atomic and idempotent.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.functions.sql import literal
from skyferry.functions.times import VALID_YEAR
from skyferry.operators.gathering import RUN, repartition_by_keys
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.normalize import place_name_expr
from skyferry.operators.relational import aggregate, conform_to_schema, union_all
from skyferry.schemas import FACT_KEY, LEVEL_KEY, PARAMETER_SCHEMA, PLACE_KEY
from skyferry.settings import DEFAULTS, Settings
from skyferry.sources.catalog_files import LEVELS, PARAMETERS
from skyferry.sources.store import FactStore, Reports
from skyferry.sources.table import WriteTransaction, Table
from skyferry.units import CatalogError, Units

_RENAMED = "renamed from "
_RESTATED = "restated as "
_WRITER_ID = "restatement"

# Expressions that parse the store's ``change`` column. Valid immediately after these jobs run.
OLD_PLACENAME = f"IF(startswith(change, '{_RENAMED}'), substring(change, {len(_RENAMED) + 1}), placename)"
RESTATED_CODE = f"IF(startswith(change, '{_RESTATED}'), substring(change, {len(_RESTATED) + 1}), NULL)"

# Shared schema for parameter and level entries, distinguished by ``file_name``.
CATALOG_ENTRY_SCHEMA = {"file_name": "string", **PARAMETER_SCHEMA}


def rename_places(store: FactStore, catalogs: Catalogs, reports: Reports) -> DataFrame:
    """Give catalog stations geometry-based place names in every namespace. No rows are dropped or merged.

    Writes and returns the ``clashing_keys`` report: fact keys that collide after the rename, with their
    ``old_placenames``. Stations without a geometry keep their id as the place name and are also reported.
    """
    geometry_name_expr = place_name_expr(Settings(place_by_geometry=True))
    stations = catalogs.stations.selectExpr(
        "station AS placename", f"{geometry_name_expr} AS new_name"
    )
    fact_counts = aggregate(
        store.read(), [*PLACE_KEY, f"{VALID_YEAR} AS year"], "count(*) AS facts"
    )
    places = Lookup.of(
        fact_counts.join(
            stations.selectExpr("*", "true AS listed"), "placename", "left"
        ),
        "collect_set(IF(new_name IS NULL, NULL, year)) AS years",
    )
    missing_geometry = aggregate(
        places.rows.where("listed AND new_name IS NULL"),
        ["placename"],
        "sum(facts) AS fact_count",
    )
    reports.write("stations_without_geometry", missing_geometry)

    years = places.measures["years"]
    renamed_facts = (
        store.read(years)
        .join(stations, "placename", "left")
        .selectExpr(
            "* EXCEPT (placename, change, new_name)",
            "placename AS old_placename",
            "coalesce(new_name, placename) AS placename",
            f"IF(new_name IS NULL, change, '{_RENAMED}' || placename) AS change",
        )
    )
    # Keys can collide only when multiple places with the same provider and namespace map to the same name.
    name_counts = aggregate(
        places.rows,
        ["dataprovider", "namespace", "coalesce(new_name, placename) AS name"],
        "count(DISTINCT placename) AS old_names",
    )
    colliding_places = Lookup.of(
        name_counts.where("old_names > 1").selectExpr(
            "dataprovider", "namespace", "name AS placename"
        )
    )
    collision_candidates = repartition_by_keys(
        join_lookup(renamed_facts, colliding_places, PLACE_KEY, "semi"), RUN
    )
    keys = aggregate(
        collision_candidates,
        FACT_KEY,
        "sort_array(collect_set(old_placename)) AS old_placenames",
    )
    collisions = reports.write("clashing_keys", keys.where("size(old_placenames) > 1"))
    if years:
        store.replace(renamed_facts, years)
    return collisions


@dataclass(frozen=True)
class Restatement:
    """Update a store to match edited parameter and level catalogs.

    ``parameters`` and ``levels`` are the catalogs originally used to load the store. Each restatement writes a new
    catalog version alongside the store, then atomically commits the restated rows with that version number.
    """

    store: FactStore
    parameters: DataFrame
    levels: DataFrame
    settings: Settings = DEFAULTS
    unit_rules: DataFrame | None = None

    @property
    def _editions(self) -> Table:
        return Table(
            self.store.spark,
            self.store.folder / "catalogs",
            {**CATALOG_ENTRY_SCHEMA, "edition": "int"},
            "edition",
        )

    def followed(self) -> DataFrame:
        """Return the store's current catalog entries, conformed to ``CATALOG_ENTRY_SCHEMA``."""
        if (version := self.store.last_step(_WRITER_ID)) >= 0:
            return conform_to_schema(
                self._editions.read([version]), CATALOG_ENTRY_SCHEMA
            )
        initial_catalogs = {PARAMETERS.name: self.parameters, LEVELS.name: self.levels}
        entry_dfs = (
            df.selectExpr("*", f"'{name}' AS file_name")
            for name, df in initial_catalogs.items()
        )
        return conform_to_schema(union_all(*entry_dfs), CATALOG_ENTRY_SCHEMA)

    def apply(self, edits: DataFrame) -> None:
        """Update the catalog entries matched on file name and code, and restate the facts. New codes are ignored."""
        units = Units(self.store.spark, self.unit_rules)
        old_entries = units.attach(self.followed()).selectExpr(
            "file_name", "code", "struct(*) AS old"
        )
        new_entries = units.attach(
            conform_to_schema(edits, CATALOG_ENTRY_SCHEMA)
        ).selectExpr("file_name", "code", "struct(*) AS new")
        joined = old_entries.join(
            new_entries, ["file_name", "code"], "left"
        ).selectExpr("old", "coalesce(new, old) AS new")
        unknown_conversion_expr = "min(IF(old.factor IS NULL OR new.factor IS NULL, old.code, NULL)) AS unknown"
        entry_pairs = Lookup.of(
            joined, "count_if(old != new) AS changed", unknown_conversion_expr
        )
        if code := entry_pairs.measures["unknown"]:
            raise CatalogError(f"{code} needs an unknown conversion")
        version = self.store.last_step(_WRITER_ID) + 1
        if version and not entry_pairs.measures["changed"]:
            return
        self._editions.replace(
            entry_pairs.rows.selectExpr("new.*", f"{version} AS edition"), [version]
        )
        self.store.replace(
            self._restated(entry_pairs.rows), step=WriteTransaction(_WRITER_ID, version)
        )

    def _restated(self, entry_pairs: DataFrame) -> DataFrame:
        """Restate facts matching a code at its ground level, else on a catalog level. Ties go to the lowest code."""

        def join_catalog(
            df: DataFrame, file_name: str, alias: str, **key_mapping: str
        ) -> DataFrame:
            join_keys = {"namespace": literal(self.settings.namespace)} | {
                key: f"old.{column}" for key, column in key_mapping.items()
            }
            lowest_code_entries = aggregate(
                entry_pairs.where(f"old.file_name = '{file_name}'"),
                [f"{expr} AS {key}" for key, expr in join_keys.items()],
                f"min_by(struct(old, new), old.code) AS {alias}",
            )
            return join_lookup(df, Lookup.of(lowest_code_entries), join_keys, "left")

        def convert_units_expr(column: str, pair_column: str) -> str:
            old = f"{pair_column}.old"
            new = f"{pair_column}.new"
            conversion_changed = (
                f"{old}.factor != {new}.factor OR {old}.addend != {new}.addend"
            )
            return f"IF({conversion_changed}, ({column} - {old}.addend) / {old}.factor * {new}.factor + {new}.addend, {column})"

        ground_level_keys = dict(
            zip(
                LEVEL_KEY,
                ("groundlevelparametername", "groundlevel", "groundlevel"),
                strict=True,
            )
        )
        facts = join_catalog(
            self.store.read(),
            PARAMETERS.name,
            "surface",
            value_parameter="valueparametername",
            **ground_level_keys,
        )
        facts = join_catalog(
            facts, PARAMETERS.name, "named", value_parameter="valueparametername"
        )
        facts = join_catalog(
            facts, LEVELS.name, "level", level_parameter="levelparametername"
        ).selectExpr(
            "*",
            "coalesce(surface, IF(level IS NULL, NULL, named)) AS fit",
            "IF(surface IS NULL AND named IS NOT NULL, level, NULL) AS aloft",
        )
        return facts.selectExpr(
            "* EXCEPT (value_parameter, level_parameter, level_from, level_to, value, change)",
            "coalesce(fit.new.valueparametername, value_parameter) AS value_parameter",
            """IF(surface IS NULL, coalesce(aloft.new.levelparametername, level_parameter),
                  surface.new.groundlevelparametername) AS level_parameter""",
            *(
                f"IF(surface IS NULL, {convert_units_expr(bound, 'aloft')}, surface.new.groundlevel) AS {bound}"
                for bound in ("level_from", "level_to")
            ),
            f"{convert_units_expr('value', 'fit')} AS value",
            f"coalesce('{_RESTATED}' || fit.old.code, change) AS change",
        )
