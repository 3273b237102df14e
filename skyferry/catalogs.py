"""The small tables that steer a migration: stations, providers, parameters, levels and, optionally, unit rules."""

from collections import ChainMap
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast

from skyferry.functions.units import STANDARD_ADDEND, STANDARD_FACTOR
from skyferry.operators.relational import aggregate, union_all
from skyferry.settings import broadcast_bytes
from skyferry.sources.scratch import checkpoint
from skyferry.units import CatalogError, Units

CATALOG_KEYS = {
    "station_catalog": "synop",
    "provider_catalog": "tablemodelname",
    "parameter_catalog": "code",
    "level_catalog": "code",
}


class Catalogs:
    """Checked and measured catalogs, ready to be joined.

    ``tables`` maps ``station_catalog``, ``provider_catalog``, ``parameter_catalog`` and ``level_catalog``
    to DataFrames, and ``unit_catalog`` too if there are rules beyond the standard ones. Each is checked when a job
    first builds on it, so a repeated key, a pair of units that no rules connect or a contradiction among these stops
    the job before it has read any forecast. A catalog's size decides only whether it is broadcast.
    """

    def __init__(self, tables: Mapping[str, DataFrame]):
        self._tables = tables
        self._checked: dict[str, tuple[DataFrame, Row]] = {}

    def with_stations(self, stations: DataFrame) -> "Catalogs":
        return Catalogs(ChainMap({"station_catalog": stations}, self._tables))

    def with_parameters(self, parameters: DataFrame) -> "Catalogs":
        return Catalogs(ChainMap({"parameter_catalog": parameters}, self._tables))

    def with_more_parameters(self, parameters: DataFrame) -> "Catalogs":
        """These parameters, and those of the present catalog that have other codes."""
        others = self._tables["parameter_catalog"].join(parameters, "code", "anti")
        return self.with_parameters(union_all(others, parameters))

    def check(self, *names: str) -> None:
        """Check the named catalogs now, or all four, in one small job."""
        tables = {
            name: self._tables[name]
            for name in names or CATALOG_KEYS
            if name not in self._checked
        }
        if not tables:
            return
        entries = union_all(
            *(_select_validation_columns(name, table) for name, table in tables.items())
        )
        for summary in _summarize_catalogs(entries).collect():
            _validate_catalog_summary(summary)
            self._checked[summary.catalog] = (
                self._with_conversions(tables.pop(summary.catalog), summary),
                summary,
            )
        for name, table in tables.items():
            summary = Row(catalog=name, size=0, keys=[], other_units=False)
            self._checked[name] = (self._with_conversions(table, summary), summary)

    @cached_property
    def units(self) -> Units:
        return Units(self._tables["parameter_catalog"].sparkSession, self._unit_rules)

    @property
    def models(self) -> list[str]:
        return self._keys("provider_catalog")

    @property
    def codes(self) -> list[str]:
        return self._keys("parameter_catalog")

    @cached_property
    def providers(self) -> DataFrame:
        """model, dataprovider"""
        return self._for_join(
            "provider_catalog", "tablemodelname AS model", "dataprovider"
        )

    @cached_property
    def stations(self) -> DataFrame:
        """station, fromtime, lat, lon, geom, and ``listed``, which tells a match in an outer join"""
        return self._for_join(
            "station_catalog",
            "synop AS station",
            "fromtime",
            "lat",
            "lon",
            "geom",
            "true AS listed",
        )

    @cached_property
    def parameters(self) -> DataFrame:
        """code, value_parameter, its level in a surface table, and the coefficients of its conversion"""
        return self._for_join(
            "parameter_catalog",
            "code",
            "valueparametername AS value_parameter",
            "groundlevelparametername AS ground_name",
            "groundlevel AS ground_level",
            "factor",
            "addend",
        )

    @cached_property
    def levels(self) -> DataFrame:
        """The names that make a table upper-air as its ``sixth_column``, with level name and conversion"""
        return self._for_join(
            "level_catalog",
            "code AS sixth_column",
            "levelparametername AS level_name",
            "factor AS level_factor",
            "addend AS level_addend",
        )

    @property
    def value_units(self) -> DataFrame:
        """Each value parameter's ``name``, and as ``source_unit`` the unit that its least code is stored in"""
        return self._stored_units("parameter_catalog", "valueparametername")

    @property
    def level_units(self) -> DataFrame:
        """The same for the level parameters"""
        return self._stored_units("level_catalog", "levelparametername")

    @cached_property
    def _unit_rules(self) -> DataFrame | None:
        return self._tables.get("unit_catalog")

    def _with_conversions(self, table: DataFrame, summary: Row) -> DataFrame:
        """Add factor and addend. Nothing is derived if there are only the standard rules and these suffice."""
        if "unit" not in table.columns:
            return table
        if self._unit_rules is None and not summary.other_units:
            return table.selectExpr(
                "*", f"{STANDARD_FACTOR} AS factor", f"{STANDARD_ADDEND} AS addend"
            )
        converted = checkpoint(self.units.attach(table))
        if (
            entry := converted.where("factor IS NULL")
            .orderBy("source_unit", "unit")
            .first()
        ):
            raise CatalogError(
                f"{summary.catalog} needs an unknown conversion: {entry.source_unit} to {entry.unit}"
            )
        return converted

    def _stored_units(self, catalog: str, name: str) -> DataFrame:
        self.check(catalog)
        least = "min_by(coalesce(unit, source_unit), code) AS source_unit"
        return aggregate(self._checked[catalog][0], [f"{name} AS name"], least)

    def _keys(self, name: str) -> list[str]:
        self.check(name)
        return sorted(self._checked[name][1]["keys"])

    def _for_join(self, name: str, *columns: str) -> DataFrame:
        self.check(name)
        table, summary = self._checked[name]
        rows = table.selectExpr(*columns)
        return (
            broadcast(rows)
            if summary["size"] <= broadcast_bytes(rows.sparkSession)
            else rows.hint("merge")
        )


def _select_validation_columns(name: str, catalog: DataFrame) -> DataFrame:
    other_units = f"{STANDARD_FACTOR} IS NULL" if "unit" in catalog.columns else "false"
    return catalog.selectExpr(
        f"'{name}' AS catalog",
        f"{CATALOG_KEYS[name]} AS key",
        f"{other_units} AS other_units",
        f"octet_length(string(struct(*))) + {8 * (len(catalog.columns) + 1)} AS size",
    )


def _summarize_catalogs(entries: DataFrame) -> DataFrame:
    """One row per catalog. Only models and codes are listed, because plans are built from these names."""
    keys = aggregate(
        entries,
        ["catalog", "key"],
        "count(*) AS uses",
        "sum(size) AS size",
        "bool_or(other_units) AS other_units",
    )
    return aggregate(
        keys,
        ["catalog"],
        "sum(size) AS size",
        "bool_or(key IS NULL) AS lacks_key",
        "min(key) FILTER (WHERE uses > 1) AS repeated_key",
        "bool_or(other_units) AS other_units",
        "collect_list(key) FILTER (WHERE catalog IN ('provider_catalog', 'parameter_catalog')) AS keys",
    )


def _validate_catalog_summary(summary: Row) -> None:
    name = summary.catalog
    if summary.lacks_key:
        raise CatalogError(f"{name} has an entry without {CATALOG_KEYS[name]}")
    if summary.repeated_key is not None:
        raise CatalogError(
            f"{name} repeats {CATALOG_KEYS[name]} {summary.repeated_key}"
        )
