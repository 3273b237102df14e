"""The unit catalog: conversion rules and the inverse and transitive conversions derived from them."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from skyferry.functions.text import is_finite
from skyferry.functions.units import STANDARD_CONVERSIONS, IS_SAME_UNIT
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import (
    aggregate,
    conform_to_schema,
    create_small_df,
    union_all,
)
from skyferry.schemas import UNIT_RULE_SCHEMA

# Relative tolerance for comparing the coefficients of two conversion paths between the same units.
TOLERANCE = 1e-9

_UNIT_PAIR_KEY = ["source_unit", "unit"]
_VALID_RULE_CONDITION = f"""source_unit IS NOT NULL AND unit IS NOT NULL AND {is_finite("factor")} AND {is_finite("try_divide(1, factor)")}
              AND {is_finite("coalesce(addend, 0)")}"""

_CONVERSION_ARRAY_TYPE = "array<struct<unit: string, factor: double, addend: double>>"

# Breadth-first search from every unit at once. A recursive step cannot aggregate, so each search keeps its frontier
# in one row. Each connected pair of units is emitted once, via a shortest path, even if the rules contain cycles.
_TRANSITIVE_CLOSURE_SQL = """
WITH RECURSIVE searches MAX RECURSION LEVEL {levels} AS (
    SELECT source_unit, CAST(array(struct(source_unit, 1, 0)) AS {chains}) AS frontier, array(source_unit) AS reached,
        (SELECT map_from_entries(collect_list(struct(source_unit, steps))) FROM {{units}}) AS onward
    FROM {{units}}
    UNION ALL
    SELECT source_unit, filter(ways, (way, place) -> array_position(ways.unit, way.unit) = place + 1),
        array_union(reached, ways.unit), onward
    FROM (
        SELECT *, CAST(flatten(transform(frontier, chain -> transform(
            filter(onward[chain.unit], step -> NOT array_contains(reached, step.unit)),
            step -> struct(step.unit, chain.factor * step.factor, chain.addend * step.factor + step.addend)
        ))) AS {chains}) AS ways
        FROM searches
        WHERE size(frontier) > 0
    )
)
SELECT source_unit, inline(frontier) FROM searches
"""


class CatalogError(ValueError):
    """Raised when a catalog would cause a migration to fail or produce incorrect data."""


class Units:
    """The standard conversion rules plus optional ``rules`` matching ``UNIT_RULE_SCHEMA``. A null addend means 0.

    Units are opaque names and are compared exactly. Rules that are invalid or that contradict each other, directly or
    through a cycle, raise ``CatalogError`` as soon as a conversion is requested.
    """

    def __init__(self, spark: SparkSession, rules: DataFrame | None = None):
        custom_rules = (
            [] if rules is None else [conform_to_schema(rules, UNIT_RULE_SCHEMA)]
        )
        self.rules = union_all(
            create_small_df(spark, UNIT_RULE_SCHEMA, STANDARD_CONVERSIONS),
            *custom_rules,
        )

    @cached_property
    def conversions(self) -> Lookup:
        """Lookup of source_unit, unit, factor and addend for every connected pair of units, including identities."""
        if (
            invalid_rule := self.with_faults(self.rules)
            .where("fault IS NOT NULL")
            .orderBy(*UNIT_RULE_SCHEMA)
            .first()
        ):
            raise CatalogError(
                f"unit_catalog has a fault at {invalid_rule.source_unit} to {invalid_rule.unit}: {invalid_rule.fault}"
            )
        return self._closure

    def attach(self, rows: DataFrame) -> DataFrame:
        """Add the factor and addend that convert each row's source_unit to its unit; null if no conversion exists."""
        return join_lookup(rows, self.conversions, _UNIT_PAIR_KEY, "left").selectExpr(
            "* EXCEPT (factor, addend)",
            f"IF({IS_SAME_UNIT}, 1D, factor) AS factor",
            f"IF({IS_SAME_UNIT}, 0D, addend) AS addend",
        )

    def towards(self, target_units_df: DataFrame) -> Lookup:
        """Return the conversion from each source_unit to the reachable target ``unit`` with the lowest ``rank``."""
        reachable_df = self.conversions.rows.join(target_units_df, "unit")
        best_df = aggregate(
            reachable_df,
            ["source_unit"],
            "min(struct(rank, unit, factor, addend)) AS best",
        )
        return Lookup.of(
            best_df.select("source_unit", "best.unit", "best.factor", "best.addend")
        )

    def with_faults(self, rules: DataFrame) -> DataFrame:
        """Validate each rule and add a ``fault`` column: 'unusable_rule', 'contradiction' or null.

        All cycles are consistent if every rule agrees with the paths to its two units from a common base, the
        minimum unit name in their connected component. At least one rule in each inconsistent cycle is flagged.
        """
        base_paths_df = aggregate(
            self._closure.rows,
            ["unit"],
            "min_by(struct(factor, addend), source_unit) AS chain",
        )
        joined_df = rules.join(
            base_paths_df.selectExpr("unit AS source_unit", "chain AS before"),
            "source_unit",
            "left",
        ).join(base_paths_df.withColumnRenamed("chain", "after"), "unit", "left")
        scaled_addend = "before.addend * factor"
        rule_addend = "coalesce(addend, 0)"
        scale = f"(abs({scaled_addend}) + abs({rule_addend}) + abs(after.factor))"
        is_consistent = f"""abs(before.factor * factor - after.factor) <= {TOLERANCE} * abs(after.factor)
                     AND abs({scaled_addend} + {rule_addend} - after.addend) <= {TOLERANCE} * {scale}"""
        fault_expr = f"CASE WHEN ({_VALID_RULE_CONDITION}) IS NOT TRUE THEN 'unusable_rule' WHEN NOT ({is_consistent}) THEN 'contradiction' END"
        return joined_df.selectExpr(*rules.columns, f"{fault_expr} AS fault")

    @cached_property
    def _closure(self) -> Lookup:
        valid_rules_df = self.rules.where(_VALID_RULE_CONDITION).fillna(0, ["addend"])
        bidirectional_df = valid_rules_df.selectExpr(
            """stack(2, source_unit, unit, factor, addend, false,
                        unit, source_unit, 1 / factor, 0 - addend / factor, true)
               AS (source_unit, unit, factor, addend, backwards)"""
        )
        # When a pair has several rules, prefer a declared rule to an inverted one because it is more precise.
        steps_expr = (
            "sort_array(collect_set(struct(backwards, unit, factor, addend))) AS steps"
        )
        adjacency = Lookup.of(aggregate(bidirectional_df, ["source_unit"], steps_expr))
        statement = _TRANSITIVE_CLOSURE_SQL.format(
            levels=adjacency.row_count + 2, chains=_CONVERSION_ARRAY_TYPE
        )
        return Lookup.of(self.rules.sparkSession.sql(statement, units=adjacency.rows))
