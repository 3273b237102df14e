"""Unit conversions, each of the form ``value * factor + addend``."""

import math

from skyferry.functions.sql import literal

# Built-in rules included in every unit catalog: (source unit, target unit, factor, addend).
STANDARD_CONVERSIONS = [
    ("celsius", "kelvin", 1.0, 273.15),
    ("degrees", "radians", math.pi / 180, 0.0),
    ("mm", "m", 0.001, 0.0),
    ("hPa", "Pa", 100.0, 0.0),
]

# No conversion is applied if the units are equal or either is null.
IS_SAME_UNIT = "coalesce(source_unit = unit, true)"


def _standard_conversion_expr(index: int, identity_value: float) -> str:
    when_clauses = " ".join(
        f"WHEN source_unit = {literal(source)} AND unit = {literal(target)} THEN {coefficients[index]!r}D"
        for source, target, *coefficients in STANDARD_CONVERSIONS
    )
    return f"CASE WHEN {IS_SAME_UNIT} THEN {identity_value!r}D {when_clauses} END"


# Coefficients for converting a catalog row's source_unit to unit, or null if no standard rule applies directly.
# ``skyferry.units`` derives all other conversions.
STANDARD_FACTOR = _standard_conversion_expr(0, 1.0)
STANDARD_ADDEND = _standard_conversion_expr(1, 0.0)

TO_CATALOG_UNIT = "source_value * factor + addend"
TO_SOURCE_UNIT = "(value - addend) / factor"
LEVEL_IN_CATALOG_UNIT = "niva * level_factor + level_addend"
