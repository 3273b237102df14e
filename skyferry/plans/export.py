"""Export stored facts in the units required by downstream consumers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.functions.times import VALID_YEAR
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import empty, create_small_df, sum_by_key
from skyferry.operators.slices import filter_by_namespace
from skyferry.schemas import FACT_SCHEMA, PLACE_KEY
from skyferry.settings import DEFAULTS, Settings
from skyferry.sources.store import Reports
from skyferry.sources.table import Table

FACT_WITH_UNITS_SCHEMA = {**FACT_SCHEMA, "value_unit": "string", "level_unit": "string"}


def export_in_units(
    stored_facts: DataFrame,
    catalogs: Catalogs,
    target_units: Sequence[str],
    path: str,
    reports: Reports,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write the migrated facts and their units to a table at ``path`` and return it. A rerun overwrites the table.

    The catalogs define the stored unit of each value and level. Each is converted, without rounding, to the first of
    ``target_units`` reachable through the unit rules, or left unchanged if there is none. The ``unconverted_parameters``
    report lists the catalogued or stored parameters with no conversion, with their value_unit and fact_count. Invalid
    rules fail the job before anything is written. The facts are converted without a shuffle.
    """
    spark = stored_facts.sparkSession
    catalogs.check("parameter_catalog", "level_catalog")
    unit_conversions = catalogs.units.towards(
        create_small_df(
            spark, {"rank": "int", "unit": "string"}, list(enumerate(target_units))
        )
    )

    def build_conversion_lookup(kind: str, stored_units: DataFrame) -> Lookup:
        return Lookup.of(
            join_lookup(
                stored_units, unit_conversions, ["source_unit"], "left"
            ).selectExpr(
                f"name AS {kind}_parameter",
                f"coalesce(unit, source_unit) AS {kind}_unit",
                f"factor AS {kind}_factor",
                f"addend AS {kind}_addend",
            )
        )

    value_conversions = build_conversion_lookup("value", catalogs.value_units)
    level_conversions = build_conversion_lookup("level", catalogs.level_units)
    facts = join_lookup(
        filter_by_namespace(stored_facts, settings).select(*FACT_SCHEMA),
        value_conversions,
        ["value_parameter"],
        "left",
    )
    kind_by_column = {"value": "value", "level_from": "level", "level_to": "level"}
    converted = join_lookup(
        facts, level_conversions, ["level_parameter"], "left"
    ).selectExpr(
        "* EXCEPT (value, level_from, level_to)",
        *(
            f"coalesce({column} * {kind}_factor + {kind}_addend, {column}) AS {column}"
            for column, kind in kind_by_column.items()
        ),
    )
    table = Table(spark, path, FACT_WITH_UNITS_SCHEMA, VALID_YEAR, cluster_by=PLACE_KEY)
    table.replace(empty(spark, FACT_SCHEMA), kept=converted)

    group_keys = ["value_parameter", "value_unit"]
    parameter_counts = sum_by_key(
        group_keys,
        table.read().selectExpr(*group_keys, "1L AS fact_count"),
        value_conversions.rows.select(*group_keys),
    )
    convertible_parameters = value_conversions.where("value_factor IS NOT NULL").select(
        "value_parameter"
    )
    reports.write(
        "unconverted_parameters",
        join_lookup(
            parameter_counts, convertible_parameters, ["value_parameter"], "anti"
        ),
    )
    return table.read()
