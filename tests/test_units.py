"""Tests for conversions derived from unit rules and the jobs that use them. Some units are synthetic."""

import random
from collections import ChainMap
from itertools import combinations, pairwise, product

import pytest

from skyferry.catalogs import CatalogError, Catalogs
from skyferry.operators.normalize import Normalization
from skyferry.plans.export import export_in_units
from skyferry.plans.restate import CATALOG_ENTRY_SCHEMA, Restatement
from skyferry.schemas import (
    LEVEL_SCHEMA,
    PARAMETER_SCHEMA,
    SOURCE_COLUMN_SCHEMA,
    SOURCE_ROW_SCHEMA,
    STORED_FACT_SCHEMA,
    UNIT_RULE_SCHEMA,
)
from skyferry.sources.archive import SourceCopy
from skyferry.units import Units
from tests.building import list_files, create_df, collect_tuples
from tests.odd_rows import KEY_COLUMNS, build_fact, build_source_row


def build_catalogs(spark, archive, parameters, level_unit="Pa", rules=None):
    """Build catalogs from the archive, overriding its parameters with (code, name, source unit, unit) tuples."""
    entries = [
        dict(zip(("code", "valueparametername", "source_unit", "unit"), entry))
        for entry in parameters
    ]
    tables = {
        "parameter_catalog": create_df(spark, PARAMETER_SCHEMA, entries),
        "level_catalog": create_df(
            spark, LEVEL_SCHEMA, [("NIVA", "hPa", "pressure", level_unit)]
        ),
    }
    return Catalogs(
        ChainMap(
            tables
            | (
                {"unit_catalog": create_df(spark, UNIT_RULE_SCHEMA, rules)}
                if rules
                else {}
            ),
            archive,
        )
    )


def test_derives_one_conversion_per_connected_unit_pair_despite_cycles_and_duplicates(
    spark,
):
    rng = random.Random(0)
    # Each unit is a (scale, offset) pair that represents the quantity x as x * scale + offset.
    scales = {f"u{i}": (rng.uniform(-9, 9), rng.uniform(-9, 9)) for i in range(20)}

    def build_rule(source, target):
        factor = scales[target][0] / scales[source][0]
        return source, target, factor, scales[target][1] - scales[source][1] * factor

    unit_names = list(scales)
    pairs = [
        *combinations(unit_names[:15], 2),
        *pairwise(unit_names[14:]),
        ("u1", "u0"),
        ("u0", "u1"),
        ("u3", "u3"),
    ]
    conversions = Units(
        spark, create_df(spark, UNIT_RULE_SCHEMA, [build_rule(*pair) for pair in pairs])
    ).conversions
    actual = collect_tuples(conversions.rows.where("startswith(unit, 'u')"))
    assert actual == [
        pytest.approx(build_rule(*pair))
        for pair in sorted(product(unit_names, repeat=2))
    ]


@pytest.mark.parametrize(
    ("rules", "message"),
    [
        ([("cm", "m", 0.01, None), ("mm", "cm", 0.1001, None)], "contradiction"),
        (
            [
                ("celsius", "fahrenheit", 1.8, 32.0),
                ("kelvin", "fahrenheit", 1.8, -459.6),
            ],
            "contradiction",
        ),
        ([("m", "m", 2.0, 0.0)], "m to m: contradiction"),
        (
            [
                ("cm", "m", 0.0, 0.0),
                ("dm", "m", float("nan"), 0.0),
                ("km", None, 1.0, 0.0),
            ],
            "cm to m: unusable",
        ),
    ],
)
def test_export_rejects_invalid_rules_before_writing_output(
    spark, archive, reports, tmp_path, rules, message
):
    catalogs = build_catalogs(
        spark, archive, [("FF", "wind", "m/s", "m/s")], rules=rules
    )
    with pytest.raises(CatalogError, match=message):
        export_in_units(
            archive["stored_facts"],
            catalogs,
            ["knots"],
            str(tmp_path / "export"),
            reports,
        )
    assert list_files(tmp_path) == []


@pytest.mark.parametrize(
    ("units", "level_unit", "rules", "expected"),
    [
        (("kelvin", "celsius"), "Pa", None, (26.85, 85000.0)),
        (
            ("mm", "cm"),
            "kPa",
            [("cm", "m", 0.01, 0.0), ("kPa", "Pa", 1000.0, None)],
            (30.0, 85.0),
        ),
    ],
)
def test_migration_converts_values_and_levels_by_derived_rules(
    spark, archive, units, level_unit, rules, expected
):
    table = "VELDA2_800001"
    source = SourceCopy(
        create_df(
            spark,
            SOURCE_ROW_SCHEMA,
            [build_source_row(table, 2001, 1, 3, 6, 6, niva=850, xx=300.0)],
        ),
        create_df(
            spark,
            SOURCE_COLUMN_SCHEMA,
            [
                (table, *column)
                for column in enumerate(f"{KEY_COLUMNS} NIVA XX".split(), 1)
            ],
        ),
    )
    facts_df = Normalization(
        source, build_catalogs(spark, archive, [("XX", "x", *units)], level_unit, rules)
    ).facts()
    assert collect_tuples(facts_df, "value", "level_from") == [pytest.approx(expected)]


def test_export_uses_lowest_code_and_first_reachable_target_unit_and_reports_unconverted(
    spark, archive, reports, tmp_path
):
    parameters = [
        ("B", "rain", "mm", "m"),
        ("A", "rain", "mm", None),
        ("C", "cover", "%", "%"),
        ("D", "mark", None, None),
        ("E", "mark", "m", "m"),
        ("F", "never stored", "%", "%"),
    ]
    catalogs = build_catalogs(
        spark, archive, parameters, rules=[("cm", "m", 0.01, 0.0)]
    )
    pressure_level = {
        "level_parameter": "pressure",
        "level_from": 85000.0,
        "level_to": None,
    }
    stored_facts = [
        build_fact(25.0, value_parameter=name) | pressure_level
        for name in ("rain", "rain", "cover", "mark", "Rain")
    ]
    facts_df = create_df(
        spark, STORED_FACT_SCHEMA, [*stored_facts, build_fact(1.0, namespace="test")]
    )
    for target_units, expected_rain in [
        (["m"], (0.025, "m")),
        (["hPa", "cm", "m"], (2.5, "cm")),
    ]:
        exported_df = export_in_units(
            facts_df, catalogs, target_units, str(tmp_path / "export"), reports
        )
        assert collect_tuples(exported_df, "value", "value_unit") == [
            expected_rain,
            expected_rain,
            (25.0, "%"),
            (25.0, None),
            (25.0, None),
        ]
    assert (
        collect_tuples(exported_df, "level_from", "level_to", "level_unit")
        == [(850.0, None, "hPa")] * 5
    )
    assert collect_tuples(
        spark.read.parquet(reports.paths["unconverted_parameters"])
    ) == [
        ("Rain", None, 1),
        ("cover", "%", 1),
        ("mark", None, 1),
        ("never stored", "%", 0),
    ]


def test_restatement_requires_conversion_rule_for_new_unit(spark, archive, store):
    store.append(create_df(spark, STORED_FACT_SCHEMA, [build_fact(283.15)]))
    restatement_args = (store, archive["parameter_catalog"], archive["level_catalog"])
    entry = (
        "parameters.txt",
        "TT",
        "celsius",
        "dry bulb temperature",
        None,
        "metres over ground",
        1.5,
        "fahrenheit",
    )
    with pytest.raises(CatalogError, match="TT needs an unknown conversion"):
        Restatement(*restatement_args).apply(
            create_df(spark, CATALOG_ENTRY_SCHEMA, [entry])
        )
    rules = create_df(spark, UNIT_RULE_SCHEMA, [("celsius", "fahrenheit", 1.8, 32.0)])
    Restatement(*restatement_args, unit_rules=rules).apply(
        create_df(spark, CATALOG_ENTRY_SCHEMA, [entry])
    )
    assert collect_tuples(store.read(), "value") == [(50.0,)]
