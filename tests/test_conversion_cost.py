"""Tests that fitting unit conversions requires only a few distinct values per forecast run."""

from types import SimpleNamespace

import pytest

from skyferry.operators.diff import fit_conversions
from skyferry.operators.gathering import Volume
from tests.building import collect_tuples
from tests.metering import metered, generate_stored_facts


def test_distinct_count_is_exact_without_shuffling_all_values(spark):
    # Place 0 has four distinct values and place 1 has five, one per run. In other places all values are distinct.
    hour_expr = "(valid_from - TIMESTAMP_NTZ '2001-01-01') DIV INTERVAL 1 HOUR"
    source_expr = f"double(CASE placename WHEN '0' THEN {hour_expr} % 4 WHEN '1' THEN {hour_expr} DIV 200 ELSE {hour_expr} END)"
    facts_df = generate_stored_facts(spark, 10_000).selectExpr(
        "* EXCEPT (value)",
        "placename AS table_name",
        "'FF' AS code",
        "1D AS factor",
        "0D AS addend",
    )
    facts_df = facts_df.selectExpr(
        "*", f"{source_expr} AS source_value", f"2 * {source_expr} + 3 AS value"
    )
    source = SimpleNamespace(
        traced_facts=lambda: facts_df,
        own_part_of=lambda df: df,
        volume=Volume(10_000, 100),
    )
    with metered(spark) as metrics:
        fits = collect_tuples(
            fit_conversions(source, facts_df),
            "int(table_name)",
            "pair_count",
            "unit_scale",
            "unit_offset",
        )
    assert fits == [pytest.approx((place, 1000, 2, 3)) for place in range(1, 10)]
    assert metrics["shuffled"] < 22_000
