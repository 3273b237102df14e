"""Tests that a load does not shuffle facts from new forecast runs or count stored facts twice."""

import pytest

from skyferry.operators.relational import union_all
from skyferry.schemas import FACT_SCHEMA, LINE_SCHEMA
from skyferry.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.building import collect_tuples
from tests.metering import metered, generate_stored_facts


def test_facts_from_new_runs_are_not_shuffled(spark, store, configure):
    configure(BROADCAST_BYTES, 50_000)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    facts_df = generate_stored_facts(spark, 40_000)
    stored_predicate = "placename = '3' AND value < 5"
    store.append(facts_df.where(stored_predicate))
    with metered(spark) as metrics:
        marked_df = store.mark_new(facts_df).localCheckpoint()
    assert collect_tuples(
        marked_df, "count(*)", f"count_if(is_new = ({stored_predicate}))"
    ) == [(40_000, 0)]
    assert metrics["shuffled"] < 5_000


@pytest.mark.parametrize(
    ("broadcast_bytes", "rows_per_task"),
    [(10**7, 10**6), (1000, 10**6), (0, 10**6), (1000, 50)],
)
def test_mark_new_handles_duplicates_and_edge_case_levels_at_any_threshold(
    spark, store, configure, broadcast_bytes, rows_per_task
):
    def build_facts_at_levels(*levels):
        level_expr = (
            f"explode(CAST(array({', '.join(levels)}) AS array<double>)) AS level_from"
        )
        return generate_stored_facts(spark, 400).selectExpr(
            "* EXCEPT (level_from)", level_expr
        )

    stored_predicate = "reference_time < '2001-01-07' AND value < 5"
    store.append(
        build_facts_at_levels("NULL", "NULL", "'NaN'", "'0.0'").where(stored_predicate)
    )
    configure(BROADCAST_BYTES, broadcast_bytes)
    configure(ROWS_PER_TASK, rows_per_task)
    facts_df = build_facts_at_levels("NULL", "'NaN'", "'-0.0'", "'2'").selectExpr(
        *FACT_SCHEMA
    )
    marked_df = store.mark_new(union_all(facts_df, facts_df))
    assert collect_tuples(
        marked_df,
        "count(*)",
        f"count_if(is_new = ({stored_predicate} AND NOT level_from <=> 2))",
    ) == [(3_200, 0)]
