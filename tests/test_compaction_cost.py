"""Tests that compaction shuffles the stored facts only once."""

from skyferry.operators.series import deduplicate_facts
from tests.building import collect_tuples
from tests.metering import metered, generate_stored_facts


def test_values_and_keys_are_counted_in_one_shuffle(spark):
    stored_df = generate_stored_facts(spark, 10_000).union(
        generate_stored_facts(spark, 500)
    )
    with metered(spark) as metrics:
        totals = collect_tuples(
            deduplicate_facts(stored_df),
            "count(*)",
            "sum(row_count)",
            "sum(distinct_values)",
        )
    assert totals == [(10_000, 10_500, 10_000)]
    assert metrics["shuffled"] < 12_000
