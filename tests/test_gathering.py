"""Facts are repartitioned by forecast run into partitions of bounded size, unless a single run exceeds the limit."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from skyferry.operators.gathering import RUN, repartition_by_keys, flag_matching_keys
from skyferry.operators.lookup import Lookup
from skyferry.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.comparison import assert_same_rows
from tests.metering import generate_stored_facts


def test_partition_size_stays_bounded_as_input_grows(spark, configure):
    configure(ROWS_PER_TASK, 2500)
    for row_count in (20_000, 80_000):
        partition_sizes = (
            repartition_by_keys(generate_stored_facts(spark, row_count), RUN)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
        assert sum(size for _, size in partition_sizes) == row_count
        assert max(size for _, size in partition_sizes) <= 2500


def test_skips_repartition_when_run_exceeds_rows_per_task(spark, configure):
    configure(ROWS_PER_TASK, 99)
    facts_df = generate_stored_facts(spark, 1000)
    assert repartition_by_keys(facts_df, RUN) is facts_df


@pytest.mark.parametrize(
    ("broadcast_bytes", "rows_per_task"), [(2**25, 1000), (0, 1000), (0, 50)]
)
def test_duplicate_rows_and_keys_are_flagged_consistently_across_join_strategies(
    spark, configure, broadcast_bytes, rows_per_task
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    configure(ROWS_PER_TASK, rows_per_task)
    level_expr = expr("CASE value WHEN 0 THEN 0D WHEN 1 THEN double('NaN') END")
    facts_df = (
        generate_stored_facts(spark, 600)
        .union(generate_stored_facts(spark, 200))
        .withColumn("level_from", level_expr)
    )
    keys = Lookup.of(
        facts_df.where("value < 3").withColumn("level_from", -col("level_from"))
    )
    flagged_df = flag_matching_keys(facts_df, keys, "wanted")
    expected_df = facts_df.selectExpr("*", "value < 3 AS wanted")
    assert_same_rows(
        *(
            df.withColumn("level_from", expr("string(level_from)"))
            for df in (flagged_df, expected_df)
        )
    )
