"""Skewed keys, large groups and long chains produce exact results without being concentrated in a single task."""

import random

import pytest
from pyspark.sql.functions import col, spark_partition_id

from skyferry.operators.components import connected_components
from skyferry.operators.lookup import (
    Lookup,
    expected_count_expr,
    join_lookup,
    key_range_exprs,
    filter_by_lookup_keys,
)
from skyferry.operators.normalize import Normalization
from skyferry.operators.relational import add_columns_without_inlining, null_safe_join
from skyferry.queries.store import read_fact_slice
from skyferry.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.building import create_df, collect_tuples
from tests.comparison import assert_same_rows

ROW_COUNT = 6000


@pytest.fixture
def skewed(spark, configure):
    """Return a skewed DataFrame in which half the rows have a null key."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.shuffle.partitions", 24)
    configure(ROWS_PER_TASK, 200)
    return spark.range(ROW_COUNT, numPartitions=12).selectExpr(
        "IF(id % 2 = 0, NULL, id % 101) AS key", "nullif(id % 3, 0) AS value"
    )


def get_max_partition_size(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_large_lookup_uses_shuffle_join_and_splits_hot_key(
    spark, skewed, configure, capsys, how
):
    configure(BROADCAST_BYTES, 100)
    names_df = spark.range(50).selectExpr("nullif(id, 0) AS key", "string(id) AS name")
    joined_df = join_lookup(skewed, Lookup.of(names_df), ["key"], how)
    assert "SortMergeJoin" in get_query_plan(joined_df, capsys)
    assert_same_rows(joined_df, null_safe_join(skewed, names_df, ["key"], how))
    assert get_max_partition_size(joined_df) < ROW_COUNT / 5


@pytest.mark.parametrize("broadcast_bytes", [0, 2**20])
def test_lookup_with_expected_counts_scans_input_once(
    spark, skewed, configure, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    lookup = Lookup.of(
        skewed.groupBy("key")
        .count()
        .selectExpr("*", "explode(array('a', 'b')) AS name")
    )
    instrumented_df = skewed.mapInArrow(count_rows, skewed.schema)
    joined_df = join_lookup(
        instrumented_df,
        lookup.select("key", "name", expected_count_expr("count")),
        ["key"],
    )
    assert get_max_partition_size(joined_df) < 2 * ROW_COUNT / 5
    assert rows_scanned.value == ROW_COUNT
    assert_same_rows(
        joined_df, null_safe_join(skewed, lookup.rows.drop("count"), ["key"])
    )


def test_lookup_size_is_measured_in_bytes(spark):
    lookup = Lookup.of(
        spark.range(3).selectExpr("repeat('x', 1000) AS text"),
        "max(length(text)) AS longest",
    )
    assert (lookup.row_count, lookup.measures) == (3, {"longest": 1000})
    assert 3000 <= lookup.size < 3100


@pytest.mark.parametrize("wanted", [[], [0], [0, 1], [2], [3], [4]])
def test_key_range_filters_are_pushed_down_without_losing_rows(
    spark, tmp_path, capsys, wanted
):
    key_schema = {"place": "string", "run": "timestamp_ntz"}
    # Synthetic edge cases: a timestamp in a DST gap, a quote, nulls, invalid UTF-8, and year 1.
    edge_cases_sql = r"""VALUES (0, 'a', TIMESTAMP_NTZ '2001-03-25 02:30:00.000001'), (1, 'b\'s', TIMESTAMP_NTZ '2001-04-01'),
                         (2, NULL, NULL), (3, string(X'54F8'), NULL), (4, '', TIMESTAMP_NTZ '0001-01-01')
                  AS made_up(id, place, run)"""
    spark.sql(edge_cases_sql).write.partitionBy("id").parquet(str(tmp_path / "rows"))
    stored_df = spark.read.parquet(str(tmp_path / "rows"))
    lookup = Lookup.of(
        stored_df.where(col("id").isin(wanted)).select(*key_schema),
        *key_range_exprs(key_schema),
    )
    filtered_df = filter_by_lookup_keys(stored_df, lookup, key_schema)
    assert collect_tuples(filtered_df, "id") == [(row_id,) for row_id in wanted]
    assert (
        "GreaterThanOrEqual(run,2001-03-25T02:30:00.000001)"
        in get_query_plan(filtered_df, capsys)
    ) == (0 in wanted)


def test_connected_components_match_union_find(spark):
    rng = random.Random(3)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((rng.randrange(200), rng.randrange(200)) for _ in range(130)),
    ]
    parent = {}

    def find_root(node):
        while parent.setdefault(node, node) != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    components_df = connected_components(
        create_df(spark, {"a": "bigint", "b": "bigint"}, edges)
    )
    assert collect_tuples(components_df) == sorted(
        (node, find_root(node)) for node in parent if find_root(node) != node
    )


def test_expensive_expression_is_not_inlined_into_filters(spark, capsys):
    parsed_df = add_columns_without_inlining(
        spark.range(5), "split(string(id), '') AS parts"
    ).where("parts[0] > '1' AND parts[0] < '4'")
    assert get_query_plan(parsed_df, capsys).count("split(") == 1


def test_slice_filters_are_pushed_down(spark, data_dir, capsys):
    plan = get_query_plan(
        read_fact_slice(spark, data_dir, "korvik", "800001", level_value=1.5), capsys
    )
    assert "Exchange" not in plan and "stored_at" not in plan
    assert all(
        f"EqualTo({pair})" in plan
        for pair in ("dataprovider,korvik", "placename,800001", "level_from,1.5")
    )


def test_normalization_shuffles_once_before_unpivot(archive, capsys):
    plan = get_query_plan(
        Normalization(archive.source, archive.catalogs).facts(), capsys
    )
    assert plan.count(") Exchange") == 1
    assert plan.index(") Exchange") < plan.index(") Expand")
