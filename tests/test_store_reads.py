"""Loads and batched reads scan only the required parts of the store. All facts are synthetic."""

from skyferry.operators import slices
from skyferry.operators.normalize import Normalization
from skyferry.plans import maintain
from skyferry.schemas import (
    FACT_SCHEMA,
    FACT_KEY,
    SLICE_REQUEST_SCHEMA,
    STORED_FACT_SCHEMA,
)
from skyferry.settings import ROWS_PER_TASK
from skyferry.sources import key_index
from skyferry.sources.archive import SourceCopy
from skyferry.sources.store import FactStore
from tests.building import list_files, create_df, collect_tuples
from tests.comparison import assert_same_rows
from tests.odd_rows import build_fact


def get_executed_plan_nodes(plan):
    """Return all nodes of an executed plan, including those inside AQE query stages."""
    node_type = plan.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
        return get_executed_plan_nodes(
            plan.executedPlan() if node_type == "AdaptiveSparkPlanExec" else plan.plan()
        )
    children = plan.children()
    return [
        plan,
        *(
            node
            for i in range(children.size())
            for node in get_executed_plan_nodes(children.apply(i))
        ),
    ]


def run(df):
    df.collect()
    return get_executed_plan_nodes(df._jdf.queryExecution().executedPlan())


def build_normalization_for_year(archive, year):
    source_df = archive.source.rows.where(f"aar = {year} AND mnd < 12")
    return Normalization(
        SourceCopy(source_df, archive.source.columns), archive.catalogs
    )


def test_key_index_join_shuffles_only_the_facts(archive, filled_store):
    new_facts_df = filled_store.keys.unstored(
        build_normalization_for_year(archive, 2001).facts(),
        filled_store.keys.read([2000, 2001]),
    )
    (join,) = (node for node in run(new_facts_df) if node.nodeName() == "SortMergeJoin")
    fact_nodes, key_nodes = (
        [node.nodeName() for node in get_executed_plan_nodes(side)]
        for side in (join.left(), join.right())
    )
    assert "Exchange" in fact_nodes and "Exchange" not in key_nodes
    assert get_executed_plan_nodes(join.right())[-1].bucketedScan()


def test_single_year_load_prunes_other_years_and_rerun_reads_only_new_files(
    archive, store, tmp_path
):
    def corrupt_files(files):
        for file in files:
            file.write_bytes(b"overwritten, so that any read fails")

    store.append(archive["stored_facts"])
    files = list(tmp_path.glob("store/data/*/*/*.parquet"))
    corrupt_files(file for file in files if file.parent.name != "part=2001")
    source = build_normalization_for_year(archive, 2001)
    files_before = list_files(tmp_path)
    dry_run_result = maintain.load_facts(store, source).toArrow()
    assert dry_run_result.num_rows and list_files(tmp_path) == files_before
    assert_same_rows(maintain.load_facts(store, source, dry_run=False), dry_run_result)
    corrupt_files(files)
    assert maintain.load_facts(store, source, dry_run=False).isEmpty()


def test_key_index_stays_in_sync_with_store_across_sessions(
    spark, archive, filled_store, configure
):
    store, years = filled_store, [1994, 2001, 2002]

    def drop_index_tables():
        for table in spark.sql("SHOW TABLES LIKE 'skyferry_keys_*'").collect():
            spark.sql(f"DROP TABLE {table.tableName}")

    changes = [
        lambda: store.keys.read([2001]),
        lambda: store.append(
            create_df(spark, STORED_FACT_SCHEMA, [build_fact(1.0, placename="new")])
        ),
        drop_index_tables,
        lambda: store.replace(store.read([2001]).where("hour(valid_from) = 6"), [2001]),
        lambda: configure("spark.sql.shuffle.partitions", 13),
        lambda: store.replace(create_df(spark, STORED_FACT_SCHEMA, [])),
    ]
    for apply_change in changes:
        apply_change()
        keys_df = FactStore(spark, store.folder.path).keys.read(years)
        assert_same_rows(
            keys_df.select(*FACT_KEY).distinct(),
            store.read(years).select(*FACT_KEY).distinct(),
        )
    assert (
        len(store.keys.unused_folders())
        == len(store.folder.glob("keys/*/folder=*"))
        > 0
    )


def test_key_matching_handles_hash_collisions_and_is_null_safe(
    spark, store, monkeypatch
):
    monkeypatch.setattr(key_index, "_KEY_HASH", "xxhash64(level_to) AS key_hash")
    levels = [(None, None), (0.0, 0.0), (-0.0, -0.0), (None, 0.0), (0.0, None)]
    facts = [
        build_fact(float(i)) | {"level_from": low, "level_to": high}
        for i, (low, high) in enumerate(levels)
    ]
    store.append(create_df(spark, STORED_FACT_SCHEMA, facts[:2]))
    assert collect_tuples(
        store.keys.unstored(
            create_df(spark, FACT_SCHEMA, facts), store.keys.read([2001])
        ),
        "value",
    ) == [(3.0,), (4.0,)]


def test_hot_key_is_deduplicated_before_bucketing(spark, store, configure):
    configure(ROWS_PER_TASK, 50)
    unique_facts = [build_fact(1.0, placename=str(i)) for i in range(200)]
    store.append(
        create_df(
            spark,
            STORED_FACT_SCHEMA,
            [build_fact(1.0, placename="flood")] * 100 + unique_facts,
        )
    )
    assert store.keys.read([2001]).count() == 201


def test_duplicate_stored_keys_exclude_only_matching_facts(spark, store):
    stored_fact = build_fact(1.0, placename="stored")
    new_fact = build_fact(2.0, placename="new")
    store.append(create_df(spark, STORED_FACT_SCHEMA, [stored_fact, stored_fact]))
    new_facts_df = store.keys.unstored(
        create_df(spark, FACT_SCHEMA, [stored_fact, new_fact, new_fact]),
        store.keys.read([2001]),
    )
    assert collect_tuples(new_facts_df, "value") == [(2.0,), (2.0,)]


def test_slice_requests_scan_few_rows_regardless_of_store_size(
    spark, store, monkeypatch
):
    timestamp_expr = "make_timestamp_ntz(2000 + id % 4, 6, 1, 0, 0, 0)"
    request_rows = [
        (
            n,
            "p",
            str(97 * n),
            2001 + n % 2,
            2002,
            [None, "wind"][n % 3 == 0],
            None,
            None,
        )
        for n in range(10)
    ]
    requests_df = create_df(spark, SLICE_REQUEST_SCHEMA, request_rows)
    rows_scanned = []
    # Place names from the two loads interleave lexicographically, so a range filter cannot prune the second load.
    for start, stop in [(0, 800_000), (800_000, 3_200_000)]:
        facts_df = spark.range(start, stop, numPartitions=1).selectExpr(
            "'p' AS dataprovider",
            "'1,2,3' AS namespace",
            "string(id DIV 800) AS placename",
            *(
                f"{timestamp_expr} AS {name}"
                for name in ("reference_time", "valid_from", "valid_to")
            ),
            "IF(id % 8 < 4, 'wind', 'rain') AS value_parameter",
            "id AS value",
        )
        store.append(facts_df)
        pruned_df = slices.prune_to_requests(store, requests_df)
        scans = [node for node in run(pruned_df) if "Scan" in node.nodeName()]
        rows_scanned.append(
            sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
        )
    assert (
        pruned_df.count() == 3000
        and rows_scanned[0] == rows_scanned[1] < 0.1 * 3_200_000
    )
    assert {path.split("/")[-2] for path in pruned_df.inputFiles()} == {
        "part=2001",
        "part=2002",
    }

    expected = [(n, (2 - n % 2) * (100 if n % 3 == 0 else 200)) for n in range(10)]
    assert (
        collect_tuples(
            slices.count_slices(requests_df, store), "request_id", "fact_count"
        )
        == expected
    )
    monkeypatch.setattr(slices, "MAX_NAMED_PLACES", 3)
    assert (
        collect_tuples(
            slices.count_slices(requests_df, store), "request_id", "fact_count"
        )
        == expected
    )
    inverted_range_df = create_df(
        spark, SLICE_REQUEST_SCHEMA, [(1, "p", "0", 2002, 2001, None, None, None)]
    )
    assert collect_tuples(slices.count_slices(inverted_range_df, store)) == [
        (1, 0, None, None)
    ]
