"""Shuffle cost of comparing the source with the store by forecast run."""

import pytest

from skyferry.operators import diff
from skyferry.operators.gathering import filter_by_fact_keys
from skyferry.operators.lookup import Lookup
from skyferry.operators.normalize import Normalization
from skyferry.schemas import FACT_KEY
from skyferry.settings import BROADCAST_BYTES
from skyferry.sources.archive import Archive
from tests.comparison import assert_same_rows
from tests.metering import metered, generate_stored_facts


def test_diff_by_run_shuffles_fewer_bytes_than_by_key(
    spark, larger_data_dir, configure, monkeypatch
):
    configure(
        "spark.sql.shuffle.partitions", max(spark.sparkContext.defaultParallelism, 32)
    )
    archive = Archive(spark, larger_data_dir)
    normalization = Normalization(archive.source, archive.catalogs)
    with metered(spark) as by_run_metrics:
        actual_df = diff.diff_facts(normalization, archive["stored_facts"])
    monkeypatch.setattr(diff, "_by_run", lambda sides, *_: sides)
    with metered(spark) as by_key_metrics:
        expected_df = diff.diff_facts(normalization, archive["stored_facts"])
    assert_same_rows(actual_df, expected_df)
    assert by_run_metrics["bytes"] < 0.8 * by_key_metrics["bytes"]


def test_diff_shuffles_source_rows_instead_of_facts(spark, larger_data_dir):
    archive = Archive(spark, larger_data_dir)
    normalization = Normalization(archive.source, archive.catalogs)
    stored_df = archive["stored_facts"]
    with metered(spark) as metrics:
        diff.diff_facts(normalization, stored_df).write.format("noop").mode(
            "append"
        ).save()
    assert (
        metrics["shuffled"]
        < normalization.own_part_of(stored_df).count() + normalization.facts().count()
    )


@pytest.mark.parametrize(
    ("broadcast_bytes", "most_shuffled"), [(10_000, 2_000), (0, 22_000)]
)
def test_keys_above_broadcast_threshold_are_matched_by_run(
    spark, configure, broadcast_bytes, most_shuffled
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    stored_df = generate_stored_facts(spark, 20_000)
    predicate = "placename = '3' AND value < 3"
    keys = Lookup.of(stored_df.where(predicate).selectExpr(*FACT_KEY))
    with metered(spark) as metrics:
        matched_df = filter_by_fact_keys(stored_df, keys).localCheckpoint()
    assert_same_rows(matched_df, stored_df.where(predicate))
    assert metrics["shuffled"] < most_shuffled
