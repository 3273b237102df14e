"""Store maintenance operations are atomic and idempotent."""

import pytest

from skyferry.operators.diff import diff_facts
from skyferry.operators.lookup import Lookup
from skyferry.operators.normalize import Normalization
from skyferry.plans import maintain
from skyferry.schemas import FACT_SCHEMA, FACT_KEY
from skyferry.settings import BROADCAST_BYTES
from skyferry.sources.load_files import LoadFiles
from skyferry.sources.store import add_audit_columns
from tests.building import collect_tuples
from tests.comparison import assert_same_rows


@pytest.fixture(scope="module")
def normalization(archive):
    return Normalization(archive.source, archive.catalogs)


@pytest.fixture(params=["load", "upsert", "repair", "compact", "reload", "purge"])
def change(request, archive, normalization):
    return {
        "load": lambda store: maintain.load_facts(store, normalization, dry_run=False),
        "upsert": lambda store: maintain.upsert_facts(
            store, LoadFiles(archive["load_lines"]).facts()
        ),
        "repair": lambda store: maintain.repair_store(store, normalization),
        "compact": maintain.compact_store,
        "reload": lambda store: maintain.reload_year(store, normalization, 2001),
        "purge": lambda store: maintain.purge_before_start(store, archive.catalogs),
    }[request.param]


def test_change_is_atomic_and_idempotent(filled_store, change):
    before_df = filled_store.read()
    version = filled_store.version
    change(filled_store)
    first_result = filled_store.read().select(*FACT_SCHEMA).toArrow()
    assert filled_store.version == version + 1
    assert first_result.num_rows != before_df.count()
    change(filled_store)
    assert_same_rows(filled_store.read().select(*FACT_SCHEMA), first_result)


@pytest.mark.parametrize("broadcast_bytes", [0, 2**25])
def test_replace_keys_scans_only_affected_years_at_most_twice(
    spark, archive, filled_store, configure, monkeypatch, broadcast_bytes
):
    configure(BROADCAST_BYTES, broadcast_bytes)
    rows_scanned = spark.sparkContext.accumulator(0)
    original_read = filled_store.read

    def count_rows(batches):
        for batch in batches:
            rows_scanned.add(batch.num_rows)
            yield batch

    monkeypatch.setattr(
        filled_store,
        "read",
        lambda *years: original_read(*years).mapInArrow(
            count_rows, original_read().schema
        ),
    )
    year_df = archive["stored_facts"].where("year(valid_from) = 2001")
    updates_df = year_df.where("hour(valid_from) = 6")
    filled_store.replace_keys(
        Lookup.of(updates_df.select(*FACT_KEY).distinct()),
        add_audit_columns(updates_df, "'revision'"),
    )
    assert 0 < rows_scanned.value <= 2 * year_df.count()


def test_dry_run_returns_new_facts_without_writing(filled_store, normalization):
    version = filled_store.version
    assert not maintain.load_facts(filled_store, normalization).isEmpty()
    assert filled_store.version == version


def test_repaired_store_differs_from_source_only_by_extra_facts(
    filled_store, normalization
):
    maintain.repair_store(filled_store, normalization)
    mismatches_df = diff_facts(normalization, filled_store.read())
    assert collect_tuples(mismatches_df.select("problem").distinct()) == [("extra",)]


def test_reload_rewrites_only_target_year_partition(store, archive, normalization):
    store.append(archive["stored_facts"])
    files_before = set(store.read().inputFiles())
    maintain.reload_year(store, normalization, 1994)
    rewritten_files = files_before ^ set(store.read().inputFiles())
    assert rewritten_files and all("/part=1994/" in path for path in rewritten_files)
