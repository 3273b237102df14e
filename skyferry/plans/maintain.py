"""Maintenance operations on a live store. Each is atomic and idempotent, and rewrites only the affected year
partitions."""

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.functions.sql import literal
from skyferry.functions.times import VALID_YEAR
from skyferry.operators.diff import (
    COUNT_UNDECIDED,
    DIFF_COLUMNS,
    diff_facts,
    find_mismatch_candidates,
)
from skyferry.operators.gathering import filter_by_fact_keys
from skyferry.operators.lookup import Lookup, join_lookup, filter_by_key_ranges
from skyferry.operators.normalize import AFTER_START, Normalization
from skyferry.operators.relational import (
    aggregate,
    empty,
    shuffle_join,
    sum_by_key,
    union_all,
)
from skyferry.operators.series import deduplicate_facts
from skyferry.schemas import FACT_SCHEMA, FACT_KEY, PLACE_KEY, RUN_KEY
from skyferry.settings import DEFAULTS, Settings, rows_per_task
from skyferry.sources.load_files import newest_per_key
from skyferry.sources.scratch import checkpoint
from skyferry.sources.store import FactStore, add_audit_columns
from skyferry.sources.table import sortable_tasks


def load_facts(
    store: FactStore, normalization: Normalization, dry_run: bool = True
) -> DataFrame:
    """Append and return the source facts whose key is not in the store. A dry run returns them without writing.

    Only the years present in the source are compared, using the store's bucketed key index. The first load into a year
    builds the index; later loads update it incrementally. A dry run writes nothing, so it does not use the index.
    """
    extent = normalization.extent()
    facts = normalization.facts()
    existing = store.read(extent.years) if dry_run else store.keys.read(extent.years)
    existing_keys = filter_by_key_ranges(existing, extent.asDict(), RUN_KEY)
    if dry_run or extent.largest_run > rows_per_task(store.spark):
        # A run this large may have a skewed key, which adaptive execution can split only if both sides are shuffled.
        new_facts = shuffle_join(
            facts,
            normalization.own_part_of(existing_keys).select(*FACT_KEY).distinct(),
            FACT_KEY,
            "anti",
        )
    else:
        new_facts = store.keys.unstored(facts, existing_keys)
    if dry_run:
        return new_facts
    store.append(add_audit_columns(new_facts, origin="table_name"))
    return store.last_written().selectExpr("origin AS table_name", *FACT_SCHEMA)


def upsert_facts(store: FactStore, facts: DataFrame) -> None:
    """Upsert the latest load file fact for each key, replacing all stored rows with that key.

    The store's ``change`` column records each fact as 'replaced' or 'inserted'.
    """
    latest_facts = Lookup.of(newest_per_key(facts))
    store.replace_keys(
        latest_facts,
        add_audit_columns(
            store.mark_new(latest_facts.rows),
            "file_path",
            "IF(is_new, 'inserted', 'replaced')",
        ),
    )


def repair_store(store: FactStore, normalization: Normalization) -> DataFrame:
    """Reload every key that is missing or has a row count or value mismatch, and return the repaired keys.

    Keys that are not in the source are kept, as they may belong to another writer. A year whose only problem is
    missing facts is appended to, not rewritten.
    """
    candidate_keys = find_mismatch_candidates(normalization, store.read()).where(
        "problem != 'extra'"
    )
    with sortable_tasks(store.spark):
        candidates = Lookup.of(
            candidate_keys, "count_if(problem = 'missing') AS missing"
        )
    missing = candidates.rows.where("problem = 'missing'").selectExpr(*DIFF_COLUMNS)
    if not candidates.row_count:
        return missing

    # The diff already contains the fact for single-fact keys, so only the remaining keys are fetched from the source.
    with_table_names = normalization.with_table_name(candidates.rows)
    is_complete = "(expected_count = 1 AND table_name IS NOT NULL)"
    incomplete_keys = Lookup.of(
        with_table_names.where(f"NOT {is_complete}").selectExpr(*FACT_KEY, "problem")
    )
    source_facts = checkpoint(normalization.facts_with_keys(incomplete_keys))

    keys_to_verify = Lookup.of(
        candidates.rows.where("problem != 'missing'").selectExpr(*DIFF_COLUMNS),
        COUNT_UNDECIDED,
    )
    stored_facts = (
        store.read_around(keys_to_verify)
        if keys_to_verify.measures["undecided"]
        else store.read()
    )
    mismatches = Lookup.of(
        diff_facts(normalization, stored_facts, keys_to_verify, source_facts)
    )

    # Only keys with multiple facts can have been marked 'undecided'.
    keys_to_reload = union_all(
        incomplete_keys.rows.where("problem != 'undecided'"),
        mismatches.rows.where("expected_count > 1"),
    )
    facts = union_all(
        with_table_names.where(is_complete),
        filter_by_fact_keys(
            source_facts, Lookup.of(keys_to_reload.selectExpr(*FACT_KEY))
        ),
    )
    repairs = add_audit_columns(facts, "table_name", "'repaired'")
    if mismatches.row_count:
        store.replace_keys(mismatches, repairs, around=stored_facts)
    elif candidates.measures["missing"]:
        store.append(repairs)
    return union_all(missing, mismatches.rows)


def compact_store(store: FactStore) -> None:
    """Rewrite the store with one row per fact key, dropping duplicates and superseded values."""
    store.replace(deduplicate_facts(store.read()))


def reload_year(store: FactStore, normalization: Normalization, year: int) -> DataFrame:
    """Reload one valid year from the source, overwriting only the series present in the source.

    Returns the before, deleted, inserted and after row counts per provider and year.
    """
    series_key = [*PLACE_KEY, "value_parameter", "level_parameter"]
    source_facts = checkpoint(
        normalization.facts()
        .where(f"{VALID_YEAR} = {year:d}")
        .selectExpr("table_name", *FACT_SCHEMA)
    )
    source_series = Lookup.of(source_facts.selectExpr(*series_key).distinct())
    facts_before = store.read()
    year_facts = store.read([year])
    store.replace(
        add_audit_columns(source_facts, "table_name", "'reloaded'"),
        [year],
        kept=join_lookup(year_facts, source_series, series_key, "anti"),
    )
    dfs_by_metric = {
        "rows_before": facts_before,
        "rows_deleted": join_lookup(year_facts, source_series, series_key, "semi"),
        "rows_inserted": source_facts,
        "rows_after": store.read(),
    }
    return sum_by_key(
        ["dataprovider", "valid_year"],
        *(
            df.selectExpr(
                "dataprovider", f"{VALID_YEAR} AS valid_year", f"1L AS {metric}"
            )
            for metric, df in dfs_by_metric.items()
        ),
    )


def purge_before_start(
    store: FactStore, catalogs: Catalogs, settings: Settings = DEFAULTS
) -> DataFrame:
    """Delete the facts that were issued at or before midnight of their station's start date.

    Returns the deleted and retained row counts and earliest retained reference time per provider, namespace and place.
    """
    start_dates = catalogs.stations.selectExpr("station AS placename", "fromtime")
    should_purge = f"(namespace = {literal(settings.namespace)} AND NOT {AFTER_START})"
    facts_to_delete = store.read().join(start_dates, "placename").where(should_purge)
    deleted_counts = Lookup.of(
        aggregate(
            facts_to_delete,
            [*PLACE_KEY, f"{VALID_YEAR} AS year"],
            "count(*) AS deleted",
        ),
        "collect_set(year) AS years",
    )
    if years := deleted_counts.measures["years"]:
        retained_facts = (
            store.read(years)
            .join(start_dates, "placename", "left")
            .where(f"{should_purge} IS NOT TRUE")
        )
        store.replace(empty(store.spark, FACT_SCHEMA), years, kept=retained_facts)
    return aggregate(
        union_all(deleted_counts.rows, store.read()),
        PLACE_KEY,
        "coalesce(sum(deleted), 0) AS rows_deleted",
        "count(reference_time) AS rows_kept",
        "min(reference_time) AS first_kept",
    )
