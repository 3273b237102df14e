"""Reconcile stored facts with those expected from the load rules, over the full dataset rather than a sample."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from skyferry.functions.sql import join_with_commas
from skyferry.functions.times import VALID_YEAR
from skyferry.operators.gathering import (
    RUN,
    Volume,
    repartition_by_keys,
    filter_by_fact_keys,
)
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.normalize import TABLE_HASH, Normalization
from skyferry.operators.ranking import number_rows
from skyferry.operators.relational import (
    aggregate,
    null_safe_join,
    sum_by_key,
    union_all,
)
from skyferry.schemas import FACT_SCHEMA, FACT_KEY
from skyferry.sources.table import sortable_tasks

# Keeps the standard error of an estimated proportion at or below 0.005.
SAMPLE_SIZE = 10_000

MIN_DISTINCT_FOR_FIT = 5

DIFF_COLUMNS = (*FACT_KEY, "problem", "expected_count", "fact_count")
COUNT_UNDECIDED = "count_if(problem = 'undecided') AS undecided"


def compare_counts(normalization: Normalization, stored_df: DataFrame) -> DataFrame:
    """Compare expected and stored fact counts per provider, place, year, parameter and level."""
    series_columns = ["value_parameter", "level_parameter", "level_from"]
    key_exprs = [
        "dataprovider",
        "placename",
        f"{VALID_YEAR} AS valid_year",
        *series_columns,
    ]
    return sum_by_key(
        ["dataprovider", "placename", "valid_year", *series_columns],
        normalization.facts().selectExpr(*key_exprs, "1L AS expected_count"),
        normalization.own_part_of(stored_df).selectExpr(*key_exprs, "1L AS fact_count"),
    ).selectExpr(
        "*",
        "fact_count - expected_count AS difference",
        "fact_count = expected_count AS ok",
    )


def diff_facts(
    normalization: Normalization,
    stored_df: DataFrame,
    candidates: Lookup | None = None,
    expected_df: DataFrame | None = None,
) -> DataFrame:
    """Return the fact keys that are 'missing', 'extra', or differ in 'count' or 'value', with both sides' counts.

    Values are paired in ascending order. A single aggregation over both sides classifies nearly every key from its
    min and max. Only keys with three or more values per side, not all within tolerance, are ranked and paired.

    A caller that has materialized ``find_mismatch_candidates`` with the ``COUNT_UNDECIDED`` metric may pass it as
    ``candidates``. In that case ``stored_df`` only needs the rows of the undecided keys, and their traced facts may
    be supplied in ``expected_df``.
    """
    if candidates is None:
        candidates_df = find_mismatch_candidates(normalization, stored_df).selectExpr(
            *DIFF_COLUMNS
        )
        with sortable_tasks(stored_df.sparkSession):
            candidates = Lookup.of(candidates_df, COUNT_UNDECIDED)
    if not candidates.measures["undecided"]:
        return candidates.rows
    undecided = Lookup.of(
        candidates.rows.where("problem = 'undecided'").selectExpr(*FACT_KEY)
    )
    expected_df = (
        normalization.facts_with_keys(undecided)
        if expected_df is None
        else filter_by_fact_keys(expected_df, undecided)
    )
    combined_df = _union_expected_and_stored(
        normalization,
        expected_df,
        filter_by_fact_keys(stored_df.selectExpr(*FACT_SCHEMA), undecided),
    )
    return union_all(
        candidates.rows.where("problem != 'undecided'"),
        _find_value_mismatches(combined_df),
    )


def find_mismatch_candidates(
    normalization: Normalization, stored_df: DataFrame
) -> DataFrame:
    """Run the first pass of ``diff_facts``, marking keys that still need a pairwise comparison as 'undecided'.

    When expected_count is 1, ``value`` and ``table_hash`` come from the source fact.
    """
    expected_min, expected_max = (
        f"{agg_func}(IF(is_expected, value, NULL))" for agg_func in ("min", "max")
    )
    stored_min, stored_max = (
        f"{agg_func}(IF(is_expected, NULL, value))" for agg_func in ("min", "max")
    )
    key_stats_df = aggregate(
        _union_expected_and_stored(
            normalization, *_copartition_expected_and_stored(normalization, stored_df)
        ),
        FACT_KEY,
        "count_if(is_expected) AS expected_count",
        "count_if(NOT is_expected) AS fact_count",
        f"greatest(abs({expected_min} - {stored_min}), abs({expected_max} - {stored_max})) AS outer_gap",
        f"greatest({expected_max}, {stored_max}) - least({expected_min}, {stored_min}) AS spread",
        "min(tolerance) AS tightest",
        "max(tolerance) AS loosest",
        f"{expected_min} AS expected_value",
        "max(table_hash) AS table_hash",
    )
    problem_expr = """CASE WHEN fact_count = 0 THEN 'missing'
                      WHEN expected_count = 0 THEN 'extra'
                      WHEN fact_count != expected_count THEN 'count'
                      WHEN outer_gap >= loosest THEN 'value'
                      WHEN IF(fact_count <= 2, outer_gap, spread) >= tightest THEN 'undecided' END"""
    candidates_df = key_stats_df.selectExpr("*", f"{problem_expr} AS problem").where(
        "problem IS NOT NULL"
    )
    return candidates_df.selectExpr(
        *DIFF_COLUMNS, "expected_value AS value", "table_hash"
    )


def _union_expected_and_stored(
    normalization: Normalization, expected_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    return union_all(
        expected_df.selectExpr(
            *FACT_SCHEMA,
            "true AS is_expected",
            _tolerance_expr(normalization),
            TABLE_HASH,
        ),
        stored_df.selectExpr(*FACT_SCHEMA, "false AS is_expected"),
    )


def _copartition_expected_and_stored(
    normalization: Normalization, stored_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Co-partition both sides so that their union keeps all facts of a forecast run in one task.

    The source is shuffled once, as wide rows, then deduplicated and unpivoted in the task that compares it.
    """
    volume = _combined_volume(normalization, stored_df)
    in_scope_df = normalization.own_part_of(stored_df).selectExpr(*FACT_SCHEMA)
    return normalization.traced_facts(lambda rows: _by_run(rows, volume)), _by_run(
        in_scope_df, volume
    )


def _combined_volume(normalization: Normalization, stored_df: DataFrame) -> Volume:
    return normalization.volume + Volume.of(stored_df, RUN)


def _by_run(rows: DataFrame, volume: Volume) -> DataFrame:
    """Repartition either side, or their union, by forecast run. ``volume`` must cover both sides."""
    return repartition_by_keys(rows, RUN, volume)


def _tolerance_expr(normalization: Normalization) -> str:
    """Scale the tolerance from source to catalog units. Applied in metres, 0.01 would hide 10 mm of rain."""
    return f"abs(factor) * {normalization.settings.tolerance!r}D AS tolerance"


def _find_value_mismatches(combined_df: DataFrame) -> DataFrame:
    ranked_df = number_rows(
        combined_df, [*FACT_KEY, "is_expected"], ["value", "tolerance"], "position"
    )
    pairs_df = aggregate(
        ranked_df,
        [*FACT_KEY, "position"],
        "max(value) - min(value) >= max(tolerance) AS distant",
    )
    mismatches_df = aggregate(
        pairs_df, FACT_KEY, "bool_or(distant) AS distant", "count(*) AS pairs"
    ).where("distant")
    return mismatches_df.selectExpr(
        *FACT_KEY,
        "'value' AS problem",
        "pairs AS expected_count",
        "pairs AS fact_count",
    )


def estimate_mismatch_rate(
    normalization: Normalization, stored_df: DataFrame, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Estimate, per provider, the fraction of expected facts that have no stored value within tolerance.

    Facts are sampled independently by a hash of their source row and code, so the sample is deterministic and spans
    all seasons and runs. Its size does not grow with the data, and it filters the store without shuffling it.
    """
    expected_df = normalization.traced_facts()
    # Safe to broadcast: the catalog bounds the number of providers.
    totals_df = broadcast(
        aggregate(expected_df, ["dataprovider"], "count(*) AS expected_count")
    )
    sample = Lookup.of(
        expected_df.join(totals_df, "dataprovider")
        .where(f"pmod(xxhash64(row_hash, code), expected_count) < {sample_size}")
        .selectExpr(
            *FACT_SCHEMA,
            "expected_count",
            _tolerance_expr(normalization),
            "monotonically_increasing_id() AS draw",
        )
    )
    # Bin stored values by tolerance so that a fact joins at most three bins, however many stored rows share its key.
    join_keys = [*FACT_KEY, "tolerance"]
    matched_df = join_lookup(
        stored_df.selectExpr(*FACT_SCHEMA),
        sample.select(*join_keys).distinct(),
        FACT_KEY,
    )
    bins_df = aggregate(
        matched_df,
        [*join_keys, "rint(value / tolerance) AS bin"],
        "min(value) AS low",
        "max(value) AS high",
    )
    candidates_df = sample.rows.selectExpr(
        "*", "explode(array(-1, 0, 1)) AS step"
    ).selectExpr("*", "rint(value / tolerance) + step AS bin")
    results_df = aggregate(
        null_safe_join(candidates_df, bins_df, [*join_keys, "bin"], "left"),
        ["dataprovider", "expected_count", "draw"],
        "count_if(least(abs(low - value), abs(high - value)) < tolerance) = 0 AS mismatch",
    )
    return aggregate(
        results_df,
        ["dataprovider", "expected_count"],
        "count(*) AS sample_size",
        "avg(int(mismatch)) AS mismatch_rate",
    )


def fit_conversions(normalization: Normalization, stored_df: DataFrame) -> DataFrame:
    """Fit a least-squares line from source to stored values per table and code, alongside the catalog's conversion.

    Only keys with exactly one fact on each side are used, because pairing is ambiguous for the others.
    """
    conversion_keys = ["table_name", "code", "factor", "addend"]
    combined_df = union_all(
        normalization.traced_facts().selectExpr(
            *FACT_KEY, *conversion_keys, "source_value AS x"
        ),
        normalization.own_part_of(stored_df).selectExpr(*FACT_KEY, "value AS y"),
    )
    pairs_df = aggregate(
        _by_run(combined_df, _combined_volume(normalization, stored_df)),
        FACT_KEY,
        "count(x) = 1 AND count(y) = 1 AS paired",
        *(f"max({name}) AS {name}" for name in [*conversion_keys, "x", "y"]),
    ).where("paired")
    # The smallest few values of each run are sufficient to check whether a column has enough distinct values.
    rank_expr = f"dense_rank() OVER (PARTITION BY {join_with_commas(RUN)}, table_name, code ORDER BY x) AS rank"
    fits_df = aggregate(
        pairs_df.selectExpr("*", rank_expr),
        conversion_keys,
        "count(*) AS pair_count",
        f"count(DISTINCT IF(rank <= {MIN_DISTINCT_FOR_FIT}, x, NULL)) AS distinct_values",
        "regr_slope(y, x) AS unit_scale",
        "regr_intercept(y, x) AS unit_offset",
    )
    return fits_df.where(f"distinct_values >= {MIN_DISTINCT_FOR_FIT}").selectExpr(
        "table_name",
        "code",
        "pair_count",
        "unit_scale",
        "unit_offset",
        "factor AS catalog_scale",
        "addend AS catalog_offset",
    )
