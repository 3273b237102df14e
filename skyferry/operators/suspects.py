"""Detect faulty loads when the source data is no longer available.

A *series* is one provider's data for one place, parameter, level and year. Three kinds of anomaly indicate
a faulty load, with baselines estimated from the other series:

- ``wrong_unit``: its values are far outside the typical range for the parameter;
- ``loaded_twice``: it has duplicate keys;
- ``shifted``: it has a consistent bias against other providers for the same place and hour, and against
  nearby stations, beyond that of its provider's other series. Or it has a shifted bound (an *echo*): values
  that should be at a natural bound, such as zero rainfall, are concentrated at another value.
"""

from pyspark.sql import DataFrame

from skyferry.catalogs import Catalogs
from skyferry.functions.sql import join_with_commas
from skyferry.functions.times import VALID_YEAR
from skyferry.operators.gathering import repartition_by_keys
from skyferry.operators.lookup import Lookup, expected_count_expr, join_lookup
from skyferry.operators.ranking import number_rows
from skyferry.operators.relational import aggregate, shuffle_join
from skyferry.schemas import FACT_KEY, LEVEL_KEY
from skyferry.sources.scratch import checkpoint, materialize

# Grid cell size in degrees. Stations in the same cell are neighbours.
NEIGHBOURHOOD_DEGREES = 5

# Outlier threshold: the distance from the typical mean, in multiples of the typical variation.
MAX_PLAUSIBLE_DEVIATIONS = 6

# The shift, in standard deviations, that maps to a fault probability of 50%.
EVEN_ODDS_DEVIATIONS = 4

# Shrinkage prior: a mean over this many hours gets half weight.
PRIOR_HOURS = 8

# A value is a provider's natural bound if it accounts for this share of the equal-valued hour pairs within its loads.
BOUND_SHARE = 0.2

# Differences from a bound within this fraction of a load's range are treated as rounding error.
NEGLIGIBLE_SHIFT = 0.01

# The Poisson deviance of a shifted bound that maps to a fault probability of 50%.
EVEN_ODDS_DEVIANCE = 6

# The probability that a series is shifted, given only that another series in the same load is.
SHARED_SHIFT = 0.25

_LOAD_KEY = ["dataprovider", "placename"]
_QUANTITY_KEY = ["value_parameter", *LEVEL_KEY]
_SERIES_KEY = [*_LOAD_KEY, *_QUANTITY_KEY, "valid_year"]
_HOUR_KEY = [*_QUANTITY_KEY, "valid_from", "valid_to"]
_PROVIDER_BIAS_KEY = ["dataprovider", "value_parameter"]

# Facts with an unknown level may be from any height, so their values are not comparable.
_LEVEL_UNKNOWN = "(level_parameter IS NOT NULL AND level_from IS NULL)"


def rank_suspect_series(stored_facts: DataFrame, catalogs: Catalogs) -> DataFrame:
    """Return each series with its ``rank``, anomaly ``score`` (0 to 1), most likely fault and supporting metrics."""
    stored_facts = repartition_by_keys(stored_facts, [*_LOAD_KEY, "value_parameter"])
    key_stats = aggregate(
        stored_facts, FACT_KEY, "count(*) AS copies", "avg(value) AS value"
    )
    hourly_values = aggregate(
        key_stats,
        [*_LOAD_KEY, *_HOUR_KEY],
        "avg(value) AS value",
        "sum(copies) AS facts",
        "count(*) AS keys",
        "count_if(copies > 1) AS repeated",
    )
    hourly_values = _flag_plausible_values(
        materialize(hourly_values.selectExpr("*", f"{VALID_YEAR} AS valid_year"))
    )
    series_stats = aggregate(
        hourly_values,
        _SERIES_KEY,
        "sum(facts) AS fact_count",
        "avg(int(NOT plausible)) AS implausible_share",
        "sum(repeated) / sum(keys) AS repeated_share",
    )
    comparable_values = hourly_values.where(f"plausible AND NOT {_LEVEL_UNKNOWN}")
    series_stats = shuffle_join(
        series_stats,
        _compute_peer_deviations(_remove_provider_bias(comparable_values), catalogs),
        _SERIES_KEY,
        "left",
    )
    series_stats = shuffle_join(
        series_stats,
        _detect_shifted_bounds(stored_facts),
        [*_LOAD_KEY, *_QUANTITY_KEY],
        "left",
    )
    peer_shift_prob = f"coalesce(pow(shift_deviations, 4) / (pow(shift_deviations, 4) + {EVEN_ODDS_DEVIATIONS**4}), 0)"
    bound_shift_prob = f"greatest(echo_chance, {SHARED_SHIFT} * max(echo_chance) OVER (PARTITION BY {join_with_commas(_LOAD_KEY)}), 0)"
    top_fault_expr = """greatest(struct(implausible_share AS chance, 'wrong_unit' AS fault),
                         struct(repeated_share AS chance, 'loaded_twice' AS fault),
                         struct(shift_chance AS chance, 'shifted' AS fault))"""
    scored = series_stats.selectExpr(
        "*", f"1 - (1 - {peer_shift_prob}) * (1 - {bound_shift_prob}) AS shift_chance"
    ).selectExpr(
        "round((1 - implausible_share) * (1 - repeated_share) * (1 - shift_chance), 6) AS soundness",
        f"CASE WHEN {top_fault_expr}.chance >= 0.5 THEN {top_fault_expr}.fault END AS suspicion",
        "*",
    )
    ranked = number_rows(
        scored.selectExpr("*", "0 AS everything"),
        ["everything"],
        ["soundness", *_SERIES_KEY],
        "rank",
    )
    return ranked.selectExpr(
        "rank", "1 - soundness AS score", "* EXCEPT (rank, soundness, everything)"
    )


def _flag_plausible_values(hourly_values: DataFrame) -> DataFrame:
    """Add a ``plausible`` flag. Series are weighted equally, so a large faulty one cannot skew the baseline."""
    series_stats = aggregate(
        hourly_values,
        _SERIES_KEY,
        "avg(value) AS mean",
        "stddev_pop(value) AS deviation",
    )
    baselines = aggregate(
        series_stats,
        _QUANTITY_KEY,
        "percentile_approx(mean, array(0.25, 0.5, 0.75)) AS means",
        "percentile_approx(deviation, 0.75) AS deviation",
    ).selectExpr(
        *_QUANTITY_KEY,
        "means[1] AS centre",
        f"{MAX_PLAUSIBLE_DEVIATIONS} * (means[2] - means[0] + deviation) AS reach",
    )
    return join_lookup(hourly_values, Lookup.of(baselines), _QUANTITY_KEY).selectExpr(
        "* EXCEPT (centre, reach)",
        f"reach = 0 OR abs(value - centre) <= reach OR {_LEVEL_UNKNOWN} AS plausible",
    )


def _detect_shifted_bounds(stored_facts: DataFrame) -> DataFrame:
    """Return the most frequent non-bound value per load and bounded quantity, and the probability it is a shifted bound.

    A shift moves the values at the bound to a single new value, even if it affects only some facts. That value's
    frequency is compared with the load's next most frequent value, so no peers or climate baseline are needed. A
    load's maximum is excluded, since it may be an upper bound that is rarely reached elsewhere.
    """
    load_quantity_keys = [*_LOAD_KEY, *_QUANTITY_KEY]
    provider_value_keys = [*_PROVIDER_BIAS_KEY, "value"]
    value_counts = materialize(
        aggregate(
            stored_facts,
            [*load_quantity_keys, "value"],
            "double(count(DISTINCT valid_from)) AS hours",
        )
    )
    pair_counts = aggregate(
        value_counts.where("hours > 1"),
        provider_value_keys,
        "sum(hours * (hours - 1)) AS pairs",
        "count(*) AS loads",
    )
    pair_totals = Lookup.of(
        aggregate(pair_counts, _PROVIDER_BIAS_KEY, "sum(pairs) AS total")
    )
    natural_bounds = join_lookup(pair_counts, pair_totals, _PROVIDER_BIAS_KEY).where(
        f"pairs >= {BOUND_SHARE} * total AND loads > 1"
    )
    counts_with_bounds = join_lookup(
        value_counts,
        Lookup.of(
            aggregate(
                natural_bounds, _PROVIDER_BIAS_KEY, "collect_list(value) AS bounds"
            )
        ),
        _PROVIDER_BIAS_KEY,
    )
    margin_expr = f"{NEGLIGIBLE_SHIFT} * (max(value) - min(value)) AS margin"
    ranges = Lookup.of(
        aggregate(
            counts_with_bounds,
            load_quantity_keys,
            "max(value) AS top",
            margin_expr,
            expected_count_expr("count(*)"),
        )
    )
    candidates = join_lookup(counts_with_bounds, ranges, load_quantity_keys).where(
        "value < top AND forall(bounds, it -> abs(value - it) > margin)"
    )
    rank_expr = f"row_number() OVER (PARTITION BY {join_with_commas(load_quantity_keys)} ORDER BY hours DESC, value) AS place"
    top_candidates = aggregate(
        candidates.selectExpr("*", rank_expr).where("place <= 2"),
        load_quantity_keys,
        "min_by(value, place) AS echo_value",
        "max(hours) AS most",
        "IF(count(*) > 1, min(hours), 1) AS next_most",
    )
    deviance_expr = "2 * (most * ln(most / next_most) - most + next_most)"
    return top_candidates.where("most > next_most + 1").selectExpr(
        *load_quantity_keys,
        "echo_value",
        f"1 / (1 + exp({EVEN_ODDS_DEVIANCE} - {deviance_expr})) AS echo_chance",
    )


def _repartition_for_hour_window(
    hourly_values: DataFrame, *area_keys: str
) -> DataFrame:
    """Repartition for ``_hour_window``. Each series stays in one partition, so aggregating it later shuffles little."""
    repartitioned = repartition_by_keys(
        hourly_values, [*area_keys, "value_parameter", "valid_year"]
    )
    return repartitioned.selectExpr(
        "*", f"xxhash64({join_with_commas([*area_keys, *_HOUR_KEY])}) AS hour_hash"
    )


def _hour_window(*area_keys: str) -> str:
    """Build an hourly window with one row per provider and place in an area. The hash only speeds up sorting."""
    return f"OVER (PARTITION BY hour_hash, valid_year, {join_with_commas([*_HOUR_KEY, *area_keys])})"


def _remove_provider_bias(hourly_values: DataFrame) -> DataFrame:
    """Subtract each provider's offset from the cross-provider mean, taken as the median over its places and years."""
    place_window = _hour_window("placename")
    with_consensus = _repartition_for_hour_window(
        hourly_values, "placename"
    ).selectExpr(
        "*",
        f"avg(value) {place_window} AS consensus",
        f"count(*) {place_window} AS providers",
    )
    series_offsets = aggregate(
        with_consensus.where("providers > 1"),
        _SERIES_KEY,
        "avg(value - consensus) AS offset",
    )
    median_offsets = Lookup.of(
        aggregate(
            series_offsets,
            _PROVIDER_BIAS_KEY,
            "percentile_approx(offset, 0.5) AS offset",
        )
    )
    return join_lookup(
        hourly_values, median_offsets, _PROVIDER_BIAS_KEY, "left"
    ).selectExpr("* EXCEPT (value, offset)", "value - coalesce(offset, 0) AS value")


def _compute_peer_deviations(hourly_values: DataFrame, catalogs: Catalogs) -> DataFrame:
    """For each series with peers, compute its mean deviation from them, in stored units and as a z-score.

    The peer mean is derived from the group sum minus the series' own contribution, which avoids a self-join.
    """
    grid_cells = catalogs.stations.where(
        "lat IS NOT NULL AND lon IS NOT NULL"
    ).selectExpr(
        "station AS placename",
        f"floor(lat / {NEIGHBOURHOOD_DEGREES}) * 1000 + floor(lon / {NEIGHBOURHOOD_DEGREES}) AS cell",
    )
    with_cells = hourly_values.join(grid_cells, "placename", "left").selectExpr(
        "*", "IF(cell IS NULL, placename, NULL) AS lone_place"
    )
    area_window = _hour_window("cell", "lone_place")
    place_window = _hour_window("cell", "lone_place", "placename")
    with_place_totals = _repartition_for_hour_window(
        with_cells, "cell", "lone_place"
    ).selectExpr(
        "*",
        f"sum(value) {place_window} AS place_sum",
        f"count(*) {place_window} AS place_count",
    )
    residuals = with_place_totals.selectExpr(
        "*",
        f"sum(value) {area_window} AS area_sum",
        f"count(*) {area_window} AS area_count",
    ).selectExpr(
        *_SERIES_KEY,
        """stack(2, 'providers', value - try_divide(place_sum - value, place_count - 1),
                    'stations', value - try_divide(area_sum - place_sum, area_count - place_count))
                    AS (peers, distance)""",
    )
    valid_residuals = residuals.where("distance IS NOT NULL")
    biases = checkpoint(
        aggregate(
            valid_residuals,
            [*_SERIES_KEY, "peers"],
            "avg(distance) AS bias",
            "var_pop(distance) AS scatter",
            "count(*) AS hours",
        )
    )
    # 80% of normally distributed values lie within 1.28 standard deviations of the mean.
    baseline_keys = ["value_parameter", "peers"]
    baselines = Lookup.of(
        aggregate(
            biases,
            baseline_keys,
            "percentile_approx(abs(bias), 0.8) / 1.28 AS usual_bias",
        )
    )
    # A faulty load shifts all values equally, so down-weight biases estimated from few or noisy hours.
    std_error_expr = "sqrt(usual_bias * usual_bias + scatter / hours)"
    z_score_expr = (
        f"try_divide(bias, {std_error_expr}) * sqrt(hours / (hours + {PRIOR_HOURS}))"
    )
    return aggregate(
        join_lookup(biases, baselines, baseline_keys),
        _SERIES_KEY,
        "max(hours) AS compared_hours",
        "min_by(bias, peers) AS shift",
        f"sum({z_score_expr}) / sqrt(count(*)) AS shift_deviations",
    )
