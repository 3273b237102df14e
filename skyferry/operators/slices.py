"""Query the store by provider, place and year range.

The *slice* for a year range contains the facts that are valid from 1 January 00:00 of the first year to
31 December 23:00 of the last, and that were issued between ``LOOK_BACK_HOURS`` before that start and the
same end. Instead of testing a fact against each range, ``YEAR_SPAN`` computes the years a range must cover
to contain it, so one aggregation of the store can serve any number of requests.
"""

from pyspark.sql import DataFrame

from skyferry.functions.sql import join_with_commas, literal
from skyferry.functions.times import VALID_YEAR, year_start, valid_in_years
from skyferry.operators.lookup import (
    Lookup,
    join_lookup,
    key_range_exprs,
    filter_by_lookup_keys,
)
from skyferry.operators.relational import aggregate, shuffle_join
from skyferry.settings import DEFAULTS, Settings
from skyferry.sources.table import Table

LOOK_BACK_HOURS = 300

# Maximum number of places pushed down as individual predicates. Above this, push down the key range and then join.
MAX_NAMED_PLACES = 64

_PROVIDER_PLACE_KEY = {"dataprovider": "string", "placename": "string"}

# A slice contains a fact if first_year <= span_start and last_year >= span_end.
# A timestamp after 23:00 on 31 December belongs only to slices that extend into the next year.
_SPAN_START = f"year(least(valid_from, valid_to, reference_time + INTERVAL {LOOK_BACK_HOURS} HOURS))"
_SPAN_END = "year(greatest(valid_from, valid_to, reference_time) + INTERVAL '59:59.999999' MINUTE TO SECOND)"
YEAR_SPAN = (f"{_SPAN_START} AS span_start", f"{_SPAN_END} AS span_end")

# The level of a single-level fact; null for a level range or a missing level.
_LEVEL_VALUE = "CASE WHEN level_from = level_to THEN level_from END"
_OPTIONAL_FIELDS = ("value_parameter", "level_parameter", "level_value")


def filter_by_namespace(
    stored_facts: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    return stored_facts.where(f"namespace = {literal(settings.namespace)}")


def filter_by_year_range(
    stored_facts: DataFrame,
    first_year: int,
    last_year: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the year range's slices for all providers and places, using simple bounds to allow predicate pushdown."""
    start = year_start(first_year)
    end = f"{year_start(last_year + 1)} - INTERVAL 1 HOUR"
    return filter_by_namespace(stored_facts, settings).where(
        f"""valid_from >= {start} AND valid_from <= {end} AND valid_to >= {start} AND valid_to <= {end}
            AND reference_time >= {start} - INTERVAL {LOOK_BACK_HOURS} HOURS AND reference_time <= {end}"""
    )


def read_slice(
    stored_facts: DataFrame,
    dataprovider: str,
    placename: str,
    first_year: int,
    last_year: int,
    value_parameter: str | None = None,
    level_parameter: str | None = None,
    level_value: float | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the slice for one provider and place. Optional filters set to ``None`` match any value."""
    filters = {
        "dataprovider": dataprovider,
        "placename": placename,
        "value_parameter": value_parameter,
        "level_parameter": level_parameter,
    }
    conditions = [
        f"{column} = {literal(value)}"
        for column, value in filters.items()
        if value is not None
    ]
    if level_value is not None:
        conditions += [
            f"{column} = {float(level_value)!r}D"
            for column in ("level_from", "level_to")
        ]
    return filter_by_year_range(
        stored_facts.where(" AND ".join(conditions)), first_year, last_year, settings
    )


def count_slices(
    requests: DataFrame, stored_facts: DataFrame | Table, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the fact count and value range of each requested slice.

    Only the requested places and years are read. Facts are pre-aggregated by series and year span, once for each
    combination of optional filters in the requests. Each distinct request then joins only to the spans of its own
    series, so the fan-out is bounded by the number of possible year spans.
    """
    series_keys = [*_PROVIDER_PLACE_KEY, *_OPTIONAL_FIELDS]
    request_keys = [*series_keys, "first_year", "last_year"]
    rollup_exprs = (
        "sum(fact_count) AS fact_count",
        "min(min_value) AS min_value",
        "max(max_value) AS max_value",
    )
    valid_requests = requests.where(
        "1 <= first_year AND first_year <= last_year AND last_year <= 9999"
    )
    filter_mask_expr = f"array({join_with_commas(f'{field} IS NOT NULL' for field in _OPTIONAL_FIELDS)})"
    distinct_requests = Lookup.of(
        valid_requests.select(*request_keys)
        .dropna(subset=[*_PROVIDER_PLACE_KEY])
        .distinct(),
        f"collect_set({filter_mask_expr}) AS ways",
    )

    base_stats = aggregate(
        filter_by_namespace(
            prune_to_requests(stored_facts, distinct_requests.rows), settings
        ),
        [
            *_PROVIDER_PLACE_KEY,
            "value_parameter",
            "level_parameter",
            f"{_LEVEL_VALUE} AS level_value",
            *YEAR_SPAN,
        ],
        "count(*) AS fact_count",
        "min(value) AS min_value",
        "max(value) AS max_value",
    )
    grouping_structs = join_with_commas(
        f"struct({join_with_commas(f'IF({is_set}, {field}, NULL) AS {field}' for field, is_set in zip(_OPTIONAL_FIELDS, mask))})"
        for mask in distinct_requests.measures["ways"]
        or [[False] * len(_OPTIONAL_FIELDS)]
    )
    expanded_stats = base_stats.selectExpr(
        f"* EXCEPT ({join_with_commas(_OPTIONAL_FIELDS)})",
        f"inline(array_distinct(array({grouping_structs})))",
    )
    span_stats = aggregate(
        expanded_stats, [*series_keys, "span_start", "span_end"], *rollup_exprs
    )

    matched_spans = shuffle_join(distinct_requests.rows, span_stats, series_keys).where(
        "span_start >= first_year AND span_end <= last_year"
    )
    request_stats = Lookup.of(aggregate(matched_spans, request_keys, *rollup_exprs))
    return join_lookup(requests, request_stats, request_keys, "left").selectExpr(
        "request_id", "coalesce(fact_count, 0) AS fact_count", "min_value", "max_value"
    )


def prune_to_requests(
    stored_facts: DataFrame | Table, requests: DataFrame
) -> DataFrame:
    """Return a tight superset of the facts matching the requests (dataprovider, placename, first_year, last_year).

    The requests are summarized first so their filters can be pushed down. For a ``Table``, only the requested year
    partitions are read. Within files, statistics, dictionaries and Bloom filters then skip row groups and pages.
    """
    year_range_exprs = ("min(first_year) AS first_year", "max(last_year) AS last_year")
    places = Lookup.of(
        aggregate(requests, _PROVIDER_PLACE_KEY, *year_range_exprs),
        *year_range_exprs,
        *key_range_exprs(_PROVIDER_PLACE_KEY),
    )
    if places.row_count > MAX_NAMED_PLACES:
        spans = [(places.measures["first_year"], places.measures["last_year"])]
        return filter_by_lookup_keys(
            _filter_by_year_spans(stored_facts, spans).where(valid_in_years(*spans[0])),
            places.select(*_PROVIDER_PLACE_KEY),
            _PROVIDER_PLACE_KEY,
        )
    place_rows = places.rows.collect()
    predicates = (
        f"dataprovider = {literal(provider)} AND placename = {literal(place)} AND {valid_in_years(*span)}"
        for provider, place, *span in place_rows
    )
    return _filter_by_year_spans(
        stored_facts, [(row.first_year, row.last_year) for row in place_rows]
    ).where(" OR ".join(predicates) or "false")


def _filter_by_year_spans(
    stored_facts: DataFrame | Table, spans: list[tuple[int, int]]
) -> DataFrame:
    if isinstance(stored_facts, Table):
        return stored_facts.read(
            {year for first, last in spans for year in range(first, last + 1)}
        )
    return stored_facts


def count_facts(stored_facts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the facts inside and outside each year's slice, per provider, place, year, parameter and level."""
    is_in_year_slice = f"{_SPAN_START} = {_SPAN_END}"
    return aggregate(
        filter_by_namespace(stored_facts, settings),
        [
            "dataprovider",
            "placename",
            f"{VALID_YEAR} AS valid_year",
            "value_parameter",
            "level_parameter",
            "level_from",
        ],
        f"count_if({is_in_year_slice}) AS fact_count",
        f"count_if(NOT {is_in_year_slice}) AS outside_count",
    )
