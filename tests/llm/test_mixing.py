"""Tests that source mixing meets target proportions using Poisson sampling and a reproducible shuffle."""

import math
from collections import Counter

import pytest

from skyferry.llm.mixing import mix_sources, compute_sampling_rates
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df

SCHEMA = "doc_id long, text string, source string"
ROWS = [
    (doc_id, "123456789", source)
    for doc_id, source in enumerate(["web"] * 9000 + ["books"] * 900 + [None] * 100)
]


def test_sampling_rates_follow_weights_or_temperature(spark):
    def get_rates(**options):
        return {
            row.source: row.rate
            for row in compute_sampling_rates(
                create_df(spark, ROWS, SCHEMA), **options
            ).collect()
        }

    weighted_rates = get_rates(weights={"web": 9, None: 1, "absent": 5}, epochs=2)
    assert weighted_rates == pytest.approx({"web": 2, "books": 0, None: 20})
    assert get_rates(temperature=1) == pytest.approx({"web": 1, "books": 1, None: 1})
    temperature_rates = get_rates(temperature=2)
    assert temperature_rates[None] == pytest.approx(3 * temperature_rates["books"])


def test_copy_counts_match_inverse_poisson_cdf(spark):
    documents_df = create_df(spark, ROWS, SCHEMA)
    mixed_rows = mix_sources(
        documents_df, {"web": 0.45, "books": 0.27, None: 0.28}, seed=3
    ).collect()
    rates = {"web": 0.5, "books": 3, None: 28}

    def invert_poisson_cdf(row_hash, rate):
        remaining = (row_hash % 2**64 >> 11) / 2**53
        count = 0
        while (
            remaining := remaining
            - math.exp(-rate) * rate**count / math.factorial(count)
        ) >= 0:
            count += 1
        return count

    hashed_rows = documents_df.selectExpr(
        "doc_id", "source", "xxhash64(3, doc_id, text)"
    ).collect()
    expected = [
        (doc_id, copy)
        for doc_id, source, row_hash in hashed_rows
        for copy in range(invert_poisson_cdf(row_hash, rates[source]))
    ]
    assert sorted((row.doc_id, row["copy"]) for row in mixed_rows) == sorted(expected)
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        {"web": 4500, "books": 2700, None: 2800}, rel=0.06
    )


def test_shuffle_order_is_global_and_depends_only_on_seed(spark, configure):
    def get_order(rows, seed):
        return (
            mix_sources(create_df(spark, rows, SCHEMA), seed=seed)
            .select("shuffle_key", "doc_id")
            .collect()
        )

    baseline = get_order(ROWS, 1)
    assert baseline == sorted(baseline)
    assert (
        max(row.doc_id for row in baseline[:100])
        > 9000
        > min(row.doc_id for row in baseline[-100:])
    )
    configure("spark.sql.shuffle.partitions", 7)
    assert get_order(ROWS[::-1], 1) == baseline != get_order(ROWS, 2)


def test_oversamples_edge_case_rows(spark):
    rows = [
        *((doc_id, text, "a") for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (None, None, "a"),
        (3, "one", "a"),
    ]
    mixed_df = mix_sources(create_df(spark, rows, SCHEMA), epochs=1000)
    copy_counts = {
        row.doc_id: row["count"]
        for row in mixed_df.where("ticket = 7").groupBy("doc_id").count().collect()
    }
    assert copy_counts == pytest.approx(
        {None: 1000, 0: 1000, 1: 1000, 2: 1000, 3: 2000, 4: 1000, 5: 1000}, rel=0.15
    )


def test_empty_input_and_missing_or_negative_weights(spark):
    assert mix_sources(create_df(spark, [], SCHEMA)).collect() == []
    assert mix_sources(create_df(spark, ROWS[:5], SCHEMA), {"other": 1}).collect() == []
    with pytest.raises(ValueError, match="negative"):
        mix_sources(create_df(spark, [], SCHEMA), {"web": -1})
