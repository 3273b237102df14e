"""Test the transducer against plain string functions and the filter audit against brute-force filtering."""

import random
import re
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyferry.llm.filter_audit import SYMBOLS, FilterAudit
from skyferry.llm.transducer import Spans, Transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    generate_words,
    assign_random_ids,
    tokenize,
)

DOCUMENT = "doc_id long, text string, source string"
LABEL = "doc_id long, quality int, toxic int"

TEXT_FRAGMENTS = [
    "a",
    "A",
    "Z",
    "É",
    "€",
    "\U0001f600",
    "#",
    "|",
    "\x00",
    "\x1c",
    "\xa0",
    " ",
    "\n",
    "\v",
    "abcdefgh",
]
TEXTS_STRATEGY = st.lists(
    st.none()
    | st.text()
    | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join),
    max_size=8,
)


def counts_of(text):
    text, words = text or "", tokenize(text)
    return (
        len(words),
        len(set(words)),
        len(text),
        len(re.findall("[A-Z]", text)),
        len(re.findall("[#$%&*|]", text)),
    )


def compute_text_metrics(texts, arrow_type=pa.string()):
    return list(zip(*Transducer(SYMBOLS).measure(pa.array(texts, arrow_type)).values()))


def brute_force_filter_audit(documents, labels):
    def get_failed_filters(doc_id, text):
        n_words, n_distinct, n_code_points, n_uppercase, n_symbols = counts_of(text)
        earlier_texts = [
            other_text or ""
            for other_id, other_text, _ in documents
            if other_id is not None and (doc_id is None or other_id < doc_id)
        ]
        failure_flags = [
            n_words < 50,
            100 * n_distinct < 65 * n_words,
            100 * n_uppercase > 5 * n_code_points,
            n_symbols,
            (text or "") in earlier_texts,
        ]
        return {name for name, failed in zip("ABCDE", failure_flags) if failed}

    quality_ids, toxic_ids = (
        {label[0] for label in labels if label[column] == 1} for column in (1, 2)
    )
    filter_results = [
        (source or "", doc_id, get_failed_filters(doc_id, text))
        for doc_id, text, source in documents
    ]
    rows, shapley = [], Counter()
    for group in {group for group, _, _ in filter_results}:
        group_docs = [
            (doc_id, failed)
            for source, doc_id, failed in filter_results
            if source == group
        ]
        for order in map("".join, permutations("ABCDE")):
            remaining = group_docs
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in remaining if name in failed]
                remaining = [
                    (doc_id, failed)
                    for doc_id, failed in remaining
                    if name not in failed
                ]
                failure_sets = [failed for _, failed in group_docs if name in failed]
                shapley[group, name] += len(removed)
                removed_by_label = (
                    sum(doc_id in labeled_ids for doc_id in removed)
                    for labeled_ids in (quality_ids, toxic_ids)
                )
                counts = (
                    len(remaining),
                    len(removed),
                    len(failure_sets) - len(removed),
                    failure_sets.count({name}),
                    *removed_by_label,
                )
                rows.append((group, order, step, *counts))
    return [(*row, shapley[row[0], row[1][row[2] - 1]]) for row in rows]


@given(TEXTS_STRATEGY)
@settings(max_examples=300, deadline=None)
def test_transducer_counts_match_string_functions(texts):
    assert compute_text_metrics(texts) == list(map(counts_of, texts))


def test_distinct_word_count_handles_hash_collisions(monkeypatch):
    texts = [
        "a a\x00 b a ab",
        "prefixed_1 prefixed_2 prefixed_1 " + "x" * 99 + "y " + "x" * 100,
        "a",
    ]
    original_hashes = Spans.hashes
    monkeypatch.setattr(
        Spans, "hashes", lambda spans: np.full_like(original_hashes(spans), 2**64 - 1)
    )
    assert [counts[1] for counts in compute_text_metrics(texts)] == [4, 4, 1]


def test_invalid_utf8_sequences_count_as_one_code_point_and_do_not_span_texts():
    # Deliberately invalid UTF-8: truncated sequences and orphaned continuation bytes.
    texts = [b"\xe2\x82", b"\xac\xac A", b"\xf0\x9f \x98\x80", b"\xc3\xa9\xa9"]
    assert compute_text_metrics(texts, pa.binary()) == [
        counts_of(text.decode(errors="replace")) for text in texts
    ]


def test_audit_matches_brute_force_for_every_filter_order(spark):
    rng = random.Random(1)

    def generate_text():
        words = generate_words(
            rng, rng.choice([3, 49, 50, 120]), rng.choice([20, 5000])
        )
        return rng.choice([str, str.upper])(" ".join(words)) + rng.choice(["", "", "#"])

    def build_boundary_text(n_distinct, n_uppercase):
        return "X" * n_uppercase + " ".join(
            f"{min(index, n_distinct - 2):03}" for index in range(100)
        ).ljust(475)

    texts = (
        [generate_text() for _ in range(120)]
        + EDGE_CASE_TEXTS
        + [" ".join(generate_words(rng, 200_000, 10**6))]
    )
    texts += [
        build_boundary_text(n_distinct, n_uppercase)
        for n_distinct in (65, 66)
        for n_uppercase in (25, 26)
    ]
    rows = assign_random_ids(rng, texts + rng.choices(texts[:40], k=60))
    rows += [*rows[:15], (None, texts[0]), (None, "nameless"), (None, "nameless")]
    documents = [(*row, rng.choice(["web", "web", "books", "", None])) for row in rows]
    labels = [
        (doc_id, *rng.choices([0, 1, None], k=2))
        for doc_id, _ in rng.choices(rows[:-3], k=150)
    ]

    result_df = FilterAudit(create_df(spark, documents, DOCUMENT)).orders(
        create_df(spark, [*labels, (None, 1, 1)], LABEL)
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_filter_audit(documents, labels)
    )


def test_supports_custom_filters_grouping_and_symbols(spark):
    rows = [(1, "a@b", "en"), (2, "a@b", "de"), (3, None, "en")]
    documents_df = create_df(spark, rows, "doc_id int, text string, lang string")
    filters = {
        "@": "n_symbols > 0",
        "c": "is_copy",
        "l": "try_divide(n_code_points, n_words) < 4",
    }
    result_df = FilterAudit(
        documents_df, filters, part_by="lang", symbols="@"
    ).verdicts.select("doc_id", "part", "failed")
    assert sort_rows(result_df.collect()) == [
        (1, "en", "@l"),
        (2, "de", "@cl"),
        (3, "en", ""),
    ]


def test_handles_empty_input_and_rejects_invalid_arguments(spark):
    empty_df = create_df(spark, [], DOCUMENT)
    assert FilterAudit(empty_df).orders(create_df(spark, [], LABEL)).collect() == []
    for kwargs in (
        {"filters": {}},
        {"filters": {"short": "n_words < 5"}},
        {"symbols": "€"},
    ):
        with pytest.raises(ValueError):
            FilterAudit(empty_df, **kwargs)
