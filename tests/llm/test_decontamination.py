"""Test that winnowing matches exactly the same words as a brute-force lookup of every n-gram."""

import random
import re

import pytest

from skyferry.llm import decontamination
from skyferry.llm.decontamination import drop_contaminated, find_contamination
from skyferry.settings import BROADCAST_BYTES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    apply_random_edits,
    create_df,
    sort_rows,
    generate_words,
    assign_random_ids,
    runs,
)

ITEM_SCHEMA = "item_id long, text string"


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def build_corpus():
    rng = random.Random(12)
    passages = [
        generate_words(rng, length) for length in (1, 2, 7, 8, 9, 12, 13, 14, 30, 300)
    ]
    passages += [
        generate_words(rng, 40, vocabulary=2),
        ["a"] * 20,
        passages[8][10:] + passages[7],
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        items[8],
        (8, "a second text"),
        (None, "without an id"),
        (20, None),
        (21, "?!"),
    ]
    texts = [*EDGE_CASE_TEXTS, "A, a. " * 40, "A second TEXT, without an id"]
    texts.append(" ".join(generate_words(rng, 900, vocabulary=2)))
    for _ in range(150):
        words = generate_words(rng, rng.choice([0, 3, 400]))
        for passage in rng.choices(passages, k=2):
            words += apply_random_edits(
                rng, passage[rng.choice([0, len(passage) // 2]) :], rng.randrange(2)
            )
        words = [word.replace("w", rng.choice("wW")) for word in words]
        texts.append("".join(word + rng.choice([" ", ", ", "_"]) for word in words))
    rows = assign_random_ids(
        rng, [*texts, " ".join(generate_words(rng, 30_000) + passages[6])]
    )
    return [*rows, (None, texts[20]), (rows[21][0], texts[22])], items


def brute_force_contamination(rows, items):
    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for ngram in runs(words, min(13, len(words))) if words else []:
            ngram_index.setdefault(ngram, set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for length in set(map(len, ngram_index)):
            for start, ngram in enumerate(runs(words, length)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram] - {None}
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(words)
        yield doc_id, len(words), len(matched_positions), sorted(
            matched_positions
        ), sorted(map(str, matched_ids)), is_contaminated


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_contamination_matches_brute_force(
    spark, configure, monkeypatch, large_benchmark
):
    if large_benchmark:
        configure(BROADCAST_BYTES, 0)
        monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", 2048)
    rows, items = build_corpus()
    documents_df = create_df(spark, rows + rows[:30])
    benchmark_df = create_df(spark, items, ITEM_SCHEMA)
    result_df = find_contamination(
        documents_df, benchmark_df, gram=3 if large_benchmark else 8
    )
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_contamination(rows, items)
    )


def test_drops_only_rows_with_at_least_five_percent_overlap(spark):
    rows = [(1, "hit " + "w " * 19), (None, "hit"), (2, "hit " + "w " * 20)]
    rows += [(1, "fine"), (None, None), (3, ""), (3, "")]
    documents_df = create_df(spark, rows)
    clean_df = drop_contaminated(
        documents_df, create_df(spark, [(1, "Hit!")], ITEM_SCHEMA)
    )
    assert clean_df.dtypes == documents_df.dtypes
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(rows[2:])


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(
            create_df(spark, []), create_df(spark, [(1, "a")], ITEM_SCHEMA)
        ).collect()
        == []
    )
    result_df = find_contamination(
        create_df(spark, [(1, "a b")]), create_df(spark, [], ITEM_SCHEMA)
    )
    assert sort_rows(result_df.collect()) == [(1, 2, 0, [], [], False)]
