"""Tests that the Jaccard join matches a brute-force all-pairs comparison regardless of partitioning."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from skyferry.llm import jaccard
from skyferry.llm.jaccard import JaccardJoin, drop_near_duplicates
from skyferry.llm.prefixes import Similarity, select_prefixes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    apply_random_edits,
    create_df,
    sort_rows,
    generate_words,
    assign_random_ids,
    runs,
    tokenize,
)

SMALL_PARTITION_OPTIONS = {
    "rare_holders": 4,
    "part_shingles": 4000,
    "block_bytes": 20_000,
}


def build_corpus():
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A  b",
        "b a",
        "a a a a",
        "a a a",
        "Ä b c",
        "ä b c",
    ]
    # Add a cluster that straddles the threshold, a transitive chain with dissimilar endpoints, and isolated pairs.
    base_words, chain_words = generate_words(rng, 150), generate_words(rng, 100)
    texts += [
        " ".join(apply_random_edits(rng, base_words, rng.randrange(5)))
        for _ in range(70)
    ]
    texts += [
        " ".join(chain_words := apply_random_edits(rng, chain_words, 1))
        for _ in range(12)
    ]
    for length in (20, 60, 20_000):
        words = generate_words(rng, length)
        texts += [
            " ".join(words),
            "\n".join(words[: length * 19 // 20]),
            " ".join(words[: length // 2]),
        ]
    # Add texts whose vocabulary is too small to produce any unique shingles.
    texts += [
        " ".join(generate_words(rng, rng.randrange(5, 60), vocabulary=2))
        for _ in range(40)
    ]
    return assign_random_ids(rng, texts + [texts[30]] * 20)


def shingles(text, size):
    words = tokenize(ascii_lower(text))
    return set(runs(words, min(size, len(words)))) if words else set()


def brute_force_similar_pairs(rows, size, threshold):
    shingle_sets = sorted((doc_id, shingles(text, size)) for doc_id, text in rows)
    return {
        (a, b): len(x & y) / len(x | y)
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x
        and Fraction(overlap := len(x & y), len(x) + len(y) - overlap)
        >= Fraction(str(threshold))
    }


def brute_force_components(rows, size, threshold):
    components = {doc_id: {doc_id} for doc_id, _ in rows}
    for a, b in brute_force_similar_pairs(rows, size, threshold):
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return sort_rows(
        (doc_id, len(shingles(text, size)), min(components[doc_id]))
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    ("size", "threshold", "spread"), [(3, 0.9, SMALL_PARTITION_OPTIONS), (5, 0.8, {})]
)
def test_components_match_brute_force(spark, size, threshold, spread):
    rows = build_corpus()
    components_df = JaccardJoin(
        create_df(spark, rows), size, threshold, **spread
    ).components()
    assert sort_rows(components_df.collect()) == brute_force_components(
        rows, size, threshold
    )


def test_prunes_candidates_with_incidental_frequent_token_overlap(spark):
    rng = random.Random(2)
    texts = [generate_words(rng, 300, vocabulary=16) for _ in range(300)]
    rows = assign_random_ids(
        rng,
        [
            " ".join(words)
            for words in [
                *texts,
                *(apply_random_edits(rng, texts[0], 2) for _ in range(5)),
            ]
        ],
    )
    join = JaccardJoin(create_df(spark, rows), 3, 0.9, rare_holders=4)
    cells_df = join._in_parts.selectExpr("*", "doc_id AS label")
    assert cells_df.count() > 10 * len(rows)
    assert join._candidates(cells_df, jaccard._tiles_along_tree()).count() < 2 * len(
        rows
    )
    assert sort_rows(join.components().collect()) == brute_force_components(
        rows, 3, 0.9
    )


def test_skipped_tokens_do_not_cause_missed_links(spark):
    rng = random.Random(5)
    texts = [generate_words(rng, 120, vocabulary=9) for _ in range(90)]
    texts += [apply_random_edits(rng, words, rng.randrange(2, 8)) for words in texts]
    rows = assign_random_ids(rng, [" ".join(words) for words in texts])
    join = JaccardJoin(create_df(spark, rows), 3, 0.8, rare_holders=14)
    expected = brute_force_similar_pairs(rows, 3, 0.8)
    assert 10 < len(expected) < 90 and join._cells.where(
        "skipped > 0"
    ).count() > 10 * len(rows)
    assert join._linkable.where("n_rare BETWEEN 1 AND matches - 1").count() > 10
    assert sort_rows(join.links().collect()) == sort_rows(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_links_between_representatives_match_brute_force(spark):
    rows = build_corpus()
    join = JaccardJoin(create_df(spark, rows), 3, 0.8, **SMALL_PARTITION_OPTIONS)
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    assert {row.doc_id: row.representative for row in join.members().collect()} == {
        doc_id: min_id_by_text[text] if tokenize(text) else doc_id
        for doc_id, text in rows
    }
    expected = brute_force_similar_pairs(
        [(doc_id, text) for text, doc_id in min_id_by_text.items()], 3, 0.8
    )
    assert sort_rows(join.links().collect()) == sort_rows(
        (*pair, similarity) for pair, similarity in expected.items()
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(10)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:9])), (3, " ".join(words[2:]))]
    components_df = JaccardJoin(create_df(spark, rows), 1, 0.9).components()
    assert sort_rows(components_df.collect()) == [(1, 10, 1), (2, 9, 1), (3, 8, 3)]


def test_prefix_extends_over_low_frequency_tokens():
    def get_prefix_stats(frequencies):
        bounds = np.array([0, len(frequencies)])
        similarity = Similarity(3, Fraction(9, 10))
        prefixes = select_prefixes(
            np.arange(bounds[1]), np.array(frequencies), bounds, similarity, 8, 32
        )
        return prefixes["matches"][0].as_py(), len(prefixes["prefix"][0])

    assert get_prefix_stats([2] * 100) == (8, 18)
    assert get_prefix_stats([2] * 13 + [5000] * 87) == (3, 13)
    assert get_prefix_stats([1] * 10 + [2] + [5000] * 89) == (1, 1)
    assert get_prefix_stats([1] * 11 + [2] * 89) == (0, 0)


def test_keeps_one_document_per_component_and_preserves_schema(spark):
    text = " ".join(generate_words(random.Random(2), 80))
    rows = [
        (5, text),
        (5, text),
        (9, text + " more"),
        (None, text),
        (2, None),
        (3, None),
        (4, "b"),
        (4, "a"),
        (8, "b"),
    ]
    documents_df = create_df(spark, rows)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    expected = [(5, text), (None, text), (2, None), (3, None), (4, "a")]
    assert sort_rows(deduplicated_df.select("doc_id", "text").collect()) == sort_rows(
        expected
    )


def test_empty_input_has_no_components_or_links(spark):
    join = JaccardJoin(create_df(spark, []))
    assert join.components().collect() == join.links().collect() == []
