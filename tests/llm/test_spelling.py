"""Tests that spelling variant groups match a brute-force all-pairs comparison. Words and misspellings are synthetic."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from skyferry.llm import spelling
from skyferry.llm.spelling import group_variants, extract_words
from tests.llm.corpus import create_df, sort_rows


def is_one_edit_apart(word, other):
    shorter, longer = sorted((word, other), key=len)
    if word == other or len(longer) - len(shorter) > 1:
        return False
    prefix_length = len(commonprefix([word, other]))
    return (
        shorter[prefix_length + (len(shorter) == len(longer)) :]
        == longer[prefix_length + 1 :]
    )


def brute_force_variant_groups(counts, min_length=7, min_count=2, dominance=10):
    counts = {
        word: n
        for word, n in counts.items()
        if word and len(word) >= min_length and n >= min_count
    }
    neighbours = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbour = {
        word: min(others, key=lambda other: (-counts[other], other))
        for word, others in neighbours.items()
        if others
    }
    parents = {
        word: other
        for word, other in top_neighbour.items()
        if counts[other] >= dominance * counts[word]
    }

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return sort_rows(
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    )


def run_group_variants(spark, counts, **options):
    occurrences_df = create_df(spark, counts.items(), "word string, n int").selectExpr(
        "*", "explode(sequence(1, n)) AS shape"
    )
    return sort_rows(group_variants(occurrences_df, **options).collect())


@pytest.mark.parametrize("symbols", [1, 3, 8])
def test_dense_vocabulary_matches_brute_force(spark, symbols):
    rng = random.Random(symbols)
    # With symbols=8, the characters a, i and é map to the same symbol.
    words = (
        "".join(rng.choices("aiéb\U0001f600￮", k=rng.randint(1, 6)))
        for _ in range(1200)
    )
    counts = {word: int(3 ** rng.uniform(0, 5)) for word in words} | {None: 5, "": 5}
    thresholds = {"min_length": 2, "dominance": 3}
    assert run_group_variants(
        spark, counts, symbols=symbols, **thresholds
    ) == brute_force_variant_groups(counts, **thresholds)


def test_chains_ties_and_thresholds_with_saturated_prefilter(spark, monkeypatch):
    monkeypatch.setattr(spelling, "MAX_SIEVE_NUMBERS", 1)
    chain = {"millennium": 2000, "millenium": 200, "milenium": 20, "mileniun": 2}
    ties = {"weatherb": 30, "weathera": 30, "weather": 3, "wheather": 4}
    excluded = {"weathe": 500, "leather": 1}
    transposed = {"receive": 100, "recieve": 2}
    assert run_group_variants(spark, chain | ties | excluded | transposed) == [
        ("milenium", "millenium", "millennium", 20, 2, 200),
        ("mileniun", "milenium", "millennium", 2, 1, 20),
        ("millenium", "millennium", "millennium", 200, 2, 2000),
        ("millennium", None, "millennium", 2000, 1, None),
        ("receive", None, "receive", 100, 0, None),
        ("recieve", None, "recieve", 2, 0, None),
        ("weather", "weathera", "weathera", 3, 3, 30),
        ("weathera", None, "weathera", 30, 2, None),
        ("weatherb", None, "weatherb", 30, 2, None),
        ("wheather", None, "wheather", 4, 1, None),
    ]


def test_handles_very_long_words_and_hash_collisions(spark):
    long_word = "a" * 100_000
    # A Thue-Morse sequence and its complement have the same polynomial hash modulo any power of two up to 2 ** 64.
    thue_morse, complement = (
        "".join(pair[i.bit_count() % 2] for i in range(2048)) for pair in ("ab", "ba")
    )
    counts = {
        long_word: 40,
        long_word[1:]: 2,
        f"{long_word[:777]}i{long_word[778:]}": 3,
        thue_morse: 30,
        complement: 2,
        thue_morse + "c": 2,
    }
    assert run_group_variants(spark, counts) == brute_force_variant_groups(counts)


def test_extracts_consecutive_letters_as_words(spark):
    rows = [
        (1, "Über-ALL x2y ÀB×c"),
        (None, "Āb"),
        (2, None),
        (3, ""),
        (4, "Q" * 70_000),
        (4, "Q" * 70_000),
    ]
    assert Counter(
        map(tuple, extract_words(create_df(spark, rows)).collect())
    ) == Counter(
        [
            (1, "Über"),
            (1, "all"),
            (1, "x"),
            (1, "y"),
            (1, "Àb×c"),
            (None, "b"),
            *[(4, "q" * 70_000)] * 2,
        ]
    )
    assert sort_rows(
        extract_words(create_df(spark, rows[:4]), min_length=4).collect()
    ) == [(1, "Àb×c"), (1, "Über")]


def test_empty_input_and_invalid_dominance(spark):
    empty_df = extract_words(create_df(spark, []))
    assert group_variants(empty_df).collect() == []
    with pytest.raises(ValueError, match="dominance"):
        group_variants(empty_df, dominance=1)
