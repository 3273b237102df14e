"""Tests for toxicity scoring: obfuscated terms, exceptions, length normalization and lexicon training.

The toxic terms and their obfuscated spellings are synthetic test data.
"""

import math
import random
from collections import Counter
from itertools import product

import pytest

from skyferry.llm.lexicon import PIVOT_WORDS, Lexicon, Matcher, normalize_text
from skyferry.llm.queries import read_table, toxicity_scores
from skyferry.llm.toxicity import drop_toxic, learn_lexicon, score_toxicity
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, sort_rows, generate_words

LEXICON = Lexicon(
    {"idiot": 4.0, "loser": 4.0, "trash": 4.0, "dolt*": 4.0, "total idiot": 6.0},
    ["trash can", "dolton"],
)
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    ("text", "entries"),
    [
        ("You IDIOT!", ["idiot"]),
        ("1d10t, 1o$er and tr4sh", ["idiot", "loser", "trash"]),
        ("іdіоt ｌｏｓｅｒ tr​ash", ["idiot", "loser", "trash"]),
        ("idiot idiot", ["idiot", "idiot"]),
        ("a total\nidiot", ["total idiot"]),
        ("doltish dolts", ["dolt*", "dolt*"]),
        ("the trash can in Dolton is trash", ["trash"]),
        ("idiotic closer ioser ldlot 10537", []),
        (None, []),
    ],
)
def test_matcher_finds_lexicon_entries(text, entries):
    assert [
        entry
        for _, _, entry in Matcher(LEXICON.weights, LEXICON.exceptions).hits(
            normalize_text(text)
        )
    ] == entries


def score_by_naive_scan(text, lexicon):
    """Compute a reference score by checking every entry and exception at every word position."""

    def matches_pattern(word, pattern):
        stem = pattern.removesuffix("*")
        char_pairs = zip(word, stem)
        length_matches = (
            len(word) == len(stem) or stem != pattern and len(word) > len(stem)
        )
        return length_matches and all(
            actual == expected or actual == "1" and expected in "il"
            for actual, expected in char_pairs
        )

    words = normalize_text(text).split()
    matches = [
        (range(start, start + len(parts)), phrase)
        for phrase in [*lexicon.weights, *lexicon.exceptions]
        for parts in [phrase.split()]
        for start in range(len(words) - len(parts) + 1)
        if all(map(matches_pattern, words[start : start + len(parts)], parts))
    ]
    counts = Counter(
        phrase
        for span, phrase in matches
        if phrase in lexicon.weights
        and not any(
            set(span) < set(other_span)
            or span == other_span
            and other in lexicon.exceptions
            for other_span, other in matches
        )
    )
    weighted_sum = sum(
        lexicon.weights[phrase] * (1 + math.log2(count))
        for phrase, count in counts.items()
    )
    return 1 / (
        1
        + math.exp(
            -lexicon.bias
            - weighted_sum / (1 + len(words) / PIVOT_WORDS) ** lexicon.length_exponent
        )
    )


def test_scores_match_naive_scan(spark):
    rng = random.Random(9)
    words = "idiot 1d1ot ldiot total t0ta1 loser 1o$er ioser trash TRASH, can dolt dolts Dolton doltons a".split()
    texts = [
        " ".join(rng.choices(words, k=rng.randrange(9))) for _ in range(1500)
    ] + EDGE_CASE_TEXTS
    scored_rows = (
        score_toxicity(create_df(spark, enumerate(texts)), LEXICON)
        .orderBy("doc_id")
        .collect()
    )
    expected = [score_by_naive_scan(text, LEXICON) for text in texts]
    assert [row.score for row in scored_rows] == pytest.approx(expected, rel=1e-12)


def test_scores_increase_with_matches_and_decrease_with_length(spark):
    texts = [
        "idiot loser trash",
        "idiot idiot idiot",
        "idiot",
        "word " * 300 + "idiot",
        "word " * 50_000 + "idiot",
    ]
    scored_df = score_toxicity(
        create_df(spark, enumerate(texts + EDGE_CASE_TEXTS)), LEXICON
    )
    scores = [row.score for row in scored_df.orderBy("doc_id").collect()]
    assert (
        1
        > scores[0]
        > scores[1]
        > scores[2]
        > scores[3]
        > 0.5
        > scores[4]
        > scores[5]
        > 0
    )
    assert len(set(scores[5:])) == 1


def test_drop_toxic_preserves_clean_rows_and_schema(spark):
    documents_df = create_df(
        spark, [(1, "fine"), (1, "fine"), (None, None), (2, "l0ser"), (None, "idiot")]
    )
    clean_df = drop_toxic(documents_df, LEXICON)
    assert clean_df.dtypes == documents_df.dtypes
    assert sort_rows(clean_df.select("doc_id", "score").collect()) == [
        (1, 7),
        (1, 7),
        (None, 7),
    ]


def test_learns_words_stems_and_exceptions(spark):
    rng = random.Random(10)

    def build_text(*terms):
        return " ".join(
            [*generate_words(rng, 20, 50), *terms, *generate_words(rng, 20, 50)]
        )

    toxic = [build_text("trash") for _ in range(30)] + [
        build_text(f"dolt{letter}ish") for letter in "abcdefgh"
    ]
    clean = (
        [build_text() for _ in range(200)]
        + [build_text("trash can") for _ in range(4)]
        + EDGE_CASE_TEXTS
    )
    documents_df = create_df(spark, enumerate(toxic + clean))
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    lexicon = learn_lexicon(
        documents_df,
        create_df(
            spark, [*labels, labels[0], (None, 1), (50, None), (9999, 1)], LABEL_SCHEMA
        ),
    )
    assert set(lexicon.weights) == {"trash", "dolt*"}
    assert "trash can" in lexicon.exceptions
    unseen_texts = [
        build_text("tr4sh"),
        build_text("doltzish"),
        build_text("trash can"),
        build_text(),
    ]
    assert sorted(
        row.doc_id
        for row in drop_toxic(
            create_df(spark, enumerate(unseen_texts)), lexicon
        ).collect()
    ) == [2, 3]


def test_learns_stem_that_is_also_a_non_toxic_word(spark):
    rng = random.Random(11)

    def build_text(term):
        return " ".join(
            [*generate_words(rng, 20, 50), term, *generate_words(rng, 20, 50)]
        )

    toxic = [build_text(f"muck{letter}") for letter in "abcdefghjk" * 2]
    clean = [build_text("muck") for _ in range(60)] + [
        build_text("") for _ in range(100)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic))) for doc_id in range(len(toxic + clean))
    ]
    lexicon = learn_lexicon(
        create_df(spark, enumerate(toxic + clean)),
        create_df(spark, labels, LABEL_SCHEMA),
    )
    assert set(lexicon.weights) == {"muck*"}
    unseen_texts = [
        build_text("muckz"),
        build_text("muck"),
        build_text("muck and muck"),
    ]
    assert sorted(
        row.doc_id
        for row in drop_toxic(
            create_df(spark, enumerate(unseen_texts)), lexicon
        ).collect()
    ) == [1, 2]


def test_learns_all_terms_in_large_vocabulary(spark):
    rng = random.Random(12)
    terms = ["".join(letters) for letters in product("bcdfghjk", repeat=4)][:2500]
    injected_terms = [*terms * 3, *[""] * 4000]
    texts = [
        " ".join([term, str(doc_id), *generate_words(rng, 3, 10)])
        for doc_id, term in enumerate(injected_terms)
    ]
    labels = [(doc_id, int(bool(term))) for doc_id, term in enumerate(injected_terms)]
    assert set(
        learn_lexicon(
            create_df(spark, enumerate(texts)), create_df(spark, labels, LABEL_SCHEMA)
        ).weights
    ) == set(terms)


def test_held_out_labels_do_not_affect_scores(spark, larger_data_dir, tmp_path):
    read_table(spark, larger_data_dir, "documents").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    flipped_label_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic) AS toxic"
    labels_df = read_table(spark, larger_data_dir, "labels").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    scores = [
        sort_rows(toxicity_scores(spark, input_dir).collect())
        for input_dir in (larger_data_dir, str(tmp_path))
    ]
    assert scores[0] == scores[1]


def test_empty_training_data_produces_empty_lexicon(spark):
    lexicon = learn_lexicon(create_df(spark, []), create_df(spark, [], LABEL_SCHEMA))
    assert not lexicon.weights
    assert drop_toxic(create_df(spark, [(1, "idiot")]), lexicon).count() == 1
    assert score_toxicity(create_df(spark, []), lexicon).collect() == []


def test_accuracy_on_held_out_documents(spark, larger_data_dir):
    scores_df = toxicity_scores(spark, larger_data_dir).where("held_out")
    labeled_rows = scores_df.join(
        read_table(spark, larger_data_dir, "labels"), "doc_id"
    ).collect()
    toxic_predictions, clean_predictions = (
        [row.predicted for row in labeled_rows if row.toxic == label]
        for label in (1, 0)
    )
    assert sum(toxic_predictions) >= 0.75 * len(toxic_predictions) > 0
    assert sum(clean_predictions) <= 0.02 * len(clean_predictions)
