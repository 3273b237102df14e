"""Test passage deduplication against a naive reference that indexes every n-gram in a dictionary."""

import random

import pytest

from skyferry.llm import blocks
from skyferry.llm.frames import MAX_ID
from skyferry.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    sort_rows,
    generate_words,
    assign_random_ids,
    runs,
    tokenize,
)


def build_corpus():
    rng = random.Random(3)
    passages = [generate_words(rng, length) for length in (12, 13, 14, 40, 700)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "a " * 500,
        "a " * 13,
        "a b " * 30,
        "b a " * 7,
        "A " * 20,
    ]
    for _ in range(60):
        words = []
        for passage in rng.choices(passages, k=3):
            start = rng.choice([0, rng.randrange(len(passage))])
            words += generate_words(rng, rng.randrange(3)) + apply_random_edits(
                rng, passage[start:], rng.randrange(2)
            )
        texts.append("".join(word + rng.choice([" ", "\n", " \t"]) for word in words))
    texts += [" ".join(generate_words(rng, 200, vocabulary=2)) for _ in range(20)]
    long_doc_words = generate_words(rng, 20_000)
    repeated_text = " ".join(generate_words(rng, 20) * 2)
    rows = assign_random_ids(
        rng,
        [
            *texts,
            " ".join(long_doc_words),
            " ".join(long_doc_words[::-1] + long_doc_words[-50:]),
            repeated_text,
        ],
    )
    return [
        *rows,
        rows[-1],
        rows[20],
        (rows[21][0], texts[22]),
        (None, texts[23]),
        (None, "only here " * 9),
    ]


def naive_deduplicate_passages(rows, window):
    ranked_docs = [
        (MAX_ID if doc_id is None else doc_id, doc_id, tokenize(text))
        for doc_id, text in rows
    ]
    min_rank_by_ngram = {}
    for rank, _, words in ranked_docs:
        for ngram in runs(words, window):
            min_rank_by_ngram[ngram] = min(rank, min_rank_by_ngram.get(ngram, rank))
    for rank, doc_id, words in ranked_docs:
        duplicate_starts = [
            start
            for start, ngram in enumerate(runs(words, window))
            if min_rank_by_ngram[ngram] < rank
        ]
        removed_indices = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        cleaned_text = " ".join(
            word for index, word in enumerate(words) if index not in removed_indices
        )
        yield doc_id, len(words), len(removed_indices), sorted(
            removed_indices
        ), cleaned_text


@pytest.mark.parametrize(
    ("window", "sizes"),
    [(13, {}), (13, {"block_bytes": 30_000, "automaton_bytes": 2000}), (2, {})],
)
def test_removed_words_are_those_of_a_dictionary(spark, window, sizes):
    rows = build_corpus()
    cleaned_rows = remove_repeated_passages(
        create_df(spark, rows), window, keep_spacing=False, **sizes
    ).collect()
    actual = (
        (*row[:3], [index for span in row.removed for index in range(*span)], row.text)
        for row in cleaned_rows
    )
    assert sort_rows(actual) == sort_rows(naive_deduplicate_passages(rows, window))


def test_multi_hop_shuffle_preserves_results(spark, monkeypatch):
    monkeypatch.setattr(blocks, "HOP_BITS", 3)
    corpus_size = sum(len(text or "") for _, text in build_corpus())
    assert len(blocks.Layout.of(spark, corpus_size, corpus_size // 30).hops) == 2
    test_removed_words_are_those_of_a_dictionary(
        spark, 13, {"block_bytes": corpus_size // 30}
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = [
        (1, " a b\nc "),
        (2, "Title\n\na  b c\tend\n"),
        (3, "x\ta b c\n"),
        (4, "a b"),
        (5, "c d"),
        (6, None),
    ]
    cleaned_df = remove_repeated_passages(create_df(spark, rows), window=3)
    assert dict(cleaned_df.select("doc_id", "text").collect()) == dict(rows) | {
        2: "Title\n\nend\n",
        3: "x\t",
        6: "",
    }


def test_texts_are_shuffled_once(spark, tmp_path):
    create_df(spark, build_corpus()).select("doc_id", "text").write.parquet(
        str(tmp_path / "documents")
    )
    cleaned_df = remove_repeated_passages(
        spark.read.parquet(str(tmp_path / "documents"))
    )
    cleaned_df.collect()
    final_plan = (
        cleaned_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan parquet") == 1


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []
