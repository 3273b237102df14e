"""Tests that line deduplication matches an in-memory reference that indexes every span of lines."""

import random
import re
from collections import Counter

import pytest

from skyferry.llm import lines as line_removal
from skyferry.llm.lines import remove_repeated_lines
from skyferry.llm.queries import read_table, repeated_lines
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    create_df,
    sort_rows,
    assign_random_ids,
    runs,
)


def build_corpus():
    rng = random.Random(6)
    lines = [*(f"line {i}" for i in range(7)), "", " \t", " line 1\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(1, 25))) for _ in range(60)]
    long_doc_lines = [f"row {i}" for i in range(20_000)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "same\n" * 4,
        "again\n" * 9,
        "\n".join(long_doc_lines),
        "\n".join(["new", *long_doc_lines[5:]]),
    ]
    return assign_random_ids(rng, texts)


def naive_deduplicate_lines(rows, min_lines):
    first_seen = {}
    for doc_id, text in sorted(rows):
        lines = [] if text is None else text.split("\n")
        nonblank_lines = [
            (i, line.strip(" \t\r"))
            for i, line in enumerate(lines)
            if line.strip(" \t\r")
        ]
        removed = set()
        for span in runs(nonblank_lines, min_lines):
            line_numbers, content = zip(*span)
            if first_seen.setdefault(content, (doc_id, line_numbers[-1])) < (
                doc_id,
                line_numbers[0],
            ):
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
        cleaned_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
        yield doc_id, text and cleaned_text, len(lines), sorted(removed)


@pytest.mark.parametrize(("min_lines", "gram"), [(3, 1), (4, 2), (1, 1)])
def test_removed_lines_match_reference(spark, min_lines, gram):
    rows = build_corpus()
    cleaned_df = remove_repeated_lines(create_df(spark, rows), min_lines, gram)
    actual = cleaned_df.select("doc_id", "text", "n_lines", "removed_lines").collect()
    assert sort_rows(actual) == sort_rows(naive_deduplicate_lines(rows, min_lines))


def test_removes_duplicate_spans_of_any_length_without_min_length(spark):
    rows = build_corpus()
    expected = {doc_id: set() for doc_id, _ in rows}
    for length in range(1, 6):
        for doc_id, _, _, removed in naive_deduplicate_lines(rows, length):
            expected[doc_id].update(removed)
    actual = (
        remove_repeated_lines(create_df(spark, rows))
        .select("doc_id", "removed_lines")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, sorted(removed)) for doc_id, removed in expected.items()
    )


def test_removes_short_duplicate_spans_and_documents_without_min_length(spark):
    long_line = " ".join(f"w{i}" for i in range(2000))
    # Synthetic cases: (input text, expected text, removed line numbers).
    cases = [
        (long_line, long_line, []),
        (long_line, "", [0]),
        (f"a\n{long_line}\nb\nfooter", "a\nb\nfooter", [1]),
        ("c\nd", "c\nd", []),
        ("c\n\nd", "", [0, 1, 2]),
        ("e\nc\nd\nf\nfooter", "e\nf", [1, 2, 4]),
        ("footer", "", [0]),
        ("g\ng", "g", [1]),
        ("h\nd\n\na\ni", "h\n\ni", [1, 3]),
    ]
    actual = (
        remove_repeated_lines(create_df(spark, enumerate(text for text, _, _ in cases)))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed_lines) for row in actual] == [
        (cleaned_text, removed) for _, cleaned_text, removed in cases
    ]


def brute_force_deduplicate_line_spans(rows, min_words, min_copies):
    def get_nonblank_lines(text):
        trimmed = (line.strip(" \t\r") for line in (text or "").split("\n"))
        return [
            (i, line, len(re.findall("[^ \t\r]+", line)))
            for i, line in enumerate(trimmed)
            if line
        ]

    line_counts = Counter(
        line for _, text in rows for _, line, _ in get_nonblank_lines(text)
    )
    first_seen = {}
    for doc_id, text in sorted(rows):
        nonblank_lines, removed = get_nonblank_lines(text), set()
        # Longer spans are redundant because overlapping shorter spans already cover them.
        all_spans = (
            span
            for length in range(1, min_words + 2)
            for span in runs(nonblank_lines, length)
        )
        candidates = [
            ("run", span)
            for span in all_spans
            if sum(word_count for _, _, word_count in span) >= min_words
        ]
        candidates += [
            ("line", [line])
            for line in nonblank_lines
            if line_counts[line[1]] >= min_copies
        ]
        for kind, span in (
            [*candidates, ("text", nonblank_lines)] if nonblank_lines else []
        ):
            line_numbers, content, _ = zip(*span)
            if first_seen.setdefault((kind, content), (doc_id, line_numbers[-1])) < (
                doc_id,
                line_numbers[0],
            ):
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
        yield doc_id, sorted(removed)


@pytest.mark.parametrize("min_words", [2, 7, 16])
def test_min_words_deduplication_matches_reference(spark, min_words):
    rng = random.Random(min_words)
    lines = [
        *(" \t".join([f"w{i}"] * rng.choice([1, 1, 2, 3, 6, 20])) for i in range(40)),
        "",
        " w1\r",
    ]
    pool = rng.choices(lines, k=150)

    def sample_span():
        start = rng.randrange(len(pool))
        return [
            *pool[start : start + rng.randrange(12)],
            *rng.choices([*lines, "", "", "footer"], k=2),
        ]

    texts = [
        "\n".join(line for _ in range(rng.randrange(1, 4)) for line in sample_span())
        for _ in range(50)
    ]
    rows = assign_random_ids(
        rng,
        [
            *texts,
            *texts[:9],
            *EDGE_CASE_TEXTS,
            *EDGE_CASE_TEXTS,
            "a\nb",
            "a\n\nb",
            "a\nb\nc",
            "footer\n" * 50,
        ],
    )
    cleaned_df = remove_repeated_lines(
        create_df(spark, rows), min_words=min_words, min_copies=45
    )
    actual = cleaned_df.select("doc_id", "removed_lines").collect()
    assert sort_rows(actual) == sort_rows(
        brute_force_deduplicate_line_spans(rows, min_words, 45)
    )


def test_query_matches_reference_with_fewer_fingerprints_than_lines(
    spark, larger_data_dir, monkeypatch
):
    captured_dfs = []
    original_fingerprints = line_removal._fingerprints
    monkeypatch.setattr(
        line_removal,
        "_fingerprints",
        lambda *args: captured_dfs.append(original_fingerprints(*args))
        or captured_dfs[0],
    )
    actual = repeated_lines(spark, larger_data_dir).collect()
    rows = (
        read_table(spark, larger_data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = brute_force_deduplicate_line_spans(rows, min_words=30, min_copies=6)
    assert sort_rows((row.doc_id, row.removed_lines) for row in actual) == sort_rows(
        expected
    )
    assert captured_dfs[0].count() < 0.8 * sum(row.n_lines for row in actual)


@pytest.mark.parametrize("min_lines", [3, None])
def test_handles_duplicate_rows_null_ids_and_extra_columns(spark, min_lines):
    text = "a\nb\nc"
    rows = [(1, text), (1, text), (None, text + "\nd"), (2, text), (2, "e")]
    cleaned_df = remove_repeated_lines(create_df(spark, rows), min_lines)
    assert cleaned_df.columns == [
        "doc_id",
        *CONFLICTING_COLUMNS,
        "text",
        "n_lines",
        "removed_lines",
    ]
    expected = [(1, text, 7), (1, text, 7), (None, "d", 7), (2, "", 7), (2, "e", 7)]
    assert sort_rows(
        cleaned_df.select("doc_id", "text", "lines").collect()
    ) == sort_rows(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(create_df(spark, [])).collect() == []
