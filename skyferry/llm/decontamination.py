"""Benchmark decontamination: find overlap between training documents and benchmark items using winnowing.

Both sides keep the minimum k-gram hash of every window, so matching windows always share a fingerprint. Fingerprints
are joined, and each match is extended left and right by comparing the actual words; hashes alone never decide a match.

The corpus is scanned once and never shuffled. A size-bounded bitmap of benchmark fingerprints filters out nearly all
non-matching fingerprints during the scan. The rest are emitted with the few context words needed to extend a match.
"""

from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from skyferry.llm.arrays import mark_run_starts, slice_batches
from skyferry.llm.frames import PassthroughColumns, select_id_and_text, size_aware_join
from skyferry.llm.words import ASCII_NON_ALPHANUMERICS, TokenizedTexts
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import (
    aggregate,
    add_columns_without_inlining,
    union_all,
)
from skyferry.sources.scratch import materialize

MAX_BITMAP_BITS = 2**27
_BITS_PER_FINGERPRINT = 4096

# ``edition`` is a hash of the text, which distinguishes different rows that share an id.
_DOCUMENT_KEY = ["doc_id", "edition"]

# ``span`` is the length of the window the fingerprint was selected from. ``before`` is ordered nearest word first.
_FINGERPRINT_SCHEMA = "span int, fingerprint long, place long, gram array<string>, before array<string>, after array<string>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    limit: float = 0.05,
    gram: int = 8,
) -> DataFrame:
    """Measure each document's overlap with ``benchmark``, which has item_id and text columns.

    Words are runs of ASCII alphanumerics and non-ASCII characters; only ASCII letters are lowercased. A window is any
    ``window`` consecutive words of an item, or the whole item if it is shorter. A document's word is a *hit* if it lies
    in an occurrence of a window. ``gram``, the number of words per fingerprint, does not affect the result.

    Returns doc_id, n_words, n_hit, ``hit_words`` (zero-based positions), ``items`` (matching item ids, sorted as
    strings) and ``contaminated``, which is true if the document has hits and its hit ratio is at least ``limit``.

    Null and empty texts have no words, and texts are never truncated. Rows are deduplicated on id and text, and a null
    id is treated like any other. Items with a null id produce hits but are not listed, and a duplicate item_id is
    listed once. Other columns are ignored. An empty benchmark gives no hits; empty ``documents`` give an empty result.
    """
    return _compute_contamination(documents, benchmark, window, limit, gram).drop(
        "edition"
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    limit: float = 0.05,
    gram: int = 8,
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving duplicates and all input columns."""
    contaminated_df = (
        _compute_contamination(documents, benchmark, window, limit, gram)
        .where("contaminated")
        .select(*_DOCUMENT_KEY)
    )
    passthrough = PassthroughColumns(documents)
    keyed_df = documents.select(
        *passthrough.hidden(),
        col("doc_id").cast("long"),
        xxhash64("text").alias("edition"),
    )
    return size_aware_join(
        keyed_df, Lookup.of(contaminated_df), _DOCUMENT_KEY, "anti"
    ).select(*passthrough.restored())


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, window: int, limit: float, gram: int
) -> DataFrame:
    if window < 1 or gram < 1:
        raise ValueError("window and gram must be positive")
    item_fingerprints_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    ).mapInArrow(
        lambda batches: _winnow_items(batches, window, gram),
        f"item_id string, {_FINGERPRINT_SCHEMA}",
    )
    benchmark_lookup = Lookup.of(
        item_fingerprints_df.drop("place").distinct(), "collect_set(span) AS spans"
    )
    spans = sorted(benchmark_lookup.measures["spans"])
    bitmap = documents.sparkSession.sparkContext.broadcast(
        _build_fingerprint_bitmap(benchmark_lookup)
    )
    texts_df = select_id_and_text(documents).selectExpr(
        "doc_id", "xxhash64(text) AS edition", "text"
    )
    scanned_df = materialize(
        texts_df.mapInArrow(
            lambda batches: _winnow_documents(batches, spans, gram, bitmap.value),
            f"doc_id long, edition long, n_words long, {_FINGERPRINT_SCHEMA}",
        )
    )
    bitmap.unpersist()

    matches_df = _extend_matches(scanned_df.where("span IS NOT NULL"), benchmark_lookup)
    per_document_df = aggregate(
        union_all(
            scanned_df.where("span IS NULL").select(*_DOCUMENT_KEY, "n_words"),
            matches_df,
        ),
        _DOCUMENT_KEY,
        "max(n_words) AS n_words",
        "sort_array(array_distinct(flatten(collect_set(sequence(first_word, last_word))))) AS hit_words",
        "sort_array(collect_set(item_id)) AS items",
    )
    min_ratio = Fraction(limit).limit_denominator(10**6)
    counts_df = per_document_df.selectExpr(
        *_DOCUMENT_KEY,
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "hit_words",
        "items",
    )
    return counts_df.selectExpr(
        "*",
        f"n_hit > 0 AND {min_ratio.denominator} * n_hit >= {min_ratio.numerator} * n_words AS contaminated",
    )


def _extend_matches(probes_df: DataFrame, benchmark_lookup: Lookup) -> DataFrame:
    """Return the document ranges (first_word to last_word) that match a benchmark item for at least one window."""
    item_lookup = benchmark_lookup.select(
        "span",
        "fingerprint",
        "gram",
        "item_id",
        "before AS item_before",
        "after AS item_after",
    )

    def match_length_expr(side: str) -> str:
        word_matches = f"zip_with({side}, item_{side}, (word, item_word) -> (word = item_word) IS TRUE)"
        return f"array_position(array_append({word_matches}, false), false) - 1"

    extended_df = add_columns_without_inlining(
        join_lookup(probes_df, item_lookup, ["span", "fingerprint", "gram"]),
        f"place - ({match_length_expr('before')}) AS first_word",
        f"place + size(gram) - 1 + ({match_length_expr('after')}) AS last_word",
    )
    return extended_df.where("last_word - first_word + 1 >= span").select(
        *_DOCUMENT_KEY, "item_id", "first_word", "last_word"
    )


def _build_fingerprint_bitmap(benchmark_lookup: Lookup) -> np.ndarray:
    """Build a bitmap, packed into int64 values, in which each fingerprint sets the bit indexed by its low bits."""
    num_bits = min(
        MAX_BITMAP_BITS,
        _BITS_PER_FINGERPRINT << benchmark_lookup.row_count.bit_length(),
    )
    nonzero_entries = aggregate(
        benchmark_lookup.rows,
        [f"shiftright(fingerprint & {num_bits - 1}, 6) AS place"],
        "bit_or(shiftleft(1L, int(fingerprint & 63))) AS bits",
    ).toArrow()
    bitmap = np.zeros(num_bits // 64, dtype=np.int64)
    bitmap[nonzero_entries["place"].to_numpy()] = nonzero_entries["bits"].to_numpy()
    return bitmap


def _winnow_items(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text"):
        words = TokenizedTexts(batch["text"], ASCII_NON_ALPHANUMERICS, lower=True)
        spans = np.minimum(words.counts, window)
        for span in np.unique(spans[spans > 0]).tolist():
            row_indices, columns = _fingerprints(
                words, span, gram, lambda text_indices, _: spans[text_indices] == span
            )
            yield pa.record_batch(
                {"item_id": batch["item_id"].take(row_indices), **columns}
            )


def _winnow_documents(
    batches: Iterable[pa.RecordBatch], spans: list[int], gram: int, bitmap: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield one summary row (null span) per document, plus one row per fingerprint that passes the bitmap filter."""

    def in_bitmap(_: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        return bitmap[(hashes >> 6) & (len(bitmap) - 1)] >> (hashes & 63) & 1 == 1

    for batch in slice_batches(batches, "text"):
        words = TokenizedTexts(batch["text"], ASCII_NON_ALPHANUMERICS, lower=True)
        summary = pa.table(
            {
                "doc_id": batch["doc_id"],
                "edition": batch["edition"],
                "n_words": words.counts,
            }
        )
        tables = [summary]
        for span in spans or [gram]:
            row_indices, columns = _fingerprints(words, span, gram, in_bitmap)
            tables.append(
                pa.table(
                    {
                        name: summary[name].take(row_indices)
                        for name in summary.column_names
                    }
                    | columns
                )
            )
        yield from pa.concat_tables(
            tables, promote_options="default"
        ).combine_chunks().to_batches()


def _fingerprints(
    words: TokenizedTexts,
    span: int,
    gram: int,
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Return text indices and fingerprints for ``span``-word windows, filtered by ``predicate`` on index and hash."""
    gram = min(gram, span)
    positions, hashes = words.winnow(span, gram)
    is_run_start = mark_run_starts(positions)
    positions, hashes = positions[is_run_start], hashes[is_run_start].view(np.int64)
    mask = predicate(words.text_of[positions], hashes)
    positions, hashes = positions[mask], hashes[mask]
    text_indices = words.text_of[positions]
    starts = words.bounds[text_indices]
    stops = words.bounds[text_indices + 1]

    def gather_words(deltas: range) -> pa.Array:
        word_indices = positions[:, None] + np.array(deltas, dtype=np.int64)
        out_of_bounds = (word_indices < starts[:, None]) | (
            word_indices >= stops[:, None]
        )
        offsets = np.arange(len(positions) + 1, dtype=np.int32) * len(deltas)
        return pa.ListArray.from_arrays(
            offsets, words.strings(word_indices.ravel(), out_of_bounds.ravel())
        )

    return text_indices, {
        "span": pa.array(np.full(len(positions), span, dtype=np.int32)),
        "fingerprint": pa.array(hashes),
        "place": pa.array(positions - starts),
        "gram": gather_words(range(gram)),
        "before": gather_words(range(-1, gram - span - 1, -1)),
        "after": gather_words(range(gram, span)),
    }
