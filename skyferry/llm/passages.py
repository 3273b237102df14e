"""Cross-document passage deduplication using sharded Aho-Corasick automata.

Texts are shuffled into blocks once, and all later stages reuse that partitioning:

1. Count winnowed fingerprints across the corpus. A window can be a duplicate only if its fingerprint is.
2. Confirm the candidate windows with wide hashes and send each block the first occurrences of its windows.
3. Each block requests its duplicate passages: runs of windows that always appear together in that block.
4. The blocks containing the first occurrences extract the requested passages and send them back.
5. Each block compiles the received passages into automata and scans all its documents with them.

Each block therefore has its own shard of the duplicate passages, documents are scanned only against relevant shards,
and nothing is broadcast. Hashes only select the passages to compile. A word is removed only on an exact match with the
words of an earlier document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyferry.llm.arrays import lengths_to_offsets, mark_run_starts, slice_batches
from skyferry.llm.blocks import BLOCK_BYTES, ROW_BYTES, Layout, with_sender, map_blocks
from skyferry.llm.frames import MAX_ID, select_id_and_text
from skyferry.llm.polls import (
    Entries,
    KeyAggregator,
    read_corpus_counts,
    count_repeated_keys,
)
from skyferry.llm.words import SECONDARY_HASH, TokenizedTexts

# Maximum number of windows per passage. Longer passages are split to bound the automaton depth.
_PASSAGE_WINDOWS = 256

_RESULT_SCHEMA = "doc_id long, n_words long, n_removed long, removed array<struct<start: long, stop: long>>, text string"


def remove_repeated_passages(
    documents: DataFrame,
    window: int = 13,
    keep_spacing: bool = True,
    *,
    block_bytes: int = BLOCK_BYTES,
    automaton_bytes: int = 2**20,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also appears in a document with a smaller id.

    Words are split on ASCII whitespace and matched exactly against the original input, not the deduplicated output.
    Returns one row per input row with doc_id, n_words, n_removed, the ``removed`` word index ranges (zero-based, stop
    exclusive) and the remaining ``text``. Original whitespace is preserved if ``keep_spacing`` is set; otherwise words
    are joined with single spaces.

    Null text has no words and becomes an empty string. Texts are never truncated. Duplicates within a document, or
    across rows with the same id, are retained. Null ids sort last. Other columns are ignored, and empty input
    produces an empty result.

    ``block_bytes`` and ``automaton_bytes`` limit the text size per task and per automaton, respectively.
    """
    if window < 2:
        raise ValueError("A window has two words at least")
    rows = select_id_and_text(documents)
    corpus_bytes = (
        rows.selectExpr(f"sum(coalesce(octet_length(text), 0) + {ROW_BYTES}L)").first()[
            0
        ]
        or 0
    )
    layout = Layout.of(rows.sparkSession, corpus_bytes, block_bytes)
    processor = _BlockProcessor(layout, window, keep_spacing, automaton_bytes)
    texts = rows.select("*", layout.block_of("doc_id", "text"))

    key_counts = count_repeated_keys(texts, layout, processor.fingerprints)
    aggregator = _FirstOccurrences(layout)
    origins = aggregator.answers(
        map_blocks(texts, key_counts, processor.claim, aggregator.report_schema)
    )
    requests = map_blocks(
        texts, origins, processor.order, "block int, start int, length int, sender int"
    )
    passages = map_blocks(
        texts,
        requests,
        _extract_passages,
        "block int, first_id long, length int, passage binary",
    )
    return map_blocks(texts, passages, processor.remove, _RESULT_SCHEMA)


class _Block:
    """A block's tokenized documents, sorted by id so that word indices are stable across stages."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words = TokenizedTexts(self.rows["text"])
        self._ids = self.rows["doc_id"].fill_null(MAX_ID).to_numpy()

    def id_at(self, word_indices: np.ndarray) -> np.ndarray:
        return self._ids[self.words.text_of[word_indices]]


@dataclass(frozen=True)
class _BlockProcessor:
    """Per-block deduplication stages. An *origin* packs a block id (high bits) and a word index (low 32 bits)."""

    layout: Layout
    window: int
    keep_spacing: bool
    automaton_bytes: int

    def _winnow(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        positions, hashes = words.winnow(self.window, gram=self.window * 2 // 3)
        return positions, self.layout.keys(hashes)

    def fingerprints(self, rows: pa.Table) -> np.ndarray:
        positions, keys = self._winnow(TokenizedTexts(rows["text"]))
        return keys[mark_run_starts(positions)]

    def claim(self, block_id: int, rows: pa.Table, counts: pa.Table) -> pa.Table:
        """Report the block's first occurrence of each candidate duplicate window, bucketed by a secondary hash."""
        block = _Block(rows)
        positions, keys = self._winnow(block.words)
        is_run_start = mark_run_starts(positions)
        is_candidate = (read_corpus_counts(keys[is_run_start], counts) > 1)[
            np.cumsum(is_run_start) - 1
        ]
        starts = block.words.windows(self.window)[is_candidate]
        hashes = block.words.gram_hashes(self.window)
        starts = starts[np.unique(hashes[starts], return_index=True)[1]]
        buckets = self.layout.buckets(
            block.words.gram_hashes(self.window, SECONDARY_HASH)[starts]
        )
        buckets, starts = np.divmod(np.sort(buckets << 32 | starts), 2**32)
        entries = {
            "bucket": buckets,
            "key": hashes[starts],
            "value": block_id << 32 | starts,
            "id": block.id_at(starts),
        }
        return _FirstOccurrences(self.layout).report(block_id, entries)

    def order(self, block_id: int, rows: pa.Table, responses: pa.Table) -> pa.Table:
        """Request duplicate passages from the blocks where they first occur. Each window is in exactly one passage."""
        block = _Block(rows)
        starts = block.words.windows(self.window)
        hashes = block.words.gram_hashes(self.window)[starts]
        unique_hashes, group_ids = np.unique(hashes, return_inverse=True)
        first_starts = np.full(len(unique_hashes), len(block.words))
        np.minimum.at(first_starts, group_ids, starts)
        origins = block_id << 32 | first_starts
        remote_origins = _FirstOccurrences.read(responses)
        origins[np.searchsorted(unique_hashes, remote_origins["key"])] = remote_origins[
            "value"
        ]
        origins = origins[group_ids]
        is_duplicate = (origins >> 32 != block_id) | (
            block.id_at(first_starts[group_ids]) < block.id_at(starts)
        )
        starts = starts[is_duplicate]
        origins = origins[is_duplicate]

        is_run_start = mark_run_starts(
            starts - np.arange(len(starts)), origins - starts
        )
        split_points = np.concatenate(
            [origins[is_run_start], origins[np.roll(is_run_start, -1)] + 1]
        )
        to_fetch = np.sort(origins)
        to_fetch = to_fetch[mark_run_starts(to_fetch)]
        passage_offsets = np.flatnonzero(
            np.isin(to_fetch, split_points) | (to_fetch % _PASSAGE_WINDOWS == 0)
        )
        source_blocks, starts = np.divmod(to_fetch[passage_offsets], 2**32)
        lengths = np.diff(passage_offsets, append=len(to_fetch)) + self.window - 1
        columns = {"block": source_blocks, "start": starts, "length": lengths}
        return with_sender(
            block_id,
            {name: pa.array(values, pa.int32()) for name, values in columns.items()},
        )

    def remove(self, _: int, rows: pa.Table, passages: pa.Table) -> pa.Table:
        block = _Block(rows)
        words = block.words
        normalized, offsets = words.spaced()
        coverage_deltas = np.zeros(len(words) + 1, dtype=np.int64)
        for shard in slice_batches(
            passages.combine_chunks().to_batches(), "passage", self.automaton_bytes
        ):
            match_ends, passage_indices = _find_occurrences(
                shard["passage"].to_pylist(), normalized
            )
            stops = np.searchsorted(offsets, match_ends)
            starts = stops - shard["length"].to_numpy()[passage_indices]
            in_later_doc = (
                block.id_at(starts) > shard["first_id"].to_numpy()[passage_indices]
            )
            is_duplicate = in_later_doc & (
                words.text_of[starts] == words.text_of[stops - 1]
            )
            np.add.at(coverage_deltas, starts[is_duplicate], 1)
            np.add.at(coverage_deltas, stops[is_duplicate], -1)
        is_removed = np.cumsum(coverage_deltas[:-1]) > 0

        run_bounds = np.append(
            np.flatnonzero(mark_run_starts(is_removed, words.text_of)), len(words)
        )
        is_removed_run = is_removed[run_bounds[:-1]]
        starts = run_bounds[:-1][is_removed_run]
        stops = run_bounds[1:][is_removed_run]
        doc_starts = words.bounds[words.text_of[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        span_bounds = np.searchsorted(starts, words.bounds)
        if self.keep_spacing:
            # Also remove each passage's trailing whitespace.
            next_word_starts = np.append(words.starts, len(words.original))[stops]
            span_stops = np.minimum(
                next_word_starts, words.text_stops[words.text_of[starts] + 1]
            )
            texts = _remove_spans(
                words.original,
                words.text_stops,
                words.starts[starts],
                span_stops,
                span_bounds,
            )
        else:
            texts = _remove_spans(
                normalized,
                offsets[words.bounds],
                offsets[starts],
                offsets[stops],
                span_bounds,
            )
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "n_words": words.counts,
                "n_removed": np.diff(lengths_to_offsets(is_removed)[words.bounds]),
                "removed": pa.ListArray.from_arrays(
                    span_bounds.astype(np.int32), spans
                ),
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


class _FirstOccurrences(KeyAggregator):
    """Find each window's origin in the document with the lowest ``id`` and notify blocks that reported another."""

    types = {"key": np.uint64, "value": np.int64, "id": np.int64}

    def merge(self, entries: Entries, group_ids: np.ndarray) -> Entries:
        def min_per_window(values: np.ndarray) -> np.ndarray:
            min_values = np.full(group_ids.max() + 1, MAX_ID)
            np.minimum.at(min_values, group_ids, values)
            return min_values

        ids = min_per_window(entries["id"])
        return {
            "value": min_per_window(
                np.where(entries["id"] == ids[group_ids], entries["value"], MAX_ID)
            ),
            "id": ids,
        }

    def is_news(self, reported: np.ndarray, aggregated: np.ndarray) -> np.ndarray:
        return aggregated != reported


def _extract_passages(_: int, rows: pa.Table, requests: pa.Table) -> pa.Table:
    """Extract the requested passages, padded with a space on each side so that they match only whole words."""
    block = _Block(rows)
    normalized, offsets = block.words.spaced()
    starts = requests["start"].to_numpy()
    byte_ranges = zip(
        offsets[starts].tolist(),
        offsets[starts + requests["length"].to_numpy()].tolist(),
    )
    texts = pa.array(
        [normalized[first : last + 1] for first, last in byte_ranges], pa.binary()
    )
    return pa.table(
        {
            "block": requests["sender"],
            "first_id": block.id_at(starts),
            "length": requests["length"],
            "passage": texts,
        }
    )


def _find_occurrences(
    passages: list[bytes], text: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the last byte offset and passage index of every match in ``text``. Passages must be distinct."""
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for index, passage in enumerate(passages):
        automaton.add_word(passage.decode("latin-1"), index)
    automaton.make_automaton()
    matches = np.fromiter(automaton.iter(text.decode("latin-1")), dtype=(np.int64, 2))
    return matches[:, 0], matches[:, 1]


def _remove_spans(
    data: bytes,
    text_bounds: np.ndarray,
    span_starts: np.ndarray,
    span_stops: np.ndarray,
    span_bounds: np.ndarray,
) -> Iterator[bytes]:
    """Yield each text in ``data`` with the given byte spans and its leading separator space removed."""
    span_starts = span_starts.tolist()
    span_stops = span_stops.tolist()
    for (start, stop), (first, last) in zip(
        pairwise(text_bounds.tolist()), pairwise(span_bounds.tolist())
    ):
        retained_ranges = zip(
            [start, *span_stops[first:last]], [*span_starts[first:last], stop]
        )
        yield b"".join(data[begin:end] for begin, end in retained_ranges)[1:]
