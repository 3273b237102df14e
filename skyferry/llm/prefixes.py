"""Task-level steps of the Jaccard join: shingling, adaptive prefix filtering, and pair verification within a tile."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyferry.llm.arrays import (
    lengths_to_offsets,
    mark_run_starts,
    mix64,
    concat_ranges,
)
from skyferry.llm.words import TokenizedTexts


@dataclass(frozen=True)
class Similarity:
    """Join predicate linking sets of ``shingle_words``-word shingles with Jaccard similarity >= ``threshold``."""

    shingle_words: int
    threshold: Fraction

    def reached(self, overlap, size, other_size):
        """Check whether two sets meet the threshold, using integer arithmetic. Supports arrays and Spark columns."""
        return (
            overlap * self.threshold.denominator
            >= (size + other_size - overlap) * self.threshold.numerator
        )

    def least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles each set must share with another to meet the threshold."""
        return -(-sizes * self.threshold.numerator // self.threshold.denominator)

    def shingle_sets(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct 64-bit shingle hashes as one flat array, with the offsets delimiting each set."""
        words = TokenizedTexts(texts, lower=True)
        ngrams = words.gram_hashes(self.shingle_words)
        starts = words.bounds[:-1]

        is_short = (words.counts > 0) & (words.counts < self.shingle_words)
        indices = concat_ranges(starts[is_short], words.bounds[1:][is_short])
        positions = (indices - starts[words.text_of[indices]]).view(np.uint64)
        ngrams[starts[is_short]] = np.add.reduceat(
            mix64(words.hashes[indices] + positions),
            lengths_to_offsets(words.counts[is_short])[:-1],
        )

        counts = np.maximum(words.counts - self.shingle_words + 1, is_short)
        hashes = ngrams[concat_ranges(starts, starts + counts)]
        for start, stop in pairwise(lengths_to_offsets(counts).tolist()):
            hashes[start:stop].sort()
        text_indices = np.repeat(np.arange(len(counts)), counts)
        distinct_mask = mark_run_starts(text_indices, hashes)
        return hashes[distinct_mask], lengths_to_offsets(
            np.bincount(text_indices[distinct_mask], minlength=len(counts))
        )


def select_prefixes(
    tokens: np.ndarray,
    frequencies: np.ndarray,
    bounds: np.ndarray,
    similarity: Similarity,
    max_matches: int,
    rare_cutoff: int,
) -> dict[str, pa.Array]:
    """Select each set's prefix, in ascending order of corpus frequency, and the number of ``matches`` it requires.

    Similar sets share ``m`` tokens among the first ``size - least_overlap + m`` of each, for any ``m`` up to the
    minimum overlap. A longer prefix scans more postings, but each candidate must then appear in ``m`` of them, so at
    most ``postings / m`` candidates are verified, at a cost of ``size`` each. Each set uses the ``m`` that minimizes
    the combined cost of scanning postings and verifying candidates.

    Tokens unique to a set sort first and are omitted. If they fill the shortest prefix, the set cannot match any other
    and ``matches`` is 0. The first ``n_rare`` returned tokens are those that occur in at most ``rare_cutoff`` sets.
    """
    sizes = np.diff(bounds)
    is_recurring = frequencies > 1
    n_recurring = np.diff(lengths_to_offsets(is_recurring)[bounds])
    min_overlap = similarity.least_overlap(sizes)
    matches, n_rare, lengths = (np.zeros(len(sizes), dtype=np.int32) for _ in range(3))
    prefixes = [np.empty(0, dtype=np.int64)]
    for row in np.flatnonzero((sizes > 0) & (n_recurring >= min_overlap)):
        token_indices = bounds[row] + np.flatnonzero(
            is_recurring[bounds[row] : bounds[row + 1]]
        )
        token_indices = token_indices[
            np.lexsort((tokens[token_indices], frequencies[token_indices]))
        ]
        slack = n_recurring[row] - min_overlap[row]
        match_options = np.arange(1, min(max_matches, min_overlap[row]) + 1)
        postings = np.cumsum(frequencies[token_indices] - 1)[slack + match_options - 1]
        matches[row] = match_options[
            np.argmin(postings * (1 + sizes[row] / match_options))
        ]
        lengths[row] = slack + matches[row]
        n_rare[row] = np.count_nonzero(
            frequencies[token_indices[: lengths[row]]] <= rare_cutoff
        )
        prefixes.append(tokens[token_indices[: lengths[row]]])
    return {
        "n_shingles": pa.array(sizes),
        "n_recurring": pa.array(n_recurring),
        "matches": pa.array(matches),
        "n_rare": pa.array(n_rare),
        "prefix": pa.ListArray.from_arrays(
            lengths_to_offsets(lengths).astype(np.int32), np.concatenate(prefixes)
        ),
    }


def candidate_mask(tile: pa.Table, similarity: Similarity) -> np.ndarray:
    """Return a mask of the documents that ``find_tile_links`` may verify, using only the size and prefix filters."""
    labels, matches, sizes, n_recurring = (
        tile[name].to_numpy()
        for name in ("label", "matches", "n_shingles", "n_recurring")
    )
    index = _PrefixIndex(tile["prefix"].combine_chunks())
    is_candidate = np.zeros(tile.num_rows, dtype=bool)
    for row in range(tile.num_rows - 1):
        if is_candidate[row:].all():
            break
        eligible = similarity.reached(
            np.minimum(n_recurring, n_recurring[row]), sizes, sizes[row]
        ) & (labels != labels[row])
        pair_mask = eligible & (
            index.shared_with_later(row) >= np.minimum(matches, matches[row])
        )
        is_candidate |= pair_mask
        is_candidate[row] |= pair_mask.any()
    return is_candidate


def find_tile_links(
    tile: pa.Table, similarity: Similarity, all_pairs: bool
) -> pa.Table:
    """Return the similar document pairs ``a`` < ``b`` within a tile, with their ``jaccard`` similarity.

    A pair is verified only if its prefix overlap is at least the smaller of its two ``matches`` values. Unless
    ``all_pairs`` is set, pairs already connected by their ``label`` or by links found in this tile are skipped.
    """
    tile = tile.sort_by("doc_id")
    ids, matches, n_recurring = (
        tile[name].to_numpy() for name in ("doc_id", "matches", "n_recurring")
    )
    labels = tile["label"].to_numpy().copy()
    hashes, bounds = similarity.shingle_sets(tile["text"])
    sizes = np.diff(bounds)
    vocabulary, shingles = np.unique(hashes, return_inverse=True)
    in_probe = np.zeros(len(vocabulary), dtype=bool)
    index = _PrefixIndex(tile["prefix"].combine_chunks())

    links = []
    for row in range(len(ids) - 1):
        eligible = similarity.reached(
            np.minimum(n_recurring, n_recurring[row]), sizes, sizes[row]
        ) & (labels != labels[row])
        if not eligible[row:].any():
            continue
        candidates = np.flatnonzero(
            eligible
            & (index.shared_with_later(row) >= np.minimum(matches, matches[row]))
        )
        probe_shingles = shingles[bounds[row] : bounds[row + 1]]
        in_probe[probe_shingles] = True
        is_shared = in_probe[
            shingles[concat_ranges(bounds[candidates], bounds[candidates + 1])]
        ]
        in_probe[probe_shingles] = False
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        is_similar = similarity.reached(overlaps, sizes[candidates], sizes[row])
        candidates = candidates[is_similar]
        overlaps = overlaps[is_similar]
        links += zip(
            [row] * len(candidates),
            candidates,
            overlaps / (sizes[row] + sizes[candidates] - overlaps),
        )
        if not all_pairs:
            labels[np.isin(labels, labels[candidates])] = labels[row]
    pairs = np.array(
        links, dtype=[("a", np.int64), ("b", np.int64), ("jaccard", np.float64)]
    )
    return pa.table(
        {"a": ids[pairs["a"]], "b": ids[pairs["b"]], "jaccard": pairs["jaccard"].copy()}
    )


class _PrefixIndex:
    """Inverted index over the prefix tokens of one tile."""

    def __init__(self, prefixes: pa.ListArray):
        tokens = prefixes.flatten().to_numpy()
        order = np.argsort(tokens, kind="stable")
        self._bounds = lengths_to_offsets(pc.list_value_length(prefixes).to_numpy())
        self._holders = pc.list_parent_indices(prefixes).to_numpy()[order]
        self._places = np.argsort(order)
        self._list_stops = np.searchsorted(tokens[order], tokens, "right")

    def shared_with_later(self, row: int) -> np.ndarray:
        """Count the prefix tokens that ``row`` shares with each later row. All other rows get 0."""
        row_slice = slice(self._bounds[row], self._bounds[row + 1])
        postings = self._holders[
            concat_ranges(self._places[row_slice] + 1, self._list_stops[row_slice])
        ]
        return np.bincount(postings, minlength=len(self._bounds) - 1)
