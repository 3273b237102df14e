"""Executor-side routines for the spelling search: alphabet reduction and hashing of neighbours at edit distance 1.

Hashes are polynomial, so each neighbour is hashed in constant time regardless of word length. Hash matches only
generate candidates; they never decide a result.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyferry.llm.arrays import lengths_to_offsets, slice_batches, mix64

# An *edit* is encoded as 3 * position + edit type, with zero-based positions.
EDIT_TYPES = REPLACE, DELETE, INSERT = range(3)

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)

# Sentinels outside the Unicode range: the end-of-word marker and the single-character wildcard.
_END, _ANY = 0x110000, 0x110001

_LETTERS_PER_SLICE = 2**16


class SequenceBatch:
    """Concatenated integer sequences, each terminated by ``_END``. Each method returns one hash per item."""

    def __init__(self, items: np.ndarray, lengths: np.ndarray):
        self.items = np.insert(
            items.astype(np.uint64), lengths_to_offsets(lengths)[1:], _END
        )
        bounds = lengths_to_offsets(lengths + 1)
        self.firsts = bounds[:-1]
        self.owners = np.repeat(np.arange(len(lengths)), lengths + 1)
        self.places = np.arange(bounds[-1]) - self.firsts[self.owners]
        self._weights = np.cumprod(
            np.full(lengths.max(initial=0) + 1, _BASE, dtype=np.uint64)
        )[self.places]
        self._terms = mix64(self.items + 1) * self._weights
        sums = np.append(np.uint64(0), np.cumsum(self._terms))
        self._before, self._after = (
            sums[:-1] - sums[self.firsts][self.owners],
            sums[bounds[1:]][self.owners] - sums[1:],
        )

    def unchanged(self) -> np.ndarray:
        return _finalize_hashes(self._before + self._terms + self._after)

    def deleted(self) -> np.ndarray:
        return _finalize_hashes(self._before + self._after * _BASE_INVERSE)

    def replaced_by(self, item: int) -> np.ndarray:
        return _finalize_hashes(self._before + self._terms_of(item) + self._after)

    def preceded_by(self, item: int) -> np.ndarray:
        return _finalize_hashes(
            self._before + self._terms_of(item) + (self._terms + self._after) * _BASE
        )

    def _terms_of(self, item: int) -> np.ndarray:
        return mix64(np.array([item + 1], dtype=np.uint64)) * self._weights


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter: each hash sets three bits of one int64. Allows false positives but no false negatives."""

    numbers: np.ndarray

    @staticmethod
    def expressions(hash_expr: str, size: int) -> tuple[str, str]:
        """Return SQL for a hash's block index and bit mask. ``size``, the number of blocks, must be a power of two."""
        bit_mask = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_expr}, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        return f"int(shiftright({hash_expr}, 18) & {size - 1})", bit_mask

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        blocks = self.numbers[(hashes >> 18) & (len(self.numbers) - 1)]
        return (blocks >> (hashes & 63)) & (blocks >> (hashes >> 6 & 63)) & (
            blocks >> (hashes >> 12 & 63)
        ) & 1 == 1


def reduce_words(
    symbols: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add ``reduced`` (each ``word`` mapped to an alphabet of size ``symbols``) and its hash, ``shape``."""
    for batch in slice_batches(batches, "word", _LETTERS_PER_SLICE):
        code_points, lengths = _to_code_points(batch["word"])
        # Adjacent code points map to different symbols, so every script uses the whole reduced alphabet.
        reduced = (code_points % symbols).astype(np.uint8)
        sequences = SequenceBatch(reduced, lengths)
        buffers = [
            None,
            pa.py_buffer(lengths_to_offsets(lengths).astype(np.int32)),
            pa.py_buffer(reduced),
        ]
        extended = batch.append_column(
            "reduced", pa.Array.from_buffers(pa.binary(), len(lengths), buffers)
        )
        yield extended.append_column(
            "shape", pa.array(sequences.unchanged()[sequences.firsts])
        )


def neighbourhoods(
    symbols: int, bloom_filter: BloomFilter, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield (shape, edit, neighbour) for every single edit of a reduced word whose result passes the Bloom filter.

    Replacing a symbol with itself represents a different letter that maps to the same symbol, which requires at least
    two ``words`` with this shape. Insertions need no position: the longer word finds the same edit as a deletion.
    """
    for batch in slice_batches(batches, "reduced", _LETTERS_PER_SLICE):
        flat_symbols = np.frombuffer(b"".join(batch["reduced"].to_pylist()), np.uint8)
        reduced = SequenceBatch(
            flat_symbols, pc.binary_length(batch["reduced"]).to_numpy()
        )
        is_symbol = reduced.items != _END
        is_shared = (batch["words"].to_numpy() > 1)[reduced.owners]

        def filter_edits(
            edit_type: int, neighbours: np.ndarray, is_valid: np.ndarray | bool
        ) -> pa.RecordBatch:
            indices = np.flatnonzero(is_valid & bloom_filter.passes(neighbours))
            edits = (
                len(EDIT_TYPES) * reduced.places[indices] * (edit_type != INSERT)
                + edit_type
            )
            shapes = batch["shape"].take(reduced.owners[indices])
            return pa.record_batch(
                {"shape": shapes, "edit": edits, "neighbour": neighbours[indices]}
            )

        yield filter_edits(DELETE, reduced.deleted(), is_symbol)
        for symbol in range(symbols):
            yield filter_edits(
                REPLACE,
                reduced.replaced_by(symbol),
                is_symbol & (is_shared | (reduced.items != symbol)),
            )
            yield filter_edits(INSERT, reduced.preceded_by(symbol), True)


def meeting_points(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield (word_id, edit, point) for each of a word's ``edits``.

    ``point`` is a join key shared by words that differ by exactly that edit.
    """
    for batch in slice_batches(batches, "word", _LETTERS_PER_SLICE):
        words = SequenceBatch(*_to_code_points(batch["word"]))
        row_indices = np.repeat(
            np.arange(batch.num_rows), pc.list_value_length(batch["edits"]).to_numpy()
        )
        edits = batch["edits"].flatten().to_numpy()
        positions, edit_types = np.divmod(edits, len(EDIT_TYPES))
        # A position can only be out of bounds after a hash collision on ``shape``.
        in_bounds = (
            positions < np.diff(words.firsts, append=len(words.items))[row_indices] - 1
        )
        item_indices = words.firsts[row_indices] + positions * in_bounds
        join_keys = np.stack(
            [words.replaced_by(_ANY), words.deleted(), words.unchanged()]
        )[edit_types, item_indices]
        # Deleting any letter in a run of repeated letters gives the same word, so count it only once.
        mask = in_bounds & (
            (edit_types != DELETE)
            | (words.items[item_indices] != words.items[item_indices - 1])
        )
        yield pa.record_batch(
            {
                "word_id": batch["word_id"].take(row_indices),
                "edit": edits,
                "point": join_keys,
            }
        ).filter(mask)


def _to_code_points(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return (
        np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), "<u4"),
        pc.utf8_length(words).to_numpy(),
    )


def _finalize_hashes(sums: np.ndarray) -> np.ndarray:
    return mix64(sums).view(np.int64)
