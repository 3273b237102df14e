"""Vectorized tokenization of text batches into arrays of word offsets, hashes and winnowing fingerprints."""

from functools import cached_property

import numpy as np
import pyarrow as pa

from skyferry.llm.arrays import lengths_to_offsets, mix64, concat_ranges

WHITESPACE = b" \t\n\v\f\r"
ASCII_NON_ALPHANUMERICS = bytes(code for code in range(128) if not chr(code).isalnum())

# Odd multipliers for two independent hashes of a word sequence.
PRIMARY_HASH = 0x9E3779B97F4A7C15
SECONDARY_HASH = 0xD6E8FEB86659FD93

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


class TokenizedTexts:
    """A tokenized batch of texts. Words are indexed across the batch; text ``i`` has ``bounds[i]:bounds[i + 1]``.

    A word is a maximal run of bytes other than the ASCII ``separators``, which must include the space. Null texts have
    no words. ``lower`` lowercases A to Z only. ``original`` holds the concatenated texts, each preceded by one space,
    and ``starts``, ``stops`` and ``text_stops`` are byte offsets into it.
    """

    def __init__(
        self,
        texts: pa.Array | pa.ChunkedArray,
        separators: bytes = WHITESPACE,
        lower: bool = False,
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # Trailing padding keeps eight-byte reads in bounds at any offset within a word.
        self.original = b" ".join([b"", *encoded, b" " * 8])
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        self._folded = self.original.translate(
            translation_table.lower() if lower else translation_table
        )
        in_word = np.frombuffer(self._folded, np.uint8) != _SPACE
        self._edges = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts, self.stops = self._edges[0::2], self._edges[1::2]
        self.text_stops = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], dtype=np.int64)
        )
        self.bounds = np.searchsorted(self._edges, self.text_stops, "right") // 2
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_of(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed in eight-byte chunks."""
        lengths = self.stops - self.starts
        hashes = self._piece_hashes(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_counts)
        offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts + 1)
        tail_hashes = self._piece_hashes(
            self.starts[word_indices] + offsets, lengths[word_indices] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            mix64(tail_hashes + offsets.view(np.uint64)),
            lengths_to_offsets(tail_counts)[:-1],
        )
        return hashes

    def _piece_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        uint64_view = np.ndarray(
            len(self._folded) - 7, "<u8", self._folded, strides=(1,)
        )
        # Words contain no spaces, so every word byte is nonzero after this XOR and masking preserves the length.
        return mix64(
            (uint64_view[starts] ^ 0x2020202020202020)
            & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )

    def windows(self, size: int) -> np.ndarray:
        """Return the start index of every sliding window of ``size`` words that fits within a single text."""
        first_words = self.bounds[:-1]
        return concat_ranges(
            first_words, np.maximum(first_words, self.bounds[1:] - size + 1)
        )

    def gram_hashes(self, size: int, multiplier: int = PRIMARY_HASH) -> np.ndarray:
        """Hash the n-gram of ``size`` words starting at each word. Only the entries at ``windows(size)`` are valid."""
        hashes = self.hashes.copy()
        for step in range(1, size):
            hashes *= multiplier
            hashes[:-step] += self.hashes[step:]
        return mix64(hashes)

    def winnow(self, size: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and fingerprint of the minimum-hash ``gram``-word n-gram in each of ``windows(size)``.

        Selection depends only on the window's words, so identical windows select the same n-gram at any position, and
        adjacent windows usually share one (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
        """
        ngram_hashes = self.gram_hashes(gram)
        min_hashes = ngram_hashes.copy()
        offset = np.zeros(len(ngram_hashes), dtype=np.int32)
        for step in range(1, size - gram + 1):
            np.maximum(
                offset[:-step],
                (ngram_hashes[step:] < min_hashes[:-step]) * np.int32(step),
                out=offset[:-step],
            )
            np.minimum(min_hashes[:-step], ngram_hashes[step:], out=min_hashes[:-step])
        windows = self.windows(size)
        # Minimum hashes are skewed low, so remix them to cover the full 64-bit range.
        return windows + offset[windows], mix64(min_hashes[windows])

    def strings(self, word_indices: np.ndarray, null_mask: np.ndarray) -> pa.Array:
        """Return the words at ``word_indices``, with nulls where ``null_mask`` is true."""
        buffers = [
            None,
            pa.py_buffer(np.append(0, self._edges)),
            pa.py_buffer(self._folded),
        ]
        gaps_and_words = pa.Array.from_buffers(
            pa.large_string(), len(self._edges), buffers
        )
        return gaps_and_words.take(pa.array(2 * word_indices + 1, mask=null_mask)).cast(
            pa.string()
        )

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return all words joined and surrounded by single spaces, along with the byte offsets of those spaces."""
        byte_values = np.frombuffer(self._folded, np.uint8)
        in_word = byte_values != _SPACE
        keep_mask = np.append(True, in_word[1:] | in_word[:-1])
        return byte_values[keep_mask].tobytes(), lengths_to_offsets(
            self.stops - self.starts + 1
        )
