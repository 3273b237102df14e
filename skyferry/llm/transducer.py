"""A table-driven finite-state transducer over UTF-8 bytes, and a hash table for counting the distinct words it finds.

The transducer is defined by three lookup tables: byte to class, (state, class) to next state, and (state, class) to
emitted events.
"""

import numpy as np
import pyarrow as pa

from skyferry.llm.arrays import lengths_to_offsets, mix64, concat_ranges
from skyferry.llm.words import WHITESPACE

COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_code_points",
    "n_capitals",
    "n_symbols",
)

_BYTE_CLASSES = (
    _PLAIN,
    _SPACE,
    _CAPITAL,
    _SYMBOL,
    _CONTINUATION,
    _LEADS_TWO,
    _LEADS_THREE,
    _LEADS_FOUR,
) = range(8)

# Between words, after a complete code point in a word, or expecting one to three more continuation bytes.
_STATES = _GAP, _WORD, _LACKS_ONE, _LACKS_TWO, _LACKS_THREE = range(5)

# Event bit flags. _WORD_EDGE is emitted at a word's first byte and at the byte after its last.
_WORD_EDGE = 1
_SAME_CODE_POINT = 2
_SAW_CAPITAL = 4
_SAW_SYMBOL = 8

_SLOTS_PER_WORD = 2
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * count) - 1 for count in range(9)], dtype=np.uint64
)


def _transition(state: int, byte_class: int) -> tuple[int, int]:
    """Return the next state and event flags. An unexpected continuation byte counts as a separate code point."""
    if byte_class == _CONTINUATION and state > _WORD:
        return state - 1, _SAME_CODE_POINT
    next_states = {
        _SPACE: _GAP,
        _LEADS_TWO: _LACKS_ONE,
        _LEADS_THREE: _LACKS_TWO,
        _LEADS_FOUR: _LACKS_THREE,
    }
    edge = _WORD_EDGE if (state == _GAP) != (byte_class == _SPACE) else 0
    return next_states.get(byte_class, _WORD), edge | {
        _CAPITAL: _SAW_CAPITAL,
        _SYMBOL: _SAW_SYMBOL,
    }.get(byte_class, 0)


_TRANSITION_TABLE = np.array(
    [
        [_transition(state, byte_class) for byte_class in _BYTE_CLASSES]
        for state in _STATES
    ],
    dtype=np.uint8,
)
_NEXT_STATE = _TRANSITION_TABLE[..., 0]
_EVENTS = _TRANSITION_TABLE[..., 1]


class Transducer:
    """Counts words (split on ASCII whitespace), code points, capitals (A to Z) and the given ``symbols`` in texts."""

    def __init__(self, symbols: str):
        if not symbols.isascii() or any(
            symbol.isupper() or ord(symbol) in WHITESPACE for symbol in symbols
        ):
            raise ValueError(
                "Symbols must be ASCII characters other than capitals and white space"
            )
        codes_by_class = {
            _SPACE: WHITESPACE,
            _CAPITAL: range(ord("A"), ord("Z") + 1),
            _SYMBOL: symbols.encode(),
            _CONTINUATION: range(0x80, 0xC0),
            _LEADS_TWO: range(0xC2, 0xE0),
            _LEADS_THREE: range(0xE0, 0xF0),
            _LEADS_FOUR: range(0xF0, 0xF5),
        }
        self._classes = np.full(256, _PLAIN, dtype=np.uint8)
        for byte_class, codes in codes_by_class.items():
            self._classes[list(codes)] = byte_class

    def measure(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """Compute the ``COUNT_COLUMNS`` metrics for each text. Nulls are treated as empty strings."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        # The space after each text resets the state, and the padding keeps eight-byte reads in bounds.
        stream = b" ".join([*encoded, b" " * 8])
        text_offsets = lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], dtype=np.int64)
        )
        events = self._run(stream)

        def find_positions(event: int) -> np.ndarray:
            return np.flatnonzero(events & event != 0)

        def count_per_text(event: int) -> np.ndarray:
            return np.diff(np.searchsorted(find_positions(event), text_offsets))

        edges = find_positions(_WORD_EDGE)
        word_offsets = np.searchsorted(edges, text_offsets) // 2
        return {
            "n_words": np.diff(word_offsets),
            "n_distinct_words": count_distinct(
                Spans(stream, edges[0::2], edges[1::2]), word_offsets
            ),
            "n_code_points": np.diff(text_offsets)
            - 1
            - count_per_text(_SAME_CODE_POINT),
            "n_capitals": count_per_text(_SAW_CAPITAL),
            "n_symbols": count_per_text(_SAW_SYMBOL),
        }

    def _run(self, stream: bytes) -> np.ndarray:
        """Return the event flags for every byte, using vectorized state transitions.

        UTF-8 is self-synchronizing: a state depends on the previous one only after a continuation byte, and never on
        more than the last three bytes. One lookup for all bytes and two more for continuation bytes therefore suffice.
        """
        classes = _lookup_bytes(self._classes, b" " + stream)
        states = _lookup_bytes(_NEXT_STATE[_GAP], classes.tobytes()).copy()
        continuation_indices = np.flatnonzero(classes == _CONTINUATION)
        for _ in range(2):
            states[continuation_indices] = _NEXT_STATE[
                states[continuation_indices - 1], _CONTINUATION
            ]
        return _lookup_bytes(
            _EVENTS, (states[:-1] * len(_BYTE_CLASSES) + classes[1:]).tobytes()
        )


class Spans:
    """Zero-copy slices of a byte stream, hashed and compared in eight-byte chunks."""

    def __init__(self, stream: bytes, starts: np.ndarray, stops: np.ndarray):
        self._eights = np.ndarray(len(stream) - 7, "<u8", stream, strides=(1,))
        self._starts = starts
        self._lengths = stops - starts
        self._heads = self._pieces(starts, self._lengths)

    def hashes(self) -> np.ndarray:
        hashes = mix64(self._heads)
        long_spans = np.flatnonzero(self._lengths > 8)
        chunks, byte_offsets, first_chunks = self._tails(long_spans)
        hashes[long_spans] += np.add.reduceat(
            mix64(mix64(chunks) + byte_offsets.view(np.uint64)), first_chunks
        )
        return hashes

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of spans indexed by ``left`` and ``right`` is byte-for-byte equal."""
        is_equal = (self._heads[left] == self._heads[right]) & (
            self._lengths[left] == self._lengths[right]
        )
        long_pairs = np.flatnonzero(
            is_equal & (left != right) & (self._lengths[left] > 8)
        )
        chunks, _, first_chunks = self._tails(left[long_pairs])
        is_equal[long_pairs] = np.logical_and.reduceat(
            chunks == self._tails(right[long_pairs])[0], first_chunks
        )
        return is_equal

    def _tails(self, spans: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return all chunks after each span's first, their byte offsets in the span, and each span's start index."""
        counts = (self._lengths[spans] - 1) // 8
        span_indices = np.repeat(spans, counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(counts), counts + 1)
        chunks = self._pieces(
            self._starts[span_indices] + byte_offsets,
            self._lengths[span_indices] - byte_offsets,
        )
        return chunks, byte_offsets, lengths_to_offsets(counts)[:-1]

    def _pieces(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def count_distinct(words: Spans, word_offsets: np.ndarray) -> np.ndarray:
    """Count distinct words per text, using a linear-probing hash table with a separate region for each text.

    Probing is vectorized over all words. A word stops only at a slot with identical bytes, so counts are exact even
    when hashes collide.
    """
    counts = np.diff(word_offsets)
    region_starts, region_sizes = (
        np.repeat(_SLOTS_PER_WORD * x, counts) for x in (word_offsets[:-1], counts)
    )
    table = np.full(_SLOTS_PER_WORD * word_offsets[-1], -1, dtype=np.int32)
    pending = np.arange(word_offsets[-1])
    slots = region_starts + ((words.hashes() >> 33).view(np.int64) * region_sizes >> 31)
    while len(pending):
        is_free = table[slots] < 0
        table[slots[is_free]] = pending[is_free]
        collided = ~words.equal(pending, table[slots])
        pending = pending[collided]
        slots = (
            region_starts[pending]
            + (slots[collided] + 1 - region_starts[pending]) % region_sizes[pending]
        )
    return np.diff(lengths_to_offsets(table >= 0)[_SLOTS_PER_WORD * word_offsets])


def _lookup_bytes(table: np.ndarray, keys: bytes) -> np.ndarray:
    return np.frombuffer(keys.translate(table.tobytes().ljust(256, b"\0")), np.uint8)
