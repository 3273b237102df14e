"""Weighted lexicon matching for potentially obfuscated text."""

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import ahocorasick

STEM = "*"

# Cyrillic, Greek and rare Latin letters, each followed by the ASCII letter it resembles.
HOMOGLYPHS = dict(
    "аa вb еe кk мm нh оo рp сc тt уy хx ѕs іi јj һh ԁd ԛq ԝw ӏl "
    "Ζz Ηh Μm Νn Υy αa βb γy εe ηn ιi κk νv οo ρp τt υu χx ıi ɑa ɡg".split()
)

# Digits and symbols used in place of letters. The digit 1 is ambiguous (i or l), so the matcher resolves it.
LEETSPEAK_TABLE = str.maketrans("0345789@$", "oeastbgas")

# Word count at which the base of the length normalization factor reaches 2.
PIVOT_WORDS = 200

_LEETSPEAK_PATTERN = re.compile("[0-9@$][0-9@$]*")


@dataclass(frozen=True)
class Lexicon:
    """A scoring lexicon whose ``weights`` map words, phrases and stems (ending in ``*``) to their weight.

    Matches contained in one of the ``exceptions`` or in a longer match are ignored. An entry matched ``n`` times
    contributes its weight times ``1 + log2(n)``. The sum is divided by ``(1 + words / PIVOT_WORDS)`` to the power
    ``length_exponent``, and ``bias`` is added to give the logit of the score.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    bias: float = -3.0
    length_exponent: float = 0.25


class _NormalizationTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        category = unicodedata.category(char)
        if category[0] in "LMN" or char in "@$":
            self[code] = (
                HOMOGLYPHS.get(char) or HOMOGLYPHS.get(char.lower()) or char.lower()
            )
        else:
            self[code] = "" if category == "Cf" else " "
        return self[code]


_NORMALIZATION_TABLE = _NormalizationTable()


def normalize_text(text: str | None) -> str:
    """Return the lowercased, deobfuscated words with a single space before, between and after them.

    Applies NFKC normalization, maps homoglyphs to Latin letters, removes invisible characters and decodes leetspeak
    adjacent to a letter. Accents are preserved because they distinguish real words.
    """
    normalized = unicodedata.normalize("NFKC", text or "").translate(
        _NORMALIZATION_TABLE
    )
    return " ".join(
        ["", *_LEETSPEAK_PATTERN.sub(_decode_leetspeak, normalized).split(), ""]
    )


def _decode_leetspeak(run: re.Match) -> str:
    start, stop = run.span()
    in_word = (
        run.string[start - 1 : start].isalpha() or run.string[stop : stop + 1].isalpha()
    )
    return run[0].translate(LEETSPEAK_TABLE) if in_word else run[0]


class Matcher:
    """Match all entries and exceptions of a lexicon with a single Aho-Corasick automaton."""

    def __init__(self, entries: Iterable[str], exceptions: Iterable[str] = ()):
        patterns = {
            _entry_to_pattern(entry): entry for entry in entries
        } | dict.fromkeys(map(_entry_to_pattern, exceptions))
        patterns_by_skeleton: dict[str, list[tuple[str, str | None]]] = {}
        for pattern, entry in patterns.items():
            if pattern.strip():
                patterns_by_skeleton.setdefault(
                    _confusable_skeleton(pattern), []
                ).append((pattern, entry))
        self._automaton = ahocorasick.Automaton()
        for skeleton, candidates in patterns_by_skeleton.items():
            self._automaton.add_word(skeleton, candidates)
        self._automaton.make_automaton()

    def hits(self, normalized: str) -> list[tuple[int, int, str]]:
        """Return ``(start, stop, entry)`` for each match not contained in an exception or a longer match.

        ``start`` and ``stop`` are the offsets of the spaces before and after the matched words.
        """
        matches = []
        for end, candidates in (
            self._automaton.iter(_confusable_skeleton(normalized))
            if len(self._automaton)
            else ()
        ):
            for pattern, entry in candidates:
                start = end + 1 - len(pattern)
                if all(
                    actual in (expected, "1")
                    for actual, expected in zip(normalized[start : end + 1], pattern)
                ):
                    matches.append(
                        (start, normalized.index(" ", end), entry, len(pattern))
                    )
        matches.sort(key=lambda hit: (hit[0], -hit[1], hit[2] is not None, -hit[3]))
        accepted, max_stop = [], 0
        for start, stop, entry, _ in matches:
            if stop > max_stop and entry is not None:
                accepted.append((start, stop, entry))
            max_stop = max(max_stop, stop)
        return accepted

    def evidence(
        self, normalized: str, weights: Mapping[str, float]
    ) -> tuple[float, list[str]]:
        """Return the weighted sum of matches before length normalization, and the sorted matched entries."""
        counts = Counter(entry for _, _, entry in self.hits(normalized))
        return math.fsum(
            weights[entry] * (1 + math.log2(count)) for entry, count in counts.items()
        ), sorted(counts)


def _entry_to_pattern(entry: str) -> str:
    return (
        normalize_text(entry).rstrip()
        if entry.endswith(STEM)
        else normalize_text(entry)
    )


def _confusable_skeleton(normalized: str) -> str:
    return normalized.replace("l", "i").replace("1", "i")
