"""Finding credentials by their form and by their randomness. Everything is a built-in expression.

The texts are read once. Only places and test results leave that scan, so no secret is shuffled or saved.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from skyferry.functions.sql import join_with_commas, literal, string_array
from skyferry.llm.frames import select_id_and_text
from skyferry.llm.randomness import with_randomness_test
from skyferry.operators.relational import aggregate
from skyferry.sources.scratch import materialize


class SecretRule(NamedTuple):
    """The secret is the ``group`` that ends each match of ``pattern``, provided that it has ``min_length``."""

    name: str
    pattern: str
    group: int
    min_length: int


PATTERN_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{14,}", 0, 18),
    SecretRule("hex", "[0-9a-f]{16,}", 0, 16),
)
RANDOMNESS_RULE = SecretRule(
    "random", "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}", 0, 20
)
SECRET_RULES = (*PATTERN_RULES, RANDOMNESS_RULE)

# A hash of the text tells apart different rows under one id.
_DOCUMENT_KEY = ["doc_id", "edition"]

# P-values are rounded up to a logarithmic grid, which bounds the table that their thresholds are read from.
_LEVELS_PER_DECADE = 20
_LEVELS = 1000


def find_secrets(documents: DataFrame, false_discovery_rate: float = 0.05) -> DataFrame:
    """Per document its doc_id and ``secrets``: kind, start and stop in code points, and for tests encoding and p_value.

    Matches of each of ``KINDS`` are leftmost and do not overlap; those of different kinds may. They are ordered by
    start, then by kind. Matches by form always count. A long token counts as ``random`` if ``with_randomness`` makes
    it a discovery under the procedure of Benjamini and Hochberg, applied to all tokens of the corpus that have about
    the same length, so that a flood of long words raises the bar only for tokens as short as they are.

    ``match_start`` is where the whole match begins: for an assignment at its keyword, otherwise at ``start``.

    A null or empty text has no secrets, and texts of any length are taken whole. Rows equal in id and text give one
    row, and a null id is an id like any other. Other columns are ignored; an empty table gives an empty result.
    """
    found = materialize(_find_matches(select_id_and_text(documents)))
    judged = found.join(
        broadcast(_compute_fdr_thresholds(found, false_discovery_rate)),
        "length_class",
        "left",
    )
    counts = f"kind < {len(PATTERN_RULES)} OR level >= discovery_level"
    fields = "start, kind, stop, encoding, p_value, match_start"
    listed = f"sort_array(collect_list(struct({fields})) FILTER (WHERE {counts}))"
    name = f"{string_array(kind.name for kind in SECRET_RULES)}[it.kind]"
    secret = f"struct({name} AS kind, it.start, it.stop, it.encoding, it.p_value, it.match_start)"
    return aggregate(
        judged, _DOCUMENT_KEY, f"transform({listed}, it -> {secret}) AS secrets"
    ).drop("edition")


def _find_matches(texts: DataFrame) -> DataFrame:
    """One row per match, and for each document at least one. ``kind`` numbers ``KINDS``, and is null for no match."""

    def steps(number: int, kind: SecretRule) -> str:
        """Each match with the distance from the end of the one before to its own end."""
        pattern = literal(kind.pattern)
        pairs = f"arrays_zip(split(text, {pattern}), regexp_extract_all(text, {pattern}, 0))"
        step = (
            f"struct({number} AS kind, place, length(pair.`0`) + length(pair.`1`) AS step,"
            f" length(pair.`1`) AS match_length, regexp_extract(pair.`1`, {pattern}, {kind.group}) AS secret)"
        )
        return f"if(text RLIKE {pattern}, transform({pairs}, (pair, place) -> {step}), array())"

    every_step = f"inline_outer(concat({join_with_commas(steps(*numbered) for numbered in enumerate(SECRET_RULES))}))"
    stepped = texts.selectExpr(
        "doc_id", "xxhash64(text) AS edition", every_step
    ).selectExpr(
        "* EXCEPT (secret)",
        "length(secret) AS length",
        f"if(kind = {SECRET_RULES.index(RANDOMNESS_RULE)}, secret, NULL) AS token",
    )
    tested = (
        with_randomness_test(stepped)
        .drop("token")
        .repartition(*_DOCUMENT_KEY)
        .distinct()
    )
    placed = tested.selectExpr(
        "*",
        f"sum(step) OVER (PARTITION BY {join_with_commas(_DOCUMENT_KEY)}, kind ORDER BY place) AS stop",
    )
    return placed.selectExpr(
        *_DOCUMENT_KEY,
        f"if(length >= array({join_with_commas(kind.min_length for kind in SECRET_RULES)})[kind], kind, NULL) AS kind",
        "stop - length AS start",
        "stop - match_length AS match_start",
        "stop",
        "encoding",
        "p_value",
        "int(2 * log2(length)) AS length_class",
        f"int(-{_LEVELS_PER_DECADE} * log10(p_value + pow(10, -{_LEVELS / _LEVELS_PER_DECADE}))) AS level",
    )


def _compute_fdr_thresholds(found: DataFrame, rate: float) -> DataFrame:
    """The level from which tokens are discoveries. Lengths are below 2 ** 31, so there are at most 62 classes."""
    histogram = aggregate(
        found.where("level IS NOT NULL"),
        ["length_class", "level"],
        "count(*) AS tokens",
    )
    shares = histogram.selectExpr(
        "*",
        "sum(tokens) OVER (PARTITION BY length_class ORDER BY level DESC)"
        " / sum(tokens) OVER (PARTITION BY length_class) AS share",
    )
    accepted = shares.where(
        f"pow(10, -level / {_LEVELS_PER_DECADE}) <= double({rate}) * share"
    )
    return aggregate(accepted, ["length_class"], "min(level) AS discovery_level")
