"""Scoring documents with a weighted lexicon, and learning such a lexicon from labelled documents."""

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, desc, exp, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from skyferry.functions.sql import join_with_commas
from skyferry.llm.frames import PassthroughColumns, select_id_and_text
from skyferry.llm.lexicon import PIVOT_WORDS, STEM, Lexicon, Matcher, normalize_text
from skyferry.operators.lookup import Lookup, expected_count_expr, join_lookup
from skyferry.operators.relational import aggregate
from skyferry.sources.scratch import checkpoint, materialize

STEM_LENGTHS = range(4, 9)
LENGTH_EXPONENTS = (0.125, 0.25, 0.5, 1.0)

# An entry gains one for each toxic example that it explains and loses this much for each clean one that it hits.
_FALSE_POSITIVE_COST = 3
_MIN_GAIN = 3

_EXAMPLES_PER_TASK = 500

_FEATURES_TYPE = pa.struct(
    {"evidence": pa.float64(), "entries": pa.list_(pa.string()), "words": pa.int64()}
)


def score_toxicity(documents: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add to every row a ``score`` from 0 to 1 and the lexicon's ``entries`` that were hit, in one pass.

    Only the text counts, and it is taken whole. Null and empty texts score as texts without a hit. All rows and
    columns stay, repeated ones and those without an id too; the two new columns replace any of the same name.
    """
    carried = PassthroughColumns(documents)
    measured = documents.select(
        *carried.hidden(), _extract_features(lexicon).alias("measured")
    )
    length = F.pow(1 + col("measured.words") / PIVOT_WORDS, lexicon.length_exponent)
    score = 1 / (1 + exp(-lexicon.bias - col("measured.evidence") / length))
    scored = measured.withColumns({"score": score, "entries": col("measured.entries")})
    return scored.select(*carried.restored("score", "entries"))


def drop_toxic(
    documents: DataFrame, lexicon: Lexicon, threshold: float = 0.5
) -> DataFrame:
    """The rows that ``score_toxicity`` puts below the threshold, with exactly their own columns."""
    carried = PassthroughColumns(documents)
    scored = score_toxicity(documents.select(*carried.hidden(), "text"), lexicon)
    return scored.where(col("score") < threshold).select(*carried.restored())


def learn_lexicon(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> Lexicon:
    """Fit entries, weights, exceptions and the correction for length to ``labels`` (doc_id, and toxic as 0 or 1).

    The examples are a repeatable sample of at most ``max_examples`` labelled ids, with their whole texts. All their
    words and stems compete, and each that gains enough becomes an entry, however many there are. Labels with a null,
    or without a document, are ignored. Equal texts count once, and as toxic if any label says so. Without examples of
    both kinds, the lexicon is empty and finds nothing toxic.
    """
    filled = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) AS toxic"
    ).dropna()
    known = aggregate(filled, ["doc_id"], "max(toxic) AS toxic")
    sample = known.orderBy(xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = aggregate(
        select_id_and_text(documents).join(broadcast(sample), "doc_id"),
        ["text"],
        "max(toxic) AS toxic",
    )
    folded = _apply_text_udf(Lexicon({}), lambda _, text: text, pa.string())
    examples = materialize(
        labelled.select(
            xxhash64("text").alias("example"), "toxic", folded.alias("text")
        )
    )
    toxic, clean = examples.selectExpr(
        "count_if(toxic = 1)", "count_if(toxic = 0)"
    ).first()
    if not toxic or not clean:
        return Lexicon({})

    dealt = examples.repartition(
        math.ceil((toxic + clean) / _EXAMPLES_PER_TASK), "example"
    )
    chosen = _select_entries(_candidates(dealt))
    # The log odds ratio, drawn towards zero by two examples that are as often toxic as all.
    share = toxic / (toxic + clean)
    weights = {
        row.entry: math.log((row.toxic / share + 2) / (row.clean / (1 - share) + 2))
        for row in chosen
    }
    weights = {entry: weight for entry, weight in weights.items() if weight > 0}
    draft = Lexicon(weights, _learn_exceptions(examples, Lexicon(weights), share))
    return _calibrate_lexicon(
        draft, examples.select("toxic", _extract_features(draft).alias("measured"))
    )


def _apply_text_udf(
    lexicon: Lexicon, describe: Callable[[Matcher, str], object], result: pa.DataType
) -> Column:
    """What ``describe`` makes of each folded ``text``. A task compiles the lexicon once and decodes text by text."""

    @arrow_udf(from_arrow_type(result))
    def described(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(lexicon.weights, lexicon.exceptions)
        for texts in batches:
            yield pa.array(
                (describe(matcher, normalize_text(text.as_py())) for text in texts),
                result,
                size=len(texts),
            )

    # Marked so, the function is not evaluated once more for a filter on its result.
    return described.asNondeterministic()("text")


def _extract_features(lexicon: Lexicon) -> Column:
    """The ``evidence`` in a text, the ``entries`` that give it, and the number of its ``words``."""
    return _apply_text_udf(
        lexicon,
        lambda matcher, text: (
            *matcher.evidence(text, lexicon.weights),
            text.count(" ") - 1,
        ),
        _FEATURES_TYPE,
    )


def _candidates(examples: DataFrame) -> Iterator[Row]:
    """The words and stems that gain enough, with their numbers of ``toxic`` and ``clean`` examples.

    They come in the order of ``_rank``, and are fetched page by page.

    An entry is judged by the examples that have it or, if that gains more, by those that have it twice: a mild word
    says little once. ``explained`` lists the toxic ones of these.

    A stem is judged only by the longer words that start with it. If it is a harmless word by itself, that word
    becomes an exception later.
    """
    stems = join_with_commas(
        f"if(length(word) > {length}, left(word, {length}) || '{STEM}', NULL)"
        for length in STEM_LENGTHS
    )
    words = examples.selectExpr("example", "toxic", "explode(split(text, ' ')) AS word")
    forms = words.selectExpr(
        "example", "toxic", f"explode(array(word, {stems})) AS entry"
    ).where("entry != ''")
    held = aggregate(forms, ["example", "toxic", "entry"], "count(*) AS hits")
    counts = aggregate(
        held,
        ["entry"],
        "count_if(toxic = 1) AS toxic",
        "count_if(toxic = 0) AS clean",
        f"sum(if(toxic = 1, 1, -{_FALSE_POSITIVE_COST})) AS once",
        f"sum(int(hits > 1) * if(toxic = 1, 1, -{_FALSE_POSITIVE_COST})) AS twice",
    ).selectExpr(
        "entry",
        "toxic",
        "clean",
        "greatest(once, twice) AS gain",
        "if(twice > once, 2, 1) AS needed",
    )
    best = Lookup.of(counts.where(col("gain") >= _MIN_GAIN)).select(
        "*", expected_count_expr("toxic")
    )
    holders = join_lookup(held.where("toxic = 1").drop("toxic"), best, ["entry"]).where(
        "hits >= needed"
    )
    listed = checkpoint(
        aggregate(holders, counts.columns, "collect_list(example) AS explained")
    )
    is_stem = col("entry").endswith(STEM)
    return listed.orderBy(
        desc("gain"), is_stem, F.length("entry").desc(), "entry"
    ).toLocalIterator()


def _entry_sort_key(entry: str, gain: int) -> tuple:
    """Of equally good entries the narrowest comes first: a word before a stem, and a longer stem before a shorter."""
    return -gain, entry.endswith(STEM), -len(entry), entry


def _select_entries(candidates: Iterator[Row]) -> list[Row]:
    """Greedily take the candidates that gain most beyond what any one of those taken explains.

    A word that merely stands beside an insult, however often that text was copied, then gains nothing. Gains only
    fall, so a candidate is looked at when its last known gain is the best, and forgotten once that is too small.
    """
    chosen: dict[str, Row] = {}
    stems_of_chosen: set[str] = set()
    explainers: dict[int, list[str]] = {}
    waiting: list[tuple[tuple, Row]] = []

    def settle(rank: tuple, row: Row) -> None:
        shared = Counter(
            entry for example in row.explained for entry in explainers.get(example, ())
        )
        gain = row.gain - max(shared.values(), default=0)
        stems = {row.entry[:length] + STEM for length in STEM_LENGTHS}
        if (
            gain < _MIN_GAIN
            or row.entry in stems_of_chosen
            or any(stem in chosen for stem in stems)
        ):
            return
        if _entry_sort_key(row.entry, gain) > rank:
            heapq.heappush(waiting, (_entry_sort_key(row.entry, gain), row))
            return
        chosen[row.entry] = row
        stems_of_chosen.update(stems)
        for example in row.explained:
            explainers.setdefault(example, []).append(row.entry)

    for candidate in candidates:
        while waiting and waiting[0][0] < _entry_sort_key(
            candidate.entry, candidate.gain
        ):
            settle(*heapq.heappop(waiting))
        settle(_entry_sort_key(candidate.entry, candidate.gain), candidate)
    while waiting:
        settle(*heapq.heappop(waiting))
    return list(chosen.values())


def _learn_exceptions(
    examples: DataFrame, lexicon: Lexicon, toxic_share: float
) -> list[str]:
    """Words and pairs of words around a hit that recur, yet are no more often toxic than the examples as a whole."""
    phrases = _apply_text_udf(lexicon, _phrases_around_hits, pa.list_(pa.string()))
    held = examples.select("toxic", phrases.alias("phrases")).selectExpr(
        "toxic", "explode(phrases) AS phrase"
    )
    counts = aggregate(
        held, ["phrase"], "count(*) AS examples", "avg(toxic) AS toxic_share"
    )
    harmless = counts.where((col("examples") > 1) & (col("toxic_share") <= toxic_share))
    return sorted(harmless.select("phrase").toArrow()[0].to_pylist())


def _phrases_around_hits(matcher: Matcher, folded: str) -> list[str]:
    phrases = set()
    for start, stop, _ in matcher.hits(folded):
        before = max(folded.rfind(" ", 0, start), 0)
        after = max(folded.find(" ", stop + 1), stop)
        phrases |= {
            folded[start + 1 : stop],
            folded[before + 1 : stop],
            folded[start + 1 : after],
        }
    return sorted(phrases)


def _calibrate_lexicon(draft: Lexicon, examples: DataFrame) -> Lexicon:
    """Scale the weights and set bias and length exponent so that the examples' labels are likeliest."""
    rows = (
        examples.select("toxic", "measured.evidence", "measured.words")
        .toArrow()
        .to_pandas()
    )
    toxic, evidence, words = rows.sort_values(list(rows.columns)).to_numpy(float).T
    if not evidence.any():
        return Lexicon({})
    _, bias, scale, exponent = max(
        (
            *_fit_logistic_regression(
                evidence / (1 + words / PIVOT_WORDS) ** exponent, toxic
            ),
            exponent,
        )
        for exponent in LENGTH_EXPONENTS
    )
    weights = {entry: weight * scale for entry, weight in draft.weights.items()}
    return replace(draft, weights=weights, bias=bias, length_exponent=exponent)


def _fit_logistic_regression(
    feature: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Log-likelihood, intercept and slope by Newton's method. A penalty keeps them finite if classes separate."""
    design = np.column_stack([np.ones(len(feature)), feature])
    penalty = np.diag([0.01, 1.0])

    def likelihood(fit: np.ndarray) -> float:
        return (
            -np.logaddexp(0, (1 - 2 * labels) * (design @ fit)).sum()
            - fit @ penalty @ fit / 2
        )

    fit = np.zeros(2)
    for _ in range(50):
        chances = np.exp(-np.logaddexp(0, -design @ fit))
        curvature = design.T @ (design * (chances * (1 - chances))[:, None]) + penalty
        step = np.linalg.solve(curvature, design.T @ (labels - chances) - penalty @ fit)
        fit = max((fit + step / 2**halvings for halvings in range(4)), key=likelihood)
    return float(likelihood(fit)), float(fit[0]), float(fit[1])
