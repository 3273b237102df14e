"""Group spelling variants: rare words at edit distance 1 from a much more frequent word.

Neighbours are found by neighbourhood generation in a reduced alphabet (Boytsov, "Indexing Methods for Approximate
Dictionary Searching", 2011).

1. Hash letters to a small alphabet. One edit to a word is then at most one edit to its reduced word.
2. Generate the full one-edit neighbourhood of each reduced word, which is small because the alphabet is small.
3. Join with the reduced vocabulary to keep only the edits that produce an existing reduced word.
4. Verify these candidates on the original words, which must be equal except for the edited letter. Verification uses
   grouping, which avoids a cross join between the words of two reduced words, however many there are.
"""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, length, monotonically_increasing_id

from skyferry.functions.sql import literal
from skyferry.llm.edits import (
    DELETE,
    INSERT,
    EDIT_TYPES,
    REPLACE,
    BloomFilter,
    meeting_points,
    neighbourhoods,
    reduce_words,
)
from skyferry.llm.frames import select_id_and_text, salted_join, get_shuffle_partitions
from skyferry.operators.relational import aggregate
from skyferry.sources.scratch import materialize

# ASCII and Latin-1 letters, for use inside a regex character class.
LATIN_LETTERS = r"A-Za-zÀ-ÿ"

# Caps the Bloom filter at 16 MiB. A larger vocabulary only sends more false positives to the join.
MAX_SIEVE_NUMBERS = 2**21
_WORDS_PER_BLOOM_BLOCK = 4

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def extract_words(
    documents: DataFrame, letters: str = LATIN_LETTERS, min_length: int = 1
) -> DataFrame:
    """Return doc_id and ``word`` for each maximal run of at least ``min_length`` letters, lowercasing only A to Z.

    Text is never truncated; null or empty text yields no words. Duplicate rows and rows with a null id are included.
    """
    pattern = literal(f"[{letters}]{{{min_length:d},}}+")
    tokens = select_id_and_text(documents).selectExpr(
        "doc_id", f"explode(regexp_extract_all(text, {pattern}, 0)) AS run"
    )
    # ``lower`` is faster but also lowercases non-ASCII letters, so use it only for ASCII tokens.
    lowercase_expr = f"if(octet_length(run) = length(run), lower(run), translate(run, '{_UPPER}', '{_UPPER.lower()}'))"
    return tokens.selectExpr("doc_id", f"{lowercase_expr} AS word")


def group_variants(
    occurrences: DataFrame,
    min_length: int = 7,
    min_count: int = 2,
    dominance: int = 10,
    symbols: int = 8,
) -> DataFrame:
    """Return one row per distinct ``word`` with at least ``min_length`` code points and ``min_count`` occurrences.

    Two such words are *neighbours* if they differ by one inserted, deleted or replaced code point. Output columns:

    form: the most frequent neighbour, if it is at least ``dominance`` times as frequent as the word; otherwise null.
        Ties are broken by code point order.
    root: the last word in the chain of forms; the word itself if it has no form.
    n, n_near, form_n: the word's frequency, its number of neighbours, and the frequency of its form.

    Null and empty words are dropped, words are never truncated, and every duplicate row counts as an occurrence.
    Other columns are ignored, and empty input returns an empty result. ``symbols`` is the size of the reduced
    alphabet. It trades neighbourhood generation cost against verification cost and does not affect the result.
    """
    if min_length < 1 or min_count < 1 or dominance < 2 or not 1 <= symbols <= 256:
        raise ValueError(
            "min_length and min_count must be positive, dominance 2 or more, and symbols 1 to 256"
        )
    eligible_words = occurrences.selectExpr("string(word) AS word").where(
        length("word") >= min_length
    )
    word_counts = aggregate(eligible_words, ["word"], "count(*) AS n").where(
        col("n") >= min_count
    )
    reduced = word_counts.mapInArrow(
        partial(reduce_words, symbols),
        "word string, n long, reduced binary, shape long",
    )
    words = materialize(reduced.withColumn("word_id", monotonically_increasing_id()))
    vocabulary_size, max_count = words.selectExpr(
        "count(*)", "coalesce(max(n), 0)"
    ).first()

    neighbour_stats = _verify_candidates(
        words,
        _find_candidate_edits(
            words, symbols, _build_bloom_filter(words, vocabulary_size)
        ),
    )
    is_variant = f"-best.minus_n >= {dominance:d} * n"
    forms = words.join(neighbour_stats.hint("merge"), "word_id", "left").selectExpr(
        "word",
        f"if({is_variant}, best.word, NULL) AS form",
        "n",
        "coalesce(n_near, 0) AS n_near",
        f"if({is_variant}, -best.minus_n, NULL) AS form_n",
    )
    resolved = _with_roots(materialize(forms), min_count, max_count, dominance)
    return resolved.select("word", "form", "root", "n", "n_near", "form_n")


def _build_bloom_filter(words: DataFrame, size: int) -> BloomFilter:
    """Build a Bloom filter of reduced words to prune generated neighbours before the shuffle, as most match no word."""
    blocks = np.zeros(
        min(MAX_SIEVE_NUMBERS, 1 << (size // _WORDS_PER_BLOOM_BLOCK).bit_length()),
        dtype=np.int64,
    )
    index_expr, mask_expr = BloomFilter.expressions("shape", len(blocks))
    block_masks = aggregate(
        words, [f"{index_expr} AS place"], f"bit_or({mask_expr}) AS bits"
    ).toArrow()
    blocks[block_masks["place"].to_numpy()] = block_masks["bits"].to_numpy()
    return BloomFilter(blocks)


def _find_candidate_edits(
    words: DataFrame, symbols: int, bloom_filter: BloomFilter
) -> DataFrame:
    """For each ``shape``, return the ``edits`` that turn its reduced word into a word in the reduced vocabulary."""
    vocabulary = aggregate(words, ["shape", "reduced"], "count(*) AS words")
    # Repartition explicitly: Spark would size these tasks by their small input rather than their compute cost.
    neighbours = vocabulary.repartition(
        get_shuffle_partitions(words), "shape"
    ).mapInArrow(
        partial(neighbourhoods, symbols, bloom_filter),
        "shape long, edit long, neighbour long",
    )
    known_shapes = words.selectExpr("shape AS neighbour").distinct()
    return aggregate(
        neighbours.join(known_shapes.hint("merge"), "neighbour", "semi"),
        ["shape"],
        "collect_set(edit) AS edits",
    )


def _verify_candidates(words: DataFrame, edits: DataFrame) -> DataFrame:
    """Return ``n_near`` and ``best`` per word_id: the most frequent neighbour, or the word itself if more frequent.

    Groups stay small: for each position, the number of words sharing a remainder is bounded by the alphabet size.
    """
    candidates = salted_join(
        words.select("shape", "word_id", "word"),
        edits.hint("merge"),
        ["shape"],
        ["word_id"],
    )
    edit_hashes = candidates.drop("shape").mapInArrow(
        meeting_points, "word_id long, edit long, point long"
    )
    # Match on hashes first to avoid copying a long word once per edit position.
    hash_matches = edit_hashes.selectExpr(
        "*", "count(*) OVER (PARTITION BY point) AS guests"
    ).where("guests > 1")
    edit_type = f"edit % {len(EDIT_TYPES)}"
    position = f"int(edit DIV {len(EDIT_TYPES)})"
    edited = (
        hash_matches.select("word_id", "edit")
        .join(words.hint("merge"), "word_id")
        .selectExpr(
            "word_id",
            f"{edit_type} AS kind",
            "struct(-n AS minus_n, word) AS own",
            f"if({edit_type} = {REPLACE}, {position}, -1) AS gap",
            f"if({edit_type} = {INSERT}, word, overlay(word, '', {position} + 1, 1)) AS rest",
        )
    )
    # Words that become the same shorter word after a deletion are its neighbours, but not necessarily each other's.
    window = "OVER (PARTITION BY rest, gap)"
    shorter_word = f"if(kind = {INSERT}, own, NULL)"
    neighbour_stats = edited.selectExpr(
        "word_id",
        f"if(kind = {DELETE}, count({shorter_word}) {window}, count(*) {window} - 1) AS n_near",
        f"if(kind = {DELETE}, min({shorter_word}) {window}, min(own) {window}) AS best",
    )
    return aggregate(
        neighbour_stats.where("n_near > 0"),
        ["word_id"],
        "sum(n_near) AS n_near",
        "min(best) AS best",
    )


def _with_roots(
    forms: DataFrame, min_count: int, max_count: int, dominance: int
) -> DataFrame:
    """Add ``root`` recursively. Only much more frequent words can be forms, so each level has far fewer rows."""
    min_form_count = min_count * dominance
    if min_form_count > max_count:
        return forms.withColumn("root", col("word"))
    frequent_words = _with_roots(
        forms.where(col("n") >= min_form_count), min_form_count, max_count, dominance
    )
    form_roots = frequent_words.where("form IS NOT NULL").selectExpr(
        "word AS form", "root"
    )
    return forms.join(form_roots, "form", "left").withColumn(
        "root", coalesce("root", "form", "word")
    )
