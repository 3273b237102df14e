"""Queries that run the operators with production parameters on the tables in a data directory.

``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic), ``benchmark`` (item_id, text),
``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html) are each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession

from skyferry.functions.sql import string_array
from skyferry.llm.cosine_join import CosineJoin
from skyferry.llm.decontamination import find_contamination
from skyferry.llm.filter_audit import FilterAudit
from skyferry.llm.jaccard import JaccardJoin
from skyferry.llm.lexicon import Lexicon
from skyferry.llm.lines import remove_repeated_lines
from skyferry.llm.mixing import mix_sources
from skyferry.llm.neighbours import VectorIndex
from skyferry.llm.passages import remove_repeated_passages
from skyferry.llm.secrets import (
    PATTERN_RULES,
    RANDOMNESS_RULE,
    SECRET_RULES,
    find_secrets,
)
from skyferry.llm.sharding import assign_shards
from skyferry.llm.toxicity import learn_lexicon, score_toxicity
from skyferry.llm.warc import read_warc, write_warc
from skyferry.sources.scratch import scratch_path

NUM_SHARDS = 16

# Hold out 20% of the documents from training so that scores can be evaluated on unseen labels.
IS_HOLDOUT = "crc32(string(doc_id)) % 5 = 0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def toxicity_lexicon(spark: SparkSession, data_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the labelled documents, excluding the holdout set."""
    train_labels = read_table(spark, data_dir, "labels").where(f"NOT ({IS_HOLDOUT})")
    return learn_lexicon(read_table(spark, data_dir, "documents"), train_labels)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components (Jaccard similarity >= 0.9 on three-word shingles)."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    ).components()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 13-gram from an earlier document, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=13, keep_spacing=False
    )
    return deduplicated.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every twentieth vector, excluding the vector itself."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(vectors.where("vec_id % 20 = 0"), count=20)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line sequences of at least 30 words, returning each document and its removed line numbers.

    Also removes later duplicates of shorter texts and repeats of any line that occurs at least six times.
    """
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(texts, min_words=30, min_copies=6)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:stop``, with counts and a digest of the pattern-based matches.

    A span covers the full match, so the span of an assignment starts at its keyword.
    """

    def format_spans(secrets: str) -> str:
        sort_key = f"it.match_start, array_position({string_array(rule.name for rule in SECRET_RULES)}, it.kind)"
        span = "concat_ws(':', it.kind, it.match_start, it.stop)"
        return f"array_join(sort_array(transform({secrets}, it -> struct({sort_key}, {span} AS span))).span, ',')"

    pattern_matches = f"filter(secrets, it -> it.kind != '{RANDOMNESS_RULE.name}')"
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, it -> it.kind = '{rule.name}'))) AS n_{rule.name}"
            for rule in PATTERN_RULES
        ),
        f"sha2({format_spans(pattern_matches)}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and matched entries from the learned lexicon."""
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_toxicity(texts, toxicity_lexicon(spark, data_dir)).selectExpr(
        "doc_id",
        f"{IS_HOLDOUT} AS held_out",
        "score",
        "int(score >= 0.5) AS predicted",
        "entries",
    )


def packed_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, co-locating identical texts.

    ``grown_shard`` is null because bin packing does not guarantee stable assignments when a shard is added.
    """
    texts = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "crc32(coalesce(text, '')) AS text_crc32"
    )
    return assign_shards(texts, shards=NUM_SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the pages through WARC files and return each record's metadata and ``fault``, if any."""
    archive_dir = scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir, revisit_bytes=1000)
    return read_warc(spark, archive_dir).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to_page_id AS refers_to",
        "fault",
    )


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one epoch of documents in random order, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, data_dir, "documents"), temperature=2.0)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 13-gram, and flag documents with at least 5% overlap."""
    overlap = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each of the five quality filters removes per source, for every permutation of the filters."""
    return FilterAudit(read_table(spark, data_dir, "documents")).orders(
        read_table(spark, data_dir, "labels")
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and connected component (same label, cosine similarity >= 0.98)."""
    return CosineJoin(
        read_table(spark, data_dir, "embeddings"), threshold=0.98, within="label"
    ).components()
