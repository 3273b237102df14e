"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "block digest label cell edition document lines fingerprint kind score entries measured size shard slot copy "
    "offset ticket shuffle_key n_words component_id _share _carried_0 odd.`name"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n ",
    "one",
    "ünï cödé \U0001f600 \x00 text",
    "x" * 70_000,
]


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    df = spark.createDataFrame(list(rows), schema).coalesce(3)
    return df.select("*", *(lit(7).alias(name) for name in CONFLICTING_COLUMNS))


def generate_words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [
        f"w{word_id}" + "é" * (word_id % 9)
        for word_id in (rng.randrange(vocabulary) for _ in range(count))
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    edited_words = list(words)
    for _ in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{rng.randrange(10**9)}"
    return edited_words


def assign_random_ids(rng: random.Random, texts: list[str | None]) -> list[Document]:
    """Pair the texts with unique shuffled IDs, including negative and very large values."""
    ids = rng.sample([*range(-5, len(texts) - 6), 2**62], len(texts))
    return list(zip(ids, texts, strict=True))


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def runs(items: list, length: int) -> list[tuple]:
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
