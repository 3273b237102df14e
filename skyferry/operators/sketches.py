"""Approximate cardinality, quantile and key membership queries over the store."""

import math

from pyspark.sql import DataFrame, SparkSession

from skyferry.functions.sql import join_with_commas
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import aggregate
from skyferry.schemas import FACT_KEY, LEVEL_KEY

# xxhash64 skips nulls, so include a null indicator for each level column.
KEY_HASH = f"xxhash64({join_with_commas(FACT_KEY)}, {join_with_commas(f'{column} IS NULL' for column in LEVEL_KEY)})"

# 2**15 HyperLogLog registers give a standard error of 0.6%; the quantile rank error is at most 1/1000.
_REGISTER_BITS = 15
_QUANTILE_ACCURACY = 1000


def estimate_cardinalities(stored_facts: DataFrame) -> DataFrame:
    """Return the row count and approximate distinct counts of fact keys and runs per provider and namespace."""

    def approx_distinct_expr(hash_expr: str) -> str:
        # An unmerged sketch's estimate depends on row order; a self-union removes that dependency.
        sketch = f"hll_sketch_agg({hash_expr}, {_REGISTER_BITS})"
        return f"hll_sketch_estimate(hll_union({sketch}, {sketch}))"

    return aggregate(
        stored_facts,
        ["dataprovider", "namespace"],
        "count(*) AS row_count",
        f"{approx_distinct_expr(KEY_HASH)} AS approx_keys",
        f"{approx_distinct_expr('xxhash64(placename, reference_time)')} AS approx_runs",
    )


def estimate_quantiles(stored_facts: DataFrame) -> DataFrame:
    """Return the exact count, min and max and the approximate p01, p50 and p99 per provider, parameter and level."""
    return aggregate(
        stored_facts,
        ["dataprovider", "value_parameter", "level_parameter", "level_from"],
        "count(*) AS fact_count",
        "min(value) AS min_value",
        "max(value) AS max_value",
        f"percentile_approx(value, array(0.01, 0.5, 0.99), {_QUANTILE_ACCURACY}) AS quantiles",
    ).selectExpr(
        "* EXCEPT (quantiles)",
        "quantiles[0] AS p01",
        "quantiles[1] AS p50",
        "quantiles[2] AS p99",
    )


class KeySummary:
    """A Bloom filter over fact keys, stored as a Parquet table of 64-bit words so it need not fit on one machine.

    Each key sets five bits of one word. At four keys per word, the false positive rate is about 0.5%.
    """

    KEYS_PER_WORD = 4
    _BITS = " | ".join(
        f"shiftleft(1L, int(shiftright(xxhash64(key_hash), {6 * index}) & 63))"
        for index in range(5)
    )

    def __init__(self, spark: SparkSession, path: str):
        self._words = spark.read.schema(
            "word bigint, bits bigint, word_count bigint"
        ).parquet(path)
        first_row = self._words.select("word_count").first()
        self._word_count = first_row.word_count if first_row else 1

    @classmethod
    def write(cls, stored_facts: DataFrame, path: str) -> "KeySummary":
        word_count = max(1, math.ceil(stored_facts.count() / cls.KEYS_PER_WORD))
        words = aggregate(
            cls._locate(stored_facts, word_count), ["word"], "bit_or(key_bits) AS bits"
        )
        words.selectExpr("*", f"{word_count}L AS word_count").write.parquet(path)
        return cls(stored_facts.sparkSession, path)

    def mark(self, facts: DataFrame) -> DataFrame:
        """Add ``maybe_stored``, which is false only for facts whose key is definitely new."""
        words = Lookup(
            self._words.select("word", "bits"),
            row_count=self._word_count,
            size=24 * self._word_count,
        )
        return join_lookup(
            self._locate(facts, self._word_count), words, ["word"], "left"
        ).selectExpr(*facts.columns, "(bits & key_bits) <=> key_bits AS maybe_stored")

    @classmethod
    def _locate(cls, facts: DataFrame, word_count: int) -> DataFrame:
        hashed = facts.selectExpr("*", f"{KEY_HASH} AS key_hash")
        return hashed.selectExpr(
            "*", f"pmod(key_hash, {word_count}L) AS word", f"{cls._BITS} AS key_bits"
        )
