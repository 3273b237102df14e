"""Mix sources to target weights by Poisson resampling.

A source's sampling rate is its target output size divided by its input size. Each document's copy count is sampled
from a Poisson distribution with that mean. Sampling is hash-based, so documents are sampled independently, no source
has to be collected into a single task, and task retries are deterministic.
"""

import math
from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    pandas_udf,
    shiftrightunsigned,
    xxhash64,
)

from skyferry.llm.frames import PassthroughColumns, get_shuffle_partitions
from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.relational import aggregate, null_safe_join


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its ``size`` (bytes, plus one per document), target ``share`` and sampling ``rate``.

    Shares are the ``weights`` normalized to sum to one over the sources present; a source without a weight gets zero.
    If ``weights`` is omitted, shares are proportional to ``size ** (1 / temperature)``, which flattens the
    distribution. The expected output size is ``epochs`` times the input size. Null is treated as a regular source.
    """
    if temperature <= 0 or not all(
        0 <= value < math.inf for value in [epochs, *(weights or {}).values()]
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights finite and not negative"
        )
    sizes = aggregate(
        documents,
        ["string(source) AS source"],
        "sum(coalesce(octet_length(text), 0) + 1L) AS size",
    )
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = documents.sparkSession.createDataFrame(
            weight_rows, "source string, weight double"
        )
        weighted = null_safe_join(sizes, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    sources = Lookup.of(
        weighted, "sum(weight) AS total_weight", "sum(size) AS total_size"
    )
    share = col("weight") / (sources.measures["total_weight"] or 1.0)
    rate = share * (epochs * (sources.measures["total_size"] or 0)) / col("size")
    return sources.rows.select(
        "source", "size", share.alias("share"), rate.alias("rate")
    )


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample each row at its source's rate (see ``compute_sampling_rates``) and shuffle the result globally.

    ``copy`` is the zero-based index of each copy of a row. The result is sorted by ``shuffle_key`` within and across
    partitions, and depends only on the rows and the ``seed``. Sampling hashes the id and text, either of which may be
    null, so duplicate rows get the same draw. All columns are preserved, except that the two new ones overwrite any
    of the same name. Texts are never truncated, and empty input produces an empty result.
    """
    rates = compute_sampling_rates(documents, weights, temperature, epochs).where(
        "rate > 0"
    )
    cdf_udf = pandas_udf(
        _build_poisson_cdf_tables, "fewest long, cumulative array<double>"
    )
    cdf_tables = Lookup.of(
        rates.select("source", cdf_udf("rate").alias("table")).select(
            "source", "table.*"
        )
    )

    passthrough = PassthroughColumns(documents)
    df = documents.select(
        *passthrough.hidden(),
        col("source").cast("string"),
        xxhash64(lit(seed), "doc_id", "text").alias("ticket"),
    )
    uniform = f"shiftrightunsigned(ticket, 11) / {2**53}d"
    sampled = join_lookup(df, cdf_tables, ["source"]).withColumn(
        "copies",
        expr(f"fewest + size(filter(cumulative, chance -> chance <= {uniform}))"),
    )
    copies = sampled.selectExpr(
        "*", "explode(if(copies > 0, sequence(0L, copies - 1), array())) AS copy"
    )
    keyed = copies.withColumn(
        "shuffle_key", shiftrightunsigned(xxhash64("ticket", "copy"), 1)
    )

    # Keys are uniform, so their leading bits give balanced range partitions without a global sort's sampling pass.
    num_partitions = get_shuffle_partitions(documents)
    partition_id = expr(
        f"int(shiftright(shiftright(shuffle_key, 32) * {num_partitions}, 31))"
    )
    mixed = keyed.select(*passthrough.restored("copy", "shuffle_key"))
    return mixed.repartitionById(num_partitions, partition_id).sortWithinPartitions(
        "shuffle_key"
    )


def _build_poisson_cdf_tables(rates: pd.Series) -> pd.DataFrame:
    """Return a truncated Poisson CDF for each rate, starting at ``fewest`` copies.

    The omitted tails are too improbable to be sampled with 53 bits of precision.
    """
    cdf_tables = []
    for rate in rates:
        half_width = 9 * math.sqrt(rate) + 20
        counts = range(
            max(0, math.floor(rate - half_width)), math.ceil(rate + half_width)
        )
        pmf = np.exp(
            [count * math.log(rate) - rate - math.lgamma(count + 1) for count in counts]
        )
        cdf_tables.append((counts.start, np.cumsum(pmf) / pmf.sum()))
    return pd.DataFrame(cdf_tables, columns=["fewest", "cumulative"])
