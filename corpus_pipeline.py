"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the directory of auxiliary tables. All stages except
the last preserve the input columns, regardless of their names, and empty input produces empty output.
No stage truncates long texts.

    spark-submit --conf spark.checkpoint.dir=<shared dir> corpus_pipeline.py <input dir> <output dir>
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from skyferry.llm.decontamination import drop_contaminated
from skyferry.llm.frames import PassthroughColumns
from skyferry.llm.jaccard import drop_near_duplicates
from skyferry.llm.mixing import mix_sources
from skyferry.llm.queries import NUM_SHARDS, read_table, toxicity_lexicon
from skyferry.llm.sharding import assign_shards, write_shards
from skyferry.llm.toxicity import drop_toxic
from skyferry.session import build_session
from skyferry.sources.scratch import scratch_path, temporary_scratch


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.5, using a lexicon trained on the labels in ``sf_dir``.

    Null and empty texts are kept, long texts are scored in full, and duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, toxicity_lexicon(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents by Jaccard similarity (5-word shingles, threshold 0.8) and keep one lowest-id row per cluster.

    Rows with no words or a null id are not clustered and are always kept. Long texts are compared in full.
    """
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with 13-grams from the benchmark.

    Null and empty texts are kept, long texts are scanned in full, and duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents so that each source is weighted by the square root of its size.

    Null counts as its own source. Texts are never truncated; null, empty and duplicate texts are sampled as usual.
    """
    passthrough = PassthroughColumns(docs)
    mixed_df = mix_sources(
        docs.select(*passthrough.hidden(), "doc_id", "text", "source"), temperature=2.0
    )
    return mixed_df.select(*passthrough.restored())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add size, shard and slot columns. Identical texts share a shard, and each duplicate gets its own slot.

    Null text is treated as empty, and a group larger than the average shard size gets a dedicated shard.
    """
    return assign_shards(docs, shards=NUM_SHARDS)


STAGES = [
    ("toxicity", remove_toxic),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
    ("sharding", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared scratch directory.

    A stage's temporary tables are deleted when it finishes. Intermediate results are deleted after the last stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_path = scratch_path(spark, "shards")
    with temporary_scratch(spark):
        paths = [*(scratch_path(spark, name) for name, _ in STAGES[:-1]), output_path]
        for (_, stage), path in zip(STAGES, paths, strict=True):
            with temporary_scratch(spark):
                result = stage(spark, docs, sf_dir)
                result.write.parquet(path)
            docs = spark.read.schema(result.schema).parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a folder's documents into training shards."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    arguments = parser.parse_args()
    write_shards(
        run(build_session("corpus-pipeline"), arguments.tables), arguments.output
    )
