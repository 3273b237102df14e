"""Tests that each pipeline stage transforms the previous stage's output. The toxic examples are synthetic."""

import random

import corpus_pipeline
from skyferry.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    create_df,
    sort_rows,
    generate_words,
)

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def write_tables(spark, data_dir, documents, labels, benchmark):
    create_df(spark, documents, DOCUMENT_SCHEMA).write.parquet(
        str(data_dir / "documents.parquet")
    )
    create_df(spark, labels, "doc_id long, toxic int").write.parquet(
        str(data_dir / "labels.parquet")
    )
    create_df(spark, benchmark, "item_id long, text string").write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return str(data_dir)


def test_removes_toxic_duplicate_and_contaminated_documents_before_sharding(
    spark, tmp_path
):
    rng = random.Random(13)
    texts = [generate_words(rng, 120, 300) for _ in range(130)]
    benchmark_words = generate_words(rng, 20)
    clean = [
        (i, " ".join(words), rng.choice(["web", "web", None]))
        for i, words in enumerate(texts[:100])
    ]
    clean += [
        *((200 + i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "no id", None),
    ]
    toxic = [
        (100 + i, " ".join([*words, "nincompoop"]), "web")
        for i, words in enumerate(texts[100:120])
    ]
    duplicates = [
        clean[0],
        (300, clean[1][1], "web"),
        (301, " ".join(apply_random_edits(rng, texts[2], 1)), "web"),
    ]
    contaminated = [(400, " ".join(texts[120] + benchmark_words), "web")]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(115)]
    data_dir = write_tables(
        spark,
        tmp_path,
        clean + toxic + duplicates + contaminated,
        labels,
        [(1, " ".join(benchmark_words)), (2, None)],
    )

    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    input_dtypes = documents_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, data_dir))
        stage_outputs[name] = sort_rows(
            documents_df.select("doc_id", "text", "source").collect()
        )
        assert documents_df.dtypes == input_dtypes or name == "sharding"
    assert stage_outputs["toxicity"] == sort_rows(clean + duplicates + contaminated)
    assert stage_outputs["jaccard_join"] == sort_rows(clean + contaminated)
    assert stage_outputs["decontamination"] == sort_rows(clean)
    assert set(stage_outputs["mixing"]) < set(clean) and len(
        set(stage_outputs["mixing"])
    ) < len(stage_outputs["mixing"])
    assert stage_outputs["sharding"] == stage_outputs["mixing"]
    assert documents_df.select("shard", "slot").distinct().count() == len(
        stage_outputs["mixing"]
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [], [])).collect()
        == []
    )
