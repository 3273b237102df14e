"""Backfill a streaming job from static tables by simulating incremental arrival."""

from pyspark.sql import DataFrame

from skyferry.functions.sql import join_with_commas, quoted
from skyferry.sources.scratch import scratch_path
from skyferry.streaming.job import StreamJob


def replay(job: StreamJob, *dfs: DataFrame, num_batches: int = 2) -> DataFrame:
    """Split the inputs into batches, run the job to completion after each batch, and return its result.

    Lines from the same file stay in one batch. Other rows are assigned by row hash, which simulates late data.
    """
    spark = job.spark
    input_dirs = [scratch_path(spark, "inbox") for _ in dfs]
    for batch_index in range(num_batches):
        streams = []
        for df, input_dir in zip(dfs, input_dirs, strict=True):
            hash_key = (
                "file_path"
                if "file_path" in df.columns
                else join_with_commas(map(quoted, df.columns))
            )
            df.where(
                f"pmod(xxhash64({hash_key}), {num_batches}) = {batch_index}"
            ).write.mode("append").parquet(input_dir)
            streams.append(spark.readStream.schema(df.schema).parquet(input_dir))
        job.start(*streams).awaitTermination()
    return job.result()
