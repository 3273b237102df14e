"""Scratch storage for intermediate results that must survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from skyferry.sources.filesystem import Folder

_temporary_scratch: ContextVar[str | None] = ContextVar(
    "temporary_scratch", default=None
)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may do without the setting."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _get_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    temp_dir = tempfile.mkdtemp(prefix="skyferry-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    parent = _temporary_scratch.get() or get_scratch_dir(spark).rstrip("/")
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect scratch paths to a temp subdirectory that is deleted on exit. Consume results inside the block."""
    scratch_dir = Folder(spark, get_scratch_dir(spark))
    with scratch_dir.workbench() as name:
        token = _temporary_scratch.set(scratch_dir / name)
        try:
            yield
        finally:
            _temporary_scratch.reset(token)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame. Use for results that several downstream steps read in full."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to Parquet and read it back. Use for large results that downstream steps read selectively."""
    spark = df.sparkSession
    path = scratch_path(spark, "rows")
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path)
