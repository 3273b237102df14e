"""Handling of source files that have differing schemas or are unreadable. All data and corruption are synthetic."""

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyferry.operators.stages import compare_spools_with_source
from skyferry.queries.staging import write_spools
from skyferry.queries.streams import stream_normalize_rows
from skyferry.sources.isolation import bisect_failures
from skyferry.sources.scratch import checkpoint

TABLES = [
    f"{model}_{station}"
    for model in ("KORVIK1", "VELDA1")
    for station in (800001, 800002, 800003)
]


def truncate_file(path):
    path.write_bytes(path.read_bytes()[:-20])


def clear_file(path):
    path.write_bytes(b"")


def corrupt_last_column(path):
    """Corrupt the last column's first data page, leaving the schema and all other columns readable."""
    row_group = pq.ParquetFile(path).metadata.row_group(0)
    chunk = row_group.column(row_group.num_columns - 1)
    content = bytearray(path.read_bytes())
    content[chunk.data_page_offset : chunk.data_page_offset + 12] = b"\xff" * 12
    path.write_bytes(content)


def test_bisect_failures_bounds_attempts_and_returns_each_valid_input_once(spark):
    attempts = []

    def process_batch(batch):
        attempts.append(batch)
        return spark._jvm.java.lang.Math.floorDiv(1, int({300, 700}.isdisjoint(batch)))

    succeeded, failed = bisect_failures(
        [range(1024)],
        process_batch,
        lambda cause: "by zero" in cause.getMessage(),
        at_once=4,
    )
    assert sorted(number for batch, _ in succeeded for number in batch) == sorted(
        {*range(1024)} - {300, 700}
    )
    assert failed == [
        (number, "java.lang.ArithmeticException: / by zero") for number in (300, 700)
    ]
    assert len(attempts) <= 1 + 2 * 2 * 10
