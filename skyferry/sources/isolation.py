"""Failure isolation for batch reads, so that one unreadable input does not fail the others."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from skyferry.functions.sql import string_array

# Summary of each non-empty table in a fetch. A table may appear once per input.
TABLE_SUMMARY_SCHEMA = {
    "table_name": "string",
    "row_count": "bigint",
    "read_columns": "array<string>",
}
READ_FAILURE_SCHEMA = {
    "table_name": "string",
    "input": "string",
    "error_text": "string",
}

SPARK_ERRORS = (Py4JJavaError, PySparkException)

_MAX_MESSAGE_LENGTH = 1000


class SourceError(OSError):
    """Raised when a job requires the entire source but part of it is unreadable."""


class ReadFailure(NamedTuple):
    """An unreadable ``input`` (a file or database table). ``table_name`` is None if the table is unknown."""

    table_name: str | None
    input: str
    error_text: str


@dataclass(frozen=True)
class FetchResult:
    """The ``rows`` read successfully, their summary (``contents``, in ``TABLE_SUMMARY_SCHEMA``) and any failures."""

    rows: DataFrame
    contents: DataFrame
    failures: Sequence[ReadFailure] = ()


def with_read_columns(row_counts: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Build ``TABLE_SUMMARY_SCHEMA`` rows from the row counts of tables that were all read with the same columns."""
    return row_counts.selectExpr(
        "table_name",
        "row_count",
        f"{string_array(map(str.upper, columns))} AS read_columns",
    )


def bisect_failures[Input, Result](
    batches: Iterable[Sequence[Input]],
    process_batch: Callable[[Sequence[Input]], Result],
    is_input_error: Callable[[JavaObject], bool],
    at_once: int = 1,
) -> tuple[list[tuple[Sequence[Input], Result]], list[tuple[Input, str]]]:
    """Process each batch, bisecting and retrying failed ones until every input succeeds or fails in isolation.

    Returns the successful batches with their results, and the failed inputs with their error messages. For ``n``
    inputs, each bad input adds at most ``2 * log2(n)`` attempts; nothing is retried if all are good. An error is
    attributed to the inputs only if a cause matches ``is_input_error``. Others, such as cluster loss, are re-raised.
    """
    succeeded, failed = [], []
    pending = [batch for batch in batches if batch]
    with ThreadPoolExecutor(at_once) as pool:
        while pending:
            running = [
                (batch, pool.submit(copy_context().run, process_batch, batch))
                for batch in pending
            ]
            pending = []
            for batch, future in running:
                try:
                    succeeded.append((batch, future.result()))
                except SPARK_ERRORS as error:
                    if (
                        message := _get_root_cause_message(error, is_input_error)
                    ) is None:
                        pool.shutdown(cancel_futures=True)
                        raise
                    if midpoint := len(batch) // 2:
                        pending += [batch[:midpoint], batch[midpoint:]]
                    else:
                        failed.append((batch[0], message))
    return succeeded, failed


def _get_root_cause_message(
    error: Py4JJavaError | PySparkException,
    is_input_error: Callable[[JavaObject], bool],
) -> str | None:
    """Return the root cause's message if any cause matches ``is_input_error``, otherwise None."""
    causes = list(_iter_causes(error))
    return (
        causes[-1].toString().splitlines()[0][:_MAX_MESSAGE_LENGTH]
        if any(map(is_input_error, causes))
        else None
    )


def _iter_causes(error: Py4JJavaError | PySparkException) -> Iterator[JavaObject]:
    cause = (
        error.java_exception
        if isinstance(error, Py4JJavaError)
        else getattr(error, "_origin", None)
    )
    while cause is not None:
        yield cause
        cause = cause.getCause()
