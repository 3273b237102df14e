"""Every query with a reference SQL statement must match its result, including on edge-case rows."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from skyferry.queries.index import all_queries
from skyferry.queries.statements import has_statement
from skyferry.settings import BROADCAST_BYTES, ROWS_PER_TASK
from tests.comparison import assert_same_rows, run_reference_query

QUERIES = {name: query for name, query in all_queries().items() if has_statement(name)}

# Together, these queries cover every strategy for splitting a key, group or file.
FILE_SPLITTING_QUERIES = [
    "read_load_files",
    "write_load_files",
    "preview_samples",
    "repair_store",
]


def run_queries_concurrently(spark, data_dir, query_names):
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda name: QUERIES[name](spark, data_dir).toArrow(), name
            )
            for name in query_names
        }


def get_selected_query_names(request, test_name):
    module_items = (item for item in request.session.items if item.path == request.path)
    return [
        item.callspec.params["name"]
        for item in module_items
        if item.originalname == test_name
    ]


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_queries_concurrently(
        spark,
        data_dir,
        get_selected_query_names(request, "test_query_gives_the_stated_result"),
    )


@pytest.fixture(scope="module")
def split_results(request, spark, data_dir):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "0")
    session.conf.set(ROWS_PER_TASK, "7")
    return run_queries_concurrently(
        session,
        data_dir,
        get_selected_query_names(
            request, "test_result_is_the_same_when_everything_counts_as_large"
        ),
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_gives_the_stated_result(name, results, data_dir):
    expected = run_reference_query(name, data_dir)
    assert expected.num_rows
    assert_same_rows(results[name].result(), expected)


@pytest.mark.parametrize("name", FILE_SPLITTING_QUERIES)
def test_result_is_the_same_when_everything_counts_as_large(
    name, split_results, data_dir
):
    assert_same_rows(split_results[name].result(), run_reference_query(name, data_dir))


@pytest.mark.parametrize(
    "other",
    [
        {"a": ["x", None], "b": [1.0, 2.001]},
        {"a": ["x", ""], "b": [1.0, 2.0]},
        {"a": ["x"], "b": [1.0]},
        {"a": ["x", None], "b": [1, 2]},
    ],
)
def test_assert_same_rows_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table({"a": ["x", None], "b": [1.0, 2.0]}), pa.table(other))
