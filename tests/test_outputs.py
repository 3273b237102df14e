"""Queries write their reports to the configured output directory."""

import pytest

from skyferry.queries.index import all_queries
from skyferry.settings import OUTPUT_DIR


@pytest.mark.parametrize(
    ("query", "report", "expected_row"),
    [
        ("read_load_files", "rejected_load_files", "reason = 'malformed_line'"),
        ("merge_station_catalog", "unusable_entries", "fromtime IS NULL"),
        (
            "restate_store",
            "refused_entries",
            "file_name = 'levels.txt' AND problem = 'unknown_conversion'",
        ),
        ("impute_dew_point", "held_out_error", "true"),
    ],
)
def test_report_is_written_to_output_dir(
    spark, data_dir, configure, tmp_path, query, report, expected_row
):
    configure(OUTPUT_DIR, tmp_path)
    all_queries()[query](spark, data_dir)
    assert (
        not spark.read.parquet(str(tmp_path / "reports" / report))
        .where(expected_row)
        .isEmpty()
    )
