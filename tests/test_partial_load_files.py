"""Prefiltering load files by parameter reduces parsing while still validating every line."""

from skyferry.schemas import LINE_SCHEMA
from skyferry.sources.load_files import LoadFiles, prefilter_by_parameters
from tests.building import create_df, collect_tuples
from tests.odd_rows import build_text_file_rows


def build_load_line(parameter="old", value="1.5", day="2001-01-31"):
    return "\t".join(
        [value, "1", *[f"{day}T06:00:00+00"] * 3, parameter, "NA", "NA", "NA", ""]
    )


def test_unselected_parameters_are_prefiltered_but_still_affect_file_status(spark):
    # Synthetic edge cases that must be parsed to determine whether they are valid.
    valid_lines = [build_load_line(day="2004-02-29"), build_load_line(value="1.0E300")]
    malformed_lines = [
        build_load_line(day="2001-02-29"),
        build_load_line(day="2001-04-31"),
        build_load_line(day="0000-01-01"),
        build_load_line(value="1.0E999"),
        "x",
    ]
    files = [
        build_text_file_rows(
            f"{i}.load",
            "velda40\t1,2,3\t",
            build_load_line("new"),
            *[build_load_line()] * 20,
            last_line,
        )
        for i, last_line in enumerate(valid_lines + malformed_lines)
    ]
    lines_df = prefilter_by_parameters(
        create_df(spark, LINE_SCHEMA, [row for file in files for row in file]), ["new"]
    )
    assert lines_df.count() == 3 * len(files)
    load_files = LoadFiles(lines_df)
    statuses = [
        status
        for _, status in collect_tuples(load_files.files.rows, "file_path", "status")
    ]
    assert statuses == ["good"] * len(valid_lines) + ["malformed_line"] * len(
        malformed_lines
    )
    assert load_files.facts().where("value_parameter = 'new'").count() == len(
        valid_lines
    )
