"""Stage reconciliation passes on valid data and detects each injected error. All rows and files are synthetic."""

from skyferry.functions.names import MODEL
from skyferry.operators import stages
from skyferry.operators.lookup import Lookup
from skyferry.operators.slices import filter_by_year_range
from skyferry.plans.replay import Replay
from skyferry.schemas import (
    FACT_SCHEMA,
    SOURCE_COLUMN_SCHEMA,
    SOURCE_ROW_SCHEMA,
    STORED_FACT_SCHEMA,
)
from skyferry.sources.archive import Archive
from skyferry.sources.load_files import LoadFiles
from skyferry.sources.spools import (
    validate_spools,
    spool_path_expr,
    spools_to_source_rows,
    write_spools,
)
from skyferry.sources.text_reader import LineTable, TextFolder
from tests.building import create_df, collect_tuples
from tests.odd_rows import KEY_COLUMNS, build_fact, build_source_row


def test_spools_reconcile_with_source_when_level_is_seventh_column(
    spark, catalogs, tmp_path
):
    table_name = "VELDA2_800001"
    folder = TextFolder(spark, str(tmp_path), "out")
    rows = [
        build_source_row(table_name, 2001, 1, day, 6, 6, tt=1.005, niva=850)
        for day in (3, 4, 5)
    ]
    columns_df = create_df(
        spark,
        SOURCE_COLUMN_SCHEMA,
        [
            (table_name, *column)
            for column in enumerate(f"{KEY_COLUMNS} TT NIVA".split(), 1)
        ],
    )
    write_spools(
        folder,
        create_df(spark, SOURCE_ROW_SCHEMA, rows),
        columns_df,
        spool_path_expr(MODEL),
    )
    lines_df = folder.read_lines()
    spooled_df = spools_to_source_rows(
        lines_df, Lookup.of(validate_spools(lines_df, catalogs))
    )
    for source_rows, expected_counts in [
        (rows, (3, 0, 0)),
        ([rows[0], rows[1] | {"tt": 2.0}], (1, 1, 1)),
    ]:
        comparison_df = stages.compare_spools_with_source(
            spooled_df, create_df(spark, SOURCE_ROW_SCHEMA, source_rows)
        )
        assert collect_tuples(
            comparison_df, "same_lines", "changed_lines", "unknown_lines"
        ) == [expected_counts]


def test_fact_matches_any_stored_row_with_same_key_and_value(spark):
    staged_rows = [
        build_fact(280.123456),
        build_fact(-5.0),
        build_fact(0.0),
        build_fact(1.0, placename="2"),
    ]
    facts_df = create_df(spark, FACT_SCHEMA, staged_rows).selectExpr(
        "*", "'load/a' AS file_path"
    )
    for stored_rows, expected_counts in [
        (staged_rows, (4, 0, 0)),
        ([build_fact(280.1235), build_fact(5.0), build_fact(0.0)], (2, 1, 1)),
    ]:
        comparison_df = stages.compare_load_files_with_store(
            facts_df, create_df(spark, STORED_FACT_SCHEMA, stored_rows)
        )
        assert collect_tuples(
            comparison_df, "same_count", "changed_count", "missing_count"
        ) == [expected_counts]


def test_initial_load_of_full_archive_has_no_mismatches(
    spark, larger_data_dir, store, reports
):
    archive = Archive(spark, larger_data_dir)
    Replay(
        LineTable(archive["load_lines"]), archive.catalogs, store, reports
    ).all_models()
    facts_df = LoadFiles.staged(archive["load_lines"], archive.catalogs.models).facts()
    comparison_df = stages.compare_load_files_with_store(facts_df, store.read())
    assert collect_tuples(
        comparison_df, "sum(same_count)", "sum(changed_count)", "sum(missing_count)"
    ) == [(facts_df.count(), 0, 0)]


def test_sibling_model_facts_do_not_mark_table_as_loaded(spark):
    facts_by_table = {
        "SURFACE_1": [build_fact(1.0)],
        "UPPER_1": [
            build_fact(
                1.0,
                level_parameter="pressure surface",
                level_from=85000.0,
                level_to=85000.0,
            )
        ],
        "SURFACE_2": [
            build_fact(1.0, placename="2"),
            build_fact(1.0, placename="2", value_parameter="wind strength"),
        ],
    }
    labelled_facts = [
        fact | {"table_name": name}
        for name in facts_by_table
        for fact in facts_by_table[name]
    ]
    validation_schema = {
        "table_name": "string",
        "file_path": "string",
        "status": "string",
        "row_count": "bigint",
    }
    status_df = stages.summarize_load_status(
        create_df(
            spark,
            validation_schema,
            [(name, None, "accepted", 1) for name in facts_by_table],
        ),
        create_df(spark, validation_schema, []),
        create_df(spark, validation_schema, []),
        create_df(spark, {"table_name": "string", **FACT_SCHEMA}, labelled_facts),
        create_df(
            spark, STORED_FACT_SCHEMA, [build_fact(1.0), build_fact(1.0, placename="2")]
        ),
    )
    assert collect_tuples(status_df, "table_name", "stored_count", "stage") == [
        ("SURFACE_1", 1, "loaded"),
        ("SURFACE_2", 1, "partly_loaded"),
        ("UPPER_1", 0, "waiting"),
    ]


def test_year_range_filter_is_pushed_down(archive, capsys):
    filter_by_year_range(archive["stored_facts"], 2001, 2001).explain("formatted")
    (pushed_filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert "GreaterThanOrEqual(valid_from,2001-01-01T00:00)" in pushed_filters
    assert "LessThanOrEqual(reference_time,2001-12-31T23:00)" in pushed_filters
