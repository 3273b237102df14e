"""Only files of models with the matching columns are scanned for new parameters. Test data is synthetic."""

from skyferry.plans.parameters import migrate_parameters
from skyferry.schemas import PARAMETER_SCHEMA, SOURCE_COLUMN_SCHEMA, SOURCE_ROW_SCHEMA
from skyferry.sources.archive import SourceCopy
from skyferry.sources.text_reader import TextFolder
from tests.building import create_df, read_committed_files, collect_tuples
from tests.metering import metered
from tests.odd_rows import KEY_COLUMNS, build_source_row

SNOW_DEPTH_PARAMETER = ("SN", "mm", "snow depth", None, "metres over ground", 0.0, "m")
SURFACE = "VELDA1_800001"
UPPER_AIR = "VELDA2_800001"


def build_source_copy(spark, columns_by_table, rows):
    columns = [
        (table, *column)
        for table, extra_columns in columns_by_table.items()
        for column in enumerate(f"{KEY_COLUMNS} {extra_columns}".split(), 1)
    ]
    return SourceCopy(
        create_df(spark, SOURCE_ROW_SCHEMA | {"sn": "double"}, rows),
        create_df(spark, SOURCE_COLUMN_SCHEMA, columns),
    )


def count_load_file_lines(spark, staging_dir):
    return sorted(
        text.count("\n")
        for text in read_committed_files(
            TextFolder(spark, str(staging_dir / "load"), "load")
        ).values()
    )


def test_files_of_unaffected_models_are_written_but_not_rescanned(
    spark, catalogs, store, reports, tmp_path
):
    surface_rows = [
        build_source_row(SURFACE, 2001, 1, 3, 6, 6, tt=float(i)) for i in range(5_000)
    ]
    snow_depth_rows = [
        build_source_row(UPPER_AIR, 2001, 1, 3, 6, 6, niva=None, sn=depth)
        for depth in (120.0, 120.0, 500.0, None)
    ]
    source = build_source_copy(
        spark, {SURFACE: "TT", UPPER_AIR: "NIVA SN"}, surface_rows + snow_depth_rows
    )
    with metered(spark) as metrics:
        facts_df = migrate_parameters(
            source,
            catalogs,
            create_df(spark, PARAMETER_SCHEMA, [SNOW_DEPTH_PARAMETER]),
            str(tmp_path),
            store,
            reports,
        )
    expected = [(UPPER_AIR, None, depth, True) for depth in (0.12, 0.5)]
    assert (
        collect_tuples(facts_df, "table_name", "level_from", "value", "added")
        == expected
    )
    assert count_load_file_lines(spark, tmp_path) == [3, 5_001]
    # Each spool file is read twice: once for validation and once for conversion.
    assert metrics["read"] < 3 * len(surface_rows)


def test_parameter_missing_from_all_tables_adds_no_facts(
    spark, catalogs, store, reports, tmp_path
):
    source = build_source_copy(
        spark, {SURFACE: "TT"}, [build_source_row(SURFACE, 2001, 1, 3, 6, 6, tt=1.0)]
    )
    facts_df = migrate_parameters(
        source,
        catalogs,
        create_df(spark, PARAMETER_SCHEMA, [SNOW_DEPTH_PARAMETER]),
        str(tmp_path),
        store,
        reports,
    )
    assert facts_df.isEmpty() and store.read().isEmpty()
    assert count_load_file_lines(spark, tmp_path) == [2]
