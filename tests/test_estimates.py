"""Validate queries with no exact SQL equivalent against brute-force results and held-out data."""

import numpy as np
import pandas as pd
import pytest

from skyferry.operators.diff import estimate_mismatch_rate
from skyferry.operators.normalize import Normalization
from skyferry.operators.regression import DEW_POINT, TEMPERATURE_CORRECTION, Model
from skyferry.operators.sketches import KeySummary, estimate_cardinalities
from skyferry.operators.suspects import rank_suspect_series
from skyferry.queries import estimation, store, verification
from skyferry.queries.statements import build_statement
from skyferry.schemas import SOURCE_ROW_SCHEMA, STORED_FACT_SCHEMA
from skyferry.sources.archive import Archive
from tests.building import create_df, collect_tuples
from tests.comparison import assert_same_rows, connect_duckdb, run_reference_query
from tests.odd_rows import build_fact, build_source_row


def test_cardinality_estimates_are_within_tolerance_and_ignore_duplicates(
    spark, larger_data_dir
):
    estimates_df = store.approx_store_cardinality(spark, larger_data_dir)
    exact_counts = connect_duckdb(larger_data_dir).sql(
        f"""SELECT dataprovider, namespace,
                   count(*), count(DISTINCT fact_key), count(DISTINCT (placename, reference_time))
            FROM ({build_statement("keyed_store")}) GROUP BY ALL ORDER BY ALL"""
    )
    for estimated, exact in zip(
        collect_tuples(estimates_df), exact_counts.fetchall(), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3:] == pytest.approx(exact[3:], rel=0.03, abs=1)
    stored_df = Archive(spark, larger_data_dir)["stored_facts"]
    estimates_with_duplicates_df = estimate_cardinalities(
        stored_df.union(stored_df).repartition(5)
    )
    assert_same_rows(
        estimates_with_duplicates_df.drop("row_count"), estimates_df.drop("row_count")
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, larger_data_dir):
    groups = connect_duckdb(larger_data_dir).sql(
        """SELECT dataprovider, value_parameter, level_parameter, level_from, list(value ORDER BY value)
           FROM stored_facts WHERE namespace = '1,2,3' GROUP BY ALL"""
    )
    values_by_group = {group[:4]: group[4] for group in groups.fetchall()}
    estimates = store.approx_value_quantiles(spark, larger_data_dir).collect()
    assert len(estimates) == len(values_by_group)
    for estimate in estimates:
        values = values_by_group[estimate[:4]]
        assert estimate[4:7] == (len(values), values[0], values[-1])
        for probability, quantile in zip((0.01, 0.5, 0.99), estimate[7:], strict=True):
            assert (
                quantile
                in values[
                    max(0, int((probability - 0.005) * len(values)) - 1) : int(
                        (probability + 0.005) * len(values)
                    )
                    + 1
                ]
            )


def test_key_summary_has_no_false_negatives_and_few_false_positives(
    spark, larger_data_dir
):
    ground_truth = connect_duckdb(larger_data_dir).sql(
        f"""SELECT file_path, line_no, found IS NOT NULL AS is_stored FROM ({build_statement("staged_facts")})
            LEFT JOIN (SELECT DISTINCT fact_key, 1 AS found FROM ({build_statement("keyed_store")})) USING (fact_key)"""
    )
    results_pdf = (
        store.approx_already_stored(spark, larger_data_dir)
        .toPandas()
        .merge(ground_truth.df(), how="outer", validate="1:1")
    )
    assert results_pdf.is_stored.any() and not results_pdf.isna().any(axis=None)
    assert results_pdf[results_pdf.is_stored].maybe_stored.all()
    assert results_pdf[~results_pdf.is_stored].maybe_stored.mean() < 0.012


def test_reloaded_key_summary_distinguishes_null_levels(spark, tmp_path):
    KeySummary.write(
        create_df(
            spark,
            STORED_FACT_SCHEMA,
            [build_fact(1.0, level_from=None), build_fact(2.0, level_to=0.0)],
        ),
        str(tmp_path / "keys"),
    )
    probe_df = create_df(
        spark,
        STORED_FACT_SCHEMA,
        [
            build_fact(1.0, level_from=None),
            build_fact(2.0, level_to=-0.0),
            build_fact(3.0, level_to=None),
        ],
    )
    flagged_df = KeySummary(spark, str(tmp_path / "keys")).mark(probe_df)
    assert collect_tuples(flagged_df, "value", "maybe_stored") == [
        (1.0, True),
        (2.0, True),
        (3.0, False),
    ]


def test_mismatch_rate_is_exact_when_sample_covers_all_rows(spark, data_dir):
    estimate_df = verification.estimate_mismatch_rate(spark, data_dir)
    assert_same_rows(
        estimate_df.drop("sample_size"),
        run_reference_query("true_mismatch_rates", data_dir),
    )


def test_sampled_mismatch_rate_is_within_tolerance_and_deterministic(
    spark, larger_data_dir
):
    archive = Archive(spark, larger_data_dir)
    normalization = Normalization(archive.source, archive.catalogs)
    first, second = (
        estimate_mismatch_rate(normalization, archive["stored_facts"], 3000).toArrow()
        for _ in range(2)
    )
    assert_same_rows(first, second)
    rates_pdf = first.to_pandas().merge(
        run_reference_query("true_mismatch_rates", larger_data_dir).to_pandas(),
        on="dataprovider",
    )
    assert (rates_pdf.expected_count_x == rates_pdf.expected_count_y).all()
    assert (rates_pdf.sample_size < rates_pdf.expected_count_x).any()
    assert (rates_pdf.mismatch_rate_x - rates_pdf.mismatch_rate_y).abs().max() < 0.03


def naive_clip_outliers(values: list[float]) -> tuple:
    inliers, iterations = np.array(values), 0
    while (
        iterations < 10
        and inliers.min() < inliers.max()
        and (
            is_outlier := np.abs(inliers - inliers.mean())
            > 4 * inliers.std() * (1 + 1e-12)
        ).any()
    ):
        inliers = inliers[~is_outlier]
        iterations = iterations + 1
    return (
        iterations,
        len(inliers),
        len(values) - len(inliers),
        inliers.mean(),
        inliers.min(),
        inliers.max(),
    )


def test_clip_outliers_matches_brute_force(spark, larger_data_dir):
    groups = connect_duckdb(larger_data_dir).sql(
        """SELECT value_parameter, level_parameter, level_from, list(value)
           FROM stored_facts WHERE namespace = '1,2,3' GROUP BY ALL"""
    )
    expected = {
        group[:3]: pytest.approx(naive_clip_outliers(group[3]))
        for group in groups.fetchall()
    }
    assert {
        row[:3]: row[3:]
        for row in store.clip_outliers(spark, larger_data_dir).collect()
    } == expected


@pytest.mark.parametrize(
    ("query", "target", "condition", "features"),
    [
        (
            estimation.fit_temperature_correction,
            "tt_k",
            "niva IS NULL AND ff BETWEEN 0 AND 150",
            ["tt", "ff"],
        ),
        (
            estimation.impute_dew_point,
            "td",
            "table_name IN (SELECT table_name FROM source_columns WHERE column_name = 'TD')",
            ["tt", "uu", "n"],
        ),
    ],
)
def test_model_outperforms_linear_baseline_on_held_out_days(
    spark, larger_data_dir, query, target, condition, features
):
    rows = connect_duckdb(larger_data_dir).sql(
        f"""SELECT DISTINCT * FROM ({build_statement("timed_rows")})
            WHERE valid_time IS NOT NULL AND tt BETWEEN -100 AND 100 AND {condition}"""
    )
    rows = rows.df().assign(one=1.0)
    rows[["uu", "n"]] = rows[["uu", "n"]].where(
        lambda percent: (percent >= 0) & (percent <= 100), 75
    )
    labelled_pdf = rows[rows[target].between(-100, 100)]
    train_pdf = labelled_pdf[labelled_pdf.dag % 3 != 0]
    test_pdf = labelled_pdf[labelled_pdf.dag % 3 == 0]
    baseline = (
        test_pdf[["one", *features]]
        @ np.linalg.lstsq(train_pdf[["one", *features]], train_pdf[target])[0]
    )
    if target == "td":
        baseline = np.minimum(baseline, test_pdf.tt)

    predictions_pdf = query(spark, larger_data_dir).toPandas()
    scored_pdf = predictions_pdf[predictions_pdf[target].between(-100, 100)]
    assert (len(predictions_pdf), len(scored_pdf)) == (
        len(rows) - len(train_pdf),
        len(test_pdf),
    )
    assert np.isfinite(predictions_pdf.predicted).all()
    assert target != "td" or (predictions_pdf.predicted <= predictions_pdf.tt).all()
    assert ((scored_pdf.predicted - scored_pdf[target]) ** 2).mean() < (
        (baseline - test_pdf[target]) ** 2
    ).mean()


@pytest.mark.parametrize("task", [TEMPERATURE_CORRECTION, DEW_POINT])
def test_model_without_training_rows_predicts_raw_temperature(spark, task):
    source_df = create_df(
        spark,
        SOURCE_ROW_SCHEMA,
        [build_source_row("A_1", 2001, 1, 3, 0, 0, tt=4.5, ff=1.0, tt_k=9.0, td=1.0)],
    )
    assert collect_tuples(
        Model.fit(task, source_df).predict(source_df), "predicted"
    ) == [(4.5,)]


def test_model_save_and_load_preserves_predictions(spark, tmp_path):
    source_df = create_df(
        spark,
        SOURCE_ROW_SCHEMA,
        [
            build_source_row(
                f"A_{day % 2}", 2001, 1, day, 0, 0, tt=day, ff=2, tt_k=2 * day + day % 2
            )
            for day in range(1, 29)
        ],
    )
    model = Model.fit(TEMPERATURE_CORRECTION, source_df)
    model.save(str(tmp_path))
    assert model.weights["temperature"] == pytest.approx(1, abs=0.02)
    assert_same_rows(
        Model.load(spark, TEMPERATURE_CORRECTION, str(tmp_path)).predict(source_df),
        model.predict(source_df),
    )


def test_series_with_injected_faults_rank_highest(spark, catalogs):
    rng = np.random.default_rng(1)
    timestamps = pd.date_range("2001-05-01", periods=60, freq="3h").to_pydatetime()
    temperatures = 280 + 4 * np.sin(np.arange(len(timestamps)) / 5)
    places = [str(number) for number in range(1, 9)]
    injected_errors = {("a", "1"): [-273.15], ("b", "2"): [0, 0], ("c", "3"): [0.5]}
    bias_by_provider = {"a": -1.2, "b": 0.9, "c": -0.4, "d": 0.3}
    facts = [
        build_fact(
            value + bias + error + rng.normal(0, 0.5),
            timestamp,
            dataprovider=provider,
            placename=place,
        )
        for provider, bias in bias_by_provider.items()
        for place in places
        for timestamp, value in zip(timestamps, temperatures, strict=True)
        for error in injected_errors.get((provider, place), [0])
    ]
    stations_df = spark.sql(
        "SELECT string(id) AS synop, NULL AS fromtime, 61D AS lat, 11D AS lon, NULL AS geom FROM range(1, 8)"
    )
    ranked_df = rank_suspect_series(
        create_df(spark, STORED_FACT_SCHEMA, facts), catalogs.with_stations(stations_df)
    )
    assert collect_tuples(ranked_df, "rank") == [(rank,) for rank in range(1, 33)]
    assert collect_tuples(
        ranked_df.where("rank <= 3"), "dataprovider", "placename", "suspicion"
    ) == [
        ("a", "1", "wrong_unit"),
        ("b", "2", "loaded_twice"),
        ("c", "3", "shifted"),
    ]


@pytest.mark.parametrize("every", [1, 2])
def test_detects_full_or_partial_value_shift_from_zero_rainfall_hours(
    spark, catalogs, every
):
    rng = np.random.default_rng(2)
    timestamps = pd.date_range("2001-05-01", periods=30, freq="3h").to_pydatetime()
    facts = []
    for place in map(str, range(1, 21)):
        rain = rng.uniform(0.01, 8, len(timestamps)).round(2)
        # Places 2 (always raining) and 3 (never raining) are valid controls; only place 1 is shifted.
        rain[: {"2": 0, "3": len(timestamps)}.get(place, 14)] = 0
        rain[::every] += 2 * (place == "1")
        series = {"rain": rain, "warmth": rng.normal(280, 3, len(timestamps)).round(2)}
        facts += [
            build_fact(value, timestamp, placename=place, value_parameter=parameter)
            for parameter, values in series.items()
            for timestamp, value in zip(timestamps, values, strict=True)
        ]
    ranked_df = rank_suspect_series(
        create_df(spark, STORED_FACT_SCHEMA, facts), catalogs
    )
    top_suspects_df = ranked_df.where("rank <= 2 OR suspicion IS NOT NULL")
    assert collect_tuples(
        top_suspects_df, "rank", "placename", "value_parameter", "suspicion"
    ) == [
        (1, "1", "rain", "shifted"),
        (2, "1", "warmth", None),
    ]


def test_suspect_series_correlate_with_source_mismatches(spark, larger_data_dir):
    ground_truth = connect_duckdb(larger_data_dir).sql(
        f"""SELECT * EXCLUDE (namespace, reference_time, valid_from, valid_to, problem), year(valid_from) AS valid_year,
                   avg((problem IS NOT NULL)::INT) > 0.5 AS faulty
            FROM (SELECT fact_key.*, problem FROM ({build_statement("key_problems")})
                  WHERE expected_count > 0 AND fact_count > 0)
            GROUP BY ALL"""
    )
    series_pdf = (
        store.detect_suspect_loads(spark, larger_data_dir)
        .toPandas()
        .merge(ground_truth.df())
    )
    faulty_scores = series_pdf[series_pdf.faulty].score.to_numpy()
    valid_scores = series_pdf[~series_pdf.faulty].score.to_numpy()
    assert (faulty_scores[:, None] > valid_scores).mean() > 0.8
    assert series_pdf[series_pdf.suspicion.notna()].faulty.mean() > 0.7
