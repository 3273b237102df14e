"""Impute temperatures that are missing from the archive."""

from pyspark.sql import DataFrame, SparkSession

from skyferry.operators.columns import add_source_prefix
from skyferry.operators.regression import (
    DEW_POINT,
    TEMPERATURE_CORRECTION,
    Model,
    RegressionTask,
    filter_correctable_rows,
    filter_dew_point_rows,
)
from skyferry.queries.workspace import Workspace
from skyferry.sources.scratch import checkpoint


def fit_temperature_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of corrected temperature on raw model output, and predict missing and held-out values."""
    workspace = Workspace(spark, data_dir)
    output_columns = ["table_name", "valid_time", "prog", "tt", "tt_k"]
    rows = filter_correctable_rows(
        add_source_prefix(workspace["forecast_rows"])
    ).selectExpr(*output_columns, "dag", "ff")
    return _fit_and_predict(workspace, TEMPERATURE_CORRECTION, rows).selectExpr(
        *output_columns, "predicted"
    )


def impute_dew_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regression of dew point on the other columns, and predict missing and held-out values."""
    workspace = Workspace(spark, data_dir)
    output_columns = ["table_name", "valid_time", "prog", "niva", "tt", "td"]
    rows = filter_dew_point_rows(
        add_source_prefix(workspace["forecast_rows"]), workspace["source_columns"]
    ).selectExpr(*output_columns, "dag", "uu", "n")
    return _fit_and_predict(workspace, DEW_POINT, rows).selectExpr(
        *output_columns, "predicted"
    )


def _fit_and_predict(
    workspace: Workspace, task: RegressionTask, rows: DataFrame
) -> DataFrame:
    """Fit and save the model, report its error on held-out days, and return predictions for all non-training rows."""
    rows = checkpoint(rows)
    model = Model.fit(task, rows)
    model.save(f"{workspace.output}/model")
    predictions = model.predict(rows.where(f"NOT {task.is_training}"))
    workspace.reports.write("held_out_error", model.errors(predictions))
    return predictions
