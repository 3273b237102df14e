"""Regression models that impute temperatures missing from the archive, trained on the rows that have them.

Each model predicts the target's offset from the raw temperature ``tt``. It combines a global least-squares fit
with a per-table mean residual, since much of the error is specific to a forecast model and station.
Every third day of the month is held out from training, so that errors are measured on unseen weather.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from skyferry.operators.lookup import Lookup, join_lookup
from skyferry.operators.normalize import add_time_columns
from skyferry.operators.relational import aggregate

# Shrinkage prior: a table's mean residual gets half weight at this many training rows.
PRIOR_ROWS = 20

# Round coefficients to this many decimals so that floating-point summation order does not affect results.
DECIMALS = 7

_RIDGE = 1e-6


def is_plausible_expr(temperature: str) -> str:
    """Build a predicate that checks that a Celsius temperature is neither null nor a sentinel value."""
    return f"(({temperature} BETWEEN -100 AND 100) IS TRUE)"


@dataclass(frozen=True)
class RegressionTask:
    """A target column, its features as named SQL expressions, and whether predictions are capped at ``tt``."""

    target: str
    features: Mapping[str, str]
    at_most_tt: bool = False

    @property
    def is_training(self) -> str:
        return f"({is_plausible_expr(self.target)} AND dag % 3 != 0)"


TEMPERATURE_CORRECTION = RegressionTask(
    "tt_k", {"temperature": "tt", "wind_speed": "ff"}
)

# Missing percentages are imputed as 75. Cloud cover is a stronger moisture signal when the forecast has no humidity.
DEW_POINT = RegressionTask(
    "td",
    {
        "temperature": "tt",
        "humidity": "IF(uu BETWEEN 0 AND 100, uu - 75, 0)",
        "cloud": "IF(n BETWEEN 0 AND 100, n - 75, 0)",
        "has_humidity": "IF(uu BETWEEN 0 AND 100, 1, 0)",
        "cloud_without_humidity": "IF(uu BETWEEN 0 AND 100, 0, IF(n BETWEEN 0 AND 100, n - 75, 0))",
    },
    at_most_tt=True,
)


def filter_correctable_rows(df: DataFrame) -> DataFrame:
    """Return distinct surface rows with a valid time and a plausible temperature and wind speed."""
    return _filter_valid_rows(df.where("niva IS NULL AND ff BETWEEN 0 AND 150"))


def filter_dew_point_rows(df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return distinct rows with a valid time and a plausible temperature from tables that have a dew point column."""
    tables = Lookup.of(columns_df.where("column_name = 'TD'").select("table_name"))
    return _filter_valid_rows(join_lookup(df, tables, ["table_name"], "semi"))


def _filter_valid_rows(df: DataFrame) -> DataFrame:
    return add_time_columns(df.where(is_plausible_expr("tt")).distinct()).where(
        "valid_time IS NOT NULL"
    )


@dataclass(frozen=True)
class Model:
    """A fitted model. ``weights`` holds the intercept and coefficients; ``biases`` holds table_name and bias."""

    task: RegressionTask
    weights: Mapping[str, float]
    biases: Lookup

    @classmethod
    def fit(cls, task: RegressionTask, df: DataFrame) -> "Model":
        """Fit on the training split of ``df``. If the split is empty, the model predicts ``tt``."""
        train_df = df.where(task.is_training)
        weights = _fit_least_squares(train_df, task.features, f"{task.target} - tt")
        residual_expr = f"{task.target} - ({_linear_predictor_expr(task, weights)})"
        bias_expr = f"round(sum({residual_expr}) / (count(*) + {PRIOR_ROWS}), {DECIMALS}) AS bias"
        return cls(
            task, weights, Lookup.of(aggregate(train_df, ["table_name"], bias_expr))
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add a ``predicted`` column. Tables not seen in training fall back to the global fit."""
        uncapped_expr = (
            f"{_linear_predictor_expr(self.task, self.weights)} + coalesce(bias, 0)"
        )
        prediction_expr = (
            f"least({uncapped_expr}, tt)" if self.task.at_most_tt else uncapped_expr
        )
        return join_lookup(df, self.biases, ["table_name"], "left").selectExpr(
            "* EXCEPT (bias)", f"{prediction_expr} AS predicted"
        )

    def errors(self, predictions_df: DataFrame) -> DataFrame:
        """Return one row of error metrics over the labelled rows, including the baseline RMSE of raw ``tt``."""
        target = self.task.target
        return predictions_df.where(is_plausible_expr(target)).selectExpr(
            "count(*) AS labelled_rows",
            f"sqrt(avg(pow(predicted - {target}, 2))) AS rmse",
            f"avg(predicted - {target}) AS mean_error",
            f"sqrt(avg(pow(tt - {target}, 2))) AS rmse_without_model",
        )

    def save(self, path: str) -> None:
        spark = self.biases.rows.sparkSession
        weight_exprs = (
            f"{weight!r}D AS {name}" for name, weight in self.weights.items()
        )
        spark.range(1, numPartitions=1).selectExpr(*weight_exprs).write.parquet(
            f"{path}/weights"
        )
        self.biases.rows.write.parquet(f"{path}/biases")

    @classmethod
    def load(cls, spark: SparkSession, task: RegressionTask, path: str) -> "Model":
        weights = spark.read.parquet(f"{path}/weights").first().asDict()
        return cls(task, weights, Lookup.of(spark.read.parquet(f"{path}/biases")))


def _linear_predictor_expr(task: RegressionTask, weights: Mapping[str, float]) -> str:
    terms = (
        f"{weights[name]!r}D * {feature}" for name, feature in task.features.items()
    )
    return " + ".join(["tt", f"{weights['intercept']!r}D", *terms])


def _fit_least_squares(
    df: DataFrame, features: Mapping[str, str], target: str
) -> dict[str, float]:
    """Solve the normal equations from aggregated moments. A small ridge penalty gives constant features zero weight."""
    variables = [*features.values(), target]
    indexes = range(len(variables))
    pairs = list(combinations_with_replacement(indexes, 2))
    moments = (
        df.selectExpr(
            *(
                f"double({variable}) AS v{index}"
                for index, variable in enumerate(variables)
            )
        )
        .selectExpr(
            *(f"avg(v{index})" for index in indexes),
            *(f"covar_pop(v{i}, v{j})" for i, j in pairs),
        )
        .first()
    )
    values = np.array([moment or 0.0 for moment in moments])
    means = values[: len(variables)]
    covariance = np.zeros((len(variables), len(variables)))
    for (i, j), value in zip(pairs, values[len(variables) :], strict=True):
        covariance[i, j] = covariance[j, i] = value
    slopes = np.linalg.solve(
        covariance[:-1, :-1] + _RIDGE * np.eye(len(features)), covariance[:-1, -1]
    ).round(DECIMALS)
    intercept = (means[-1] - means[:-1] @ slopes).round(DECIMALS)
    return {
        "intercept": float(intercept),
        **dict(zip(features, slopes.tolist(), strict=True)),
    }
