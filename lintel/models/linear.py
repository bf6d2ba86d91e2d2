"""Ordinary least squares: one model over a whole table, or a simple regression per group."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, regr_intercept, regr_r2, regr_slope, when

from lintel.models.inputs import FeatureSpec


@dataclass(frozen=True)
class LinearModel:
    """A fitted linear model and its feature columns."""

    model: LinearRegressionModel
    inputs: FeatureSpec

    def estimate(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the model's prediction as ``output_col``."""
        scored_df = self.model.transform(self.inputs.with_vector(df))
        return scored_df.select(*df.columns, col("prediction").alias(output_col))


def fit_linear(train_df: DataFrame, inputs: FeatureSpec, label_col: str) -> LinearModel:
    """Fit an unregularized linear model with an intercept in one pass, using the normal equations.

    Collinear features make the equations singular. MLlib then falls back to an iterative solver
    without rescanning the data; the tight tolerance is for that case.
    """
    estimator = LinearRegression(
        labelCol=label_col, solver="normal", maxIter=10_000, tol=1e-14
    )
    return LinearModel(estimator.fit(inputs.with_vector(train_df)), inputs)


def fit_lines(
    df: DataFrame, group_cols: Sequence[str], x: Column, y: Column
) -> DataFrame:
    """Regress ``y`` on ``x`` per group, giving ``row_count``, ``slope``, ``intercept`` and ``r2``.

    If ``x`` is constant in a group, the last three are null. If ``y`` is constant, ``r2`` is null.
    """
    x_varies = F.min("x") < F.max("x")
    y_varies = F.min("y") < F.max("y")
    slope = when(y_varies, regr_slope("y", "x")).otherwise(0.0)
    intercept = when(y_varies, regr_intercept("y", "x")).otherwise(F.min("y"))
    return (
        df.select(*group_cols, x.alias("x"), y.alias("y"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("row_count"),
            when(x_varies, slope).alias("slope"),
            when(x_varies, intercept).alias("intercept"),
            when(x_varies & y_varies, regr_r2("y", "x")).alias("r2"),
        )
    )
