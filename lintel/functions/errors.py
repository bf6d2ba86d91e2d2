"""Regression metrics as aggregate expressions, so that several can be computed in one pass."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, sqrt, try_divide, var_pop, when


def mean_error(actual: Column, predicted: Column) -> Column:
    """Return the mean error (bias). Positive values indicate overprediction."""
    return avg(predicted - actual)


def mae(actual: Column, predicted: Column) -> Column:
    """Return the mean absolute error."""
    return avg(F.abs(predicted - actual))


def mse(actual: Column, predicted: Column) -> Column:
    """Return the mean squared error."""
    error = predicted - actual
    return avg(error * error)


def rmse(actual: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    return sqrt(mse(actual, predicted))


def variance(value: Column) -> Column:
    """Return the population variance, forced to 0 for constant input to avoid rounding error."""
    return when(F.min(value) == F.max(value), 0.0).otherwise(var_pop(value))


def r2(actual: Column, predicted: Column) -> Column:
    """Return the R-squared score. It can be negative, and is null if ``actual`` is constant."""
    return 1 - try_divide(mse(actual, predicted), variance(actual))
