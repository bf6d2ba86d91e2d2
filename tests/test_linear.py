"""Test least squares against NumPy, including rank-deficient inputs."""

import numpy as np
import pytest
from pyspark.sql.functions import col

from lintel.models.inputs import FeatureSpec
from lintel.models.linear import fit_linear, fit_lines
from tests.support import collect_sorted_rows, table, collect_column


@pytest.mark.parametrize("with_constant", [False, True])
def test_fit_linear_matches_numpy_with_collinear_features(spark, with_constant):
    rng = np.random.default_rng(8)
    state = rng.integers(40, size=2000)
    latitude = 25 + state / 2 + rng.normal(size=2000) / 50
    size = rng.normal(7, 0.4, size=2000)
    y = size + np.sin(state) + latitude / 3 + rng.normal(size=2000) / 5
    redundant = np.full(2000, 2.0) if with_constant else 2 * size
    rows = list(
        zip(
            latitude,
            size,
            redundant,
            state.tolist(),
            (state // 20).tolist(),
            y,
            strict=True,
        )
    )
    homes_df = table(
        spark, "a double, b double, c double, state int, region int, y double", rows
    )

    model = fit_linear(
        homes_df, FeatureSpec(["a", "b", "c"], {"state": 40, "region": 2}), "y"
    )
    design_matrix = np.column_stack([latitude, size, np.eye(40)[state]])
    expected = design_matrix @ np.linalg.lstsq(design_matrix, y)[0]
    actual = collect_column(model.estimate(homes_df, "estimate"), "estimate")
    assert actual == pytest.approx(expected, abs=1e-4)


def test_fit_lines_returns_null_fit_for_constant_x_and_null_r2_for_constant_y(spark):
    points = {
        "flat": [(1, 5), (2, 5)],
        "rising": [(1, 3), (2, 5)],
        "single": [(1, 3), (1, 4)],
    }
    rows = [(name, x, y) for name, pairs in points.items() for x, y in pairs]
    df = table(spark, "name string, x double, y double", rows)
    assert collect_sorted_rows(fit_lines(df, ["name"], col("x"), col("y"))) == [
        ("flat", 2, 0, 5, None),
        ("rising", 2, 2, 1, 1),
        ("single", 2, None, None, None),
    ]
