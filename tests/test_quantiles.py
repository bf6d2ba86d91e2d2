"""Test exact quantiles against a sort-based reference implementation."""

import math
from fractions import Fraction

import numpy as np
import pytest

from lintel.operators import quantiles
from tests.support import table

PROBABILITIES = [0, 0.07, 0.25, 0.5, 0.95, 1]
RNG = np.random.default_rng(11)
SAMPLES = {
    "one": [4.0],
    "hundred": np.arange(100.0),
    "wide": RNG.standard_cauchy(700) * 1e200,
    "tiny": RNG.normal(size=700) * 1e-30,
    "crowded": 1e9 + RNG.random(700) ** 8,
    "ties": [*[2.0] * 400, *(2 + RNG.normal(size=300) * 1e-9), -0.0, 0.0],
}


def observed(values, p):
    return sorted(values)[max(math.ceil(Fraction(str(p)) * len(values)), 1) - 1]


@pytest.fixture(params=[quantiles.MAX_ROWS_TO_RANK, 3], ids=["ranked", "subdivided"])
def either_bucket_size(request, monkeypatch):
    monkeypatch.setattr(quantiles, "MAX_ROWS_TO_RANK", request.param)


@pytest.mark.usefixtures("either_bucket_size")
def test_exact_quantiles_match_reference(spark):
    padding = [None, math.nan] * 400
    rows = zip(*[[*values, *padding][:800] for values in SAMPLES.values()], strict=True)
    df = table(spark, ", ".join(f"{name} double" for name in SAMPLES), list(rows))
    actual = quantiles.exact_quantiles(df, list(SAMPLES), PROBABILITIES)
    for name, values in SAMPLES.items():
        assert actual[name].count == len(values)
        for p in PROBABILITIES:
            assert actual[name].observed[p] == observed(values, p)
            assert math.isclose(
                actual[name].interpolated[p], np.quantile(values, p), rel_tol=1e-12
            )


@pytest.mark.usefixtures("either_bucket_size")
def test_group_quantiles_match_reference(spark):
    rows = [(name, value) for name, values in SAMPLES.items() for value in values]
    df = table(
        spark, "name string, value double", [*rows, (None, 1.0), ("no values", None)]
    )
    quantile_specs = {
        f"q{index}": ("value", p) for index, p in enumerate(PROBABILITIES)
    }
    rows = quantiles.group_quantiles(df, ["name"], quantile_specs).collect()
    actual = {name: values for name, *values in rows}
    assert actual == {
        name: [observed(v, p) for p in PROBABILITIES] for name, v in SAMPLES.items()
    }


def test_weights_are_equivalent_to_repeated_rows(spark):
    weighted_df = table(spark, "value int, times long", [(1, 6), (2, 1), (9, 3)])
    actual = quantiles.exact_quantiles(
        weighted_df, ["value"], [0.6, 0.7], weight="times"
    )["value"]
    assert (actual.count, actual.observed) == (10, {0.6: 1, 0.7: 2})


@pytest.mark.parametrize("rank_error", [0, 0.01])
def test_quantiles_are_null_when_all_values_are_missing(spark, rank_error):
    df = table(spark, "value double", [None, math.nan])
    assert quantiles.discrete_quantiles(df, ["value"], [0.5], rank_error) == {
        "value": [None]
    }


def test_exact_quantiles_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        quantiles.exact_quantiles(spark.range(3), ["id"], [95])


@pytest.mark.parametrize("parts", [1, 7, 1024])
def test_quantile_bin_edges_match_reference(spark, parts):
    values = sorted([*[2.5] * 300, *[(n * 37 % 601) / 9e4 for n in range(600)]])
    expected = sorted(
        {values[-(-part * 900 // parts) - 1] for part in range(1, parts + 1)}
    )
    df = table(spark, "a double, b double", [(value, None) for value in values])
    assert quantiles.quantile_bin_edges(df, ["a", "b"], parts) == [expected, []]


@pytest.mark.usefixtures("either_bucket_size")
@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
def test_value_spanning_multiple_bin_edges_is_counted_once(
    spark, monkeypatch, broadcast_bytes
):
    original_histogram = quantiles._histogram
    row_counts = []

    def spy_on_histogram(values, *args):
        row_counts.append(values.count())
        return original_histogram(values, *args)

    monkeypatch.setattr(quantiles, "_histogram", spy_on_histogram)
    monkeypatch.setattr("lintel.operators.lookup.MAX_BROADCAST_BYTES", broadcast_bytes)
    df = table(spark, "a double", [2.5] * 90 + [2.5 + 1e-9] * 10)
    assert quantiles.quantile_bin_edges(df, ["a"], 50) == [[2.5, 2.5 + 1e-9]]
    assert row_counts == [100, 100]
