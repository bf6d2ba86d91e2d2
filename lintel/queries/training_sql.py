"""Evaluation metrics for the regional baselines in DuckDB SQL."""

from lintel.layouts import REGION_LEVELS
from lintel.queries.features_sql import MATRIX_CTES
from lintel.queries.shared_sql import r2, rmse

_WINDOWS = {
    **{level: f"PARTITION BY {level}" for level in REGION_LEVELS},
    "overall": "",
}
_PREDICTED = "coalesce(own_mean, overall_mean)"

REGIONAL_BASELINE_METRICS = MATRIX_CTES + " UNION ALL ".join(f"""
    SELECT '{baseline}' AS baseline, count(*) AS test_rows,
        count(*) FILTER (own_mean IS NULL AND '{baseline}' <> 'overall') AS fallback_rows,
        {rmse("actual_price", _PREDICTED)} AS rmse, {r2("actual_price", _PREDICTED)} AS r2
    FROM (
        SELECT *, avg(actual_price) FILTER (split = 'train') OVER ({window}) AS own_mean,
            avg(actual_price) FILTER (split = 'train') OVER () AS overall_mean
        FROM complete)
    WHERE split = 'test'""" for baseline, window in _WINDOWS.items())
