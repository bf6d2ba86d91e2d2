"""DuckDB reference queries for the score evaluation jobs."""

from lintel.queries.shared_sql import r2, rmse

SCORE_CTES = """
WITH priced AS (
    SELECT * REPLACE (CASE WHEN isfinite(actual_price) THEN actual_price END AS actual_price),
        CASE WHEN isfinite(log_hgb) THEN exp(log_hgb) - 1 END AS predicted_hgb,
        CASE WHEN isfinite(log_rf) THEN exp(log_rf) - 1 END AS predicted_rf,
        CASE WHEN isfinite(log_gbt) THEN exp(log_gbt) - 1 END AS predicted_gbt,
        (predicted_rf + predicted_gbt) / 2 AS predicted_ensemble
    FROM (SELECT DISTINCT * FROM score_log)
), scores AS (
    SELECT *, predicted_ensemble - actual_price AS miss FROM priced
    WHERE actual_price + predicted_hgb + predicted_ensemble IS NOT NULL
), by_model AS (
    UNPIVOT scores ON predicted_hgb AS HistGradientBoosting, predicted_rf AS RandomForest,
        predicted_gbt AS TunedGBT, predicted_ensemble AS Ensemble
    INTO NAME model VALUE predicted
)
"""

BLEND_RMSE = rmse("actual_price", "predicted_ensemble")
BLEND_R2 = r2("actual_price", "predicted_ensemble")

BLEND_LOGGED_SCORES = f"""
{SCORE_CTES}
SELECT score_id, property_id, actual_price, predicted_hgb, predicted_rf, predicted_gbt,
    predicted_ensemble
FROM priced
"""

LOGGED_SCORE_METRICS = f"""
{SCORE_CTES}
SELECT model_version, model, count(*) AS score_count,
    {rmse("actual_price", "predicted")} AS rmse, {r2("actual_price", "predicted")} AS r2
FROM by_model GROUP BY ALL
"""

ERROR_BY_SEGMENT = f"""
{SCORE_CTES}
SELECT state, property_type, count(*) AS score_count, avg(miss) AS mean_error,
    avg(abs(miss)) AS mae, {BLEND_RMSE} AS rmse, {BLEND_R2} AS r2
FROM scores GROUP BY ALL
"""

ERROR_BY_PRICE_BAND = f"""
{SCORE_CTES}
SELECT band, count(*) AS score_count,
    min(actual_price) AS min_price, max(actual_price) AS max_price,
    avg(actual_price) AS avg_price, avg(predicted_ensemble) AS avg_predicted, {BLEND_RMSE} AS rmse
FROM (
    SELECT *,
        (1 + 10 * (rank() OVER (ORDER BY actual_price) - 1) // count(*) OVER ())::INTEGER AS band
    FROM scores)
GROUP BY band
"""

_WEIGHTED_BLEND = (
    "(forest_percent / 100 * predicted_rf + (1 - forest_percent / 100) * predicted_gbt)"
)

BLEND_WEIGHT_SEARCH = f"""
{SCORE_CTES}
SELECT *,
    row_number() OVER (PARTITION BY model_version ORDER BY rmse, forest_percent) = 1 AS is_best
FROM (
    SELECT model_version, forest_percent, count(*) AS score_count,
        {rmse("actual_price", _WEIGHTED_BLEND)} AS rmse
    FROM (SELECT *, unnest(range(0, 101, 10))::INTEGER AS forest_percent FROM scores)
    GROUP BY ALL)
"""

WORST_PREDICTIONS = f"""
{SCORE_CTES}
SELECT model_version,
    row_number() OVER (PARTITION BY model_version ORDER BY abs(miss) DESC, score_id)::INTEGER
        AS place,
    score_id, property_id, actual_price, predicted_ensemble, abs(miss) AS abs_error
FROM scores QUALIFY place <= 20
"""
