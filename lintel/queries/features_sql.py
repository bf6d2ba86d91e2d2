"""DuckDB reference queries for the feature engineering jobs."""

from lintel.plans.features import NUMERIC_FEATURES
from lintel.queries.shared_sql import LAND_SQFT

_SPLIT_HASH = "('0x' || md5('42:' || property_id)[:8])::BIGINT"
_SPLIT = f"CASE WHEN {_SPLIT_HASH} < 0.2 * 2 ** 32 THEN 'test' ELSE 'train' END"


def _with_features(table: str) -> str:
    return f"""(
    SELECT *, ln(1.0 + living_space) AS living_space_log,
        ln(1 + land_space_sqft) AS land_space_sqft_log,
        living_space / bedroom_number AS living_space_per_bedroom
    FROM (
        SELECT * REPLACE (
                CASE WHEN living_space < 0 THEN 0 ELSE living_space END AS living_space,
                CASE WHEN bedroom_number = 0 THEN 1 ELSE bedroom_number END AS bedroom_number),
            {LAND_SQFT} AS land_space_sqft
        FROM {table}))"""


def _over_train(agg_expr: str) -> str:
    return f"{agg_expr} FILTER (split = 'train') OVER ()"


def _capped(name: str) -> str:
    return f"least({name}, {_over_train(f'quantile_cont({name}::DOUBLE, 0.95)')}) AS {name}"


def _z_score(name: str) -> str:
    minimum, maximum, mean, stddev = (
        _over_train(f"{agg_func}({name})")
        for agg_func in ("min", "max", "avg", "stddev_pop")
    )
    return f"CASE WHEN {minimum} = {maximum} THEN 0 ELSE ({name} - {mean}) / {stddev} END AS {name}"


MATRIX_CTES = f"""
WITH gold AS (
    SELECT *, quantile_cont(price::DOUBLE, 0.95) OVER () AS price_cap,
        least(price, price_cap) AS actual_price, ln(1 + actual_price) AS log_price,
        {_SPLIT} AS split
    FROM homes WHERE bedroom_number <> 0
), labelled AS {_with_features("gold")},
complete AS (SELECT * FROM labelled WHERE land_space_sqft IS NOT NULL),
matrix AS (
    SELECT property_id, split, actual_price, log_price, {", ".join(map(_capped, NUMERIC_FEATURES))}
    FROM complete)
"""

FEATURES_WITHOUT_CLUSTER = f"""
{MATRIX_CTES}
SELECT property_id, actual_price AS price, log_price, latitude, longitude, bedroom_number,
    bathroom_number, living_space, land_space_sqft, living_space_log, land_space_sqft_log,
    living_space_per_bedroom,
    (dense_rank() OVER (ORDER BY property_type) - 1)::INTEGER AS type_index,
    (dense_rank() OVER (ORDER BY state) - 1)::INTEGER AS state_index
FROM labelled
"""

TRAIN_TEST_SPLIT = f"""
SELECT property_id, price, {_SPLIT} AS split,
    CASE WHEN split = 'train' THEN {_SPLIT_HASH} % 3 END::INTEGER AS fold
FROM homes
"""

MODEL_MATRIX = f"{MATRIX_CTES} SELECT * FROM matrix"

STANDARD_SCALE = f"""
{MATRIX_CTES} SELECT property_id, split, {", ".join(map(_z_score, NUMERIC_FEATURES))} FROM matrix
"""

PRICE_CAP_EFFECT = f"""
{MATRIX_CTES}
SELECT state, price_cap, count(*) AS home_count,
    count(*) FILTER (price > price_cap) AS capped_count,
    avg(price) AS avg_price, avg(actual_price) AS avg_capped_price
FROM gold GROUP BY ALL
"""

ONE_HOT_REQUESTS = """
SELECT request_id,
    list_transform(types, lambda t: (t IS NOT DISTINCT FROM property_type)::INTEGER)
        AS type_indicators,
    list_transform(states, lambda s: (s IS NOT DISTINCT FROM state)::INTEGER) AS state_indicators
FROM (
    SELECT DISTINCT request_id, property_type, state,
        (SELECT coalesce(list_sort(list(DISTINCT property_type)), []) FROM homes) AS types,
        (SELECT coalesce(list_sort(list(DISTINCT state)), []) FROM homes) AS states
    FROM valuation_requests)
"""

REQUESTS = _with_features("(SELECT DISTINCT * FROM valuation_requests)")

REQUEST_FEATURE_DRIFT = f"{MATRIX_CTES}, requests AS {REQUESTS} " + " UNION ALL ".join(
    f"""
    SELECT *, (request_mean - train_mean) / nullif(train_deviation, 0) AS mean_shift FROM (
        SELECT *,
            (SELECT count(*) - count({name}) FROM requests) AS missing_count,
            (SELECT count({name}) FROM requests) AS value_count,
            (SELECT count(*) FROM requests WHERE {name} > cap) AS above_cap,
            (SELECT avg(least({name}, cap)) FROM requests WHERE {name} IS NOT NULL) AS request_mean
        FROM (
            SELECT '{name}' AS feature,
                (SELECT quantile_cont({name}::DOUBLE, 0.95) FROM complete WHERE split = 'train')
                    AS cap,
                avg({name}) AS train_mean, stddev_pop({name}) AS train_deviation
            FROM matrix WHERE split = 'train'))""" for name in NUMERIC_FEATURES
)
