"""DuckDB reference queries for the enrichment and market analysis jobs."""

from lintel.layouts import REGION_LEVELS


def build_gold_sql(silver_table: str) -> str:
    """Return SQL that builds the gold table from a table with the silver schema."""
    return f"""
    SELECT *,
        coalesce(price / nullif(land_space, 0), 0) AS price_per_land_space_unit,
        coalesce(price / nullif(living_space, 0), 0) AS price_per_sqft_living_space,
        price / bedroom_number AS price_per_bedroom,
        avg(price) OVER (PARTITION BY postcode) AS avg_price_by_postcode,
        avg(price) OVER (PARTITION BY city) AS avg_price_by_city,
        avg(price) OVER (PARTITION BY state) AS avg_price_by_state
    FROM {silver_table} QUALIFY bedroom_number <> 0
    """


GOLD_ENRICH = build_gold_sql("homes")

GOLD_PUBLISH_BY_STATE = f"""
SELECT state, count(*) AS row_count, count(DISTINCT postcode) AS postcode_count,
    sum(price)::BIGINT AS price_total, max(avg_price_by_state) AS avg_price_by_state
FROM ({GOLD_ENRICH}) GROUP BY state
"""

REGIONAL_PRICE_AVERAGES = " UNION ALL ".join(f"""
    SELECT '{level}' AS region_level, {level}::VARCHAR AS region, count(*) AS home_count,
        avg(price) AS avg_price
    FROM homes GROUP BY {level}""" for level in REGION_LEVELS)

POOLED_CITY_NAMES = """
SELECT city, state, state_count, home_count, avg_price, pooled_avg_price,
    pooled_avg_price / avg_price AS pooled_ratio
FROM (SELECT city, state, count(*) AS home_count, avg(price) AS avg_price FROM homes GROUP BY ALL)
JOIN (
    SELECT city, count(DISTINCT state)::INTEGER AS state_count, avg(price) AS pooled_avg_price
    FROM homes GROUP BY city
) USING (city)
WHERE state_count > 1
"""

UNIT_PRICE_MEDIANS = """
SELECT state, property_type, count(*) AS home_count,
    quantile_disc(price / living_space, 0.5) FILTER (living_space > 0) AS median_price_per_sqft,
    quantile_disc(price / bedroom_number, 0.5) FILTER (bedroom_number > 0)
        AS median_price_per_bedroom,
    quantile_disc(price / land, 0.5) FILTER (land > 0) AS median_price_per_land_sqft
FROM (
    SELECT *,
        land_space * CASE land_space_unit WHEN 'acres' THEN 43560 WHEN 'sqft' THEN 1 END AS land
    FROM homes)
GROUP BY ALL
"""

UNDERPRICED_HOMES = """
WITH compared AS (
    SELECT state, property_id, postcode, price / living_space AS price_per_sqft,
        sum(price) OVER w / sum(living_space) OVER w AS postcode_price_per_sqft,
        price_per_sqft / postcode_price_per_sqft AS price_ratio
    FROM homes WHERE living_space > 0 WINDOW w AS (PARTITION BY postcode)
), properties AS (
    SELECT * FROM compared
    QUALIFY row_number() OVER (PARTITION BY state, property_id ORDER BY price_ratio, postcode) = 1)
SELECT state,
    row_number() OVER (PARTITION BY state ORDER BY price_ratio, property_id)::INTEGER AS place,
    * EXCLUDE (state)
FROM properties QUALIFY place <= 10
"""

CITY_PRICE_CURVES = """
SELECT state, city, home_count,
    CASE WHEN sizes = 1 THEN NULL WHEN prices = 1 THEN 0 ELSE xy / xx END AS slope,
    mean_y - slope * mean_x AS intercept,
    CASE WHEN sizes > 1 AND prices > 1 THEN xy * xy / (xx * yy) END AS r2
FROM (
    SELECT state, city, count(*) AS home_count, count(DISTINCT x) AS sizes,
        count(DISTINCT y) AS prices, avg(x) AS mean_x, avg(y) AS mean_y,
        var_pop(x) AS xx, var_pop(y) AS yy, covar_pop(x, y) AS xy
    FROM (
        SELECT *, ln(1.0 + living_space) AS x, ln(1.0 + price) AS y
        FROM homes WHERE living_space > 0)
    GROUP BY ALL)
"""
