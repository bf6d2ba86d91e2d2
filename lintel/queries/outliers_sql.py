"""DuckDB reference queries for the outlier detection jobs."""

from lintel.queries.shared_sql import number, build_typed_sql

SIZE_BOUNDS_CTES = f"""
WITH sizes AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, property_id,
        bedroom_number, bathroom_number, living_space
    FROM {build_typed_sql("listings")}
    WHERE bedroom_number IS NOT NULL AND bathroom_number IS NOT NULL AND living_space IS NOT NULL
), stacked AS (
    UNPIVOT sizes ON bedroom_number, bathroom_number, living_space INTO NAME column_name VALUE size
), fenced AS (
    SELECT *, q1 - 1.5 * (q3::DOUBLE - q1) AS lower_fence,
        q3 + 1.5 * (q3::DOUBLE - q1) AS upper_fence
    FROM stacked JOIN (
        SELECT column_name, quantile_disc(size, 0.25) AS q1, quantile_disc(size, 0.75) AS q3
        FROM stacked GROUP BY ALL
    ) USING (column_name)
), kept AS (
    SELECT * FROM sizes
    WHERE row_id NOT IN (
        SELECT row_id FROM fenced WHERE size NOT BETWEEN lower_fence AND upper_fence)
)
"""

OUTLIER_FENCES = f"""
{SIZE_BOUNDS_CTES}
SELECT column_name, q1, q3, lower_fence, upper_fence,
    count(*) FILTER (size < lower_fence) AS rows_below,
    count(*) FILTER (size > upper_fence) AS rows_above,
    (SELECT count(*) FROM kept) AS rows_kept
FROM (VALUES ('bedroom_number'), ('bathroom_number'), ('living_space')) AS names(column_name)
LEFT JOIN fenced USING (column_name)
GROUP BY column_name, q1, q3, lower_fence, upper_fence
"""

SEGMENT_PRICE_OUTLIERS = """
WITH priced AS (SELECT *, price / living_space AS price_per_sqft FROM homes WHERE living_space > 0),
segments AS (
    SELECT state, property_type,
        quantile_disc(price_per_sqft, 0.25) AS q1, quantile_disc(price_per_sqft, 0.75) AS q3
    FROM priced GROUP BY ALL)
SELECT property_id, state, property_type, price_per_sqft,
    q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
    CASE WHEN price_per_sqft < lower_fence THEN 'low' ELSE 'high' END AS side
FROM priced JOIN segments USING (state, property_type)
WHERE price_per_sqft NOT BETWEEN lower_fence AND upper_fence
"""

MISPLACED_COORDINATES = f"""
WITH places AS (
    SELECT property_id, postcode, {number("latitude")} AS latitude,
        {number("longitude")} AS longitude
    FROM listings
), centred AS (
    SELECT *, quantile_disc(latitude, 0.5) OVER w AS median_latitude,
        quantile_disc(longitude, 0.5) OVER w AS median_longitude
    FROM places WHERE postcode IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
    WINDOW w AS (PARTITION BY postcode))
SELECT *,
    sqrt((latitude - median_latitude) ** 2 + (longitude - median_longitude) ** 2)
        AS distance_degrees
FROM centred WHERE distance_degrees > 1
"""
