"""Valuation by comparable homes in DuckDB SQL, using a brute-force nearest-neighbor search."""

COMPARABLE_VALUATIONS = """
WITH candidates AS (
    FROM homes WHERE living_space > 0
    QUALIFY row_number() OVER (
        PARTITION BY property_id ORDER BY price, living_space, latitude, longitude, property_type
    ) = 1
), requests AS (
    SELECT DISTINCT * FROM valuation_requests
), pairs AS (
    SELECT request_id, property_id, c.price / c.living_space AS unit_price,
           r.latitude - c.latitude AS north, r.longitude - c.longitude AS east,
           north * north + east * east AS distance
    FROM requests r JOIN candidates c USING (property_type)
), nearest AS (
    FROM pairs WHERE distance IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY distance, property_id) <= 5
), summed AS (
    SELECT request_id, list(property_id ORDER BY distance, property_id) AS ids,
           sqrt(max(distance)) AS radius_degrees,
           list(unit_price ORDER BY unit_price)[(count(*) + 1) // 2] AS price_per_sqft
    FROM nearest GROUP BY request_id
)
SELECT request_id, coalesce(ids, []) AS comparable_ids, radius_degrees, price_per_sqft,
       if(price_per_sqft > 0 AND living_space > 0, price_per_sqft * living_space, NULL)
           AS estimated_price
FROM requests LEFT JOIN summed USING (request_id)
"""
