"""DuckDB reference queries that fully recompute the results of the incremental jobs."""

from lintel.queries.shared_sql import RUN_AT, whole_number

_VERSIONS = f"""
WITH versions AS (
    SELECT * REPLACE (CASE WHEN {RUN_AT} IS NOT NULL THEN run_date END AS run_date)
    FROM (SELECT 0 AS delivery_no, * FROM listings UNION ALL BY NAME FROM listing_updates))
"""

_NEWEST_FIRST = ", ".join(
    f"{name} DESC NULLS LAST"
    for name in (
        "run_date",
        "update_id",
        "price",
        "property_status",
        "state",
        "city",
        "postcode",
    )
)

LISTING_UPSERT = f"""
{_VERSIONS}
SELECT property_id, update_id, run_date, price, property_status, state, city, postcode
FROM versions QUALIFY row_number() OVER (PARTITION BY property_id ORDER BY {_NEWEST_FIRST}) = 1
"""

INCREMENTAL_REGIONAL_AVERAGES = f"""
{_VERSIONS}, newest AS (
    SELECT upto, price, postcode, city, state
    FROM (SELECT 0 AS upto UNION SELECT delivery_no FROM listing_updates)
    JOIN versions ON delivery_no <= upto
    QUALIFY row_number() OVER (PARTITION BY upto, property_id ORDER BY {_NEWEST_FIRST}) = 1
), counted AS (
    SELECT * REPLACE (
        {whole_number("price")} AS price, {whole_number("postcode")}::VARCHAR AS postcode)
    FROM newest)
SELECT upto AS delivery_no, region_level, region, count(*) AS property_count,
    avg(price) AS avg_price
FROM (UNPIVOT counted ON postcode, city, state INTO NAME region_level VALUE region)
WHERE price >= 5000 GROUP BY ALL
"""

LISTING_PRICE_HISTORY = f"""
{_VERSIONS}, observations AS (
    SELECT * FROM (SELECT * REPLACE ({whole_number("price")} AS price) FROM versions)
    WHERE price >= 5000 AND run_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY property_id, run_date ORDER BY update_id DESC NULLS LAST, price DESC) = 1
), openings AS (
    SELECT * FROM observations
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY property_id ORDER BY run_date))
SELECT property_id, row_number() OVER w::INTEGER AS spell_no, price, run_date AS valid_from,
    lead(run_date) OVER w AS valid_to, price - lag(price) OVER w AS price_change
FROM openings WINDOW w AS (PARTITION BY property_id ORDER BY run_date)
"""
