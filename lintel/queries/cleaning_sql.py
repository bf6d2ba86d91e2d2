"""DuckDB reference queries for the cleaning jobs, with one CTE per step."""

from lintel.layouts import SILVER_COLUMNS, SIZES
from lintel.queries.shared_sql import (
    LAND_UNIT,
    DEDUPLICATED_UPDATES,
    SINGLE_HOME,
    number,
    truncated,
    whole_number,
)

_STEP_NAMES = (
    "input",
    "type",
    "price",
    "location",
    "coordinates",
    "rooms",
    "living_space",
    "postcode",
    "outliers",
)


def _within_iqr_bounds(name: str) -> str:
    quartile_template = "(quantile_disc({}::DOUBLE, {}) FILTER (teaches) OVER ())"
    q1 = quartile_template.format(name, 0.25)
    q3 = quartile_template.format(name, 0.75)
    return f"{name} BETWEEN {q1} - 1.5 * ({q3} - {q1}) AND {q3} + 1.5 * ({q3} - {q1})"


def build_cleaning_ctes(source_sql: str) -> str:
    """Build CTEs ``step0`` to ``step8``, fitting statistics on rows where ``teaches`` is true."""
    return f"""
    WITH raw AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM ({source_sql})),
    step0 AS MATERIALIZED (
        SELECT * REPLACE (
            {whole_number("price")} AS price, {number("land_space")} AS land_space,
            {number("latitude")} AS latitude, {number("longitude")} AS longitude,
            {", ".join(f"{number(name)} AS {name}" for name in SIZES)})
        FROM raw),
    step1 AS (SELECT * FROM step0 WHERE {SINGLE_HOME}),
    step2 AS (
        SELECT * FROM step1
        WHERE price BETWEEN 5000 AND (SELECT quantile_disc(price, 0.95) FROM step1 WHERE teaches)),
    step3 AS (
        SELECT * FROM step2 WHERE city IS NOT NULL AND state IS NOT NULL AND postcode IS NOT NULL),
    step4 AS (
        SELECT * FROM (
            SELECT * REPLACE (
                coalesce(latitude, avg(latitude) FILTER (teaches) OVER w) AS latitude,
                coalesce(longitude, avg(longitude) FILTER (teaches) OVER w) AS longitude)
            FROM step3 WINDOW w AS (PARTITION BY postcode))
        WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
    step5 AS (
        SELECT * FROM (
            SELECT * REPLACE (coalesce(bedroom_number, round(
                avg(bedroom_number) FILTER (teaches AND living_space IS NOT NULL)
                OVER (PARTITION BY living_space))) AS bedroom_number)
            FROM step4)
        WHERE bedroom_number IS NOT NULL AND bathroom_number IS NOT NULL),
    step6 AS (
        SELECT * FROM (
            SELECT * REPLACE (coalesce(living_space, avg(living_space) FILTER (teaches)
                OVER (PARTITION BY bedroom_number, bathroom_number)) AS living_space)
            FROM step5)
        WHERE living_space IS NOT NULL),
    step7 AS (
        SELECT * FROM (
            SELECT * REPLACE ({whole_number("postcode")} AS postcode,
                {", ".join(f"{truncated(name)} AS {name}" for name in SIZES)})
            FROM step6)
        WHERE postcode IS NOT NULL),
    step8 AS (
        SELECT * REPLACE (coalesce(land_space, 0) AS land_space, {LAND_UNIT} AS land_space_unit)
        FROM step7 QUALIFY {" AND ".join(map(_within_iqr_bounds, SIZES))})
    """


def build_silver_sql(table: str) -> str:
    """Build a query that returns the cleaned rows of a raw table."""
    ctes = build_cleaning_ctes(f"SELECT *, true AS teaches FROM {table}")
    return f"{ctes} SELECT {', '.join(SILVER_COLUMNS)} FROM step8"


_CLEANING_CTES = build_cleaning_ctes("SELECT *, true AS teaches FROM listings")

SILVER_CLEAN = build_silver_sql("listings")

_WITH_UPDATES = f"""
SELECT *, true AS teaches FROM listings UNION ALL BY NAME SELECT *, false AS teaches FROM {DEDUPLICATED_UPDATES}
"""

CLEAN_UPDATES_WITH_SAVED_STATS = f"""
{build_cleaning_ctes(_WITH_UPDATES)}
SELECT update_id, {", ".join(SILVER_COLUMNS)} FROM step8 WHERE NOT teaches
"""

SILVER_REJECTS = _CLEANING_CTES + " UNION ALL ".join(
    f"""
    SELECT property_id, {step} AS step_no, '{name}' AS reason, property_type, price, city, state,
        postcode, latitude, longitude, bedroom_number, bathroom_number, living_space
    FROM raw
    WHERE row_id IN (SELECT row_id FROM step{step - 1} EXCEPT SELECT row_id FROM step{step})"""
    for step, name in enumerate(_STEP_NAMES[1:], start=1)
)

CLEANING_FUNNEL = _CLEANING_CTES + " UNION ALL ".join(f"""
    SELECT {step} AS step_no, '{name}' AS step_name, count(*) AS rows_left,
        (SELECT count(*) FROM step{max(step - 1, 0)}) - count(*) AS rows_lost,
        avg(price) AS avg_price
    FROM step{step}""" for step, name in enumerate(_STEP_NAMES))

CLEANING_EFFECT_BY_STATE = f"""
{_CLEANING_CTES}
SELECT state, count(*) AS raw_rows, count(*) FILTER (kept) AS kept_rows,
    kept_rows / raw_rows AS kept_share,
    count(*) FILTER (kept AND (latitude IS NULL OR longitude IS NULL)) AS filled_coordinates,
    count(*) FILTER (kept AND bedroom_number IS NULL) AS filled_bedrooms,
    count(*) FILTER (kept AND living_space IS NULL) AS filled_living_space,
    count(*) FILTER (kept AND land_space IS NULL) AS filled_land
FROM (SELECT *, row_id IN (SELECT row_id FROM step8) AS kept FROM step0)
GROUP BY state
"""

PLAUSIBLE_PRICE_BY_STATE = f"""
{_CLEANING_CTES} SELECT state, count(*) AS listing_count, avg(price) AS avg_price FROM step3 GROUP BY state
"""
