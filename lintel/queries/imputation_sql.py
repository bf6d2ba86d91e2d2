"""DuckDB reference queries for the imputation jobs."""

from lintel.layouts import COORDINATES, SIZES
from lintel.queries.imputation import CLEANING_FILLS
from lintel.queries.shared_sql import LAND_SQFT, LAND_UNIT, number

_NUMERIC_CASTS = ", ".join(
    f"{number(name)} AS {name}" for name in (*COORDINATES, *SIZES, "land_space")
)
MEASURES_CTE = f"WITH measures AS (SELECT * REPLACE ({_NUMERIC_CASTS}) FROM listings)"

IMPUTE_COORDINATES = f"""
{MEASURES_CTE}
SELECT property_id, postcode,
    coalesce(m.latitude, lat) AS latitude, coalesce(m.longitude, lon) AS longitude,
    m.latitude IS NULL AND lat IS NOT NULL AS latitude_filled,
    m.longitude IS NULL AND lon IS NOT NULL AS longitude_filled
FROM measures m LEFT JOIN (
    SELECT postcode, avg(latitude) AS lat, avg(longitude) AS lon FROM measures GROUP BY ALL
) USING (postcode)
"""

IMPUTE_BEDROOMS = f"""
{MEASURES_CTE}
SELECT property_id, living_space, coalesce(m.bedroom_number, mean) AS bedroom_number,
    m.bedroom_number IS NULL AND mean IS NOT NULL AS filled
FROM measures m LEFT JOIN (
    SELECT living_space, round(avg(bedroom_number)) AS mean FROM measures GROUP BY ALL
) USING (living_space)
"""

IMPUTE_LIVING_SPACE = f"""
{MEASURES_CTE}
SELECT property_id, bedroom_number, bathroom_number, coalesce(m.living_space, mean) AS living_space,
    m.living_space IS NULL AND mean IS NOT NULL AS filled
FROM measures m LEFT JOIN (
    SELECT bedroom_number, bathroom_number, avg(living_space) AS mean FROM measures GROUP BY ALL
) USING (bedroom_number, bathroom_number)
"""

STANDARDIZE_LAND_AREA = f"""
{MEASURES_CTE}
SELECT *, {LAND_SQFT} AS land_space_sqft, ln(1 + land_space_sqft) AS land_space_sqft_log FROM (
    SELECT property_id, property_type, coalesce(land_space, 0) AS land_space,
        {LAND_UNIT} AS land_space_unit
    FROM measures)
"""

IMPUTE_LAND_PRICE_MEDIAN = """
SELECT property_id, property_type, coalesce(own, median) AS price_per_land_space_unit,
    own IS NULL AND median IS NOT NULL AS filled
FROM (
    SELECT *, quantile_disc(own, 0.5) OVER (PARTITION BY property_type) AS median
    FROM (SELECT *, price / nullif(land_space, 0) AS own FROM homes))
"""

IMPUTATION_BACKTEST = MEASURES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, count(*) AS known_rows, count(miss) AS tested_rows,
        avg(abs(miss)) AS mae, sqrt(avg(miss * miss)) AS rmse
    FROM (
        SELECT (
            SELECT {"round" if rounded else ""}(avg(donor.{column})) FROM measures donor
            WHERE donor.property_id <> m.property_id
                AND {" AND ".join(f"donor.{key} = m.{key}" for key in group_keys)}
        ) - {column} AS miss
        FROM measures m WHERE {column} IS NOT NULL)"""
    for column, group_keys, rounded in CLEANING_FILLS
)
