"""DuckDB reference queries for the individual pipeline steps."""

from lintel.layouts import LISTING_COLUMNS, SILVER_COLUMNS, UNUSED_COLUMNS
from lintel.models.evaluation import MODEL_NAMES
from lintel.queries.features_sql import REQUESTS
from lintel.queries.imputation_sql import MEASURES_CTE
from lintel.queries.ingest_sql import BRONZE_INGEST
from lintel.queries.outliers_sql import SIZE_BOUNDS_CTES
from lintel.queries.scores_sql import SCORE_CTES
from lintel.queries.shared_sql import SINGLE_HOME, r2, rmse, build_typed_sql

_USED_COLUMNS = f"* EXCLUDE ({', '.join(UNUSED_COLUMNS)})"

CSV_SCAN = f"SELECT {_USED_COLUMNS} FROM ({BRONZE_INGEST})"

VERIFY_WRITE = f"""
SELECT count(*) AS row_count, {len(SILVER_COLUMNS)} AS column_count, count(*) AS rows_written
FROM homes
"""

TABLE_SHAPE = f"SELECT count(*) AS row_count, {len(LISTING_COLUMNS)} AS column_count FROM listings"

PREVIEW = "SELECT * FROM homes ORDER BY ALL NULLS FIRST LIMIT 5"

EXCLUDE_VALUES = f"SELECT {_USED_COLUMNS} FROM listings WHERE {SINGLE_HOME}"

REQUIRE_NOT_NULL = """
SELECT property_id, postcode, city, state FROM listings
WHERE postcode IS NOT NULL AND city IS NOT NULL AND state IS NOT NULL
"""

DROP_MISSING = """
SELECT score_id, actual_price, log_hgb, log_rf, log_gbt FROM score_log
WHERE NOT (isnan(actual_price) OR isnan(log_hgb) OR isnan(log_rf) OR isnan(log_gbt))
"""

QUANTILE_TRIM = f"""
SELECT property_id, price FROM {build_typed_sql("listings")}
QUALIFY price BETWEEN 5000 AND quantile_disc(price, 0.95) OVER ()
"""

IQR_FILTER = f"{SIZE_BOUNDS_CTES} SELECT * EXCLUDE (row_id) FROM kept"

GROUP_MEANS = f"""
{MEASURES_CTE}
SELECT postcode, avg(latitude) AS mean_latitude, avg(longitude) AS mean_longitude
FROM measures WHERE postcode IS NOT NULL GROUP BY ALL
"""

GROUP_ROUNDED_MEAN = f"""
{MEASURES_CTE}
SELECT living_space, round(avg(bedroom_number)) AS mean_bedroom_number
FROM measures WHERE living_space IS NOT NULL GROUP BY ALL
"""

GROUP_MEAN_MULTIKEY = f"""
{MEASURES_CTE}
SELECT bedroom_number, bathroom_number, avg(living_space) AS mean_living_space
FROM measures WHERE bedroom_number IS NOT NULL AND bathroom_number IS NOT NULL GROUP BY ALL
"""

UNIT_PRICES = """
SELECT property_id,
    coalesce(price / nullif(land_space, 0), 0) AS price_per_land_space_unit,
    coalesce(price / nullif(living_space, 0), 0) AS price_per_sqft_living_space,
    price / nullif(bedroom_number, 0) AS price_per_bedroom
FROM homes
"""

REQUEST_SIZE_FEATURES = f"""
SELECT request_id, bedroom_number, living_space, land_space_sqft, living_space_log,
    land_space_sqft_log, living_space_per_bedroom
FROM {REQUESTS}
"""

METRICS_REPORT = SCORE_CTES + " UNION ALL ".join(f"""
    SELECT '{model}' AS "Model", {rmse("actual_price", column)} AS "RMSE",
        {r2("actual_price", column)} AS "R2"
    FROM scores""" for column, model in MODEL_NAMES.items())
