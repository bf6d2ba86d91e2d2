"""DuckDB SQL equivalents of the streaming jobs' final output tables."""

from lintel.queries.ingest_sql import EXPORT_ROWS
from lintel.queries.scores_sql import BLEND_R2, BLEND_RMSE, SCORE_CTES
from lintel.queries.shared_sql import DEDUPLICATED_UPDATES, SINGLE_HOME, build_typed_sql

STREAM_BRONZE_INGEST = EXPORT_ROWS

STREAM_ENRICH_UPDATES = f"""
SELECT update_id, property_id, price,
    coalesce(price / nullif(living_space, 0), 0) AS price_per_sqft_living_space,
    price / nullif(bedroom_number, 0) AS price_per_bedroom,
    (SELECT avg(h.price) FROM homes h WHERE h.postcode = u.postcode) AS avg_price_by_postcode,
    (SELECT avg(h.price) FROM homes h WHERE h.city = u.city) AS avg_price_by_city,
    (SELECT avg(h.price) FROM homes h WHERE h.state = u.state) AS avg_price_by_state
FROM {build_typed_sql(DEDUPLICATED_UPDATES)} u WHERE price >= 5000 AND {SINGLE_HOME}
"""

STREAM_DAILY_STATE_PRICES = f"""
SELECT run_at::DATE AS crawl_day, state, count(*) AS update_count, avg(price) AS avg_price,
    min(price) AS min_price, max(price) AS max_price
FROM {build_typed_sql(DEDUPLICATED_UPDATES)}
WHERE price >= 5000 AND run_at IS NOT NULL AND state IS NOT NULL AND {SINGLE_HOME}
GROUP BY ALL
"""

STREAM_LISTING_TRACKER = f"""
SELECT property_id, count(*) AS update_count,
    first(price ORDER BY run_at, update_id) AS first_price,
    last(price ORDER BY run_at, update_id) AS latest_price,
    min(price) AS lowest_price,
    last(property_status ORDER BY run_at, update_id) AS latest_status,
    last(run_date ORDER BY run_at, update_id) AS latest_run_date
FROM {build_typed_sql(DEDUPLICATED_UPDATES)} WHERE price >= 5000 AND run_at IS NOT NULL GROUP BY property_id
"""

_COUNTED = """(
    SELECT *, postcode AS postcode_text, count(*) AS copies FROM listing_updates GROUP BY ALL)"""

STREAM_DELIVERY_QUALITY = f"""
SELECT arrived_at::DATE AS arrival_day, sum(copies)::BIGINT AS row_count, count(*) AS message_count,
    count(*) FILTER (run_at IS NULL) AS undated,
    count(*) FILTER (arrived_at > run_at + INTERVAL 24 HOURS) AS late,
    count(*) FILTER (price IS NULL OR price < 5000) AS bad_price,
    count(*) FILTER (city IS NULL OR state IS NULL OR postcode_text IS NULL) AS no_location,
    count(*) FILTER (latitude IS NULL OR longitude IS NULL) AS no_coordinates
FROM {build_typed_sql(_COUNTED)} GROUP BY ALL
"""

STREAM_MODEL_METRICS = f"""
{SCORE_CTES}
SELECT scored_at::DATE AS score_day, model_version, count(*) AS score_count,
    avg(miss) AS mean_error, {BLEND_RMSE} AS rmse, {BLEND_R2} AS r2
FROM scores GROUP BY ALL
"""
