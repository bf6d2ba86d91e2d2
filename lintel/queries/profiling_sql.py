"""DuckDB reference queries for the profiling jobs."""

from lintel.layouts import MEASURE_TYPES, TABLES
from lintel.queries.profiling import PERCENTILES, PROFILED_TABLES, QUANTILE_COLUMNS
from lintel.queries.shared_sql import number, build_typed_sql, whole_number

TYPED_LISTINGS = (
    f"SELECT property_id, {', '.join(MEASURE_TYPES)} FROM {build_typed_sql('listings')}"
)

CAST_FAILURE_PROFILE = " UNION ALL ".join(f"""(
    WITH parsed AS (
        SELECT {name} AS text, {number(name)} AS value,
            {whole_number(name) if dtype == "int" else number(name)} AS kept
        FROM listings)
    SELECT '{name}' AS column_name,
        count(*) - count(text) AS null_count,
        count(text) - count(value) AS junk_count,
        count(value) - count(kept) AS overflow_count,
        count(*) FILTER (kept <> value) AS truncated_count,
        count(*) FILTER (kept = value) AS clean_count,
        (SELECT text FROM parsed WHERE text IS NOT NULL AND value IS NULL
         GROUP BY text ORDER BY count(*) DESC, text LIMIT 1) AS top_junk
    FROM parsed)""" for name, dtype in MEASURE_TYPES.items())

NULL_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, {position} AS column_no,
        '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
        count(*) - count({field.name}) AS null_count,
        null_count / nullif(row_count, 0) AS null_share
    FROM {table}"""
    for table in PROFILED_TABLES
    for position, field in enumerate(TABLES[table], start=1)
)

DROP_SPARSE_COLUMNS = f"""
SELECT column_name, share AS null_share, share <= 0.25 AS kept,
    CASE WHEN share <= 0.25
         THEN count(*) FILTER (share <= 0.25) OVER (ORDER BY column_no)
    END::INTEGER AS new_column_no
FROM (SELECT *, coalesce(null_share, 0) AS share FROM ({NULL_PROFILE}))
WHERE table_name = 'listings'
"""

EXACT_QUANTILES = f"WITH typed AS ({TYPED_LISTINGS}) " + " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name, {percent} AS "percent", count({name}) AS value_count,
        quantile_disc({name}, {percent / 100}) AS observed,
        quantile_cont({name}::DOUBLE, {percent / 100}) AS interpolated
    FROM typed""" for name in QUANTILE_COLUMNS for percent in PERCENTILES)
