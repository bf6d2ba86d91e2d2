"""DuckDB reference query for the CSV-to-gold refresh."""

from lintel.queries.cleaning_sql import build_silver_sql
from lintel.queries.ingest_sql import BRONZE_INGEST
from lintel.queries.markets_sql import build_gold_sql

_SILVER = build_silver_sql(f"({BRONZE_INGEST})")

CSV_TO_GOLD_REFRESH = build_gold_sql(f"({_SILVER})")
