"""DuckDB reference queries for the ingestion jobs."""

from lintel.layouts import LISTING_COLUMNS
from lintel.sources.feeds import FEED_COLUMNS, REQUIRED_COLUMNS


def _split_fields(record: str) -> str:
    return f"""regexp_extract_all(',' || {record}, ',("(?:[^"]|"")*"?|[^,]*)', 1)"""


def _parse_values(record: str) -> str:
    unquoted = """replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"')"""
    value = f"""nullif(CASE WHEN f LIKE '"%' THEN {unquoted} ELSE f END, '')"""
    return f"list_transform({_split_fields(record)}, lambda f: {value})"


_DATA_LINES = (
    "(SELECT * FROM export_lines WHERE line_no <> 1 AND trim(line, ' ') <> '')"
)
_COLUMNS_BY_POSITION = ", ".join(
    f"v[{i}] AS {name}" for i, name in enumerate(LISTING_COLUMNS, start=1)
)

EXPORT_ROWS = f"""
SELECT file_id, {_COLUMNS_BY_POSITION} FROM (SELECT file_id, {_parse_values("line")} AS v FROM {_DATA_LINES})
"""

BRONZE_INGEST = f"SELECT * EXCLUDE (file_id) FROM ({EXPORT_ROWS})"

EXPORT_LINE_QUARANTINE = f"""
SELECT * FROM (
    SELECT file_id, line_no,
        CASE WHEN regexp_full_match(f[-1], '"([^"]|"")*') THEN 'unclosed_quote'
             WHEN len(f) < 28 THEN 'too_few_fields'
             WHEN len(f) > 28 THEN 'too_many_fields' END AS reason,
        len(f)::INTEGER AS field_count, line
    FROM (SELECT *, {_split_fields("line")} AS f FROM {_DATA_LINES})
) WHERE reason IS NOT NULL
"""

_RECORD_PATTERN = r"""'((?:"[^"]*"|[^\n])*?)\r?\n'"""

_FEED_CTES = f"""
WITH split AS (
    SELECT file_id, list_filter(
        regexp_extract_all(regexp_replace(body, '^' || chr(65279), '') || chr(10), {_RECORD_PATTERN}, 1),
        lambda r: trim(r, ' ') <> '') AS records
    FROM feed_files
), named AS (
    SELECT file_id, records[2:] AS records,
        coalesce(list_transform({_parse_values("records[1]")}, lambda n: lower(trim(n, ' '))), [])
            AS names
    FROM split
), feeds AS (
    SELECT *,
        list_filter({list(REQUIRED_COLUMNS)}, lambda n: NOT list_contains(names, n)) AS missing
    FROM named
)
"""

_COLUMNS_BY_NAME = ", ".join(
    f"v[list_position(names, '{name}')] AS {name}" for name in FEED_COLUMNS
)

FEED_FILES_INGEST = f"""
{_FEED_CTES}
SELECT file_id, {_COLUMNS_BY_NAME} FROM (
    SELECT file_id, names, {_parse_values("record")} AS v
    FROM (SELECT file_id, names, unnest(records) AS record FROM feeds WHERE len(missing) = 0)
)
"""

FEED_FILES_AUDIT = f"""
{_FEED_CTES}
SELECT file_id, len(names)::INTEGER AS column_count, len(records) AS record_count,
    len(list_filter(records, lambda r: len({_split_fields("r")}) <> len(names))) AS ragged_records,
    coalesce(array_to_string(missing, ','), '') AS missing_columns,
    CASE WHEN len(names) = 0 THEN 'empty' WHEN len(missing) > 0 THEN 'missing_columns'
         WHEN len(records) = 0 THEN 'no_rows' ELSE 'ok' END AS verdict
FROM feeds
"""
