"""Generate small synthetic input tables with edge-case values for tests."""

import math
import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from lintel.layouts import LISTING_COLUMNS, SILVER_COLUMNS, TABLES

MALFORMED_NUMBERS = [
    None,
    "",
    " ",
    "NaN",
    "-Infinity",
    "1e999",
    "$1,500",
    "4+",
    "1d",
    "0x10",
    "\t3",
    "3\n",
    "٣",
]
EDGE_CASE_NUMBERS = [
    "0",
    "-1",
    "-2.7",
    "3000000000",
    "2147483647.9",
    " 3.0 ",
    "3e0",
    "+3.",
    ".5",
]
STATES = ["QV", "QV", "QV", "XB", "XB", "qv", "QV ", "", "007", "A/B=%"]
CITIES = [
    "Velmorrow",
    "Velmorrow",
    "Cañada",
    "Can\u0303ada",
    'The "Dell", East',
    "",
    "back\\slash",
]
PROPERTY_TYPES = ["SINGLE_FAMILY"] * 4 + ["CONDO", "CONDO", "TOWNHOUSE", "Condo"]
UNITS = ["sqft", "sqft", "acres", "Acres", "Unknown"]
# 02:30 on 10 March does not exist in the time zone of the test session, but it does in UTC.
DATES = [
    f"2024-03-{day:02d} {hour:02d}:30:00" for day in (8, 9, 10) for hour in (2, 13, 23)
]
BAD_DATES = [
    None,
    "2024-02-30 00:00:00",
    "2024-03-08 24:00:00",
    "2024-3-8 01:00:00",
    "2024-03-08",
]
START_TIME = datetime(2024, 3, 9, 2, 30)


def write(data_dir, table_name, rows, part=None):
    """Write dict rows as a Parquet input table, or as one part file if ``part`` is given."""
    path = data_dir / f"{table_name}.parquet"
    if part is not None:
        path = path / f"{part}.parquet"
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )


def build(seed=7):
    """Generate rows for all seven input tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "listings": _with_skewed_duplicates(
            rng, [_make_listing(rng) for _ in range(500)]
        ),
        "listing_updates": _with_skewed_duplicates(
            rng, [_make_update(rng, i) for i in range(300)]
        ),
        "export_lines": _make_export_lines(rng),
        "feed_files": [_make_feed_file(rng, i) for i in range(30)],
        "homes": _with_skewed_duplicates(rng, [_make_home(rng) for _ in range(300)]),
        "valuation_requests": _with_skewed_duplicates(
            rng, [_make_request(rng, i) for i in range(80)]
        ),
        "score_log": _with_skewed_duplicates(
            rng, [_make_score(rng, i) for i in range(200)]
        ),
    }


def _with_skewed_duplicates(rng, rows):
    """Duplicate 10% of the rows, repeat one to fill about a third of the table, and shuffle."""
    rows = rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 2)
    return rng.sample(rows, len(rows))


def _choose_with_edge_cases(rng, typical_values, edge_cases):
    return rng.choice(edge_cases if rng.random() < 0.12 else typical_values)


def _make_listing(rng):
    def sample_numeric(*typical_values):
        return _choose_with_edge_cases(
            rng,
            [str(value) for value in typical_values],
            MALFORMED_NUMBERS + EDGE_CASE_NUMBERS,
        )

    return {
        "property_id": rng.randrange(-3, 120),
        "address": rng.choice([None, "1 Elm St, Flat 2", 'The "Old" Mill', " padded "]),
        "city": _choose_with_edge_cases(rng, CITIES, [None]),
        "state": _choose_with_edge_cases(rng, STATES, [None]),
        "postcode": sample_numeric("00417", "00417", "417", "90210", "90210-1234"),
        "latitude": sample_numeric(40.25, 40.5, 41.125, 44.0),
        "longitude": sample_numeric(-100.5, -100.75, -99.875),
        "price": sample_numeric(
            4999, 5000, 150000.0, 150000.9, 320000, rng.randrange(90, 900) * 1000
        ),
        "bedroom_number": sample_numeric(0, 2, 2.0, 3, 3.0, 4, 25),
        "bathroom_number": sample_numeric(1, 1.5, 2, 2.5, 3),
        "living_space": sample_numeric(800, 1200.0, 1500, 1500.5, 2100, 40000),
        "land_space": sample_numeric(0, 0.25, 5000),
        "land_space_unit": _choose_with_edge_cases(rng, UNITS, [None]),
        "property_type": _choose_with_edge_cases(
            rng, PROPERTY_TYPES, [None, "LOT", "MULTI_FAMILY", "lot"]
        ),
        "property_status": rng.choice([None, "FOR_SALE", "SOLD"]),
        "run_date": _choose_with_edge_cases(rng, DATES, BAD_DATES),
    }


def _random_timestamp(rng):
    return START_TIME + timedelta(hours=rng.randrange(60))


def _make_update(rng, update_id):
    delivery_no = rng.choice([1, 2, 5])
    metadata = {"update_id": update_id, "delivery_no": delivery_no}
    return {**_make_listing(rng), **metadata, "arrived_at": _random_timestamp(rng)}


def to_csv_line(values):
    """Format values as one CSV record."""
    fields = ["" if value is None else str(value) for value in values]
    return ",".join(
        '"' + f.replace('"', '""') + '"' if set(f) & set(',"\n') else f for f in fields
    )


def _make_export_lines(rng):
    rows = []
    for file_id, num_records in enumerate([300, 0, 40]):
        lines = [",".join(LISTING_COLUMNS)]
        for _ in range(num_records):
            line = to_csv_line(map(_make_listing(rng).get, LISTING_COLUMNS)).replace(
                "\n", " "
            )
            truncated = line[: rng.randrange(len(line))]
            bad_lines = ["", "  ", truncated, line[:9], line + ",x", lines[-1]]
            lines.append(_choose_with_edge_cases(rng, [line], bad_lines))
        for line_no, line in enumerate(lines, start=1):
            rows.append({"file_id": file_id, "line_no": line_no, "line": line})
    return rng.sample(rows, len(rows))


def _make_feed_file(rng, file_id):
    columns = [*SILVER_COLUMNS, "address", "remarks", "price"]
    columns = rng.sample(columns, rng.choice([16, 16, 15, 3]))
    records = [
        ",".join(rng.choice([name, name.upper(), f" {name} "]) for name in columns)
    ]
    for _ in range(rng.choice([0, 4, 9])):
        values = list(map(_make_listing(rng).get, columns))
        records.append(
            to_csv_line(
                _choose_with_edge_cases(
                    rng, [values], [[], ["  "], values[:2], values + ["x"]]
                )
            )
        )
    newline = rng.choice(["\n", "\r\n"])
    body = (
        rng.choice(["", "\ufeff", " " + newline])
        + newline.join(records)
        + rng.choice(["", newline])
    )
    body = _choose_with_edge_cases(rng, [body], ["", "\ufeff", " \n\r\n"])
    return {
        "file_id": file_id,
        "file_name": "feed.csv",
        "received_at": START_TIME,
        "body": body,
    }


def _make_home(rng):
    living_space = _choose_with_edge_cases(rng, range(600, 3000, 100), [0, -1])
    return {
        "property_id": rng.randrange(-3, 250),
        "price": 20000 + 150 * max(living_space, 0) + 1000 * rng.randrange(40),
        "city": rng.choice(CITIES),
        "state": rng.choice(STATES),
        "postcode": rng.choice([417, 417, 90210, rng.randrange(99999)]),
        "latitude": _choose_with_edge_cases(rng, [rng.uniform(30, 45)], [0.0]),
        "longitude": _choose_with_edge_cases(rng, [rng.uniform(-120, -80)], [0.0]),
        "bedroom_number": rng.randrange(6),
        "bathroom_number": rng.randrange(4),
        "living_space": living_space,
        "land_space": _choose_with_edge_cases(
            rng, [0.25, 2.0, 5000.0, 7500.0], [None, 0.0, -1.0]
        ),
        "land_space_unit": rng.choice(UNITS),
        "property_type": rng.choice(PROPERTY_TYPES),
    }


def _make_request(rng, request_id):
    home = {**_make_home(rng), "state": rng.choice([*STATES, "ZZ"])}
    null_fields = {name: None for name in home if rng.random() < 0.06}
    return {
        **home,
        **null_fields,
        "request_id": request_id,
        "requested_at": _random_timestamp(rng),
    }


def _make_score(rng, score_id):
    price = rng.choice(
        [0.0, 100000.1, 250000.0, 250000.0, 1000.0 * rng.randrange(50, 900)]
    )
    invalid_values = [None, math.nan, math.inf]
    scores = {
        name: _choose_with_edge_cases(
            rng, [math.log(price + 9000) + rng.gauss(0, 0.2)], invalid_values
        )
        for name in ("log_hgb", "log_rf", "log_gbt")
    }
    return {
        "score_id": score_id,
        "model_version": rng.randrange(3),
        "scored_at": _random_timestamp(rng),
        "property_id": rng.randrange(50),
        "state": rng.choice([*STATES, None]),
        "property_type": rng.choice([*PROPERTY_TYPES, None]),
        "actual_price": _choose_with_edge_cases(rng, [price], invalid_values),
        **scores,
    }
