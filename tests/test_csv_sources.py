"""Test the CSV readers against a character-level reference parser on synthetic, malformed input."""

import random

import pytest

from lintel.layouts import LISTING_COLUMNS
from lintel.plans.bronze import build_bronze
from lintel.sources import exports, feeds
from tests.odd_tables import to_csv_line
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

NUM_COLUMNS = len(LISTING_COLUMNS)
LINES_SCHEMA = "file_id long, line_no long, line string"
FILES_SCHEMA = "file_id long, file_name string, body string"


def parse_csv_line(line):
    """Return the fields of a CSV line and whether it has an unclosed quote."""
    fields, state = [""], "start"
    for char in line:
        if char == '"' and state in ("start", "quoted", "closed"):
            fields[-1] += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif char == "," and state != "quoted":
            fields, state = [*fields, ""], "start"
        else:
            fields[-1] += char
            state = "quoted" if state == "quoted" else "plain"
    return [field or None for field in fields], state == "quoted"


def random_text(rng, alphabet):
    return "".join(rng.choices(alphabet, k=rng.randrange(5)))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    lines = ['"', '""', '"""', 'a,"b""', "#note", "NA", ",", "\t", '"' + 'x""' * 20000]
    for _ in range(3000):
        num_fields = rng.choice([3, NUM_COLUMNS, NUM_COLUMNS, 30])
        fields = [random_text(rng, 'a ,"\\é\t\r#') for _ in range(num_fields)]
        line = ",".join(
            to_csv_line([field]) or rng.choice(["", '""']) for field in fields
        )
        lines.append(rng.choice([line, line[: rng.randrange(len(line) + 1)]]))
    return lines


@pytest.fixture(scope="module")
def archive(spark, texts):
    numbered_lines = enumerate([",".join(LISTING_COLUMNS), *texts], start=1)
    return table(
        spark, LINES_SCHEMA, [(9, line_no, text) for line_no, text in numbered_lines]
    )


def test_bronze_pads_truncates_and_unquotes_rows(spark, archive, texts, tmp_path):
    exports.restore_files(archive, f"{tmp_path}/export", lines_per_piece=700)
    paths = f"{tmp_path}/export", f"{tmp_path}/bronze"
    bronze_df = build_bronze(spark, *paths, **exports.CSV_OPTIONS).table
    expected = [
        (parse_csv_line(text)[0] + [None] * NUM_COLUMNS)[:NUM_COLUMNS]
        for text in texts
        if text.strip(" ")
    ]
    assert len(list(tmp_path.glob("export/file_id=9/*/part-*"))) == 5
    assert bronze_df.columns == list(LISTING_COLUMNS)
    assert_same_rows(bronze_df.collect(), expected)


def test_lines_are_classified_as_valid_or_malformed(archive, texts):
    valid, malformed = [], []
    for line_no, text in enumerate(texts, start=2):
        fields, has_unclosed_quote = parse_csv_line(text)
        if len(fields) == NUM_COLUMNS and not has_unclosed_quote:
            valid.append(fields)
        elif text.strip(" "):
            field_count_error = (
                "too_few_fields" if len(fields) < NUM_COLUMNS else "too_many_fields"
            )
            malformed.append(
                (
                    9,
                    line_no,
                    "unclosed_quote" if has_unclosed_quote else field_count_error,
                    len(fields),
                    text,
                )
            )
    assert_same_rows(exports.get_malformed_lines(archive).collect(), malformed)
    assert_same_rows(exports.parse_valid_records(archive).collect(), valid)


@pytest.mark.parametrize("content", ["a,b\n\n  \n", "", None])
def test_empty_export_does_not_overwrite_existing_table(spark, tmp_path, content):
    (tmp_path / "full.csv").write_text("a,b\n007,NA\n")
    (tmp_path / "empty").mkdir()
    if content is not None:
        (tmp_path / "empty/1.csv").write_text(content)
    build_bronze(spark, f"{tmp_path}/full.csv", f"{tmp_path}/bronze")
    with pytest.raises(ValueError, match="no data rows"):
        build_bronze(spark, f"{tmp_path}/empty", f"{tmp_path}/bronze")
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/bronze")) == [
        ("007", "NA")
    ]


def test_feed_parsing_handles_any_column_order_and_line_ending(spark):
    rng = random.Random(5)
    files, expected = [], []
    for file_id in range(60):
        columns = rng.sample(feeds.FEED_COLUMNS, len(feeds.FEED_COLUMNS))
        alphabet = ["a", " ", ",", '"', "\\", "\n", "\r\n", "\ufeff", "\u2028"]
        records = [
            {name: random_text(rng, alphabet) for name in columns} for _ in range(8)
        ]
        lines = [
            to_csv_line(columns).upper(),
            *[to_csv_line(record.values()) for record in records],
        ]
        line_ending = rng.choice(["\n", "\r\n", "\n \n"])
        files.append((file_id, "f.csv", "\ufeff" + line_ending.join(lines)))
        expected += [
            [file_id, *[r[name] or None for name in feeds.FEED_COLUMNS]]
            for r in records
        ]
    records = feeds.parse_accepted_records(table(spark, FILES_SCHEMA, files))
    assert_same_rows(records.collect(), expected)
    assert "Exchange" not in get_physical_plan(records)


def test_rejected_feeds_report_missing_columns(spark):
    header = ",".join(feeds.REQUIRED_COLUMNS)
    bodies = [header, header.replace("city", "cıty").replace("price", "cost"), " \r\n"]
    files_df = table(
        spark,
        FILES_SCHEMA,
        [(file_id, "f.csv", body) for file_id, body in enumerate(bodies)],
    )
    assert collect_sorted_rows(
        feeds.get_rejected_files(files_df).drop("file_name")
    ) == [
        (1, "missing_columns", "city,price"),
        (2, "empty", header),
    ]
