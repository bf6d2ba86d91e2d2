"""Small test corpora. All texts, including the insults, are synthetic."""

import random
import re

import duckdb

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

INSULTS = ("dolt", "nitwit", "buffoon", "halfwit")

_SYLLABLES = ("ka", "lo", "mi", "ren", "tus", "va", "ne", "sor", "pe", "ü")


def prose(seed, count=120):
    """Generate ``count`` random words; each seed gives a distinct but statistically similar text."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)
    ]
    return "".join(
        word + (".\n" if index % 15 == 14 else " ") for index, word in enumerate(words)
    )


def split_words(text):
    """Split ``text`` into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  WORDS ",
    "trailing spaces   ",
    " It's 12,345 o'clock;\n\n  we'll   see\r\n<|endoftext|> #1 *&*",
    "no\u00a0break \u00a0space \u2003 em \u3000wide\u0085next \x1c\x00 null",
    "ÉCOLE Straße İstanbul ΟΔΟΣ e\u0301 \u0301 日本語のテキスト 👩‍🔬",
    "same line\nsame line\n\n \nsame line\nsame line \n",
    "a b c a b c a b d",
    "x" * 30_000,
    prose("long", 40_000),
)


def make_edge_case_rows():
    """Build a row per edge-case text, plus null-field rows, a duplicate row and a duplicate id."""
    rows = [
        (10 * index, text, "en", "web") for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    duplicate_row = (-5, prose("repeated"), "de", "books")
    return [
        *rows,
        (None, prose("no id"), None, None),
        (None, None, None, None),
        duplicate_row,
        duplicate_row,
        (-5, prose("same id"), "de", "books"),
    ]


def documents(spark, rows):
    """Create a documents DataFrame; ``(doc_id, text)`` rows get a default language and source."""
    return table(
        spark,
        DOCUMENTS_SCHEMA,
        [row if len(row) == 4 else (*row, "en", "web") for row in rows],
    )


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with those operators use, each holding its own name."""
    default_names = ("row", "key", "bucket", "a.b")
    return df.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in (*default_names, *names)]
    )


def assert_columns_unchanged(row, *names):
    """Assert that the columns added by :func:`with_conflicting_columns` kept their values."""
    names = ("row", "key", "bucket", "a.b", *names)
    assert [row[name] for name in names] == list(names)


def connect_corpus_db(data_dir):
    """Open a DuckDB connection with a view for each corpus table in ``data_dir``."""
    connection = duckdb.connect()
    for name in ("documents", "labels", "pages", "embeddings"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return connection
