"""Test WARC archive round trips and file structure. All pages are synthetic."""

import base64
import gzip
import hashlib
import zlib
from datetime import datetime

import pytest

from lintel.llm import queries, queries_sql, shards
from lintel.llm.warc import WarcArchive, write_warc
from tests.llm.corpus import connect_corpus_db, prose, with_conflicting_columns
from tests.support import assert_same_rows, table

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (9, "http://example.org/copy", "<p>é</p>"),
    (7, "http://example.org/first", "<p>é</p>"),
    (7, "http://example.org/first", "<p>é</p>"),
    (7, "http://example.org/same-id", "<p>é</p>"),
    (None, "http://example.org/no-id", "<p>é</p>"),
    (None, None, "only without an id"),
    (2, None, None),
    (3, "", ""),
    (
        4,
        "http://example.org/a b\r\nWARC-Type: fake",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (5, "http://example.org/long", prose("long", 50_000)),
]
ROWS = [
    *EDGE_CASE_PAGES,
    *[
        (100 + n, f"http://example.org/{n}", prose(n if n % 3 else "common"))
        for n in range(300)
    ],
]
SMALL_SHARD_OPTIONS = {
    "captured_at": datetime(2024, 5, 1),
    "max_file_bytes": 9000,
    "shard_bytes": 100_000,
}


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("warc")
    write_warc(table(spark, PAGES_SCHEMA, ROWS), str(output_dir), **SMALL_SHARD_OPTIONS)
    return output_dir


def read_files(directory):
    return {path.name: path.read_bytes() for path in sorted(directory.iterdir())}


def sha1(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_warc_records(compressed):
    """Yield the WARC header fields and content block of each gzip member."""
    while compressed:
        decompressor = zlib.decompressobj(31)
        header, _, block = decompressor.decompress(compressed).partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        assert version == "WARC/1.1" and block.endswith(b"\r\n\r\n")
        yield dict(line.split(": ", 1) for line in lines), block[:-4]
        compressed = decompressor.unused_data


def test_pages_round_trip_with_deduplicated_payloads(spark, stored):
    records = WarcArchive.open(spark, str(stored)).read().collect()
    responses = {row.record_id: row for row in records if row.record_type == "response"}
    restored = []
    for row in records:
        response = responses[row.refers_to_record or row.record_id]
        assert row.refers_to == (None if row is response else response.page_id)
        assert (row.payload_bytes, row.payload_digest) == (
            len(response.payload),
            sha1(response.payload),
        )
        restored.append((row.page_id, response.payload.decode()))
    assert_same_rows(restored, [(page_id, html or "") for page_id, _, html in ROWS])
    assert len({row.record_id for row in records}) == len(ROWS)

    page_by_payload = {
        row.payload.decode(): (row.page_id, row.url) for row in responses.values()
    }
    assert len(page_by_payload) == len(responses)
    assert page_by_payload["<p>é</p>"] == (7, "http://example.org/first")
    assert page_by_payload[""] == (2, "about:blank")
    assert page_by_payload[prose("common")][0] == 100


def test_files_are_sorted_split_by_size_and_well_formed(spark, stored):
    entries = WarcArchive.open(spark, str(stored)).manifest["files"]
    assert [*read_files(stored)] == [
        shards.MANIFEST,
        *[entry["name"] for entry in entries],
    ]
    assert 2 < len({entry["name"][:12] for entry in entries}) < len(entries)
    page_ids = []
    for entry in entries:
        content = (stored / entry["name"]).read_bytes()
        assert (len(content), hashlib.sha256(content).hexdigest()) == (
            entry["bytes"],
            entry["sha256"],
        )
        assert (
            len(content) <= SMALL_SHARD_OPTIONS["max_file_bytes"] or entry["pages"] == 1
        )
        (warcinfo, _), *pages = parse_warc_records(content)
        assert (warcinfo["WARC-Type"], warcinfo["WARC-Filename"]) == (
            "warcinfo",
            entry["name"],
        )
        for fields, block in pages:
            assert fields["Content-Length"] == str(len(block))
            assert fields["WARC-Block-Digest"] == f"sha1:{sha1(block)}"
            assert fields["WARC-Date"] == "2024-05-01T00:00:00Z"
            page_ids.append(int(fields.get("Lintel-Page-ID", -1)))
    assert page_ids == sorted(page_ids) and len(page_ids) == len(ROWS)


def test_interrupted_write_is_unreadable_and_retry_is_byte_identical(
    spark, stored, tmp_path, monkeypatch
):
    def fail_commit(folder, manifest):
        raise InterruptedError

    shuffled = with_conflicting_columns(
        table(spark, PAGES_SCHEMA, ROWS[::-1]).repartition(5),
        "payload",
        "sha1",
        "shard",
    )
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(shards, "commit_manifest", fail_commit)
        write_warc(shuffled, str(tmp_path), **SMALL_SHARD_OPTIONS)
    with pytest.raises(FileNotFoundError):
        WarcArchive.open(spark, str(tmp_path))
    write_warc(shuffled, str(tmp_path), **SMALL_SHARD_OPTIONS)
    assert read_files(tmp_path) == read_files(stored)


def test_small_payloads_skip_deduplication_and_corruption_is_detected(spark, tmp_path):
    pages = table(
        spark,
        PAGES_SCHEMA,
        [(n, "http://example.org/", "x" * (n // 2 + 4)) for n in range(4)],
    )
    archive = write_warc(pages, str(tmp_path), min_revisit_bytes=5)
    assert dict(archive.read().select("page_id", "refers_to").collect()) == {
        0: None,
        1: None,
        2: None,
        3: 2,
    }

    # Simulate corruption by changing the payload while keeping the gzip stream valid.
    (file,) = tmp_path.glob("*.warc.gz")
    file.write_bytes(
        gzip.compress(gzip.decompress(file.read_bytes()).replace(b"xxxx", b"xxyx"))
    )
    with pytest.raises(Exception, match="block digest"):
        archive.read().collect()


def test_empty_input_writes_no_warc_files(spark):
    archive = write_warc(table(spark, PAGES_SCHEMA, []))
    assert archive.manifest["files"] == archive.read().collect() == []


def test_job_matches_reference_sql(spark, data_dir):
    expected = connect_corpus_db(data_dir).sql(queries_sql.WARC_ROUND_TRIP)
    actual = queries.warc_round_trip(spark, data_dir)
    assert actual.columns == expected.columns
    assert_same_rows(actual.collect(), expected.fetchall())
