"""Test rANS coder round trips and check the token store against the tokenizers library."""

import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lintel.llm import queries, rans, shards
from lintel.llm.encoders import CachedWordEncoder, load_hf_encoder, make_word_encoder
from lintel.llm.shards import CorruptFileError
from lintel.llm.token_store import TokenStore, write_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    prose,
    with_conflicting_columns,
)

ROWS = [*make_edge_case_rows(), *[(1000 - index, prose(index)) for index in range(300)]]
SMALL_SHARD_OPTIONS = {"block_tokens": 3000, "shard_bytes": 40_000}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(queries.tokenizer_file(queries.WORD_TOKENIZER_FILE))


@pytest.fixture(scope="module")
def encoder(spark):
    return load_hf_encoder(
        spark, queries.tokenizer_file(queries.WORD_TOKENIZER_FILE), by_word=True
    )


@pytest.fixture(scope="module")
def stored(spark, encoder, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with space"
    write_tokens(
        documents(spark, ROWS), encoder, 1, str(output_dir), **SMALL_SHARD_OPTIONS
    )
    return output_dir


def encode_text(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def read_files(directory):
    return {path.name: path.read_bytes() for path in Path(directory).iterdir()}


@pytest.mark.parametrize("count", [0, 1, 511, 1025, 700_001])
@pytest.mark.parametrize("symbols", [1, 2, 70_000])
def test_blocks_round_trip_and_compress_near_entropy_bound(count, symbols):
    block = np.random.default_rng(count).zipf(1.3, count) % symbols
    counts = np.bincount(block, minlength=symbols)
    coder = rans.RansCoder(rans.scale_counts(counts))
    encoded = coder.encode(block)
    assert np.array_equal(coder.decode(encoded), block)
    assert 32 * len(encoded.words) <= 1.01 * -np.log2(counts[block] / count).sum()


def test_corrupt_stream_or_unknown_symbol_raises():
    coder = rans.RansCoder(rans.scale_counts(np.array([5, 0, 1, 10**15])))
    encoded = coder.encode(np.array([0, 2, 3] * 900))
    encoded.words[7] ^= 1 << 30
    with pytest.raises(CorruptFileError):
        coder.decode(encoded)
    with pytest.raises(ValueError, match="lacks"):
        coder.encode(np.array([1]))


@pytest.mark.parametrize("file", [queries.WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
@pytest.mark.parametrize("capacity_bytes", [500, 10**8])
def test_word_cache_does_not_change_token_ids(file, capacity_bytes):
    tokenizer = Tokenizer.from_file(queries.tokenizer_file(file))

    def encode_uncached(texts):
        return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]

    cached_encoder = CachedWordEncoder(make_word_encoder(tokenizer), capacity_bytes)
    alphabet = [*map(chr, range(0x260)), *" \n" * 60]
    random_text = "".join(random.Random(0).choices(alphabet, k=30_000))
    for texts in (
        EDGE_CASE_TEXTS[1:],
        ["", ""],
        [random_text],
        [" "],
        EDGE_CASE_TEXTS[:0:-1],
    ):
        assert cached_encoder.encode(
            pa.array(["skipped", *texts])[1:]
        ).to_pylist() == encode_uncached(texts)


def test_edge_case_documents_round_trip_in_order(spark, tokenizer, stored):
    store = TokenStore.open(spark, str(stored))
    actual = store.read().orderBy("start").collect()
    expected = [(doc_id, encode_text(tokenizer, text)) for doc_id, text, *_ in ROWS]
    assert sorted(map(repr, expected)) == sorted(
        repr((row.doc_id, row.token_ids)) for row in actual
    )
    assert [row.doc_id for row in actual] == [
        None,
        None,
        *sorted(row.doc_id for row in actual[2:]),
    ]
    end_offsets = np.cumsum([row.n_tokens for row in actual]).tolist()
    assert [row.start for row in actual] == [0, *end_offsets[:-1]]
    assert 2 < len(store.manifest["shards"]) < store.checkpoints().count()
    assert (
        store.read(from_token=end_offsets[99] - 1).orderBy("start").collect()
        == actual[100:]
    )


def test_output_is_independent_of_input_layout_and_extra_columns(
    spark, stored, tmp_path
):
    plain_encoder = load_hf_encoder(
        spark, queries.tokenizer_file(queries.WORD_TOKENIZER_FILE)
    )
    shuffled = with_conflicting_columns(
        documents(spark, ROWS[::-1]).repartition(3), "ids", "shard"
    )
    write_tokens(shuffled, plain_encoder, 1, str(tmp_path), **SMALL_SHARD_OPTIONS)
    assert read_files(tmp_path) == read_files(stored)


@pytest.mark.parametrize("place", [100, -30])
def test_flipped_bit_fails_checksum(spark, stored, tmp_path, place):
    for name, content in read_files(stored).items():
        # Simulate corruption by flipping one bit in a block or in the checkpoints.
        corrupted = bytearray(content)
        corrupted[place] ^= name == "tokens-000001.rans"
        (tmp_path / name).write_bytes(corrupted)
    with pytest.raises(Exception, match="checksum"):
        TokenStore.open(spark, str(tmp_path)).read().collect()


def test_empty_input_writes_empty_store_that_is_not_overwritten(
    spark, encoder, tmp_path
):
    assert (
        write_tokens(documents(spark, []), encoder, 1, str(tmp_path)).read().collect()
        == []
    )
    assert shards.MANIFEST in read_files(tmp_path)
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, ROWS), encoder, 1, str(tmp_path))


def test_eos_id_above_16_bits_is_preserved(spark, encoder):
    (row,) = (
        write_tokens(documents(spark, [(1, None)]), encoder, 70_000).read().collect()
    )
    assert row.token_ids == [70_000]


def test_job_reports_offset_and_checksum_per_document(spark, tokenizer, tiny_data_dir):
    expected, offset = [], 0
    for row in (
        pq.read_table(f"{tiny_data_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    ):
        ids = encode_text(tokenizer, row["text"])
        expected.append(
            (row["doc_id"], offset, len(ids), zlib.crc32(np.array(ids, "<u4")))
        )
        offset += len(ids)
    assert (
        sorted(queries.token_store_round_trip(spark, tiny_data_dir).collect())
        == expected
    )
