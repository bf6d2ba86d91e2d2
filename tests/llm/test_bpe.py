"""Test the backtracking BPE encoder against tiktoken."""

import base64
import hashlib
import itertools
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from lintel.llm import bpe, queries
from lintel.llm.bpe import BacktrackingEncoder, BytePairCodec
from lintel.llm.encoders import CachedWordEncoder
from tests.llm.corpus import (
    assert_columns_unchanged,
    documents,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, table, collect_column

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.fixture(scope="module")
def ranks():
    lines = (
        Path(queries.tokenizer_file(queries.BYTE_RANKS_FILE)).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def encoders(ranks):
    return CachedWordEncoder(
        BacktrackingEncoder(ranks).encode_all
    ), make_reference_encoder(ranks)


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.text("aeinrst A'1.\n\t\x1c\x85\xa0\u2003é語🙂")
        | st.text(st.characters(codec="utf-8", max_codepoint=0x52F))
    )
)
def test_arbitrary_text_matches_tiktoken(encoders, texts):
    cached_encoder, reference = encoders
    assert cached_encoder.encode(pa.array(["", *texts])).to_pylist() == [
        [],
        *map(reference, texts),
    ]


def test_concatenated_tokens_match_tiktoken(ranks, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_REMEMBERED_PAIRS", 1000)
    rng = random.Random(1)
    encoder = BacktrackingEncoder(ranks)
    reference = make_reference_encoder(ranks)
    tokens = [token.decode(errors="ignore").strip() for token in ranks]
    for _ in range(10_000):
        text = "".join(rng.choices(tokens, k=4))
        assert encoder.encode(text) == reference(text)


@pytest.mark.parametrize("seed", range(20))
def test_random_ranks_with_unreachable_tokens_match_tiktoken(seed):
    rng = random.Random(seed)
    candidates = [
        bytes(letters)
        for size in range(2, 6)
        for letters in itertools.product(b"ab", repeat=size)
    ]
    ranks = BYTE_RANKS | {
        token: 256 + rank for rank, token in enumerate(rng.sample(candidates, 30))
    }
    encoder = BacktrackingEncoder(ranks)
    reference = make_reference_encoder(ranks)
    for _ in range(200):
        text = "".join(rng.choices("ab", k=rng.randint(1, 30)))
        assert encoder.encode(text) == reference(text)


def test_pair_lookups_scale_linearly_with_input_length(ranks):
    class CountingDict(dict):
        lookups = 0

        def get(self, pair):
            self.lookups += 1
            return super().get(pair)

    encoder = BacktrackingEncoder(ranks)
    lookup_counts = []
    for length in (5_000, 50_000):
        encoder._compatible = CountingDict()
        encoder.encode("ha" * length + "a" * length)
        lookup_counts.append(encoder._compatible.lookups)
    assert lookup_counts[1] <= 11 * lookup_counts[0]


def test_edge_case_documents_round_trip_without_shuffle(spark, ranks):
    codec = BytePairCodec(spark, ranks)
    reference = make_reference_encoder(ranks)
    result_df = codec.round_trip(
        with_conflicting_columns(
            documents(spark, make_edge_case_rows()), "N_TOKENS", "decoded"
        )
    )
    actual = result_df.collect()
    assert [tuple(row[:4]) for row in actual] == make_edge_case_rows()
    for row in actual:
        ids = reference(row.text or "")
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            (row.text or "").encode(),
        )
        assert_columns_unchanged(row)
    assert "Exchange" not in get_physical_plan(result_df)
    assert collect_column(result_df, codec.decode(codec.encode("text"))) == [
        row.decoded for row in actual
    ]
    assert codec.round_trip(documents(spark, [])).collect() == []


def test_unknown_ids_decode_to_null(spark):
    ids = table(
        spark,
        "ids array<int>",
        [[104, 255], [], None, [104, 256], [-1], [None], [10**6]],
    )
    decoded = collect_column(ids, BytePairCodec(spark, BYTE_RANKS).decode("ids"))
    assert decoded == [b"h\xff", b"", None, None, None, None, None]


def test_vocabulary_must_cover_all_bytes(spark):
    with pytest.raises(ValueError, match="256"):
        BytePairCodec(spark, {b"a": 0})


def test_job_hashes_token_ids_and_decoded_text(spark, ranks, data_dir):
    reference = make_reference_encoder(ranks)
    expected = []
    for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = reference(row["text"])
        hash_inputs = (",".join(map(str, ids)), row["text"])
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *[hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs],
            )
        )
    assert sorted(queries.byte_pair_round_trip(spark, data_dir).collect()) == sorted(
        expected
    )
