"""Linear-time byte-level BPE that produces exactly the same ids as rank-based merging.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair, encoded in
isolation, yields the same two tokens (Berglund and van der Merwe, 2023). So instead of merging, an
Aho-Corasick automaton finds every token in a piece, and the encoder takes the longest match that is
compatible with the previous token, backtracking if there is none. Each prefix has a unique
encoding, so no position is entered twice.

The automaton operates on strings, so bytes are mapped to the corresponding Latin-1 characters.
"""

import base64
import math
from collections.abc import Iterator
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from lintel.llm.encoders import Encoder, CachedWordEncoder
from lintel.llm.tables import restore_input_columns, nest_input_columns
from lintel.llm.tasks import (
    SLICE_BYTES,
    WorkerSingleton,
    to_list_array,
    map_texts,
    slice_by_size,
)

# Pre-tokenizes text into separately encoded pieces: English contractions, then letters, digits or
# other symbols with an optional leading space, then whitespace. What counts as a letter or digit
# depends on the Unicode version of the installed ``regex``.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

MAX_REMEMBERED_PAIRS = 150_000

# A token's merge history: the first and last parts before each merge, and that merge's rank.
_History = list[tuple[str, str, float]]


class BytePairCodec:
    """Encodes and decodes columns using a byte-string vocabulary whose ranks are the token ids."""

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        cached_encoder = WorkerSingleton(
            spark,
            lambda vocab: CachedWordEncoder(BacktrackingEncoder(vocab).encode_all),
            ranks,
        )
        self.encoder = Encoder(
            max(ranks.values()) + 1, lambda texts: cached_encoder.get().encode(texts)
        )
        self._tokens = WorkerSingleton(spark, _tokens_by_id, ranks)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BytePairCodec":
        """Load a codec from a rank file with one base64-encoded token and its rank per line."""
        lines = [line.split() for line in Path(path).read_bytes().splitlines() if line]
        return cls(spark, {base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without truncation. Null or empty text yields no tokens.

        Special tokens are not recognized and are encoded as ordinary text.
        """
        return map_texts(self.encoder.encode, text, "array<int>")

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if the array is null or has an unknown id."""
        tokens = self._tokens

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in slice_by_size(
                    batch.value_lengths().fill_null(0), SLICE_BYTES // 4
                ):
                    yield _join_tokens(tokens.get(), batch[row_slice])

        return arrow_udf(decode_ids, "binary")(ids)

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Encode and decode ``text``, adding ``token_ids``, ``n_tokens`` and ``decoded`` columns.

        Both steps run in one Python worker with no shuffle, preserving row order. Null text is
        treated as empty, long text is not truncated, duplicate rows are kept and empty input gives
        empty output. Existing columns with these names are overwritten; all others pass through.
        """
        encode, tokens = self.encoder.encode, self._tokens
        output_names = ["token_ids", "n_tokens", "decoded"]

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encode(texts)
            columns = [
                ids,
                ids.value_lengths().cast(pa.int64()),
                _join_tokens(tokens.get(), ids),
            ]
            return pa.StructArray.from_arrays(columns, output_names)

        output_schema = "token_ids array<int>, n_tokens long, decoded binary"
        encoded = nest_input_columns(
            documents, coded=map_texts(encode_and_decode, "text", output_schema)
        )
        return restore_input_columns(encoded.select("row", "coded.*"), *output_names)


class BacktrackingEncoder:
    """Backtracking BPE encoder, built from the vocabulary on each worker."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self._ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        self._histories: dict[str, _History | None] = {}
        self._compatible: dict[tuple[str, str], bool] = {}
        self._automaton = ahocorasick.Automaton()
        for token in self._ranks:
            self._automaton.add_word(token, (len(token) - 1, token))
        self._automaton.make_automaton()

    def encode_all(self, texts: list[str]) -> list[list[int]]:
        """Encode each text to token ids."""
        return [self.encode(text) for text in texts]

    def encode(self, text: str) -> list[int]:
        """Encode one text to token ids. A piece that is in the vocabulary is never split."""
        ranks, ids = self._ranks, []
        for piece in self._pieces(text):
            piece = piece.encode().decode("latin-1")
            if piece in ranks:
                ids.append(ranks[piece])
            else:
                ids.extend([ranks[token] for token in self._segment(piece)])
        return ids

    def _segment(self, piece: str) -> list[str]:
        # Matches are ordered by end index, so the last candidate at each position is the longest.
        candidates: list[list[str]] = [[] for _ in piece]
        for end_index, (offset, token) in self._automaton.iter(piece):
            candidates[end_index - offset].append(token)

        stack, position, end = [""], 0, len(piece)
        while position < end:
            if not candidates[position]:
                position -= len(stack.pop())
                continue
            token = candidates[position].pop()
            pair = stack[-1], token
            is_compatible = self._compatible.get(pair)
            if is_compatible is None:
                if len(self._compatible) >= MAX_REMEMBERED_PAIRS:
                    self._compatible.clear()
                is_compatible = self._compatible[pair] = self._stay_apart(*pair)
            if is_compatible:
                stack.append(token)
                position += len(token)
        return stack[1:]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether ``left + right`` encodes to the same two tokens. ``left`` may be empty.

        Replays the merges of both tokens in rank order, breaking ties leftmost first. The pair is
        incompatible if a merge across the token boundary would be applied next at any step.
        """
        right_history = self._history(right)
        if right_history is None or not left:
            return right_history is not None
        left_history = self._history(left)
        left_step = 0
        right_step = 0
        while True:
            _, tail, left_rank = left_history[left_step]
            head, _, right_rank = right_history[right_step]
            boundary_rank = self._ranks.get(tail + head, math.inf)
            if boundary_rank < left_rank and boundary_rank <= right_rank:
                return False
            if left_rank == right_rank == math.inf:
                return True
            if left_rank <= right_rank:
                left_step += 1
            else:
                right_step += 1

    def _history(self, token: str) -> _History | None:
        """Return the merge history of ``token``, or ``None`` if merging cannot produce it."""
        if token not in self._histories:
            parts, history = list(token), []
            while True:
                merges = [
                    (self._ranks.get(parts[i] + parts[i + 1], math.inf), i)
                    for i in range(len(parts) - 1)
                ]
                rank, i = min(merges, default=(math.inf, 0))
                history.append((parts[0], parts[-1], rank))
                if rank == math.inf:
                    break
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._histories[token] = history if len(parts) == 1 else None
        return self._histories[token]


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    """Build an id-to-bytes lookup array, with nulls for unused ids and a trailing null sentinel."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary())


def _join_tokens(tokens: pa.Array, id_lists: pa.ListArray) -> pa.Array:
    unknown_id = len(tokens) - 1
    ids = np.asarray(id_lists.flatten().fill_null(-1))
    token_bytes = tokens.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    joined = pc.binary_join(
        to_list_array(token_bytes, id_lists.value_lengths().fill_null(0)), b""
    )
    return pc.if_else(id_lists.is_valid(), joined, None)
