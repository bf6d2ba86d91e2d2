"""Tokenizers for use in Spark tasks, with a per-word cache of token ids."""

import os
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lintel.llm.tasks import (
    WorkerSingleton,
    to_binary_array,
    to_list_array,
    bytes_isin,
    flatten_bytes,
    slice_by_size,
)
from lintel.llm.words import WHITE_SPACE

CACHE_BYTES = 112 * 2**20

# Python's memory overhead per cache entry, excluding the bytes of the word and its token ids.
_ENTRY_BYTES = 125

# Bytes of text converted to Python objects per batch.
_CALL_BYTES = 2**14

_IDS = pa.list_(pa.int32())
_SPACES = WHITE_SPACE.encode()
_LETTERS = string.ascii_letters.encode()
_LATIN = range(0x250)
_MARKS = b'!"#$%&()*,.:;?'

# In UTF-8, every whitespace character starts with one of these bytes.
_SPACE_LEAD_BYTES = _SPACES + b"\xc2\xe1\xe2\xe3"

EncodeStrings = Callable[[list[str]], list[list[int]]]


@dataclass(frozen=True)
class Encoder:
    """``encode`` maps an Arrow array of texts to lists of token ids below ``vocabulary_size``."""

    vocabulary_size: int
    encode: Callable[[pa.Array], pa.ListArray]


def load_hf_encoder(spark: SparkSession, path: str, by_word: bool = False) -> Encoder:
    """Load an encoder from a Hugging Face ``tokenizers`` JSON file. It adds no special tokens.

    ``by_word`` encodes each distinct word once, which is several times faster. It produces the same
    ids provided the tokenizer splits letters from punctuation, and either drops whitespace or only
    attaches it to the following word.
    """
    definition = Path(path).read_text(encoding="utf-8")
    vocabulary_size = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
    worker_encoder = WorkerSingleton(spark, _load_tokenizer, definition, by_word)
    return Encoder(vocabulary_size, lambda texts: worker_encoder.get()(texts))


def _load_tokenizer(
    definition: str, by_word: bool
) -> Callable[[pa.Array], pa.ListArray]:
    # Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(strings: list[str]) -> list[list[int]]:
        return [
            enc.ids
            for enc in tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ]

    return (
        CachedWordEncoder(make_word_encoder(tokenizer)).encode
        if by_word
        else partial(_encode_all, encode)
    )


def make_word_encoder(tokenizer: Tokenizer) -> EncodeStrings:
    """Build a word encoder that passes words of only Latin letters directly to the model.

    Normalization and pre-tokenization cost several times as much as the tokenizer's model, and for
    these words they amount to a per-character mapping.
    """
    letter_map = _build_letter_map(tokenizer)
    fast_path_re = re.compile(
        f"[{WHITE_SPACE}]?[{''.join(letter_map)}]+" if letter_map else "(?!)"
    )
    translation_table = str.maketrans(letter_map | dict.fromkeys(WHITE_SPACE))
    tokenize = tokenizer.model.tokenize

    def encode(word: str) -> list[int]:
        if fast_path_re.fullmatch(word):
            return [token.id for token in tokenize(word.translate(translation_table))]
        return tokenizer.encode(word, add_special_tokens=False).ids

    return lambda words: list(map(encode, words))


def _build_letter_map(tokenizer: Tokenizer) -> dict[str, str]:
    """Map Latin letters to their normalized, pre-tokenized forms.

    Return an empty map unless the tokenizer preprocesses each letter independently.
    """
    normalizer = tokenizer.normalizer

    def pre_tokenize(text: str) -> list[str]:
        text = normalizer.normalize_str(text) if normalizer is not None else text
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    if tokenizer.pre_tokenizer is None or any(
        token.strip().isalpha() for token in added_tokens
    ):
        return {}
    pre_tokens = {
        letter: pre_tokenize(letter) for letter in map(chr, _LATIN) if letter.isalpha()
    }
    letter_map = {
        letter: pieces[0] for letter, pieces in pre_tokens.items() if len(pieces) == 1
    }
    word = "".join(letter_map)
    expected = "".join(letter_map.values())
    is_per_letter = all(
        pre_tokenize(space + word) == [expected] for space in ["", *WHITE_SPACE]
    )
    return letter_map if is_per_letter else {}


def _encode_all(encode: EncodeStrings, strings: pa.Array) -> pa.ListArray:
    batches = slice_by_size(pc.binary_length(strings), _CALL_BYTES)
    encoded = [
        pa.array(encode(np.asarray(strings[batch]).tolist()), _IDS) for batch in batches
    ]
    return pa.chunked_array(encoded, _IDS).combine_chunks()


class CachedWordEncoder:
    """Encodes texts word by word, calling ``encode`` only on cache misses.

    Text is split before the last character of a whitespace run, so each word keeps its leading
    space, and between a letter and a punctuation mark. A full cache evicts its newest quarter
    (LIFO), because frequent words tend to be seen first.
    """

    def __init__(
        self, encode: EncodeStrings, capacity_bytes: int = CACHE_BYTES
    ) -> None:
        self._encode = encode
        self._capacity_bytes = capacity_bytes
        self._packed_ids: dict[bytes, bytes] = {}
        self._bytes = 0

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = bytes_isin(data[:-1], _SPACES) & ~bytes_isin(
            data[1:], _SPACE_LEAD_BYTES
        )
        is_boundary[1:-1] |= bytes_isin(data[:-1], _LETTERS) & bytes_isin(
            data[1:], _MARKS
        )
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, np.diff(boundaries)).dictionary_encode()
        packed, ends = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return to_list_array(
            packed.view(np.int32), np.diff(ends[boundaries.searchsorted(offsets)]) // 4
        )

    def _look_up(self, distinct_words: pa.Array) -> pa.Array:
        """Return each word's token ids as packed int32 bytes, encoding and caching any misses."""
        cache = self._packed_ids
        words = distinct_words.to_numpy(zero_copy_only=False)
        cached = pa.array(list(map(cache.get, words)), pa.binary())
        is_miss = cached.is_null()
        misses = distinct_words.filter(is_miss)
        ids = _encode_all(self._encode, misses.view(pa.string()))
        packed = to_binary_array(np.asarray(ids.flatten()), ids.value_lengths())

        cache.update(zip(words[np.asarray(is_miss)], np.asarray(packed), strict=True))
        self._bytes += (
            len(flatten_bytes(misses)[0])
            + 4 * len(ids.values)
            + _ENTRY_BYTES * len(misses)
        )
        if self._bytes > self._capacity_bytes:
            while self._bytes > self._capacity_bytes * 3 // 4:
                self._bytes -= sum(map(len, cache.popitem())) + _ENTRY_BYTES
        return pc.replace_with_mask(cached, is_miss, packed)
