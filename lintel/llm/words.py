"""Vectorized word tokenization and per-text repetition statistics."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lintel.llm.tasks import bytes_isin, flatten_bytes

# Words are delimited by these characters.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Characters that are common in markup and spam but rare in prose.
SYMBOLS = "#*$%&|<>"


class Words:
    """The words of ``texts`` in order, each with its row (``owner``) and ``index`` in ``distinct``."""

    def __init__(self, texts: pa.Array) -> None:
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.not_equal(tokens.values, "")
        words = tokens.values.filter(is_word).dictionary_encode()
        self.texts = texts
        self.distinct = words.dictionary
        self.index = np.asarray(words.indices, np.int64)
        self.owner = np.asarray(
            pc.list_parent_indices(tokens).filter(is_word), np.int64
        )

    def count(self, weights: np.ndarray | None = None) -> np.ndarray:
        """Return each text's word count, or the sum of its integer per-word ``weights``."""
        return np.bincount(self.owner, weights, len(self.texts)).astype(np.int64)

    def lengths(self) -> np.ndarray:
        """Return the length of each word in code points."""
        return np.asarray(pc.utf8_length(self.distinct))[self.index]

    @cached_property
    def within_text(self) -> np.ndarray:
        """An ID for each word, shared only by identical words in the same text."""
        return _factorize_pairs(self.owner, self.index)

    def repeated(self) -> np.ndarray:
        """Return a mask of the words covered by a trigram that repeats within the same text."""
        word = self.index
        row = self.owner
        base = len(self.distinct)
        if len(self.texts) * base**3 < 2**63:
            keys = ((row[:-2] * base + word[:-2]) * base + word[1:-1]) * base + word[2:]
        else:
            keys = _factorize_pairs(
                _factorize_pairs(self.within_text[:-2], word[1:-1]), word[2:]
            )
        in_same_text = row[:-2] == row[2:]
        sorted_keys = np.sort(keys[in_same_text])
        is_repeated = pc.is_in(
            keys, pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
        )
        starts = np.flatnonzero(np.asarray(is_repeated) & in_same_text)
        covered = np.zeros(len(word), bool)
        covered[starts] = covered[starts + 1] = covered[starts + 2] = True
        return covered


def line_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    lines = pc.split_pattern(texts, "\n")
    has_word = pc.not_equal(pc.ascii_trim(lines.values, WHITE_SPACE), "")
    row = np.asarray(pc.list_parent_indices(lines).filter(has_word), np.int64)
    line_id = np.asarray(
        lines.values.filter(has_word).dictionary_encode().indices, np.int64
    )
    total = np.bincount(row, minlength=len(texts))
    return total, total - np.bincount(
        np.unique(row << 32 | line_id) >> 32, minlength=len(texts)
    )


def character_counts(texts: pa.Array, characters: str) -> np.ndarray:
    """Count the total occurrences of the given ASCII ``characters`` in each text."""
    data, offsets = flatten_bytes(texts)
    return np.diff(
        np.flatnonzero(bytes_isin(data, characters.encode("ascii"))).searchsorted(
            offsets
        )
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.asarray(
        pa.array(first << 32 | second).dictionary_encode().indices, np.int64
    )
