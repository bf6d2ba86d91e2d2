"""Static, interleaved range asymmetric numeral system (rANS) coder (Duda, 2013; Giesen, 2014).

Symbol ``i`` of a block is assigned to lane ``i % n_lanes``. Each lane has a 63-bit state, and all
lanes share one stream of 32-bit words, so NumPy advances every lane in one vectorised step.
"""

from dataclasses import dataclass

import numpy as np

from lintel.llm.shards import CorruptFileError

# Frequencies sum to 2 ** PRECISION.
PRECISION = 20
MAX_LANES = 1024

# Each lane stores an eight-byte state, so short blocks get fewer lanes.
_MIN_SYMBOLS_PER_LANE = 512

_WORD_BITS = 32
_LOWEST_STATE = 2**31
_STATE_BITS = 63


def scale_counts(counts: np.ndarray) -> np.ndarray:
    """Normalise ``counts`` to a frequency table in which every observed symbol gets at least 1."""
    is_observed = counts > 0
    remaining_slots = 2**PRECISION - int(is_observed.sum())
    if remaining_slots < 0:
        raise ValueError(f"at most {2**PRECISION} different ids can be coded")
    frequencies = is_observed + (
        counts / max(counts.sum(), 1) * remaining_slots
    ).astype(np.int64)
    frequencies[counts.argmax()] += 2**PRECISION - frequencies.sum()
    return frequencies


@dataclass(frozen=True)
class EncodedBlock:
    """``count`` encoded symbols: each lane's initial decoder state and the shared word stream."""

    count: int
    states: np.ndarray
    words: np.ndarray


class RansCoder:
    """Encodes and decodes independent blocks with one table of ``frequencies``."""

    def __init__(self, frequencies: np.ndarray) -> None:
        self._frequency = frequencies.astype(np.int64)
        self._first_slot = np.cumsum(self._frequency) - self._frequency
        self._symbol_at = np.repeat(
            np.arange(len(frequencies), dtype=np.int32), self._frequency
        )

    def encode(self, symbols: np.ndarray) -> EncodedBlock:
        """Encode a block in reverse so that it decodes in the original order."""
        frequencies = self._frequency[symbols]
        slot_offsets = self._first_slot[symbols]
        if not frequencies.all():
            raise ValueError("the block holds a symbol that the frequency table lacks")
        n_lanes = min(max(len(symbols) // _MIN_SYMBOLS_PER_LANE, 1), MAX_LANES)
        states = np.full(n_lanes, _LOWEST_STATE, np.int64)
        words = [np.empty(0, np.int64)]
        for start in reversed(range(0, len(symbols), n_lanes)):
            frequency = frequencies[start : start + n_lanes]
            state = states[: len(frequency)]
            (renorm_lanes,) = (
                state >> (_STATE_BITS - PRECISION) >= frequency
            ).nonzero()
            words.append(state[renorm_lanes])
            state[renorm_lanes] >>= _WORD_BITS
            quotient, remainder = np.divmod(state, frequency)
            state[:] = (
                (quotient << PRECISION)
                + remainder
                + slot_offsets[start : start + n_lanes]
            )
        return EncodedBlock(
            len(symbols), states, np.concatenate(words[::-1]).astype(np.uint32)
        )

    def decode(self, block: EncodedBlock) -> np.ndarray:
        """Decode a block, verifying that every lane ends in the encoder's initial state."""
        states, offset = block.states.astype(np.int64), 0
        symbols = np.empty(block.count, np.int32)
        for start in range(0, block.count, len(states)):
            state = states[: block.count - start]
            slot = state & (2**PRECISION - 1)
            symbol = symbols[start : start + len(state)] = self._symbol_at.take(slot)
            state >>= PRECISION
            state *= self._frequency.take(symbol)
            state += slot - self._first_slot.take(symbol)
            (renorm_lanes,) = (state < _LOWEST_STATE).nonzero()
            if offset + len(renorm_lanes) > len(block.words):
                raise CorruptFileError("a block ends before its last symbol")
            state[renorm_lanes] = (
                state[renorm_lanes] << _WORD_BITS
                | block.words[offset : offset + len(renorm_lanes)]
            )
            offset += len(renorm_lanes)
        if offset != len(block.words) or (states != _LOWEST_STATE).any():
            raise CorruptFileError("a block does not decode to its starting state")
        return symbols
