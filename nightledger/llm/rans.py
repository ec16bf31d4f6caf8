"""A range asymmetric numeral system for token ids, on many lanes at once.

All blocks share one table of frequencies. Each block of ids is coded on its own, by lanes
that take turns; what a lane holds at the block's start and where the block's words begin
is its checkpoint, from which it can be decoded without any other block. Several blocks
are coded and decoded side by side.
"""

from __future__ import annotations

import numpy as np

from nightledger._workers import ship_by_value

ship_by_value(__name__)

# Frequencies add up to two to this power.
SCALE_BITS = 20
LANES = 32
STEPS = 256
BLOCK = LANES * STEPS
_LEAST = np.uint64(1 << 31)
_WORD = np.uint64(32)
_SCALE = np.uint64(SCALE_BITS)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Frequencies that add up to ``2 ** SCALE_BITS``, at least 1 for each id that occurs."""
    whole, total = 1 << SCALE_BITS, int(counts.sum())
    if np.count_nonzero(counts) > whole // 2:
        raise ValueError("too many different ids for the frequency table")
    scaled = np.where(counts > 0, np.maximum(np.floor(counts * (whole / max(total, 1))), 1), 0).astype(np.int64)
    # What rounding left over or took too much is settled on the most frequent ids.
    for at in np.argsort(-scaled, kind="stable"):
        change = max(whole - int(scaled.sum()), 1 - int(scaled[at]) // 2)
        if not change or not scaled[at]:
            break
        scaled[at] += change
    return scaled


class Coder:
    """Codes blocks of ids by one table of scaled frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.share = frequencies.astype(np.uint64)
        self.below = np.cumsum(self.share) - self.share
        self.filler = int(np.argmax(frequencies)) if len(frequencies) else 0
        self.id_at = np.repeat(np.arange(len(frequencies), dtype=np.int32), frequencies)

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each block's lane states and number of words, and the words of all blocks. The last
        block is filled up with the most frequent id."""
        blocks = -(-len(ids) // BLOCK)
        turns = np.full(blocks * BLOCK, self.filler, np.int64)
        turns[:len(ids)] = ids
        turns = turns.reshape(blocks, STEPS, LANES)
        state = np.full((blocks, LANES), _LEAST)
        words, out = np.empty((blocks, STEPS, LANES), np.uint32), np.empty((blocks, STEPS, LANES), bool)
        for step in range(STEPS - 1, -1, -1):
            share, below = self.share[turns[:, step]], self.below[turns[:, step]]
            full = state >= share << np.uint64(63 - SCALE_BITS)
            out[:, step], words[:, step] = full, state & np.uint64(0xFFFFFFFF)
            state = np.where(full, state >> _WORD, state)
            times = state // share
            state = (times << _SCALE) + (state - times * share) + below
        return state, out.sum(axis=(1, 2)), words[out]

    def decode(self, state: np.ndarray, sizes: np.ndarray, words: np.ndarray) -> np.ndarray:
        """The ids of the blocks whose checkpoints are given, one row for each block."""
        ids = np.empty((len(state), STEPS, LANES), np.int32)
        at = (np.cumsum(sizes) - sizes)[:, None]
        words = np.append(words, np.uint32(0)).astype(np.uint64)
        low = np.uint64((1 << SCALE_BITS) - 1)
        for step in range(STEPS):
            slot = state & low
            found = self.id_at[slot.astype(np.int64)]
            ids[:, step] = found
            state = self.share[found] * (state >> _SCALE) + slot - self.below[found]
            short = state < _LEAST
            taken = np.cumsum(short, axis=1)
            state = np.where(short, state << _WORD | words[np.minimum(at + taken - 1, len(words) - 1)], state)
            at = at + taken[:, -1:]
        return ids.reshape(len(state), BLOCK)
