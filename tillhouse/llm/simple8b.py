"""Simple-8b compression (Anh and Moffat, 2010): bit-pack integers into 64-bit words.

The top 4 bits of a word are a selector that defines the layout of its 60-bit payload. Selector 0 is
an escape: the payload is an index into a separate array of values that are negative or need more
than 60 bits. Words never cross block boundaries, so each block can be decoded from its offset alone.
"""

from typing import NamedTuple

import numpy as np

from tillhouse.llm.arrays import lengths_to_offsets

BLOCK_SIZE = 512
ESCAPE_SELECTOR = 0
# Value count and bit width for each word layout, indexed by selector.
VALUES_PER_WORD = np.array([1, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS_PER_VALUE = (60, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

_PAYLOAD_BITS = np.uint64(60)


class PackedIntegers(NamedTuple):
    """Encoded integers. ``block_offsets`` holds each block's word offset, then the end offset."""

    words: np.ndarray
    block_offsets: np.ndarray
    escaped: np.ndarray


def pack(values: np.ndarray) -> PackedIntegers:
    """Encode arbitrary 64-bit integers, greedily packing as many as possible into each word."""
    values = values.astype(np.int64).view(np.uint64)
    best_selectors = _find_best_selectors(values)
    starts = _find_word_starts(best_selectors)
    selectors = best_selectors[starts]

    escape_indices = starts[selectors == ESCAPE_SELECTOR]
    escaped_values = values[escape_indices].view(np.int64)
    values[escape_indices] = np.arange(len(escape_indices))

    words = selectors.astype(np.uint64) << _PAYLOAD_BITS
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = starts[word_indices]
        payload = words[word_indices]
        for slot in range(VALUES_PER_WORD[selector]):
            payload |= values[value_offsets + slot] << np.uint64(
                slot * BITS_PER_VALUE[selector]
            )
        words[word_indices] = payload
    block_starts = np.arange(0, len(values) + BLOCK_SIZE, BLOCK_SIZE)
    return PackedIntegers(words, np.searchsorted(starts, block_starts), escaped_values)


def unpack(packed: PackedIntegers, start: int, stop: int) -> np.ndarray:
    """Return the values at positions ``[start, stop)``, decoding only the blocks that hold them."""
    first_word, end_word = packed.block_offsets[
        [start // BLOCK_SIZE, -(-stop // BLOCK_SIZE)]
    ]
    words = packed.words[first_word:end_word]
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(VALUES_PER_WORD[selectors])

    values = np.empty(offsets[-1], np.int64)
    for selector in np.flatnonzero(np.bincount(selectors)):
        word_indices = np.flatnonzero(selectors == selector)
        value_offsets = offsets[word_indices]
        payload = words[word_indices].view(np.int64)
        bits = BITS_PER_VALUE[selector]
        for slot in range(VALUES_PER_WORD[selector]):
            values[value_offsets + slot] = (payload >> slot * bits) & ((1 << bits) - 1)
        if selector == ESCAPE_SELECTOR:
            values[value_offsets] = packed.escaped[values[value_offsets]]
    return values[start % BLOCK_SIZE :][: stop - start]


def _find_best_selectors(values: np.ndarray) -> np.ndarray:
    """Return the densest valid selector for a word starting at each position."""
    # Positions past the end get a sentinel width that never fits, so the last word needs no padding.
    bit_widths = np.full(-(-len(values) // BLOCK_SIZE) * BLOCK_SIZE, 255, np.uint8)
    bit_widths[: len(values)] = np.frexp(values.astype(np.float64))[1]
    max_widths = bit_widths.reshape(-1, BLOCK_SIZE)
    window_size = 1
    fit_counts = np.zeros(max_widths.shape, np.uint8)
    for count, bits in zip(VALUES_PER_WORD[:0:-1], BITS_PER_VALUE[:0:-1]):
        if count > window_size:
            max_widths = np.maximum(
                max_widths[:, : window_size - count],
                max_widths[:, count - window_size :],
            )
            window_size = count
        fits = max_widths <= bits
        if not fits.any():
            break
        fit_counts[:, : fits.shape[1]] += fits
    return (16 - fit_counts.ravel()[: len(values)]) & 15


def _find_word_starts(selectors: np.ndarray) -> np.ndarray:
    """Return the index of each word's first value, using a scan vectorised across blocks."""
    is_start = np.zeros(len(selectors), bool)
    positions = np.arange(0, len(selectors), BLOCK_SIZE)
    block_ends = np.minimum(positions + BLOCK_SIZE, len(selectors))
    while len(positions):
        is_start[positions] = True
        positions = positions + VALUES_PER_WORD[selectors[positions]]
        is_active = positions < block_ends
        positions = positions[is_active]
        block_ends = block_ends[is_active]
    return np.flatnonzero(is_start)
