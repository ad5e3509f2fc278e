"""Vectorized word splitting and hashing. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import from_binary, mix64

_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_LONG_SPAN_BYTES = 32


class Spans(NamedTuple):
    """Byte ranges in a batch of UTF-8 texts. ``offsets`` marks where each text's spans start."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per span. Short spans are hashed in vectorized 8-byte steps."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        hashes = mix64(self.lengths.astype(np.uint64))
        for offset in range(0, _LONG_SPAN_BYTES, 8):
            active = np.flatnonzero(self.lengths > offset) if offset else slice(None)
            masks = _PREFIX_MASKS[np.minimum(self.lengths[active] - offset, 8)]
            hashes[active] = mix64(
                hashes[active] ^ (uint64_view[self.starts[active] + offset] & masks)
            )
        long_spans = np.flatnonzero(self.lengths > _LONG_SPAN_BYTES)
        hashes[long_spans] = [
            xxh3_64_intdigest(padded.data[start : start + length])
            for start, length in zip(
                self.starts[long_spans].tolist(), self.lengths[long_spans].tolist()
            )
        ]
        return hashes


def is_word_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are not ASCII whitespace."""
    return (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))


def find_spans(mask: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Find the maximal runs of bytes selected by ``mask``, split at text boundaries."""
    is_continuation = np.zeros(len(data) + 1, bool)
    np.logical_and(mask[1:], mask[:-1], out=is_continuation[1:-1])
    is_continuation[offsets] = False
    starts = np.flatnonzero(mask > is_continuation[:-1])
    inclusive_ends = np.flatnonzero(mask > is_continuation[1:])
    return Spans(
        data, starts, inclusive_ends - starts + 1, np.searchsorted(starts, offsets)
    )


def split_lowercase_words(texts: pa.Array) -> Spans:
    """Split texts into word spans, lowercasing ASCII letters only."""
    data, offsets = from_binary(pc.ascii_lower(texts))
    return find_spans(is_word_byte(data), data, offsets)


def extend_hashes(hashes: np.ndarray, next_elements: np.ndarray) -> np.ndarray:
    """Return the hash of each sequence after appending one element."""
    return mix64(hashes * np.uint64(0x9E3779B97F4A7C15) + next_elements)
