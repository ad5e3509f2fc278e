"""Parity sketches of shingle sets.

Each shingle flips the bit indexed by its 64-bit hash. Shared shingles cancel out, so the Hamming
distance between two sketches is at most the size of the sets' symmetric difference. The sketch has
two uses. Split into more segments than a similar pair can differ in, it provides join keys: such a
pair must agree on whole segments. Folded to a few bits per shingle, it is a fast Hamming prefilter.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    from_binary,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    is_run_start,
    segment_sums,
)
from tillhouse.llm.words import extend_hashes, split_lowercase_words

_BAND_GROWTH = 1.5
_FOLDED_BITS_PER_SHINGLE = 4


class Sets(NamedTuple):
    """The sorted, distinct shingle hashes of each text in a batch."""

    shingles: np.ndarray
    offsets: np.ndarray

    @classmethod
    def stored_in(cls, column: pa.Array | pa.ChunkedArray) -> "Sets":
        """Decode shingle sets from a binary column."""
        array = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        return cls(*from_binary(array, np.uint64))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each text."""
        return np.diff(self.offsets)

    def of(self, index: int) -> np.ndarray:
        """Return the shingles of the text at ``index``."""
        return self.shingles[self.offsets[index] : self.offsets[index + 1]]


class BandEntries(NamedTuple):
    """Size band assignments. A similar set differs in at most ``slack`` of the ``segments``."""

    texts: np.ndarray
    bands: np.ndarray
    slack: np.ndarray
    segments: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle length in ``words``, and the minimum Jaccard index in ``percent`` to link texts."""

    words: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the percentage lies from 1 to 100"
            )

    def shingle(self, texts: pa.Array) -> Sets:
        """Build each text's shingle set. A text with some words but too few yields one shingle."""
        words = split_lowercase_words(texts)
        counts = np.diff(words.offsets)
        # Zero-pad between texts so that a short text still forms a full shingle.
        starts = lengths_to_offsets(counts + self.words)
        padded = np.zeros(starts[-1], np.uint64)
        padded[concat_ranges(starts[:-1], counts)] = words.hashes()
        ngram_hashes = padded[: -self.words]
        for step in range(1, self.words):
            ngram_hashes = extend_hashes(
                ngram_hashes, padded[step : step + len(ngram_hashes)]
            )

        counts = np.maximum(counts - self.words + 1, counts > 0)
        shingles = ngram_hashes[concat_ranges(starts[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = is_run_start(shingles)
        is_first[offsets[:-1][counts > 0]] = True
        return Sets(
            shingles[is_first], lengths_to_offsets(segment_sums(is_first, offsets))
        )

    def entries(self, sizes: np.ndarray) -> BandEntries:
        """Assign sets to size bands.

        A pair is joined in the band of its smaller set, so a set may also be in the band below.
        """
        own_bands = np.searchsorted(self._band_limits, sizes)
        min_bands = np.searchsorted(self._band_limits, -(-sizes * self.percent // 100))
        own_band_sets = np.flatnonzero(sizes)
        lower_band_sets = np.flatnonzero(min_bands < own_bands)
        text_indices = np.append(own_band_sets, lower_band_sets)
        bands = np.append(own_bands[own_band_sets], min_bands[lower_band_sets])
        limits = self._band_limits[bands]
        # Extra segments let a set skip its most frequent join keys.
        segment_counts = (self._slack(limits) + 1) * 5 // 4 + 2
        return BandEntries(
            text_indices,
            bands,
            self._slack(np.minimum(sizes[text_indices], limits)),
            segment_counts,
        )

    def may_link(
        self, distances: np.ndarray, size: int, other_sizes: np.ndarray
    ) -> np.ndarray:
        """Check whether the sketch distances allow a match. Exact for true symmetric differences."""
        differences = np.maximum(distances, np.abs(other_sizes - size))
        return differences * (100 + self.percent) <= (size + other_sizes) * (
            100 - self.percent
        )

    def links(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Check whether the exact Jaccard index of two sets meets the threshold."""
        overlap = len(np.intersect1d(left, right, assume_unique=True))
        return 100 * overlap >= self.percent * (len(left) + len(right) - overlap)

    def _slack(self, smaller_sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference of a linked pair, given its smaller set's size."""
        return smaller_sizes * (100 - self.percent) // self.percent

    @cached_property
    def _band_limits(self) -> np.ndarray:
        growth = max(_BAND_GROWTH, 100 / self.percent)
        limits = [2]
        while limits[-1] < 1 << 31:
            limits.append(ceil(limits[-1] * growth))
        return np.array(limits)


def compute_segment_keys(sets: Sets, entries: BandEntries) -> np.ndarray:
    """Hash the parity, band and position of each segment of each entry into a join key.

    The lowest bit marks the band as odd or even, which distinguishes a set's two entries.
    """
    sizes = sets.sizes[entries.texts]
    segment_offsets = lengths_to_offsets(entries.segments)
    shingles = sets.shingles[concat_ranges(sets.offsets[entries.texts], sizes)]
    local_segment_ids = (shingles >> np.uint64(33)).view(np.int64) * np.repeat(
        entries.segments, sizes
    ) >> 31
    segment_ids = np.repeat(segment_offsets[:-1], sizes) + local_segment_ids

    # The shingles are sorted, so a segment's parity is the XOR of the prefix XORs at its bounds.
    prefix_xor = np.append(np.uint64(0), np.bitwise_xor.accumulate(shingles))
    boundary_xor = prefix_xor[
        lengths_to_offsets(np.bincount(segment_ids, minlength=segment_offsets[-1]))
    ]
    entry_indices = offsets_to_parent_indices(segment_offsets)
    bands = entries.bands[entry_indices]
    positions = np.arange(len(entry_indices)) - segment_offsets[entry_indices]
    keys = extend_hashes(
        mix64((bands << 32 | positions).view(np.uint64)),
        boundary_xor[1:] ^ boundary_xor[:-1],
    )
    return keys.view(np.int64) & ~1 | bands & 1


def folded(sets: Sets) -> np.ndarray:
    """Return equal-width folded parity sketches, as one row of 64-bit words per set."""
    width = 64 * ceil(_FOLDED_BITS_PER_SHINGLE * sets.sizes.max() / 64)
    bits = np.zeros(len(sets.sizes) * width, np.uint8)
    bit_indices = offsets_to_parent_indices(sets.offsets) * width + (
        sets.shingles % np.uint64(width)
    ).view(np.int64)
    np.add.at(bits, bit_indices, np.uint8(1))
    return np.packbits(bits & 1).view(np.uint64).reshape(len(sets.sizes), -1)


def merge_linked_groups(
    sets: Sets, groups: np.ndarray, similarity: SimilarityConfig
) -> np.ndarray:
    """Merge the groups of every linked pair of sets, keeping the earlier set's group label.

    Sets already in the same group are skipped, so near duplicates cost one comparison each.
    """
    sketches = folded(sets)
    sizes = sets.sizes
    groups = groups.copy()
    for i in range(len(groups) - 1):
        candidates = i + 1 + np.flatnonzero(groups[i + 1 :] != groups[i])
        distances = np.bitwise_count(sketches[candidates] ^ sketches[i]).sum(
            axis=1, dtype=np.int64
        )
        for j in candidates[
            similarity.may_link(distances, sizes[i], sizes[candidates])
        ]:
            if groups[j] != groups[i] and similarity.links(sets.of(i), sets.of(j)):
                groups[groups == groups[j]] = groups[i]
    return groups
