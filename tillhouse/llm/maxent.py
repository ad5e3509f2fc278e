"""Class-factored softmax over hashed context features (based on Mikolov et al., 2011).

A word class is encoded as three digits, and its probability is the product of three softmaxes over
``BRANCHING_FACTOR`` branches each. A branch's logit is its log frequency plus one weight per
context feature. Each feature and digit prefix hash to a row holding the weights of all branches.

Each context produces two features. One hashes its tokens, so that rare words get their own
n-grams. The other hashes their classes, which generalises to words with the same suffix.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from tillhouse.llm.arrays import mix64, offsets_to_parent_indices
from tillhouse.llm.words import extend_hashes

BRANCHING_FACTOR = 16
TREE_DEPTH = 3
NUM_CLASSES = BRANCHING_FACTOR**TREE_DEPTH
# Lookback offsets for each context: a bigram, a trigram and two skip bigrams.
CONTEXT_OFFSETS = ((1,), (1, 2), (2,), (3,))
NUM_FEATURES = 2 * len(CONTEXT_OFFSETS)

# Weights are clipped so that exp() cannot overflow.
_MAX_WEIGHT = 8.0
_TOKENS_AT_ONCE = 8192
# Decisions per pass over a column of counts, enough to amortise loading that column.
_DECISIONS_AT_ONCE = 32 * _TOKENS_AT_ONCE
_ROWS_AT_ONCE = 2048
_CACHE_LINE_BYTES = 64


@dataclass(frozen=True)
class Softmax:
    """Hierarchical softmax with log-frequency ``priors`` per level and ``weights`` per feature."""

    priors: list[np.ndarray]
    weights: np.ndarray

    @classmethod
    def untrained(cls, class_frequencies: np.ndarray, hash_bits: int) -> "Softmax":
        """Create a zero-weight model that predicts the class priors regardless of context."""
        priors = []
        for level in range(TREE_DEPTH):
            probs = (
                class_frequencies.reshape(
                    BRANCHING_FACTOR**level, BRANCHING_FACTOR, -1
                ).sum(axis=2)
                / class_frequencies.sum()
            )
            log_probs = np.log(
                probs, where=probs > 0, out=np.full(probs.shape, -np.inf)
            )
            priors.append(log_probs.astype(np.float32))
        return cls(
            priors,
            np.zeros((NUM_FEATURES, 1 << hash_bits, BRANCHING_FACTOR), np.float32),
        )

    def log_probabilities(
        self, tokens: np.ndarray, classes: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each token's class given the preceding tokens."""
        log_probs = np.zeros(len(classes))
        for chunk, _, targets, exp_logits, totals in self._decisions(
            tokens, classes, offsets
        ):
            log_probs[chunk] += np.log(
                exp_logits.take(
                    np.arange(0, exp_logits.size, BRANCHING_FACTOR) + targets
                )
                / totals
            )
        return log_probs

    def add_counts(
        self,
        counts: np.ndarray,
        tokens: np.ndarray,
        classes: np.ndarray,
        offsets: np.ndarray,
    ) -> None:
        """Accumulate observed (``counts[0]``) and expected (``counts[1]``) counts per weight.

        Their difference is the gradient of the log likelihood.
        """
        # Adding two floats at a time as one complex number halves the cost of the scatter-add.
        # One column of these pairs fits in the CPU cache, while a table of full rows does not.
        by_row = counts[1].view(np.complex64).swapaxes(1, 2)
        by_column = by_row.copy()
        for feature_rows, targets, probs in _iter_decision_batches(
            self._decisions(tokens, classes, offsets)
        ):
            for seen, expected, row_indices in zip(counts[0], by_column, feature_rows):
                np.add.at(
                    seen.ravel(),
                    row_indices * BRANCHING_FACTOR + targets,
                    np.float32(1),
                )
                for column, prob_pairs in zip(expected, probs):
                    np.add.at(column, row_indices, prob_pairs)
        by_row[:] = by_column

    def moved(self, step: np.ndarray) -> "Softmax":
        """Return a copy of the model with ``step`` applied to its weights."""
        return replace(self, weights=update_weights(self.weights, step))

    def __reduce__(self) -> tuple:
        return _build_aligned_softmax, (self.priors, self.weights)

    def _decisions(
        self, tokens: np.ndarray, classes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple]:
        """Yield (slice, feature rows, target branches, exp(logits), sums) per chunk and level."""
        contexts = np.array(
            [*_hash_contexts(tokens, offsets), *_hash_contexts(classes, offsets)]
        )
        unused_bits = np.uint64(65 - self.weights.shape[1].bit_length())
        multipliers = mix64(
            np.arange(2 * len(self.priors[-1]), dtype=np.uint64)
        ) | np.uint64(1)
        for chunk in _iter_slices(len(classes), _TOKENS_AT_ONCE):
            for level, prior in enumerate(self.priors):
                prefixes = classes[chunk] // BRANCHING_FACTOR ** (
                    TREE_DEPTH - 1 - level
                )
                nodes = prefixes // BRANCHING_FACTOR
                hashes = contexts[:, chunk] * multipliers.take(nodes + len(prior))
                feature_rows = np.right_shift(hashes, unused_bits, out=hashes).view(
                    np.int64
                )
                exp_logits = prior.take(nodes, axis=0)
                for block in _iter_slices(len(exp_logits), _ROWS_AT_ONCE):
                    logits = exp_logits[block]
                    for table, row_indices in zip(self.weights, feature_rows[:, block]):
                        logits += table.take(row_indices, axis=0)
                    np.exp(logits, out=logits)
                yield chunk, feature_rows, prefixes - nodes * BRANCHING_FACTOR, exp_logits, np.einsum(
                    "ij->i", exp_logits
                )


def gradient_step(seen: np.ndarray, expected: np.ndarray, damping: float) -> np.ndarray:
    """Return the gradient divided by each weight's curvature and by the number of features.

    ``damping`` shrinks the updates of weights supported by only a few tokens.
    """
    return (seen - expected) / (((seen + expected) / 2 + damping) * NUM_FEATURES)


def update_weights(weights: np.ndarray, step: np.ndarray) -> np.ndarray:
    """Return the weights, or a slice of them, with ``step`` added and the result clipped."""
    return (weights + step.reshape(weights.shape)).clip(-_MAX_WEIGHT, _MAX_WEIGHT)


def _iter_slices(length: int, size: int) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _build_aligned_softmax(priors: list[np.ndarray], weights: np.ndarray) -> Softmax:
    """Rebuild a pickled model, aligning each weight row to occupy one cache line instead of two."""
    buffer = np.empty(weights.nbytes + _CACHE_LINE_BYTES, np.uint8)
    start = -buffer.ctypes.data % _CACHE_LINE_BYTES
    aligned = np.ndarray(weights.shape, weights.dtype, buffer, start)
    aligned[:] = weights
    return Softmax(priors, aligned)


def _iter_decision_batches(decisions: Iterator[tuple]) -> Iterator[tuple]:
    """Yield large batches of feature rows, targets and probabilities (one column per branch pair).

    The buffers are reused, so each batch overwrites the previous one.
    """
    buffers = (
        np.empty((NUM_FEATURES, _DECISIONS_AT_ONCE), np.int64),
        np.empty(_DECISIONS_AT_ONCE, np.int64),
        np.empty((BRANCHING_FACTOR // 2, _DECISIONS_AT_ONCE), np.complex64),
    )
    filled = 0
    for _, feature_rows, targets, exp_logits, totals in decisions:
        if filled + len(targets) > _DECISIONS_AT_ONCE:
            yield tuple(buffer[..., :filled] for buffer in buffers)
            filled = 0
        exp_logits /= totals[:, None]
        for buffer, values in zip(
            buffers, (feature_rows, targets, exp_logits.view(np.complex64).T)
        ):
            buffer[..., filled : filled + len(targets)] = values
        filled += len(targets)
    yield tuple(buffer[..., :filled] for buffer in buffers)


def _hash_contexts(tokens: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Yield per-token hashes for each context. Texts are left-padded with a reserved token."""
    max_lookback = max(map(max, CONTEXT_OFFSETS))
    positions = np.arange(len(tokens)) + max_lookback * (
        offsets_to_parent_indices(offsets) + 1
    )
    padded = np.zeros(len(tokens) + max_lookback * len(offsets), np.uint64)
    padded[positions] = tokens.view(np.uint64) + np.uint64(1)
    unigram_hashes = extend_hashes(np.ones(1, np.uint64), padded)
    for first_distance, *other_distances in CONTEXT_OFFSETS:
        context = unigram_hashes.take(positions - first_distance)
        for distance in other_distances:
            context = extend_hashes(context, padded.take(positions - distance))
        yield context
