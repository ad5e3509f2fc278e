"""Train a hashed maximum-entropy language model on a corpus and score texts with it.

A text is tokenized into ASCII-lowercased words plus an end token. The most frequent tokens each get
a dedicated class, and the rest are hashed into shared classes by suffix. ``maxent`` predicts the
class from the context. Within a class, a token's probability is proportional to its count plus 0.5
(additive smoothing). Each shared class reserves 0.5 for unseen words, so probabilities sum to 1.

The full token counts stay in a distributed table. Tokens are identified by 64-bit hashes.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property
from math import ceil, log, log10

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import unique_counts, from_binary, to_binary, to_lists
from tillhouse.llm.maxent import NUM_CLASSES, Softmax, gradient_step, update_weights
from tillhouse.llm.tasks import (
    Batches,
    blocks,
    map_batches,
    map_blocks,
    select_doc_texts,
)
from tillhouse.llm.words import split_lowercase_words
from tillhouse.operators.joins import join_lookups
from tillhouse.sources.scratch import staged

SMOOTHING = 0.5
SHARED_CLASSES = 1024
DEDICATED_CLASSES = NUM_CLASSES - SHARED_CLASSES

_END_TOKEN = 0
_SUFFIX_BYTES = 3
_TOKENS_PER_COUNT_BATCH = 1 << 21
_WEIGHT_SLICES = 64
_BYTES_PER_FETCH = 2 << 20
_GRADIENTS_PER_CORE = 8


@dataclass(frozen=True)
class FrequentTokens:
    """The tokens whose counts are broadcast to every task, most frequent first."""

    tokens: np.ndarray
    counts: np.ndarray

    def ranks(self, tokens: np.ndarray) -> np.ndarray:
        """Return the frequency rank of each token, or -1 if it is not a frequent token."""
        return self._index.get_indexer(tokens)

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.tokens)


@dataclass(frozen=True)
class LanguageModel:
    """The model fitted by ``train``. ``counts`` holds the ``count`` of every ``token``."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    frequent: FrequentTokens
    class_mass: np.ndarray
    softmax: Softmax


def train(
    docs: DataFrame,
    steps: int = 4,
    hash_bits: int = 15,
    damping: float = 4.0,
    max_frequent: int = 1 << 19,
) -> LanguageModel:
    """Count all tokens, then fit the weights in one epoch of ``steps`` mini-batch updates.

    Each update aggregates the gradient of its mini-batch across the cluster. Each feature has
    ``2 ** hash_bits`` rows of weights. Up to ``max_frequent`` counts are broadcast; the rest are
    joined during scoring. Null texts are treated as empty, duplicate rows count each time, and
    frequency ties are broken by token hash. Empty input gives a model where all words are unseen.
    """
    texts = select_doc_texts(docs)
    counts = staged(
        map_batches(texts.select("text"), _count_tokens, "token long, count long")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )
    frequent = _get_frequent_tokens(counts, max_frequent)
    distinct_counts, total_counts = _count_by_shared_class(counts)
    class_mass = _compute_class_mass(
        frequent, total_counts + SMOOTHING * (distinct_counts + 1)
    )

    sc = docs.sparkSession.sparkContext
    softmax = Softmax.untrained(class_mass, hash_bits)
    frequent_bc = sc.broadcast(frequent)
    # Each task emits a gradient as large as the model. To amortise that cost, it should read at
    # least one full input split, and about one token per weight however small the splits are.
    n_tokens = int(total_counts.sum())
    n_distinct = int(distinct_counts.sum())
    n_gradients = min(texts.rdd.getNumPartitions(), n_tokens / softmax.weights.size)
    n_tasks = max(
        1, min(ceil(n_gradients / steps), _GRADIENTS_PER_CORE * sc.defaultParallelism)
    )
    for step in range(steps):
        batch_df = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) == step)
        softmax = _updated(
            softmax, batch_df.select("text").coalesce(n_tasks), frequent_bc, damping
        )
    frequent_bc.destroy()
    return LanguageModel(counts, n_tokens, n_distinct, frequent, class_mass, softmax)


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each text.

    ``n_known`` counts the tokens seen in training. ``score`` is the log10 probability of the full
    text, and ``base_score`` is the same using only smoothed unigram counts. A null or empty text
    has just the end token, and there is no limit on text length. Returns one row per input row,
    including duplicates and rows with a null ``doc_id``; empty input gives empty output. Other
    columns are ignored.
    """
    params = (model.frequent, model.class_mass, model.softmax)
    params_bc = docs.sparkSession.sparkContext.broadcast(params)
    partial_df = staged(
        map_blocks(
            select_doc_texts(docs),
            lambda block: _compute_partial_scores(block, *params_bc.value),
            "doc_id long, n_tokens long, by_count double, by_context double, rare array<long>",
        ).withColumn("row", F.monotonically_increasing_id())
    )
    params_bc.destroy()
    # Partial scores treat rare tokens as unseen. Correct those seen in training by their counts.
    rare_tokens = partial_df.select("row", F.explode("rare").alias("token"))
    gain = F.log10(F.col("count") / SMOOTHING + 1)
    corrections = (
        join_lookups(rare_tokens, {"token": model.counts}, "inner")
        .groupBy("row")
        .agg(F.count("*").alias("n_seen"), F.sum(gain).alias("gain"))
    )
    count_score = F.col("by_count") + F.zeroifnull("gain")
    total_mass = model.n_tokens + SMOOTHING * (model.n_distinct + 1)
    partial_df = partial_df.withColumn(
        "n_frequent", F.col("n_tokens") - F.size("rare")
    ).drop("rare")
    return partial_df.join(corrections, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_frequent") + F.zeroifnull("n_seen")).alias("n_known"),
        (count_score - F.col("n_tokens") * log10(total_mass)).alias("base_score"),
        (count_score + F.col("by_context")).alias("score"),
    )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return token hashes and per-text offsets. A token's low bits encode its shared class."""
    words = split_lowercase_words(texts)
    suffix_len = np.minimum(words.lengths, _SUFFIX_BYTES)
    suffixes = words._replace(
        starts=words.starts + words.lengths - suffix_len, lengths=suffix_len
    )
    class_mask = np.uint64(SHARED_CLASSES - 1)
    tokens = (words.hashes() & ~class_mask | suffixes.hashes() & class_mask).view(
        np.int64
    )
    return np.insert(tokens, words.offsets[1:], _END_TOKEN), words.offsets + np.arange(
        len(words.offsets)
    )


def _assign_classes(tokens: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    has_dedicated_class = (ranks >= 0) & (ranks < DEDICATED_CLASSES)
    return np.where(
        has_dedicated_class, ranks, DEDICATED_CLASSES + (tokens & SHARED_CLASSES - 1)
    )


def _count_tokens(batches: Batches) -> Batches:
    for batch in blocks(batches, size=4 * _TOKENS_PER_COUNT_BATCH):
        chunks = [_tokenize(block["text"])[0] for block in blocks([batch])]
        yield pa.record_batch(
            list(unique_counts(np.concatenate(chunks))), names=["token", "count"]
        )


def _get_frequent_tokens(counts: DataFrame, limit: int) -> FrequentTokens:
    """Collect all tokens above the lowest count threshold that keeps at most ``limit`` tokens."""
    # Safe to collect: a corpus of N tokens has fewer than sqrt(2 N) distinct counts.
    histogram = counts.groupBy("count").agg(F.count("*").alias("tokens")).toArrow()
    histogram = histogram.sort_by([("count", "descending")])
    exceeds_limit = np.cumsum(histogram["tokens"].to_numpy()) > limit
    threshold = int(histogram["count"].to_numpy()[exceeds_limit].max(initial=0))
    top_tokens = counts.where(F.col("count") > threshold).toArrow()
    top_tokens = top_tokens.sort_by([("count", "descending"), ("token", "ascending")])
    return FrequentTokens(
        top_tokens["token"].to_numpy(), top_tokens["count"].to_numpy()
    )


def _count_by_shared_class(counts: DataFrame) -> np.ndarray:
    """Return the distinct and total token counts for each shared class."""
    totals = np.zeros((2, SHARED_CLASSES), np.int64)
    by_class = counts.groupBy(F.col("token").bitwiseAND(SHARED_CLASSES - 1))
    for class_id, *class_totals in by_class.agg(F.count("*"), F.sum("count")).collect():
        totals[:, class_id] = class_totals
    return totals


def _compute_class_mass(
    frequent: FrequentTokens, shared_mass: np.ndarray
) -> np.ndarray:
    """Return each class's smoothed count after moving the top tokens to dedicated classes."""
    tokens = frequent.tokens[:DEDICATED_CLASSES]
    mass = frequent.counts[:DEDICATED_CLASSES] + SMOOTHING
    moved_mass = np.bincount(tokens & SHARED_CLASSES - 1, mass, SHARED_CLASSES)
    return np.concatenate(
        [mass, np.zeros(DEDICATED_CLASSES - len(mass)), shared_mass - moved_mass]
    )


def _updated(
    softmax: Softmax, texts: DataFrame, frequent: Broadcast, damping: float
) -> Softmax:
    """Apply one synchronous update in place. Gradient aggregation is partitioned by slice."""
    softmax_bc = texts.sparkSession.sparkContext.broadcast(softmax)
    slice_size = softmax.weights.size // _WEIGHT_SLICES

    def compute_gradients(batches: Batches) -> Batches:
        counts = np.zeros((2, *softmax_bc.value.weights.shape), np.float32)
        for block in blocks(batches):
            tokens, offsets = _tokenize(block["text"])
            classes = _assign_classes(tokens, frequent.value.ranks(tokens))
            softmax_bc.value.add_counts(counts, tokens, classes, offsets)
        for slice_id, values in enumerate(
            counts.reshape(2, -1, slice_size).swapaxes(0, 1)
        ):
            yield _serialize_slice(slice_id, values)

    def compute_updates(batches: Batches) -> Batches:
        slice_totals = defaultdict(lambda: np.zeros((2, slice_size)))
        for batch in batches:
            values = from_binary(batch["values"], np.float32)[0].reshape(
                -1, 2, slice_size
            )
            for slice_id, counts in zip(batch["slice"].to_pylist(), values):
                slice_totals[slice_id] += counts
        for slice_id, counts in slice_totals.items():
            yield _serialize_slice(slice_id, gradient_step(*counts, damping))

    schema = "slice long, values binary"
    updates = map_batches(
        map_batches(texts, compute_gradients, schema).repartition("slice"),
        compute_updates,
        schema,
    )
    # Results are copied several times on the way to the driver, so fetch them in small partitions.
    partitioned_updates = updates.repartition(
        ceil(softmax.weights.nbytes / _BYTES_PER_FETCH)
    )
    slices = softmax.weights.reshape(_WEIGHT_SLICES, slice_size)
    for slice_id, values in partitioned_updates.toLocalIterator():
        slices[slice_id] = update_weights(
            slices[slice_id], np.frombuffer(values, np.float32)
        )
    softmax_bc.destroy()
    return softmax


def _serialize_slice(number: int, values: np.ndarray) -> pa.RecordBatch:
    flat = values.astype(np.float32).ravel()
    return pa.record_batch(
        {"slice": [number], "values": to_binary(flat, np.array([0, len(flat)]))}
    )


def _compute_partial_scores(
    block: pa.RecordBatch,
    frequent: FrequentTokens,
    class_mass: np.ndarray,
    softmax: Softmax,
) -> dict:
    tokens, offsets = _tokenize(block["text"])
    ranks = frequent.ranks(tokens)
    classes = _assign_classes(tokens, ranks)
    rare_idx = np.flatnonzero(ranks < 0)
    counts = np.zeros(len(tokens))
    counts[ranks >= 0] = frequent.counts[ranks[ranks >= 0]]
    context_scores = softmax.log_probabilities(tokens, classes, offsets) - np.log(
        class_mass[classes]
    )
    return {
        "doc_id": block["doc_id"],
        "n_tokens": np.diff(offsets),
        "by_count": np.add.reduceat(np.log10(counts + SMOOTHING), offsets[:-1]),
        "by_context": np.add.reduceat(context_scores, offsets[:-1]) / log(10),
        "rare": to_lists(tokens[rare_idx], np.searchsorted(rare_idx, offsets)),
    }
