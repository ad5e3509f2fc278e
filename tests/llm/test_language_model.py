import pickle
import random
import tracemalloc
from collections import Counter
from math import log10

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    split_lowercase_words,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_rows
from tillhouse.llm import language_model, maxent
from tillhouse.llm.maxent import NUM_CLASSES, Softmax


def tokens(text):
    return [*split_lowercase_words(text), None]


def generate_patterned_text(seed):
    """Generate text in which each word depends on the word two positions earlier."""
    rng = random.Random(seed)
    word_ids = [rng.randrange(40), rng.randrange(40)]
    for _ in range(100):
        word_ids.append((word_ids[-2] * 7 + rng.choice([1, 2])) % 40)
    return " ".join(f"w{word_id}" for word_id in word_ids)


def random_softmax():
    rng = np.random.default_rng(0)
    untrained = Softmax.untrained(rng.uniform(1, 9, NUM_CLASSES), hash_bits=6)
    return untrained.moved(rng.normal(size=untrained.weights.shape).astype(np.float32))


def test_class_probabilities_sum_to_one():
    texts = np.column_stack(
        [np.tile([5, 900, 77], (NUM_CLASSES, 1)), np.arange(NUM_CLASSES)]
    )
    classes = texts.ravel()
    offsets = np.arange(0, texts.size + 1, 4)
    log_probs = random_softmax().log_probabilities(classes, classes, offsets)
    assert np.exp(log_probs[3::4]).sum() == pytest.approx(1, abs=1e-5)


def test_log_likelihood_gradient_matches_finite_difference():
    softmax = random_softmax()
    rng = np.random.default_rng(1)
    classes = rng.integers(NUM_CLASSES, size=50)
    batch = classes, classes, np.array([0, 20, 50])
    counts = np.zeros((2, *softmax.weights.shape), np.float32)
    softmax.add_counts(counts, *batch)
    delta = 0.01 * rng.normal(size=softmax.weights.shape).astype(np.float32)
    loglik_plus, loglik_minus = (
        softmax.moved(sign * delta).log_probabilities(*batch).sum() for sign in (1, -1)
    )
    assert (loglik_plus - loglik_minus) / 2 == pytest.approx(
        ((counts[0] - counts[1]) * delta).sum(), rel=0.01
    )


def test_vectorized_counts_match_row_by_row_counts(monkeypatch):
    for name, size in [
        ("_ROWS_AT_ONCE", 3),
        ("_TOKENS_AT_ONCE", 8),
        ("_DECISIONS_AT_ONCE", 32),
    ]:
        monkeypatch.setattr(maxent, name, size)
    softmax = random_softmax()
    classes = np.random.default_rng(2).integers(NUM_CLASSES, size=50)
    batch = classes * 7, classes, np.array([0, 20, 50])
    counts, expected = np.ones((2, 2, *softmax.weights.shape), np.float32)
    softmax.add_counts(counts, *batch)
    for _, rows, choices, odds, totals in softmax._decisions(*batch):
        for (feature, i), row in np.ndenumerate(rows):
            expected[0, feature, row, choices[i]] += 1
            expected[1, feature, row] += odds[i] / totals[i]
    assert np.array_equal(counts, expected)
    assert (counts[0] - 1).sum() == 50 * maxent.TREE_DEPTH * maxent.NUM_FEATURES


def test_deserialized_weights_are_cache_line_aligned():
    softmax = random_softmax()
    for deserialized in [pickle.loads(pickle.dumps(softmax)) for _ in range(8)]:
        assert deserialized.weights.ctypes.data % 64 == 0
        assert np.array_equal(deserialized.weights, softmax.weights)


def test_counts_and_base_scores_for_edge_case_rows(spark, no_broadcast):
    training_rows = [
        *make_edge_case_rows(),
        *((i, generate_text(i, 90)) for i in range(20)),
    ]
    rows = training_rows + [
        (i, generate_text(i, 50) + generate_text(i, 9, "south")) for i in range(20, 30)
    ]
    model = language_model.train(
        documents(spark, training_rows, ["token"]), steps=2, max_frequent=40
    )
    scored = collect_rows(
        language_model.score(documents(spark, rows, ["row", "score"]), model)
    )

    counts = Counter(token for _, text in training_rows for token in tokens(text))
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert 0 < len(model.frequent.tokens) <= 40
    n_unseen = language_model.SHARED_CLASSES
    assert model.class_mass.sum() == counts.total() + 0.5 * (len(counts) + n_unseen)
    assert Counter(row[0] for row in scored) == Counter(row[0] for row in rows)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    for doc_id, n_tokens, n_known, base_score, score in scored:
        doc_tokens = tokens(dict(rows)[doc_id])
        assert (n_tokens, n_known) == (
            len(doc_tokens),
            sum(token in counts for token in doc_tokens),
        )
        assert base_score == pytest.approx(
            sum(log10((counts[t] + 0.5) / smoothed_total) for t in doc_tokens)
        )
        assert -np.inf < score < 0


def test_predicts_held_out_text_from_skip_gram_context(spark):
    model = language_model.train(
        documents(spark, [(i, generate_patterned_text(i)) for i in range(400)]), 8
    )
    held_out = generate_patterned_text("held out")
    reversed_text = " ".join(held_out.split()[::-1])
    docs = documents(spark, [(1, held_out), (2, reversed_text), (3, held_out.upper())])
    scored = language_model.score(docs, model).orderBy("doc_id")
    original_scores, reversed_scores, uppercase_scores = collect_rows(
        scored, "base_score", "score"
    )
    assert (
        original_scores[1] > 0.6 * original_scores[0]
        and reversed_scores[1] < reversed_scores[0]
    )
    assert uppercase_scores == pytest.approx(original_scores) and reversed_scores[
        0
    ] == pytest.approx(original_scores[0])


def test_words_in_same_shared_class_are_distinct_contexts(spark):
    # Only the end token, "left" and "right" are frequent; the other two words share a suffix.
    texts = ["walking left", "talking right", "left", "right"] * 100
    model = language_model.train(documents(spark, [*enumerate(texts)]), max_frequent=3)
    assert len(model.frequent.tokens) == 3
    eval_texts = ["walking left", "talking left", "talking right", "walking right"]
    scored = language_model.score(documents(spark, [*enumerate(eval_texts)]), model)
    scores = dict(collect_rows(scored, "doc_id", "score"))
    assert scores[0] > scores[1] + 0.3 and scores[2] > scores[3] + 0.3


def test_partitioning_does_not_affect_model(spark):
    rows = [(i, generate_patterned_text(i)) for i in range(40)]
    baseline, partitioned = (
        language_model.train(documents(spark, rows, partitions=n), 2) for n in (1, 8)
    )
    assert baseline.softmax.weights.any()
    assert np.allclose(baseline.softmax.weights, partitioned.softmax.weights, atol=1e-4)


def test_gradient_partition_count_scales_with_corpus_size(spark, monkeypatch):
    original_update = language_model._updated
    partition_counts = []

    def spy_update(softmax, texts, *args):
        partition_counts.append(texts.rdd.getNumPartitions())
        return original_update(softmax, texts, *args)

    def train_weights(num_docs, partitions):
        docs = documents(
            spark,
            [(i, generate_patterned_text(i)) for i in range(num_docs)],
            partitions=partitions,
        )
        return language_model.train(docs, steps=1, hash_bits=5).softmax.weights

    monkeypatch.setattr(language_model, "_updated", spy_update)
    train_weights(40, partitions=8)
    assert np.allclose(
        train_weights(120, partitions=8), train_weights(120, partitions=1), atol=1e-4
    )
    assert partition_counts == [2, 4, 1]


def test_training_keeps_single_copy_of_weights_in_memory(spark):
    docs = documents(spark, [(i, generate_patterned_text(i)) for i in range(10)])
    tracemalloc.start()
    try:
        weights = language_model.train(docs, steps=1).softmax.weights
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert weights.any() and peak < 2 * weights.nbytes


def test_handles_empty_input(spark):
    model = language_model.train(documents(spark, []), steps=1)
    assert language_model.score(documents(spark, []), model).count() == 0
    scored = language_model.score(documents(spark, [(1, "a")]), model)
    ((*counts, base_score, score),) = collect_rows(scored)
    assert counts == [1, 2, 0] and base_score == pytest.approx(0) and score < 0
