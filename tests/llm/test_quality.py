from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import documents, make_edge_case_rows, generate_text
from tests.llm.plain import BASE_STAT_COLUMNS, compute_base_statistics
from tests.support import collect_rows
from tillhouse.llm import quality
from tillhouse.llm.isolation_forest import IsolationForest
from tillhouse.sources.scratch import staged

LABELS_SCHEMA = "doc_id long, quality int"

# Synthetic corruptions used to generate low-quality text.
TEXT_CORRUPTIONS = [
    lambda text: text.replace(" ", "### "),
    lambda text: text.replace(" ", " | "),
    lambda text: text.upper().replace(" ", "!! "),
]


@pytest.fixture(scope="module")
def corpus(spark):
    """Return documents and their rule statistics, with every third document corrupted."""
    texts = [generate_text(i, 60 + i % 400) for i in range(600)]
    mixed_texts = [
        text if i % 3 else TEXT_CORRUPTIONS[i // 3 % 3](text)
        for i, text in enumerate(texts)
    ]
    docs = documents(spark, [*enumerate(mixed_texts)], ["kept", "n_words"])
    return docs, staged(quality.compute_rule_statistics(docs))


def test_edge_case_statistics_match_reference(spark):
    distinct_words = [f"w{i}" for i in range(50)]
    edge_cases = [
        "a b c\na b c\n\n\n \n \na b c\r\nA b c",
        "a a a",
        "a a a a",
        "x <b>#1 & 50%|$*</b>",
        " ".join(distinct_words[:49]),
        " ".join(distinct_words[:15] * 2 + distinct_words[15:45]),
        " ".join(distinct_words[:15] * 2 + distinct_words[15:44]),
    ]
    rows = [*make_edge_case_rows(), *enumerate(edge_cases * 2)]
    stats_df = staged(
        quality.compute_rule_statistics(
            documents(spark, rows, ["n_words"], partitions=1)
        )
    )
    classified_df = quality.classify_quality(
        stats_df, quality.fit(stats_df, spark.createDataFrame([], LABELS_SCHEMA))
    )
    expected = Counter(
        (doc_id, *compute_base_statistics(text)) for doc_id, text in rows
    )
    assert (
        Counter(collect_rows(classified_df, "doc_id", *BASE_STAT_COLUMNS)) == expected
    )
    assert classified_df.filter("base_failed AND kept").isEmpty()


def test_classifies_unlabelled_documents_despite_noisy_labels(spark, corpus):
    docs, stats_df = corpus
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(300)]
    labels += [(1, 0), (2, None), (None, 1), (10**9, 0), labels[7]]
    model = quality.fit(
        stats_df, spark.createDataFrame(labels, LABELS_SCHEMA), sample_rows=150
    )
    assert model.threshold != quality.DEFAULT_THRESHOLD
    clean_ids = [doc_id for doc_id in range(600) if doc_id % 3]
    classified_df = quality.classify_quality(stats_df, model)
    assert sorted(collect_rows(classified_df.filter("kept"), "doc_id")) == [
        (doc_id,) for doc_id in clean_ids
    ]
    retained_rows = collect_rows(
        quality.filter_by_quality(docs, model), "doc_id", "kept"
    )
    assert sorted(retained_rows) == [(doc_id, "extra") for doc_id in clean_ids]


def test_fits_with_only_positive_labels(spark, corpus):
    _, stats_df = corpus
    labels_df = spark.createDataFrame(
        [(doc_id, 1) for doc_id in range(300) if doc_id % 3], LABELS_SCHEMA
    )
    classified_df = quality.classify_quality(stats_df, quality.fit(stats_df, labels_df))
    assert classified_df.filter("kept <> (doc_id % 3 > 0)").isEmpty()


def test_detects_outliers_on_feature_constant_in_training():
    train_points = np.column_stack(
        [np.random.default_rng(0).uniform(0.4, 0.5, 500), np.zeros(500)]
    )
    test_points = np.array([[0.45, 0], [0.45, 0.01], [0.45, 0.5]])
    inlier_score, near_score, far_score = IsolationForest.grow(train_points).scores(
        test_points
    )
    assert (
        inlier_score == pytest.approx(0.5, abs=0.03)
        and inlier_score < near_score < far_score
    )


def test_fits_usable_model_on_empty_input(spark):
    stats_df = quality.compute_rule_statistics(documents(spark, []))
    model = quality.fit(stats_df, spark.createDataFrame([], LABELS_SCHEMA))
    assert quality.classify_quality(stats_df, model).count() == 0
    assert (
        quality.filter_by_quality(
            documents(spark, [(1, generate_text(1, 80))]), model
        ).count()
        == 1
    )
