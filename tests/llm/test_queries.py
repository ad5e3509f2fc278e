"""Compare query results on the sample tables with the reference implementations."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import (
    byte_tokenizer,
    encode_with_reference,
    split_lowercase_words,
    word_tokenizer,
)
from tests.llm.plain import (
    BASE_STAT_COLUMNS,
    REFERENCE_PII_RULES,
    compute_base_statistics,
    brute_force_groups,
    find_reference_spans,
)
from tests.support import collect_rows, to_tuples
from tillhouse.llm import queries
from tillhouse.llm.parity import SimilarityConfig


def table(source_dir, table_name, *columns):
    return sorted(
        to_tuples(
            pq.read_table(f"{source_dir}/{table_name}.parquet", columns=list(columns))
        )
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def assign_fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


@pytest.fixture(scope="module")
def texts(sample):
    return table(sample, "documents", "doc_id", "text")


def test_language_model_outperforms_count_baseline_on_held_out_documents(
    spark, sample, texts
):
    rows = queries.language_model_scores(spark, sample).orderBy("doc_id").collect()
    train_tokens = sum(
        len(split_lowercase_words(text)) + 1
        for doc_id, text in texts
        if assign_fold(doc_id, 5) != 1
    )
    expected = [
        (doc_id, assign_fold(doc_id, 5) == 1, train_tokens) for doc_id, _ in texts
    ]
    assert [(row.doc_id, row.held_out, row.train_tokens) for row in rows] == expected
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.95


def test_quality_verdicts(spark, sample, texts):
    rows = sorted(
        collect_rows(
            queries.quality_verdicts(spark, sample),
            "doc_id",
            *BASE_STAT_COLUMNS,
            "kept",
        )
    )
    assert [row[:-1] for row in rows] == [
        (doc_id, *compute_base_statistics(text)) for doc_id, text in texts
    ]
    labels = dict(table(sample, "labels", "doc_id", "quality"))
    is_correct = [
        kept == labels[doc_id]
        for doc_id, *_, failed, kept in rows
        if doc_id in labels and not failed
    ]
    assert np.mean(is_correct) > 0.99


def test_personal_data_spans(spark, sample, texts):
    rows = sorted(collect_rows(queries.personal_data_spans(spark, sample)))
    for (doc_id, text), (*base_values, spans) in zip(texts, rows, strict=True):
        expected_spans = [
            ":".join(map(str, span)) for span in find_reference_spans(text)
        ]
        counts = [
            sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PII_RULES
        ]
        assert base_values == [doc_id, *counts, sha256(",".join(expected_spans))]
        assert set(expected_spans) <= set(spans.split(",")) and bool(spans) == bool(
            expected_spans
        )


def test_packed_pieces(spark, sample, texts):
    rows = sorted(collect_rows(queries.packed_pieces(spark, sample)))
    expected = []
    for doc_id, text in texts:
        ids = np.array([*encode_with_reference(word_tokenizer(), text), 0], "<u4")
        for chunk_index, chunk in enumerate(np.split(ids, range(2048, len(ids), 2048))):
            expected.append(
                (doc_id, chunk_index, 2048 * chunk_index, len(chunk), zlib.crc32(chunk))
            )
    assert [row[:5] for row in rows] == expected
    assert len({row[5] for row in rows}) < 1.01 * sum(row[3] for row in rows) / 2048


def test_token_file_index(spark, sample, texts):
    expected, start = [], 0
    for doc_id, text in texts:
        ids = np.array([*encode_with_reference(word_tokenizer(), text), 1], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(collect_rows(queries.token_file_index(spark, sample))) == expected


def test_near_duplicate_groups(spark, sample, texts):
    actual = Counter(collect_rows(queries.near_duplicate_groups(spark, sample)))
    assert actual == brute_force_groups(texts, SimilarityConfig(4, 85))


def test_byte_pair_digests(spark, sample, texts):
    encoded = [
        (doc_id, encode_with_reference(byte_tokenizer(), text), text)
        for doc_id, text in texts
    ]
    assert sorted(collect_rows(queries.byte_pair_digests(spark, sample))) == [
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for doc_id, ids, text in encoded
    ]


def test_web_archive_index(spark, sample, tmp_path):
    pages_df = spark.read.parquet(f"{sample}/pages.parquet")
    duplicates_df = pages_df.selectExpr(
        "page_id + 1000000", "url", "if(page_id % 9 > 0, html, NULL)"
    )
    pages_df.union(duplicates_df).write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'")
        expected = conn.sql(queries.WEB_ARCHIVE_INDEX_SQL).fetchall()
    assert sorted(
        collect_rows(queries.web_archive_index(spark, str(tmp_path)))
    ) == sorted(expected)


def test_nearest_embeddings(spark, large_sample):
    ids, vectors = map(
        np.array, zip(*table(large_sample, "embeddings", "vec_id", "embedding"))
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    query_indices = np.flatnonzero(ids % 50 == 0)
    expected = {
        (ids[i], ids[j])
        for i in query_indices
        for j in np.argsort(-unit_vectors @ unit_vectors[i])[1:6]
    }
    actual = collect_rows(
        queries.nearest_embeddings(spark, large_sample), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(expected & set(actual)) >= 0.95 * len(
        expected
    )


def test_document_languages(spark, sample):
    labels = dict(table(sample, "documents", "doc_id", "lang"))
    rows = queries.document_languages(spark, sample).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        doc_id: assign_fold(doc_id, 4) == 2 for doc_id in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
