import zlib

import numpy as np

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    encode_with_reference,
    generate_text,
    word_tokenizer,
)
from tests.support import collect_rows
from tillhouse.sources.scratch import staged

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, score string"
)
LABELS_SCHEMA = "doc_id long, quality int"


def write_corpus(spark, directory, rows, labels):
    docs = [
        (doc_id, text, lang, None, text and len(text) or 0, "extra")
        for doc_id, text, lang in rows
    ]
    spark.createDataFrame(docs, DOCUMENTS_SCHEMA).coalesce(2).write.parquet(
        f"{directory}/documents.parquet"
    )
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        f"{directory}/labels.parquet"
    )
    return spark.read.parquet(f"{directory}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = [(doc_id, generate_text(doc_id, 150), "north") for doc_id in range(80)]
    clean += [
        (80, generate_text(80, 30_000), None),
        (None, generate_text(81, 150), None),
    ]
    # The low-quality documents and the email address are synthetic.
    foreign = [
        (100, None, "north"),
        (101, "12 34 " * 60, None),
        (102, "日本語 の 本 " * 40, None),
    ]
    low_quality = [
        (200 + i, generate_text(i, 90).replace(" ", "$$$ "), "north") for i in range(8)
    ]
    low_quality += [(210, generate_text(210, 40), "north")]
    duplicates = [
        clean[0],
        (300, clean[1][1], "north"),
        (301, clean[2][1] + " kari", "north"),
    ]
    pii_row = (400, generate_text(400, 300) + " kim@mail.example", "north")
    edge_cases = [(500 + i, text, None) for i, text in enumerate(EDGE_CASE_TEXTS)]
    labels = [(doc_id, 1) for doc_id in range(60)] + [(200, 0), (201, 0)]
    docs = write_corpus(
        spark,
        tmp_path,
        [*clean, *foreign, *low_quality, *duplicates, pii_row, *edge_cases],
        labels,
    )

    dropped_ids, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = staged(stage(spark, docs, str(tmp_path)))
        assert output_df.columns == columns
        dropped_df = docs.select("doc_id").exceptAll(output_df.select("doc_id"))
        dropped_ids[name], docs = (
            sorted(doc_id for (doc_id,) in collect_rows(dropped_df) if doc_id < 500),
            output_df,
        )
    assert dropped_ids == {
        "language_id": [100, 101, 102],
        "quality_rules": [doc_id for doc_id, _, _ in low_quality],
        "near_duplicates": [0, 300, 301],
        "personal_data": [],
    }
    redacted_text = generate_text(400, 300) + " [email]"
    assert collect_rows(docs.filter("doc_id = 400"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]

    plan_df = corpus_pipeline.run(spark, str(tmp_path))
    assert {doc_id for (doc_id,) in collect_rows(plan_df, "doc_id")} == {
        doc_id for doc_id, _, _ in [*clean, pii_row]
    }
    token_ids = np.array(
        [*encode_with_reference(word_tokenizer(), redacted_text), 0], "<u4"
    )
    pieces = collect_rows(plan_df.filter("doc_id = 400"), "ids", "ids_crc32")
    assert pieces == [(token_ids.tobytes(), zlib.crc32(token_ids))]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
