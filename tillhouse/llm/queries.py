"""Queries that run each operator on a folder of tables, reducing large outputs to digests."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import (
    bpe,
    language_id,
    language_model,
    near_duplicates,
    neighbours,
    packing,
    personal_data,
    quality,
    token_files,
    warc,
)
from tillhouse.llm.identifiers import IDENTIFIER_RULES
from tillhouse.llm.parity import SimilarityConfig
from tillhouse.llm.tables import read_table
from tillhouse.llm.tokenizing import tokenizer_path
from tillhouse.sources.folders import Folder
from tillhouse.sources.scratch import new_scratch_path, staged

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048

# Reference query (DuckDB SQL) that defines the expected output of ``web_archive_index``.
WEB_ARCHIVE_INDEX_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
       if(first < page_id, 'revisit', 'response') AS record_type,
       if(first < page_id, first, NULL) AS refers_to
FROM (
    SELECT page_id, coalesce(html, '') AS payload,
           if(strlen(html) >= 100, min(page_id) OVER (PARTITION BY html), NULL) AS first
    FROM pages
)
"""


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on an 80% split."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(1, of=5)
    model = language_model.train(docs.filter(~held_out))
    return language_model.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's rule statistics and whether it passes the quality filter."""
    statistics = staged(
        quality.compute_rule_statistics(read_table(spark, folder, "documents"))
    )
    model = quality.fit(statistics, read_table(spark, folder, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    predictions = quality.classify_quality(statistics, model)
    return predictions.select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return the spans of personal identifiers and revealing terms in each document."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    return personal_data.sensitive_spans(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_RULES
        ),
        F.sha2(format_spans(filter_spans(*IDENTIFIER_RULES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document pieces into 2048-token training sequences and return their positions."""
    pieces = training_pieces(read_table(spark, folder, "documents"))
    return packing.pack(pieces.drop("ids"), SEQUENCE_TOKENS)


def training_pieces(docs: DataFrame) -> DataFrame:
    """Split documents into pieces that fit a sequence, each with its token ids and their CRC-32."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER)
    pieces = packing.split_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS, end_id=0)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents to token files, read them back and return an index with checksums."""
    location = new_scratch_path(spark, "tokens")
    docs = read_table(spark, folder, "documents")
    token_files.write_documents(
        docs, location, tokenizer_path(WORD_TOKENIZER), end_id=1
    )
    Folder(spark, location).remove_at_exit()
    stored_docs = token_files.read_documents(spark, location)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicates, linking documents that share at least 85% of 4-word shingles."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates.similarity_groups(
        docs, SimilarityConfig(words=4, percent=85)
    )


def byte_pair_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip each document through BPE and return digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load(tokenizer_path(BYTE_TOKENIZER))
    return bpe.encode(
        read_table(spark, folder, "documents"), vocabulary, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def web_archive_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return the page index."""
    location = new_scratch_path(spark, "archives")
    warc.write_pages(
        read_table(spark, folder, "pages"), location, datetime.now(timezone.utc)
    )
    Folder(spark, location).remove_at_exit()
    return warc.build_page_index(warc.read_records(warc.list_archives(spark, location)))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours, among all embeddings, for each id divisible by 50."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.find_nearest_neighbours(
        vectors.filter("vec_id % 50 = 0"), vectors, k=5
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language using profiles trained on a 75% split."""
    docs = read_table(spark, folder, "documents")
    held_out = _in_fold(2, of=4)
    predictions = language_id.identify(
        docs, language_id.train_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
