"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. Results are checkpointed as Parquet in the
session's shared directory, so losing an executor requires recomputing at most one stage.

Every stage handles texts of any length without truncation and returns no rows for empty input.
All but the last preserve their input columns, regardless of name. No stage reads ``source`` or
``n_chars``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import language_id, near_duplicates, packing, personal_data, quality
from tillhouse.llm.queries import SEQUENCE_TOKENS, training_pieces
from tillhouse.llm.tables import read_table
from tillhouse.sources.scratch import staged


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labelled languages.

    Rows with a null ``lang`` are excluded from training. These rows and duplicate rows are
    filtered like any other.
    """
    return language_id.filter_by_language(docs, language_id.train_profiles(docs))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive, or classified as low quality.

    The filter depends only on the text, so duplicate rows get the same result. Texts exactly at
    the threshold are kept.
    """
    statistics = staged(quality.compute_rule_statistics(docs))
    return quality.filter_by_quality(
        docs, quality.fit(statistics, read_table(spark, sf_dir, "labels"))
    )


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ``doc_id`` in each near-duplicate group.

    Near-duplicates share at least 80% of their 5-word shingles. Duplicate rows are reduced to one.
    Rows with a null id or no words belong to no group and are always kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact personal identifiers and terms that reveal them, then recompute ``n_chars``.

    All rows are preserved, including duplicates. Null texts remain null.
    """
    return personal_data.sanitise(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each piece with its assigned sequence and offset.

    Use ``packing.assemble_sequences`` to concatenate the pieces. All rows are packed, including
    duplicates. A null or empty text produces only the end-of-text token.
    """
    return packing.pack(training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
