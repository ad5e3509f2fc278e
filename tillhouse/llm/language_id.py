"""Language identification using rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams of length one to three, counting a word boundary
as a letter. A text is assigned the language with the smallest out-of-place distance to its profile.
"""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import unique_counts
from tillhouse.llm.tasks import (
    map_blocks,
    filter_by_text,
    utf8_text_or_empty,
    select_doc_texts,
)

UNDETERMINED = "und"

_WORD_BOUNDARY = ord(" ")
_CODE_POINT_BITS = 21
_CHARACTERS_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class LanguageProfiles:
    """``ranks[i, j]`` is the rank of n-gram ``grams[i]`` in language ``j``, or -1 if absent."""

    languages: list[str]
    grams: np.ndarray
    ranks: np.ndarray
    size: int

    def identify(
        self, texts: list[str], max_ngrams: int = 400
    ) -> tuple[list[str], np.ndarray]:
        """Return each text's nearest language and its score, 1 - distance / maximum distance."""
        predictions = [UNDETERMINED] * len(texts)
        scores = np.zeros(len(texts))
        for i, text in enumerate(texts):
            if self.languages and any(map(str.isalpha, text)):
                ngrams, counts = _count_ngrams(text)
                profile = ngrams[np.argsort(-counts, kind="stable")[:max_ngrams]]
                distances = self._out_of_place(profile)
                predictions[i] = self.languages[distances.argmin()]
                scores[i] = 1 - distances.min() / (len(profile) * self.size)
        return predictions, scores

    def _out_of_place(self, profile: np.ndarray) -> np.ndarray:
        idx = np.searchsorted(self.grams, profile).clip(max=len(self.grams) - 1)
        ranks = self.ranks[idx]
        is_known = (ranks >= 0) & (self.grams[idx] == profile)[:, None]
        rank_diffs = np.abs(ranks - np.arange(len(profile))[:, None]).clip(
            max=self.size
        )
        return np.where(is_known, rank_diffs, self.size).sum(axis=0)


def train_profiles(
    docs: DataFrame, size: int = 1000, max_languages: int = 256
) -> LanguageProfiles:
    """Build an n-gram profile for each ``lang`` from all of its texts.

    Rows with no language or no letters are ignored, and duplicate rows count each time. Frequency
    ties are broken by n-gram length, then by code point. The profiles are broadcast to every task,
    so exceeding ``max_languages`` raises ValueError.
    """
    labelled = docs.filter(F.col("lang").isNotNull()).select(
        "lang", utf8_text_or_empty().alias("text")
    )
    counts = map_blocks(labelled, _count, "lang string, gram long, count long")
    rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    )
    top_ngrams = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", rank.alias("rank"))
        .filter(F.col("rank") <= size)
        .limit(size * max_languages + 1)
        .toArrow()
    )
    languages, language_idx = np.unique(
        top_ngrams["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > max_languages:
        raise ValueError(f"The column lang has over {max_languages} different values")
    ngrams, ngram_idx = np.unique(top_ngrams["gram"].to_numpy(), return_inverse=True)
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[ngram_idx, language_idx] = top_ngrams["rank"].to_numpy() - 1
    return LanguageProfiles(languages.tolist(), ngrams, ranks, size)


def identify(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1, based only on the full text.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if there are no
    profiles. Ties are broken by language name. Returns one row per input row, including duplicates
    and rows with a null ``doc_id``; empty input gives empty output. There is no limit on text
    length, and other columns are ignored.
    """
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)

    def identify_block(block: pa.RecordBatch) -> dict:
        predictions, scores = profiles_bc.value.identify(block["text"].to_pylist())
        return {"doc_id": block["doc_id"], "lang_pred": predictions, "score": scores}

    schema = "doc_id long, lang_pred string, score double"
    return map_blocks(select_doc_texts(docs), identify_block, schema)


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.3,
    wanted: list[str] | None = None,
) -> DataFrame:
    """Return rows, unchanged, that reach ``min_score`` in a ``wanted`` language (default: any)."""
    profiles_bc = docs.sparkSession.sparkContext.broadcast(profiles)
    allowed_languages = set(profiles.languages if wanted is None else wanted) - {
        UNDETERMINED
    }

    def matches_language(texts: pa.Array) -> np.ndarray:
        predictions, scores = profiles_bc.value.identify(texts.to_pylist())
        return (scores >= min_score) & [
            language in allowed_languages for language in predictions
        ]

    return filter_by_text(docs, matches_language)


def _count(block: pa.RecordBatch) -> dict:
    texts_by_lang: dict[str, list[str]] = {}
    for language, text in zip(block["lang"].to_pylist(), block["text"].to_pylist()):
        texts_by_lang.setdefault(language, []).append(text)
    ngrams, counts = zip(
        *(_count_ngrams(" ".join(texts)) for texts in texts_by_lang.values())
    )
    language_idx = np.repeat(np.arange(len(ngrams)), list(map(len, ngrams)))
    return {
        "lang": pa.array(list(texts_by_lang)).take(language_idx),
        "gram": np.concatenate(ngrams),
        "count": np.concatenate(counts),
    }


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct n-grams of a text in ascending order, and their counts."""
    padded = f" {text} "
    starts = range(0, len(text) + 1, _CHARACTERS_AT_ONCE)
    chunk_counts = [_count_chunk_ngrams(padded, start) for start in starts]
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    ngrams, counts = map(np.concatenate, zip(*chunk_counts))
    distinct_ngrams, inverse = np.unique(ngrams, return_inverse=True)
    return distinct_ngrams, np.bincount(inverse, counts).astype(np.int64)


def _count_chunk_ngrams(padded: str, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Count the unigrams, bigrams and trigrams in one chunk, encoded as bit-packed code points."""
    chunk = (padded[start : start + _CHARACTERS_AT_ONCE + 2] + " ")[
        : _CHARACTERS_AT_ONCE + 2
    ]
    codes = _build_lowercase_table()[
        np.frombuffer(chunk.encode("utf-32-le"), "<u4")
    ].astype(np.int64)
    previous = codes[:-2]
    current = codes[1:-1]
    following = codes[2:]
    is_letter = current != _WORD_BOUNDARY
    bigrams = previous << _CODE_POINT_BITS | current
    trigrams = bigrams << _CODE_POINT_BITS | following
    ngrams = [
        current[is_letter],
        bigrams[is_letter | (previous != _WORD_BOUNDARY)],
        trigrams[is_letter],
    ]
    return unique_counts(np.concatenate(ngrams))


@cache
def _build_lowercase_table() -> np.ndarray:
    """Map letters and marks to lowercase, and all other code points to the word boundary."""
    table = np.full(sys.maxunicode + 1, _WORD_BOUNDARY, np.uint32)
    for code_point, character in enumerate(map(chr, range(len(table)))):
        if unicodedata.category(character)[0] in "LM":
            table[code_point] = ord(character.lower()[0])
    return table
