"""Document quality filtering: two fixed rules, then an isolation forest over text statistics.

The forest is trained on documents labelled good, so low-quality text scores as anomalous however
common it is in the corpus. The anomaly threshold is then calibrated on both good and bad labels.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.arrays import (
    from_binary,
    mix64,
    offsets_to_parent_indices,
    is_run_start,
    segment_sums,
)
from tillhouse.llm.isolation_forest import IsolationForest
from tillhouse.llm.tasks import (
    Batches,
    map_batches,
    map_blocks,
    filter_by_text,
    select_doc_texts,
)
from tillhouse.llm.words import Spans, extend_hashes, is_word_byte, find_spans

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Anomaly score above which a document is rejected. Used unless both label classes are available.
DEFAULT_THRESHOLD = 0.75

# Maps each character-count statistic to the characters it counts.
CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "n_digits": b"0123456789",
    "n_marks": b"!\"'()+,-./:;=?@[\\]^_`{}~",
}
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    *CHARACTER_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_symbol_words",
)

_SCORE_STEPS = 1000


@dataclass(frozen=True)
class QualityModel:
    """An isolation forest and the maximum anomaly score at which a document is accepted."""

    forest: IsolationForest
    threshold: float

    def verdicts(self, statistics: Mapping[str, np.ndarray]) -> dict[str, np.ndarray]:
        """Compute ``base_failed``, ``kept`` and ``anomaly`` from the statistic columns."""
        failed_rules = fails_rules(statistics)
        anomaly_scores = self.forest.scores(_build_features(statistics))
        is_accepted = ~failed_rules & (anomaly_scores <= self.threshold)
        return {
            "base_failed": failed_rules,
            "kept": is_accepted,
            "anomaly": anomaly_scores,
        }


def compute_rule_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTIC_COLUMNS`` for each document.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Only non-blank
    lines are counted, and a line is a duplicate if it equals an earlier one. ``n_repeat_words``
    counts the words covered by any repeated trigram.

    All statistics are 0 for null or empty text, and long texts are never truncated. The output has
    one row per input row, including duplicates and rows with a null ``doc_id``; empty input gives
    empty output. Other columns are ignored.
    """
    return map_blocks(
        select_doc_texts(docs),
        lambda block: {"doc_id": block["doc_id"], **_compute_statistics(block["text"])},
        _long_columns_ddl("doc_id", *STATISTIC_COLUMNS),
    )


def fails_rules(statistics: DataFrame | Mapping[str, np.ndarray]):
    """Return whether each text is too short or too repetitive."""
    n_words = statistics["n_words"]
    n_repeat_words = statistics["n_repeat_words"]
    return (n_words < MIN_WORDS) | (100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words)


def fit(
    statistics: DataFrame, labels: DataFrame, sample_rows: int = 8192
) -> QualityModel:
    """Fit a model on materialised statistics and ``labels`` (``doc_id``, ``quality`` 1 or 0).

    The forest is trained on a hash-based sample of at most ``sample_rows`` good documents.
    The threshold minimises classification errors on all labelled documents that pass the fixed
    rules; ties are broken by taking the middle candidate.

    Null labels and labels for unknown documents are ignored, and conflicting labels resolve to bad.
    Without good labels, the forest is trained on unlabelled documents. Unless both classes are
    present, the threshold is ``DEFAULT_THRESHOLD``. With no training data, the forest rejects
    nothing.
    """
    doc_labels = labels.groupBy("doc_id").agg((F.min("quality") > 0).alias("is_good"))
    candidates = statistics.select("doc_id", *STATISTIC_COLUMNS).filter(
        ~fails_rules(statistics)
    )
    candidates = candidates.join(doc_labels, "doc_id", "left")

    sample = _sample_features(candidates.filter("is_good"), sample_rows)
    if not len(sample):
        sample = _sample_features(candidates.filter("is_good IS NULL"), sample_rows)
    model = QualityModel(
        IsolationForest.grow(sample), DEFAULT_THRESHOLD if len(sample) else 1.0
    )
    return _calibrate_threshold(model, candidates.filter("is_good IS NOT NULL"))


def classify_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``base_failed`` (failed a fixed rule), ``kept`` and ``anomaly`` to the statistics."""
    return _apply_model(statistics.select("doc_id", *STATISTIC_COLUMNS), model)


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Keep rows that pass the rules and the forest, unchanged. Null and empty texts are dropped."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return filter_by_text(
        docs,
        lambda texts: broadcast_model.value.verdicts(_compute_statistics(texts))[
            "kept"
        ],
    )


def _apply_model(df: DataFrame, model: QualityModel) -> DataFrame:
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            columns = dict(zip(batch.column_names, batch.columns))
            yield pa.record_batch(
                columns | broadcast_model.value.verdicts(_as_numpy(batch))
            )

    prediction_ddl = "base_failed boolean, kept boolean, anomaly double"
    return map_batches(df, score_batches, f"{df.schema.toDDL()}, {prediction_ddl}")


def _sample_features(df: DataFrame, sample_rows: int) -> np.ndarray:
    """Sample features for up to ``sample_rows`` rows, pre-filtering to keep task output small."""
    hash_bucket = F.pmod(
        F.xxhash64("doc_id", *STATISTIC_COLUMNS), F.lit(max(1, df.count()))
    )
    sample = (
        df.filter(hash_bucket < 2 * sample_rows)
        .orderBy(hash_bucket, *STATISTIC_COLUMNS)
        .limit(sample_rows)
    )
    return _build_features(_as_numpy(sample.toArrow()))


def _calibrate_threshold(model: QualityModel, labelled_df: DataFrame) -> QualityModel:
    score_bin = F.ceil(F.col("anomaly") * _SCORE_STEPS)
    bad_counts, good_counts = counts = np.zeros((2, _SCORE_STEPS + 1), np.int64)
    for is_good, bin_index, count in (
        _apply_model(labelled_df, model).groupBy("is_good", score_bin).count().collect()
    ):
        counts[int(is_good), bin_index] = count
    if not (bad_counts.any() and good_counts.any()):
        return model
    errors = np.cumsum(bad_counts) + good_counts.sum() - np.cumsum(good_counts)
    best_bins = np.flatnonzero(errors == errors.min())
    return QualityModel(model.forest, best_bins[len(best_bins) // 2] / _SCORE_STEPS)


def _build_features(statistics: Mapping[str, np.ndarray]) -> np.ndarray:
    """Normalise counts to ratios in [0, 1] so that length alone does not make a text anomalous."""
    ratios = [
        *((name, "word_chars") for name in CHARACTER_CLASSES),
        ("n_words", "word_chars"),
        ("n_dup_lines", "n_lines"),
        ("n_repeat_words", "n_words"),
        ("n_symbol_words", "n_words"),
    ]
    return np.column_stack(
        [
            statistics[numerator] / statistics[denominator].clip(1)
            for numerator, denominator in ratios
        ]
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = from_binary(texts)
    word_mask = is_word_byte(data)
    words = find_spans(word_mask, data, offsets)
    class_positions = {
        name: _positions(data, chars) for name, chars in CHARACTER_CLASSES.items()
    }
    has_symbol = np.zeros(len(words.starts), bool)
    has_symbol[
        np.searchsorted(words.starts, class_positions["n_symbols"], "right") - 1
    ] = True
    lines = _filter_nonblank_lines(find_spans(data != ord("\n"), data, offsets), words)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": segment_sums(word_mask & (data & 0xC0 != 0x80), offsets),
        **{
            name: np.diff(np.searchsorted(positions, offsets))
            for name, positions in class_positions.items()
        },
        "n_lines": np.diff(lines.offsets),
        "n_dup_lines": _count_duplicate_lines(lines),
        "n_repeat_words": _count_repeated_words(words),
        "n_symbol_words": segment_sums(has_symbol, words.offsets),
    }


def _positions(data: np.ndarray, chars: bytes) -> np.ndarray:
    flags = data.tobytes().translate(bytes(byte in chars for byte in range(256)))
    return np.flatnonzero(np.frombuffer(flags, bool))


def _filter_nonblank_lines(lines: Spans, words: Spans) -> Spans:
    first_word, end_word = np.searchsorted(
        words.starts, [lines.starts, lines.starts + lines.lengths]
    )
    nonblank_indices = np.flatnonzero(first_word < end_word)
    offsets = np.searchsorted(nonblank_indices, lines.offsets)
    return Spans(
        lines.data,
        lines.starts[nonblank_indices],
        lines.lengths[nonblank_indices],
        offsets,
    )


def _count_duplicate_lines(lines: Spans) -> np.ndarray:
    is_duplicate = np.ones(len(lines.starts), bool)
    is_duplicate[np.unique(_hash_spans_per_text(lines), return_index=True)[1]] = False
    return segment_sums(is_duplicate, lines.offsets)


def _count_repeated_words(words: Spans) -> np.ndarray:
    # Hashes are salted per text, so a trigram that crosses a text boundary never matches another.
    hashes = _hash_spans_per_text(words)
    trigram_hashes = extend_hashes(extend_hashes(hashes[:-2], hashes[1:-1]), hashes[2:])
    order = np.argsort(trigram_hashes)
    duplicate_indices = np.flatnonzero(~is_run_start(trigram_hashes[order]))
    repeat_starts = order[np.concatenate([duplicate_indices - 1, duplicate_indices])]
    is_covered = np.zeros(len(hashes), bool)
    is_covered[repeat_starts[:, None] + np.arange(3)] = True
    return segment_sums(is_covered, words.offsets)


def _hash_spans_per_text(spans: Spans) -> np.ndarray:
    """Hash spans with a per-text salt, so identical spans match only within the same text."""
    return spans.hashes() ^ mix64(
        offsets_to_parent_indices(spans.offsets).astype(np.uint64)
    )


def _as_numpy(table: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    return {name: table[name].to_numpy() for name in STATISTIC_COLUMNS}


def _long_columns_ddl(*names: str) -> str:
    return ", ".join(f"{name} long" for name in names)
