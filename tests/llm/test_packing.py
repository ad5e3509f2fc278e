import random
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.corpus import (
    documents,
    encode_with_reference,
    make_edge_case_rows,
    word_tokenizer,
)
from tests.support import collect_rows
from tillhouse.llm import packing
from tillhouse.llm.queries import WORD_TOKENIZER
from tillhouse.llm.tokenizing import tokenizer_path
from tillhouse.sources.scratch import staged

CAPACITY = 256


def best_fit_decreasing(lengths):
    free_space = []
    for length in sorted(lengths, reverse=True):
        i = bisect_left(free_space, length)
        insort(
            free_space,
            (free_space.pop(i) if i < len(free_space) else CAPACITY) - length,
        )
    return len(free_space)


def run_packing(spark, lengths):
    pieces = spark.createDataFrame(enumerate(lengths), "id int, length int").coalesce(2)
    return sorted(
        collect_rows(
            packing.pack(pieces, CAPACITY), "id", "length", "sequence_id", "offset"
        )
    )


def count_sequences(placements):
    """Count the sequences, asserting that each is contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= CAPACITY
    return len(sequence_lengths)


def generate_mixed_lengths(count):
    rng = random.Random(1)
    return [min(CAPACITY, 1 + int(rng.lognormvariate(4, 0.9))) for _ in range(count)]


@pytest.mark.parametrize(
    "lengths",
    [
        generate_mixed_lengths(4000),
        [1] * 3000,
        [129] * 50 + [127] * 50 + [86] * 100 + [256],
    ],
    ids=["mixed", "all equal", "awkward"],
)
def test_sequence_count_is_close_to_best_fit_decreasing(spark, lengths):
    rows = run_packing(spark, lengths)
    assert [row[:2] for row in rows] == list(enumerate(lengths))
    num_sequences = count_sequences(
        (sequence_id, offset, length) for _, length, sequence_id, offset in rows
    )
    assert num_sequences <= 1.01 * best_fit_decreasing(lengths)


def test_range_count_does_not_affect_result(spark, monkeypatch):
    lengths = generate_mixed_lengths(300)
    single_range_result = run_packing(spark, lengths)
    monkeypatch.setattr(packing, "_ROWS_PER_RANGE", 30)
    assert run_packing(spark, lengths) == single_range_result


def test_assigns_piece_to_best_fitting_sequence(spark):
    sequence_by_length = {
        row[1]: row[2] for row in run_packing(spark, [200, 150, 180, 70, 50])
    }
    assert (sequence_by_length[70], sequence_by_length[50]) == (
        sequence_by_length[180],
        sequence_by_length[200],
    )


def test_leaves_invalid_lengths_unassigned_and_preserves_other_columns(spark):
    rows = [(length, "a", "b", "c", "d") for length in (None, 0, -1, 257, 9)]
    schema = "length int, size string, row string, offset string, `a.b` string"
    result = packing.pack(spark.createDataFrame(rows, schema), CAPACITY)
    assert result.columns == ["length", "size", "row", "offset", "a.b", "sequence_id"]
    expected = {(length, "a", "b", None, "d", None) for length in (None, 0, -1, 257)}
    assert set(collect_rows(result)) == expected | {(9, "a", "b", 0, "d", 0)}


def test_splits_packs_and_assembles_edge_case_documents(spark):
    rows = [
        *make_edge_case_rows(long_words=20_000),
        (1, "a " * (CAPACITY - 1)),
        (2, "a " * CAPACITY),
    ]
    docs = documents(spark, rows, ["length", "piece", "ids"])
    pieces = packing.split_into_pieces(
        docs, tokenizer_path(WORD_TOKENIZER), CAPACITY, end_id=0
    )
    packed = staged(packing.pack(pieces, CAPACITY))
    assembled = dict(
        collect_rows(packing.assemble_sequences(packed), "sequence_id", "ids")
    )
    assert count_sequences(
        collect_rows(packed, "sequence_id", "offset", "length")
    ) == len(assembled)

    actual, expected = Counter(), Counter()
    for row in packed.collect():
        ids = np.frombuffer(assembled[row.sequence_id], "<u4")[row.offset :][
            : row.length
        ]
        actual[row.doc_id, row.piece, row.start, *ids.tolist()] += 1
    for doc_id, text in rows:
        ids = [*encode_with_reference(word_tokenizer(), text), 0]
        for piece, start in enumerate(range(0, len(ids), CAPACITY)):
            expected[doc_id, piece, start, *ids[start : start + CAPACITY]] += 1
    assert actual == expected


def test_handles_empty_input(spark):
    pieces = packing.split_into_pieces(
        documents(spark, []), tokenizer_path(WORD_TOKENIZER), 8, 0
    )
    assert packing.assemble_sequences(packing.pack(pieces, 8)).count() == 0
