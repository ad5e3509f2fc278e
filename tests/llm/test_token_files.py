from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    byte_tokenizer,
    documents,
    encode_with_reference,
    make_edge_case_rows,
    generate_text,
    word_tokenizer,
)
from tests.support import collect_rows
from tillhouse.llm import simple8b, token_files, tokenizing
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.tokenizing import make_document_encoder, tokenizer_path
from tillhouse.session import session_setting

RUNS_STRATEGY = st.lists(st.tuples(st.integers(0, 64), st.integers(0, 700)), max_size=5)


@pytest.fixture
def many_files(spark):
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        yield


def stored(spark, location, id_type="<u4"):
    rows = collect_rows(
        token_files.read_documents(spark, location, id_type).orderBy("start", "doc_id")
    )
    return [(*row[:3], np.frombuffer(row[3], id_type).tolist()) for row in rows]


@settings(max_examples=200, deadline=None, database=None)
@given(RUNS_STRATEGY, st.data())
def test_simple8b_round_trips_arbitrary_slices(runs, data):
    rng = np.random.default_rng(0)
    parts = [
        rng.integers(1 << bits, size=count, dtype=np.uint64) for bits, count in runs
    ]
    values = np.concatenate([np.empty(0, np.uint64), *parts]).view(np.int64)
    packed = simple8b.pack(values)
    assert np.array_equal(simple8b.unpack(packed, 0, len(values)), values)
    start = data.draw(st.integers(0, len(values)))
    stop = data.draw(st.integers(start, len(values)))
    assert np.array_equal(simple8b.unpack(packed, start, stop), values[start:stop])


@pytest.mark.parametrize("selector", range(1, 16))
def test_each_selector_fills_one_word(selector):
    top_bit = (1 << simple8b.BITS_PER_VALUE[selector]) >> 1
    (word,) = simple8b.pack(
        np.full(simple8b.VALUES_PER_WORD[selector], top_bit)
    ).words.tolist()
    assert word >> 60 == selector


def test_simple8b_word_and_escape_layout():
    packed = simple8b.pack(np.array([1, 2, 3, 20_000, -100, 1 << 60]))
    assert packed.words.tolist() == [
        12 << 60 | 1 | 2 << 15 | 3 << 30 | 20_000 << 45,
        0,
        1,
    ]
    assert packed.escaped.tolist() == [-100, 1 << 60]


@pytest.fixture(scope="module")
def word_encoder(spark):
    return make_document_encoder(spark, tokenizer_path(WORD_TOKENIZER), end_id=7)


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.text("aZ'sΣ1 \n\x01́ .") | st.text(), min_size=1, max_size=5))
def test_per_word_encoding_matches_full_text_encoding(word_encoder, texts):
    batch = pa.record_batch({"doc_id": list(range(len(texts))), "text": texts})
    ((_, ids, offsets),) = word_encoder([batch])
    expected = [[*encode_with_reference(word_tokenizer(), text), 7] for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_word_cache_size_is_bounded(word_encoder, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 50)
    for seed in range(10):
        text = generate_text(seed, 40)
        ((_, ids, _),) = word_encoder(
            [pa.record_batch({"doc_id": [seed], "text": [text]})]
        )
        assert ids.tolist() == [*encode_with_reference(word_tokenizer(), text), 7]
    definition = Path(tokenizer_path(WORD_TOKENIZER)).read_text(encoding="utf-8")
    assert len(tokenizing._get_encoder(definition)._words) == 50


@pytest.mark.parametrize(
    "name, tokenizer",
    [(WORD_TOKENIZER, word_tokenizer), (BYTE_TOKENIZER, byte_tokenizer)],
)
def test_edge_case_rows_round_trip_in_order(
    spark, tmp_path, many_files, name, tokenizer
):
    rows = make_edge_case_rows()
    location = f"file:{tmp_path}/my tokens"
    docs = documents(spark, rows, ["ids", "start", "name"])
    token_files.write_documents(docs, location, tokenizer_path(name), end_id=1)

    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        ids = [*encode_with_reference(tokenizer(), text), 1]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert stored(spark, location) == expected
    assert len(list(tmp_path.glob("my tokens/*.s8b"))) > 1


def test_out_of_range_ids_are_escaped(spark, tmp_path):
    rows = [(1, [5, -100, 2**62]), (2, None), (3, [None, 0])]
    token_files.write_ids(
        spark.createDataFrame(rows, "doc_id int, ids array<long>"), str(tmp_path)
    )
    expected = [(1, 0, 3, [5, -100, 2**62]), (2, 3, 0, []), (3, 3, 1, [0])]
    assert stored(spark, str(tmp_path), "<i8") == expected
    with pytest.raises(Exception, match="do not fit"):
        stored(spark, str(tmp_path), "<u4")


def test_empty_input_round_trips(spark, tmp_path):
    tokenizer = tokenizer_path(WORD_TOKENIZER)
    token_files.write_documents(
        documents(spark, []), str(tmp_path), tokenizer, end_id=1
    )
    assert stored(spark, str(tmp_path)) == []


def test_detects_corruption_and_ignores_files_from_failed_tasks(spark, tmp_path):
    ids_df = spark.createDataFrame([(1, [1, 2, 3])], "doc_id int, ids array<int>")
    token_files.write_ids(ids_df, str(tmp_path))
    (path,) = tmp_path.glob("*.s8b")
    valid_bytes = path.read_bytes()
    # Simulate a partial file from a failed task here, and file corruption below.
    (tmp_path / "part-0000000-lost.s8b").write_bytes(valid_bytes[:20])
    assert stored(spark, str(tmp_path)) == [(1, 0, 3, [1, 2, 3])]

    for content, expected_error in [
        (valid_bytes[:-1] + b"\xff", "checksum"),
        (valid_bytes[:20], "frame header"),
        (valid_bytes[:8], "number of ids"),
        (b"something else", "not a token file"),
    ]:
        path.write_bytes(content)
        with pytest.raises(Exception, match=expected_error):
            stored(spark, str(tmp_path))
