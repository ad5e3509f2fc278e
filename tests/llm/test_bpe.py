import random
import string
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    byte_tokenizer,
    documents,
    encode_with_reference,
    make_edge_case_rows,
)
from tests.support import collect_rows
from tillhouse.llm import bpe
from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.tokenizing import tokenizer_path

EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [*"'' \n\taslrevdmt1é. 😀", "  ", "'ll", "<|endoftext|>", "<|", "aaaa"]
    )
).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.load(tokenizer_path(BYTE_TOKENIZER))


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(EDGE_CASE_TEXT_STRATEGY | st.text(), min_size=1, max_size=6))
def test_encode_matches_reference_and_round_trips(vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts))
    assert ids.to_pylist() == [
        encode_with_reference(byte_tokenizer(), text) for text in texts
    ]
    assert vocabulary.decode(ids).to_pylist() == texts


def test_pretokenization_matches_reference_across_unicode_planes(vocabulary):
    code_points = [cp for cp in range(0, 0x34000, 7) if not 0xD800 <= cp < 0xE000]
    text = "".join(f"{chr(cp)}'s " for cp in code_points)
    assert vocabulary.encode(pa.array([text])).to_pylist() == [
        encode_with_reference(byte_tokenizer(), text)
    ]


@pytest.mark.parametrize(
    "parts",
    [string.ascii_letters, ["o" * 301, "z", "fo", "l"], ["-" * 700, "=", "+-", "."]],
)
def test_encode_matches_reference_for_very_long_words(vocabulary, parts):
    texts = [
        "".join(random.Random(n).choices(parts, k=n))[:100_000]
        for n in (90, 999, 100_000)
    ]
    expected = [encode_with_reference(byte_tokenizer(), text) for text in texts]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == expected


@settings(max_examples=200, deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 60_000)))
def test_decode_matches_reference(vocabulary, ids):
    decoded = vocabulary.decode(pa.array([ids], pa.list_(pa.int64())))
    assert decoded.to_pylist() == [
        byte_tokenizer().decode(ids, skip_special_tokens=False)
    ]


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = make_edge_case_rows()
    encoded = bpe.encode(documents(spark, rows, ["ids", "decoded"]), vocabulary)
    assert Counter(
        (doc_id, tuple(ids)) for doc_id, ids in collect_rows(encoded)
    ) == Counter(
        (doc_id, tuple(encode_with_reference(byte_tokenizer(), text)))
        for doc_id, text in rows
    )
    decoded = Counter(collect_rows(bpe.decode(encoded, vocabulary)))
    assert decoded == Counter((doc_id, text or "") for doc_id, text in rows)


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    rows = [(1, None), (2, [64, None, -1, 10**12, 65])]
    encoded = spark.createDataFrame(rows, "doc_id int, ids array<long>")
    assert collect_rows(bpe.decode(encoded, vocabulary)) == [(1, ""), (2, "ab")]


def test_handles_empty_input(spark, vocabulary):
    assert (
        bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary).count()
        == 0
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Vocabulary.load(tokenizer_path(WORD_TOKENIZER))
