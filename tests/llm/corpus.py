"""Small synthetic corpora and tokenization helpers for tests."""

import random
import re
import string
from functools import cache

import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tillhouse.llm.tokenizing import tokenizer_path

SYLLABLES = {
    "north": "ka ri to mu sen ak ul ir nok ya".split(),
    "south": "be lo fa zé pi que dre on ç ha".split(),
    "east": "ва ло ми ну ст ра ко же ть да".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "One  two\tthree\n",
    "1234 5678 !!",
    "no break spaces\x1c\x85 here",
    "İstanbul ΣΊΣΥΦΟΣ é ́x J̌ ǅ ß",
    "日本語のテキスト 😀👍🏽 \U0010ffff﻿�",
    "nul\x00and \x01 divider\x01",
    "it's 'tis we'll've 'S ''s x'",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|endoftext",
    "|> " + "a" * 3001,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words((text or "").translate(_LOWER))


def generate_text(seed, num_words, language="north"):
    """Generate sentences of synthetic words from the given language's syllables."""
    rng = random.Random(seed)
    parts = []
    for _ in range(num_words):
        word = "".join(
            rng.choices(SYLLABLES[language], k=rng.choice([1, 2, 2, 3, 3, 4]))
        )
        starts_sentence = not parts or "." in parts[-1]
        separator = rng.choices([" ", ", ", ". ", ".\n"], [80, 8, 9, 3])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(parts).rstrip()


def make_edge_case_rows(first_id=1000, long_words=200_000):
    """Build rows with edge-case texts, a very long text, a duplicate, a null id and boundary ids."""
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, generate_text("long", long_words)], first_id)
    )
    duplicate_row = (first_id + len(rows), generate_text("twice", 70))
    boundary_rows = [
        (-(2**63), generate_text("lowest", 60)),
        (2**63 - 1, generate_text("highest", 60)),
    ]
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (None, generate_text("no id", 60)),
        *boundary_rows,
    ]


def documents(spark, rows, extra_columns=(), partitions=3):
    """Create a DataFrame of ``doc_id`` and ``text``.

    Use ``extra_columns`` to test for collisions with an operator's own column names.
    """
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array(["extra"] * len(rows), pa.string()) for name in extra_columns
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


@cache
def word_tokenizer():
    return Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))


@cache
def byte_tokenizer():
    return Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids
