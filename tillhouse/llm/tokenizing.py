"""Tokenization with the tokenizers library, using a word-level cache to avoid re-encoding."""

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tillhouse.llm.arrays import from_lists, lengths_to_offsets, to_lists
from tillhouse.llm.tasks import BATCH_BYTES, Batches, blocks

_REMEMBERED_WORDS = 1 << 19
_WORDS_PER_CALL = 1000
# Delimits words in a joined string. If a word contains it, the words are encoded individually.
_SEPARATOR = "\x01"

# A block's doc_id column, its flattened token ids, and each document's offset into those ids.
TokenBlock = tuple[pa.Array, np.ndarray, np.ndarray]


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file under the TOKENIZER_DIR environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_document_encoder(
    spark: SparkSession, tokenizer_file: str, end_id: int
) -> Callable[[Batches], Iterator[TokenBlock]]:
    """Return a task function that tokenizes batches and appends ``end_id`` to each document.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy.
    """
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def encode(batches: Batches) -> Iterator[TokenBlock]:
        for doc_ids, ids, offsets in _get_encoder(definition.value).encode(batches):
            yield doc_ids, np.insert(ids, offsets[1:], end_id), offsets + np.arange(
                len(offsets)
            )

    return encode


def dictionary_encode_words(words: pa.ListArray) -> tuple[pa.Array, pa.ListArray]:
    """Return a dictionary of distinct words, and each text as a list of indices into it."""
    encoded = words.flatten().dictionary_encode()
    return encoded.dictionary, to_lists(
        encoded.indices, lengths_to_offsets(words.value_lengths().to_numpy())
    )


def expand_to_token_ids(
    encoded_texts: pa.ListArray, word_token_ids: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    """Return token ids and offsets for texts given as indices into ``word_token_ids``."""
    word_indices, word_offsets = from_lists(encoded_texts)
    token_ids, token_offsets = from_lists(word_token_ids.take(word_indices))
    return token_ids, token_offsets[word_offsets]


class _CachingEncoder:
    """A tokenizer with an LRU cache of token ids per word."""

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = (
            "false"  # Spark already runs one task per core.
        )
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words, self._word_ids = pa.array([], pa.large_string()), self._each([])

    def encode(self, batches: Batches) -> Iterator[TokenBlock]:
        if not self._drops_white_space():
            for block in blocks(batches):
                yield block["doc_id"], *from_lists(
                    self._each(block["text"].to_pylist())
                )
            return
        for batch in blocks(batches, size=BATCH_BYTES):
            distinct_words, encoded_texts = dictionary_encode_words(
                pc.ascii_split_whitespace(batch["text"])
            )
            word_token_ids = self._recalled(distinct_words.cast(pa.large_string()))
            encoded_batch = pa.record_batch(
                {"doc_id": batch["doc_id"], "words": encoded_texts}
            )
            for block in blocks([encoded_batch], "words", size=1 << 18):
                yield block["doc_id"], *expand_to_token_ids(
                    block["words"], word_token_ids
                )

    def _drops_white_space(self) -> bool:
        """Check that whitespace only delimits words, so their token ids are context-independent."""
        probe = f" One  two,\n\n3\t{_SEPARATOR}\r'four'\x0b\x0cfive "
        probe_ids, separator_ids, *word_token_ids = self._ids(
            [probe, _SEPARATOR, *probe.split()]
        )
        return len(separator_ids) == 1 and probe_ids == sum(word_token_ids, [])

    def _recalled(self, words: pa.Array) -> pa.ListArray:
        """Return and cache token ids for distinct words, evicting the least recently used."""
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        is_hit = positions >= 0
        misses = np.delete(np.arange(len(words)), positions[is_hit])
        chunks = np.split(misses, range(_WORDS_PER_CALL, len(misses), _WORDS_PER_CALL))
        new_ids = [self._together(words.take(chunk).to_pylist()) for chunk in chunks]

        order = np.empty(len(words), np.int64)
        order[np.append(positions[is_hit], misses)] = np.arange(len(words))
        ids = pa.concat_arrays([self._word_ids.filter(is_hit), *new_ids]).take(order)
        retained = np.flatnonzero(~is_hit)[: max(0, _REMEMBERED_WORDS - len(words))]
        self._words, self._word_ids = (
            pa.concat_arrays([words, self._words.take(retained)]),
            pa.concat_arrays([ids, self._word_ids.take(retained)]),
        )
        return ids

    def _together(self, words: list[str]) -> pa.ListArray:
        """Return each word's token ids. Encoding the words as one joined string halves the cost."""
        joined_ids, (separator_id,) = self._ids(
            [f" {_SEPARATOR} ".join([*words, ""]), _SEPARATOR]
        )
        ids = np.array(joined_ids, np.int32)
        word_ends = np.flatnonzero(ids == separator_id)
        if len(word_ends) != len(words):
            return self._each(words)
        return to_lists(
            ids[ids != separator_id],
            np.append(0, word_ends - np.arange(len(word_ends))),
        )

    def _each(self, texts: list[str]) -> pa.ListArray:
        return pa.array(self._ids(texts), pa.list_(pa.int32()))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> _CachingEncoder:
    """Return the encoder shared by all tasks in a Python worker."""
    return _CachingEncoder(definition)
