"""Byte-level byte-pair encoding (BPE) and decoding, with merges vectorised in NumPy.

The symbols of all distinct words in a block are stored in one flat array. Each pass merges the
lowest-ranked pair in every word at once, then looks up the ranks of the new pairs by binary search
in the sorted keys of the merge table. Fully merged words are removed from the array.
"""

import json
import re
import sys
from dataclasses import dataclass
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers

from tillhouse.llm.arrays import (
    from_binary,
    from_lists,
    lengths_to_offsets,
    offsets_to_parent_indices,
    is_run_start,
    to_binary,
    to_lists,
)
from tillhouse.llm.tasks import map_blocks, select_doc_texts
from tillhouse.llm.tokenizing import dictionary_encode_words, expand_to_token_ids

# English contraction suffixes. An apostrophe plus one of these is split off as a separate word.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_NO_MERGE = np.iinfo(np.int32).max
_ENCODE_BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for a byte-level BPE tokenizer."""

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: pa.Array
    longest_token: int
    special_ids: dict[bytes, int]
    character_kinds: np.ndarray

    @classmethod
    def load(cls, tokenizer_file: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. Raises ValueError unless it is plain byte-level BPE."""
        config = json.loads(Path(tokenizer_file).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(
                f"{tokenizer_file} is not a plain byte-level BPE tokenizer"
            )
        ids = config["model"]["vocab"]
        merges = config["model"]["merges"]
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        keys = np.array(
            [ids[left] << 32 | ids[right] for left, right in pairs], np.int64
        )
        order = np.argsort(keys)

        alphabet = _build_byte_alphabet()
        to_byte = str.maketrans(alphabet, bytes(range(256)).decode("latin-1"))
        special_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            i: token.translate(to_byte).encode("latin-1") for token, i in ids.items()
        }
        id_to_bytes |= {i: content for content, i in special_ids.items()}
        return cls(
            byte_ids=np.array([ids[character] for character in alphabet], np.int32),
            # A sentinel key larger than all others keeps binary search results in bounds.
            pair_keys=np.append(keys[order], np.iinfo(np.int64).max),
            pair_ranks=np.append(order, _NO_MERGE).astype(np.int32),
            merged_ids=np.array([ids[left + right] for left, right in pairs], np.int32),
            spellings=pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)]
            ),
            longest_token=max(map(len, id_to_bytes.values())),
            special_ids=special_ids,
            character_kinds=_build_char_class_table(),
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        distinct_words, word_indices = dictionary_encode_words(self._words(texts))
        return to_lists(*expand_to_token_ids(word_indices, self._merge(distinct_words)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids, offsets = from_lists(ids)
        is_known = (flat_ids >= 0) & (flat_ids < len(self.spellings))
        data, byte_offsets = from_binary(self.spellings.take(flat_ids[is_known]))
        texts = to_binary(
            data, byte_offsets[lengths_to_offsets(is_known)[offsets]]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize each text into special tokens and the words between them."""
        data, offsets = from_binary(texts)
        special_spans = list(self._special_spans(data, offsets))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(special_spans, np.int64)] = True
        is_start = _find_word_starts(
            data, _classify_bytes(data, self.character_kinds), is_boundary
        )
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        word_offsets = np.flatnonzero(is_start)
        return to_lists(
            to_binary(data, word_offsets), np.searchsorted(word_offsets, offsets)
        )

    def _special_spans(self, data: np.ndarray, offsets: np.ndarray):
        if self.special_ids:
            longest_first = sorted(self.special_ids, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in pairwise(offsets.tolist()):
                yield from (
                    match.span() for match in pattern.finditer(data.data, start, end)
                )

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Apply the BPE merges and return the token ids of each word."""
        data, offsets = from_binary(words)
        # Each final token id is stored at the position of the token's first byte.
        token_ids = np.full(len(data), -1, np.int32)
        is_ordinary = np.ones(len(words), bool)
        for content, special_id in self.special_ids.items():
            if (idx := pc.index(words, content).as_py()) >= 0:
                is_ordinary[idx], token_ids[offsets[idx]] = False, special_id

        positions = np.flatnonzero(is_ordinary[offsets_to_parent_indices(offsets)])
        symbols, lengths = self.byte_ids[data[positions]], np.diff(offsets)[is_ordinary]
        ranks, stale = np.empty(len(symbols), np.int32), np.ones(len(symbols), bool)
        while len(symbols):
            word_offsets = lengths_to_offsets(lengths)
            stale[word_offsets[1:] - 1], ranks[word_offsets[1:] - 1] = False, _NO_MERGE
            idx = np.flatnonzero(stale)
            ranks[idx] = self._ranks(symbols[idx], symbols[idx + 1])

            can_merge = np.minimum.reduceat(ranks, word_offsets[:-1]) != _NO_MERGE
            keep = np.repeat(can_merge, lengths)
            token_ids[positions[~keep]] = symbols[~keep]

            idx = _select_merge_pairs(ranks, word_offsets, self.longest_token)
            symbols[idx], keep[idx + 1] = self.merged_ids[ranks[idx]], False
            stale = np.zeros(len(symbols), bool)
            stale[idx] = stale[idx - 1] = True
            lengths = (lengths - np.diff(np.searchsorted(idx, word_offsets)))[can_merge]
            symbols, positions, ranks, stale = (
                a[keep] for a in (symbols, positions, ranks, stale)
            )
        starts = np.flatnonzero(token_ids >= 0)
        return to_lists(token_ids[starts], np.searchsorted(starts, offsets))

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) << 32 | right
        idx = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[idx] == keys, self.pair_ranks[idx], _NO_MERGE)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, *, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each text, matching the ``tokenizers`` library.

    Special tokens are not added, but any that appear literally in a text get their ids.
    ``with_decoded`` adds a ``decoded`` column with the ids decoded back to text in the same pass.

    Null or empty texts produce no ids, and long texts are never truncated. Returns one row per
    input row, including duplicates and rows with a null ``doc_id``; empty input gives empty output.
    Other columns are ignored. When pairs of equal rank overlap, the left one is merged.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_block(block: pa.RecordBatch) -> dict:
        ids = vocab_bc.value.encode(block["text"])
        decoded = {"decoded": vocab_bc.value.decode(ids)} if with_decoded else {}
        return {"doc_id": block["doc_id"], "ids": ids, **decoded}

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    return map_blocks(
        select_doc_texts(docs), encode_block, schema, size=_ENCODE_BLOCK_BYTES
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return ``doc_id`` and the ``text`` decoded from each row's ``ids``.

    Null lists, null ids and unknown ids decode to empty text. Invalid UTF-8 becomes U+FFFD.
    """
    vocab_bc = df.sparkSession.sparkContext.broadcast(vocabulary)
    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<long>")
    return map_blocks(
        df.select(F.col("doc_id").cast("long"), ids.alias("ids")),
        lambda block: {
            "doc_id": block["doc_id"],
            "text": vocab_bc.value.decode(block["ids"]),
        },
        "doc_id long, text string",
        by="ids",
    )


def _select_merge_pairs(
    ranks: np.ndarray, offsets: np.ndarray, chunk_size: int
) -> np.ndarray:
    """Return the positions of the pairs to merge in this pass: the lowest-ranked in each word.

    No token is longer than ``chunk_size``, so a more distant merge cannot consume a pair's symbols.
    Long words are therefore split into chunks, and a pair only needs the lowest rank within its own
    chunk and the adjacent ones.
    """
    chunk_offsets = lengths_to_offsets(-(-np.diff(offsets) // chunk_size))
    word_idx = offsets_to_parent_indices(chunk_offsets)
    starts = (
        offsets[word_idx]
        + (np.arange(len(word_idx)) - chunk_offsets[word_idx]) * chunk_size
    )
    chunk_min = np.minimum.reduceat(ranks, starts)
    window_min = chunk_min.clip(max=_NO_MERGE - 1)
    inner = np.flatnonzero(~is_run_start(word_idx))
    np.minimum.at(
        window_min, np.append(inner, inner - 1), chunk_min[np.append(inner - 1, inner)]
    )
    pairs = np.flatnonzero(
        ranks == np.repeat(window_min, np.diff(starts, append=len(ranks)))
    )

    # In a run of overlapping pairs, as in "aaaa", merge every other pair from the run's true start.
    idx = np.arange(len(pairs))
    run_starts = pairs[
        np.maximum.accumulate(np.where(is_run_start(pairs - idx), idx, 0))
    ]
    return pairs[
        ((pairs - run_starts) % 2 == 0) & (ranks[run_starts - 1] != ranks[run_starts])
    ]


def _find_word_starts(
    data: np.ndarray, classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes that start a word. ``is_boundary`` marks forced splits.

    A word is a run of one character class, or a contraction. The last whitespace character before a
    word is split from its run, and is prepended to the word if it is a space.
    """
    is_start = is_boundary.copy()
    is_start[1:-1] |= classes[1:] != classes[:-1]
    leading_spaces = np.flatnonzero(
        (classes == _SPACE) & is_start[1:] & ~is_boundary[1:]
    )
    while (is_continuation := data[leading_spaces] & 0xC0 == 0x80).any():
        leading_spaces -= is_continuation
    is_start[leading_spaces] = True
    is_start[leading_spaces[data[leading_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in CONTRACTIONS:
        idx = apostrophes
        for offset, letter in enumerate(suffix, 1):
            idx = idx[~is_boundary[idx + offset]]
            idx = idx[data[idx + offset] == letter]
        is_start[idx + 1], is_start[idx + 1 + len(suffix)] = False, True
    return is_start


def _classify_bytes(data: np.ndarray, class_table: np.ndarray) -> np.ndarray:
    """Label each byte of UTF-8 text with the class of the character it belongs to."""
    classes = class_table[data]
    non_ascii = data >= 0x80
    codes = np.frombuffer(data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4")
    classes[non_ascii] = np.repeat(
        class_table[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
    )
    return classes


@cache
def _build_char_class_table() -> np.ndarray:
    """Map every code point to its character class, using the Unicode version of ``tokenizers``."""
    code_points = np.delete(
        np.arange(sys.maxunicode + 1, dtype="<u4"), slice(0xD800, 0xE000)
    )
    table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
        _SPACE: r"\s",
    }.items():
        class_filter = normalizers.Replace(Regex(f"[^{pattern}]+"), "")
        for chunk in np.array_split(code_points, 16):
            matched = class_filter.normalize_str(chunk.tobytes().decode("utf-32-le"))
            table[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return table


def _build_byte_alphabet() -> str:
    """Map each byte to a character: itself if visible, else the next unused one from U+0100."""
    substitutes = map(chr, range(0x100, 0x200))
    latin1 = bytes(range(256)).decode("latin-1")
    return "".join(
        ch if ch.isprintable() and ch != " " else next(substitutes) for ch in latin1
    )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and config["normalizer"] is None
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in model_options)
        and not any(
            token[name] for token in config["added_tokens"] for name in token_options
        )
    )
