"""Read and write a corpus as files of Simple-8b encoded token ids, sorted by ascending ``doc_id``.

Each ``doc_id`` range is stored in one file, and the manifest records its global token offset. A
file consists of the 8-byte ``MAGIC`` followed by frames of whole documents. Each frame starts with
a header holding the byte sizes of its six arrays and their CRC-32. The arrays follow: the
``doc_id`` validity mask, the document ids, the document lengths, and the Simple-8b words, block
offsets and escaped values of the tokens. All numbers are little-endian.
"""

import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm import files, simple8b
from tillhouse.llm.arrays import from_lists, lengths_to_offsets, is_run_start, to_binary
from tillhouse.llm.tasks import Batches, blocks, map_batches, select_doc_texts
from tillhouse.llm.tokenizing import TokenBlock, make_document_encoder

MAGIC = b"TOKS8B\x00\x01"

_ARRAY_TYPES = ("?", "<i8", "<i8", "<u8", "<u4", "<i8")
_FRAME_HEADER = struct.Struct("<6QI")
_IDS_PER_FRAME = 1 << 19
_IDS_PER_READ = 1 << 17


class CorruptTokenFileError(ValueError):
    """Raised when a token file is truncated, corrupted or in an unrecognised format."""


def write_documents(
    docs: DataFrame, location: str, tokenizer_file: str, end_id: int
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the token ids to a new folder.

    Null and empty texts are encoded as just ``end_id``, and long texts are never truncated.
    Duplicate rows are preserved, rows with a null ``doc_id`` sort first, and other columns are
    ignored. Empty input produces a manifest with no files.
    """
    _write(
        select_doc_texts(docs),
        location,
        make_document_encoder(docs.sparkSession, tokenizer_file, end_id),
    )


def write_ids(df: DataFrame, location: str) -> None:
    """Write pre-tokenized ``ids``, which may be any 64-bit integers.

    Null arrays are treated as empty, and null elements are dropped.
    """

    def to_token_blocks(batches: Batches) -> Iterator[TokenBlock]:
        for block in blocks(batches, "ids", _IDS_PER_FRAME):
            yield block["doc_id"], *from_lists(block["ids"])

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<long>")
    _write(
        df.select(F.col("doc_id").cast("long"), ids.alias("ids")),
        location,
        to_token_blocks,
    )


def read_documents(
    spark: SparkSession, location: str, id_type: str = "<u4"
) -> DataFrame:
    """Read ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids`` per document.

    ``ids`` holds the raw bytes of a NumPy array with dtype ``id_type``. The job fails if a file is
    corrupt or a token id overflows that dtype.
    """

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            token_offset = entry["start"]
            for doc_ids, offsets, packed in _read_frames(f"{location}/{entry['name']}"):
                yield from _decode_frame(
                    doc_ids, offsets, packed, token_offset, id_type
                )
                token_offset += offsets[-1]
            if token_offset != entry["start"] + entry["n_tokens"]:
                raise CorruptTokenFileError(
                    f"{entry['name']} does not have the listed number of ids"
                )

    manifest = files.repartition_by_file(files.read_manifest(spark, location))
    return map_batches(
        manifest, read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write(
    df: DataFrame, location: str, encode: Callable[[Batches], Iterator[TokenBlock]]
) -> None:
    def write_partition(batches: Batches) -> Batches:
        token_blocks = encode(batches)
        first_block = next(token_blocks, None)
        if first_block is None:
            return
        name, n_tokens = files.unique_file_name(".s8b"), 0
        with files.create(location, name) as stream:
            stream.write(MAGIC)
            for doc_ids, ids, offsets in chain([first_block], token_blocks):
                stream.write(_encode_frame(doc_ids, ids, offsets))
                n_tokens += len(ids)
        yield pa.record_batch({"name": [name], "n_tokens": [n_tokens]})

    sorted_df = df.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    written_files = map_batches(
        sorted_df, write_partition, "name string, n_tokens long"
    )
    # The unpartitioned window sees only one row per file, and file names sort in doc_id range order.
    cumulative_tokens = F.sum("n_tokens").over(Window.orderBy("name"))
    files.write_manifest(
        written_files.withColumn("start", cumulative_tokens - F.col("n_tokens")),
        location,
    )


def _encode_frame(doc_ids: pa.Array, ids: np.ndarray, offsets: np.ndarray) -> bytes:
    arrays = (
        doc_ids.is_valid(),
        doc_ids.fill_null(0),
        np.diff(offsets),
        *simple8b.pack(ids),
    )
    buffers = [
        np.asarray(array).astype(dtype).tobytes()
        for array, dtype in zip(arrays, _ARRAY_TYPES)
    ]
    body = b"".join(buffers)
    return _FRAME_HEADER.pack(*map(len, buffers), zlib.crc32(body)) + body


def _read_frames(
    path: str,
) -> Iterator[tuple[pa.Array, np.ndarray, simple8b.PackedIntegers]]:
    with files.open_file(path) as stream:
        if stream.read(len(MAGIC)) != MAGIC:
            raise CorruptTokenFileError(f"{path} is not a token file")
        while header := stream.read(_FRAME_HEADER.size):
            if len(header) < _FRAME_HEADER.size:
                raise CorruptTokenFileError(f"{path} ends within a frame header")
            *sizes, checksum = _FRAME_HEADER.unpack(header)
            body = memoryview(stream.read(sum(sizes)))
            if zlib.crc32(body) != checksum:
                raise CorruptTokenFileError(f"{path} has a frame with a wrong checksum")
            has_id, doc_ids, lengths, *packed = (
                np.frombuffer(body[start:end], dtype)
                for (start, end), dtype in zip(
                    pairwise(lengths_to_offsets(sizes)), _ARRAY_TYPES
                )
            )
            yield pa.array(doc_ids, mask=~has_id), lengths_to_offsets(
                lengths
            ), simple8b.PackedIntegers(*packed)


def _decode_frame(
    doc_ids: pa.Array,
    offsets: np.ndarray,
    packed: simple8b.PackedIntegers,
    token_offset: int,
    id_type: str,
) -> Batches:
    """Decode a frame's documents in small batches to keep the working set in the CPU cache."""
    batch_starts = np.flatnonzero(is_run_start(offsets[:-1] // _IDS_PER_READ))
    for start, end in pairwise([*batch_starts, len(doc_ids)]):
        batch_offsets = offsets[start : end + 1]
        ids = simple8b.unpack(packed, batch_offsets[0], batch_offsets[-1])
        cast_ids = ids.astype(id_type)
        if not np.array_equal(cast_ids, ids):
            raise OverflowError(f"Some ids do not fit the type {id_type}")
        yield pa.record_batch(
            {
                "doc_id": doc_ids[start:end],
                "start": token_offset + batch_offsets[:-1],
                "n_tokens": np.diff(batch_offsets),
                "ids": to_binary(cast_ids, batch_offsets - batch_offsets[0]),
            }
        )
