"""Read and write Zstandard-compressed WARC 1.1 archives.

An archive starts with a skippable frame containing its dictionary, followed by one frame per record.
Each record can be decompressed independently while still benefiting from redundancy across pages.
"""

import hashlib
import struct
from base64 import b32encode
from collections.abc import Iterable, Iterator
from datetime import datetime
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tillhouse.llm import files
from tillhouse.llm.tasks import BLOCK_BYTES, Batches, blocks, map_batches
from tillhouse.llm.zstd_frames import DICTIONARY_MAGIC, CorruptArchiveError, read_frames
from tillhouse.operators.joins import join_lookups
from tillhouse.sources.scratch import staged

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

# The WARC standard's required header fields, and its profile URI for identical-payload revisits.
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_DICTIONARY_BYTES = 32 << 10
_BLANK_LINE = b"\r\n\r\n"


def write_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime,
    min_revisit_bytes: int = 100,
) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) to a new archive directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest id becomes
    a response record and the rest become revisits. ``captured_at`` is the UTC date of all records.

    A null html becomes an empty payload, payloads are never truncated, and a null url becomes
    ``about:blank``. Pages without an id are always responses. Duplicate rows are all written with
    the same record id. Other columns are ignored, and empty input produces an empty manifest.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload")
    is_dedup_candidate = (F.length("payload") >= min_revisit_bytes) & F.col(
        "page_id"
    ).isNotNull()
    df = pages.select(F.col("page_id").cast("long"), "url", payload)
    df = df.withColumn("digest", F.sha2("payload", 256))
    duplicate_digests = staged(
        df.where(is_dedup_candidate)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
        .where("first < last")
        .drop("last")
    )
    original = F.when(F.col("first") < F.col("page_id"), F.col("first")).alias(
        "original"
    )
    df = join_lookups(df, {"digest": duplicate_digests}, row_id="page_id").select(
        *df.columns, original
    )

    def write_partition(batches: Batches) -> Batches:
        record_blocks = (
            [_serialize_record(captured_at, **page) for page in block.to_pylist()]
            for block in blocks(batches, "payload")
        )
        if samples := next(record_blocks, None):
            file_name = files.unique_file_name(".warc.zst")
            with files.create(output_dir, file_name) as stream:
                for frame in _compress_records(
                    samples, chain.from_iterable(record_blocks)
                ):
                    stream.write(frame)
            yield pa.record_batch({"name": [file_name]})

    files.write_manifest(map_batches(df, write_partition, "name string"), output_dir)


def list_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return the ``path`` of each archive that ``write_pages`` published in a directory."""
    path = F.concat(F.lit(f"{archive_dir}/"), "name")
    return files.read_manifest(spark, archive_dir).select(path.alias("path"))


def read_records(
    archives: DataFrame, *, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the archives listed in the ``path`` column into a DataFrame with ``RECORD_SCHEMA``.

    Each archive is streamed by one task. A record must have a version line and the mandatory
    fields, and match its declared length and payload digest. ``payload`` is the content block
    without HTTP headers. A corrupt record fails the job in ``strict`` mode; otherwise it yields a
    row with an ``error`` and reading resumes at the next frame. An empty file yields no records.
    """

    def read_partition(batches: Batches) -> Batches:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            rows, buffered_bytes = [], 0
            for row in _iter_records(path, max_record_bytes):
                if strict and "error" in row:
                    raise CorruptArchiveError(
                        f"{path} at byte {row['offset']}: {row['error']}"
                    )
                rows.append(row)
                buffered_bytes += 256 + len(row.get("payload", b""))
                if buffered_bytes >= BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    paths = files.repartition_by_file(archives.select("path").dropna())
    return map_batches(
        paths, read_partition, from_arrow_schema(RECORD_SCHEMA).simpleString()
    )


def build_page_index(records: DataFrame) -> DataFrame:
    """Return each response and revisit with the size and unprefixed digest of its full payload.

    A revisit takes its size from the response it references, and ``refers_to`` holds that
    response's page id. Both are null if the response is missing from ``records``.
    """
    metadata = staged(
        records.where(F.col("record_type").isin("response", "revisit")).select(
            "page_id",
            "record_type",
            "record_id",
            "refers_to",
            F.length("payload").cast("long").alias("payload_bytes"),
            F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        )
    )
    responses = metadata.where("record_type = 'response'")
    targets = responses.groupBy(F.col("record_id").alias("refers_to")).agg(
        F.min("page_id").alias("target"), F.min("payload_bytes").alias("target_bytes")
    )
    revisits = join_lookups(
        metadata.where("record_type = 'revisit'"), {"refers_to": targets}
    )
    null_refers_to = F.lit(None).cast("long").alias("refers_to")
    return responses.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", null_refers_to
    ).union(
        revisits.select(
            "page_id", "target_bytes", "payload_digest", "record_type", "target"
        )
    )


def _serialize_record(
    captured_at: datetime,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> bytes:
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n%b"
        % (len(payload), payload if original is None else b"")
    )
    fields = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if page_id is not None:
        fields["Page-ID"] = page_id
    if original is not None:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _make_record_id(original, digest),
        }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return _BLANK_LINE.join([header.encode(), block, b""])


def _make_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def _compress_records(
    samples: list[bytes], remaining_records: Iterable[bytes]
) -> Iterator[bytes]:
    """Yield an archive's frames, compressed with a dictionary trained on its first records."""
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=512, d=8, steps=1
        )
    except zstandard.ZstdError:
        dictionary = (
            None  # Too few samples to train on. The dictionary frame is optional.
        )
    else:
        content = zstandard.compress(dictionary.as_bytes())
        yield struct.pack("<II", DICTIONARY_MAGIC, len(content)) + content
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    yield from map(compressor.compress, chain(samples, remaining_records))


def _iter_records(path: str, max_record_bytes: int) -> Iterator[dict]:
    with files.open_file(path) as stream:
        for offset, content, error in read_frames(stream, max_record_bytes):
            try:
                fields = {"error": error} if error else _parse_record(content)
            except CorruptArchiveError as exc:
                fields = {"error": str(exc)}
            yield {"archive": path, "offset": offset, **fields}


def _parse_record(record: bytes) -> dict:
    header, _, body = record.partition(_BLANK_LINE)
    fields = _parse_header_fields(header)
    block = body[: -len(_BLANK_LINE)]
    if not body.endswith(_BLANK_LINE) or _parse_int64(fields["content-length"]) != len(
        block
    ):
        raise CorruptArchiveError("the record does not have its stated length")
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    digest = fields.get("warc-payload-digest")
    has_full_payload = (
        fields["warc-type"] != "revisit" and "warc-truncated" not in fields
    )
    if digest and has_full_payload and not _matches_digest(payload, digest):
        raise CorruptArchiveError("the payload does not have its stated digest")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int64(fields.get("page-id", "")),
        "refers_to": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse and validate a record header, returning its fields keyed by lowercase name."""
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise CorruptArchiveError("the record has no version line")
    parts = [line.partition(":") for line in lines]
    if not all(colon for _, colon, _ in parts):
        raise CorruptArchiveError("a header line has no colon")
    fields = {name.strip().lower(): value.strip() for name, _, value in parts}
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise CorruptArchiveError(f"the record lacks {', '.join(missing)}")
    return fields


def _parse_int64(text: str) -> int | None:
    digits = text.removeprefix("-")
    is_number = digits.isascii() and digits.isdigit() and len(digits) < 20
    return int(text) if is_number and -(1 << 63) <= int(text) < 1 << 63 else None


def _matches_digest(payload: bytes, expected_digest: str) -> bool:
    """Verify a payload against a hex or base32 digest. Unknown algorithms pass unchecked."""
    algorithm, _, value = expected_digest.lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, payload).digest()
    return value == digest.hex() or value.rstrip("=") == _encode_base32(digest)


def _encode_base32(digest: bytes) -> str:
    return b32encode(digest).decode().lower().rstrip("=")
