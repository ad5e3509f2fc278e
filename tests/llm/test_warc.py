import hashlib
import io
import struct
from base64 import b32encode
from collections import Counter
from datetime import datetime

import pytest
import zstandard
from pyspark import TaskContext

from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.support import collect_rows
from tillhouse.llm import warc
from tillhouse.llm.zstd_frames import DICTIONARY_MAGIC, read_frames
from tillhouse.session import session_setting

CAPTURE_TIME = datetime(2025, 7, 1, 12)
PAGES_SCHEMA = "page_id long, url string, html string, digest string, first string"


def record(payload=b"hello", **overrides):
    """Build a synthetic WARC record that mimics a third-party writer."""
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:uuid:0>",
        "warc-date": "2025-07-01T00:00:00Z",
        "WARC-Payload-Digest": "sha1:"
        + b32encode(hashlib.sha1(payload).digest()).decode(),
        "Note": "folded\r\n over two lines",
        "Content-Length": len(payload),
    } | {name.replace("_", "-"): value for name, value in overrides.items()}
    header = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.0\r\n%b\r\n%b\r\n\r\n" % (header.encode(), payload)


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def read(spark, tmp_path, content, **options):
    path = tmp_path / "other.warc.zst"
    path.write_bytes(content)
    return warc.read_records(
        spark.createDataFrame([(str(path),), (None,)], ["path"]), **options
    )


def test_pages_round_trip(spark, tmp_path, no_broadcast):
    htmls = [f"<html><p>{generate_text(seed, 80)}</p></html>" for seed in range(120)]
    htmls += [htmls[5]] * 60 + ["x" * 99, "é" * 50, *EDGE_CASE_TEXTS] * 2
    htmls += [generate_text("long", 400_000), "\r\n\r\nWARC/1.1\r\n\r\n" * 9]
    rows = [(i - 3, f"http://example.com/{i}", html) for i, html in enumerate(htmls)]
    rows += [
        rows[5],
        rows[130],
        (None, None, htmls[5]),
        (900, "http://example.com/a b\r\né", ""),
    ]
    pages_df = spark.createDataFrame(
        [(*row, "extra", "extra") for row in rows], PAGES_SCHEMA
    )
    warc.write_pages(pages_df, str(tmp_path), CAPTURE_TIME)
    records_df = warc.read_records(warc.list_archives(spark, str(tmp_path)))

    expected_index = Counter()
    expected_payloads = Counter()
    for page_id, _, html in rows:
        payload = (html or "").encode()
        first_id = min(
            other_id
            for other_id, _, other_html in rows
            if other_html == html and other_id is not None
        )
        is_revisit = len(payload) >= 100 and page_id not in (None, first_id)
        type_and_ref = ("revisit", first_id) if is_revisit else ("response", None)
        expected_index[
            page_id, len(payload), hashlib.sha256(payload).hexdigest(), *type_and_ref
        ] += 1
        expected_payloads[page_id, b"" if is_revisit else payload] += 1
    assert Counter(collect_rows(warc.build_page_index(records_df))) == expected_index
    assert Counter(collect_rows(records_df, "page_id", "payload")) == expected_payloads
    urls = dict(collect_rows(records_df, "page_id", "url"))
    assert (urls[None], urls[900]) == (
        "about:blank",
        "http://example.com/a%20b%0D%0A%C3%A9",
    )
    magic_bytes = {path.read_bytes()[:4] for path in tmp_path.glob("*.warc.zst")}
    assert struct.pack("<I", DICTIONARY_MAGIC) in magic_bytes


def test_ignores_archive_from_failed_task(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost by the test")

    pages_df = spark.range(3000, numPartitions=1).selectExpr(
        "id AS page_id", "'' AS url", "repeat(string(id), 2000) AS html"
    )
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"):
        warc.write_pages(
            pages_df.mapInArrow(fail_first_attempt, pages_df.schema),
            str(tmp_path),
            CAPTURE_TIME,
        )
    records_df = warc.read_records(warc.list_archives(spark, str(tmp_path)))
    assert len(list(tmp_path.glob("*.warc.zst"))) == 2
    assert sorted(collect_rows(records_df, "page_id")) == [
        (page_id,) for page_id in range(3000)
    ]


@pytest.mark.parametrize("count", [0, 1])
def test_handles_too_few_pages_to_train_dictionary(spark, tmp_path, count):
    pages_df = spark.createDataFrame(
        [(1, None, None, None, None)] * count, PAGES_SCHEMA
    )
    warc.write_pages(pages_df, str(tmp_path), CAPTURE_TIME)
    records_df = warc.read_records(warc.list_archives(spark, str(tmp_path)))
    assert warc.build_page_index(records_df).count() == count


@pytest.mark.parametrize("stored_as", [bytes, zstandard.compress])
def test_loads_dictionary_and_ignores_other_skippable_frames(stored_as):
    records = [record(generate_text(seed, 90).encode()) for seed in range(100)]
    dictionary = zstandard.train_dictionary(4096, records)
    frames = list(map(zstandard.ZstdCompressor(dict_data=dictionary).compress, records))
    dictionary_frame = make_skippable_frame(
        DICTIONARY_MAGIC, stored_as(dictionary.as_bytes())
    )
    archive = dictionary_frame + make_skippable_frame(0x184D2A50, b"an index").join(
        frames
    )

    decoded_frames = list(read_frames(io.BytesIO(archive), 1 << 20))
    assert [frame.content for frame in decoded_frames] == records
    assert all(
        archive.startswith(compressed, frame.offset)
        for compressed, frame in zip(frames, decoded_frames)
    )
    assert all(
        frame.error for frame in read_frames(io.BytesIO(b"".join(frames)), 1 << 20)
    )


def test_corrupt_records_do_not_affect_valid_records(spark, tmp_path):
    # All corruption cases are synthetic.
    compress = zstandard.ZstdCompressor(write_checksum=True).compress
    valid_frame = compress(record())
    corrupt_cases = [
        (compress(record(Content_Length=4)), "stated length"),
        (compress(record(Content_Length="five")), "stated length"),
        (compress(record() + record()), "stated length"),
        (compress(record(WARC_Type="")), "lacks warc-type"),
        (compress(record(WARC_Payload_Digest="sha256:00")), "stated digest"),
        (compress(record(Note="a\r\nb")), "no colon"),
        (compress(b"HTTP" + record()), "version line"),
        (compress(record(b"x" * 5000)), "over 4096 bytes"),
        (valid_frame[:-1] + bytes([valid_frame[-1] ^ 1]), "checksum"),
        (b"stray bytes" * 1000, "frame"),
    ]
    archive = (
        b"".join(frame + valid_frame for frame, _ in corrupt_cases) + valid_frame[:-9]
    )
    records_df = read(
        spark, tmp_path, archive, strict=False, max_record_bytes=4096
    ).orderBy("offset")
    rows = collect_rows(records_df, "payload", "error")
    assert rows[1::2] == [(b"hello", None)] * len(corrupt_cases)
    expected_errors = [message for _, message in corrupt_cases] + ["cut short"]
    assert all(
        message in error
        for message, (_, error) in zip(expected_errors, rows[::2], strict=True)
    )
    with pytest.raises(
        Exception, match="at byte 0: the record does not have its stated length"
    ):
        read(spark, tmp_path, archive).count()


def test_empty_file_has_no_records(spark, tmp_path):
    assert read(spark, tmp_path, b"").count() == 0
