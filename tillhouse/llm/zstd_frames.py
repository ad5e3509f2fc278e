"""Read a Zstandard file frame by frame, using the dictionary in its first frame if present."""

import io
import struct
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for skippable frames, including the one WARC uses for its dictionary frame.
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

_READ_BYTES = 1 << 20
# Limits how much a single call can decompress before the frame size is checked.
_FEED_BYTES = 4 << 10


class CorruptArchiveError(ValueError):
    """Raised when a frame or record is malformed."""


class Frame(NamedTuple):
    """A frame's byte offset, with either its decompressed content or an error message."""

    offset: int
    content: bytes | None
    error: str | None


def read_frames(stream: BinaryIO, max_bytes: int) -> Iterator[Frame]:
    """Decompress each frame. If corrupt or over ``max_bytes``, yield an error and continue."""
    source = _PeekableStream(stream)
    decompressor = zstandard.ZstdDecompressor()
    while header := source.peek(0, 8):
        offset = source.offset
        magic, size = struct.unpack("<II", header.ljust(8, b"\xff"))
        try:
            if magic not in SKIPPABLE_MAGICS:
                yield Frame(
                    offset, _decompress_frame(source, decompressor, max_bytes), None
                )
                continue
            content = source.peek(8, min(size, max_bytes))
            if len(content) < size:
                raise CorruptArchiveError("a skippable frame is cut short or too large")
            if magic == DICTIONARY_MAGIC:
                decompressor = _make_dictionary_decompressor(content, max_bytes)
            source.advance(8 + size)
        except (CorruptArchiveError, zstandard.ZstdError) as exc:
            yield Frame(offset, None, str(exc))
            source.advance_to_next(zstandard.FRAME_HEADER)


class _PeekableStream:
    """A buffered stream that supports lookahead."""

    def __init__(self, stream: BinaryIO):
        self.offset = 0
        self._stream = stream
        self._ahead = bytearray()

    def peek(self, skip: int, size: int) -> bytes:
        while len(self._ahead) < skip + size and (
            chunk := self._stream.read(_READ_BYTES)
        ):
            self._ahead += chunk
        return bytes(self._ahead[skip : skip + size])

    def advance(self, size: int) -> None:
        del self._ahead[:size]
        self.offset += size

    def advance_to_next(self, marker: bytes) -> None:
        self.advance(1)
        while window := self.peek(0, _FEED_BYTES + len(marker)):
            if marker in window:
                return self.advance(window.index(marker))
            self.advance(min(len(window), _FEED_BYTES))


def _decompress_frame(
    source: _PeekableStream, decompressor: zstandard.ZstdDecompressor, max_bytes: int
) -> bytes:
    decoder = decompressor.decompressobj()
    content = bytearray()
    bytes_read = 0
    while not decoder.eof:
        chunk = source.peek(bytes_read, _FEED_BYTES)
        if not chunk:
            raise CorruptArchiveError("the frame is cut short")
        bytes_read += len(chunk)
        content += decoder.decompress(chunk)
        if len(content) > max_bytes:
            raise CorruptArchiveError(f"the frame holds over {max_bytes} bytes")
    source.advance(bytes_read - len(decoder.unused_data))
    return bytes(content)


def _make_dictionary_decompressor(
    content: bytes, max_bytes: int
) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        compressed = _PeekableStream(io.BytesIO(content))
        content = _decompress_frame(compressed, zstandard.ZstdDecompressor(), max_bytes)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_FULLDICT)
    return zstandard.ZstdDecompressor(dictionary)
