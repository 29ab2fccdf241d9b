"""Read and write WARC 1.1 (ISO 28500) records, with one gzip member per record."""

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4
_READ_BYTES = 16 * 1024
_INFLATE_BYTES = 1024 * 1024


class Record(NamedTuple):
    """A WARC record at byte ``offset`` in an archive. Header names are lowercased.

    ``fault`` describes the parsing or validation error, and is None for a valid record.
    """

    offset: int
    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes | None
    fault: str | None


class _CorruptMemberError(ValueError):
    """Raised when a gzip member does not contain exactly one complete record."""


def compute_labelled_digest(data: bytes) -> str:
    """Return the SHA-1 digest of ``data`` in the WARC header format, ``sha1:<base32>``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def get_content_length(headers: Mapping[str, str]) -> int | None:
    """Return ``Content-Length`` as an integer, or None if it is missing or invalid."""
    value = headers.get("content-length", "")
    return int(value) if re.fullmatch("[0-9]{1,18}", value) else None


def encode_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Encode a record as one gzip member, adding the content length and block digest headers."""
    fields = {
        **headers,
        "WARC-Block-Digest": compute_labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    record = b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, _COMPRESSION_LEVEL, _GZIP_WBITS)


def read_records(archive: BinaryIO) -> Iterator[Record]:
    """Stream the records of an archive, holding one in memory at a time.

    Each corrupt region yields one record with ``fault`` set, and reading resumes at the next
    valid gzip member.
    """
    reader = _GzipMemberReader(archive)
    in_corrupt_region = False
    while reader.has_more():
        offset = reader.offset()
        try:
            headers, block = _parse_member(reader.inflate_next())
        except (zlib.error, _CorruptMemberError) as error:
            if not in_corrupt_region:
                yield Record(offset, {}, {}, None, str(error))
            in_corrupt_region = True
            reader.skip_to_member_after(offset)
        else:
            in_corrupt_region = False
            yield _validate_record(offset, headers, block)


class _GzipMemberReader:
    """Sequential reader for the gzip members of a seekable stream."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._unread = b""

    def has_more(self) -> bool:
        self._unread = self._unread or self._stream.read(_READ_BYTES)
        return bool(self._unread)

    def offset(self) -> int:
        return self._stream.tell() - len(self._unread)

    def inflate_next(self) -> Iterator[bytes]:
        """Decompress the next member in chunks of bounded size. zlib checks its CRC at the end."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        while not decompressor.eof:
            if not self.has_more():
                raise _CorruptMemberError("the archive ends inside a record")
            yield decompressor.decompress(self._unread, _INFLATE_BYTES)
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )

    def skip_to_member_after(self, offset: int) -> None:
        self._stream.seek(offset + 1)
        window, self._unread = b"", b""
        while chunk := self._stream.read(_READ_BYTES):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
            if (start := window.find(_GZIP_MAGIC)) >= 0:
                self._unread = window[start:]
                return


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    unfolded = re.sub(r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace"))
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip(" \t") for name, _, value in fields}


def _parse_member(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Parse a member's headers and block. Decompression stops once past the declared length."""
    data = bytearray()
    while (header_end := data.find(_BLANK_LINE)) < 0 and len(data) <= _INFLATE_BYTES:
        if (chunk := next(chunks, None)) is None:
            break
        data += chunk
    if header_end < 0 or not data.startswith(b"WARC/1."):
        raise _CorruptMemberError("the member does not start with a WARC header")
    headers = _parse_headers(data[:header_end])
    if (length := get_content_length(headers)) is None:
        raise _CorruptMemberError("the record has no valid Content-Length")

    start = header_end + len(_BLANK_LINE)
    for chunk in chunks:
        data += chunk
        if len(data) > start + length + len(_BLANK_LINE):
            break
    if data[start + length :] != _BLANK_LINE:
        raise _CorruptMemberError(
            "the record does not end where its Content-Length says"
        )
    return headers, bytes(memoryview(data)[start : start + length])


def _validate_record(offset: int, headers: dict[str, str], block: bytes) -> Record:
    http_headers, payload = {}, block
    if headers.get("content-type", "").lower().startswith("application/http"):
        raw_headers, _, payload = block.partition(_BLANK_LINE)
        http_headers = _parse_headers(raw_headers)
    # A revisit record's payload digest refers to a payload stored in another record.
    is_revisit = headers.get("warc-type") == "revisit"
    error = None
    if not _matches_digest(block, headers.get("warc-block-digest")):
        error = "the block digest does not match"
    elif not is_revisit and not _matches_digest(
        payload, headers.get("warc-payload-digest")
    ):
        error = "the payload digest does not match"
    return Record(offset, headers, http_headers, None if is_revisit else payload, error)


def _matches_digest(data: bytes, expected_digest: str | None) -> bool:
    """Check ``data`` against a base32 or hexadecimal digest. Return True if none is given."""
    if expected_digest is None:
        return True
    algorithm, _, value = expected_digest.lower().replace("-", "").partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return False
    digest = hashlib.new(algorithm, data).digest()
    base32_digest = base64.b32encode(digest).decode().lower()
    return value.rstrip("=") in (base32_digest.rstrip("="), digest.hex())
