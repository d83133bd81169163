"""Serialization and parsing of WARC 1.1 records (ISO 28500) and Zstandard WARC archives.

An archive may start with a skippable frame containing a raw or compressed dictionary. Each record
is then stored in its own frame. All other skippable frames are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for Zstandard frames (RFC 8878) and for the WARC dictionary frame.
FRAME_MAGIC = 0xFD2FB528
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
DICTIONARY_MAGIC = 0x184D2A5D

SKIPPABLE_HEADER = struct.Struct("<II")
BLOCK_HEADER_BYTES = 3
CHECKSUM_BYTES = 4
REPEATED_BYTE_BLOCK = 1

# Maximum size of a single read, so that a corrupt length cannot trigger a huge allocation.
READ_CHUNK_BYTES = 1 << 20

DICTIONARY_BYTES = 1 << 15
DICTIONARY_SAMPLES, SAMPLE_BYTES = 500, 1 << 13

SUPPORTED_VERSIONS = ("WARC/1.1", "WARC/1.0")
MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
FIELD_PATTERN = re.compile(r"([!#-'*+.0-9A-Z^-z|~-]+):(.*)", re.DOTALL)
DATE_PATTERN = re.compile(
    r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII
)
CONTENT_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


class WarcRecord(NamedTuple):
    """A validated record. A revisit has no payload, only the original's length and digest."""

    fields: dict[str, str]
    payload: bytes | None
    payload_bytes: int | None
    payload_digest: str | None


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize the header of a WARC record or HTTP message."""
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items())]
    return "\r\n".join(lines).encode() + BLANK_LINE


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """A whole record; its ``Content-Length`` is added."""
    return (
        format_header(SUPPORTED_VERSIONS[0], {**fields, "Content-Length": len(block)})
        + block
        + BLANK_LINE
    )


def build_skippable_frame(content: bytes, magic: int = SKIPPABLE_MAGICS[0]) -> bytes:
    """Wrap ``content`` in a skippable frame, which decompressors ignore."""
    return SKIPPABLE_HEADER.pack(magic, len(content)) + content


def compress_archive(records: list[bytes]) -> bytes:
    """Compress each record into its own frame, training a dictionary if there are enough records."""
    stride = len(records) // DICTIONARY_SAMPLES + 1
    samples = [record[:SAMPLE_BYTES] for record in records[::stride]]
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, samples, k=256, d=8, steps=1
        )
        frames = [
            build_skippable_frame(
                zstandard.compress(dictionary.as_bytes()), DICTIONARY_MAGIC
            )
        ]
    except zstandard.ZstdError:
        dictionary, frames = None, []
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([*frames, *map(compressor.compress, records)])


def read_records(
    archive: BinaryIO, max_bytes: int
) -> Iterator[tuple[int, WarcRecord | WarcError]]:
    """Yield each record's frame offset with the parsed record, or a ``WarcError`` if it is invalid.

    Only one frame is held in memory at a time. Reading continues after an invalid record and stops
    when the next frame cannot be located.
    """
    offset = 0
    decompressor = zstandard.ZstdDecompressor()
    try:
        while magic_bytes := archive.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            frame = b"".join(_iter_frame_chunks(magic_bytes, archive))
            if magic == DICTIONARY_MAGIC and not offset:
                decompressor = _build_decompressor(
                    frame[SKIPPABLE_HEADER.size :], max_bytes
                )
            elif magic == FRAME_MAGIC:
                try:
                    yield offset, parse_record(
                        _decompress_frame(decompressor, frame, max_bytes)
                    )
                except WarcError as error:
                    yield offset, error
            offset += len(frame)
    except (WarcError, zstandard.ZstdError) as error:
        yield offset, WarcError(f"the rest of the archive is unreadable: {error}")


def parse_record(data: bytes) -> WarcRecord:
    """Validate a record's version, fields, length and digests, and extract its payload."""
    header, _, rest = data.partition(BLANK_LINE)
    version, fields = _parse_header(header, strict=True)
    if version not in SUPPORTED_VERSIONS:
        raise WarcError(f"unknown version {version[:20]!r}")
    if missing := [name for name in MANDATORY_FIELDS if not fields.get(name)]:
        raise WarcError(f"the header lacks {', '.join(missing)}")
    if not DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise WarcError("malformed WARC-Date")
    block = rest.removesuffix(BLANK_LINE)
    if len(block) == len(rest) or _length(fields) != len(block):
        raise WarcError("Content-Length does not match the block")
    _check_digest(_parse_sha1_digest(fields.get("warc-block-digest")), block, "block")

    http_fields, payload = {}, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        header, _, payload = block.partition(BLANK_LINE)
        _, http_fields = _parse_header(header, strict=False)
    expected_digest = _parse_sha1_digest(fields.get("warc-payload-digest"))
    if fields["warc-type"] == "revisit":
        return WarcRecord(fields, None, _length(http_fields), expected_digest)
    if "warc-truncated" in fields or "transfer-encoding" in http_fields:
        expected_digest = None
    _check_digest(expected_digest, payload, "payload")
    return WarcRecord(
        fields,
        payload,
        len(payload),
        expected_digest or hashlib.sha1(payload).hexdigest(),
    )


def _iter_frame_chunks(magic_bytes: bytes, archive: BinaryIO) -> Iterator[bytes]:
    """Yield the bytes of the frame that starts with ``magic_bytes``, without decompressing it."""

    def read_exactly(size: int) -> bytes:
        if len(data := _read_up_to(archive, size)) < size:
            raise WarcError("a frame is cut short")
        return data

    magic = int.from_bytes(magic_bytes, "little")
    if magic in SKIPPABLE_MAGICS:
        size = read_exactly(4)
        yield from (magic_bytes, size, read_exactly(int.from_bytes(size, "little")))
        return
    if magic != FRAME_MAGIC:
        raise WarcError("not a Zstandard frame")
    frame_header = magic_bytes + read_exactly(1)
    is_last = False
    frame_header += read_exactly(
        zstandard.frame_header_size(frame_header) - len(frame_header)
    )
    yield frame_header
    while not is_last:
        block_header = read_exactly(BLOCK_HEADER_BYTES)
        header_bits = int.from_bytes(block_header, "little")
        is_last, block_type, size = (
            header_bits & 1,
            header_bits >> 1 & 3,
            header_bits >> 3,
        )
        yield from (
            block_header,
            read_exactly(1 if block_type == REPEATED_BYTE_BLOCK else size),
        )
    yield read_exactly(
        CHECKSUM_BYTES * zstandard.get_frame_parameters(frame_header).has_checksum
    )


def _read_up_to(stream: BinaryIO, size: int) -> bytes:
    chunks = []
    while size and (chunk := stream.read(min(size, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)


def _build_decompressor(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if int.from_bytes(content[:4], "little") == FRAME_MAGIC:
        content = _decompress_frame(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decompress_frame(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    try:
        size = zstandard.frame_content_size(frame)
        if 0 <= size <= max_bytes:
            return decompressor.decompress(frame)
        if size < 0:
            content = _read_up_to(decompressor.stream_reader(frame), max_bytes + 1)
            if len(content) <= max_bytes:
                return content
    except zstandard.ZstdError as error:
        raise WarcError(f"the frame does not decode: {error}") from error
    raise WarcError(f"the frame holds more than {max_bytes} bytes")


def _parse_header(header: bytes, strict: bool) -> tuple[str, dict[str, str]]:
    """Return the first line and the fields by lowercase name. Repeated fields are comma-joined."""
    first_line, *lines = re.sub(
        "\r\n[ \t]+", " ", header.decode(errors="replace")
    ).split("\r\n")
    fields = {}
    for line in lines:
        if match := FIELD_PATTERN.fullmatch(line):
            name = match[1].lower()
            value = match[2].strip(" \t")
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
        elif strict:
            raise WarcError(f"malformed header line {line[:40]!r}")
    return first_line, fields


def _length(fields: dict[str, str]) -> int | None:
    match = CONTENT_LENGTH_PATTERN.fullmatch(fields.get("content-length", ""))
    return int(match[0]) if match else None


def _parse_sha1_digest(field: str | None) -> str | None:
    """Normalize a Base32 or hex SHA-1 digest field to hex. Return None if it is not SHA-1."""
    algorithm, _, value = (field or "").lower().partition(":")
    if algorithm not in ("sha1", "sha-1"):
        return None
    is_base32 = re.fullmatch("[a-z2-7]{32}", value)
    return base64.b32decode(value, casefold=True).hex() if is_base32 else value


def _check_digest(expected_digest: str | None, content: bytes, label: str) -> None:
    if (
        expected_digest is not None
        and expected_digest != hashlib.sha1(content).hexdigest()
    ):
        raise WarcError(f"the {label} does not match its digest")
