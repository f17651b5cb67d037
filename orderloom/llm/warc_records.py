"""Encode WARC 1.1 records (ISO 28500) and recover valid records from corrupt files."""

import base64
import hashlib
import io
import re
import zlib
from collections import deque
from collections.abc import Iterable, Iterator, Mapping
from typing import BinaryIO, NamedTuple

BLANK_LINE = b"\r\n\r\n"

_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_START_MARKER = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_START_MARKER_BYTES = len(b"WARC/1.1\r\n")
_HEADER_FIELD = re.compile(r"([\w!#$%&'*+.^`|~-]+):([^\r\n]*)")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGEST_ALGORITHMS = {"md5", "sha1", "sha256", "sha512"}
_MAX_HEADER_BYTES = 2**24
_READ_BYTES = 2**13
_MAX_BUFFERED_BYTES = 2**24
_CHECKPOINT_INTERVAL_BYTES = 2**20
_GZIP_WBITS = zlib.MAX_WBITS | 16


class Record(NamedTuple):
    """A valid record and its byte range in the file. Field names are lowercase."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range with no valid record. `reason` names the first check that failed."""

    offset: int
    length: int
    reason: str


class _CorruptRecordError(Exception):
    """Raised when validation fails. The argument names the failed check."""


class _GzipMemberReader(io.RawIOBase):
    """Seekable reader that lazily decompresses the valid gzip member at `offset` into its `size` bytes.

    Decompressor state is checkpointed periodically, so seeking back by up to `lookback_bytes` avoids a full restart.
    """

    def __init__(self, file: BinaryIO, offset: int, size: int, lookback_bytes: int):
        self._file = file
        self._size = size
        self._position = 0
        self._origin = (0, offset, zlib.decompressobj(_GZIP_WBITS))
        self._marks = deque(
            [self._origin], maxlen=lookback_bytes // _CHECKPOINT_INTERVAL_BYTES + 4
        )
        self._rewind()

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        self._position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        return self._position

    def readinto(self, buffer: memoryview) -> int:
        if self._position >= self._size:
            return 0
        if self._position < self._start:
            self._rewind()
        while self._position >= self._start + len(self._piece):
            self._advance()
        data = memoryview(self._piece)[self._position - self._start :][: len(buffer)]
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def _rewind(self) -> None:
        earlier_checkpoints = (
            checkpoint
            for checkpoint in reversed(self._marks)
            if checkpoint[0] <= self._position
        )
        self._start, self._source, inflater = next(earlier_checkpoints, self._origin)
        self._piece, self._inflater = b"", inflater.copy()

    def _advance(self) -> None:
        self._file.seek(self._source)
        if not (compressed := self._file.read(_READ_BYTES)):
            raise EOFError("the archive was cut short while it was being read")
        self._start += len(self._piece)
        if self._start >= self._marks[-1][0] + _CHECKPOINT_INTERVAL_BYTES:
            self._marks.append((self._start, self._source, self._inflater.copy()))
        self._source += len(compressed)
        self._piece = self._inflater.decompress(compressed)


def compute_digest_field(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def encode_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the block's length and digest to the header `fields`."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_digest_field(block),
        "Content-Length": str(len(block)),
    }
    header = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return header.encode() + BLANK_LINE + block + BLANK_LINE


def recover_records(
    file: BinaryIO,
    max_record_bytes: int,
    start: int = 0,
    stop: int | None = None,
    inflate: bool = True,
) -> Iterator[Record | Gap]:
    """Yield the valid records and the gaps of a plain or gzipped file, in order, covering every byte.

    A record must pass all checks: gzip member checksum, version line, header syntax, required fields, the blank
    line after its declared length, and block digest if present. After a failure, scanning resumes one byte past
    the failed start offset, because a corrupt length may span valid records. Corruption inside a valid gzip member
    is reported with that member's byte range. `max_record_bytes` limits each record's block; a member may contain
    any number of records.

    Only entries that begin in [`start`, `stop`) are yielded. The last record may extend past `stop`, but gaps are
    clipped to it.
    """
    size = file.seek(0, io.SEEK_END)
    stop = size if stop is None else min(stop, size)
    offset, gap = start, None
    while offset < stop:
        try:
            length, entries = _read_entries_at(
                file, offset, size, max_record_bytes, inflate
            )
        except _CorruptRecordError as error:
            gap = gap or Gap(offset, 0, str(error))
            offset = _find_next_start(file, offset + 1, stop)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        yield from entries
        offset, gap = offset + length, None
    if gap:
        yield gap._replace(length=stop - gap.offset)


def find_scan_range(
    file: BinaryIO, max_record_bytes: int, start: int, stop: int
) -> tuple[int, int]:
    """Return the offset of the first valid member or record from `start`, and the offset where `recover_records` ends.

    Starting anywhere from `start` to the first offset yields the same records. If nothing valid is found, the two
    offsets are equal.
    """
    size = file.seek(0, io.SEEK_END)
    first_offset, stop = start, min(stop, size)
    while first_offset < stop:
        try:
            _read_entries_at(file, first_offset, size, max_record_bytes, inflate=True)
            break
        except _CorruptRecordError:
            first_offset = _find_next_start(file, first_offset + 1, stop)
    end_offsets = (
        entry.offset + entry.length
        for entry in recover_records(file, max_record_bytes, first_offset, stop)
    )
    return first_offset, max(end_offsets, default=first_offset)


def _read_entries_at(
    file: BinaryIO, offset: int, size: int, max_record_bytes: int, inflate: bool
) -> tuple[int, Iterable[Record | Gap]]:
    """Return the length and entries of the valid gzip member or record at `offset`."""
    file.seek(offset)
    is_gzip_member = inflate and file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    file.seek(offset)
    if is_gzip_member:
        length, content = _read_gzip_member(file, max_record_bytes)
        return length, (
            entry._replace(offset=offset, length=length)
            for entry in _iter_member_entries(content, max_record_bytes)
        )
    record = _record(file, size, max_record_bytes)
    return record.length, [record]


def _find_next_start(file: BinaryIO, offset: int, stop: int) -> int:
    """Return the offset of the next candidate gzip member or version line, or `stop` if there is none before it."""
    while offset < stop:
        file.seek(offset)
        if match := _START_MARKER.search(file.read(_READ_BYTES + _START_MARKER_BYTES)):
            return min(offset + match.start(), stop)
        offset += _READ_BYTES
    return stop


def _read_gzip_member(file: BinaryIO, max_record_bytes: int) -> tuple[int, BinaryIO]:
    """Return a gzip member's length and content. The checksum comes last, so large members are decompressed twice."""
    offset = file.tell()
    inflater = zlib.decompressobj(_GZIP_WBITS)
    buffer = io.BytesIO()
    size = 0
    while not inflater.eof:
        if not (compressed := file.read(_READ_BYTES)):
            raise _CorruptRecordError("truncated")
        try:
            chunk = inflater.decompress(compressed)
        except zlib.error:
            raise _CorruptRecordError("bad_gzip") from None
        size += len(chunk)
        if size <= _MAX_BUFFERED_BYTES:
            buffer.write(chunk)
    length = file.tell() - len(inflater.unused_data) - offset
    if size <= _MAX_BUFFERED_BYTES:
        return length, buffer
    return length, io.BufferedReader(
        _GzipMemberReader(file, offset, size, max_record_bytes + _MAX_HEADER_BYTES),
        _CHECKPOINT_INTERVAL_BYTES,
    )


def _iter_member_entries(
    content: BinaryIO, max_record_bytes: int
) -> Iterator[Record | Gap]:
    """Yield a gzip member's entries, marking gaps over `max_record_bytes` (e.g. decompression bombs) as oversized."""
    if not content.seek(0, io.SEEK_END):
        yield Gap(0, 0, "no_version_line")
    for entry in recover_records(content, max_record_bytes, inflate=False):
        yield (
            entry._replace(reason="oversized")
            if isinstance(entry, Gap) and entry.length > max_record_bytes
            else entry
        )


def _record(file: BinaryIO, size: int, max_record_bytes: int) -> Record:
    offset = file.tell()
    fields = _read_header(file)
    block_start = file.tell()
    length = int(fields["content-length"])
    if block_start + length + len(BLANK_LINE) > size:
        raise _CorruptRecordError("truncated")
    if length > max_record_bytes:
        raise _CorruptRecordError("oversized")
    block = file.read(length)
    if file.read(len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("bad_length")
    if not _digest_matches(fields.get("warc-block-digest", ""), block):
        raise _CorruptRecordError("bad_digest")
    return Record(offset, file.tell() - offset, fields, block)


def _read_header(file: BinaryIO) -> dict[str, str]:
    if not _VERSION_LINE.fullmatch(file.read(_START_MARKER_BYTES)):
        raise _CorruptRecordError("no_version_line")
    fields: dict[str, str] = {}
    name, remaining_bytes = None, _MAX_HEADER_BYTES
    while (line := file.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        text = line.removesuffix(b"\r\n").decode(errors="replace")
        if name and text[:1] in (" ", "\t"):
            fields[name] += f" {text.strip()}"
            continue
        field_match = _HEADER_FIELD.fullmatch(text)
        name = field_match and field_match[1].lower()
        # A truncated header runs into the version line of the next record.
        if (
            not field_match
            or _VERSION_LINE.search(line)
            or (name in _REQUIRED_FIELDS and name in fields)
        ):
            raise _CorruptRecordError("bad_header")
        fields[name] = field_match[2].strip()
    if not _REQUIRED_FIELDS <= fields.keys() or not re.fullmatch(
        r"[0-9]{1,18}", fields["content-length"]
    ):
        raise _CorruptRecordError("bad_header")
    return fields


def _digest_matches(declared_digest: str, block: bytes) -> bool:
    """Check the block against a base16 or base32 digest. Missing digests and unknown algorithms always pass."""
    label, _, value = declared_digest.lower().partition(":")
    if (algorithm := label.replace("-", "")) not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, block).digest()
    return value.rstrip("=") in (
        digest.hex(),
        base64.b32encode(digest).decode().lower().rstrip("="),
    )
