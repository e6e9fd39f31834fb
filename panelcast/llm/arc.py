"""Reader for legacy ARC web archives (versions 1 and 2), uncompressed or gzipped.

Each record is a header line followed by a content block, whose length in bytes is the last header
field. The first record, ``filedesc://``, declares the version, which determines the other fields.
"""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.files import list_files, open_file
from panelcast.llm.tasks import map_batches

# Header patterns by ARC version. Old crawlers left spaces in URLs and content types, so the
# patterns anchor on the IP address and date instead of splitting on whitespace.
_COMMON_FIELDS_PATTERN = (
    r"(?P<url>\S.*?) (?P<ip>[0-9A-Fa-f.:]+|-) (?P<date>\d{12,17}) (?P<mime>.*?)"
)
HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_FIELDS_PATTERN} ?(?<= )(?P<length>\d+)"),
    2: re.compile(
        rf"{_COMMON_FIELDS_PATTERN} (?:\d+|-) (?P<checksum>\S+) \S+ \d+ \S+ (?P<length>\d+)"
    ),
}
MAX_LINE_BYTES = 1 << 20
BATCH_BYTES = 4 << 20
GZIP_MAGIC = b"\x1f\x8b"
_END_OF_HTTP_HEAD = re.compile(rb"\r?\n\r?\n")

CAPTURE_COLUMNS = (
    "arc_file string, arc_offset long, arc_version int, url string, ip string, date string,"
    " mime string, http_head binary, payload binary, problem string"
)


@contextmanager
def open_archive(path: str) -> Iterator[BinaryIO]:
    """Open a file as a binary stream, transparently decompressing it if it is gzipped."""
    with open_file(path) as file:
        is_compressed = file.read_at(len(GZIP_MAGIC), 0) == GZIP_MAGIC
        file.seek(0)
        stream = io.BufferedReader(file, 1 << 20)
        yield gzip.GzipFile(fileobj=stream) if is_compressed else stream


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into headers (including the blank line) and payload.

    Non-HTTP blocks are returned as the payload, with empty headers.
    """
    separator = block.startswith(b"HTTP/") and _END_OF_HTTP_HEAD.search(block)
    return (
        (block[: separator.end()], block[separator.end() :])
        if separator
        else (b"", block)
    )


def read_exactly(stream: BinaryIO, length: int) -> bytes:
    """Read exactly ``length`` bytes, in chunks so a corrupt length cannot force a huge allocation."""
    chunks = []
    while length > 0:
        chunks.append(stream.read(min(length, BATCH_BYTES)))
        if not chunks[-1]:
            raise EOFError("the file ends within a record")
        length -= len(chunks[-1])
    return b"".join(chunks)


def batch_rows(rows: Iterator[tuple]) -> Iterator[Iterator[tuple]]:
    """Group rows into columnar batches of about ``BATCH_BYTES`` each."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += 256 + sum([len(value) for value in row if type(value) is bytes])
        if size >= BATCH_BYTES:
            yield zip(*batch)
            batch, size = [], 0
    if batch:
        yield zip(*batch)


def _to_iso_date(arc_date: str) -> str | None:
    """Convert an ARC date (GMT, seconds optional) to WARC's ISO 8601 format, or None if invalid."""
    try:
        return (
            datetime.fromisoformat(f"{arc_date[:8]}T{arc_date[8:14]:0<6}").isoformat()
            + "Z"
        )
    except ValueError:
        return None


def parse_arc(stream: BinaryIO, file_name: str) -> Iterator[tuple]:
    """Parse one archive into rows with the ``CAPTURE_COLUMNS`` schema; see ``read_arc``."""
    version, offset, in_sync = None, 0, True

    def make_error_row(reason: str) -> tuple:
        return file_name, record_offset, version, *[None] * 6, reason

    try:
        while True:
            record_offset = offset
            line = stream.readline(MAX_LINE_BYTES)
            offset += len(line)
            if not line:
                return
            if line.isspace():
                continue
            is_file_header = line.startswith(b"filedesc://")
            pattern = HEADER_PATTERNS.get(1 if is_file_header else version)
            header = pattern and pattern.fullmatch(
                line.decode(errors="replace").rstrip("\r\n")
            )
            if not header:
                if in_sync:
                    yield make_error_row("bad_header" if pattern else "unknown_version")
                in_sync = False
                continue
            in_sync = True
            block = read_exactly(stream, int(header["length"]))
            offset += len(block)
            if is_file_header:
                version = int(block[:1]) if block[:2].strip().isdigit() else None
            elif date := _to_iso_date(header["date"]):
                fields = header["url"], header["ip"], date, header["mime"]
                yield file_name, record_offset, version, *fields, *split_http(
                    block
                ), None
            else:
                yield make_error_row("bad_date")
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield make_error_row("truncated")


def read_arc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``.arc`` and ``.arc.gz`` files under ``input_dir``, returning one row per capture.

    Files are streamed, so they can be of any size. ``arc_offset`` is in uncompressed bytes, and
    concatenating ``http_head`` and ``payload`` gives the exact record content. A corrupt record
    does not fail the job: it produces a row with only its location and a ``problem`` code
    (``unknown_version``, ``bad_header``, ``bad_date`` or ``truncated``), and parsing resumes at the
    next valid header line.
    """

    def read_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open_archive(path) as stream:
                    yield from parse_arc(stream, path.rpartition("/")[2])

    files_df = list_files(spark, input_dir, "*.{arc,arc.gz}")
    return map_batches(
        files_df, lambda batches: batch_rows(read_captures(batches)), CAPTURE_COLUMNS
    )
