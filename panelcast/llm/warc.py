"""Convert ARC captures to WARC 1.1 files and read WARC files.

ARC has no record identifiers, types or digests, so they are derived from each capture. Conversion
is deterministic: it uses no randomness or system time, so reruns produce the same records.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.errors import DataError
from panelcast.llm.arc import (
    MAX_LINE_BYTES,
    batch_rows,
    open_archive,
    read_exactly,
    split_http,
)
from panelcast.llm.files import create_file, list_files, make_output_folder
from panelcast.llm.tasks import map_batches
from panelcast.sources.scratch import Scratch, broadcast_if_small, materialize

# Constants defined by the WARC 1.1 standard.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"

MAX_BROADCAST_ORIGINALS = 100_000
RECORD_COLUMNS = (
    "record_id string, record_type string, url string, date string, payload_digest string,"
    " refers_to string, http_head binary, payload binary"
)
_UNSAFE_IN_URI = re.compile(r"[\x00-\x20\x7f]")


def gzip_member(data: bytes, level: int) -> bytes:
    """Compress ``data`` into a single gzip member with no timestamp.

    Archives store one member per record to allow random access.
    """
    return zlib.compress(data, level, wbits=31)


def http_header(http_head: Column, name: str) -> Column:
    """Extract a header value from the raw HTTP header bytes, or null if it is missing or empty."""
    pattern = rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)"
    return F.nullif(
        F.regexp_extract(F.decode(http_head, "ISO-8859-1"), pattern, 1), F.lit("")
    )


def _format_digest(sha1: bytes) -> str:
    return "sha1:" + base64.b32encode(sha1).decode()


def _digest_to_hex(digest: str | None) -> str | None:
    algorithm, _, value = (digest or "").partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def _record_id(name: Column) -> Column:
    """Return the name-based UUID (version 5, URL namespace) of ``name``, formatted as a URN."""
    digest = F.sha1(F.concat(F.lit(uuid.NAMESPACE_URL.bytes), name.cast("binary")))
    variant = F.translate(F.substring(digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    pattern = "^(.{8})(.{4}).(.{3}).(.{3})(.{12}).{8}(.)$"
    urn = "<urn:uuid:$1-$2-5$3-$6$4-$5>"
    return F.regexp_replace(F.concat(digest, variant), pattern, urn)


def _serialize_record(fields: dict[str, str | None], block: bytes) -> bytes:
    fields["WARC-Block-Digest"] = _format_digest(hashlib.sha1(block).digest())
    fields["Content-Length"] = str(len(block))
    header = "".join(
        [f"{name}: {value}\r\n" for name, value in fields.items() if value]
    )
    return b"".join([b"WARC/1.1\r\n", header.encode(), b"\r\n", block, b"\r\n\r\n"])


def _build_warcinfo_record(name: str, first_row: dict) -> bytes:
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, name + first_row['record_id']).urn}>",
        "WARC-Date": first_row["date"],
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _serialize_record(
        fields, b"software: panelcast\r\ndescription: converted from ARC\r\n"
    )


def _build_capture_record(capture: dict) -> bytes:
    """Serialize a capture as a WARC record.

    The record type is ``revisit`` if the capture refers to an original, ``response`` if it has
    HTTP headers, and ``resource`` otherwise.
    """
    http_head = capture["http_head"]
    refers_to = capture["original_id"]
    record_type = "revisit" if refers_to else "response" if http_head else "resource"
    mime = " ".join(capture["mime"].split()) if "/" in capture["mime"] else None
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": capture["record_id"],
        "WARC-Date": capture["date"],
        "WARC-Target-URI": _UNSAFE_IN_URI.sub(
            lambda match: quote(match[0]), capture["url"]
        ),
        "WARC-IP-Address": None if capture["ip"] in ("-", "0.0.0.0") else capture["ip"],
        "WARC-Payload-Digest": _format_digest(capture["digest"]),
        "WARC-Profile": refers_to and REVISIT_PROFILE,
        "WARC-Refers-To": refers_to,
        "WARC-Refers-To-Date": refers_to and capture["original_date"],
        "Content-Type": (
            HTTP_RESPONSE if http_head else mime or "application/octet-stream"
        ),
    }
    return _serialize_record(
        fields, http_head if refers_to else http_head + capture["payload"]
    )


def write_warc(
    captures_df: DataFrame,
    folder: str,
    priority: Column | None = None,
    min_revisit_bytes: int = 1000,
    level: int = 3,
) -> DataFrame:
    """Write ``read_arc`` captures as WARC records and return ``file`` and ``n_records`` per file.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the
    highest ``priority`` (by default the earliest) keeps its payload and the others become revisit
    records that refer to it. Ties are broken by archive file and offset. Duplicate detection
    shuffles digests rather than payloads. ``level`` is the gzip compression level. ``folder`` must
    be new or empty and accessible to all executors.

    Rows with a null URL or date, such as error rows, are skipped. A null ``http_head`` or
    ``payload`` is treated as empty, and payloads are never truncated. Duplicate rows are each
    written with the same record ID. Empty input produces no files. Extra columns are ignored.
    """
    folder = make_output_folder(captures_df.sparkSession, folder)
    empty_bytes = F.lit(b"")
    default_priority = -F.regexp_replace("date", r"\D", "").cast("long")
    capture_key = F.concat_ws(
        ":", F.lit("arc"), "arc_file", "arc_offset", "date", "url"
    )
    prepared_df = captures_df.dropna(subset=["url", "date"]).select(
        "url",
        "ip",
        "date",
        F.coalesce("mime", F.lit("")).alias("mime"),
        F.coalesce("http_head", empty_bytes).alias("http_head"),
        F.coalesce("payload", empty_bytes).alias("payload"),
        F.unhex(F.sha1(F.coalesce("payload", empty_bytes))).alias("digest"),
        _record_id(capture_key).alias("record_id"),
        F.struct(
            (default_priority if priority is None else priority).alias("priority"),
            "arc_file",
            "arc_offset",
        ).alias("standing"),
    )
    top_capture = F.max(F.struct("standing", "record_id", "date"))
    originals_df = (
        prepared_df.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(top_capture.alias("best"), F.count("*").alias("n_captures"))
        .filter(F.col("n_captures") > 1)
        .select("digest", "best.record_id", "best.date")
        .toDF("digest", "original_id", "original_date")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        if (first_row := next(rows, None)) is None:
            return
        name = f"converted-{TaskContext.get().partitionId():07d}.warc.gz"
        with create_file(f"{folder}/{name}") as stream:
            stream.write(gzip_member(_build_warcinfo_record(name, first_row), level))
            for n_records, capture in enumerate(chain([first_row], rows), 1):
                stream.write(gzip_member(_build_capture_record(capture), level))
        yield [name], [n_records]

    with Scratch(captures_df.sparkSession) as scratch:
        originals_df = broadcast_if_small(
            scratch.store(originals_df), MAX_BROADCAST_ORIGINALS
        )
        records_df = prepared_df.drop("standing").join(originals_df, "digest", "left")
        records_df = records_df.withColumn(
            "original_id", F.nullif("original_id", "record_id")
        )
        return materialize(
            map_batches(records_df, write_partition, "file string, n_records long")
        )


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    fields, name = {}, ""
    while (
        line := stream.readline(MAX_LINE_BYTES).decode(errors="replace").rstrip("\r\n")
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip()
        else:
            name, _, value = line.partition(":")
            name = name.lower()
            fields[name] = value.strip()
    return fields


def parse_warc(stream: BinaryIO, name: str) -> Iterator[tuple]:
    """Parse one archive into rows matching the ``RECORD_COLUMNS`` schema. See ``read_warc``."""
    while line := stream.readline(MAX_LINE_BYTES):
        if line.isspace():
            continue
        fields = _read_fields(stream) if line.startswith(b"WARC/") else {}
        if not fields.get("content-length", "").isdigit():
            raise DataError(f"{name} holds something other than a WARC record")
        block = read_exactly(stream, int(fields["content-length"]))
        expected_digest = _digest_to_hex(fields.get("warc-block-digest"))
        if expected_digest and expected_digest != hashlib.sha1(block).hexdigest():
            raise DataError(
                f"{fields.get('warc-record-id')} in {name} does not match its digest"
            )
        is_http = fields.get("content-type", "").startswith("application/http")
        yield (
            *map(
                fields.get,
                ["warc-record-id", "warc-type", "warc-target-uri", "warc-date"],
            ),
            _digest_to_hex(fields.get("warc-payload-digest")),
            fields.get("warc-refers-to"),
            *(split_http(block) if is_http else (b"", block)),
        )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder``, returning one row per record.

    ``payload_digest`` is the declared SHA-1 in hexadecimal. Revisit records have an empty
    ``payload``, and their ``refers_to`` is the ID of the record that contains it. A corrupt record
    fails the job.
    """

    def parse_files(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                with open_archive(path) as stream:
                    yield from parse_warc(stream, path)

    files_df = list_files(spark, folder, "*.{warc,warc.gz}")
    return map_batches(
        files_df, lambda batches: batch_rows(parse_files(batches)), RECORD_COLUMNS
    )
