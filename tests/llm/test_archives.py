"""Tests for ARC parsing and WARC conversion on synthetic archives, some deliberately corrupt."""

import gzip
import hashlib
import io
import uuid

import pytest
from pyspark.sql import functions as F

from panelcast.errors import DataError
from panelcast.llm import warc
from panelcast.llm.arc import CAPTURE_COLUMNS, parse_arc, read_arc
from panelcast.llm.warc import parse_warc, read_warc, write_warc
from tests.llm.corpus import documents, collect_sorted_tuples, with_clashing_columns
from tests.support import index_by_key

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
RECORD_LIKE_CONTENT = (
    b"\nhttp://trap.example/ 192.0.2.9 19990101000000 text/html 3\nabc\n\xff\x00"
)


def _make_arc_record(version, url, content, date="19961104142103", mime="text/html"):
    v2_fields = (
        " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" if version == 2 else ""
    )
    return (
        f"{url} 192.0.2.1 {date} {mime}{v2_fields} {len(content)}\n".encode()
        + content
        + b"\n"
    )


def _make_arc_parts(version, *records):
    version_block = (
        f"{version} 0 Test\nURL IP-address Archive-date Content-type Archive-length\n"
    )
    return [
        _make_arc_record(
            version, "filedesc://old.arc", version_block.encode(), mime="text/plain"
        ),
        *records,
    ]


def _parse_arc_parts(parts):
    return [row[2:] for row in parse_arc(io.BytesIO(b"".join(parts)), "old.arc")]


@pytest.mark.parametrize("version", [1, 2])
def test_parse_arc_splits_records_by_declared_length(version):
    records = [
        _make_arc_record(
            version,
            "http://a.example/two words",
            HTTP_HEADER + RECORD_LIKE_CONTENT,
            mime="a/b; c=d",
        ),
        _make_arc_record(
            version, "dns:a.example", b"", date="199611041421", mime="text/dns"
        ),
    ]
    assert _parse_arc_parts(_make_arc_parts(version, *records)) == [
        (
            version,
            "http://a.example/two words",
            "192.0.2.1",
            "1996-11-04T14:21:03Z",
            "a/b; c=d",
        )
        + (HTTP_HEADER, RECORD_LIKE_CONTENT, None),
        (
            version,
            "dns:a.example",
            "192.0.2.1",
            "1996-11-04T14:21:00Z",
            "text/dns",
            b"",
            b"",
            None,
        ),
    ]


def test_parse_arc_reports_corrupt_records_and_continues():
    valid_record = _make_arc_record(2, "http://a.example/", b"fine")
    v1_record = _make_arc_record(1, "http://a.example/", b"x\ny")
    bad_date_record = _make_arc_record(
        2, "http://a.example/", b"", date="19961399000000"
    )
    errors = [
        row[-1]
        for row in _parse_arc_parts(
            _make_arc_parts(
                2,
                v1_record,
                valid_record,
                bad_date_record,
                valid_record,
                valid_record[:-3],
            )
        )
    ]
    assert errors == ["bad_header", None, "bad_date", None, "truncated"]
    assert [row[-1] for row in _parse_arc_parts(_make_arc_parts(3, valid_record))] == [
        "unknown_version"
    ]
    assert _parse_arc_parts([]) == []


@pytest.fixture(scope="module")
def captures(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("old archives")

    def make_http_record(version, host, payload, year):
        return _make_arc_record(
            version, f"http://{host}/", HTTP_HEADER + payload, date=f"{year}0101000000"
        )

    v1_parts = _make_arc_parts(
        1,
        make_http_record(1, "late", b"x" * 1000, 1999),
        make_http_record(1, "small", b"y" * 999, 1999),
    )
    v2_parts = _make_arc_parts(
        2,
        make_http_record(2, "early", b"x" * 1000, 1997),
        make_http_record(2, "tiny", b"y" * 999, 1997),
    )
    v2_parts += [
        make_http_record(2, "long", RECORD_LIKE_CONTENT * 80_000, 1998),
        _make_arc_record(2, "ftp://a b", b"raw"),
    ]
    (archive_dir / "first.arc").write_bytes(b"".join(v1_parts))
    (archive_dir / "second.arc.gz").write_bytes(b"".join(map(gzip.compress, v2_parts)))
    return with_clashing_columns(read_arc(spark, str(archive_dir)))


@pytest.mark.parametrize("max_broadcast", [100, 0])
def test_warc_conversion_preserves_content_and_derives_metadata(
    spark, captures, tmp_path, monkeypatch, spread_out, max_broadcast
):
    monkeypatch.setattr(warc, "MAX_BROADCAST_ORIGINALS", max_broadcast)
    assert (
        sum(row.n_records for row in write_warc(captures, str(tmp_path)).collect()) == 6
    )
    records = index_by_key(
        read_warc(spark, str(tmp_path)).filter("record_type != 'warcinfo'"), "url"
    )
    for capture in captures.collect():
        record = records[capture.url.replace(" ", "%20")]
        uuid_name = (
            f"arc:{capture.arc_file}:{capture.arc_offset}:{capture.date}:{capture.url}"
        )
        record_type = {"http://late/": "revisit", "ftp://a b": "resource"}.get(
            capture.url, "response"
        )
        assert record == {
            "record_id": f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>",
            "record_type": record_type,
            "url": record["url"],
            "date": capture.date,
            "payload_digest": hashlib.sha1(capture.payload).hexdigest(),
            "refers_to": (
                records["http://early/"]["record_id"]
                if record_type == "revisit"
                else None
            ),
            "http_head": capture.http_head,
            "payload": b"" if record_type == "revisit" else capture.payload,
        }
    for file in tmp_path.iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
        )


def test_write_warc_handles_nulls_ties_and_duplicates(spark, tmp_path):
    def make_capture(offset, url, payload):
        return (
            "a.arc",
            offset,
            1,
            url,
            None,
            "1999-01-01T00:00:00Z",
            None,
            None,
            payload,
            None,
        )

    rows = [make_capture(n, f"x:{n}", b"same") for n in (1, 2, 2)]
    rows += [make_capture(3, "x:\r\n3", None), make_capture(4, None, b"skipped")]
    write_warc(documents(spark, rows, CAPTURE_COLUMNS), str(tmp_path), F.lit(0), 4)
    records = read_warc(spark, str(tmp_path)).filter("url IS NOT NULL")
    assert collect_sorted_tuples(records, "url", "record_type", "payload") == [
        ("x:%0D%0A3", "resource", b""),
        ("x:1", "revisit", b""),
        *[("x:2", "resource", b"same")] * 2,
    ]

    warc_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    with pytest.raises(DataError, match="does not match its digest"):
        list(parse_warc(io.BytesIO(warc_bytes.replace(b"same", b"sane")), "a.warc"))


def test_empty_input_directory_produces_empty_output(spark, tmp_path):
    (tmp_path / "old").mkdir()
    assert write_warc(
        read_arc(spark, str(tmp_path / "old")), str(tmp_path / "new")
    ).isEmpty()
    assert read_warc(spark, str(tmp_path / "new")).isEmpty()
