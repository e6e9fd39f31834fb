"""Tests for secret scanning. All keys, tokens and passwords here are fake and grant no access."""

import base64
import hashlib
import json
import random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm import queries
from panelcast.llm.key_structures import detect_private_key
from panelcast.llm.secret_scan import find_secrets, redact_secrets, scan_texts
from tests.llm.corpus import documents, sort_rows, random_text, collect_sorted_tuples


def _random_bytes(size):
    return random.Random(size).randbytes(size)


def _encode_der(tag, *contents):
    content = b"".join(contents)
    length_bytes = len(content).to_bytes(2).lstrip(b"\0") or b"\0"
    return (
        bytes(
            [
                tag,
                *([0x80 + len(length_bytes)] if len(content) > 127 else []),
                *length_bytes,
            ]
        )
        + content
    )


def _encode_ssh_fields(*fields):
    return b"".join(len(field).to_bytes(4) + field for field in fields)


def _make_jwt(header, *parts):
    encoded = [
        base64.urlsafe_b64encode(part) for part in [json.dumps(header).encode(), *parts]
    ]
    return b".".join(encoded).decode().replace("=", "")


def _find_secrets(text):
    return [
        (kind, text[start:end]) for kind, start, end in scan_texts(pa.array([text]))[0]
    ]


ALGORITHM_IDENTIFIER = _encode_der(0x30, _encode_der(6, b"+ep"))
KEYS = {
    "rsa_private_key": _encode_der(
        0x30,
        _encode_der(2, b"\0"),
        *[_encode_der(2, _random_bytes(100 + n)) for n in range(8)],
    ),
    "dsa_private_key": _encode_der(
        0x30,
        _encode_der(2, b"\0"),
        *[_encode_der(2, _random_bytes(60 + n)) for n in range(5)],
    ),
    "pkcs8_private_key": _encode_der(
        0x30,
        _encode_der(2, b"\0"),
        ALGORITHM_IDENTIFIER,
        _encode_der(4, _encode_der(4, _random_bytes(32))),
    ),
    "ec_private_key": _encode_der(
        0x30,
        _encode_der(2, b"\1"),
        _encode_der(4, _random_bytes(32)),
        _encode_der(0xA0, _encode_der(6, b"+ep")),
    ),
    "encrypted_private_key": _encode_der(
        0x30,
        _encode_der(0x30, _encode_der(6, b"*"), ALGORITHM_IDENTIFIER),
        _encode_der(4, _random_bytes(64)),
    ),
}
OPENSSH_KEY = (
    b"openssh-key-v1\0"
    + _encode_ssh_fields(b"none", b"none", b"")
    + (1).to_bytes(4)
    + _encode_ssh_fields(
        _encode_ssh_fields(b"ssh-ed25519", _random_bytes(32)),
        b"samesame" + _random_bytes(96),
    )
)


@pytest.mark.parametrize(
    ("kind", "key"), [*KEYS.items(), ("openssh_private_key", OPENSSH_KEY)]
)
@pytest.mark.parametrize("line_break", ["", "\n", "\r\n    ", "\\n"])
def test_detects_complete_keys_and_ignores_truncated_keys(kind, key, line_break):
    body = base64.encodebytes(key).decode().strip().replace("\n", line_break)
    assert _find_secrets(f"😀 key:\n{body}\nThanks and bye") == [(kind, body)]
    assert _find_secrets(base64.b64encode(key[:-3]).decode()) == []


@pytest.mark.parametrize(("kind", "key"), KEYS.items())
def test_hex_encoded_key_is_reported_as_both_hex_and_private_key(kind, key):
    assert _find_secrets(f"({key.hex()})") == [("hex", key.hex()), (kind, key.hex())]


def test_ignores_public_keys_digests_and_malformed_data():
    public_key = _encode_der(
        0x30, ALGORITHM_IDENTIFIER, _encode_der(3, _random_bytes(33))
    )
    digest = _encode_der(
        0x30,
        _encode_der(0x30, _encode_der(6, b"+"), _encode_der(5)),
        _encode_der(4, _random_bytes(32)),
    )
    corrupted_key = bytearray(KEYS["rsa_private_key"])
    corrupted_key[8] += 1
    for data in (public_key, digest, corrupted_key, _random_bytes(900)):
        assert _find_secrets(base64.b64encode(data).decode()) == []


@given(
    st.sampled_from([b"", b"\x30", b"\x30\x84", b"openssh-key-v1\0"]),
    st.binary(max_size=17),
)
def test_detect_private_key_handles_arbitrary_bytes(prefix, suffix):
    assert detect_private_key(prefix + suffix) is None


@pytest.mark.parametrize(
    ("kind", "token"),
    [
        ("signed_token", _make_jwt({"alg": "HS256"}, b"{}", _random_bytes(32))),
        (
            "signed_token",
            _make_jwt({"typ": "JWT", "alg": "RS256"}, b"{}", _random_bytes(256)),
        ),
        (
            "encrypted_token",
            _make_jwt(
                {"alg": "dir", "enc": "A128GCM"}, b"", b"iv", b"x", _random_bytes(16)
            ),
        ),
        (None, _make_jwt({"alg": "HS256"}, b"{}", _random_bytes(20))),
        (None, _make_jwt({"alg": "none"}, b"{}", b"")),
        (None, _make_jwt({"alg": ["HS256"]}, b"{}", _random_bytes(32))),
        (None, "eyewitnesses.example.org"),
    ],
)
def test_jwt_is_reported_only_when_structure_matches_header(kind, token):
    for prefix in ("Bearer ", "keyIdentifier-"):
        assert _find_secrets(f"{prefix}{token}. Next") == [(kind, token)] * bool(kind)


def test_basic_auth_is_reported_only_when_it_decodes_to_credentials():
    credentials = base64.b64encode(b"user:open sesame").decode()
    assert _find_secrets(f"Basic {credentials}, basic understanding") == [
        ("basic_login", credentials)
    ]


def test_patterns_match_leftmost_before_validation():
    assert _find_secrets('API_KEY\' : "12345678" passwd=short ſecret=12345678') == [
        ("assign", "API_KEY' : \"12345678")
    ]
    assert _find_secrets("token=secret: 12345678") == []
    assert _find_secrets(f"AKIA{'Q' * 11} AKIA{'Q' * 12} {'f' * 31}") == [
        ("access", "AKIA" + "Q" * 12)
    ]


def test_secret_findings_reports_code_point_offsets_for_edge_cases(spark, tmp_path):
    secret_text = f"😀 token={'ab' * 16}"
    long_text = random_text(0, 500_000)
    token = _make_jwt({"alg": "HS256"}, b"{}", _random_bytes(32))
    rows = [
        (1, secret_text),
        (1, secret_text),
        (None, None),
        (2, ""),
        (3, f"{long_text} {token}"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    spans = "assign:2:40,hex:8:40"
    token_span = f"signed_token:{len(long_text) + 1}:{len(rows[-1][1])}"
    spans_digest = hashlib.sha256(spans.encode()).hexdigest()
    empty_digest = hashlib.sha256().hexdigest()
    assert collect_sorted_tuples(
        queries.secret_findings(spark, str(tmp_path))
    ) == sort_rows(
        [
            *[(1, 1, 0, 1, spans_digest, spans, 0)] * 2,
            *[(doc_id, 0, 0, 0, empty_digest, "", 0) for doc_id in (None, 2)],
            (3, 0, 0, 0, empty_digest, token_span, 1),
        ]
    )
    assert documents(spark, []).select(find_secrets(spark)).isEmpty()


def test_redaction_masks_overlapping_findings_once(spark):
    rows = [(1, f"é token={'ab' * 16} and {'0' * 32}."), (2, None), (3, "fine")]
    redacted_df = documents(spark, rows).select("doc_id", redact_secrets(spark))
    assert collect_sorted_tuples(redacted_df) == [
        (1, "é [SECRET] and [SECRET]."),
        (2, None),
        (3, "fine"),
    ]
