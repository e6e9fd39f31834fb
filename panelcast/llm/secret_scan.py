"""Detect secrets in text using regex matching and structural validation of decoded candidates.

Three kinds are reported on a regex match alone: ``assign`` (a value assigned to a name such as
``password``), ``access`` (a cloud access key ID) and ``hex`` (a long hexadecimal string). All other
kinds are reported only after ``key_structures`` has validated the decoded candidate.
"""

import math
import re
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from panelcast.llm.arrays import offsets_of, concat_ranges
from panelcast.llm.key_structures import (
    decode_base64,
    is_basic_auth_credential,
    detect_private_key,
    classify_jwt,
)
from panelcast.llm.tasks import make_text_udf


class Finding(NamedTuple):
    """A detected secret spanning the code point offsets ``[start, end)``."""

    kind: str
    start: int
    end: int


class PatternRule(NamedTuple):
    """A regex rule that reports the full match if ``group`` is at least ``min_length`` long."""

    pattern: str
    group: int
    min_length: int


PATTERN_RULES = {
    "assign": PatternRule(
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=8,
    ),
    "access": PatternRule(r"AKIA[A-Z0-9]+", group=0, min_length=16),
    "hex": PatternRule(r"[0-9a-f]{32,}", group=0, min_length=32),
}

# Encoded keys may be line-wrapped, with either literal or JSON-escaped newlines.
_LINE_BREAK_PATTERN = r"(?:\r?\n[ \t]*|(?:\\r)?\\n)"
_BASE64_LINE_PATTERN = r"[A-Za-z0-9+/_-]{40,}"
_BASE64_BLOCK_PATTERN = (
    rf"{_BASE64_LINE_PATTERN}(?:{_LINE_BREAK_PATTERN}[A-Za-z0-9+/_-]+)*={{0,2}}"
)
_HEX_BLOCK_PATTERN = rf"[0-9A-Fa-f]{{32,}}(?:{_LINE_BREAK_PATTERN}[0-9A-Fa-f]+)*"
# A JWT header is a JSON object, so match the base64url encodings of its opening characters.
_JWT_PATTERN = re.compile(
    r"e(?:y[AIJ]|w[0ko])[A-Za-z0-9_-]{8,}(?:\.[A-Za-z0-9_-]*){2,4}"
)
_BASIC_AUTH_PATTERN = r"[Bb]asic +([A-Za-z0-9+/]{8,}={0,2})"

# Large enough for a hex-encoded 16,384-bit RSA key.
MAX_KEY_CHARACTERS = 20_000


def _find_pattern_matches(text: str, kind: str) -> Iterator[Finding]:
    rule = PATTERN_RULES[kind]
    for match in re.finditer(rule.pattern, text, re.ASCII):
        if len(match[rule.group]) >= rule.min_length:
            yield Finding(kind, *match.span())


def _strip_line_breaks(block: re.Match) -> tuple[str, np.ndarray]:
    """Return the block without line breaks and each remaining character's offset in the text."""
    parts = re.split(f"({_LINE_BREAK_PATTERN})", block[0])
    lengths = np.array([len(part) for part in parts])
    return "".join(parts[::2]), concat_ranges(
        block.start() + offsets_of(lengths)[::2], lengths[::2]
    )


def _decode_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


def _decode_truncated_base64(digits: str) -> bytes:
    unpadded = digits.rstrip("=")
    return decode_base64(unpadded[:-1] if len(unpadded) % 4 == 1 else unpadded)


class KeyEncoding(NamedTuple):
    """The block pattern, key prefix pattern and decoder for a binary-to-text encoding."""

    block: str
    key_start: re.Pattern
    decode: Callable[[str], bytes]
    bits_per_digit: int


_BASE64_ENCODING = KeyEncoding(
    _BASE64_BLOCK_PATTERN,
    re.compile("M[B-I]|b3BlbnNzaC1r"),
    _decode_truncated_base64,
    6,
)
_HEX_ENCODING = KeyEncoding(_HEX_BLOCK_PATTERN, re.compile("30[1-8]"), _decode_hex, 4)


def _find_encoded_keys(text: str, encoding: KeyEncoding) -> Iterator[Finding]:
    """Try to parse a private key at each prefix match; the parsed length determines its end."""
    for block in re.finditer(encoding.block, text):
        digits, positions = _strip_line_breaks(block)
        end = 0
        while prefix_match := encoding.key_start.search(digits, end):
            start = prefix_match.start()
            end = prefix_match.start() + 1
            if key := detect_private_key(
                encoding.decode(digits[start : start + MAX_KEY_CHARACTERS])
            ):
                kind, n_bytes = key
                end = start + math.ceil(8 * n_bytes / encoding.bits_per_digit)
                while digits[end : end + 1] == "=":
                    end += 1
                yield Finding(kind, int(positions[start]), int(positions[end - 1]) + 1)


def _find_jwts(text: str) -> Iterator[Finding]:
    end = 0
    while match := _JWT_PATTERN.search(text, end):
        parts = match[0].split(".")
        end = match.start() + 1
        for n_parts in (5, 3):
            if len(parts) >= n_parts and (kind := classify_jwt(parts[:n_parts])):
                end = match.start() + len(".".join(parts[:n_parts]))
                yield Finding(kind, match.start(), end)
                break


def _find_basic_auth_credentials(text: str) -> Iterator[Finding]:
    for match in re.finditer(_BASIC_AUTH_PATTERN, text):
        if is_basic_auth_credential(decode_base64(match[1])):
            yield Finding("basic_login", *match.span(1))


def scan_texts(texts: pa.Array) -> list[list[Finding]]:
    """Return each text's findings sorted by start offset, with ``PATTERN_RULES`` first on ties.

    Tied pattern findings keep their rule order. Texts are prefiltered with Arrow's linear-time
    regex engine, so only those containing a candidate are parsed.
    """
    scanners = [
        (rule.pattern, partial(_find_pattern_matches, kind=kind))
        for kind, rule in PATTERN_RULES.items()
    ]
    scanners += [
        (_BASE64_LINE_PATTERN, partial(_find_encoded_keys, encoding=_BASE64_ENCODING)),
        (_HEX_BLOCK_PATTERN, partial(_find_encoded_keys, encoding=_HEX_ENCODING)),
        (_JWT_PATTERN.pattern, _find_jwts),
        (_BASIC_AUTH_PATTERN, _find_basic_auth_credentials),
    ]
    findings: list[list[Finding]] = [[] for _ in range(len(texts))]
    for prefilter, scanner in scanners:
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, prefilter)
        ).to_pylist():
            findings[row] += scanner(
                texts[row].as_buffer().to_pybytes().decode(errors="replace")
            )
    return [
        sorted(row_findings, key=lambda finding: finding.start)
        for row_findings in findings
    ]


def find_secrets(spark: SparkSession, text: Column | str = "text") -> Column:
    """Return an array column of the ``(kind, start, end)`` findings in each text.

    The full text is scanned. Offsets are in code points and ``end`` is exclusive. Findings of the
    same kind never overlap; findings of different kinds may. Null or empty text yields an empty
    array. The result depends only on the text, not on duplicate rows or other columns.
    """
    finding_type = pa.struct(
        [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
    )

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(scan_texts(texts), pa.list_(finding_type))

    return make_text_udf(spark, scan, "array<struct<kind:string,start:long,end:long>>")(
        text
    )


def _mask_findings(text: str | None, findings: list[Finding], mask: str) -> str | None:
    parts, cursor = [], 0
    for _, start, end in findings:
        if start >= cursor:
            parts += [text[cursor:start], mask]
        cursor = max(cursor, end)
    return text and "".join([*parts, text[cursor:]])


def redact_secrets(
    spark: SparkSession, text: Column | str = "text", mask: str = "[SECRET]"
) -> Column:
    """Replace each finding with ``mask``, merging overlapping findings and preserving nulls."""

    def redact(texts: pa.Array) -> pa.Array:
        scanned = zip(texts.to_pylist(), scan_texts(texts), strict=True)
        return pa.array(
            [_mask_findings(value, findings, mask) for value, findings in scanned],
            pa.string(),
        )

    return make_text_udf(spark, redact, "string")(text)
