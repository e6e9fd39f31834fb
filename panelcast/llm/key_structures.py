"""Detect private keys, signed tokens and basic auth credentials from their decoded bytes.

Each check fully parses a standard encoding. Hashes, images and random identifiers resemble keys
when encoded, but fail validation because their nested length fields are inconsistent.
"""

import base64
import binascii
import json

# ASN.1 tags, and the bit that marks an element as constructed (containing nested elements).
INTEGER, OCTETS, OBJECT_ID, SEQUENCE = 0x02, 0x04, 0x06, 0x30
DER_CONSTRUCTED_BIT = 0x20
MAX_DER_DEPTH = 16
MIN_KEY_BYTES = 16

OPENSSH_MAGIC = b"openssh-key-v1\0"

# Signature lengths in bytes that each JSON Web Signature algorithm can produce (RFC 7518, 8037).
RSA_LENGTHS = range(128, 2049)
SIGNATURE_LENGTHS = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES256K": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **{
        f"{family}{bits}": RSA_LENGTHS
        for family in ("RS", "PS")
        for bits in (256, 384, 512)
    },
}


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding; return empty bytes if invalid."""
    unpadded = text.rstrip("=")
    try:
        return base64.b64decode(
            unpadded + "=" * (-len(unpadded) % 4), altchars="-_", validate=True
        )
    except binascii.Error:
        return b""


def _parse_der_element(data: memoryview) -> tuple[int, memoryview, int]:
    """Return the tag, content and total length of the DER element at the start of ``data``."""
    if len(data) < 2:
        raise ValueError("cut-off element")
    start, length = 2, data[1]
    if length & 0x80:
        start += length & 0x7F
        length = int.from_bytes(data[2:start])
        if length < 0x80 or data[2] == 0:
            raise ValueError("length not in its shortest form")
    if start + length > len(data):
        raise ValueError("element longer than its container")
    return data[0], data[start : start + length], start + length


def _parse_der_children(
    content: memoryview, depth: int = 0
) -> list[tuple[int, memoryview]]:
    """Parse all of ``content`` into DER elements, recursively validating nested ones."""
    if depth > MAX_DER_DEPTH:
        raise ValueError("nested too deeply")
    children = []
    while content:
        tag, child_content, size = _parse_der_element(content)
        if tag & DER_CONSTRUCTED_BIT:
            _parse_der_children(child_content, depth + 1)
        children.append((tag, child_content))
        content = content[size:]
    return children


def _classify_der_key(fields: list[tuple[int, memoryview]]) -> str | None:
    """Classify a private key by its fields as PKCS #1, PKCS #8, SEC 1 or traditional DSA."""
    tags = [tag for tag, _ in fields]

    def is_algorithm(index: int) -> bool:
        return fields[index][1][:1] == bytes([OBJECT_ID])

    def has_key_length(index: int) -> bool:
        return len(fields[index][1]) >= MIN_KEY_BYTES

    if tags == [SEQUENCE, OCTETS] and is_algorithm(0) and has_key_length(1):
        # A digest has the same two fields, but its algorithm takes no nested parameters.
        has_nested_params = [tag for tag, _ in _parse_der_children(fields[0][1])] == [
            OBJECT_ID,
            SEQUENCE,
        ]
        return "encrypted_private_key" if has_nested_params else None
    if tags[:1] != [INTEGER] or fields[0][1] not in (b"\0", b"\1"):
        return None
    if tags[:9] == [INTEGER] * 9 and has_key_length(1):
        return "rsa_private_key"
    if tags == [INTEGER] * 6 and has_key_length(1):
        return "dsa_private_key"
    if tags[1:3] == [SEQUENCE, OCTETS] and is_algorithm(1) and has_key_length(2):
        return "pkcs8_private_key"
    if tags[1:2] == [OCTETS] and fields[0][1] == b"\1" and has_key_length(1):
        return "ec_private_key"
    return None


def _openssh_key_length(data: bytes) -> int:
    """Return an OpenSSH key's length by parsing its cipher, KDF, public key and private fields."""
    offset = len(OPENSSH_MAGIC)

    def read_bytes(size: int) -> bytes:
        nonlocal offset
        offset += size
        if offset > len(data):
            raise ValueError("field longer than the key")
        return data[offset - size : offset]

    def read_field() -> bytes:
        return read_bytes(int.from_bytes(read_bytes(4)))

    cipher, _, _ = read_field(), read_field(), read_field()
    for _ in range(int.from_bytes(read_bytes(4))):
        read_field()
    private_section = read_field()
    if (
        len(private_section) < MIN_KEY_BYTES
        or cipher == b"none"
        and private_section[:4] != private_section[4:8]
    ):
        raise ValueError("the private part fails its own check")
    return offset


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and length of the private key at the start of ``data``, or None.

    Public keys and certificates also parse, but are not reported because they are not secrets.
    """
    try:
        if data.startswith(OPENSSH_MAGIC):
            return "openssh_private_key", _openssh_key_length(data)
        tag, content, size = _parse_der_element(memoryview(data))
        key_type = (
            _classify_der_key(_parse_der_children(content)) if tag == SEQUENCE else None
        )
    except ValueError:
        return None
    return (key_type, size) if key_type else None


def classify_jwt(parts: list[str]) -> str | None:
    """Classify a JWT as signed or encrypted, or return None if its header and parts don't match."""
    try:
        header = json.loads(decode_base64(parts[0]))
    except (ValueError, RecursionError):
        return None
    algorithm = header.get("alg") if isinstance(header, dict) else None
    if not isinstance(algorithm, str):
        return None
    last_part = decode_base64(parts[-1])
    if len(parts) == 5:
        return (
            "encrypted_token"
            if "enc" in header and len(last_part) >= MIN_KEY_BYTES
            else None
        )
    return (
        "signed_token"
        if len(last_part) in SIGNATURE_LENGTHS.get(algorithm, ())
        else None
    )


def is_basic_auth_credential(data: bytes) -> bool:
    """Return whether ``data`` has the ``user:password`` format of HTTP basic authentication."""
    user, _, password = data.partition(b":")
    return bool(user and password) and data.isascii() and data.decode().isprintable()
