"""Detects key material by validating its structure: nested lengths and expected fields.

The formats are public: DER (ITU-T X.690), PKCS #1 (RFC 8017), PKCS #8 (RFC 5958), SEC 1
(RFC 5915), OpenSSH's PROTOCOL.key and JSON Web Signatures (RFC 7515).
"""

import base64
import json
import re
from itertools import islice

# Large enough for a 32,768-bit RSA key, twice the size that common tools will load.
MAX_KEY_BYTES = 20_000

# Maps each DER tag to the letter used for it in the layout patterns.
_TAG_LETTERS = {0x02: "i", 0x03: "b", 0x04: "o", 0x05: "n", 0x06: "d", 0x30: "S"}
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20
_LONG_FORM = 0x80
_MAX_NESTING = 16

# Field layout of each private key type; "x" is an optional field with a context-specific tag.
_VERSIONED_LAYOUTS = {
    "rsa_private_key": re.compile("i{9}S?"),
    "dsa_private_key": re.compile("i{6}"),
    "ec_private_key": re.compile("iox{0,2}"),
    "pkcs8_private_key": re.compile("iSox{0,2}"),
}

# Object identifiers of the password-based ciphers begin with the arc of PKCS #5 or PKCS #12.
_CIPHER_ARCS = (bytes.fromhex("2a864886f70d0105"), bytes.fromhex("2a864886f70d010c"))

_OPENSSH_MAGIC = b"openssh-key-v1\0"

# Signature sizes in bytes for algorithms with fixed-length signatures.
_SIGNATURE_BYTES = {
    "HS256": 32,
    "HS384": 48,
    "HS512": 64,
    "ES256": 64,
    "ES384": 96,
    "ES512": 132,
}
_MIN_SIGNATURE_BYTES = 32


def from_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64, padded or not, ignoring a dangling final character."""
    encoded = text.rstrip("=")
    encoded = encoded[:-1] if len(encoded) % 4 == 1 else encoded
    return base64.urlsafe_b64decode(encoded + "=" * (-len(encoded) % 4))


def detect_private_key(data: bytes) -> tuple[str, int] | None:
    """Return the type and size in bytes of the private key at the start of ``data``, or None.

    Public keys and certificates are not secrets, so they also return None.
    """
    try:
        if data.startswith(_OPENSSH_MAGIC):
            return "openssh_private_key", _openssh_size(data)
        if data and data[0] == _SEQUENCE:
            _, content, size = _parse_der_element(memoryview(data), 0)
            key_type = _classify_der_key(_parse_der_fields(content))
            return (key_type, size) if key_type else None
    except ValueError:
        return None
    return None


def max_key_size(prefix: bytes) -> int:
    """Return the maximum size in bytes of a key starting with ``prefix``, to limit decoding."""
    if len(prefix) < 2 or prefix[0] != _SEQUENCE:
        return MAX_KEY_BYTES if _OPENSSH_MAGIC.startswith(prefix) else 0
    width = max(prefix[1] - _LONG_FORM, 0)
    size = 2 + width + (int.from_bytes(prefix[2 : 2 + width]) if width else prefix[1])
    return size if size <= MAX_KEY_BYTES else 0


def is_signed_token(token: str) -> bool:
    """Check that a three-part JWS has a JSON header and a valid signature size for its algorithm."""
    header, _, signature = token.split(".")
    try:
        fields = json.loads(from_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = fields.get("alg") if isinstance(fields, dict) else None
    if not isinstance(algorithm, str) or algorithm.lower() == "none":
        return False
    size = len(from_base64(signature))
    return size >= _MIN_SIGNATURE_BYTES and size == _SIGNATURE_BYTES.get(
        algorithm, size
    )


def _classify_der_key(fields: list[tuple[int, memoryview]]) -> str | None:
    layout = "".join(_TAG_LETTERS.get(tag, "x") for tag, _ in fields)
    if layout == "So":
        cipher = [
            bytes(content) for _, content in islice(_parse_der_fields(fields[0][1]), 1)
        ]
        return (
            "encrypted_private_key"
            if cipher and cipher[0].startswith(_CIPHER_ARCS)
            else None
        )
    for key_type, pattern in _VERSIONED_LAYOUTS.items():
        if pattern.fullmatch(layout) and fields[0][1] in (b"\0", b"\1"):
            return key_type
    return None


def _parse_der_fields(
    content: memoryview, depth: int = 0
) -> list[tuple[int, memoryview]]:
    """Parse ``content`` into (tag, value) pairs, recursively checking that lengths fit exactly."""
    if depth > _MAX_NESTING:
        raise ValueError("no key is nested this deeply")
    fields, offset = [], 0
    while offset < len(content):
        tag, value, offset = _parse_der_element(content, offset)
        if tag & _CONSTRUCTED:
            _parse_der_fields(value, depth + 1)
        fields.append((tag, value))
    return fields


def _parse_der_element(data: memoryview, offset: int) -> tuple[int, memoryview, int]:
    """Return the tag, content and end offset of the DER element at ``offset``."""
    tag, size = _read_bytes(data, offset, 2)
    offset += 2
    if size & _LONG_FORM:
        width = size - _LONG_FORM
        if not 1 <= width <= 4:
            raise ValueError("not a definite length")
        size = int.from_bytes(_read_bytes(data, offset, width))
        offset += width
    return tag, _read_bytes(data, offset, size), offset + size


def _openssh_size(data: bytes) -> int:
    """Compute the size by scanning the cipher, KDF fields, key count and public/private sections."""

    def skip_string(offset: int) -> int:
        size = int.from_bytes(_read_bytes(data, offset, 4))
        return offset + 4 + len(_read_bytes(data, offset + 4, size))

    count_offset = skip_string(skip_string(skip_string(len(_OPENSSH_MAGIC))))
    if int.from_bytes(_read_bytes(data, count_offset, 4)) != 1:
        raise ValueError("a key file holds one key")
    return skip_string(skip_string(count_offset + 4))


def _read_bytes(data: bytes | memoryview, offset: int, size: int) -> bytes | memoryview:
    if offset + size > len(data):
        raise ValueError("a length runs past the end of its container")
    return data[offset : offset + size]
