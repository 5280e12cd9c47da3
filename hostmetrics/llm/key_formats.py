"""Detect private keys and signed JWTs in encoded data by parsing their structure."""

import base64
import binascii
import json
import re
from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

_INTEGER = 0x02
_OCTET_STRING = 0x04
_OBJECT_ID = 0x06
_SEQUENCE = 0x30
_CONSTRUCTED = 0x20

# Leading DER tags for each key type: PKCS #1, OpenSSL's DSA format, SEC 1, and plain and encrypted PKCS #8.
_DER_LAYOUTS = {
    "rsa_key": (_INTEGER,) * 9,
    "dsa_key": (_INTEGER,) * 6,
    "ec_key": (_INTEGER, _OCTET_STRING),
    "pkcs8_key": (_INTEGER, _SEQUENCE, _OCTET_STRING),
    "encrypted_key": (_SEQUENCE, _OCTET_STRING),
}
_MAX_LAYOUT_LENGTH = max(map(len, _DER_LAYOUTS.values()))
# OID prefixes of the password-based encryption schemes: 1.2.840.113549.1.5 and 1.2.840.113549.1.12.
_PBE_OID_PREFIXES = (
    bytes.fromhex("2a864886f70d0105"),
    bytes.fromhex("2a864886f70d010c"),
)
_OPENSSH_MAGIC = b"openssh-key-v1\x00"
# A DER key is a SEQUENCE whose first member is either its version or a nested SEQUENCE that starts with an OID.
_DER_SEQUENCE_HEADER = rb"\x30(?:[\x00-\x7f]|\x81.|\x82..|\x83...|\x84....)"
_KEY_START = re.compile(
    rb"%b|%b(?:\x02\x01[\x00\x01]|%b\x06)"
    % (_OPENSSH_MAGIC, *[_DER_SEQUENCE_HEADER] * 2),
    re.DOTALL,
)

# Valid signature lengths in bytes for each JWT algorithm (RFC 7518 and RFC 8037).
_SIGNATURE_BYTES = {
    "HS256": (32,),
    "HS384": (48,),
    "HS512": (64,),
    "ES256": (64,),
    "ES384": (96,),
    "ES512": (132,),
    "EdDSA": (64, 114),
    **dict.fromkeys(
        ("RS256", "RS384", "RS512", "PS256", "PS384", "PS512"), range(128, 1025)
    ),
}
# Matches a brace or a string in reversed JSON, where an escaped quote precedes its backslash.
_REVERSED_JSON = re.compile(rb'[{}]|"(?:[^"]|"\\)*+"?')


def decode_base64(text: str) -> bytes:
    """Decode standard or URL-safe base64 with optional padding. Return empty bytes if decoding fails."""
    unpadded = text.rstrip("=")
    try:
        return base64.urlsafe_b64decode(unpadded + "=" * (-len(unpadded) % 4))
    except binascii.Error:
        return b""


def find_private_keys(data: bytes) -> Iterator[tuple[str, int, int]]:
    """Yield ``(key_type, start, end)`` for each private key in the data, ignoring public keys and certificates."""
    validity_cache, position = {}, 0
    while match := _KEY_START.search(data, position):
        start = match.start()
        try:
            is_openssh = match[0] == _OPENSSH_MAGIC
            key_type, position = (
                _parse_openssh_key(data, match.end())
                if is_openssh
                else _parse_der_key(data, start, validity_cache)
            )
        except ValueError:
            position = start + 1
        else:
            yield key_type, start, position


def find_jwt_header_start(encoded: str) -> int | None:
    """Return the offset of a trailing JSON object in base64 text, ignoring any prefix, or None if there is none."""
    for offset in range(4):
        data = decode_base64(encoded[offset:]).rstrip()
        depth = 0
        for token in _REVERSED_JSON.finditer(data[::-1]) if data.endswith(b"}") else ():
            depth += (token[0] == b"}") - (token[0] == b"{")
            if depth == 0:
                num_groups, remainder = divmod(len(data) - token.end(), 3)
                if remainder == 0:
                    return offset + 4 * num_groups
                break
    return None


def is_signed_token(header: str, signature: str) -> bool:
    """Return whether the header is a JSON object with a known ``alg`` and the signature length is valid for it."""
    try:
        fields = json.loads(decode_base64(header))
    except (ValueError, RecursionError):
        return False
    algorithm = str(fields.get("alg")) if isinstance(fields, dict) else None
    return len(decode_base64(signature)) in _SIGNATURE_BYTES.get(algorithm, ())


class _DerElement(NamedTuple):
    """A DER tag and the byte offsets of its value."""

    tag: int
    start: int
    end: int


def _parse_der_key(
    data: bytes, start: int, validity_cache: dict[_DerElement, bool]
) -> tuple[str, int]:
    key = _parse_der_element(data, start, len(data))
    members = list(islice(_iter_der_members(data, key), _MAX_LAYOUT_LENGTH))
    tags = tuple(member.tag for member in members)
    key_type = next(
        (
            key_type
            for key_type, layout in _DER_LAYOUTS.items()
            if tags[: len(layout)] == layout
        ),
        None,
    )
    if key_type in ("pkcs8_key", "encrypted_key"):
        algorithm = _parse_der_element(data, *members[tags.index(_SEQUENCE)][1:])
        is_cipher = data.startswith(_PBE_OID_PREFIXES, algorithm.start, algorithm.end)
        if algorithm.tag != _OBJECT_ID or is_cipher != (key_type == "encrypted_key"):
            raise ValueError("no algorithm of a key")
    if key_type is None or not _has_valid_der_lengths(data, key, validity_cache):
        raise ValueError("not laid out like a key")
    return key_type, key.end


def _has_valid_der_lengths(
    data: bytes, root: _DerElement, validity_cache: dict[_DerElement, bool]
) -> bool:
    """Check that members exactly fill their containers at every depth. The cache avoids rechecking nested elements."""
    stack = [] if root in validity_cache else [(root, _iter_der_members(data, root))]
    try:
        while stack:
            if (member := next(stack[-1][1], None)) is None:
                validity_cache[stack.pop()[0]] = True
            elif member.tag & _CONSTRUCTED and member not in validity_cache:
                stack.append((member, _iter_der_members(data, member)))
            elif not validity_cache.get(member, True):
                raise ValueError("a member is known to be broken")
    except ValueError:
        validity_cache.update((container, False) for container, _ in stack)
    return validity_cache[root]


def _iter_der_members(data: bytes, container: _DerElement) -> Iterator[_DerElement]:
    position = container.start
    while position < container.end:
        yield (member := _parse_der_element(data, position, container.end))
        position = member.end


def _parse_der_element(data: bytes, position: int, limit: int) -> _DerElement:
    start = _check_bounds(position + 2, limit)
    tag, length = data[position:start]
    if length & 0x80:
        start, length = start + length - 0x80, int.from_bytes(
            data[start : start + length - 0x80], "big"
        )
    return _DerElement(tag, start, _check_bounds(start + length, limit))


def _parse_openssh_key(data: bytes, position: int) -> tuple[str, int]:
    """Parse the OpenSSH fields: cipher, KDF, KDF options, key count (must be 1), public key and private section."""
    position = _skip_strings(data, position, 3)
    if int.from_bytes(data[position : position + 4], "big") != 1:
        raise ValueError("not one key")
    return "openssh_key", _skip_strings(data, position + 4, 2)


def _skip_strings(data: bytes, position: int, count: int) -> int:
    for _ in range(count):
        position = _check_bounds(
            position + 4 + int.from_bytes(data[position : position + 4], "big"),
            len(data),
        )
    return position


def _check_bounds(position: int, limit: int) -> int:
    if position > limit:
        raise ValueError("a length reaches past its container")
    return position
