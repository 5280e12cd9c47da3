"""Decode raw HTTP payloads to text, handling transfer encoding, compression and charsets."""

import codecs
import re
import zlib

# Guard against decompression bombs: a few kilobytes can expand to gigabytes.
MAX_INFLATED_BYTES = 256 * 2**20

_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]{1,8})[ \t]*(?:;[^\r\n]*)?\r?\n")
_CHARSET = r"""charset\s*=\s*["']?([\w.:-]+)"""
_HEADER_CHARSET = re.compile(
    rf"^content-type:[^\r\n]*?{_CHARSET}", re.IGNORECASE | re.MULTILINE | re.ASCII
)
_META_CHARSET = re.compile(rf"<meta[^>]*?{_CHARSET}", re.IGNORECASE | re.ASCII)
# HTML requires the charset declaration to appear within this many leading bytes.
_META_BYTES = 1024
_BYTE_ORDER_MARKS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
# Charsets that browsers decode using a superset.
_SUPERSETS = {"ascii": "cp1252", "iso8859-1": "cp1252", "gb2312": "gb18030"}


class PayloadTooLarge(Exception):
    """A payload inflates to more than a task should hold."""


def payload_text(http_headers: str | None, payload: bytes) -> str | None:
    """Dechunk and decompress a payload, then decode it with its declared charset, falling back to UTF-8.

    Undecodable bytes are replaced, and a payload truncated by the crawler yields partial text. Returns None if the
    payload can't be decompressed with gzip or deflate. Raises ``PayloadTooLarge`` if the decompressed size exceeds
    ``MAX_INFLATED_BYTES``.
    """
    headers = http_headers or ""
    for encoding in reversed(
        [
            *_parse_header_values(headers, "content-encoding"),
            *_parse_header_values(headers, "transfer-encoding"),
        ]
    ):
        if encoding == "chunked":
            payload = _dechunk(payload)
        elif (
            encoding != "identity"
            and payload
            and (payload := _decompress(payload, encoding)) is None
        ):
            return None
    return _decode_body(headers, payload)


def _parse_header_values(headers: str, header_name: str) -> list[str]:
    lines = re.findall(f"^{header_name}:(.*)", headers.lower(), re.MULTILINE)
    return " ".join(lines).replace(",", " ").split()


def _dechunk(payload: bytes) -> bytes:
    """Decode chunked transfer encoding. Unchunked input passes through: some crawlers dechunk but keep the header."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(payload, position):
        position = size_match.end() + int(size_match[1], 16)
        chunks.append(payload[size_match.end() : position])
    return b"".join(chunks) if chunks else payload


def _decompress(payload: bytes, encoding: str) -> bytes | None:
    """Decompress gzip or deflate data, or return None. Servers send "deflate" both with and without a zlib header."""
    auto_wbits = 32 + zlib.MAX_WBITS
    raw_wbits = -zlib.MAX_WBITS
    for wbits in {
        "gzip": [auto_wbits],
        "x-gzip": [auto_wbits],
        "deflate": [auto_wbits, raw_wbits],
    }.get(encoding, []):
        try:
            data = zlib.decompressobj(wbits).decompress(payload, MAX_INFLATED_BYTES + 1)
        except zlib.error:
            continue
        if len(data) > MAX_INFLATED_BYTES:
            raise PayloadTooLarge(f"inflates to more than {MAX_INFLATED_BYTES} bytes")
        return data
    return None


def _decode_body(headers: str, body: bytes) -> str:
    """A byte order mark overrules the HTTP header, and that overrules the page. Unknown names are passed over."""
    bom_charsets = [
        charset for bom, charset in _BYTE_ORDER_MARKS.items() if body.startswith(bom)
    ]
    declared_charsets = [
        *_HEADER_CHARSET.findall(headers),
        *_META_CHARSET.findall(body[:_META_BYTES].decode("latin-1")),
    ]
    for charset in (*bom_charsets, *declared_charsets):
        try:
            text = body.decode(
                _SUPERSETS.get(codecs.lookup(charset).name, charset), "replace"
            )
        except (LookupError, UnicodeError):
            continue
        # Some codecs emit lone surrogates, which are invalid in Spark strings.
        return text.encode(errors="replace").decode()
    return body.decode(errors="replace")
