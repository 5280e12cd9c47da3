"""Detect and mask credentials in text.

Three patterns are reported on a regex match alone: ``assign`` (a value assigned to a name such as ``password``),
``access`` (a cloud access key id) and ``hex`` (a long hexadecimal run). Everything else is reported only after it has
been decoded and parsed: private keys in base64 or hexadecimal, with or without ASCII armour, signed tokens, and
``encoded_secret``, which is text containing one of these under any number of encoding layers. Each may appear anywhere
in a longer encoded run, and a key's characters may be URL-, JSON- or markup-escaped.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hostmetrics.llm.encoded_runs import BASE64_START, HEX_START, find_encoded_runs
from hostmetrics.llm.escapes import ESCAPE_PATTERN, UnescapedText
from hostmetrics.llm.key_formats import (
    find_jwt_header_start,
    is_signed_token,
    find_private_keys,
)

PATTERN_KINDS = ("assign", "access", "hex")

_SECRET_KEYWORDS = "password|passwd|secret|token|api_?key"
_ASSIGNMENT = re.compile(
    rf"""(?:{_SECRET_KEYWORDS})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
_HEX_RUN = re.compile("[0-9a-f]{24,}")
_TOKEN = re.compile(r"(?<![\w-])(?=([\w-]{16,}+)\.[\w-]*+\.([\w-]{40,}))", re.ASCII)
# Decoded bytes that are printable ASCII or UTF-16 and long enough to hold the shortest detectable secret.
_PRINTABLE_RUN = re.compile(
    rb"[\t\n\r -~](?:[\t\n\r -~]{11,}|\0(?:[\t\n\r -~]\0){11,}+)"
)

# Every finding requires one of these patterns, so a single linear pass in Arrow filters out most texts.
_PREFILTER_PATTERN = f"""(?i:{_SECRET_KEYWORDS})["']? *[:=]|AKIA|-----BEGIN |{BASE64_START}|{HEX_START}|{ESCAPE_PATTERN}"""
_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


class Span(NamedTuple):
    """A secret's location as zero-based code point offsets. The end is exclusive."""

    kind: str
    start: int
    end: int


def find_secrets(docs: DataFrame, with_names: bool = False) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` (kind, start, end) of all secrets for every row.

    Spans are ordered by start. Spans of different kinds may overlap, and on a tie the ``PATTERN_KINDS`` come first, in
    their listed order. Null or empty text has no spans, and long text is scanned in full. Duplicate rows and null ids
    are preserved, other columns are ignored, and empty input returns an empty result.

    An ``assign`` span covers only the value, which is the part to mask. ``with_names`` extends it to the whole match,
    from the name to the end of the value.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        spans = [()] * len(texts)
        for row in np.flatnonzero(_may_contain_secret(texts)):
            spans[row] = scan_text(texts[row].as_py(), with_names)
        return pa.array(spans, _SPANS)

    scan_udf = F.arrow_udf(
        scan_batch, "array<struct<kind: string, start: long, end: long>>"
    )
    return docs.select("doc_id", scan_udf(F.make_valid_utf8("text")).alias("spans"))


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """Replace the secrets that ``find_secrets`` detects in ``text`` with ``mask``, keeping all rows and columns.

    Overlapping spans are replaced by a single mask. Null or empty text is unchanged, and long text is scanned in full,
    so run time grows with its length. Duplicate rows are masked identically, and empty input returns an empty result.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        is_candidate = _may_contain_secret(texts)
        masked = [
            _mask_text(text, mask) for text in texts.filter(is_candidate).to_pylist()
        ]
        return pc.replace_with_mask(texts, is_candidate, pa.array(masked, texts.type))

    return docs.withColumn(
        "text", F.arrow_udf(mask_batch, "string")(F.make_valid_utf8("text"))
    )


def scan_text(text: str, with_names: bool = False) -> list[Span]:
    """Return the secret spans in a text. If several decodings match at the same start, keep the longest span."""
    decoded = list(_decoded_spans(text))
    unescaped = UnescapedText(text)
    longest_by_start = {}
    if unescaped.text != text:
        decoded += (
            Span(kind, *map(unescaped.origin, bounds))
            for kind, *bounds in _decoded_spans(unescaped.text)
        )
    for span in sorted(decoded, key=lambda span: -span.end):
        longest_by_start.setdefault(span.start, span)
    return sorted(
        [*_plain_spans(text, with_names), *longest_by_start.values()],
        key=lambda span: span.start,
    )


def _decoded_spans(text: str) -> Iterator[Span]:
    known_clean = set()
    for run in find_encoded_runs(text):
        for offset, data in run.decodings():
            matches = (
                m
                for m in _PRINTABLE_RUN.finditer(data)
                if _contains_secret(m[0], known_clean)
            )
            for kind, *bounds in (
                *find_private_keys(data),
                *(("encoded_secret", *m.span()) for m in matches),
            ):
                yield Span(kind, *run.span(offset, *bounds))


def _plain_spans(text: str, with_names: bool = False) -> list[Span]:
    assignments = (
        m for m in _ASSIGNMENT.finditer(text) if len(m[1]) >= _MIN_VALUE_LENGTH
    )
    spans = [Span("assign", *m.span(0 if with_names else 1)) for m in assignments]
    spans += [Span("access", *m.span()) for m in _ACCESS_KEY.finditer(text)]
    spans += [Span("hex", *m.span()) for m in _HEX_RUN.finditer(text)]
    for m in _TOKEN.finditer(text):
        if (start := find_jwt_header_start(m[1])) is not None and is_signed_token(
            m[1][start:], m[2]
        ):
            spans.append(Span("signed_token", m.start() + start, m.end(2)))
    return spans


def _contains_secret(decoded: bytes, known_clean: set[bytes]) -> bool:
    """Check nested encodings for a secret. Each layer is shorter than its parent; only printable ones are decoded."""
    pending, seen = {decoded} - known_clean, set()
    while pending:
        seen.add(layer := pending.pop())
        text = layer.replace(b"\0", b"").decode()
        if any(span.kind != "hex" for span in _plain_spans(text)):
            return True
        runs = (
            run
            for variant in {text, UnescapedText(text).text}
            for run in find_encoded_runs(variant)
        )
        for _, data in (decoding for run in runs for decoding in run.decodings()):
            if any(find_private_keys(data)):
                return True
            pending.update(
                inner
                for inner in _PRINTABLE_RUN.findall(data)
                if inner not in seen and inner not in known_clean
            )
    known_clean |= seen
    return False


def _mask_text(text: str, mask: str) -> str:
    parts, position = [], 0
    for span in scan_text(text):
        if span.start >= position:
            parts += [text[position : span.start], mask]
        position = max(position, span.end)
    return "".join([*parts, text[position:]])


def _may_contain_secret(texts: pa.Array) -> pa.BooleanArray:
    return pc.match_substring_regex(texts, _PREFILTER_PATTERN).fill_null(False)
