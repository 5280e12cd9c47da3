"""Find runs of base64 or hexadecimal digits in a text, and decode each one at every possible alignment.

A run may have an unrelated prefix from the same alphabet, such as a path or a variable name. Any payload is still
byte-aligned in one of the run's four decodings (two for hexadecimal), so the running time stays linear.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

from hostmetrics.llm.key_formats import decode_base64

_MIN_DIGITS = 24
_DIGIT = "[A-Za-z0-9+/_-]"
_HEX_DIGIT = r"(?:0x|\\x)?[0-9A-Fa-f]"
# Data may be line-wrapped, including inside a quoted string, where line breaks and slashes are escaped.
_LINE_BREAK = r"(?:\r?\n|(?:\\r)?\\n)[ \t]*"
# After a line of typical wrap length, quotes, comment markers or concatenation operators may precede the next line.
_FULL_LINE = f"(?<={_DIGIT}{{{_MIN_DIGITS}}})(?<!{_DIGIT}{{81}})"
# A comment marker or a string concatenation operator. Both use base64 characters but are not part of the data.
_COMMENT_OR_CONCAT = r"""(?<=[\s"'])(?://+|\+)(?=[\s"'])"""
_BASE64_SEPARATOR = rf"""{_FULL_LINE}(?:[\s>#*"',]|\\[rn]?|<br ?/?>|{_COMMENT_OR_CONCAT})++|{_LINE_BREAK}|\\(?=/)"""
_DIFF_MARKER = "^[+-]"
_HEX_SEPARATOR = r"(?:[ \t\r\n:,-]|\\[rn])"

# Match the start of a run that has no PEM header. These patterns are also used by Arrow.
BASE64_START = f"(?:{_DIGIT}(?:{_LINE_BREAK})?){{{_MIN_DIGITS}}}"
HEX_START = f"(?:{_HEX_DIGIT}{_HEX_SEPARATOR}*){{{_MIN_DIGITS}}}"


class _Encoding(NamedTuple):
    """An encoding's patterns and decoder. Group 1 captures a run in ``runs``, and digits (if any) in ``groups``."""

    runs: re.Pattern
    groups: re.Pattern
    digit_bits: int
    decode: Callable[[str], bytes]


def _from_base64(digits: str) -> bytes:
    return decode_base64(digits[:-1] if len(digits) % 4 == 1 else digits)


def _from_hex(digits: str) -> bytes:
    return bytes.fromhex(digits[: len(digits) // 2 * 2])


_PEM = _Encoding(
    re.compile(r"-----BEGIN [A-Z0-9 ]+-----(.*?)(?=-----|\Z)", re.DOTALL),
    re.compile(rf"\\[nrt]|<[^<>]*>|{_COMMENT_OR_CONCAT}|([A-Za-z0-9+/]+)={{0,2}}"),
    6,
    _from_base64,
)
_BASE64 = _Encoding(
    re.compile(
        f"(?<!{_DIGIT})(?={BASE64_START})({_DIGIT}++(?:(?:{_BASE64_SEPARATOR})(?!-----){_DIGIT}++)*+={{0,2}})"
    ),
    re.compile(rf"\\[rn]|<br ?/?>|{_COMMENT_OR_CONCAT}|({_DIGIT}+)={{0,2}}"),
    6,
    _from_base64,
)
# Added or removed lines in a diff, starting at the first one that has a long sequence of base64 digits.
_DIFF_BASE64 = _Encoding(
    re.compile(
        rf"({_DIFF_MARKER}(?=.*?{_DIGIT}{{{_MIN_DIGITS}}}).*+(?:\n{_DIFF_MARKER}.*+)++)",
        re.MULTILINE,
    ),
    re.compile(f"{_DIFF_MARKER}|{_BASE64.groups.pattern}", re.MULTILINE),
    6,
    _from_base64,
)
_HEXADECIMAL = _Encoding(
    re.compile(f"(?={HEX_START})((?:{_HEX_DIGIT}++{_HEX_SEPARATOR}*+)++)"),
    re.compile(r"(?:0x|\\x)?([0-9A-Fa-f]+)"),
    4,
    _from_hex,
)


class EncodedRun:
    """A span of text that contains digits of a single encoding."""

    def __init__(self, match: re.Match, encoding: _Encoding):
        self._place = (match.string, *match.span(1))
        self._encoding = encoding

    def decodings(self) -> Iterator[tuple[int, bytes]]:
        """Yield (digit offset, decoded bytes) for each possible alignment."""
        digits = "".join(self._encoding.groups.findall(*self._place))
        bits = self._encoding.digit_bits
        return (
            (offset, self._encoding.decode(digits[offset:]))
            for offset in range(math.lcm(bits, 8) // bits)
        )

    def span(self, offset: int, start: int, end: int) -> tuple[int, int]:
        """Map a decoded byte range to its span in the source text, including any prefix and padding."""
        (groups, group_offsets), bits = self._groups, self._encoding.digit_bits
        start = offset + 8 * start // bits
        end = offset + math.ceil(8 * end / bits)
        first = bisect_right(group_offsets, start) - 1
        last = bisect_left(group_offsets, end) - 1
        return (
            (
                groups[first].start()
                if start == group_offsets[first]
                else groups[first].start(1) + start - group_offsets[first]
            ),
            (
                groups[last].end()
                if end == group_offsets[last + 1]
                else groups[last].start(1) + end - group_offsets[last]
            ),
        )

    @cached_property
    def _groups(self) -> tuple[list[re.Match], list[int]]:
        """The digit group matches and the cumulative digit count before each."""
        groups = [
            group for group in self._encoding.groups.finditer(*self._place) if group[1]
        ]
        return groups, [0, *accumulate(len(group[1]) for group in groups)]


def find_encoded_runs(text: str) -> Iterator[EncodedRun]:
    for encoding in (_PEM, _BASE64, _DIFF_BASE64, _HEXADECIMAL):
        yield from (
            EncodedRun(match, encoding) for match in encoding.runs.finditer(text)
        )
