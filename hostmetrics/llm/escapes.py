"""Decode URL, JSON and HTML escape sequences for ASCII characters."""

import re
from bisect import bisect_right

# Each group captures a code point: groups 1-3 in hexadecimal, group 4 in decimal. This pattern is also used by Arrow.
ESCAPE_PATTERN = r"(?i:%(?:25)*([0-7][0-9a-f])|\\u00([0-7][0-9a-f])|&#x0*([0-7]?[0-9a-f]);|&#0*(1[01][0-9]|[0-9]{1,2});)"
_ESCAPE = re.compile(ESCAPE_PATTERN, re.ASCII)
_DECIMAL_GROUP = 4


class UnescapedText:
    """Unescaped ``text`` with a mapping from its offsets back to the original string."""

    def __init__(self, escaped: str):
        self._ends, self._saved = [0], [0]
        self.text = _ESCAPE.sub(self._replace, escaped)

    def origin(self, offset: int) -> int:
        """Map an offset in the unescaped text to the corresponding offset in the original string."""
        return offset + self._saved[bisect_right(self._ends, offset) - 1]

    def _replace(self, match: re.Match) -> str:
        self._saved.append(self._saved[-1] + len(match[0]) - 1)
        self._ends.append(match.end() - self._saved[-1])
        return chr(
            int(match[match.lastindex], 10 if match.lastindex == _DECIMAL_GROUP else 16)
        )
