"""Parse possibly malformed HTML into text runs and their enclosing elements, each with a subtree hash."""

import re
from collections import Counter
from html import unescape

from xxhash import xxh3_64_intdigest

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?|<[!?/][^>]*>?""",
    re.DOTALL,
)
# Used to truncate numeric character references: int() rejects thousands of digits, and code points have at most seven.
_OVERLONG_REFERENCE = re.compile("&#0*([0-9]{1,8})[0-9]*")

# Element categories from the HTML standard.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_ARTICLE_START = re.compile(r"<(?:article|main)[\s>]", re.IGNORECASE)
# Open elements that each start tag implicitly closes. Block tags also close an open paragraph.
_IMPLIED_END_TAGS = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


class Element:
    """An HTML element spanning the page's text runs in ``[start, end)``. Its ``digest`` ignores attributes.

    ``opener`` is the child that its text starts with. ``is_closed`` is true if it was closed by its own end tag.
    """

    def __init__(self, tag: str, attributes: str, parent: "Element | None", start: int):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.start = self.end = start
        self.block_tag = (
            tag if tag in BLOCK_TAGS or parent is None else parent.block_tag
        )
        self.length = self.link_length = self.links = self.digest = 0
        self.in_code = parent is not None and (parent.in_code or tag in ("code", "pre"))
        self.content = [tag]
        self.opener = None
        self.is_closed = False

    def holds(self, other: "Element") -> bool:
        return self.start <= other.start < self.end


class Page:
    """A parsed page: decoded text ``runs`` with a space around each block, and all ``elements`` in document order."""

    def __init__(self, html: str):
        self.runs: list[str] = []
        self.elements: list[Element] = []
        self._current: Element | None = None
        self._open = Counter()
        self._push("", "")
        position, has_fallback = 0, False
        while match := _MARKUP.search(html, position):
            self._add_text(html[position : match.start()])
            position = match.end()
            closing_slash, tag, attributes = match.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                end = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
                if (
                    tag == "noscript"
                    and not has_fallback
                    and _contains_all_articles(html, position, end)
                ):
                    has_fallback = True
                else:
                    position = end
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[position:])
        self._end("")

    def _add_text(self, text: str) -> None:
        if text:
            self.runs.append(
                unescape(_OVERLONG_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if visible_text := self.runs[-1].strip():
                self._current.content.append(visible_text)
                self._current.length += len(visible_text)

    def _start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS and tag != "br":
            while (
                self._current.block_tag == "p"
                or self._current.block_tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._end(self._current.block_tag)
        if tag not in _VOID_TAGS and (
            tag in BLOCK_TAGS or tag == "a" or not attributes.endswith("/")
        ):
            self._push(tag, attributes)
        elif tag in BLOCK_TAGS:
            self.runs.append(" ")

    def _push(self, tag: str, attributes: str) -> None:
        self._current = Element(tag, attributes, self._current, len(self.runs))
        self._open[tag] += 1
        self.elements.append(self._current)
        self.runs.append(" " if tag in BLOCK_TAGS else "")

    def _end(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        if tag in BLOCK_TAGS:
            self.runs.append(" ")
        if self._open[tag]:
            while (element := self._pop()).tag != tag:
                pass
            element.is_closed = True

    def _pop(self) -> Element:
        element = self._current
        parent = self._current.parent
        element.end = len(self.runs)
        element.digest = xxh3_64_intdigest("\0".join(element.content).encode()) >> 1
        if element.tag == "a":
            element.links, element.link_length = 1, element.length
        if parent and element.length:
            if len(parent.content) == 1:
                parent.opener = element
            parent.content.append(str(element.digest))
            parent.length += element.length
            parent.link_length += element.link_length
            parent.links += element.links
        self._open[element.tag] -= 1
        self._current = parent
        return element


def _contains_all_articles(html: str, start: int, end: int) -> bool:
    """Return whether ``<article>`` or ``<main>`` tags occur in this range and nowhere else.

    JavaScript-rendered pages include their article only in the ``<noscript>`` fallback.
    """
    find_article = _ARTICLE_START.search
    return (
        bool(find_article(html, start, end))
        and not find_article(html, end)
        and not find_article(html, 0, start)
    )
