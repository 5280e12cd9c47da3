"""Classify an HTML element's role from its tag, class and id names, and link density."""

import re
from functools import lru_cache
from itertools import product
from typing import NamedTuple

from hostmetrics.llm.markup import BLOCK_TAGS, HEADING_TAGS, Element

# The kind of content an element may still wrap even though it looks like boilerplate.
NOTHING, MARKED_ARTICLE, ANY_TEXT = range(3)
# Number of signals needed to classify an element inside an article as boilerplate. Outside the article, one is enough.
BOILERPLATE_THRESHOLD = 2

_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav select svg template video".split()
)
_FORM_TAGS = frozenset(("fieldset", "form"))
_COMMONLY_UNCLOSED_TAGS = frozenset("audio button canvas header video".split())
_BOILERPLATE_ROLES = frozenset(
    "alertdialog complementary contentinfo dialog menubar navigation toolbar".split()
)
_PARTS_BY_MARKER = {
    "article": "article",
    "articleBody": "article",
    "h1": "title",
    "header": "header",
    "main": "main",
}

# Class and id keywords for third-party content, site boilerplate, the article and the main area, plus generic layout
# words that only describe position or presentation.
_OFF_TOPIC_WORDS = frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts comment comments disqus promo related replies reply
    respond sponsor sponsored""".split()
)
_BOILERPLATE_WORDS = _OFF_TOPIC_WORDS.union(
    """alert aside banner breadcrumb breadcrumbs consent cookie cookies copyright dialog foot footer masthead menu
    menubar modal nav navbar navigation newsletter notice pagination popup search share sharing sidebar signup social
    subscribe toolbar""".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_BODY_WORDS = frozenset("body content text".split())
_CONTENT_WORDS = _ARTICLE_WORDS | {"content", "main"}
_LAYOUT_WORDS = _CONTENT_WORDS.union(
    """area articles bar block blog body bottom box button buttons container cta form icons inline inner item left links
    list outer page panel posts primary reader right section single site slot stories text thread top unit user widget
    wrap wrapper""".split()
)
_KNOWN_WORDS = sorted(_BOILERPLATE_WORDS | _LAYOUT_WORDS | {"header"})
_COMPOUNDS = {
    first + second: (first, second) for first, second in product(_KNOWN_WORDS, repeat=2)
}

_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Classes such as "has-sidebar" or "tag-social" describe an element's context or topic, not its purpose.
_MODIFIER_CLASS = re.compile(r"\b(?:category|has|no|tag|with)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_NAME_HINT_EXEMPT_TAGS = HEADING_TAGS | {"", "a", "body", "html"}
_MENU_LINKS, _MENU_LINK_SHARE = 3, 0.8


class Role(NamedTuple):
    """An element's page region (``part``), boilerplate signal count (``signs``) and allowed content (``wraps``).

    ``is_inferred`` is true if the role comes from a name or style, which a site might also use on a page-wide wrapper.
    ``piece`` is "header" or "body" if the element is named as an article's header or body.
    """

    part: str | None = None
    signs: int = 0
    wraps: int = ANY_TEXT
    is_inferred: bool = True
    piece: str | None = None


DEFAULT_ROLE = Role()


def classify_element(element: Element) -> Role:
    if (
        element.tag == "footer"
        and element.parent.tag in ("blockquote", "figure")
        or _is_unclosed(element)
    ):
        return DEFAULT_ROLE
    use_hints = element.tag not in _NAME_HINT_EXEMPT_TAGS and not element.in_code
    has_heading = element.opener is not None and element.opener.tag in HEADING_TAGS
    role = _infer_role_from_markup(
        element.tag,
        element.attributes if use_hints else "",
        has_heading,
        _is_in_sentence(element),
    )
    if role.wraps == NOTHING and not element.is_closed:
        role = role._replace(wraps=ANY_TEXT)
    if (
        use_hints
        and element.links >= _MENU_LINKS
        and element.link_length >= _MENU_LINK_SHARE * element.length
    ):
        return role._replace(
            signs=role.signs + 1, wraps=min(role.wraps, MARKED_ARTICLE)
        )
    return role


def _is_unclosed(element: Element) -> bool:
    """Return whether an element wraps subsequent content only due to invalid self-closing syntax or a missing end tag."""
    if element.tag in ("div", "section") and element.attributes.endswith(
        ('"/', "'/", " /")
    ):
        return True
    return not element.is_closed and element.tag in _COMMONLY_UNCLOSED_TAGS


def _is_in_sentence(element: Element) -> bool:
    if element.tag in BLOCK_TAGS:
        return False
    return (
        element.block_tag in HEADING_TAGS
        or element.block_tag == "p"
        and element.length < element.parent.length
    )


@lru_cache(maxsize=4096)
def _infer_role_from_markup(
    tag: str, attribute_text: str, has_heading: bool, in_sentence: bool
) -> Role:
    attributes = {
        name.lower(): "".join(value)
        for name, *value in _ATTRIBUTE.findall(attribute_text)
    }
    aria_role = attributes.get("role", "")
    classes = _tokenize_names(f"{attributes.get('class', '')} {aria_role}")
    # Ignore ids on inline text, since they are anchors generated from the text itself.
    ids = [] if in_sentence else _tokenize_names(attributes.get("id", ""))
    part = (
        _PARTS_BY_MARKER.get(tag)
        or _PARTS_BY_MARKER.get(aria_role)
        or _PARTS_BY_MARKER.get(attributes.get("itemprop"))
        or _infer_part_from_names(classes + ids)
    )
    is_hidden = attributes.get("hidden") not in (
        None,
        "until-found",
    ) or _HIDDEN_STYLE.search(attributes.get("style", ""))
    hints = [name for name in classes + ids if name & _BOILERPLATE_WORDS]
    # "share-buttons" clearly indicates boilerplate, while "binary-search" only happens to contain a keyword.
    strong_hints = [
        name for name in hints if name - _BOILERPLATE_WORDS <= _LAYOUT_WORDS
    ]
    is_off_topic = any(name & _OFF_TOPIC_WORDS for name in strong_hints)
    if tag in _BOILERPLATE_TAGS or aria_role in _BOILERPLATE_ROLES:
        return Role(part, BOILERPLATE_THRESHOLD, NOTHING, is_inferred=False)
    if is_hidden or is_off_topic:
        return Role(part, BOILERPLATE_THRESHOLD, NOTHING)
    # The id of a section that starts with a heading is usually generated from that heading.
    if not in_sentence and any(
        name in classes or not has_heading for name in strong_hints
    ):
        return Role(
            part,
            BOILERPLATE_THRESHOLD,
            ANY_TEXT if len(strong_hints) < len(classes) else MARKED_ARTICLE,
        )
    allowed_content = (
        MARKED_ARTICLE if any(name & _OFF_TOPIC_WORDS for name in classes) else ANY_TEXT
    )
    subpart = (
        "body"
        if attributes.get("itemprop") == "articleBody"
        else _infer_subpart_from_names(classes + ids)
    )
    return Role(
        part,
        BOILERPLATE_THRESHOLD if tag in _FORM_TAGS else min(len(hints), 1),
        allowed_content,
        piece=subpart,
    )


def _tokenize_names(text: str) -> list[frozenset[str]]:
    """Split each name in an attribute value into a set of lowercase tokens."""
    names = (_WORD.findall(name) for name in _MODIFIER_CLASS.sub("", text).split())
    return [
        frozenset(token for word in name for token in _split_compound(word.lower()))
        for name in names
    ]


def _split_compound(word: str) -> tuple[str, ...]:
    """Split a compound of two known words, such as "topnav". Other words are returned as a single token."""
    return _COMPOUNDS.get(word, (word,))


def _infer_subpart_from_names(names: list[frozenset[str]]) -> str | None:
    words = frozenset().union(
        *(
            name
            for name in names
            if name & _ARTICLE_WORDS and name - {"header"} <= _LAYOUT_WORDS
        )
    )
    return "header" if "header" in words else "body" if words & _BODY_WORDS else None


def _infer_part_from_names(names: list[frozenset[str]]) -> str | None:
    words = frozenset().union(
        *(name for name in names if name - {"header"} <= _LAYOUT_WORDS)
    )
    if "header" in words:
        return "header"
    return (
        "story"
        if words & _ARTICLE_WORDS
        else "content" if words & _CONTENT_WORDS else None
    )
