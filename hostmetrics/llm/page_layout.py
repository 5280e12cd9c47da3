"""Locate the article on a page and identify the elements that can be removed as boilerplate.

The article is selected first, using only the page itself, and its ancestors are never treated as boilerplate. Outside
the article, one signal is enough to remove an element: a class or id keyword, its link density, or repetition across
the host. Inside the article, two are required. If the markup is ambiguous, all article candidates are kept.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Callable, Container, Iterable, Iterator
from itertools import accumulate, compress

from hostmetrics.llm.markup import BLOCK_TAGS, HEADING_TAGS, Element, Page
from hostmetrics.llm.page_roles import (
    ANY_TEXT,
    NOTHING,
    DEFAULT_ROLE,
    BOILERPLATE_THRESHOLD,
    classify_element,
)

_CONTAINER_TAGS = frozenset(
    ("", "article", "body", "center", "div", "form", "main", "section", "td")
)
_BOX_TAGS = frozenset(("address", "center", "div", "section"))
# Structural elements of an article. These legitimately repeat across similar articles, e.g. ingredients in recipes.
_STRUCTURAL_TAGS = HEADING_TAGS | {"dd", "dt", "li", "pre", "td", "th"}
# Pattern and maximum length for calls to action embedded in an article.
_CALL_TO_ACTION = re.compile(
    r"\b(?:advertisement|affiliate|all rights reserved|follow us|newsletter|share (?:on|this)|sign up|sponsored"
    r"|subscribe|uses? cookies)\b",
    re.IGNORECASE,
)
_MAX_CALL_TO_ACTION_LENGTH = 300


class PageLayout:
    """A parsed page with its explicitly marked articles, content elements and boilerplate."""

    def __init__(self, html: str):
        page = Page(html)
        self._runs = page.runs
        self._elements = page.elements
        self._page = page.elements[0]
        self._roles = {
            element: role
            for element in page.elements
            if (role := classify_element(element)) != DEFAULT_ROLE
        }
        self._parts = defaultdict(list)
        for element, role in self._roles.items():
            self._parts[role.part].append(element)
        self._barred = [
            element for element, role in self._roles.items() if role.wraps == NOTHING
        ]
        self._boxed = [
            element for element, role in self._roles.items() if role.wraps != ANY_TEXT
        ]
        self._has_title = self._measure(self._mask(self._parts["title"]))
        if misclassified := self._find_misnamed():
            self._barred = [
                element for element in self._barred if element not in misclassified
            ]
            self._boxed = [
                element for element in self._boxed if element not in misclassified
            ]
        self._main = self._outside(self._barred, self._parts["main"]) or [self._page]

        self._articles = self._find_articles()
        has_body = self._measure(self._lengths(self._parts["title"]))
        has_full_article = any(
            self._has_title(article) and has_body(article) for article in self._articles
        )
        content_roots = (
            self._articles
            if has_full_article
            else self._articles + self._find_running_text()
        )
        subparts = self._find_pieces()
        content_roots = content_roots + subparts
        titles = self._inside(
            content_roots, self._outside(self._barred, self._parts["title"])
        )
        self._wrappers = _with_ancestors(self._main + content_roots + titles)
        flagged = [element for element in self._roles if self._signs(element)]
        candidates = self._articles if has_full_article else self._find_stories(flagged)
        self._furniture = self._find_furniture(flagged, content_roots, candidates)
        self._content = (
            candidates + subparts
            if has_full_article or self._stand_out(candidates)
            else self._main
        )
        if has_full_article:
            self._articles = self._content
        else:
            self._content = self._find_introduction() + self._content

    def subtrees(self) -> set[int]:
        """Return the digests of all block elements that contain text."""
        return {
            element.digest
            for element in self._elements
            if element.length and element.tag in BLOCK_TAGS
        }

    def templates(
        self, recurring: Container[int], site_wide: Container[int]
    ) -> list[Element]:
        """Return template elements to remove, given the digests that recur on the host and those on nearly every page."""
        recurring_blocks = [
            e
            for e in self._elements
            if e.length and e.tag in BLOCK_TAGS and e.digest in recurring
        ]
        site_wide_blocks = [
            element for element in recurring_blocks if element.digest in site_wide
        ]
        article_roots = (
            self._articles
            if self._content == self._articles
            else self._find_cores(recurring_blocks, site_wide_blocks)
        )
        overlaps_article = self._measure(self._mask(article_roots))
        # A container that starts with a recurring heading is part of the template, even if its contents vary.
        containers = [
            e.parent
            for e in recurring_blocks
            if e.tag in HEADING_TAGS and e.parent.opener is e
        ]
        outside_article = [
            element
            for element in recurring_blocks + containers
            if not overlaps_article(element)
        ]
        inside_article = list(filter(overlaps_article, site_wide_blocks))
        return [
            *outside_article,
            *filter(self._signs, recurring_blocks),
            *self._appeals(inside_article),
            *self._frames(inside_article, article_roots),
        ]

    def text(self, templates: Iterable[Element] = ()) -> str:
        """Return the content text with boilerplate and the given template elements removed."""
        runs = (
            " " if is_removed else run
            for run, is_removed in zip(
                self._runs, self._mask([*templates, *self._furniture])
            )
        )
        return " ".join("".join(compress(runs, self._mask(self._content))).split())

    def _signs(self, element: Element) -> int:
        return (
            0
            if element in self._wrappers
            else self._roles.get(element, DEFAULT_ROLE).signs
        )

    def _find_misnamed(self) -> set[Element]:
        """Find elements that wrap the page's only article despite having ad-like names or being hidden until a script runs."""
        candidates = self._parts["article"] + self._parts["story"]
        excluded_mask = self._mask(self._barred)
        if not all(excluded_mask[candidate.start] for candidate in candidates):
            return set()
        explicit_boilerplate = [
            element for element in self._barred if not self._roles[element].is_inferred
        ]
        headings = self._inside(
            candidates, self._outside(explicit_boilerplate, self._parts["title"])
        )
        non_content = self._boxed + self._parts["header"]
        if not any(self._lengths(non_content)):
            headings += self._outside(
                explicit_boilerplate + self._parts["header"], self._parts["title"]
            )
            headings += self._inside(
                candidates, self._outside(explicit_boilerplate, self._subtitles())
            )
        elif self._outside(non_content, self._parts["title"]):
            return set()
        return _with_ancestors(
            heading for heading in headings[:1] if excluded_mask[heading.start]
        )

    def _find_articles(self) -> list[Element]:
        """Select marked articles, preferring those with a title and those outside likely boilerplate.

        An untitled main area does not override a titled article, and a titled article does not override a longer one
        that has an ``h2`` heading.
        """
        marked = self._inside(self._main, self._parts["article"])
        if not marked and not any(map(self._has_title, self._main)):
            outside_main = list(
                filter(
                    self._has_title, self._outside(self._boxed, self._parts["article"])
                )
            )
            return (
                _get_outermost_elements(self._main + outside_main)
                if outside_main
                else []
            )
        articles = _get_outermost_elements(
            self._outside(self._barred, marked) or filter(self._has_title, marked)
        )
        if max_titled_length := max(
            (article.length for article in filter(self._has_title, articles)), default=0
        ):
            longer_articles = [
                article for article in articles if article.length > max_titled_length
            ]
            with_subtitle = (
                _with_ancestors(self._inside(longer_articles, self._subtitles()))
                if longer_articles
                else ()
            )
            articles = [
                article
                for article in articles
                if self._has_title(article) or article in with_subtitle
            ]
        return self._outside(self._boxed, articles) or articles

    def _find_pieces(self) -> list[Element]:
        """Return article subparts: the header if no article has a title, and the body if it has most of the text."""
        subparts = [element for element, role in self._roles.items() if role.piece]
        if not subparts:
            return []
        bodies = {
            element for element in subparts if self._roles[element].piece == "body"
        }
        other_articles = set(self._parts["article"]).difference(self._articles, bodies)
        subparts = self._inside(
            self._main,
            self._outside(
                _get_outermost_elements([*self._boxed, *other_articles]), subparts
            ),
        )
        headers = (
            []
            if any(map(self._has_title, self._articles))
            else list(filter(self._has_title, subparts))
        )
        bodies = _get_outermost_elements(
            subpart for subpart in subparts if subpart in bodies
        )
        non_body_length = sum(map(self._measure(self._lengths(bodies)), self._articles))
        return headers + bodies * (
            0 < non_body_length < sum(body.length for body in bodies)
        )

    def _find_introduction(self) -> list[Element]:
        """For untitled content, return the preceding title and any paragraphs in between.

        Outside a main area, a title is treated as the site name if it is a link or the content starts with a heading.
        """
        if any(map(self._has_title, self._content)):
            return []
        lengths = compress(
            enumerate(self._lengths(self._furniture)), self._mask(self._content)
        )
        content_start = next((index for index, length in lengths if length), 0)
        titles = [
            title
            for title in self._outside(self._furniture, self._parts["title"])
            if title.end <= content_start
        ]
        if not titles:
            return []
        title = titles[-1]
        starts_with_heading = any(
            e.tag in HEADING_TAGS and e.start <= content_start < e.end
            for e in self._elements
        )
        if (starts_with_heading or _is_link(title)) and not self._inside(
            self._parts["main"], [title]
        ):
            return []
        intro_paragraphs = (
            e
            for e in self._elements
            if e.tag == "p" and title.end <= e.start and e.end <= content_start
        )
        return [title, *self._outside(self._parts["article"], intro_paragraphs)]

    def _subtitles(self) -> Iterator[Element]:
        return (element for element in self._elements if element.tag == "h2")

    def _find_running_text(self) -> list[Element]:
        """Return title containers, the container with the most paragraph text, and the longest element named as content."""
        nearest_container = {self._page: self._page}
        for element in self._elements[1:]:
            is_container = element.tag in _CONTAINER_TAGS and element.tag != "section"
            nearest_container[element] = (
                element if is_container else nearest_container[element.parent]
            )

        def find_largest_container(excluded: list[Element]) -> list[Element]:
            lengths = Counter()
            for paragraph in self._outside(
                excluded, (element for element in self._elements if element.tag == "p")
            ):
                lengths[nearest_container[paragraph]] += (
                    paragraph.length - paragraph.link_length
                )
            return [container for container, _ in lengths.most_common(1)]

        non_content = self._boxed + self._parts["header"]
        inferred_articles = self._parts["story"]
        containers = [
            nearest_container[title]
            for title in self._outside(non_content, self._parts["title"])
        ] + find_largest_container(non_content)
        name_matches = self._outside(
            non_content, inferred_articles + self._parts["content"] * (not containers)
        )
        # Under a name such as "sidebar-right", a container also needs a title or an article-like name to qualify.
        tentative = find_largest_container(self._barred + self._parts["header"])
        confirmed = [
            *filter(self._has_title, tentative),
            *self._inside(inferred_articles, tentative),
        ]
        return (
            containers
            + confirmed
            + sorted(name_matches, key=lambda element: element.length)[-1:]
        )

    def _find_stories(self, flagged: list[Element]) -> list[Element]:
        """Return marked and name-inferred articles, dropping either group as teasers if untitled and much shorter."""
        overlaps_article = self._measure(self._mask(self._articles))
        name_matches = self._parts["story"] + self._parts["content"] * (
            not self._articles
        )
        name_matches = self._inside(
            self._main, self._outside(flagged + self._parts["header"], name_matches)
        )
        groups = [
            self._articles,
            _get_outermost_elements(
                element for element in name_matches if not overlaps_article(element)
            ),
        ]
        text_length = self._measure(self._lengths(flagged))
        max_length = max(sum(map(text_length, group)) for group in groups)
        groups = (
            group
            for group in groups
            if any(map(self._has_title, group))
            or 2 * sum(map(text_length, group)) >= max_length
        )
        return [candidate for group in groups for candidate in group]

    def _find_furniture(
        self,
        flagged: list[Element],
        content_roots: list[Element],
        candidates: list[Element],
    ) -> list[Element]:
        boilerplate = [
            e for e in flagged if self._signs(e) >= BOILERPLATE_THRESHOLD
        ] + self._outside(content_roots + candidates, flagged)
        # Text placed directly in the body has no container of its own, so it does not protect link lists from removal.
        protected = candidates + [
            root for root in content_roots if root.tag not in ("", "body")
        ]
        content_areas = candidates + [
            main for main in self._main if main is not self._page
        ]
        non_content = self._outside(protected, self._boxed) + self._outside(
            content_areas, self._parts["header"]
        )
        # Treat articles nested in one that has its own text as comments, unless they start with a section heading.
        nested = [
            e
            for e in self._inside(self._articles, self._parts["article"])
            if e not in self._wrappers
        ]
        nested = [
            element
            for element in nested
            if element.tag == "article" and not _is_article_section(element)
        ]
        if nested and any(
            map(
                self._measure(self._lengths(nested + self._parts["title"])),
                self._articles,
            )
        ):
            non_content += nested
        return boilerplate + [
            element for element in non_content if element not in self._wrappers
        ]

    def _stand_out(self, candidates: list[Element]) -> bool:
        """Return whether the candidates have at least half of the main text and any is outside likely boilerplate."""
        text_length = self._measure(self._lengths(self._furniture))
        has_most_text = 2 * sum(map(text_length, candidates)) >= sum(
            map(text_length, self._main)
        )
        return has_most_text and bool(self._outside(self._boxed, candidates))

    def _find_cores(
        self, recurring_blocks: list[Element], site_wide_blocks: list[Element]
    ) -> list[Element]:
        """Locate the article when the markup is ambiguous, using the container of the text unique to this page.

        A body shared by only a few pages, such as a reprint, also counts as an article.
        """
        lengths = self._lengths(self._furniture + recurring_blocks)
        titles = self._outside(self._furniture + recurring_blocks, self._parts["title"])
        content_start = (
            titles[0].start
            if titles
            else next(compress(range(len(lengths)), lengths), 0)
        )
        unique_root = [
            container
            for container in self._holders(lengths)
            if container.start <= content_start < container.end
        ][-1]
        shared_root = self._holders(self._lengths(self._furniture + site_wide_blocks))[
            -1
        ]
        return [
            *self._articles,
            unique_root,
            *[shared_root] * (not shared_root.holds(unique_root)),
        ]

    def _holders(self, lengths: list[int]) -> list[Element]:
        """Return the containers covering more than half of the total of ``lengths``, from outermost to innermost."""
        text_length = self._measure(lengths)
        return [
            self._page,
            *(
                e
                for e in self._elements
                if e.tag in _CONTAINER_TAGS
                and 2 * text_length(e) > text_length(self._page)
            ),
        ]

    def _appeals(self, site_wide_blocks: list[Element]) -> Iterator[Element]:
        if short_blocks := [
            e
            for e in site_wide_blocks
            if e.length <= _MAX_CALL_TO_ACTION_LENGTH
            and (e.tag == "p" or e.tag in _BOX_TAGS)
        ]:
            yield from filter(
                self._measure(bool(_CALL_TO_ACTION.search(run)) for run in self._runs),
                short_blocks,
            )

    def _frames(
        self, site_wide_blocks: list[Element], article_roots: list[Element]
    ) -> Iterator[Element]:
        """Yield site-wide blocks in an unmarked article that precede or follow its text, or are unstructured containers."""
        if unmarked := [
            e
            for e in self._outside(self._articles, site_wide_blocks)
            if e.parent.tag in _CONTAINER_TAGS
        ]:
            lengths = compress(
                enumerate(self._lengths(self._furniture + unmarked)),
                self._mask(article_roots),
            )
            content_indices = [index for index, length in lengths if length] or [0]
            structural_elements = self._inside(
                unmarked,
                (
                    element
                    for element in self._elements
                    if element.tag in _STRUCTURAL_TAGS
                ),
            )
            has_structure = self._measure(self._mask(structural_elements))
            for element in unmarked:
                if (
                    element.end <= content_indices[0]
                    or element.start > content_indices[-1]
                    or element.tag in _BOX_TAGS
                    and not has_structure(element)
                ):
                    yield element

    def _inside(
        self, containers: Iterable[Element], elements: Iterable[Element]
    ) -> list[Element]:
        mask = self._mask(containers)
        return [
            element for element in elements if element.length and mask[element.start]
        ]

    def _outside(
        self, containers: Iterable[Element], elements: Iterable[Element]
    ) -> list[Element]:
        mask = self._mask(containers)
        return [
            element
            for element in elements
            if element.length and not mask[element.start]
        ]

    def _lengths(self, excluded: list[Element]) -> list[int]:
        return [
            0 if is_excluded else len(run.strip())
            for run, is_excluded in zip(self._runs, self._mask(excluded))
        ]

    def _mask(self, elements: Iterable[Element]) -> bytearray:
        """Return a mask of the text runs contained in any of the given elements."""
        mask = bytearray(len(self._runs))
        for element in elements:
            if not mask[element.start]:
                mask[element.start : element.end] = b"\1" * (
                    element.end - element.start
                )
        return mask

    @staticmethod
    def _measure(run_values: Iterable[int]) -> Callable[[Element], int]:
        """Return a function that sums ``run_values`` over an element's text runs in constant time."""
        prefix_sums = [0, *accumulate(run_values)]
        return lambda element: prefix_sums[element.end] - prefix_sums[element.start]


def _is_link(element: Element) -> bool:
    return element.link_length >= element.length


def _is_article_section(element: Element) -> bool:
    """Return whether the element starts with an ``h2`` that is not a link. A linked heading indicates a teaser."""
    leading_element = element.opener
    if leading_element is not None and leading_element.tag == "header":
        leading_element = leading_element.opener
    return (
        leading_element is not None
        and leading_element.tag == "h2"
        and not _is_link(leading_element)
    )


def _get_outermost_elements(elements: Iterable[Element]) -> list[Element]:
    outermost = []
    for element in sorted(elements, key=lambda element: element.start):
        if not outermost or not outermost[-1].holds(element):
            outermost.append(element)
    return outermost


def _with_ancestors(elements: Iterable[Element | None]) -> set[Element]:
    visited = set()
    for element in elements:
        while element is not None and element not in visited:
            visited.add(element)
            element = element.parent
    return visited
