import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hostmetrics.llm.page_layout import PageLayout
from hostmetrics.llm.site_templates import extract_main_text, recurring_subtrees
from tests.llm.corpora import collect_by_id, make_random_text, with_conflicting_columns
from tests.support import make_table, values


def make_pages(spark, rows):
    return with_conflicting_columns(
        make_table(spark, rows, "page_id long, url string, html string")
    )


def make_non_semantic_page(body: str, page_number: int) -> str:
    """Build a page with no semantic markup to distinguish content from boilerplate."""
    return f'<div id="t{page_number}">Welcome to <b>our</b> site</div><div>{body}</div><div><p>All rights kept</p></div>'


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a &amp;lt; b&#233;&#x21; &copy</p>", "a &lt; bé! ©"),
        (
            "<h1>One</h1><p>t<b>w</b>o\n\t three<br>four<p>five<li>six",
            "One two three four five six",
        ),
        (
            '<title>t</title><script>x="</p>"</script><STYLE>p{}</style ><!-- <p>no -->yes',
            "yes",
        ),
        ('<p title="a > b">1 < 2</p>', "1 < 2"),
        (
            "<header>h</header><nav>n</nav><aside>a</aside><p>text</p><form>f</form><footer>f</footer>",
            "text",
        ),
        (
            '<div class="top-ad">a</div><p class="lead shadow">text</p><div id="cookieNotice">c</div>',
            "text",
        ),
        (
            '<p>one<span hidden>x</span></p><div style="display: none">y</div><div role="navigation">z</div>',
            "one",
        ),
        (
            "<div>out</div><article><header><h1>Title</h1></header>in<footer>tags</footer></article>",
            "Title in",
        ),
        (
            '<article>post</article><div id="comments"><article>a far longer reply</article></div>',
            "post",
        ),
        (
            '<form><div class="has-sidebar"><main>the whole page</main></div></form>',
            "the whole page",
        ),
        (
            "<nav><a>x</a><article><p>the menu was never closed",
            "the menu was never closed",
        ),
        (
            "<ul><li><a>a</a><li><a>b</a><li><a>c</a></ul><p>see <a>this</a></p>",
            "see this",
        ),
        ("<nav>menu</nav><article></article>", ""),
        (
            "<article><h1>Title</h1>post<article>reply</article></article><article>teaser</article>",
            "Title post",
        ),
        ('<div>elsewhere</div><div class="post-body">the story</div>', "the story"),
        (
            '<p class="post-date">May</p><div>a far longer story</div>',
            "May a far longer story",
        ),
        ("<p>cut <a href='", "cut"),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param("&#" + "9" * 5000 + ";", "�", id="overlong"),
    ],
)
def test_extracts_single_page_text_from_markup(html, expected):
    assert PageLayout(html).text() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< </ > /> p li td tr a nav article main script <!-- --> = \" ' x &".split()
            + [" "]
        )
    )
)
def test_handles_malformed_markup(fragments):
    layout = PageLayout("".join(fragments))
    all_templates = layout.templates(layout.subtrees(), layout.subtrees())
    assert set(layout.text(all_templates).split()) <= set(layout.text().split())


@pytest.mark.parametrize("footer_words", [2, 400])
@pytest.mark.parametrize("logo", ["", "<header><h1>Site</h1></header>"])
@pytest.mark.parametrize(
    "wrapper",
    ["form", 'div class="layout sidebar-right"', 'div id="search-results-page"'],
)
@pytest.mark.parametrize("article", ["article", 'div class="post"', "main", "div"])
@pytest.mark.parametrize("title", ["h1", "h2"])
def test_article_ancestors_are_not_boilerplate(
    footer_words, logo, wrapper, article, title
):
    post = (
        f"<{article}><{title}>Title</{title}><p>Short text.</p></{article.split()[0]}>"
    )
    wrapped = (
        f"<{wrapper}><nav>Menu</nav>{post}<aside>Side</aside></{wrapper.split()[0]}>"
    )
    assert (
        PageLayout(
            f"{logo}{wrapped}<footer><p>{make_random_text(1, footer_words)}</footer>"
        ).text()
        == "Title Short text."
    )


@pytest.mark.parametrize("article", ["article", 'div class="post"', "div", "body"])
def test_keeps_article_sections_with_boilerplate_keyword_in_id(article):
    names = ("related-work", "binary-search", "search", "cookies")
    sections = "".join(
        f'<section id="{name}"><h2>{name}</h2><p>text</p></section>' for name in names
    )
    boilerplate = '<div class="ad-slot">Buy</div><div id="comments"><h2>Comments</h2><p>Nice</p></div>'
    make_links = "<div class='{}'><a>a</a> <a>b</a> <a>c</a></div>".format
    html = f"<{article}><h1>Paper</h1>{sections}{boilerplate}{make_links('more-related-reads')}{make_links('sources')}"
    assert PageLayout(
        html
    ).text() == f"Paper {' text '.join(names)} text" + " a b c" * (article != "body")


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            '<div class="post"><p>The whole long post.</p></div><article>teaser</article>',
            "The whole long post.",
        ),
        (
            "<div><p>The whole long post.</p></div><article>teaser</article>",
            "The whole long post. teaser",
        ),
        (
            '<div class="post"><h1>Post</h1></div><article>a longer teaser</article>',
            "Post a longer teaser",
        ),
        ("<p>Post.</p><aside><article>a far longer teaser</article></aside>", "Post."),
        (
            '<p>Post.</p><div class="sidebar"><article>a longer teaser</article>more</div>',
            "Post. a longer teaser more",
        ),
        (
            '<article><h1>Title</h1></article><div class="article-body">The body.</div>',
            "Title The body.",
        ),
        (
            "<article><h1>Live</h1><article>One.</article><article>Two.</article></article>",
            "Live One. Two.",
        ),
        (
            '<div>Logo</div><article class="post sponsored"><h1>Paid</h1>Text.</article>',
            "Paid Text.",
        ),
        (
            '<form><div class="post">No paragraph.</div></form><footer>A longer footer.</footer>',
            "No paragraph.",
        ),
        ('<form><div id="content">No paragraph.</div></form>', "No paragraph."),
        (
            '<div class="sidebar-right"><div class="post"><p>Post.</div><div class="sidebar"><p>Side</div>',
            "Post.",
        ),
        (
            '<div class="content-sidebar-wrap"><div><h1>Title</h1><p>Post.</div></div>',
            "Title Post.",
        ),
        ('<div class="cookie-notice"><p>We use cookies.</div><article></article>', ""),
        (
            '<article><code>x <span class="comment"># why</span></code></article>',
            "x # why",
        ),
    ],
)
def test_keeps_article_despite_competing_content_candidates(html, expected):
    assert PageLayout(html).text() == expected


@pytest.mark.parametrize(
    "wrapper",
    ['class="page ads"', 'id="content-comments"', 'style="display:none"', "hidden"],
)
@pytest.mark.parametrize(
    ("article", "title"),
    [
        *product(["article", 'div class="post"'], ["h1", "h2"]),
        ("main", "h1"),
        ("div", "h1"),
    ],
)
def test_keeps_sole_article_regardless_of_wrapper_attributes(wrapper, article, title):
    post = (
        f"<{article}><{title}>Title</{title}><p>Short text.</p></{article.split()[0]}>"
    )
    boilerplate = f'<div class="ad">Buy</div><div class="comment"><div class="post"><h2>Re</h2>{make_random_text(1, 50)}</div></div>'
    html = f"<header><h1>Site</h1></header><div {wrapper}>{post}{boilerplate}</div><footer>{make_random_text(2, 50)}</footer>"
    assert PageLayout(html).text() == "Title Short text."


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<article><h2>Post</h2>Its text.</article><article><h1>Next</h1>Up</article>",
            "Post Its text. Next Up",
        ),
        (
            "<main>Welcome.</main><article><h1>Title</h1>Text.</article>",
            "Welcome. Title Text.",
        ),
        ("<article><h1>Title</h1><main>Text.</main></article>", "Title Text."),
        (
            '<p>Post.</p><div class="related"><article><h2>Teaser</h2>Its text.</article></div>',
            "Post.",
        ),
        (
            '<h1>Title</h1><p>Post.</p><div class="promo"><div class="story"><h1>Buy</h1></div></div>',
            "Title Post.",
        ),
        (
            '<article></article><div class="comments"><article><h2>Re</h2>Nice.</article></div>',
            "",
        ),
        ('<div id="comments"><h2>Comments</h2><p>Nice.</p></div>', ""),
        (
            '<div class="post-header"><h1>Title</h1></div><div class="post-body">The text.</div>',
            "Title The text.",
        ),
        (
            '<article><h1>T</h1>Lead.</article><div class="story-body">The whole text.</div>',
            "T Lead. The whole text.",
        ),
        (
            '<article><h1>T</h1>Lead.</article><p itemprop="articleBody">The whole text.</p>',
            "T Lead. The whole text.",
        ),
        (
            '<article><h1>T</h1>By me.<article class="post-body">The text.</article></article>',
            "T By me. The text.",
        ),
        (
            '<article><h1>T</h1>Text.</article><article><p class="post-text">A longer teaser.</article>',
            "T Text.",
        ),
        (
            '<article><h1>T</h1>Text.<div id="comments"><p class="post-text">A longer reply.</div></article>',
            "T Text.",
        ),
        ("<header><div><h1>Title</h1><p>Text.</div>", "Title Text."),
        ("<aside><div class='post'><h1>Teaser</h1></div></aside>", ""),
    ],
)
def test_keeps_ambiguous_content_and_removes_secondary_content(html, expected):
    assert PageLayout(html).text() == expected


@pytest.mark.parametrize(
    ("part", "expected"),
    [
        (
            '<h2><span class="headline" id="Navigation">Navigation</span></h2>',
            "Navigation",
        ),
        ('<h2><span id="Advertising">Advertising</span></h2>', "Advertising"),
        ('<p>It is <em class="alert">very</em> hot.</p>', "It is very hot."),
        ('<p>It is <span class="ad">Buy ice</span> hot.</p>', "It is hot."),
        ('<p><span class="share-buttons">Share</span></p>', ""),
        (
            "<blockquote>Less is more.<footer>A builder</footer></blockquote>",
            "Less is more. A builder",
        ),
        ('<div hidden="until-found">Folded.</div>', "Folded."),
        (
            "<video>This browser can't play videos.</video><fieldset><legend>Log in</legend></fieldset>",
            "",
        ),
        (
            '<ol class="commentlist"><li>Nice</ol><div id="respond"><h3>Leave a reply</h3></div>',
            "",
        ),
        (
            '<div class="cookiebar">Accept</div><div class="topnav">Home</div><div class="newsletter-cta">Join</div>',
            "",
        ),
        (
            '<div class="ad"/><p>One.</p><video src="a"><p>Two.</p><button><p>Three.</p>',
            "One. Two. Three.",
        ),
        (
            '<div class="research">Found.</div><div class="commentary">Mused.</div>',
            "Found. Mused.",
        ),
    ],
)
def test_separates_content_from_boilerplate_within_article(part, expected):
    assert (
        PageLayout(f"<article><h1>Title</h1><p>Text.</p>{part}</article>").text()
        == f"Title Text. {expected}".strip()
    )


@pytest.mark.parametrize(
    "body", ["article", "main", 'div class="content"', 'div class="entry-content"']
)
@pytest.mark.parametrize(
    "page",
    [
        "<div>{}{}</div>",
        "<main><header>{}</header>{}</main>",
        '<section class="hero">{}</section>{}',
    ],
)
def test_keeps_title_and_lead_before_body(page, body):
    introduction = '<h1>Title</h1><div class="ad"><p>Buy</p></div><p>Lead.</p>'
    content = page.format(
        introduction, f"<{body}><p>{make_random_text(1, 50)}</p></{body.split()[0]}>"
    )
    assert (
        PageLayout(f"<header><h1>Site</h1><p>Motto</p></header>{content}").text()
        == f"Title Lead. {make_random_text(1, 50)}"
    )


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<header><h1>Site</h1></header><article>The whole text.</article>",
            "The whole text.",
        ),
        ("<h1><a>Site</a></h1><article>The whole text.</article>", "The whole text."),
        (
            "<h1>Site</h1><article><h2>Title</h2>The whole text.</article>",
            "Title The whole text.",
        ),
        (
            "<main><h1>Title</h1><article><h2>One</h2>The whole text.</article></main>",
            "Title One The whole text.",
        ),
        (
            "<article><h1>Live</h1>Lead.<article><h2>Noon</h2>Rain.</article></article>",
            "Live Lead. Noon Rain.",
        ),
        (
            "<article><h1>Live</h1>Lead.<article><h2><a>Next</a></h2>Teaser.</article></article>",
            "Live Lead.",
        ),
        (
            "<noscript><nav>Menu</nav><article><h1>Title</h1>Text.</article></noscript>",
            "Title Text.",
        ),
        (
            "<article>Text.</article><noscript><article>Text.</article></noscript>",
            "Text.",
        ),
        ("<noscript>Turn scripts on.</noscript><p>Text.</p>", "Text."),
    ],
)
def test_distinguishes_logos_teasers_and_fallbacks_from_main_content(html, expected):
    assert PageLayout(html).text() == expected


def test_removes_title_before_article_only_when_recurring(spark):
    titles = {n: "Our site" if n < 4 else f"Story {n}" for n in range(8)}
    rows = [
        (
            n,
            f"//host{n // 4}",
            f"<h1>{title}</h1><article>{make_random_text(n, 30)}</article>",
        )
        for n, title in titles.items()
    ]
    expected = {
        n: f"{title} " * (n >= 4) + make_random_text(n, 30)
        for n, title in titles.items()
    }
    assert collect_by_id(extract_main_text(make_pages(spark, rows)), "text") == expected


def test_keeps_repeated_article_content_regardless_of_host_page_count(spark):
    def make_recipe_page(tag: str, n: int) -> str:
        body = f"<h2>Ingredients</h2><ul><li>salt<li>thing {n}</ul><table><tr><td>Serves<td>4</table><h2>Method</h2>"
        banner = '<div class="our-big-banner">Buy the book</div>'
        return f"<{tag}><h1>Dish {n}</h1>{body}<p>Heat the oven.</p>{banner}<p>Cook {n}.</p></{tag}>"

    cases = [
        (tag, n_pages, n)
        for tag in ("article", "div")
        for n_pages in (2, 3, 5, 6, 40)
        for n in range(n_pages)
    ]
    rows = [
        (page_id, f"http://{tag}{n_pages}.example", make_recipe_page(tag, n))
        for page_id, (tag, n_pages, n) in enumerate(cases)
    ]
    format_text = "Dish {0} Ingredients salt thing {0} Serves 4 Method Heat the oven. {1}Cook {0}.".format
    expected = {
        page_id: format_text(n, "Buy the book " * (n_pages < 3))
        for page_id, (_, n_pages, n) in enumerate(cases)
    }
    assert collect_by_id(extract_main_text(make_pages(spark, rows)), "text") == expected


def test_subtree_counts_match_brute_force(spark):
    rng = random.Random(0)

    def generate_subtree(depth: int, generated: set) -> str:
        children = (
            generate_subtree(depth - 1, generated) for _ in range(rng.randint(1, 2))
        )
        generated.add(
            html := (
                f"<div>{''.join(children)}</div>"
                if depth
                else f"<p>word{rng.randrange(6)}</p>"
            )
        )
        return html

    rows = []
    subtrees = defaultdict(set)
    counts = Counter()
    for page, host in enumerate(rng.choices("aaaaaaaabbbcd", k=90)):
        rows.append(
            (
                page,
                f"//{host}/",
                f"own {page}"
                + "".join(
                    generate_subtree(depth, subtrees[page]) for depth in range(3)
                ),
            )
        )
        counts.update((host, html) for html in [None, *subtrees[page]])
    expected = [
        (page, counts[url[2], html], counts[url[2], None])
        for page, url, _ in rows
        for html in subtrees[page]
    ]
    recurring_df = recurring_subtrees(
        make_table(spark, rows, "page long, url string, html string"), min_pages=3
    )
    assert sorted(values(recurring_df, "page", "pages", "host_pages")) == sorted(
        row for row in expected if row[1] >= 3
    )


def test_keeps_short_posts_above_long_comments_and_duplicated_posts(spark):
    def make_page(post: str, comments: str) -> str:
        return make_non_semantic_page(
            f"<div><h2>News</h2><p>{post}</div><div><h3>Readers say</h3><p>{comments}</div>",
            0,
        )

    posts = [
        make_random_text(0, 200) if n < 3 else make_random_text(n, 5) for n in range(10)
    ]
    rows = [
        (n, "http://a.example", make_page(post, make_random_text(n + 99, 50)))
        for n, post in enumerate(posts)
    ]
    texts = collect_by_id(extract_main_text(make_pages(spark, rows)), "text")
    assert all(
        post in texts[n] and "Welcome" not in texts[n] for n, post in enumerate(posts)
    )


def test_removes_recurring_subtrees_per_host(spark):
    hosts = [
        "https://big.example/",
        "http://user@BIG.example:80?",
        "//big.example#",
    ] * 4
    hosts += ["http://small.example/"] * 2
    quote = "A line that a third of the articles quote."
    bodies = [
        [make_random_text(n, 30), *[quote] * (n % 3 == 0)] for n in range(len(hosts))
    ]
    rows = [
        (n, f"{hosts[n]}{n}", make_non_semantic_page("<p>".join(body), n))
        for n, body in enumerate(bodies)
    ]
    expected = {n: " ".join(body) for n, body in enumerate(bodies)}
    expected |= {
        n: f"Welcome to our site {expected[n]} All rights kept" for n in (12, 13)
    }
    assert collect_by_id(extract_main_text(make_pages(spark, rows)), "text") == expected


def test_removes_block_with_recurring_heading_and_varying_content(spark):
    def make_page(n: int) -> str:
        return f"<div><h2>News</h2><p>{make_random_text(n, 30)}</div><div><h3>Readers say</h3><p>{make_random_text(n + 99, 9)}</div>"

    pages_df = make_pages(
        spark, [(n, "http://a.example", make_page(n)) for n in range(6)]
    )
    assert collect_by_id(extract_main_text(pages_df), "text") == {
        n: make_random_text(n, 30) for n in range(6)
    }


def test_article_content_is_template_only_when_on_nearly_every_page(spark):
    extras = [["Share this"] * (n < 8) + ["Popular quote"] * (n < 7) for n in range(10)]
    rows = [
        (
            n,
            "http://a.example",
            f"<article><p>{'<p>'.join([make_random_text(n, 9), *extras[n]])}",
        )
        for n in range(10)
    ]
    expected = {
        n: make_random_text(n, 9) + " Popular quote" * (n < 7) for n in range(10)
    }
    assert collect_by_id(extract_main_text(make_pages(spark, rows)), "text") == expected


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = make_random_text(1, 200_000)
    url = "http://a.example"
    duplicate_rows = [
        (n % 5, url, f"<nav>{n % 5}</nav><article>The same 😀</article>")
        for n in range(20)
    ]
    pages_df = make_pages(
        spark,
        [
            *duplicate_rows,
            (6, url, None),
            (7, "%%", ""),
            (None, None, "x"),
            (8, url, f"<p>{long_text}"),
        ],
    )
    expected = [(n % 5, "The same 😀", 10) for n in range(20)]
    expected += [(6, "", 0), (7, "", 0), (None, "x", 1), (8, long_text, len(long_text))]
    assert sorted(
        values(extract_main_text(pages_df), "page_id", "text", "n_chars"), key=str
    ) == sorted(expected, key=str)
    assert extract_main_text(pages_df.limit(0)).count() == 0
