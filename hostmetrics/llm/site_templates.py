"""Extract the main text of web pages by removing each site's template.

Every block element is hashed together with its subtree. Spark counts how many of a host's pages contain each hash, and
recurring subtrees are removed. Counts can't detect boilerplate that varies between pages, such as rotating ads and user
comments, or the template of a host with only one or two pages; those cases fall back on the page's own markup. The
markup also prevents the counts from removing article content (see ``page_layout``).
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from hostmetrics.llm.batches import map_rows
from hostmetrics.llm.lookups import skew_aware_join
from hostmetrics.llm.page_layout import PageLayout
from hostmetrics.sources.scratch import materialize_and_clean_shuffles

_HOST = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)"


def extract_main_text(
    pages: DataFrame, min_pages: int = 3, site_share: float = 0.8
) -> DataFrame:
    """Return ``page_id``, ``url``, ``text``, ``n_chars`` and ``n_templates`` (distinct subtrees removed) for every row.

    A subtree outside the article counts as template if it occurs on ``min_pages`` of the host's pages. Articles quote
    each other and reuse headings, so a subtree inside the article also needs a second signal. Its wording or position
    only counts as a signal if it occurs on ``site_share`` of the host's pages. Both thresholds are inclusive. In the
    output text, character references are decoded, and whitespace and block breaks collapse to a single space.

    Pages with the same main text are counted once, so duplicate rows and mirrors don't turn an article into a template;
    each still produces an output row. Null or empty HTML gives empty text, and long or malformed HTML is parsed in
    full. A page whose URL is null or has no host is cleaned using its markup alone. Null ids are preserved, other
    columns are ignored, and empty input returns an empty result.
    """
    html = F.make_valid_utf8(F.coalesce("html", F.lit(""))).alias("html")
    pages = pages.select(
        F.xxhash64("page_id", "url", "html").alias("page"),
        F.col("page_id").cast("long"),
        "url",
        html,
    )
    site_wide = F.when(
        F.col("pages") >= F.col("host_pages") * site_share, F.col("subtree")
    )
    digest_aggs = F.collect_set("subtree").alias("recurring"), F.collect_set(
        site_wide
    ).alias("site_wide")
    page_digests = materialize_and_clean_shuffles(
        recurring_subtrees(pages, min_pages).groupBy("page").agg(*digest_aggs)
    )
    annotated = pages.join(page_digests.hint("shuffle_hash"), "page", "left").drop(
        "page"
    )
    texts = map_rows(
        annotated,
        _remove_templates,
        "page_id long, url string, text string, n_templates long",
    )
    return texts.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_templates"
    )


def recurring_subtrees(pages: DataFrame, min_pages: int) -> DataFrame:
    """Find each page's subtrees that occur on at least ``min_pages`` pages of its host.

    Takes ``page``, ``url`` and ``html``. Returns ``page``, ``subtree``, the number of ``pages`` containing the subtree,
    and the host's total, ``host_pages``.
    """
    with_host = pages.select(
        "page", F.lower(F.regexp_extract("url", _HOST, 1)).alias("host"), "html"
    ).where("host != ''")
    with_host = with_host.withColumn("host", F.xxhash64("host"))
    fingerprints = materialize_and_clean_shuffles(
        map_rows(
            with_host,
            _fingerprint_pages,
            "page long, host long, article long, subtrees array<long>",
        )
    )
    subtrees = fingerprints.select(
        "page", "host", "article", F.explode("subtrees").alias("subtree")
    )
    subtree_counts = subtrees.groupBy("host", "subtree").agg(
        F.count_distinct("article").alias("pages")
    )
    host_counts = fingerprints.groupBy("host").agg(
        F.count_distinct("article").alias("host_pages")
    )
    recurring = skew_aware_join(
        materialize_and_clean_shuffles(
            subtree_counts.where(F.col("pages") >= min_pages)
        ),
        host_counts,
        ["host"],
        spread_by="subtree",
    )
    return skew_aware_join(
        subtrees.drop("article"), recurring, ["host", "subtree"], spread_by="page"
    ).drop("host")


def _fingerprint_pages(pages: Iterator[tuple]) -> Iterator[tuple]:
    for page, host, html in pages:
        layout = PageLayout(html)
        yield page, host, xxh3_64_intdigest(layout.text().encode()) >> 1, list(
            layout.subtrees()
        )


def _remove_templates(pages: Iterator[tuple]) -> Iterator[tuple]:
    for page_id, url, html, recurring, site_wide in pages:
        layout = PageLayout(html)
        templates = (
            []
            if recurring is None
            else layout.templates(set(recurring.tolist()), set(site_wide.tolist()))
        )
        yield page_id, url, layout.text(templates), len(
            {template.digest for template in templates}
        )
