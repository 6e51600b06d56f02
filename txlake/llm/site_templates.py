"""Extract the main text of web pages by removing each site's template.

Every element subtree is hashed and counted per host, and those that recur across many of the
host's pages are removed. Counting cannot detect an ad that changes on every page or the menu of
a single-page host, so elements that the markup identifies as boilerplate are removed as well.

Counting shuffles only hashes and uses partial aggregation, so it tolerates heavily skewed hosts.
Each host's template is then a single row, bounded in size by ``min_share``, that is joined to its pages.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txlake.llm.arrays import Lists
from txlake.llm.article import Article
from txlake.llm.batches import (
    Columns,
    map_batches,
    map_texts,
    slice_batches,
    text_or_empty,
)
from txlake.llm.html_tree import Page, hash_text
from txlake.operators.joins import Lookup
from txlake.sources.scratch import materialize

# Sentinel digest that represents the page itself when counting subtrees. Real digests are never negative.
_WHOLE_PAGE = -1


@dataclass(frozen=True)
class TemplateThresholds:
    """A subtree is part of the template if it appears on at least ``min_pages`` and ``min_share`` of a host's pages.

    Subtrees inside the article must reach ``article_share``, because articles can legitimately share passages.
    """

    min_pages: int = 3
    min_share: float = 0.01
    article_share: float = 0.8


def extract_host(url_col: str) -> Column:
    """Extract the lowercased host without user info, port or ``www.``; null if the URL has no host."""
    host = F.regexp_extract(
        F.lower(url_col),
        r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(?:www\.)?([^/?#:\s]+)",
        1,
    )
    return F.nullif(host, F.lit(""))


def find_templates(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Find the template subtrees in pages with ``url`` and ``html`` columns.

    Returns ``host``, ``digest``, ``pages`` and ``host_pages``. Pages with the same content count once,
    so a duplicated article is not mistaken for a template. Pages without a host are ignored.
    """
    with_host = pages.select(
        extract_host("url").alias("host"), F.col("html").alias("text")
    ).dropna()
    hashed = map_texts(
        with_host, _hash_subtrees, "content long, digests array<long>", carry=["host"]
    )
    subtrees = hashed.select(
        "host", "content", F.explode_outer("digests").alias("digest")
    )
    counts = subtrees.groupBy("host", "digest").agg(
        F.count_distinct("content").alias("pages")
    )
    counts = materialize(counts.filter(F.col("pages") >= thresholds.min_pages))
    host_totals = counts.filter(F.col("digest") == _WHOLE_PAGE).selectExpr(
        "host", "pages AS host_pages"
    )
    joined = Lookup(host_totals, ["host"]).attach(
        counts.filter(F.col("digest") != _WHOLE_PAGE), spread_by="digest"
    )
    return joined.filter(F.col("pages") >= thresholds.min_share * F.col("host_pages"))


def extract_main_text(
    pages: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Extract the article ``text`` and its ``n_chars`` from each row with ``page_id``, ``url`` and ``html``.

    Character references are decoded, whitespace within a block collapses to one space, and blocks are
    joined by newlines. One ``<br>`` becomes a space, and two end a block. ``template_blocks`` counts
    the template blocks removed. A page that is null, empty or has no article yields an empty string;
    null and duplicate ids are passed through.
    """
    is_pervasive = F.col("pages") >= thresholds.article_share * F.col("host_pages")
    templates = find_templates(pages, thresholds).groupBy("host")
    templates = templates.agg(
        F.collect_list("digest").alias("recurring"),
        F.collect_list(F.when(is_pervasive, F.col("digest"))).alias("pervasive"),
    )
    with_host = pages.select(
        F.col("page_id").cast("long"),
        "url",
        text_or_empty("html"),
        extract_host("url").alias("host"),
    )
    with_templates = Lookup(templates, ["host"]).attach(
        with_host, "left", spread_by="page_id"
    )
    schema = "page_id long, url string, text string, n_chars long, template_blocks long"
    return map_batches(with_templates, _extract_articles, schema)


def _hash_subtrees(sources: pa.Array) -> Columns:
    content_hashes, digests = [], []
    for page in map(Page, sources.to_pylist()):
        content_hashes.append(hash_text(Article(page).candidate_text()))
        digests.append([_WHOLE_PAGE, *{element.digest for element in page.elements}])
    return {"content": content_hashes, "digests": digests}


def _extract_articles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in slice_batches(batches, "html"):
        texts, removed_counts = [], []
        templates = (
            Lists.from_arrow(batch[name]).split() for name in ("recurring", "pervasive")
        )
        for html, recurring, pervasive in zip(
            batch["html"].to_pylist(), *templates, strict=True
        ):
            article = Article(Page(html))
            removed_counts.append(
                article.remove_template(
                    set(recurring.tolist()), set(pervasive.tolist())
                )
            )
            texts.append(article.text())
        stats = {
            "n_chars": [len(text) for text in texts],
            "template_blocks": removed_counts,
        }
        yield {"page_id": batch["page_id"], "url": batch["url"], "text": texts, **stats}
