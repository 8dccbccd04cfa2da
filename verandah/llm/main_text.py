"""Extract the main text of web pages using per-host consensus on DOM paths.

Scoring a page in isolation is unreliable, e.g. when the comments are longer than the article.
Instead, each page votes for the path of its top-scoring container. A path reaches consensus if most
of the host's pages that contain it vote for it, which allows one consensus path per site template.
A second pass extracts each page's text from the highest-ranked consensus path it contains. Nested
containers whose text barely varies between articles are dropped as boilerplate, regardless of name.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verandah.llm.batches import map_rows
from verandah.llm.containers import Page
from verandah.llm.inputs import utf8
from verandah.llm.urls import url_host
from verandah.operators.joins import enrich
from verandah.sources.scratch import materialize_as_table


def find_consensus_paths(
    pages: DataFrame, min_votes: int = 2, min_share: float = 0.01, min_reuse: int = 3
) -> DataFrame:
    """Return hashes of each `host`'s consensus `paths` (best first) and boilerplate (`fixtures`).

    A consensus path needs `min_votes` votes and `min_share` of the host's total, which bounds the
    number of paths. Ties are broken by vote count. A boilerplate path must appear on the same share
    of pages and average at least `min_reuse` distinct articles per distinct text. Pages with no
    host or no prose do not vote.
    """

    def emit_votes(host: str, html: bytes) -> Iterator[tuple]:
        page = Page(html.decode(errors="replace"))
        if (best := page.best_path()) is not None:
            digests = page.digests()
            yield from (
                (host, path, path == best, digests[path], digests[best])
                for path in digests
            )

    with_host = pages.select(url_host("url").alias("host"), utf8("html")).filter(
        "host != ''"
    )
    is_boilerplate = min_reuse * F.approx_count_distinct(
        "text"
    ) <= F.approx_count_distinct("article")
    path_stats = materialize_as_table(
        map_rows(
            with_host,
            emit_votes,
            "host string, path long, chosen boolean, text long, article long",
        )
        .groupBy("host", "path")
        .agg(
            F.count_if("chosen").alias("votes"),
            F.count("*").alias("pages"),
            is_boilerplate.alias("is_fixture"),
        )
        .filter("votes > 0 OR is_fixture")
    )
    host_totals = path_stats.groupBy("host").agg(F.sum("votes").alias("turnout"))
    votes = F.col("votes")
    n_pages = F.col("pages")
    min_support = min_share * F.col("turnout")
    has_consensus = (
        (votes >= min_votes) & (votes >= min_support) & (2 * votes > n_pages)
    )
    is_common_boilerplate = F.col("is_fixture") & (n_pages >= min_support)
    scored_paths = F.collect_list(
        F.when(has_consensus, F.struct(votes / n_pages, votes, "path"))
    )
    return (
        enrich(path_stats, host_totals, ["host"])
        .groupBy("host")
        .agg(
            F.sort_array(scored_paths, asc=False)["path"].alias("paths"),
            F.collect_list(F.when(is_common_boilerplate, F.col("path"))).alias(
                "fixtures"
            ),
        )
    )


def extract(pages: DataFrame, consensus: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url`, `text`, `container` and `by_consensus` for every input row.

    Rows with null or duplicate ids are retained. `consensus` defaults to
    `find_consensus_paths(pages)`. A page with none of its host's consensus paths falls back to its
    own top-scoring container. Character references are decoded, whitespace within a block is
    collapsed, and blocks are joined with newlines. Null, empty and boilerplate-only pages produce
    empty text.
    """

    def extract_page(
        page_id: int, url: str, html: bytes, paths: list, boilerplate: list
    ) -> list[tuple]:
        page = Page(html.decode(errors="replace"))
        consensus_path = next(
            (path for path in paths or () if path in page.paths), None
        )
        path = page.best_path() if consensus_path is None else consensus_path
        if path is None:
            return [(page_id, url, "", None, False)]
        text = page.text(path, without=set(boilerplate or ()))
        return [(page_id, url, text, page.describe(path), consensus_path is not None)]

    with_host = pages.select(
        "page_id", "url", utf8("html"), url_host("url").alias("host")
    )
    with_paths = enrich(
        with_host,
        find_consensus_paths(pages) if consensus is None else consensus,
        ["host"],
    )
    schema = (
        "page_id long, url string, text string, container string, by_consensus boolean"
    )
    return map_rows(
        with_paths.select("page_id", "url", "html", "paths", "fixtures"),
        extract_page,
        schema,
    )
