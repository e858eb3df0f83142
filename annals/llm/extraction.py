"""Extract the main text of web pages using container paths learned per host.

Each page scores its containers and votes for the highest-scoring path. Spark aggregates the votes
per host, then each page is parsed again and its text extracted from its best-supported path. A
page whose comments or notices outscore its article therefore still uses the same path as similar
pages on that host.

Pages are never grouped by host. Votes are partially aggregated before the shuffle, and each
selected path is a separate row, so a host can have any number of content paths.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    inline,
    lit,
    lower,
    nullif,
    regexp_extract,
    sha2,
    struct,
    unhex,
)

from annals.llm.batches import map_text_batches
from annals.llm.markup import Container, Page, parse_page
from annals.llm.rows import as_text, get_unused_column_name
from annals.operators.joins import prepare_lookup_table
from annals.runtime.scratch import materialize

MIN_SUPPORT = 0.25
# Fraction of its children's scores that a plain wrapper element inherits.
_DEPTH_DECAY = 0.5
# A container with a link density above this threshold is treated as a menu.
_MENU_LINK_DENSITY = 0.8
_PATH_VOTES_TYPE = pa.list_(
    pa.struct({"path": pa.string(), "vote": pa.float64(), "content": pa.int64()})
)


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL, or null if it has none."""
    host = regexp_extract(
        url, r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1
    )
    return nullif(lower(host), lit(""))


def find_content_paths(pages: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Return one row per ``host`` and content ``path``, with its ``support`` across all pages.

    Support is a path's total votes / (pages containing the path + 1), so each of a host's templates
    can have its own content path. Votes are deduplicated by text, which limits the influence of
    duplicate pages and of notices repeated on every page. A page containing none of its host's
    content paths falls back to its own scores.
    """
    return _select_content_paths(_collect_path_votes(pages), min_support)


def extract_main_text(
    pages: DataFrame, content_paths: DataFrame | None = None
) -> DataFrame:
    """Add or replace the ``text`` column with the main text of each full ``html`` document.

    ``content_paths`` is the output of ``find_content_paths``, computed from ``pages`` by default.
    Blocks are joined with a single space, with character references decoded and whitespace
    collapsed. Pages that are null, empty or have no article yield an empty string. A page without a
    host uses its own scores, with ties going to the earlier container. Duplicate rows are preserved.
    """

    def extract_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for htmls, paths in batches:
            pairs = zip(htmls, paths.to_pylist())
            texts = [
                _extract_page_text(parse_page(html.as_py()), path)
                for html, path in pairs
            ]
            yield pa.array(texts, pa.string())

    votes = materialize(_collect_path_votes(pages), "ballots")
    overrides = _find_path_overrides(
        votes,
        (
            _select_content_paths(votes, MIN_SUPPORT)
            if content_paths is None
            else content_paths
        ),
    )
    temp_col = get_unused_column_name(pages)
    overrides = prepare_lookup_table(
        overrides.select(struct("*").alias(temp_col)), "overruled-pages"
    )
    extract_udf = arrow_udf(extract_batches, "string").asNondeterministic()
    text = extract_udf(as_text("html"), col(temp_col)["path"])
    join_condition = [
        extract_host("url") == col(temp_col)["host"],
        _hash_html() == col(temp_col)["html_key"],
    ]
    return (
        pages.join(overrides, join_condition, "left")
        .withColumn("text", text)
        .drop(temp_col)
    )


def _collect_path_votes(pages: DataFrame) -> DataFrame:
    """Return ``host``, ``html_key`` and path votes (``ballot``) for each page that has a host."""

    def compute_votes(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_page_votes(parse_page(html)) for html in htmls.to_pylist()],
            _PATH_VOTES_TYPE,
        )

    votes = map_text_batches(
        compute_votes, "html", "array<struct<path string, vote double, content bigint>>"
    )
    pages_with_host = pages.select(extract_host("url").alias("host"), "html").filter(
        "host IS NOT NULL"
    )
    return pages_with_host.select(
        "host", _hash_html().alias("html_key"), votes.alias("ballot")
    )


def _select_content_paths(votes: DataFrame, min_support: float) -> DataFrame:
    return (
        votes.select("host", inline("ballot"))
        .groupBy("host", "path", "content")
        .agg(
            F.max("vote").cast("decimal(7, 6)").alias("vote"), count("*").alias("pages")
        )
        .groupBy("host", "path")
        .agg((F.sum("vote") / (F.sum("pages") + 1)).alias("support"))
        .filter(col("support") >= min_support)
    )


def _find_path_overrides(votes: DataFrame, content_paths: DataFrame) -> DataFrame:
    """Return each distinct page's best-supported ``path`` if it differs from its top-scoring one.

    Other pages need no row. As long as there are few overrides, joining them shuffles no pages.
    """
    return (
        votes.withColumn("own", col("ballot")[0]["path"])
        .select("host", "html_key", "own", explode("ballot.path").alias("path"))
        .join(prepare_lookup_table(content_paths, "host-paths"), ["host", "path"])
        .groupBy("host", "html_key", "own")
        .agg(F.min(struct(-col("support"), "path"))["path"].alias("path"))
        .filter("path <> own")
        .drop("own")
    )


def _hash_html() -> Column:
    return unhex(sha2(as_text("html"), 256))


def _compute_page_votes(page: Page) -> list[tuple[str, float, int]]:
    """Return every path in the page with its vote and, if it received one, a hash of its text.

    The top-scoring path comes first and gets a full vote. The best path outside its ancestors and
    descendants gets a fractional vote proportional to its score.
    """
    scores = _score_paths(page)
    best_path = max(scores, key=scores.get)
    related = _find_containers_under(page, best_path)
    for container in reversed(page.containers):
        if container in related:
            related.add(container.parent)
    unrelated_paths = [
        container.path for container in page.containers if container not in related
    ]
    voted_paths = {best_path, max(unrelated_paths, key=scores.get, default=best_path)}
    return [
        (
            (
                ">".join(path),
                score / scores[best_path],
                xxhash.xxh32_intdigest(_extract_path_text(page, path).encode()),
            )
            if score and path in voted_paths
            else (">".join(path), 0.0, 0)
        )
        for path, score in sorted(scores.items(), key=lambda item: item[0] != best_path)
    ]


def _extract_page_text(page: Page, override_path: str | None) -> str:
    scores = _score_paths(page)
    path_lookup = {">".join(path): path for path in scores}
    return _extract_path_text(
        page,
        (
            max(scores, key=scores.get)
            if override_path is None
            else path_lookup[override_path]
        ),
    )


def _score_paths(page: Page) -> dict[tuple[str, ...], float]:
    """Score each path, in document order, by its non-link text length, decayed by depth.

    No decay is applied at an article or at a non-root element containing the headline.
    """
    scores = dict.fromkeys((container.path for container in page.containers), 0.0)
    child_scores = Counter()
    for container in reversed(page.containers):
        skip_decay = container.tag == "article" or (
            container.has_headline and container.parent
        )
        score = container.chars - container.link_chars
        score += child_scores[container] * (1 if skip_decay else _DEPTH_DECAY)
        scores[container.path] += score
        child_scores[container.parent] += score
    return scores


def _extract_path_text(page: Page, path: tuple[str, ...]) -> str:
    """Concatenate the text blocks under a path, excluding nested menus."""
    chars, link_chars = Counter(), Counter()
    for container in reversed(page.containers):
        for totals, direct_count in (
            (chars, container.chars),
            (link_chars, container.link_chars),
        ):
            totals[container] += direct_count
            totals[container.parent] += totals[container]
    subtree = _find_containers_under(page, path)
    return " ".join(
        text
        for container, text in page.blocks
        if container in subtree
        and (
            container.path == path
            or link_chars[container] <= _MENU_LINK_DENSITY * chars[container]
        )
    )


def _find_containers_under(page: Page, path: tuple[str, ...]) -> set[Container]:
    subtree = set()
    for container in page.containers:
        if container.path == path or container.parent in subtree:
            subtree.add(container)
    return subtree
