"""Extract the main text of web pages using a per-host consensus on the container path.

Scoring a page in isolation can pick a long comment thread over a short article. Sites render their
pages from a few templates, so the path that scores best on most pages also applies to the rest.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, explode_outer, expr

from tillhouse.functions import exprs
from tillhouse.llm.frames import staged, unpack_row_struct, pack_row_struct
from tillhouse.llm.page_blocks import Element, Page
from tillhouse.operators.joins import hot_keys, salted_join, skew_join

MAX_INLINE_PATHS = 16
"""Maximum number of host paths attached to each page row. The rest need a separate join."""

_HOST_EXPR = r"""nullif(regexp_extract(
    lower(cast(url AS string)), r'^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#:\s]*)'
), '')"""
_HTML_EXPR_TEMPLATE = "make_valid_utf8(coalesce(cast({} AS string), ''))"


def find_consensus_paths(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Find consensus paths per host. Each page votes for the tag-class path of its best container.

    Returns each `host` with the `paths` that have at least `min_votes`, ordered by descending vote
    count and then by name. Pages without a host or without text do not vote. Votes are aggregated
    before the shuffle, so a host of any size costs one row per path.
    """
    return _collect_paths_by_host(_rank_host_paths(pages, min_votes))


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Add the article `text`, its `path` and `by_consensus` to each page (`url`, `html`).

    Text is extracted from the highest-ranked consensus path present in the page, falling back to
    the page's best container. `paths` is the output of `find_consensus_paths`, computed from
    `pages` by default. Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are excluded. Blocks are separated by a blank line, and whitespace within a
    block is collapsed to a single space.

    Preserves all rows and overwrites columns of the same name. Null or empty pages yield empty
    text, and pages without a host are scored individually. Duplicate rows each count as a vote.
    """
    result_type = pa.struct(
        {"text": pa.string(), "path": pa.string(), "by_consensus": pa.bool_()}
    )

    @arrow_udf("text string, path string, by_consensus boolean")
    def extract_articles(batch: pa.Array, path_lists: pa.Array) -> pa.Array:
        pairs = zip(batch, path_lists.to_pylist(), strict=True)
        return pa.array(
            [
                _extract_article(Page(html.as_py()), host_paths or [])
                for html, host_paths in pairs
            ],
            result_type,
        )

    if paths is None:
        ranked_paths = staged(_rank_host_paths(pages))
    else:
        ranked_paths = staged(
            paths.selectExpr("host", "posexplode(paths) AS (place, path)")
        )
    inline_paths = _collect_paths_by_host(
        ranked_paths.filter(f"place < {MAX_INLINE_PATHS}")
    )
    fallback_paths = ranked_paths.filter(f"place >= {MAX_INLINE_PATHS}")
    # Give pages without a host a synthetic join key to avoid skewing a single task.
    keys = exprs(
        host=f"coalesce({_HOST_EXPR}, '/' || xxhash64(url, html))",
        lot="xxhash64(url, html)",
    )
    df = pack_row_struct(pages, *keys)
    df = salted_join(df, inline_paths, "host", hot_keys(df, "host"), "lot", "left")
    if not fallback_paths.isEmpty():
        df = _append_fallback_path(df, fallback_paths)
    extracted = df.select(
        "row",
        extract_articles(expr(_HTML_EXPR_TEMPLATE.format("row.html")), "paths").alias(
            "found"
        ),
    )
    return unpack_row_struct(
        extracted,
        text="found.text",
        path="found.path",
        by_consensus="found.by_consensus",
    )


def _rank_host_paths(pages: DataFrame, min_votes: int = 2) -> DataFrame:
    """Return one row per `host` and consensus `path`, with its zero-based rank in `place`."""

    @arrow_udf("string")
    def find_best_path(batch: pa.Array) -> pa.Array:
        best_containers = (Page(html.as_py()).best() for html in batch)
        return pa.array(
            [e.path() if e.score else None for e in best_containers], pa.string()
        )

    host_pages = pages.selectExpr(
        f"{_HOST_EXPR} AS host", f"{_HTML_EXPR_TEMPLATE.format('html')} AS html"
    ).dropna()
    rank_expr = "row_number() OVER (PARTITION BY host ORDER BY votes DESC, path) - 1"
    return (
        host_pages.groupBy("host", find_best_path("html").alias("path"))
        .agg(*exprs(votes="count(*)"))
        .selectExpr("host", "path", "if(path IS NULL, 0, votes) AS votes")
        .filter(f"votes >= {max(min_votes, 1)}")
        .selectExpr("host", "path", f"{rank_expr} AS place")
    )


def _collect_paths_by_host(ranked_paths: DataFrame) -> DataFrame:
    sorted_paths_expr = "array_sort(collect_list(struct(place, path))).path"
    return ranked_paths.groupBy("host").agg(*exprs(paths=sorted_paths_expr))


def _append_fallback_path(df: DataFrame, fallback_paths: DataFrame) -> DataFrame:
    """Append to each page's `paths` its host's highest-ranked fallback path present in the page."""

    @arrow_udf("array<string>")
    def get_candidate_paths(batch: pa.Array) -> pa.Array:
        path_lists = [
            list(_get_candidate_containers(Page(html.as_py()))) for html in batch
        ]
        return pa.array(path_lists, pa.list_(pa.string()))

    candidates = df.filter(f"size(paths) = {MAX_INLINE_PATHS}").select(
        "host",
        "lot",
        explode_outer(
            get_candidate_paths(expr(_HTML_EXPR_TEMPLATE.format("row.html")))
        ).alias("path"),
    )
    best_fallbacks = staged(
        skew_join(candidates, fallback_paths, ["host", "path"])
        .groupBy("host", "lot")
        .agg(*exprs(further="min_by(path, place)"))
    )
    paths = expr("if(further IS NULL, paths, array_append(paths, further))")
    return skew_join(df, best_fallbacks, ["host", "lot"], "left").withColumn(
        "paths", paths
    )


def _get_candidate_containers(page: Page) -> dict[str, list[Element]]:
    """Return the containers eligible for consensus selection, grouped by path."""
    by_path = {}
    for container in page.containers():
        by_path.setdefault(container.path(), []).append(container)
    # The body path matches every page, so it must not override a page-specific layout.
    if page.best().path() != "/":
        by_path.pop("/", None)
    return by_path


def _extract_article(page: Page, consensus_paths: list[str]) -> tuple[str, str, bool]:
    by_path = _get_candidate_containers(page) if consensus_paths else {}
    for path in consensus_paths:
        if path in by_path:
            return page.text(by_path[path]), path, True
    best_container = page.best()
    return page.text([best_container]), best_container.path(), False
