"""Extract the main text of web pages by removing markup and per-host boilerplate.

Each page is tokenized into one token per sentence, heading or menu item. A host's token streams are
concatenated, and a suffix array finds long runs shared by distinct pages, including runs that start or
end mid-paragraph. Matching uses only hashes, never the text itself.
Hosts too large for one suffix array are sharded, and Spark sums the per-shard counts, so sharding
does not change the result.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from ambit.functions.sql import aggregate, derive_columns
from ambit.llm.kernels.main_text import drafts, main_texts, token_streams
from ambit.llm.kernels.suffix_array import repeated_runs
from ambit.llm.text import map_texts, url_host
from ambit.operators.joins import balanced_join, default_partition_count
from ambit.sources.scratch import materialize, materialize_with_cleanup

# Keep shards small enough to fit in memory and to give every task several of them.
TOKENS_PER_SHARD = 100_000
SHARDS_PER_TASK = 2

_PAGE_KEY = "struct(bigint(page_id) AS page_id, xxhash64(url, html) AS digest)"
_KEY_FIELD = "key struct<page_id bigint, digest bigint>"
_STREAM_SCHEMA = f"{_KEY_FIELD}, host long, content long, tokens array<long>, sizes array<int>, in_question array<boolean>"
_DRAFT_SCHEMA = "blocks array<string>, linked array<int>, regions array<struct<role string, start int, stop int>>"
_RUN_SCHEMA = f"{_KEY_FIELD}, host_pages long, first long, end long, n_pages long, vote long, digest long"


def extract_main_text(
    pages: DataFrame,
    min_run_chars: int = 24,
    template_share: float = 0.5,
    min_template_pages: int = 5,
    shard_tokens: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Return page_id, url and the extracted `text` for each row of `pages` (page_id, url, html).

    The text consists of the article's blocks in page order, separated by blank lines, with character
    references decoded and whitespace collapsed. Scripts, styles and elements marked up as menus, headers,
    footers, sidebars, notices, ads, forms or comments are removed. Runs of at least `min_run_chars`
    characters that repeat within a host are also removed: around a page's unique text if they occur on any
    other page, and inside an article if they are part of the host's template, meaning they occur on
    `template_share` of its pages and on at least `min_template_pages`. The rest of a paragraph containing
    such a run is kept. All thresholds are inclusive.

    Pages with identical content are counted once, so duplicate pages and rows all keep their text. Null or
    empty HTML produces an empty string. If the URL is null or has no host, only the page's markup is used.
    `shard_tokens` controls partitioning and does not affect the result.
    """
    if min_run_chars < 1:
        raise ValueError("min_run_chars must be at least 1")
    keyed_pages = pages.selectExpr(f"{_PAGE_KEY} AS key", "url", "html")
    repeats = materialize_with_cleanup(
        partial(host_repeats, keyed_pages, min_run_chars, shard_tokens)
    )
    # Re-parse pages instead of storing them. Do it before the join to avoid shuffling markup and boilerplate.
    page_drafts = keyed_pages.select(
        "key", "url", map_texts(drafts, _DRAFT_SCHEMA, "html").alias("draft")
    )
    joined = balanced_join(page_drafts, repeats, ["key"], "left")
    drafts_with_runs = joined.select(
        "key.page_id", "url", "draft", "host_pages", "runs"
    )
    extract = partial(
        main_texts, template_share=template_share, min_template_pages=min_template_pages
    )
    return drafts_with_runs.mapInArrow(
        extract, "page_id bigint, url string, text string"
    )


def host_repeats(pages: DataFrame, min_run_chars: int, shard_tokens: int) -> DataFrame:
    """Return `host_pages` (the host's distinct page count) and `runs` for each page (key, url, html) with repeats.

    `runs` is a flat array of triples: start phrase index, exclusive end index, and distinct page count.
    The indices count only candidate phrases, i.e. those not already excluded by the markup.
    """
    runs = materialize_with_cleanup(
        partial(_find_runs_by_shard, pages, min_run_chars, shard_tokens)
    )
    sharded_runs = runs.filter("digest IS NOT NULL").drop("n_pages")
    page_counts = materialize(
        aggregate(sharded_runs, ["digest"], n_pages="sum(vote)").filter("n_pages > 1")
    )
    runs_with_counts = balanced_join(
        sharded_runs.filter("first < end"), page_counts, ["digest"]
    )
    return _merge_runs(runs.filter("digest IS NULL").unionByName(runs_with_counts))


def _merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each page's adjacent or overlapping runs that have the same page count. Assumes runs are not nested."""

    def build_boundary_expr(left: str, right: str) -> str:
        return f"({left}.n_pages = {right}.n_pages AND {left}.end >= {right}.first) IS NOT TRUE"

    pages = derive_columns(
        aggregate(
            runs,
            ["key", "host_pages"],
            ordered="sort_array(collect_set(struct(n_pages, first, end)))",
        ),
        opening=f"filter(ordered, (run, i) -> {build_boundary_expr('get(ordered, i - 1)', 'run')})",
        closing=f"filter(ordered, (run, i) -> {build_boundary_expr('run', 'get(ordered, i + 1)')})",
        runs="flatten(zip_with(opening, closing, (a, b) -> array(a.first, b.end, a.n_pages)))",
    )
    return pages.select("key", "host_pages", "runs")


def _find_runs_by_shard(
    pages: DataFrame, min_run_chars: int, shard_tokens: int
) -> DataFrame:
    with_host = (
        derive_columns(pages, name=url_host("url"))
        .filter("name != ''")
        .selectExpr("key", "xxhash64(name) AS host", "html")
    )
    streams = materialize(
        derive_columns(
            with_host.mapInArrow(token_streams, _STREAM_SCHEMA),
            row="monotonically_increasing_id()",
        )
    )
    sharded = _assign_shards(streams, shard_tokens).repartition(
        default_partition_count(pages.sparkSession), "shard"
    )
    return sharded.sortWithinPartitions("shard").mapInArrow(
        partial(repeated_runs, min_run_chars=min_run_chars), _RUN_SCHEMA
    )


def _assign_shards(streams: DataFrame, shard_tokens: int) -> DataFrame:
    """Distribute rows evenly across their host's shards. Among rows with the same content, only the first is `counted`."""
    dedup_keys = ["host", "content"]
    content_stats = materialize(
        aggregate(
            streams,
            dedup_keys,
            first="min(struct(key, row)).row",
            n_rows="count(*)",
            n_tokens="sum(size(sizes) + 1)",
        )
    )
    n_tokens = content_stats.selectExpr("coalesce(sum(n_tokens), 0)").first()[0]
    shard_tokens = min(
        shard_tokens,
        n_tokens // (SHARDS_PER_TASK * default_partition_count(streams.sparkSession))
        + 1,
    )
    host_stats = aggregate(
        content_stats,
        ["host"],
        host_pages="count(*)",
        n_shards=f"ceil(sum(n_tokens) / {shard_tokens})",
    )
    joined = balanced_join(streams, materialize(host_stats), ["host"])
    return balanced_join(
        joined,
        content_stats.filter("n_rows > 1").select(*dedup_keys, "first"),
        dedup_keys,
        "left",
    ).selectExpr(
        "xxhash64(host, pmod(xxhash64(row), n_shards)) AS shard",
        "key",
        "host_pages",
        "coalesce(row = first, true) AS counted",
        "n_shards > 1 AS divided",
        "tokens",
        "sizes",
        "in_question",
    )
