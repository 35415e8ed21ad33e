"""Identify a page's article text from its markup and the frequency of each phrase across its host."""

from __future__ import annotations

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate, batched, chain, compress, repeat
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from xxhash import xxh3_64_intdigest

from ambit.llm.kernels.batches import split_batches
from ambit.llm.kernels.markup import Page, PageParser
from ambit.llm.kernels.words import decode_texts

# Allow for a line or two of unique text outside the article, so that it cannot outweigh a very short article.
STRAY_CHARS = 200
# Delimiters that end a sentence or an inline list item.
PHRASE_ENDS = (". ", "! ", "? ", "| ", "· ", "• ", "。", "！", "？")

_REGION_TYPE = pa.struct({"role": pa.string(), "start": pa.int32(), "stop": pa.int32()})
_DRAFT_TYPE = pa.struct(
    {
        "blocks": pa.list_(pa.string()),
        "linked": pa.list_(pa.int32()),
        "regions": pa.list_(_REGION_TYPE),
    }
)


def phrases(block: str) -> list[str]:
    """Split a block into sentences and list items, keeping the delimiters. The block must not contain newlines."""
    for delimiter in PHRASE_ENDS:
        block = block.replace(delimiter, f"{delimiter}\n")
    return list(filter(None, block.split("\n")))


def _outermost_regions(regions: Iterable[range]) -> list[range]:
    """Return the regions not nested in any other, which keeps later work linear in page length despite deep nesting."""
    outermost = []
    for region in sorted(regions, key=lambda region: (region.start, -region.stop)):
        if not outermost or region.start >= outermost[-1].stop:
            outermost.append(region)
    return outermost


def _covered_blocks(regions: Iterable[range]) -> set[int]:
    return set().union(*_outermost_regions(regions))


def _make_range_sum(values: Iterable[float]) -> Callable[[range], float]:
    """Return a function that sums the values over any range of blocks in constant time."""
    prefix_sums = [0, *accumulate(values)]
    return lambda region: prefix_sums[region.stop] - prefix_sums[region.start]


def candidates(page: Page) -> tuple[set[int], bool]:
    """Return the indices of blocks not excluded by the markup, and whether they are explicitly marked as the article."""
    regions = page.regions
    page_range = range(len(page.blocks))
    titles = _covered_blocks(regions["title"])
    marked_blocks = _covered_blocks(regions["article"] + regions["main"])
    anchors = titles | {main.start for main in regions["main"]}
    count_chars = _make_range_sum(
        len(block) - link_chars for block, link_chars in zip(page.blocks, page.linked)
    )
    count_anchors = _make_range_sum(index in anchors for index in page_range)

    # A nested article may be a user comment. A suspect region is not boilerplate if it wraps the title and most of the text.
    suspects = [
        *regions["suspect"],
        *(set(regions["article"]) - set(_outermost_regions(regions["article"]))),
    ]
    excluded = (
        region
        for region in suspects
        if not (
            count_anchors(region) and 2 * count_chars(region) > count_chars(page_range)
        )
    )
    boilerplate = _covered_blocks([*regions["furniture"], *excluded]) | (
        _covered_blocks(regions["header"]) - marked_blocks
    )
    for role in ("article", "main"):
        if scopes := [
            scope
            for region in _outermost_regions(regions[role])
            if (scope := set(region) - boilerplate)
        ]:
            # If one article contains the page title, treat those without a title as teasers or comments.
            titled_scopes = [scope for scope in scopes if scope & titles]
            return (
                set().union(*(titled_scopes or [*scopes, titles - boilerplate])),
                role == "article",
            )
    return set(page_range) - boilerplate, False


class PageDraft(NamedTuple):
    """A page after markup-based filtering, with non-candidate `blocks` replaced by empty strings.

    If the markup does not identify an article, `linked` and `regions` (role, start, stop) are used to locate it.
    """

    blocks: list[str]
    linked: list[int] | None
    regions: list[dict] | None


def build_draft(page: Page) -> PageDraft:
    candidate_indices, is_marked_article = candidates(page)
    blocks = [
        block if index in candidate_indices else ""
        for index, block in enumerate(page.blocks)
    ]
    if is_marked_article:
        return PageDraft(blocks, None, None)
    spans = (
        (role, region)
        for role in ("title", "container", "content")
        for region in page.regions[role]
    )
    return PageDraft(
        blocks,
        page.linked,
        [
            {"role": role, "start": span.start, "stop": span.stop}
            for role, span in spans
        ],
    )


def select_article_blocks(
    page: PageDraft, runs: Iterable[tuple[int, int, int]], template_threshold: float
) -> list[str]:
    """Return the article's text blocks. Each of the `runs` (start, end, n) is a phrase range found on n distinct pages.

    A phrase counts as repeated only if it occurs on more pages than most of the page's own text, so that
    near-duplicate pages keep their content. Repeated phrases on at least `template_threshold` pages are removed.
    If the markup does not identify an article, it spans the first to the last block from `_find_core_blocks`. For that
    step, a block takes the lowest page count of its phrases, or the highest if most of its text was removed.
    """
    phrase_counts = _phrases_with_page_counts(page.blocks, runs)
    weighted_counts = [
        [(n, len(phrase) * (1 - link_chars / len(block)) / n) for phrase, n in parts]
        for parts, block, link_chars in zip(
            phrase_counts, page.blocks, page.linked or repeat(0)
        )
    ]
    n_copies = _weighted_median(chain.from_iterable(weighted_counts))
    cleaned_blocks = [
        "".join(
            phrase for phrase, n in parts if n <= n_copies or n < template_threshold
        ).strip()
        for parts in phrase_counts
    ]
    if page.regions is not None:
        prose_page_counts = {}
        for index, (text, block, link_chars) in enumerate(
            zip(cleaned_blocks, page.blocks, page.linked)
        ):
            if text and 2 * link_chars <= len(block):
                agg_fn = min if 2 * len(text) >= len(block) else max
                prose_page_counts[index] = max(
                    agg_fn(n for _, n in phrase_counts[index]), n_copies
                )
        core_indices = _find_core_blocks(
            page,
            [sum(weight for _, weight in parts) for parts in weighted_counts],
            prose_page_counts,
            n_copies,
        )
        cleaned_blocks = (
            cleaned_blocks[core_indices[0] : core_indices[-1] + 1]
            if core_indices
            else []
        )
    return list(filter(None, cleaned_blocks))


def _phrases_with_page_counts(
    blocks: list[str], runs: Iterable[tuple[int, int, int]]
) -> list[list[tuple[str, int]]]:
    """Split each block into phrases and pair each phrase with the highest page count of any run covering it."""
    block_phrases = list(map(phrases, blocks))
    page_counts = [1] * sum(map(len, block_phrases))
    for start, end, n in sorted(runs, key=itemgetter(2)):
        page_counts[start:end] = [n] * (end - start)
    counts_iter = iter(page_counts)
    return [list(zip(parts, counts_iter)) for parts in block_phrases]


def _weighted_median(weighted_values: Iterable[tuple[int, float]]) -> int:
    sorted_values = sorted(weighted_values, key=itemgetter(0))
    cumulative_weights = list(accumulate(map(itemgetter(1), sorted_values)))
    return (
        sorted_values[bisect_left(cumulative_weights, cumulative_weights[-1] / 2)][0]
        if sorted_values
        else 1
    )


def _find_core_blocks(
    page: PageDraft,
    block_weights: list[float],
    page_counts: dict[int, int],
    n_copies: int,
) -> list[int]:
    """Return the indices of high-confidence article blocks, given the `page_counts` of prose blocks by index.

    The article is in the smallest element containing the least repeated title followed by a third of the page's
    own text. Without a title, it is in the smallest content element containing most of that text. An element that
    starts with the title is treated as the article itself. In any other element, only the unique blocks qualify.
    """
    page_range = range(len(page.blocks))
    sum_weights = _make_range_sum(block_weights)
    regions = defaultdict(list)
    for region in page.regions:
        regions[region["role"]].append(range(region["start"], region["stop"]))
    if title := min(
        (t for t in regions["title"] if t.start in page_counts),
        key=lambda t: page_counts[t.start],
        default=None,
    ):
        enclosing_regions = (
            region
            for region in regions["container"] + regions["content"]
            if title.start in region
        )
        weight_threshold = max(sum_weights(page_range) - STRAY_CHARS, 0) / 3
        eligible_regions = (
            region
            for region in enclosing_regions
            if sum_weights(range(title.stop, region.stop)) > weight_threshold
        )
    else:
        eligible_regions = (
            region
            for region in regions["content"]
            if region[1:] and 2 * sum_weights(region) > sum_weights(page_range)
        )
    element = min(eligible_regions, key=len, default=page_range)
    is_article = title and element.start == title.start and element != page_range
    return [
        index
        for index, n in page_counts.items()
        if index in element and (is_article or n == n_copies)
    ]


def token_streams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tokenize rows (key, host, html), replacing `html` with per-phrase tokens and sizes and a content hash.

    Tokens are phrase hashes seeded with the host hash, so pages from different hosts share no tokens.
    `in_question` flags the phrases in blocks selected by `candidates`. Only these contribute to the content hash.
    """
    parser = PageParser()
    for batch in split_batches(batches, "html"):
        content_hashes = []
        tokens = []
        sizes = []
        candidate_masks = []
        for host_hash, html in zip(
            batch["host"].to_numpy().view("uint64").tolist(),
            decode_texts(batch["html"]),
        ):
            page = parser.parse(html)
            block_phrases, (candidate_indices, _) = list(
                map(phrases, page.blocks)
            ), candidates(page)
            page_phrases = list(map(str.strip, chain.from_iterable(block_phrases)))
            tokens.append(
                [
                    xxh3_64_intdigest(phrase.encode(), host_hash) >> 1
                    for phrase in page_phrases
                ]
            )
            sizes.append(list(map(len, page_phrases)))
            candidate_masks.append(
                [
                    index in candidate_indices
                    for index, parts in enumerate(block_phrases)
                    for _ in parts
                ]
            )
            content_hashes.append(
                hash(tuple(compress(tokens[-1], candidate_masks[-1])))
            )
        yield pa.record_batch(
            {
                "key": batch["key"],
                "host": batch["host"],
                "content": pa.array(content_hashes, pa.int64()),
                "tokens": pa.array(tokens, pa.list_(pa.int64())),
                "sizes": pa.array(sizes, pa.list_(pa.int32())),
                "in_question": pa.array(candidate_masks, pa.list_(pa.bool_())),
            }
        )


def drafts(html: pa.Array) -> pa.Array:
    parser = PageParser()
    return pa.array(
        [build_draft(parser.parse(source))._asdict() for source in decode_texts(html)],
        _DRAFT_TYPE,
    )


def main_texts(
    batches: Iterator[pa.RecordBatch], template_share: float, min_template_pages: int
) -> Iterator[pa.RecordBatch]:
    """Map (page_id, url, draft, host_pages, runs) to (page_id, url, text). The last two inputs are null without repeats."""
    for batch in batches:
        texts = []
        for draft, host_pages, runs in zip(
            batch["draft"], batch["host_pages"].to_pylist(), batch["runs"]
        ):
            template_threshold = max(
                min_template_pages, template_share * (host_pages or 0)
            )
            blocks = select_article_blocks(
                PageDraft(**draft.as_py()),
                batched(runs.as_py() or (), 3),
                template_threshold,
            )
            texts.append("\n\n".join(blocks))
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )
