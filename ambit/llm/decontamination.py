"""Detect benchmark contamination in documents using a prefix-filtered containment join on shingle sets.

Each window of a benchmark item is a set of word shingles, ordered by ascending corpus frequency.
A matching document must contain the whole set, so the prefix filter needs only one shingle: the rarest.
The corpus scan emits postings only for these prefix shingles. The postings are joined to the windows,
filtered by length and position, and verified word by word.

Windows shared by many items, such as a standard prompt, are deduplicated before the search. Their item
ids are joined back afterwards, once per matching document, and only when the caller needs them.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, posexplode

from ambit.functions.sql import aggregate, derive_columns
from ambit.llm.kernels.batches import cache_per_worker
from ambit.llm.kernels.shingles import (
    FILTER_SHIFTS,
    ShingleFilter,
    postings,
    shingle_counts,
    shingle_lists,
)
from ambit.llm.rows import DOCUMENT_KEY, pack_documents
from ambit.llm.text import lower_ascii, map_texts
from ambit.operators.joins import balanced_join
from ambit.operators.ordering import first_per_key
from ambit.sources.scratch import materialize
from ambit.sources.tables import union_all

# Maximum number of 8-byte slots in the Bloom filter sent to every task. Saturation only adds false positives to the join.
MAX_FILTER_SLOTS = 1 << 23

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_POSTINGS_TYPE = (
    "struct<n_words bigint, "
    "postings array<struct<shingle bigint, place bigint, n_before bigint, context array<binary>>>>"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Find the passages in each row of `docs` (doc_id, text) that match items in `benchmark` (item_id, text).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A window is
    any `window_words` consecutive words of an item, or the entire item if it is shorter. The output columns
    are doc_id, n_words, `n_hit` (the number of words covered by a matching window), `spans` (those words as
    zero-based inclusive ranges from `first` to `last`) and the sorted `item_ids` of the matching windows.

    Null or empty text has no words, so such items produce no windows. Duplicate items count once, and items
    with a null id still match but are omitted from `item_ids`. Duplicate documents each get the same result.
    `shingle_words` and ties in shingle frequency affect only performance.
    """
    windows = _build_windows(benchmark, window_words)
    scanned, matches = _scan(docs, windows, shingle_words)
    matches = materialize(matches)
    matched_items = balanced_join(
        matches.drop("span").distinct(), windows.drop("words").distinct(), ["window"]
    )
    matches_by_doc = aggregate(
        union_all([matches, matched_items]),
        ["key"],
        windows="collect_set(span)",
        item_ids="collect_set(item_id)",
    )
    coverage = derive_columns(
        scanned.select("key", "n_words").join(matches_by_doc, "key", "left"),
        covered="flatten(transform(windows, window -> sequence(window.first, window.last)))",
        hit="coalesce(sort_array(array_distinct(covered)), array())",
        first="filter(hit, (place, i) -> NOT get(hit, i - 1) <=> place - 1)",
        last="filter(hit, (place, i) -> NOT get(hit, i + 1) <=> place + 1)",
    )
    return coverage.selectExpr(
        "key.doc_id",
        "n_words",
        "bigint(size(hit)) AS n_hit",
        "arrays_zip(first, last) AS spans",
        "coalesce(sort_array(item_ids), array()) AS item_ids",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shingle_words: int = 3,
) -> DataFrame:
    """Return the rows of `docs` with no `find_contamination` matches, including rows with null or empty text."""
    _, matches = _scan(docs, _build_windows(benchmark, window_words), shingle_words)
    contaminated_keys = materialize(matches.select("key").distinct())
    return balanced_join(
        pack_documents(docs), contaminated_keys, ["key"], "left_anti"
    ).select("row.*")


def _scan(
    docs: DataFrame, windows: DataFrame, shingle_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return each document's `key` and `n_words`, and each window match as `key`, `window` and `span` (first, last)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    prefixes = materialize(
        _with_rarest_shingle(
            windows.drop("item_id").distinct(), docs.select("text"), shingle_words
        )
    )
    extents = aggregate(
        prefixes, ["width"], before="max(offset)", onward="max(size(words) - offset)"
    ).collect()
    context_sizes = {
        width: (lookbehind, lookahead) for width, lookbehind, lookahead in extents
    }
    scan_col = map_texts(
        partial(postings, wanted=_build_bloom_filter(prefixes), reach=context_sizes),
        _POSTINGS_TYPE,
    )
    scanned = materialize(
        docs.select(expr(DOCUMENT_KEY).alias("key"), scan_col.alias("s")).select(
            "key", "s.*"
        )
    )

    candidates = balanced_join(
        scanned.selectExpr("key", "n_words", "inline(postings)"), prefixes, ["shingle"]
    )
    within_bounds = candidates.filter(
        "size(words) <= n_words AND place - offset BETWEEN 0 AND n_words - size(words)"
    )
    verified = within_bounds.filter(
        "n_before >= offset AND slice(context, int(n_before - offset) + 1, size(words)) = CAST(words AS array<binary>)"
    )
    span_expr = "struct(place - offset AS first, place - offset + size(words) - 1 AS last) AS span"
    return scanned, verified.selectExpr("key", "window", span_expr)


def _build_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return one row per sliding window of each `item_id`, with its `words` and their hash in `window`."""
    if window_words < 1:
        raise ValueError("a window needs at least one word")
    items = benchmark.selectExpr(
        "item_id",
        f"regexp_extract_all({lower_ascii('text')}, r'{_WORD_PATTERN}', 0) AS item",
    )
    starts = f"explode(sequence(1, greatest(size(item) - {window_words} + 1, 1)))"
    windows = derive_columns(
        derive_columns(items.filter("size(item) > 0"), start=starts),
        words=f"slice(item, start, {window_words})",
    )
    return windows.selectExpr(
        "item_id",
        "words",
        "unhex(left(sha2(array_join(words, ' '), 256), 32)) AS window",
    )


def _with_rarest_shingle(
    windows: DataFrame, texts: DataFrame, shingle_words: int
) -> DataFrame:
    """Add each window's least frequent `shingle` across `texts`, with its `width` and `offset` in words."""
    with_text = derive_columns(
        windows,
        text="array_join(words, ' ')",
        width=f"least(size(words), {shingle_words})",
    )
    hashes = map_texts(
        partial(shingle_lists, shingle_words=shingle_words), "array<bigint>"
    )
    shingles = materialize(
        with_text.select(
            "window", "words", "width", posexplode(hashes).alias("offset", "shingle")
        )
    )
    partial_counts = texts.mapInArrow(
        partial(shingle_counts, wanted=_build_bloom_filter(shingles)),
        "shingle bigint, n bigint",
    )
    counts = materialize(aggregate(partial_counts, ["shingle"], n="sum(n)"))
    with_counts = balanced_join(shingles, counts, ["shingle"], "left")
    # Break ties by hash so that overlapping windows select the same shingle.
    return first_per_key(
        with_counts, ["window"], "struct(coalesce(n, 0), shingle, offset)"
    ).drop("n")


def _build_bloom_filter(shingles: DataFrame) -> Callable[[], ShingleFilter]:
    n_shingles, widths = shingles.selectExpr("count(*)", "collect_set(width)").first()
    slots = np.zeros(min(1 << n_shingles.bit_length(), MAX_FILTER_SLOTS), np.int64)
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftrightunsigned(shingle, {shift}) & 63))"
        for shift in FILTER_SHIFTS
    )
    slot_masks = aggregate(
        shingles, [f"shingle & {len(slots) - 1} AS slot"], bits=f"bit_or({mask_expr})"
    ).toArrow()
    slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
    return cache_per_worker(
        shingles.sparkSession, partial(ShingleFilter, slots.view(np.uint64), widths)
    )
