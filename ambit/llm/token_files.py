"""Parquet storage for token ids, laid out for random access by document or token range during training."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast

from ambit.functions.sql import aggregate, derive_columns
from ambit.llm.kernels.batches import cache_per_worker
from ambit.llm.kernels.token_ids import Encoder, checksums, shard_rows
from ambit.operators.ordering import prefix_sum_sql

FILE_SCHEMA = (
    "doc_id bigint, shard int, shard_start bigint, shard_end bigint, ids array<int>"
)


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet encoding and sizing options for token files.

    `dictionary` packs each id into as few bits as a row group's vocabulary needs; `delta` stores
    differences. The sorted columns are always delta-encoded. Every row group and page has min/max
    statistics, so their sizes determine how much data a selective read can skip.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 32 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256
    compression: str = "zstd"

    def writer_options(self) -> dict[str, object]:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"the encoding must be dictionary or delta, not {self.encoding!r}"
            )
        return {
            "compression": self.compression,
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.dictionary.page.size": 4 << 20,
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
        }


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> None:
    """Tokenize `docs` (doc_id, text) into the new directory `path`, one row of ids ending in `end_id` per document.

    `tokenizer_path` points to a `tokenizers` JSON file. Each output file is one shard of consecutive
    documents sorted by `doc_id`, and records each document's start and end offsets within the shard.

    A null or empty text is encoded as just `end_id`. Null ids sort first. Rows that share an id are all
    written, ordered by text hash.
    """
    get_encoder = cache_per_worker(
        docs.sparkSession,
        partial(Encoder, Path(tokenizer_path).read_text(encoding="utf-8")),
    )
    keyed_docs = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS digest", "text"
    )
    sorted_docs = keyed_docs.repartitionByRange(
        "doc_id", "digest"
    ).sortWithinPartitions("doc_id", "digest")
    tokenized_docs = sorted_docs.mapInArrow(
        partial(shard_rows, encoder=get_encoder, end_id=end_id), FILE_SCHEMA
    )
    tokenized_docs.write.options(**layout.writer_options()).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's doc_id, `start` (its global token offset), n_tokens and `ids`.

    Filtering on `doc_id` skips row groups and pages, and no token data is read unless `ids` is selected.
    """
    df = spark.read.schema(FILE_SCHEMA).parquet(path)
    return _with_global_offsets(df, _build_shard_index(df))


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at offsets [`start`, `stop`), as `read_token_files` rows trimmed to that range."""
    df = spark.read.schema(FILE_SCHEMA).parquet(path)
    shard_index = _build_shard_index(df).filter(
        f"{start} < {stop} AND base < {stop} AND base + n_ids > {start}"
    )
    first, last = shard_index.selectExpr(
        "min(struct(shard, base))", "max(struct(shard, base))"
    ).first()
    if first:
        # Filter on stored columns so that predicate pushdown can use the row group statistics and page indexes.
        df = df.filter(
            f"shard > {first.shard} OR shard = {first.shard} AND shard_end > {start - first.base}"
        )
        df = df.filter(
            f"shard < {last.shard} OR shard = {last.shard} AND shard_start < {stop - last.base}"
        )
    with_slice_bounds = derive_columns(
        _with_global_offsets(df, shard_index),
        skipped=f"greatest({start} - start, 0)",
        taken=f"least(n_tokens, {stop} - start) - skipped",
    )
    slice_expr = "slice(ids, int(skipped) + 1, int(taken)) AS ids"
    return with_slice_bounds.selectExpr(
        "doc_id", "start + skipped AS start", "taken AS n_tokens", slice_expr
    )


def ids_crc32(ids_col: str) -> Column:
    """Compute the CRC-32 of an id array as little-endian unsigned 32-bit integers, for verifying file copies."""
    return arrow_udf(checksums, "bigint")(ids_col)


def _build_shard_index(df: DataFrame) -> DataFrame:
    """Return each shard's token count and base offset. There is one row per file, so at most one per write task."""
    return derive_columns(
        aggregate(df, ["shard"], n_ids="max(shard_end)"),
        base=prefix_sum_sql("n_ids", ["shard"]),
    )


def _with_global_offsets(df: DataFrame, shard_index: DataFrame) -> DataFrame:
    joined = df.join(broadcast(shard_index), "shard")
    return joined.selectExpr(
        "doc_id",
        "base + shard_start AS start",
        "shard_end - shard_start AS n_tokens",
        "ids",
    )
