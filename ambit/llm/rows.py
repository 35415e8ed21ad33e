"""Row keys and fold assignment shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Document join key. The hash distinguishes texts that share an id, and the struct makes joins null-safe.
# The cast matches the key's stored type, so that a join can reuse an existing partitioning on it.
DOCUMENT_KEY = (
    "CAST(struct(doc_id, xxhash64(text)) AS struct<doc_id: bigint, digest: bigint>)"
)


def in_fold(n_folds: int, fold: int) -> str:
    """Build a SQL predicate for `fold`, assigned by CRC-32 of the `doc_id` string. Null ids are in no fold."""
    return f"(crc32(string(doc_id)) % {n_folds} <=> {fold})"


def pack_documents(docs: DataFrame, key_expr: str = DOCUMENT_KEY) -> DataFrame:
    """Pack each row into a `row` struct alongside its `key`, to avoid name collisions with the caller's columns."""
    return docs.selectExpr(f"{key_expr} AS key", "struct(*) AS row")
