"""SQL expression builders for text and URLs, and a helper to apply an Arrow function to a text column."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from ambit.llm.kernels.batches import MAX_BATCH_BYTES, split_batches

WHITE_SPACE = r"\x20\x09-\x0D"
_URL_PATTERN = "r'://([^/?#]*)([^?#]*)'"


def words(text: str) -> str:
    """Build SQL that splits `text` into words on ASCII whitespace. A null text gives an empty array."""
    return f"array_remove(split(coalesce({text}, ''), r'[{WHITE_SPACE}]'), '')"


def lower_ascii(text: str) -> str:
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def url_host(url: str) -> str:
    """Build SQL for the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`; empty without `://`."""
    return lower_ascii(f"regexp_extract(coalesce({url}, ''), {_URL_PATTERN}, 1)")


def url_path(url: str) -> str:
    """Build SQL for the path, from the end of the host up to `?` or `#`; empty without `://`."""
    return f"regexp_extract(coalesce({url}, ''), {_URL_PATTERN}, 2)"


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: str = "text",
    portion_bytes: int = MAX_BATCH_BYTES,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF, in batches of about `portion_bytes`."""

    @arrow_udf(return_type)
    def apply_in_batches(texts: pa.Array) -> pa.Array:
        batches = split_batches(
            [pa.record_batch({"text": texts})], "text", portion_bytes
        )
        return pa.concat_arrays([func(batch["text"]) for batch in batches])

    return apply_in_batches(text_col)
