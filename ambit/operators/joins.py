"""Skew-aware equi-joins and partitioning helpers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from ambit.functions.sql import aggregate, clamp, derive_columns, double, quoted
from ambit.settings import get_setting
from ambit.sources.scratch import materialize

# Minimum fraction of a join's total work per salt bucket; anything smaller cannot cause a straggler.
# Fewer than 1 / MIN_PIECE_SHARE keys are therefore salted, so the hot key list is safe to broadcast.
MIN_PIECE_SHARE = 1e-5

ROW_OVERHEAD_BYTES = 32
MAX_SMALL_VOCABULARY_SIZE = 10_000
# Sorting or grouping this many narrow rows takes a few hundred megabytes.
ROWS_PER_PARTITION = 1_000_000

_BYTES_PER_KEY_WORD = 128
_HEAVY_KEY_SHARE = 0.05
_SAMPLES_PER_HEAVY_KEY = 50

_table_bytes_cache: WeakKeyDictionary[DataFrame, int] = WeakKeyDictionary()


def row_bytes_sql(df: DataFrame) -> str:
    """Return a SQL expression estimating a row's size in bytes in a join hash table."""
    field_sizes = (_value_bytes_sql(field.name, field.dataType) for field in df.schema)
    return f"({' + '.join([f'{ROW_OVERHEAD_BYTES}L', *field_sizes])})"


def estimate_table_bytes(df: DataFrame) -> int:
    """Estimate a table's in-memory size when broadcast. The result is cached per DataFrame."""
    if df not in _table_bytes_cache:
        _table_bytes_cache[df] = (
            df.selectExpr(f"sum({row_bytes_sql(df)})").first()[0] or 0
        )
    return _table_bytes_cache[df]


def _value_bytes_sql(value: str, kind: DataType) -> str:
    if isinstance(kind, StructType):
        return " + ".join(
            [
                "16",
                *(
                    _value_bytes_sql(f"{value}.{field.name}", field.dataType)
                    for field in kind
                ),
            ]
        )
    if isinstance(kind, ArrayType):
        item_bytes = _value_bytes_sql("item", kind.elementType)
        total_bytes = (
            f"8L * size({value})"
            if item_bytes == "8"
            else f"aggregate({value}, 0L, (total, item) -> total + {item_bytes})"
        )
        return f"24 + coalesce({total_bytes}, 0)"
    return (
        f"16 + coalesce(octet_length({value}), 0)"
        if isinstance(kind, StringType | BinaryType)
        else "8"
    )


def default_partition_count(spark: SparkSession) -> int:
    """Return a partition count high enough to use every core, regardless of table size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def repartition_across_cores(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small but compute-heavy DataFrame across all cores; Spark would otherwise use a single task."""
    return df.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *map(expr, key)
    )


def repartition_by_key(df: DataFrame, n_rows: float, *key: str) -> DataFrame:
    """Repartition by `key` so that downstream steps processing `n_rows` in total neither shuffle nor spill."""
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        int(n_rows // ROWS_PER_PARTITION),
    )
    return df.repartition(n_partitions, *key)


def repartition_with_salt(
    df: DataFrame, n_rows: float, key: str, piece: str
) -> DataFrame:
    """Repartition by `key` and a new salt column `piece`, set to the given expression for hot keys and 0 otherwise.

    Hot keys are detected by sampling. The sample only affects partitioning; no rows are dropped.
    """
    hot_key_threshold = _HEAVY_KEY_SHARE * ROWS_PER_PARTITION
    fraction = min(1.0, _SAMPLES_PER_HEAVY_KEY / hot_key_threshold)
    sample_counts = aggregate(
        df.select(key).sample(fraction, seed=0), [key], n_drawn="count(*)"
    )
    hot_keys = materialize(
        sample_counts.filter(f"n_drawn > {double(fraction * hot_key_threshold)}")
    )
    salted = derive_columns(
        balanced_join(df, hot_keys, [key], "left"),
        piece=f"if(n_drawn IS NULL, 0, {piece})",
    )
    return repartition_by_key(salted.drop("n_drawn"), n_rows, key, "piece")


def balanced_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    right_bytes: int | None = None,
    costly_left: bool = False,
) -> DataFrame:
    """Join on `keys`, using a broadcast join if `right` fits the threshold and a salted sort-merge join otherwise.

    `how` is inner, left, left_semi or left_anti. Size estimation evaluates `right` an extra time unless an upper
    bound `right_bytes` is given. Salting evaluates both sides an extra time; set `costly_left` to materialize `left`.
    """
    broadcast_threshold = get_setting(left.sparkSession, "broadcastBytes")
    if (
        estimate_table_bytes(right) if right_bytes is None else right_bytes
    ) <= broadcast_threshold:
        return left.join(broadcast(right), list(keys), how)

    left = materialize(left) if costly_left else left
    left, right = (
        derive_columns(df, key_digest=f"xxhash64({', '.join(keys)})")
        for df in (left, right)
    )
    right_counts = materialize(aggregate(right, ["key_digest"], n_right="count(*)"))
    # The key hashes alone are often small enough to broadcast, which drops unmatched rows before the shuffle.
    if (
        how in ("inner", "left_semi")
        and estimate_table_bytes(right_counts) <= broadcast_threshold
    ):
        left = left.join(broadcast(right_counts), "key_digest", "left_semi")
    hot_keys = _find_hot_keys(left, right_counts, split_right=how == "inner")
    salted_left = _salt_hot_keys(left, hot_keys, "left", "right")
    salted_right = _salt_hot_keys(right, hot_keys, "right", "left")
    salt_columns = ("left_salt", "right_salt")
    return salted_left.join(
        salted_right.hint("merge"), [*keys, *salt_columns], how
    ).drop(*salt_columns)


def split_by_bloom_filter(
    df: DataFrame, other_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split `df`, without shuffling it, into rows that may match `other_df` and rows that definitely do not.

    Each key of `other_df` sets one bit in a Bloom filter that can be broadcast regardless of the key count.
    Keys must be strings or integers; integer widths may differ between the two sides.
    """
    n_words = max(
        1, get_setting(df.sparkSession, "broadcastBytes") // _BYTES_PER_KEY_WORD
    )
    key_hash = f"xxhash64({', '.join(f'string({name})' for name in keys)})"
    bit_columns = {
        "key_word": f"pmod(shiftright({key_hash}, 6), {n_words})",
        "key_bit": f"shiftleft(1L, int({key_hash} & 63))",
    }
    bloom_filter = materialize(
        aggregate(
            derive_columns(other_df, **bit_columns),
            ["key_word"],
            key_bits="bit_or(key_bit)",
        )
    )
    probed = derive_columns(df, **bit_columns).join(
        broadcast(bloom_filter), "key_word", "left"
    )
    is_bit_set = "(coalesce(key_bits, 0L) & key_bit) != 0"
    return tuple(
        probed.filter(condition).drop(*bit_columns, "key_bits")
        for condition in (is_bit_set, f"NOT ({is_bit_set})")
    )


def cross_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Cross join for inherently dense results. Broadcast `right` if small; otherwise split both sides into even blocks."""
    # Catalyst would constant-fold a literal join key and eliminate the equi-join.
    keyed = (
        derive_columns(df, everything="least(spark_partition_id(), 0)")
        for df in (left, right)
    )
    return balanced_join(*keyed, ["everything"]).drop("everything")


def vocabulary_filter(vocabulary: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows matching `vocabulary`, an expensive but usually small table of distinct strings.

    The vocabulary is not recomputed when the transform is reused. A small one is inlined as an IN predicate.
    """
    # Length-prefix each string so that concatenated keys cannot collide.
    key_expr = f"concat_ws(' ', {', '.join(f'length({name}), {name}' for name in vocabulary.columns)})"
    hex_keys = (
        vocabulary.selectExpr(f"hex({key_expr})")
        .limit(MAX_SMALL_VOCABULARY_SIZE + 1)
        .toArrow()[0]
        .to_pylist()
    )
    if len(hex_keys) > MAX_SMALL_VOCABULARY_SIZE:
        return partial(
            balanced_join,
            right=materialize(vocabulary),
            keys=vocabulary.columns,
            costly_left=True,
        )
    in_list = ", ".join(["NULL", *(f"string(X'{hex_key}')" for hex_key in hex_keys)])
    return lambda df: df.filter(f"{key_expr} IN ({in_list})")


def _find_hot_keys(
    left: DataFrame, right_counts: DataFrame, split_right: bool
) -> DataFrame:
    """Return the keys with too much work for one task, and the number of salt buckets for each side.

    Only inner joins may split the right side; other join types need all matches of a left row in one task.
    """
    counts = (
        aggregate(left, ["key_digest"], n_left="count(*)")
        .join(right_counts, "key_digest", "full")
        .fillna(0)
    )
    right_buckets = (
        "sqrt(pieces * n_right / greatest(n_left, 1))" if split_right else "1"
    )
    rows_per_task = get_setting(left.sparkSession, "rowsPerTask")
    work_per_key = derive_columns(
        counts, work="double(n_left) * n_right + n_left + n_right"
    )
    hot_keys = materialize(work_per_key.filter(f"work > {rows_per_task}"))
    work_per_bucket = max(
        rows_per_task,
        MIN_PIECE_SHARE * hot_keys.selectExpr("coalesce(sum(work), 0D)").first()[0],
    )
    bucket_counts = derive_columns(
        hot_keys,
        pieces=f"ceil(work / {double(work_per_bucket)})",
        right_pieces=clamp(f"bigint({right_buckets})", 1, "pieces"),
        left_pieces="ceil(pieces / right_pieces)",
    )
    return bucket_counts.filter("pieces > 1").select(
        "key_digest", "left_pieces", "right_pieces"
    )


def _salt_hot_keys(
    df: DataFrame, hot_keys: DataFrame, own: str, other: str
) -> DataFrame:
    """Hash each hot-key row to one salt bucket on its own side and replicate it across the other side's buckets."""
    columns = [*map(quoted, df.drop("key_digest").columns)]
    return df.join(broadcast(hot_keys), "key_digest", "left").selectExpr(
        *columns,
        f"if({own}_pieces > 1, pmod(xxhash64({', '.join(columns)}), {own}_pieces), 0) AS {own}_salt",
        f"explode(sequence(0L, coalesce({other}_pieces, 1) - 1)) AS {other}_salt",
    )
