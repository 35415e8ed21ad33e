"""Exactly-once updates of stored tables from a stream."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ambit.functions.sql import aggregate
from ambit.operators.joins import balanced_join, row_bytes_sql
from ambit.sources.files import ManagedFolder
from ambit.sources.scratch import materialize, scratch_scope
from ambit.sources.store import Store

# Maximum number of key ranges that a lookup pushes down to the scan.
RANGES_PER_LOOKUP = 32


def run_micro_batches(
    stream: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[DataFrame, Store], None],
    interval: str | None,
) -> None:
    """Call `process_batch(batch, store)` for every micro-batch.

    On restart, Spark replays the unfinished batch, and the store hides the earlier attempt's writes.
    When a batch starts, all previous batches are committed, so any superseded versions written by
    this run are deleted.
    """
    written_folders: list[tuple[str, ManagedFolder]] = []

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch_store = Store(store.spark, store.root, batch_id)
        superseded_paths = {
            path
            for table in {table for table, _ in written_folders}
            for path in batch_store.superseded(table)
        }
        for table, folder in [
            entry for entry in written_folders if entry[1].path in superseded_paths
        ]:
            folder.discard()
            written_folders.remove((table, folder))
        with scratch_scope():
            process_batch(batch, batch_store)
        written_folders.extend(batch_store.made)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream.writeStream.foreachBatch(on_batch).trigger(**trigger)
    writer.option(
        "checkpointLocation", store.path(f"{name}_checkpoint")
    ).start().awaitTermination()


def lookup_by_keys(
    store: Store, name: str, keys: DataFrame, schema: StructType | str | None = None
) -> DataFrame:
    """Return the stored rows matching `keys`, or an empty DataFrame with `schema` if the table does not exist yet.

    The first column of `keys` must be the table's leading sort column, either an ID or a timestamp. Its values
    are covered by a few range predicates, so the scan can skip the row groups and pages outside them.
    """
    if not store.has(name):
        return store.read(name, schema=schema)
    sort_column, dtype = keys.dtypes[0]
    to_long, from_long = (
        ("unix_micros", "timestamp_micros")
        if dtype == "timestamp"
        else ("bigint", "bigint")
    )
    keys, numeric_key = materialize(keys.distinct()), f"{to_long}({sort_column})"
    min_key, max_key, n_bytes = keys.selectExpr(
        f"min({numeric_key})", f"max({numeric_key})", f"sum({row_bytes_sql(keys)})"
    ).first()
    if min_key is None:
        return store.read(name).limit(0)
    bucket_sql = f"floor((double({numeric_key}) - ({min_key})) / {(max_key - min_key) // RANGES_PER_LOOKUP + 1})"
    ranges = aggregate(
        keys, [bucket_sql], low=f"min({numeric_key})", high=f"max({numeric_key})"
    ).collect()
    range_predicate = " OR ".join(
        f"{sort_column} BETWEEN {from_long}({row.low}) AND {from_long}({row.high})"
        for row in ranges
    )

    def filter_by_keys(df: DataFrame) -> DataFrame:
        return balanced_join(
            df.filter(range_predicate), keys, keys.columns, "left_semi", n_bytes
        ).select(df.columns)

    return materialize(store.read_some(name, filter_by_keys))


def deduplicate_across_batches(
    df: DataFrame, store: Store, name: str, key: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose keys were not seen in earlier batches, and record those keys in table `name`."""
    keys = df.select(*key)
    unseen_df = materialize(
        df.distinct().join(
            lookup_by_keys(store, name, keys, keys.schema), list(key), "left_anti"
        )
    )
    store.upsert(name, unseen_df.select(*key), key)
    return unseen_df


def write_changes(
    store: Store, name: str, old_df: DataFrame, new_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Replace the stored rows `old_df` with `new_df`, both unique on `key`. Return the inserted and updated rows."""
    return store.upsert(
        name,
        new_df.subtract(old_df.select(new_df.columns)),
        key,
        old_df.join(new_df, list(key), "left_anti"),
    )
