"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ambit.sources.files import HadoopFileSystem, ManagedFolder

# This codec compresses coordinates and measures much better than Spark's default.
COMPRESSION = "zstd"

_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`, or else the warehouse folder if all executors can see it."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        shared_dir = spark.conf.get("spark.sql.warehouse.dir")
        if shared_dir.startswith(("file:", "/")) and sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
    return shared_dir.rstrip("/")


def create_temp_folder(spark: SparkSession, prefix: str) -> ManagedFolder:
    """Create a temporary folder in the shared directory. It is deleted when the application exits."""
    root = get_shared_dir(spark)
    return HadoopFileSystem(spark, root).new_temporary_folder(root, prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once by writing it to Parquet and reading it back.

    This truncates the lineage and gives downstream steps column pruning and accurate size statistics.
    """
    folder = create_temp_folder(df.sparkSession, "scratch")
    if (scope_folders := _scope.get()) is not None:
        scope_folders.append(folder)
    df.write.mode("append").parquet(folder.path, compression=COMPRESSION)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(folder.path)
    _folders[materialized_df] = folder
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files of `materialize` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if folder := _folders.pop(df, None):
            folder.discard()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release everything materialized inside the block on exit."""
    scope_folders: list[ManagedFolder] = []
    token = _scope.set(scope_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scope_folders:
            folder.discard()


def materialize_with_cleanup(build_df: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of `build_df` and release any intermediate results it materialized."""
    outer_scope = _scope.get()
    with scratch_scope():
        materialized_df = materialize(build_df())
        _scope.get().remove(_folders[materialized_df])
    if outer_scope is not None:
        outer_scope.append(_folders[materialized_df])
    return materialized_df
