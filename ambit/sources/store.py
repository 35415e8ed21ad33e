"""Versioned Parquet tables that an interrupted job cannot corrupt.

Every write goes to a new `version=N` folder and ends with a small commit file. Readers follow the
latest commit file, so they see the previous version until the new one is complete.

Upserts are merge-on-read: only changed rows are written, and readers take each key's rows from the
latest folder containing that key. Once too many folders accumulate, the most recent ones are compacted.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from ambit.functions.sql import aggregate, derive_columns, quoted
from ambit.sources.files import HadoopFileSystem, ManagedFolder
from ambit.sources.scratch import COMPRESSION, create_temp_folder

COMMIT_FILE = "_commit.json"
MAX_UPSERT_FOLDERS = 8

# Marks a row in an upsert folder as a tombstone, which deletes all older rows with the same key.
_TOMBSTONE_COLUMN = "_gone"


class Store:
    """A folder of named tables. If `root` is None, a temporary folder is used until the application exits.

    Streaming jobs open the store with their `batch_id`. This hides commits from earlier attempts at
    the same batch, so a replayed batch starts from the same state as the first attempt.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, batch_id: int | None = None
    ):
        self.spark = spark
        self.root = root.rstrip("/") if root else create_temp_folder(spark, "run").path
        self.batch_id = batch_id
        self.made: list[tuple[str, ManagedFolder]] = []
        self._attempt = uuid4().hex
        self._files = HadoopFileSystem(spark, self.root)
        self._rewound: dict[str, int] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def next_version(self, name: str) -> str:
        """Return the path of the next version folder under `name`. Also usable for non-table files."""
        return f"{self.path(name)}/version={max(self._versions(name), default=0) + 1}"

    def record(self, name: str, value: dict) -> None:
        """Save settings as JSON alongside the tables, overwriting any previously saved under `name`."""
        self._files.write_text(self.path(f"_{name}.json"), json.dumps(value))

    def recorded(self, name: str) -> dict:
        json_path = self.path(f"_{name}.json")
        return (
            json.loads(self._files.read_text(json_path))
            if self._files.exists(json_path)
            else {}
        )

    def has(self, name: str) -> bool:
        """Return whether the table has at least one committed version."""
        return bool(self._last_commit(name))

    def version(self, name: str) -> int:
        """Return the table's current version number, or 0 if it has none."""
        return self._last_commit(name).get("version", 0)

    def notes(self, name: str) -> dict:
        """Return the custom metadata committed with the current version, such as the inputs it was built from."""
        return self._last_commit(name).get("notes") or {}

    def rewind(self, versions: Mapping[str, int]) -> None:
        """Resume reads and writes from the given table versions, ignoring later commits by an interrupted job."""
        self._rewound.update(versions)

    def read(
        self,
        name: str,
        partitions: Iterable | None = None,
        schema: StructType | str | None = None,
    ) -> DataFrame:
        """Read the current version of the table, optionally restricted to the given partitions.

        If the table has no commit, return an empty DataFrame when `schema` is given, and raise otherwise.
        """
        if not (commit := self._last_commit(name)):
            if schema is None:
                raise FileNotFoundError(f"no finished table {name} in {self.root}")
            return self._scan(
                name,
                StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                [],
            )
        folders = commit["folders"]
        if partitions is not None:
            partition_values = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partition_values
            ]
        return self._current(name, commit | {"folders": folders}, lambda df: df)

    def read_some(
        self, name: str, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read the rows that `key_filter` selects by key. It is applied to the scan, before upserts are resolved."""
        return self._current(name, self._last_commit(name), key_filter)

    def replace(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        notes: dict | None = None,
    ) -> DataFrame:
        """Overwrite the whole table and return it as stored."""
        return self._write(
            name, df, partition_by, lambda existing, written: False, {"notes": notes}
        )

    def replace_partitions(
        self, name: str, df: DataFrame, column: str, emptied: Iterable = ()
    ) -> DataFrame:
        """Overwrite the partitions present in `df` or `emptied`, and return the new rows as stored."""
        deleted = set(map(str, emptied))
        df = df.hint("rebalance", column)
        return self._write(
            name,
            df,
            column,
            lambda existing, written: existing not in deleted
            and existing not in written,
            {},
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key: Sequence[str],
        emptied: DataFrame | None = None,
        notes: dict | None = None,
    ) -> DataFrame:
        """Replace all rows for the keys in `df`, delete keys found only in `emptied`, and return the new rows as stored.

        The `key` columns must not contain nulls. Files are sorted by `key`, which enables data skipping
        on its first column. With an empty key, rows are only appended.
        """
        commit = self._last_commit(name)
        metadata = {"key": list(key), "schema": df.schema.jsonValue(), "notes": notes}
        if len(commit.get("folders", ())) >= MAX_UPSERT_FOLDERS:
            self._merge_newest(name, commit)
        changes = derive_columns(df, **{_TOMBSTONE_COLUMN: "false"})
        if emptied is not None and commit:
            changes = changes.unionByName(
                emptied.selectExpr(*key, f"true AS {_TOMBSTONE_COLUMN}"),
                allowMissingColumns=True,
            )
        changes = changes.sortWithinPartitions(*key) if key else changes
        return _drop_tombstones(
            self._write(name, changes, None, lambda existing, written: True, metadata)
        )

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to the table and return them as stored."""
        return self.upsert(name, df, [])

    def create_views(self) -> list[str]:
        """Register every committed table as a temporary view and return the view names."""
        names = [name for name in self._files.names(self.root, "*") if self.has(name)]
        for name in names:
            self.read(name).createOrReplaceTempView(name)
        return names

    def superseded(self, name: str) -> list[str]:
        """List the version folders the table no longer references. Their owner may delete them after a job finishes."""
        referenced = {
            folder.split("/")[0]
            for folder in self._last_commit(name).get("folders", ())
        }
        folders = (
            f"version={version}"
            for version in sorted(set(self._versions(name)) - {self.version(name)})
        )
        return [
            f"{self.path(name)}/{folder}"
            for folder in folders
            if folder not in referenced
        ]

    def _merge_newest(self, name: str, commit: dict) -> None:
        """Compact the latest folders, stopping at one much larger than their total size to limit write amplification."""
        folders, key = commit["folders"], commit["key"]
        sizes = [self._files.size(f"{self.path(name)}/{folder}") for folder in folders]
        n_to_compact = 2
        while n_to_compact < len(folders) and sizes[-n_to_compact - 1] <= 2 * sum(
            sizes[-n_to_compact:]
        ):
            n_to_compact += 1
        compacted = self._newest(
            name, commit | {"folders": folders[-n_to_compact:]}, lambda df: df
        )
        compacted = (
            _drop_tombstones(compacted) if n_to_compact == len(folders) else compacted
        )
        compacted = compacted.orderBy(*key) if key else compacted.hint("rebalance")
        retained_versions = set(map(_parse_partition_value, folders[:-n_to_compact]))
        metadata = {field: commit[field] for field in ("key", "schema", "notes")}
        self._write(
            name,
            compacted,
            None,
            lambda existing, written: existing in retained_versions,
            metadata,
        )

    def _current(
        self, name: str, commit: dict, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        if "key" in commit:
            return _drop_tombstones(self._newest(name, commit, key_filter))
        return key_filter(
            self._scan(name, StructType.fromJson(commit["schema"]), commit["folders"])
        )

    def _newest(
        self, name: str, commit: dict, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return each key's rows from the latest folder containing it. The oldest and largest folder is not aggregated."""
        schema = StructType.fromJson(commit["schema"])
        folders = commit["folders"]
        key = commit["key"]
        df = key_filter(
            self._scan(
                name, schema.add(_TOMBSTONE_COLUMN, "boolean"), folders, "version"
            )
        )
        if key and len(folders) > 1:
            latest_versions = aggregate(
                df.filter(f"version > {_parse_partition_value(folders[0])}"),
                key,
                newest="max(version)",
            )
            df = df.join(latest_versions, key, "left").filter(
                "newest IS NULL OR version = newest"
            )
        return df.select(*map(quoted, schema.names))

    def _write(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None,
        should_retain: Callable[[str, set], bool],
        metadata: dict,
    ) -> DataFrame:
        previous_folders = self._last_commit(name).get("folders", ())
        target = self._files.new_folder(self.next_version(name))
        self.made.append((name, target))
        df.write.mode("append").parquet(
            target.path, partitionBy=partition_by, compression=COMPRESSION
        )
        folders = [version_folder := target.path.rsplit("/", 1)[1]]
        if partition_by:
            folders = [
                f"{version_folder}/{partition}"
                for partition in self._files.names(target.path, f"{partition_by}=*")
            ]
        written = set(map(_parse_partition_value, folders))
        commit = {
            "schema": df.schema.jsonValue(),
            "folders": [
                folder
                for folder in previous_folders
                if should_retain(_parse_partition_value(folder), written)
            ]
            + folders,
            "batch_id": self.batch_id,
            "attempt": self._attempt,
        }
        self._files.write_text(
            f"{target.path}/{COMMIT_FILE}", json.dumps(commit | metadata)
        )
        return self._scan(name, df.schema, folders)

    def _versions(self, name: str) -> list[int]:
        return [
            int(folder.split("=")[1])
            for folder in self._files.names(self.path(name), "version=*")
        ]

    def _last_commit(self, name: str) -> dict:
        for version in sorted(self._versions(name), reverse=True):
            commit_path = f"{self.path(name)}/version={version}/{COMMIT_FILE}"
            if self._files.exists(commit_path):
                commit = json.loads(self._files.read_text(commit_path))
                is_same_batch = (
                    self.batch_id is not None and commit["batch_id"] == self.batch_id
                )
                is_hidden = is_same_batch or version > self._rewound.get(name, version)
                if not is_hidden or commit["attempt"] == self._attempt:
                    return commit | {"version": version}
        return {}

    def _scan(
        self, name: str, schema: StructType, folders: list[str], *extra_columns: str
    ) -> DataFrame:
        if not folders:
            null_columns = [
                lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(0).select(null_columns).limit(0)
        reader = self.spark.read.schema(schema).option("basePath", self.path(name))
        df = reader.parquet(*[f"{self.path(name)}/{folder}" for folder in folders])
        return df.selectExpr(*map(quoted, schema.names), *extra_columns)


def with_gid(df: DataFrame, after: int = 0) -> DataFrame:
    """Prepend a unique row ID column `gid` without a shuffle. IDs are stable once the rows are written."""
    return df.selectExpr(f"monotonically_increasing_id() + {after + 1} AS gid", "*")


def distinct_partition_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a partition column, such as days or tile blocks."""
    return [value for (value,) in df.select(column).distinct().collect()]


def _drop_tombstones(df: DataFrame) -> DataFrame:
    return df.filter(f"{_TOMBSTONE_COLUMN} IS NOT TRUE").drop(_TOMBSTONE_COLUMN)


def _parse_partition_value(folder: str) -> str:
    return folder.rsplit("=", 1)[1]
