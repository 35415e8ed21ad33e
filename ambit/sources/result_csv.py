"""Read and write context results as CSV with a header, for tools outside Spark.

Each result is a single file, so part files are written in parallel and then concatenated as a single
byte stream. For results too large for one file, use the Parquet tables of `ambit.plans.context`.
"""

from __future__ import annotations

import logging
import time
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, from_csv, inline

from ambit.functions.sql import aggregate, derive_columns
from ambit.operators.ordering import prefix_sum_sql, with_prefix_sum
from ambit.session import run_concurrently
from ambit.sources.files import HadoopFileSystem, escape_glob
from ambit.sources.tables import union_all

log = logging.getLogger(__name__)

MERGED_FILE = "geographic_features.csv"
MERGE_ORDER = ("line", "point", "polygon")
SECONDS_PER_STAMP = 1000

_KEY_SCHEMA = "sensor_id bigint, geom_type string, geo_feature string, feature_type string, buffer_size int"
_HEADER = "sensor_id,geom_type,geo_feature,feature_type,buffer_size,value\n"
# Use RFC 4180 quoting and disable trimming so that every tag value round-trips unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# A line with an odd number of quotes starts or ends a multiline record.
_QUOTE_PARITY_SQL = """(length(value) - length(replace(value, '"'))) % 2"""


@dataclass(frozen=True)
class RunFolder:
    path: str
    write_seconds: float


@dataclass(frozen=True)
class MergedFile:
    """The result of a merge. `left_out` maps each geometry type without exactly one file to its file count."""

    path: str
    left_out: dict[str, int]


def write_run_folder(
    result_df: DataFrame, out_path: str, feature_table: str, now: float | None = None
) -> RunFolder:
    """Write a single CSV file to `<feature_table>_<stamp>`. If the folder exists, fail without modifying it."""
    path = f"{out_path}/{feature_table}_{int((time.time() if now is None else now) // SECONDS_PER_STAMP)}"
    start_time = time.perf_counter()
    fs = HadoopFileSystem(result_df.sparkSession, out_path)
    # An empty partitioned write reserves the folder without creating any files in it.
    empty_writer = result_df.limit(0).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    empty_writer.mode("errorifexists").partitionBy(result_df.columns[0]).csv(path)
    staging = fs.new_temporary_folder(out_path, "writing")
    result_df.write.options(**_CSV_OPTIONS).csv(f"{staging.path}/parts", header=False)
    fs.concatenate(
        f"{','.join(result_df.columns)}\n",
        fs.glob(staging.path, "parts/*.csv"),
        f"{staging.path}/whole",
    )
    fs.publish(f"{staging.path}/whole", f"{path}/part-00000.csv")
    fs.write_text(f"{path}/_SUCCESS", "")
    staging.discard()
    folder = RunFolder(path, time.perf_counter() - start_time)
    log.info("wrote %s in %.2f seconds", folder.path, folder.write_seconds)
    return folder


def read_result_csv(
    spark: SparkSession, paths: list[str], value_type: str = "double"
) -> DataFrame:
    """Read result files or run folders, splitting large files across tasks."""
    schema = f"{_KEY_SCHEMA}, value {value_type}"
    # String columns are never null, so restore the empty strings that Spark reads as null.
    return union_all(
        _read_multiline_csv(spark, escape_glob(path), schema) for path in paths
    ).fillna("")


def _read_multiline_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read CSV and reassemble multiline records, since Spark's `multiLine` mode reads each file in a single task."""
    is_multiline = (
        not spark.read.text(path).filter(f"{_QUOTE_PARITY_SQL} = 1").isEmpty()
    )
    df = spark.read.options(
        multiLine=is_multiline, enforceSchema=False, mode="FAILFAST", **_CSV_OPTIONS
    ).csv(path, schema)
    if not is_multiline:
        return df
    # Read the first row to trigger header validation.
    df.first()
    split_key = {"file": "_metadata.file_path", "start": "_metadata.file_block_start"}
    lines = derive_columns(
        spark.read.text(path, lineSep="\n"),
        **split_key,
        line="monotonically_increasing_id()",
        uneven=_QUOTE_PARITY_SQL,
    )
    split_offsets = with_prefix_sum(
        aggregate(lines, split_key, n="sum(uneven)"), "earlier", "n", list(split_key)
    )
    lines = derive_columns(
        lines.join(broadcast(split_offsets), list(split_key)),
        n_uneven=f"earlier + {prefix_sum_sql('uneven', ['line'], list(split_key))}",
        is_header=f"start = 0 AND {prefix_sum_sql('1', ['line'], list(split_key))} = 0",
    ).filter("NOT is_header")
    in_multiline_record = "uneven = 1 OR n_uneven % 2 = 1"
    concat_lines_sql = (
        "array_join(sort_array(collect_list(struct(start, line, value))).value, '\\n')"
    )
    multiline_records = aggregate(
        lines.filter(in_multiline_record), ["n_uneven div 2"], value=concat_lines_sql
    )
    records = (
        lines.filter(f"NOT ({in_multiline_record}) AND trim(value) != ''")
        .select("value")
        .union(multiline_records.select("value"))
    )
    options = {"escape": _CSV_OPTIONS["escape"], "mode": "FAILFAST"}
    return records.select(inline(array(from_csv("value", schema, options))))


def merge_run_folders(spark: SparkSession, result_path: str) -> MergedFile:
    """Concatenate the line, point and polygon results under `result_path` into a single file in that folder.

    A geometry type without exactly one result file is skipped and reported, since its run is ambiguous.
    Rows are parsed and converted in parallel without a shuffle, then the part files are concatenated as bytes.
    """
    fs = HadoopFileSystem(spark, result_path)
    paths_by_kind = {
        kind: fs.glob(result_path, f"{kind}_features_*/*.csv") for kind in MERGE_ORDER
    }
    skipped = {
        kind: len(paths) for kind, paths in paths_by_kind.items() if len(paths) != 1
    }
    for kind, n_files in skipped.items():
        log.warning(
            "left out %s results: found %d files in %s instead of one",
            kind,
            n_files,
            result_path,
        )
    if len(skipped) == len(paths_by_kind):
        raise FileNotFoundError(f"nothing to merge in {result_path}")

    staging = fs.new_temporary_folder(result_path, "merging")
    kinds = [kind for kind in MERGE_ORDER if kind not in skipped]
    run_concurrently(
        spark,
        *(
            partial(
                _write_headerless_parts,
                spark,
                paths_by_kind[kind][0],
                f"{staging.path}/{kind}",
            )
            for kind in kinds
        ),
    )
    part_files = [
        part_file
        for kind in kinds
        for part_file in fs.glob(staging.path, f"{kind}/*.csv")
    ]
    fs.concatenate(_HEADER, part_files, f"{staging.path}/{MERGED_FILE}")
    merged = MergedFile(f"{result_path}/{MERGED_FILE}", skipped)
    fs.publish(f"{staging.path}/{MERGED_FILE}", merged.path)
    staging.discard()
    return merged


def _write_headerless_parts(spark: SparkSession, path: str, folder: str) -> None:
    """Validate a result file against the schema and rewrite it as part files without a header."""
    read_result_csv(spark, [path]).write.options(**_CSV_OPTIONS).csv(
        folder, header=False
    )
