"""Tuning thresholds that control how work is partitioned. They never affect results.

Set them like any Spark option, for example `--conf spark.ambit.broadcastBytes=500000000`.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULTS = {
    # Maximum size of a broadcast join side. Larger inputs use a salted join.
    "broadcastBytes": 128 << 20,
    # A join key is salted if a single task would otherwise read or produce more rows than this.
    "rowsPerTask": 5_000_000,
    # Maximum number of rows a Python task holds in memory at once.
    "rowsInMemory": 500_000,
    # Maximum input size per streaming micro-batch, unless a single file is larger.
    "bytesPerBatch": 64 << 30,
}


def get_setting(spark: SparkSession, name: str) -> int:
    return int(spark.conf.get(f"spark.ambit.{name}", str(DEFAULTS[name])))
