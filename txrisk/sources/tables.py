"""Readers for the platform's tables, each with its declared schema.

Declaring the schema keeps reads independent of file metadata and lets
Catalyst prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.schema import (
    MODEL_VERSIONS_SCHEMA,
    SCORE_REQUESTS_SCHEMA,
    TRACKING_RUNS_SCHEMA,
    TXN_LOG_SCHEMA,
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def input_version(spark: SparkSession, path: str) -> str:
    """A digest of a table's files (names, sizes, times of change), which changes with any of them."""
    files = spark.read.format("binaryFile").load(path).select("path", "length", "modificationTime")  # never their content
    digest = files.agg(F.count(F.lit(1)), F.sum("length"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return "-".join(map(str, digest))


def read_txn_log(spark: SparkSession, folder: str) -> DataFrame:
    """The raw transaction export, every column as exported."""
    return spark.read.schema(TXN_LOG_SCHEMA).parquet(table_path(folder, "txn_log"))


def read_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(SCORE_REQUESTS_SCHEMA).parquet(
        table_path(folder, "score_requests")
    )


def read_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MODEL_VERSIONS_SCHEMA).parquet(
        table_path(folder, "model_versions")
    )


def read_tracking_runs(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(TRACKING_RUNS_SCHEMA).parquet(
        table_path(folder, "tracking_runs")
    )
