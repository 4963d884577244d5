"""Reading the corpus tables, and keeping intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txrisk.session import run_folder
from txrisk.sources.tables import table_path


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "benchmark"))


def free_name(df: DataFrame, name: str) -> str:
    """A name for a helper column that no column of ``df`` has, in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def keep(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` below the checkpoint folder and reads it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs the tasks it ran and not the whole lineage.
    """
    path = f"{run_folder(df.sparkSession, name)}/table"
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
