"""Small lists of finished tables, kept beside the tables themselves.

A table that took several files to write is complete once its row is in the
manifest, so a reader never sees half of one.  The list is itself a table, so any
machine that can read the data can carry on.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession


class Manifest:
    """An append-only list with columns ``schema`` in ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def entries(self) -> list[Row]:
        """All rows, one per finished table; none if nothing was ever written."""
        try:
            return self.spark.read.schema(self.schema).json(self.path).collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return []

    def add(self, *values) -> None:
        self.spark.createDataFrame([values], self.schema).coalesce(1).write.mode("append").json(self.path)
