"""Headed CSV exports: writing a table as text files and reading them back.

Reading follows the export's conventions: a header line, double-quoted fields
where needed (including line breaks), text kept exactly (spaces included), and
a fixed set of missing-value tokens read as null in every column.  Spark's
``nullValue`` accepts one token, so files are read as text, every token is
nulled in one projection, and column types are inferred afterwards from the
non-null values with one aggregate pass (int, then double, else string; times
are not inferred).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.parsing import DECIMAL_NUMBER_RE, null_missing_tokens

INTEGER_RE = r"^[+-]?[0-9]+$"

# A field may hold line breaks, so a file can't be split: one task reads all of it.
ROWS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
}


def write_csv_export(df: DataFrame, path: str) -> None:
    """Writes ``df`` as headed, comma-separated UTF-8 text; nulls as empty fields."""
    (
        df.write.mode("overwrite")
        .options(**_CSV_OPTIONS)
        .option("nullValue", "")
        .option("maxRecordsPerFile", ROWS_PER_FILE)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def infer_types(text: DataFrame) -> dict[str, str]:
    """Per column: 'int' if every non-null value is an int, 'double' if a number, else 'string'."""
    kinds = ["int", "double", "string"]

    def kind(v: Column) -> Column:
        """Place in ``kinds`` of the narrowest type that holds the text; null for null."""
        # An integer too long for the type casts to null.
        whole = v.rlike(INTEGER_RE) & v.try_cast("int").isNotNull()
        return F.when(v.rlike(DECIMAL_NUMBER_RE), F.when(whole, 0).otherwise(1)).when(v.isNotNull(), 2)

    widest = text.agg(*[F.max(kind(F.col(c))).alias(c) for c in text.columns]).first()
    return {c: kinds[widest[c] or 0] for c in text.columns}


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Reads headed export files: missing tokens become null, then types are inferred."""
    text = (
        spark.read.options(**_CSV_OPTIONS)
        .option("multiLine", "true")
        .option("inferSchema", "false")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    text = text.select(*[null_missing_tokens(F.col(c)).alias(c) for c in text.columns])
    types = infer_types(text)
    return text.select(*[F.col(c).cast(t).alias(c) if t != "string" else F.col(c) for c, t in types.items()])
