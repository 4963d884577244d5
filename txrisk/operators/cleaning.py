"""Cleaning the raw transaction export.

A row is usable when its customer, value and event time are all present after
parsing.  Usable rows keep every column, with Value and Amount as doubles and
TransactionStartTime as a wall-clock timestamp; unusable rows go to a
quarantine with the reasons they were dropped.  Both outputs are narrow
projections of the scan, so Spark runs them without a shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txrisk.functions.parsing import parse_number_text, parse_wallclock_text, strip_ws
from txrisk.functions.rows import keep_where
from txrisk.schema import TXN_COLUMNS, TXN_LOG_SCHEMA

CLEAN_SCHEMA = T.StructType(
    [
        T.StructField(f.name, {
            "Amount": T.DoubleType(),
            "Value": T.DoubleType(),
            "TransactionStartTime": T.TimestampNTZType(),
        }.get(f.name, f.dataType))
        for f in TXN_LOG_SCHEMA.fields
    ]
)

QUARANTINE_COLUMNS = [
    "TransactionId",
    "CustomerId",
    "Value",
    "TransactionStartTime",
    "received_at",
    "reasons",
]

_PARSED_VALUE = "_parsed_value"
_PARSED_AMOUNT = "_parsed_amount"
_PARSED_TIME = "_parsed_time"


def _tagged(raw: DataFrame) -> DataFrame:
    """Adds parsed Value, Amount and time.

    The text is stripped in one projection and parsed in the next, so each
    stripped text is computed once and reused by every branch of the parse.
    """
    stripped = raw.withColumns(
        {
            "_value_text": strip_ws(F.col("Value")),
            "_amount_text": strip_ws(F.col("Amount")),
            "_time_text": strip_ws(F.col("TransactionStartTime")),
        }
    )
    return stripped.withColumns(
        {
            _PARSED_VALUE: parse_number_text(F.col("_value_text")),
            _PARSED_AMOUNT: parse_number_text(F.col("_amount_text")),
            _PARSED_TIME: parse_wallclock_text(F.col("_time_text")),
        }
    ).drop("_value_text", "_amount_text", "_time_text")


def coerce_columns(raw: DataFrame) -> DataFrame:
    """Value, Amount and TransactionStartTime parsed; other columns unchanged."""
    tagged = _tagged(raw)
    return tagged.withColumns(
        {
            "Amount": F.col(_PARSED_AMOUNT),
            "Value": F.col(_PARSED_VALUE),
            "TransactionStartTime": F.col(_PARSED_TIME),
        }
    ).drop(_PARSED_VALUE, _PARSED_AMOUNT, _PARSED_TIME)


def _usable(df: DataFrame):
    return (
        F.col("CustomerId").isNotNull()
        & F.col(_PARSED_VALUE).isNotNull()
        & F.col(_PARSED_TIME).isNotNull()
    )


def clean_rows(raw: DataFrame) -> DataFrame:
    """The usable export rows, typed; repeats, negatives and infinities kept."""
    tagged = _tagged(raw)
    return keep_where(tagged, _usable(tagged)).select(
        *[
            F.col(_PARSED_VALUE).alias("Value")
            if c == "Value"
            else F.col(_PARSED_TIME).alias("TransactionStartTime")
            if c == "TransactionStartTime"
            else F.col(_PARSED_AMOUNT).alias("Amount")
            if c == "Amount"
            else F.col(c)
            for c in TXN_COLUMNS
        ]
    )


def quarantine_rows(raw: DataFrame) -> DataFrame:
    """The dropped export rows with their original text and drop reasons."""
    tagged = _tagged(raw)
    reasons = F.array_compact(
        F.array(
            F.when(F.col("CustomerId").isNull(), F.lit("missing_customer")),
            F.when(F.col(_PARSED_VALUE).isNull(), F.lit("bad_value")),
            F.when(F.col(_PARSED_TIME).isNull(), F.lit("bad_time")),
        )
    )
    return keep_where(tagged, ~_usable(tagged)).select(
        "TransactionId",
        "CustomerId",
        "Value",
        "TransactionStartTime",
        "received_at",
        reasons.alias("reasons"),
    )


def write_clean_tables(raw: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write the cleaned table (partitioned by event month) and the quarantine.

    Both writes overwrite their target, so re-running on the same input leaves
    the same tables.  The partition column lets later jobs prune by month.
    """
    (
        clean_rows(raw)
        .withColumn("event_month", F.date_format("TransactionStartTime", "yyyy-MM"))
        .write.mode("overwrite")
        .partitionBy("event_month")
        .parquet(clean_path)
    )
    quarantine_rows(raw).write.mode("overwrite").parquet(quarantine_path)


def read_clean_table(spark, clean_path: str, before: dt.datetime | None = None) -> DataFrame:
    """The cleaned table; ``before`` leaves out the months that start at that moment or later."""
    schema = T.StructType(CLEAN_SCHEMA.fields + [T.StructField("event_month", T.StringType())])
    table = spark.read.schema(schema).parquet(clean_path)
    return (table.filter(F.col("event_month") <= before.strftime("%Y-%m")) if before else table).select(*TXN_COLUMNS)


def dedupe_rows(clean: DataFrame) -> DataFrame:
    """One row per set of rows equal in every column (nulls equal)."""
    return clean.dropDuplicates()


def late_arrivals(clean: DataFrame, min_hours: float = 1.0) -> DataFrame:
    """Rows received more than ``min_hours`` after their event time."""
    lateness = (
        F.timestamp_diff("MICROSECOND", F.col("TransactionStartTime"), F.col("received_at"))
        / F.lit(3_600_000_000.0)
    )
    return (
        clean.select(
            "TransactionId",
            "CustomerId",
            "TransactionStartTime",
            "received_at",
            lateness.alias("lateness_hours"),
        )
        .filter(F.col("lateness_hours") > F.lit(float(min_hours)))
    )


def time_parts(clean: DataFrame) -> DataFrame:
    """Hour of day and month of year of each clean row, from the wall clock."""
    return clean.select(
        "TransactionId",
        "CustomerId",
        "TransactionStartTime",
        F.hour("TransactionStartTime").alias("transaction_hour"),
        F.month("TransactionStartTime").alias("transaction_month"),
    )
