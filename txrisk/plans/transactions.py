"""Jobs over the transaction export: cleaning, quarantine and row-level views.

Each job takes ``(spark, folder)``, where ``folder`` holds the platform's
Parquet tables, and returns a lazy DataFrame.  The ``*_SQL`` constants state
what the jobs return as DuckDB SQL over the same tables; the tests compare
each job with its statement.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import cleaning
from txrisk.operators.upsert import FeatureTable
from txrisk.sources.csv_export import read_csv_export, write_csv_export
from txrisk.session import run_folder, shared_folder
from txrisk.sources.manifest import Manifest
from txrisk.sources.tables import input_version, read_txn_log, table_path

# The clean rows as DuckDB SQL: the same parsing grammar as the Spark job.
CLEAN_ROWS_SQL = r"""
WITH parsed AS (
  SELECT *,
         regexp_replace(Value, '^\s+|\s+$', '', 'g') AS _v,
         regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS _a,
         regexp_replace(TransactionStartTime, '^\s+|\s+$', '', 'g') AS _t
  FROM txn_log
), typed AS (
  SELECT * EXCLUDE (Value, Amount, TransactionStartTime, _v, _a, _t),
    CASE WHEN regexp_full_match(_v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(_v AS DOUBLE)
         WHEN regexp_full_match(lower(_v), '[+-]?(inf|infinity)') THEN CASE WHEN _v LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END
    END AS Value,
    CASE WHEN regexp_full_match(_a, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(_a AS DOUBLE)
         WHEN regexp_full_match(lower(_a), '[+-]?(inf|infinity)') THEN CASE WHEN _a LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END
    END AS Amount,
    CASE WHEN regexp_full_match(_t, '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(regexp_extract(_t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' ||
              coalesce(nullif(regexp_extract(_t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?)', 1), ''), '00:00:00') AS TIMESTAMP)
    END AS TransactionStartTime
  FROM parsed
), clean AS (
  SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode, CountryCode,
         ProviderId, ProductId, ProductCategory, ChannelId, Amount, Value, TransactionStartTime,
         PricingStrategy, FraudResult, received_at
  FROM typed
  WHERE CustomerId IS NOT NULL AND Value IS NOT NULL AND TransactionStartTime IS NOT NULL
)
"""

CLEAN_TRANSACTIONS_SQL = CLEAN_ROWS_SQL + "SELECT * FROM clean"

COERCE_NUMERIC_SQL = CLEAN_ROWS_SQL.replace(
    "), clean AS (", "), unused AS ("
) + "SELECT TransactionId, received_at, Amount, Value FROM typed"

COERCE_TIMESTAMP_SQL = CLEAN_ROWS_SQL.replace(
    "), clean AS (", "), unused AS ("
) + "SELECT TransactionId, received_at, TransactionStartTime FROM typed"

QUARANTINE_TRANSACTIONS_SQL = r"""
WITH parsed AS (
  SELECT TransactionId, CustomerId, Value, TransactionStartTime, received_at,
         regexp_replace(Value, '^\s+|\s+$', '', 'g') AS _v,
         regexp_replace(TransactionStartTime, '^\s+|\s+$', '', 'g') AS _t
  FROM txn_log
), flags AS (
  SELECT *,
    CustomerId IS NULL AS no_cust,
    NOT (coalesce(regexp_full_match(_v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?'), false)
         OR coalesce(regexp_full_match(lower(_v), '[+-]?(inf|infinity)'), false)) AS bad_v,
    (CASE WHEN regexp_full_match(_t, '([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?))?(?:Z|[+-][0-9]{2}:[0-9]{2})?')
         THEN TRY_CAST(regexp_extract(_t, '^([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) || ' ' ||
              coalesce(nullif(regexp_extract(_t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?)', 1), ''), '00:00:00') AS TIMESTAMP)
    END) IS NULL AS bad_t
  FROM parsed
)
SELECT TransactionId, CustomerId, Value, TransactionStartTime, received_at,
       list_filter([CASE WHEN no_cust THEN 'missing_customer' END,
                    CASE WHEN bad_v THEN 'bad_value' END,
                    CASE WHEN bad_t THEN 'bad_time' END], lambda x: x IS NOT NULL) AS reasons
FROM flags WHERE no_cust OR bad_v OR bad_t
"""

DEDUPE_TRANSACTIONS_SQL = CLEAN_ROWS_SQL + "SELECT DISTINCT * FROM clean"

LATE_ARRIVALS_SQL = CLEAN_ROWS_SQL + """
SELECT TransactionId, CustomerId, TransactionStartTime, received_at,
       date_diff('microsecond', TransactionStartTime, received_at) / 3600000000.0 AS lateness_hours
FROM clean
WHERE date_diff('microsecond', TransactionStartTime, received_at) / 3600000000.0 > 1.0
"""

TIME_PARTS_SQL = CLEAN_ROWS_SQL + """
SELECT TransactionId, CustomerId, TransactionStartTime,
       CAST(hour(TransactionStartTime) AS INTEGER) AS transaction_hour,
       CAST(month(TransactionStartTime) AS INTEGER) AS transaction_month
FROM clean
"""


def _clean_tables(spark: SparkSession) -> Manifest:
    return Manifest(spark, f"{shared_folder(spark, 'clean-tables')}/manifest", "export string, path string")


def load_clean(spark: SparkSession, folder: str, before: dt.datetime | None = None) -> DataFrame:
    """The clean rows, of events ``before`` a moment if one is given.

    They come from the table that :func:`clean_transactions` wrote for the same
    export files, where a month that isn't needed isn't read either.  Without
    such a table the raw export is parsed.
    """
    export = input_version(spark, table_path(folder, "txn_log"))
    written = [e.path for e in _clean_tables(spark).entries() if e.export == export]
    clean = cleaning.read_clean_table(spark, written[-1], before) if written else cleaning.clean_rows(read_txn_log(spark, folder))
    return clean.filter(F.col("TransactionStartTime") < F.lit(before).cast("timestamp_ntz")) if before else clean


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleans the export, writes the clean table and the quarantine, reads back.

    Later jobs on the same export files find the clean table and don't parse
    the export again.
    """
    out = shared_folder(spark, f"clean-tables/{uuid.uuid4().hex}")
    export = input_version(spark, table_path(folder, "txn_log"))
    cleaning.write_clean_tables(read_txn_log(spark, folder), f"{out}/clean", f"{out}/quarantine")
    _clean_tables(spark).add(export, f"{out}/clean")
    return cleaning.read_clean_table(spark, f"{out}/clean")


def coerce_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.coerce_columns(read_txn_log(spark, folder)).select(
        "TransactionId", "received_at", "Amount", "Value"
    )


def coerce_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.coerce_columns(read_txn_log(spark, folder)).select(
        "TransactionId", "received_at", "TransactionStartTime"
    )


def quarantine_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.quarantine_rows(read_txn_log(spark, folder))


def dedupe_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.dedupe_rows(load_clean(spark, folder))


def late_arrivals(spark: SparkSession, folder: str, min_hours: float = 1.0) -> DataFrame:
    return cleaning.late_arrivals(load_clean(spark, folder), min_hours)


def time_parts(spark: SparkSession, folder: str) -> DataFrame:
    return cleaning.time_parts(load_clean(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the export as headed CSV files and reads them back with type inference."""
    out = run_folder(spark, "csv_export")
    write_csv_export(read_txn_log(spark, folder), out)
    return read_csv_export(spark, out)


def upsert_customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """The customer feature table after each day's arrivals were merged into it, oldest day first."""
    table = FeatureTable(spark, f"{run_folder(spark, 'customer_features')}/table")
    table.merge_days(load_clean(spark, folder))
    return table.features()
