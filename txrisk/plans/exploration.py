"""Exploration of the raw export: shape, statistics, preview and chart tables.

Profiling runs on the export as stored; Value and Amount are parsed with the
same grammar as cleaning, and no row is dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions.parsing import parse_number
from txrisk.operators import profiling
from txrisk.schema import TXN_COLUMNS, TXN_LOG_SCHEMA
from txrisk.session import cut_lineage
from txrisk.sources.tables import read_txn_log

NUMERIC_COLUMNS = ["Amount", "Value", "CountryCode", "PricingStrategy", "FraudResult"]

CATEGORY_COUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, ProductCategory) AS INTEGER) AS rank,
       ProductCategory AS category, count(*) AS count
FROM txn_log WHERE ProductCategory IS NOT NULL GROUP BY ProductCategory
"""

# Value and Amount parsed with the export grammar, every row kept.
_PARSED_VALUES_SQL = r"""
WITH p AS (
  SELECT *, regexp_replace(Value, '^\s+|\s+$', '', 'g') AS _v, regexp_replace(Amount, '^\s+|\s+$', '', 'g') AS _a
  FROM txn_log
), vals AS (
  SELECT FraudResult, CountryCode, PricingStrategy,
    CASE WHEN regexp_full_match(_v, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(_v AS DOUBLE)
         WHEN regexp_full_match(lower(_v), '[+-]?(inf|infinity)') THEN CASE WHEN _v LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS Value,
    CASE WHEN regexp_full_match(_a, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(_a AS DOUBLE)
         WHEN regexp_full_match(lower(_a), '[+-]?(inf|infinity)') THEN CASE WHEN _a LIKE '-%' THEN '-inf'::DOUBLE ELSE 'inf'::DOUBLE END END AS Amount
  FROM p
)
"""

DESCRIBE_NUMERIC_SQL = _PARSED_VALUES_SQL + """
, long AS (
  SELECT 'Amount' AS column_name, Amount AS v FROM vals UNION ALL
  SELECT 'Value', Value FROM vals UNION ALL
  SELECT 'CountryCode', CountryCode::DOUBLE FROM vals UNION ALL
  SELECT 'PricingStrategy', PricingStrategy::DOUBLE FROM vals UNION ALL
  SELECT 'FraudResult', FraudResult::DOUBLE FROM vals
)
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long WHERE isfinite(v) GROUP BY column_name
"""

VALUE_HISTOGRAM_SQL = _PARSED_VALUES_SQL + """
, f AS (SELECT Value AS v FROM vals WHERE isfinite(Value))
, r AS (SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS a,
               CASE WHEN min(v) = max(v) THEN min(v) + 0.5 ELSE max(v) END AS b FROM f)
, bins AS (SELECT i::INTEGER AS bin, a + i * (b - a) / 50 AS lower, a + (i + 1) * (b - a) / 50 AS upper FROM r, range(50) t(i))
SELECT bin, lower, upper,
       (SELECT count(*) FROM f WHERE (f.v >= lower OR bin = 0) AND (f.v < upper OR bin = 49)) AS count
FROM bins
"""

BOX_STATS_SQL = _PARSED_VALUES_SQL + """
, f AS (SELECT FraudResult, Value AS v FROM vals WHERE isfinite(Value))
, q AS (SELECT FraudResult, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3 FROM f GROUP BY 1)
, w AS (SELECT q.*, (SELECT min(v) FROM f WHERE f.FraudResult = q.FraudResult AND v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
               (SELECT max(v) FROM f WHERE f.FraudResult = q.FraudResult AND v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker FROM q)
SELECT FraudResult, n, q1, median, q3, lower_whisker, upper_whisker,
       (SELECT count(*) FROM f WHERE f.FraudResult = w.FraudResult AND (v < lower_whisker OR v > upper_whisker)) AS outliers
FROM w
"""

CHANNEL_COUNTS_SQL = """
SELECT ChannelId AS channel, count(*) AS count FROM txn_log WHERE ChannelId IS NOT NULL GROUP BY ChannelId
"""


# One row per export column: position, stored type and non-null count.
COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT {i + 1} AS position, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
    f"count({f.name}) AS non_null, count(*) AS total_rows FROM txn_log"
    for i, f in enumerate(TXN_LOG_SCHEMA.fields)
)

PREVIEW_ROWS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY "
    + ", ".join(f"{c} ASC NULLS LAST" for c in ["received_at"] + [c for c in TXN_COLUMNS if c != "received_at"])
    + ") AS INTEGER) AS ordinal, "
    + ", ".join(TXN_COLUMNS)
    + " FROM txn_log ORDER BY ordinal LIMIT 5"
)


def _parsed(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_txn_log(spark, folder)
    return raw.withColumns(
        {
            "Amount": parse_number(F.col("Amount")),
            "Value": parse_number(F.col("Value")),
        }
    )


def column_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.column_profile(read_txn_log(spark, folder))


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe(profiling.numeric_long(_parsed(spark, folder), NUMERIC_COLUMNS), NUMERIC_COLUMNS)


def approx_describe_numeric(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    long = profiling.numeric_long(_parsed(spark, folder), NUMERIC_COLUMNS)
    return profiling.approx_describe(long, NUMERIC_COLUMNS, accuracy)


def preview_rows(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """First rows in arrival order (ties by id, then every column, nulls last).

    The times alone tell by when these rows had arrived; of later rows no other
    column is compared.
    """
    raw = read_txn_log(spark, folder)
    earliest = [r[0] for r in raw.select("received_at").filter(F.col("received_at").isNotNull()).orderBy("received_at").limit(n).collect()]
    if n and len(earliest) == n:
        raw = raw.filter(F.col("received_at") <= F.lit(earliest[-1]).cast("timestamp_ntz"))
    order = [F.col("received_at").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in TXN_COLUMNS if c != "received_at"
    ]
    top = raw.orderBy(*order).limit(n)
    # At most n rows: numbering them in one window is a fixed, tiny cost.
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("ordinal"), *TXN_COLUMNS)


def _values(parsed: DataFrame) -> DataFrame:
    return parsed.select(F.col("Value").alias("v"), "FraudResult")


def value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.value_histogram(_values(_parsed(spark, folder)))


def value_density(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.value_density(_values(_parsed(spark, folder)))


def category_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.category_counts(read_txn_log(spark, folder), "ProductCategory")


def channel_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.channel_counts(read_txn_log(spark, folder), "ChannelId")


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.box_stats(_values(_parsed(spark, folder)), "FraudResult")


def explore_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The whole exploration notebook as one long table of (section, item, value).

    Each section is one of the profiling jobs above; their rows are flattened
    to text so that they fit one schema and can be read as a report.  The
    numbers are parsed once for all sections that need them.
    """
    numbers = cut_lineage(_parsed(spark, folder).select(*NUMERIC_COLUMNS))
    values = _values(numbers)
    sections = {
        "column_profile": column_profile(spark, folder),
        "describe_numeric": profiling.describe(profiling.numeric_long(numbers, NUMERIC_COLUMNS), NUMERIC_COLUMNS),
        "preview_rows": preview_rows(spark, folder),
        "value_histogram": profiling.value_histogram(values),
        "value_density": profiling.value_density(values),
        "category_counts": category_counts(spark, folder),
        "channel_counts": channel_counts(spark, folder),
        "box_stats": profiling.box_stats(values, "FraudResult"),
    }
    out = None
    for name, df in sections.items():
        first = df.columns[0]
        part = df.select(
            F.lit(name).alias("section"),
            F.col(first).cast("string").alias("item"),
            F.to_json(F.struct(*[F.col(c) for c in df.columns[1:]])).alias("value"),
        )
        out = part if out is None else out.unionByName(part)
    return out
