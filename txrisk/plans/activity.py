"""Activity and data-quality reports over the clean transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.parsing import parse_number, parse_wallclock
from txrisk.operators import reports
from txrisk.plans.customers import run_labels
from txrisk.plans.transactions import CLEAN_ROWS_SQL, load_clean
from txrisk.schema import KEY, LABEL
from txrisk.sources.tables import read_txn_log

DAILY_VOLUME_SQL = CLEAN_ROWS_SQL + r"""
SELECT CAST(TransactionStartTime AS DATE) AS event_date,
       lower(regexp_replace(ProductCategory, '^\s+|\s+$', '', 'g')) AS category,
       count(*) AS transactions, sum(Value) AS total_value, count(DISTINCT CustomerId) AS customers
FROM clean GROUP BY 1, 2
"""

TOP_CUSTOMERS_BY_VALUE_SQL = CLEAN_ROWS_SQL + """
, t AS (SELECT CustomerId, sum(Value) AS total_value, count(*) AS transactions FROM clean GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY isnan(total_value), total_value DESC, CustomerId) AS INTEGER) AS rank,
       CustomerId, total_value, transactions
FROM t ORDER BY rank LIMIT 10
"""

FRAUD_RATE_BY_CATEGORY_SQL = CLEAN_ROWS_SQL + r"""
SELECT lower(regexp_replace(ProductCategory, '^\s+|\s+$', '', 'g')) AS category,
       count(*) AS transactions, count(*) FILTER (WHERE FraudResult = 1) AS frauds,
       (count(*) FILTER (WHERE FraudResult = 1))::DOUBLE / count(*) AS fraud_rate,
       coalesce(sum(Value) FILTER (WHERE FraudResult = 1), 0.0) AS fraud_value
FROM clean GROUP BY 1
"""

CUSTOMER_MONTHLY_ACTIVITY_SQL = CLEAN_ROWS_SQL + """
SELECT CustomerId, CAST(date_trunc('month', TransactionStartTime) AS DATE) AS month,
       count(*) AS transactions, count(*) FILTER (WHERE Amount >= 0) AS debits,
       count(*) FILTER (WHERE Amount < 0) AS credits, sum(Value) AS total_value
FROM clean GROUP BY 1, 2
"""

ACCOUNT_CUSTOMER_LINKS_SQL = CLEAN_ROWS_SQL + """
, pairs AS (SELECT DISTINCT CustomerId, AccountId FROM clean)
, owners AS (SELECT AccountId, count(*) AS o FROM pairs GROUP BY 1)
SELECT c.CustomerId, count(DISTINCT c.AccountId) AS accounts, count(DISTINCT c.SubscriptionId) AS subscriptions,
       (SELECT count(*) FROM pairs p JOIN owners w USING (AccountId) WHERE p.CustomerId = c.CustomerId AND w.o > 1) AS shared_accounts
FROM clean c GROUP BY c.CustomerId
"""

APPROX_DISTINCT_CUSTOMERS_DAILY_SQL = CLEAN_ROWS_SQL + """
SELECT CAST(TransactionStartTime AS DATE) AS event_date, count(*) AS transactions,
       count(DISTINCT CustomerId) AS customers
FROM clean GROUP BY 1
"""


BATCH_RECONCILIATION_SQL = CLEAN_ROWS_SQL + """
, per AS (
  SELECT BatchId, count(*) AS received,
         count(*) FILTER (WHERE CustomerId IS NOT NULL AND Value IS NOT NULL AND TransactionStartTime IS NOT NULL) AS kept,
         coalesce(sum(Value) FILTER (WHERE CustomerId IS NOT NULL AND Value IS NOT NULL AND TransactionStartTime IS NOT NULL), 0.0) AS kept_value
  FROM typed GROUP BY 1
), d AS (SELECT BatchId, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM txn_log) GROUP BY 1)
SELECT BatchId, received, kept, received - kept AS quarantined, received - distinct_rows AS copies, kept_value
FROM per JOIN d USING (BatchId)
"""


def daily_volume(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_volume(load_clean(spark, folder))


def top_customers_by_value(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    return reports.top_customers_by_value(load_clean(spark, folder), k)


def fraud_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.fraud_rate_by_category(load_clean(spark, folder))


def customer_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    return reports.customer_monthly_activity(load_clean(spark, folder))


def account_customer_links(spark: SparkSession, folder: str) -> DataFrame:
    return reports.account_customer_links(load_clean(spark, folder))


def batch_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_txn_log(spark, folder)
    value = parse_number(F.col("Value"))
    usable = F.col(KEY).isNotNull() & value.isNotNull() & parse_wallclock(F.col("TransactionStartTime")).isNotNull()
    return reports.batch_reconciliation(raw, usable, value)


def approx_distinct_customers_daily(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_customers_daily(load_clean(spark, folder))


def label_fraud_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per (proxy label, any confirmed fraud), with the share within each label."""
    customers = run_labels(spark, folder).customers.filter(F.col(LABEL).isNotNull())
    counts = customers.groupBy(LABEL, F.coalesce("has_fraud", F.lit(0)).alias("has_fraud")).agg(
        F.count(F.lit(1)).alias("customers")
    )
    cells = spark.createDataFrame([(a, b) for a in (0, 1) for b in (0, 1)], f"{LABEL} int, has_fraud int")
    per_label = counts.groupBy(LABEL).agg(F.sum("customers").alias("_all"))
    return (
        cells.join(counts, [LABEL, "has_fraud"], "left")
        .join(per_label, LABEL, "left")
        .select(
            LABEL,
            "has_fraud",
            F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
            F.coalesce(F.try_divide(F.col("customers").cast("double"), F.col("_all")), F.lit(0.0)).alias("share"),
        )
    )
