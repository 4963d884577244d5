"""Reports over the clean transactions: volumes, fraud, activity and data quality.

All are grouped aggregates with partial aggregation, so a customer or
category holding a large share of rows is combined map-side before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.parsing import strip_ws
from txrisk.schema import KEY, TXN_COLUMNS


def category_key(c: Column) -> Column:
    return F.lower(strip_ws(c))


def daily_volume(clean: DataFrame) -> DataFrame:
    return clean.groupBy(
        F.to_date("TransactionStartTime").alias("event_date"), category_key(F.col("ProductCategory")).alias("category")
    ).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("Value").alias("total_value"),
        F.count_distinct(KEY).alias("customers"),
    )


def top_customers_by_value(clean: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest total value (NaN totals last)."""
    totals = clean.groupBy(KEY).agg(F.sum("Value").alias("total_value"), F.count(F.lit(1)).alias("transactions"))
    order = [F.isnan("total_value").asc(), F.desc("total_value"), F.asc(KEY)]
    # orderBy + limit plans as a distributed top-k (each task keeps k rows).
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), KEY, "total_value", "transactions"
    )


def fraud_rate_by_category(clean: DataFrame) -> DataFrame:
    fraud = F.col("FraudResult") == 1
    return clean.groupBy(category_key(F.col("ProductCategory")).alias("category")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(fraud).alias("frauds"),
        (F.count_if(fraud) / F.count(F.lit(1))).alias("fraud_rate"),
        F.coalesce(F.sum(F.when(fraud, F.col("Value"))), F.lit(0.0)).alias("fraud_value"),
    )


def customer_monthly_activity(clean: DataFrame) -> DataFrame:
    amount = F.col("Amount")
    return clean.groupBy(KEY, F.trunc(F.to_date("TransactionStartTime"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count_if(amount >= 0).alias("debits"),
        F.count_if(amount < 0).alias("credits"),
        F.sum("Value").alias("total_value"),
    )


def account_customer_links(clean: DataFrame) -> DataFrame:
    """Distinct accounts and subscriptions per customer, and accounts shared with others."""
    pairs = clean.select(KEY, "AccountId").distinct()
    owners = pairs.groupBy("AccountId").agg(F.count(F.lit(1)).alias("_owners"))
    shared = (
        pairs.join(owners, "AccountId")
        .groupBy(KEY)
        .agg(F.count_if(F.col("_owners") > 1).alias("shared_accounts"))
    )
    counts = clean.groupBy(KEY).agg(
        F.count_distinct("AccountId").alias("accounts"), F.count_distinct("SubscriptionId").alias("subscriptions")
    )
    return counts.join(shared, KEY, "left").select(
        KEY, "accounts", "subscriptions", F.coalesce("shared_accounts", F.lit(0)).cast("bigint").alias("shared_accounts")
    )


def batch_reconciliation(raw: DataFrame, usable: Column, value: Column) -> DataFrame:
    """Per batch: received, kept, quarantined, re-sent copies and kept value."""
    per_row = raw.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    copies = per_row.groupBy("BatchId").agg((F.sum("_n") - F.count(F.lit(1))).alias("copies"))
    tagged = raw.select("BatchId", usable.alias("_ok"), value.alias("_v"))
    totals = tagged.groupBy("BatchId").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if("_ok").alias("kept"),
        F.coalesce(F.sum(F.when(F.col("_ok"), F.col("_v"))), F.lit(0.0)).alias("kept_value"),
    )
    return totals.join(copies, "BatchId").select(
        "BatchId",
        "received",
        "kept",
        (F.col("received") - F.col("kept")).alias("quarantined"),
        F.col("copies").cast("bigint").alias("copies"),
        "kept_value",
    )


def approx_distinct_customers_daily(clean: DataFrame, log_entries: int = 14) -> DataFrame:
    """Per day: exact row count and a theta-sketch estimate of distinct customers.

    The sketch keeps 2 ** ``log_entries`` hashes: days with fewer customers are
    counted exactly, and the estimate above has a standard error under 1%.
    """
    return clean.groupBy(F.to_date("TransactionStartTime").alias("event_date")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.theta_sketch_estimate(F.theta_sketch_agg(KEY, log_entries)).cast("bigint").alias("customers"),
    )
