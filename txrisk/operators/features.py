"""Per-customer behaviour features and RFM values.

Everything per customer comes out of a single ``groupBy(CustomerId)``: the
counts, sums and moments, the temporal features and the latest event time that
recency needs.  Each aggregate has a partial (map-side) form, so a customer
holding a large share of all rows reaches its reducer as one partial row per
map task rather than as raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.parsing import strip_ws
from txrisk.operators.state import LATEST, customer_state, feature_columns
from txrisk.schema import KEY
from txrisk.session import cut_lineage

DAY_MICROS = 86_400_000_000


def customer_summary(clean: DataFrame) -> DataFrame:
    """One row per customer with every feature the jobs need."""
    return summary_of(customer_state(clean))


def summary_of(state: DataFrame, *keep: str) -> DataFrame:
    """The features, latest times and number of rows of customer states."""
    fraud = ["has_fraud"] if "has_fraud" in state.columns else []
    features = [column.alias(name) for name, column in feature_columns().items()]
    return state.select(*keep, KEY, *features, *LATEST, F.col("n_rows").alias("rows"), *fraud)


def customer_aggregates(summary: DataFrame) -> DataFrame:
    return summary.select(KEY, "transaction_count", "total_amount", "average_amount", "std_amount")


def temporal_features(summary: DataFrame) -> DataFrame:
    return summary.select(KEY, "avg_transaction_hour", "mode_transaction_month")


#: Usage features: the column and the text that each of them counts.
USAGE = {
    "airtime_count": ("ProductCategory", "airtime"),
    "financial_services_count": ("ProductCategory", "financial_services"),
    "channel_1_count": ("ChannelId", "channelid_1"),
    "channel_2_count": ("ChannelId", "channelid_2"),
    "channel_3_count": ("ChannelId", "channelid_3"),
    "channel_5_count": ("ChannelId", "channelid_5"),
}


def usage_counts(clean: DataFrame) -> DataFrame:
    """How often each customer used the common categories and channels, white space around them and case aside."""
    return clean.groupBy(KEY).agg(*(F.count_if(F.lower(strip_ws(F.col(c))) == text).alias(name) for name, (c, text) in USAGE.items()))


def whole_days(start: Column, end: Column) -> Column:
    """Number of whole 24-hour periods from ``start`` to ``end``, rounded down."""
    return F.floor(F.timestamp_diff("MICROSECOND", start, end) / F.lit(DAY_MICROS)).cast("bigint")


def with_rfm(summary: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Adds Recency, Frequency and Monetary.

    Without ``as_of`` the snapshot is the latest event time over all customers
    plus 24 hours, taken from a one-row aggregate that is broadcast (its size
    is fixed at one row whatever the data size).  The customers are written to
    the checkpoint folder first, so the transactions are read once.
    """
    if as_of is None:
        summary = cut_lineage(summary)
        snap = summary.agg(
            (F.max("last_transaction_time") + F.expr("INTERVAL 24 HOURS")).alias("_snapshot")
        )
        base = summary.crossJoin(F.broadcast(snap))
        snapshot = F.col("_snapshot")
    else:
        base = summary
        snapshot = F.lit(as_of).cast("timestamp_ntz")
    return base.withColumns(
        {
            "Recency": whole_days(F.col("last_transaction_time"), snapshot),
            "Frequency": F.col("transaction_count"),
            "Monetary": F.col("total_amount"),
        }
    ).drop("_snapshot")


def rfm_metrics(summary: DataFrame) -> DataFrame:
    return with_rfm(summary).select(KEY, "Recency", "Frequency", "Monetary")


def rows_known_at(clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Rows that had happened before ``as_of`` and had arrived by then."""
    moment = F.lit(as_of).cast("timestamp_ntz")
    return clean.filter((F.col("TransactionStartTime") < moment) & (F.col("received_at") <= moment))


def customer_features_as_of(clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Point-in-time features: only what could be known at ``as_of``."""
    summary = customer_summary(rows_known_at(clean, as_of))
    return with_rfm(summary, as_of=as_of).select(
        KEY,
        "transaction_count",
        "total_amount",
        "average_amount",
        "std_amount",
        "avg_transaction_hour",
        "mode_transaction_month",
        "Recency",
        "Frequency",
        "Monetary",
    )
