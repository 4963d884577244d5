"""Column names and declared schemas of the tables the jobs read."""

from __future__ import annotations

from pyspark.sql import types as T

TXN_LOG_SCHEMA = T.StructType(
    [
        T.StructField("TransactionId", T.StringType()),
        T.StructField("BatchId", T.StringType()),
        T.StructField("AccountId", T.StringType()),
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("CustomerId", T.StringType()),
        T.StructField("CurrencyCode", T.StringType()),
        T.StructField("CountryCode", T.IntegerType()),
        T.StructField("ProviderId", T.StringType()),
        T.StructField("ProductId", T.StringType()),
        T.StructField("ProductCategory", T.StringType()),
        T.StructField("ChannelId", T.StringType()),
        T.StructField("Amount", T.StringType()),
        T.StructField("Value", T.StringType()),
        T.StructField("TransactionStartTime", T.StringType()),
        T.StructField("PricingStrategy", T.IntegerType()),
        T.StructField("FraudResult", T.IntegerType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
)

TXN_COLUMNS = [f.name for f in TXN_LOG_SCHEMA.fields]

SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("customer_ref", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

MODEL_VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("stage", T.StringType()),
        T.StructField("family", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("intercept", T.DoubleType()),
        T.StructField("coefficients", T.ArrayType(T.DoubleType())),
        T.StructField("feature_names", T.ArrayType(T.StringType())),
        T.StructField("description", T.StringType()),
    ]
)

RUN_METRICS_TYPE = T.StructType(
    [
        T.StructField(name, T.DoubleType())
        for name in ("accuracy", "precision", "recall", "f1_score", "roc_auc")
    ]
)

TRACKING_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("started_at", T.TimestampNTZType()),
        T.StructField("ended_at", T.TimestampNTZType()),
        T.StructField("params", T.StringType()),
        T.StructField("metrics", RUN_METRICS_TYPE),
    ]
)

# The six per-customer behaviour features, in model order.
FEATURES = [
    "transaction_count",
    "total_amount",
    "average_amount",
    "std_amount",
    "avg_transaction_hour",
    "mode_transaction_month",
]
WOE_FEATURES = [f"{f}_WOE" for f in FEATURES]

KEY = "CustomerId"
LABEL = "is_high_risk"
