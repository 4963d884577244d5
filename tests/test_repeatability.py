"""Results that must not depend on partitioning, and request bodies that aren't JSON objects."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from txrisk.functions.request_body import with_request_fields
from txrisk.operators.reports import approx_distinct_customers_daily
from txrisk.operators.scoring import match_requests
from txrisk.schema import KEY, WOE_FEATURES

BODY = json.dumps({f: 0.5 for f in WOE_FEATURES})


@pytest.mark.parametrize(
    "body, bad",
    [(BODY, False), (f"  {BODY}\n", False), (f"{BODY} trailing words", True), (f"{BODY}{{}}", True), (f"{BODY},{BODY}", True),
     (BODY.replace('"', "'"), True), (f"[{BODY}]", True), ("", True), (None, True), ("7", True), (BODY[:-1], True)],
)
def test_only_one_json_object_is_a_body(spark, body, bad):
    row = with_request_fields(spark.createDataFrame([(body,)], "body string")).first()
    assert row.parse_error == bad and (row.reasons == []) == (not bad)


def test_daily_customers_are_exact_on_small_days_and_close_on_large(spark):
    days = spark.range(60_000).select(
        F.when(F.col("id") < 90, F.lit("2023-01-01")).otherwise("2023-01-02").cast("timestamp_ntz").alias("TransactionStartTime"),
        F.concat(F.lit("c"), F.col("id")).alias(KEY),
    )
    small, large = approx_distinct_customers_daily(days.union(days)).orderBy("event_date").collect()
    assert small.customers == 90 and small.transactions == 180
    assert abs(large.customers - 59_910) < 0.05 * 59_910


def test_unnamed_requests_stay_unknown(spark):
    at = F.lit("2023-01-01").cast("timestamp_ntz").alias("received_at")
    requests = spark.createDataFrame([(1, None), (2, "a"), (3, "b"), (4, None)], "request_id long, customer_ref string").select("*", at)
    totals = spark.createDataFrame([("a", 3, 9.0)], "CustomerId string, transaction_count long, total_amount double")
    got = {r.request_id: (r.known, r.transaction_count) for r in match_requests(requests, totals).collect()}
    assert got == {1: (False, None), 2: (True, 3), 3: (False, None), 4: (False, None)}
