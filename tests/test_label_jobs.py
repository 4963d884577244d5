"""Jobs that fit on one group of customers and apply the result to another, and counts of invalid requests."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from tests.kmeans_reference import kmeans
from txrisk.operators import features as feat
from txrisk.plans import customers, encoding, serving
from txrisk.plans.transactions import load_clean
from txrisk.schema import FEATURES

RFM = ["Recency", "Frequency", "Monetary"]


def test_proxy_label_applies_the_state_of_the_earlier_period(spark, small_dir):
    clean = load_clean(spark, small_dir)
    early = clean.where(F.col("TransactionStartTime") < F.lit(customers.DEFAULT_AS_OF).cast("timestamp_ntz"))
    fit, everyone = (feat.rfm_metrics(feat.customer_summary(rows)).toPandas() for rows in (early, clean))
    fit = fit[np.isfinite(fit.Monetary)]
    x = fit[RFM].to_numpy(float)
    cluster, centroids = kmeans(list(fit.CustomerId), list(fit.Recency), (x - x.mean(axis=0)) / x.std(axis=0))
    high = max(set(cluster), key=lambda c: fit.Recency[cluster == c].mean())
    got = {r.CustomerId: r for r in customers.proxy_label(spark, small_dir).collect()}
    assert len(got) == len(everyone) > len(fit)
    for row in everyone.itertuples():
        mine = got[row.CustomerId]
        if not math.isfinite(row.Monetary):
            assert mine.Cluster is None and mine.is_high_risk is None
            continue
        z = (np.array([row.Recency, row.Frequency, row.Monetary]) - x.mean(axis=0)) / x.std(axis=0)
        nearest = int(((centroids - z) ** 2).sum(axis=1).argmin())
        assert (mine.Cluster, mine.is_high_risk) == (nearest, int(nearest == high))


def test_numeric_matrix_fills_missing_values_and_keeps_infinities(spark):
    values = [None, float("nan"), float("inf"), float("-inf"), 2.5, 0.0]
    row = spark.createDataFrame([("c", *values, 1)], "CustomerId string, " + ", ".join(f"{f} double" for f in FEATURES) + ", is_high_risk int")
    assert list(encoding.numeric_matrix_from(row).first()) == ["c", 0.0, 0.0, float("inf"), float("-inf"), 2.5, 0.0, 1]


def test_validation_summary_counts_every_reason(spark, small_dir):
    sources = spark.read.parquet(f"{small_dir}/score_requests.parquet").select("request_id", "source", "body")
    from txrisk.functions.request_body import with_request_fields

    want = defaultdict(list)
    for r in with_request_fields(sources).select("request_id", "source", "reasons").collect():
        for reason in r.reasons or ["ok"]:
            want[r.source, reason].append(r.request_id)
    got = {(r.source, r.reason): (r.requests, r.distinct_requests) for r in serving.request_validation_summary(spark, small_dir).collect()}
    assert got == {k: (len(ids), len(set(ids))) for k, ids in want.items()} and any(reason != "ok" for _, reason in got)
