from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from tests.kmeans_reference import kmeans
from txrisk.operators import features as feat
from txrisk.operators import segmentation as seg
from txrisk.plans import customers as cu


@pytest.mark.parametrize(
    "job,sql",
    [
        (cu.customer_aggregates, cu.CUSTOMER_AGGREGATES_SQL),
        (cu.temporal_features, cu.TEMPORAL_FEATURES_SQL),
        (cu.rfm_metrics, cu.RFM_METRICS_SQL),
        (cu.customer_features_as_of, cu.CUSTOMER_FEATURES_AS_OF_SQL),
        (cu.rfm_standardize, cu.RFM_STANDARDIZE_SQL),
    ],
)
def test_customer_jobs_match_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duck(sql, mid_dir), rel=1e-9, abs_=1e-6)


def _unit_rows(spark):
    rows = [
        ("1", "101", 100.0, dt.datetime(2023, 1, 15, 10)),
        ("1", "102", 50.0, dt.datetime(2023, 1, 15, 11)),
        ("2", "201", 200.0, dt.datetime(2023, 2, 1, 12)),
        ("2", "202", 200.0, dt.datetime(2023, 2, 1, 13)),
        ("3", "301", 300.0, dt.datetime(2023, 3, 10, 14)),
    ]
    return spark.createDataFrame(
        [(c, t, v, ts, ts) for c, t, v, ts in rows],
        "CustomerId string, TransactionId string, Value double, TransactionStartTime timestamp_ntz, received_at timestamp_ntz",
    )


def test_unit_fixture_features(spark):
    summary = feat.customer_summary(_unit_rows(spark))
    got = {r["CustomerId"]: r for r in feat.with_rfm(summary).collect()}
    assert got["1"]["transaction_count"] == 2
    assert got["1"]["total_amount"] == 150.0
    assert got["1"]["average_amount"] == 75.0
    assert got["1"]["std_amount"] == pytest.approx(35.355339, abs=1e-6)
    assert got["3"]["std_amount"] == 0.0
    assert got["2"]["avg_transaction_hour"] == 12.5
    assert got["2"]["mode_transaction_month"] == 2
    assert got["1"]["avg_transaction_hour"] == 10.5
    assert got["1"]["mode_transaction_month"] == 1
    assert [got[c]["Recency"] for c in "123"] == [55, 38, 1]


def test_edge_rules(spark):
    # Tied mode picks the smallest month; a part day counts as no day.
    times = [dt.datetime(2023, m, 1) for m in (3, 3, 1, 1, 7, 7)]
    df = spark.createDataFrame(
        [("c", str(i), 1.0, t, t) for i, t in enumerate(times)],
        "CustomerId string, TransactionId string, Value double, TransactionStartTime timestamp_ntz, received_at timestamp_ntz",
    )
    assert feat.customer_summary(df).first()["mode_transaction_month"] == 1
    df2 = spark.createDataFrame(
        [(dt.datetime(2023, 1, 1, 23), dt.datetime(2023, 1, 3, 1))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df2.select(feat.whole_days(F.col("a"), F.col("b"))).first()[0] == 1


def test_null_transaction_id_counts_zero_but_sums(spark):
    t = dt.datetime(2023, 1, 1)
    df = spark.createDataFrame(
        [("c", None, 5.0, t, t), ("c", "x", 7.0, t, t)],
        "CustomerId string, TransactionId string, Value double, TransactionStartTime timestamp_ntz, received_at timestamp_ntz",
    )
    row = feat.customer_summary(df).first()
    assert row["transaction_count"] == 1 and row["total_amount"] == 12.0


def test_kmeans_matches_numpy_and_partitioning(spark, mid_dir):
    z = cu._z_table(spark, mid_dir)
    pdf = z.select("CustomerId", "Recency", *seg.Z).toPandas()
    expect, cent = kmeans(list(pdf.CustomerId), list(pdf.Recency), pdf[seg.Z].to_numpy())
    km = seg.lloyd(z, 3)
    assert np.allclose(np.array(km.centroids), cent, atol=1e-9)
    got = {r["CustomerId"]: r["Cluster"] for r in seg.assign_clusters(z, km.centroids).collect()}
    assert all(got[c] == e for c, e in zip(pdf.CustomerId, expect))
    # Same clusters from a differently partitioned copy of the table.
    km2 = seg.lloyd(z.repartition(3, "Monetary"), 3)
    assert km2.centroids == km.centroids


def test_label_customers_invariants(spark, mid_dir):
    run = cu.run_labels(spark, mid_dir)
    labels = run.labels
    assert labels.count() == labels.select("CustomerId").distinct().count()
    high = run.state.high_risk_cluster
    per = labels.filter(F.col("Cluster").isNotNull()).groupBy("Cluster").agg(F.avg("Recency").alias("r")).collect()
    best = max(per, key=lambda r: (r["r"], -r["Cluster"]))
    assert best["Cluster"] == high
    bad = labels.filter((F.col("Cluster") == high) != (F.col("is_high_risk") == 1)).count()
    assert bad == 0
    dist = {r["is_high_risk"]: r for r in cu.seg.label_distribution(labels).collect()}
    assert set(dist) == {0, 1}
    assert sum(r["percentage"] for r in dist.values()) == pytest.approx(100.0)


def test_label_job_writes_outputs_and_state(spark, small_dir):
    import glob

    labels = cu.label_customers(spark, small_dir)
    assert labels.count() > 0
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    state_dirs = glob.glob(f"{root}/txrisk/label_customers-*/state")
    assert state_dirs
    state = cu.load_state(spark, state_dirs[-1])
    assert len(state.centroids) == 3 and 0 <= state.high_risk_cluster < 3
    for side in ("cluster_profile", "label_distribution", "customer_matrix"):
        assert glob.glob(f"{root}/txrisk/label_customers-*/{side}/*.parquet")


def test_segment_migration_counts_customers_in_both_periods(spark, small_dir):
    from txrisk.plans.transactions import load_clean

    moves = cu.segment_migration(spark, small_dir)
    rows = moves.collect()
    clean = load_clean(spark, small_dir)
    cut = F.lit(cu.DEFAULT_AS_OF).cast("timestamp_ntz")
    both = (
        clean.filter(F.col("TransactionStartTime") < cut).select("CustomerId").distinct()
        .join(clean.filter(F.col("TransactionStartTime") >= cut).select("CustomerId").distinct(), "CustomerId")
    )
    assert sum(r["customers"] for r in rows) <= both.count()
    per_before = {}
    for r in rows:
        per_before[r["cluster_before"]] = per_before.get(r["cluster_before"], 0.0) + r["share"]
    assert all(abs(v - 1.0) < 1e-9 for v in per_before.values())


def test_written_label_run_can_be_reused(spark, small_dir):
    import glob
    import os

    from txrisk.plans import encoding

    labels = cu.label_customers(spark, small_dir)
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    latest = max(glob.glob(f"{root}/txrisk/label_customers-*/customers"), key=os.path.getmtime)
    run = cu.load_label_run(spark, latest.rsplit("/", 1)[0])
    assert run.labels.exceptAll(labels).count() == 0
    design = encoding.run_design(spark, small_dir, labels=run)
    assert design.encoded().count() == labels.count()
