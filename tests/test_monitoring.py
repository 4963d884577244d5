"""Drift and reasons against plain calculations; choice of columns; very long integers in CSV files."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.operators.drift import daily_score_drift, population_stability
from txrisk.operators.scoring import RegisteredModel, logit, reasons
from txrisk.plans import customers, monitoring
from txrisk.sources.csv_export import read_csv_export


def test_daily_drift(spark):
    rng = np.random.default_rng(4)
    rows = [(f"2023-01-0{1 + i % 3}", "app", round(float(rng.beta(1 + i % 3, 2)), 2)) for i in range(300)] + [("2023-01-01", "desk", 0.5)]
    scored = spark.createDataFrame(rows, "day string, source string, p double").withColumn("day", F.to_date("day"))
    got = {(str(r.day), r.source): r for r in daily_score_drift(scored.repartition(5)).collect()}
    assert set(got) == {r[:2] for r in rows}
    for (day, source), r in got.items():
        own, every = (np.array([p for d, s, p in rows if s == source and d in days]) for days in ([day], {d for d, _, _ in rows}))
        gap = max(abs((own <= x).mean() - (every <= x).mean()) for x in every)
        want = [len(own), own.mean(), *np.quantile(own, [0.1, 0.5, 0.9]), (own >= 0.5).mean(), gap]
        assert list(r)[2:] == pytest.approx(want, abs=1e-12)


def test_stability_index(spark):
    training = spark.createDataFrame([(0.0, 1.0), (1.0, 1.0)] * 2, "a double, b double")
    # 0.5 ties and goes to the lower level; 9 lies beyond the outermost one.
    batch = spark.createDataFrame([(0.5, 3.0), (0.6, 1.0), (9.0, -2.0), (1.0, 1.0)], "a double, b double")
    a, b = population_stability(training, batch, ["a", "b"]).collect()
    assert (a.feature, a.levels, a.customers, a.requests) == ("a", 2, 4, 4) and a.psi == pytest.approx(0.274586, abs=1e-6)
    assert (b.levels, b.psi) == (1, 0.0)
    assert population_stability(training, batch.limit(0), ["a"]).first().psi is None


def test_reasons_add_up(spark):
    model = RegisteredModel("m", 1, 0.25, [2.0, -1.0, 0.0], ["b_WOE", "a_WOE", "c_WOE"], "run")
    df = spark.createDataFrame([("x", 5.0, 6.0, 7.0, 0.0, 1.5, 9.0)], "id string, a double, b double, c double, a_WOE double, b_WOE double, c_WOE double")
    rows = reasons(df, model, "id", {f"{f}_WOE": f for f in "abc"}).orderBy("rank").collect()
    assert [(r.feature, r.value, r.woe, r.contribution, r["rank"]) for r in rows] == [("b", 6.0, 1.5, 3.0, 1), ("a", 5.0, 0.0, 0.0, 2), ("c", 7.0, 9.0, 0.0, 3)]
    assert math.isclose(0.25 + sum(r.contribution for r in rows), df.select(logit(model)).first()[0])


def test_monitoring_jobs(spark, small_dir):
    daily = monitoring.score_drift_daily(spark, small_dir).collect()
    assert daily and all(0 <= r.drift <= 1 and r.p10 <= r.p50 <= r.p90 for r in daily)
    index = monitoring.woe_stability_index(spark, small_dir).collect()
    assert len(index) == 6 and all(r.psi >= 0 and r.requests == sum(d.requests for d in daily) for r in index)
    explained = monitoring.score_reasons(spark, small_dir)
    assert explained.count() == 6 * explained.select("CustomerId").distinct().count()


def test_preview_of_chosen_columns(spark, small_dir):
    ids = [r.CustomerId for r in customers.preview_customer_matrix(spark, small_dir).collect()]
    assert len(ids) == 5 and ids == sorted(ids)


def test_value_and_time_columns_can_be_chosen(spark, small_dir):
    usual = {r.CustomerId: r for r in customers.customer_table(spark, small_dir).collect()}
    other = {r.CustomerId: r for r in customers.customer_table(spark, small_dir, "Amount", "received_at").collect()}
    assert set(usual) == set(other)
    assert all(r.last_transaction_time == r.last_received_at for r in other.values())
    assert any(r.Monetary != usual[c].Monetary for c, r in other.items())


def test_csv_integers_of_any_length(spark, tmp_path):
    (tmp_path / "t.csv").write_text(f"small,wide,huge\n5,3000000000,{'9' * 40}\nNA,7,5\n")
    df = read_csv_export(spark, str(tmp_path))
    assert dict(df.dtypes) == {"small": "int", "wide": "double", "huge": "double"}
    assert [tuple(r) for r in df.collect()] == [(5, 3e9, 1e40), (None, 7.0, 5.0)]
