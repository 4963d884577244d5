"""Scorecard jobs against plain calculations on small or collected tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.operators import metrics, scoring
from txrisk.operators.features import rows_known_at, with_rfm, customer_summary
from txrisk.operators.scorecard import collinearity
from txrisk.plans import customers, encoding, serving, validation
from txrisk.plans.transactions import load_clean
from txrisk.schema import FEATURES, KEY, LABEL, WOE_FEATURES
from txrisk.session import cut_lineage
from txrisk.sources.tables import read_model_versions


def test_calibration_of_ties_and_single_classes(spark):
    rows = [("a", 0.9, 1), ("b", 0.5, 0), ("c", 0.5, 1), ("d", 0.1, 0), ("e", 0.7, None)]
    table = spark.createDataFrame(rows, "k string, p double, y int")
    got = [tuple(r) for r in metrics.calibration(table, "p", "y", "k").orderBy("tenth").collect()]
    assert got == [(1, 1, 0.9, 1, 1.0, 0.5, 0.0), (3, 2, 0.5, 1, 0.5, 1.0, 0.5), (8, 1, 0.1, 0, 0.0, 1.0, 1.0)]
    only_low = metrics.calibration(table.filter("y = 0"), "p", "y", "k").orderBy("tenth").collect()
    assert [(r.tenth, r.captured_high, r.captured_low) for r in only_low] == [(1, None, 0.5), (6, None, 1.0)]
    assert metrics.calibration(table.limit(0), "p", "y", "k").count() == 0


def test_collinearity_equals_least_squares(spark):
    rng = np.random.default_rng(5)
    a, b = rng.normal(size=(2, 60))
    values = {"a": a, "b": b, "c": a + 0.3 * b + 0.1 * rng.normal(size=60), "one": np.ones(60), "d": -2 * b + 7}
    table = spark.createDataFrame([tuple(map(float, r)) for r in zip(*values.values())], list(values))
    got = {r.feature: r for r in collinearity(table, list(values)).collect()}
    assert tuple(got["one"])[1:] == (None, None, None)
    assert (got["b"].closest, got["d"].closest, got["b"].vif, got["d"].vif) == ("d", "b", math.inf, math.inf)
    assert got["b"].correlation == pytest.approx(-1)
    for name, others in (("a", "bc"), ("c", "ab")):
        x = np.column_stack([np.ones(60), *[values[o] for o in others]])
        rest = values[name] - x @ np.linalg.lstsq(x, values[name], rcond=None)[0]
        assert got[name].vif == pytest.approx(np.var(values[name]) / np.var(rest))
    assert [tuple(r) for r in collinearity(table, ["a", "one"]).collect()] == [("a", None, None, 1.0), ("one", None, None, None)]
    assert all(r.vif is None for r in collinearity(table.limit(0), ["a", "b"]).collect())


def test_risk_history_equals_scoring_each_day_by_itself(spark, small_dir):
    path, features = serving.save_scoring_pipeline(spark, small_dir)
    history = serving.customer_risk_history(spark, small_dir, path).collect()
    runs = {}
    for r in sorted(history, key=lambda r: (r[KEY], r.valid_from)):
        runs.setdefault(r[KEY], []).append(r)
    for own in runs.values():
        assert own[-1].valid_to is None
        for a, b in zip(own, own[1:]):
            assert a.valid_to + dt.timedelta(days=1) == b.valid_from and a.risk_class != b.risk_class
    now = {r[KEY]: r.risk_class for r in serving.score_with_saved_pipeline(spark, path, features).collect()}
    assert {c: own[-1].risk_class for c, own in runs.items()} == now

    clean = cut_lineage(load_clean(spark, small_dir))
    day = dt.date(2023, 4, 10)
    known = customer_summary(clean.filter(F.to_date("received_at") <= F.lit(day)))
    table = known.select(KEY, *[encoding.filled(F.col(f)).alias(f) for f in FEATURES])
    then = {r[KEY]: r.risk_class for r in serving.score_with_saved_pipeline(spark, path, table).collect()}
    assert then == {c: r.risk_class for c, own in runs.items() for r in own if r.valid_from <= day and (r.valid_to is None or r.valid_to >= day)}


def test_outcomes_equal_counting_by_hand(spark, small_dir):
    clean = cut_lineage(load_clean(spark, small_dir))
    cutoff, end = dt.datetime(2023, 4, 1), dt.datetime(2023, 5, 1)
    table = cut_lineage(with_rfm(customer_summary(rows_known_at(clean, cutoff))))
    labels = {r[KEY]: r[LABEL] for r in customers.label_table(table).labels.collect() if r[LABEL] is not None}
    later = [r for r in clean.select(KEY, "Value", "TransactionStartTime").collect() if cutoff <= r.TransactionStartTime < end and r[KEY] in labels]
    got = {r[LABEL]: r for r in validation.label_outcomes(clean, [cutoff, dt.datetime(2021, 1, 1)]).collect()}
    assert set(got) == {0, 1}
    for label, row in got.items():
        own = [r for r in later if labels[r[KEY]] == label]
        size, returned = sum(y == label for y in labels.values()), len({r[KEY] for r in own})
        assert tuple(row)[:4] == (cutoff.date(), label, size, returned) and row.later_transactions == len(own)
        assert row.returned_share == pytest.approx(returned / size)
        assert row.later_value == pytest.approx(sum(r.Value for r in own if r.Value is not None and math.isfinite(r.Value)))
    assert validation.label_outcomes(clean, [dt.datetime(2021, 1, 1)]).count() == 0


def test_only_a_better_challenger_is_promoted(spark, small_dir, tmp_path):
    clean, cutoff = cut_lineage(load_clean(spark, small_dir)), dt.datetime(2023, 6, 1)
    versions = read_model_versions(spark, small_dir)
    newest = versions.filter(F.col("model_name") == scoring.BEST_MODEL).agg(F.max("version")).first()[0]

    alone, = validation.challenge(clean, versions.limit(0), cutoff, str(tmp_path / "first")).collect()
    assert (alone.role, alone.version, alone.serves) == ("challenger", 1, True)
    registry = cut_lineage(spark.read.parquet(str(tmp_path / "first/registry")))
    # The same scorecard again is no better than the one that serves.
    again = {r.role: r for r in validation.challenge(clean, registry, cutoff, str(tmp_path / "second")).collect()}
    assert again["champion"].serves and not again["challenger"].serves and again["champion"].roc_auc == again["challenger"].roc_auc == alone.roc_auc
    assert not os.path.exists(tmp_path / "second")

    # A champion that ranks customers the wrong way round loses.
    wrong = registry.withColumn("coefficients", F.transform("coefficients", lambda c: -c)).withColumn("version", F.lit(newest))
    third = {r.role: r for r in validation.challenge(clean, wrong, cutoff, str(tmp_path / "third")).collect()}
    assert third["challenger"].serves and third["challenger"].version == newest + 1
    serving_now = scoring.resolve_model(spark.read.parquet(str(tmp_path / "third/registry")))
    assert serving_now.version == newest + 1 and serving_now.feature_names == WOE_FEATURES
    with pytest.raises(ValueError, match="at least 3"):
        validation.challenge(clean, versions, dt.datetime(2021, 1, 1), str(tmp_path / "early"))
