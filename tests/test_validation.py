"""Backtest, label sensitivity and request audit against step-by-step calculations with the single jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from txrisk.operators import features as feat
from txrisk.plans import customers, encoding, monitoring, serving, validation
from txrisk.plans.transactions import load_clean
from txrisk.schema import FEATURES, KEY, LABEL, WOE_FEATURES
from txrisk.session import cut_lineage


def _state(clean, moment):
    """The labelled numeric matrix from only the rows known at a moment."""
    table = cut_lineage(feat.with_rfm(feat.customer_summary(feat.rows_known_at(clean, moment))))
    return cut_lineage(encoding.numeric_matrix_from(customers.customer_matrix_from(customers.label_table(table))))


def test_sensitivity_equals_separate_labellings(spark, small_dir):
    base = {r[KEY]: r[LABEL] for r in customers.run_labels(spark, small_dir).labels.collect()}
    got = {r.setting: tuple(r)[1:] for r in validation.label_sensitivity(spark, small_dir).collect()}
    assert len(got) == 5
    for name, choice in (("value=Amount", {"value": "Amount"}), ("time=received_at", {"time": "received_at"}), ("clusters=4", {"k": 4})):
        other = {r[KEY]: r[LABEL] for r in customers.run_labels(spark, small_dir, **choice).labels.collect()}
        both = [(base[c], other[c]) for c in base if base[c] is not None and other[c] is not None]
        assert got[name] == (len(both), sum(a for a, _ in both), sum(b for _, b in both), sum(a != b for a, b in both))
    with pytest.raises(ValueError, match="at least"):
        validation.compare_labels(load_clean(spark, small_dir).limit(2), {"clusters=9": ("Value", "TransactionStartTime", 9)})


def test_audit_equals_features_of_the_rows_received_by_then(spark, small_dir):
    got = {r.request_id: r for r in monitoring.request_feature_audit(spark, small_dir).collect()}
    clean = cut_lineage(load_clean(spark, small_dir))
    requests = {r.request_id: r for r in serving.dedupe_score_requests(spark, small_dir).filter("customer_ref is not null").collect()}
    valid = {r.request_id for r in serving.validate_features(spark, small_dir).filter("valid").select("request_id").distinct().collect()}
    first = {r[0]: r[1] for r in clean.groupBy(KEY).agg(F.min("received_at")).collect()}
    assert set(got) == {i for i, r in requests.items() if i in valid and first.get(r.customer_ref, dt.datetime.max) <= r.received_at}
    design = encoding.run_design(spark, small_dir)
    sent = {r.request_id: r for r in serving.parse_score_requests(spark, small_dir).filter(F.col("request_id").isin(list(got))).collect()}
    heavy = [i for i in got if got[i].customer_ref == "CustomerId_7"][:3]
    for request_id in [*sorted(got)[:3], *heavy]:
        r = requests[request_id]
        known = feat.customer_summary(clean.filter((F.col(KEY) == r.customer_ref) & (F.col("received_at") <= F.lit(r.received_at).cast("timestamp_ntz"))))
        row = design.encoder.with_mode("fitted").transform(known.select(*[encoding.filled(F.col(f)).alias(f) for f in FEATURES])).first()
        gaps = [abs(row[f] - sent[request_id][f]) for f in WOE_FEATURES]
        assert got[request_id].largest_gap == pytest.approx(max(gaps))
        assert got[request_id].worst_feature == WOE_FEATURES[gaps.index(max(gaps))]
        assert got[request_id].class_differs == ((got[request_id].sent_probability >= 0.5) != (got[request_id].expected_probability >= 0.5))


def test_audit_reads_the_transactions_once(spark, small_dir, monkeypatch):
    reads = []
    for module in (customers, monitoring):
        monkeypatch.setattr(module, "load_clean", lambda *args: reads.append(args) or load_clean(*args))
    assert monitoring.request_feature_audit(spark, small_dir).count() > 0
    assert len(reads) == 1
