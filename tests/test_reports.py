"""Reports on labels and clusters against plain calculations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.kmeans_reference import kmeans
from txrisk.plans import activity, customers
from txrisk.plans.transactions import load_clean
from txrisk.schema import KEY, LABEL


def test_fraud_crosstab_counts_every_labelled_customer(spark, small_dir):
    label = {r[KEY]: r[LABEL] for r in customers.run_labels(spark, small_dir).labels.where(F.col(LABEL).isNotNull()).collect()}
    fraud = {r[KEY] for r in load_clean(spark, small_dir).where("FraudResult = 1").select(KEY).distinct().collect()}
    for r in activity.label_fraud_crosstab(spark, small_dir).collect():
        own = [c for c, v in label.items() if v == r[LABEL]]
        expected = sum((c in fraud) == bool(r.has_fraud) for c in own)
        assert (r.customers, r.share) == (expected, pytest.approx(expected / len(own)))


def test_inertia_of_each_number_of_clusters(spark, small_dir):
    rows = customers.rfm_standardize(spark, small_dir).collect()
    recency = {r[KEY]: r.Recency for r in customers.rfm_metrics(spark, small_dir).collect()}
    columns = [c for c in rows[0].asDict() if c.lower().startswith("z_") or c.lower().endswith("_z")]
    assert len(columns) == 3
    keys, z = [r[KEY] for r in rows], np.array([[r[c] for c in columns] for r in rows])
    for r in customers.kmeans_inertia_by_k(spark, small_dir, ks=[2, 4]).collect():
        own, centres = kmeans(keys, [recency[k] for k in keys], z, r.k)
        assert r.inertia == pytest.approx(((z - centres[own]) ** 2).sum(), rel=1e-6) and r.non_empty == len(set(own))
