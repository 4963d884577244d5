"""Values of cluster profiles, saved encoders and saved scoring pipelines."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from txrisk.operators import scoring
from txrisk.operators.scoring import resolve_model
from txrisk.operators.woe import WoeEncoderModel
from txrisk.plans import customers, encoding, serving
from txrisk.schema import KEY, LABEL
from txrisk.sources.tables import read_model_versions


def _latest(spark, pattern):
    root = spark.sparkContext.getCheckpointDir().replace("file:", "")
    return max(glob.glob(f"{root}/txrisk/{pattern}"), key=os.path.getmtime)


def test_cluster_profile_describes_the_members(spark, small_dir):
    labels = customers.run_labels(spark, small_dir).labels.filter("Cluster is not null")
    means = {r.Cluster: r for r in labels.groupBy("Cluster").agg(
        F.avg("Recency").alias("r"), F.avg("Frequency").alias("f"), F.avg("Monetary").alias("m"), F.count("*").alias("n"), F.max(LABEL).alias("high")).collect()}
    for r in customers.cluster_profile(spark, small_dir).collect():
        own = means[r.Cluster]
        assert (r.Mean_Recency, r.Mean_Frequency, r.Mean_Monetary) == pytest.approx((own.r, own.f, own.m), rel=1e-3, abs=1e-3)
        assert r.customers == own.n and r.High_Risk_Label.startswith("YES") == (own.high == 1)


def test_saved_encoder_encodes_as_the_fitted_one(spark, small_dir):
    summary = {r.feature: r for r in encoding.woe_fit(spark, small_dir).collect()}
    loaded = WoeEncoderModel.load(_latest(spark, "woe_encoder-*/encoder"))
    assert {r.feature: r for r in loaded.summary_frame(spark).collect()} == summary
    matrix = encoding.numeric_feature_matrix(spark, small_dir)
    encoded = loaded.with_mode("fitted").transform(matrix).select(KEY, *encoding.WOE_FEATURES)
    assert encoded.exceptAll(encoding.woe_transform_fitted(spark, small_dir)).isEmpty()


def test_saved_pipeline_scores_as_the_model_in_memory(spark, small_dir):
    model = resolve_model(read_model_versions(spark, small_dir))
    expected = scoring.score(encoding.woe_transform_fitted(spark, small_dir), model, [KEY])
    saved = serving.score_saved_model(spark, small_dir)
    assert saved.count() == expected.count() and saved.select(*expected.columns).exceptAll(expected).isEmpty()
