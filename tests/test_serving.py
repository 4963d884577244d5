from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from txrisk.functions.request_body import with_request_fields
from txrisk.operators import metrics, scoring
from txrisk.plans import serving as sv


@pytest.mark.parametrize(
    "job,sql",
    [
        (sv.production_model, sv.PRODUCTION_MODEL_SQL),
        (sv.best_run_per_experiment, sv.BEST_RUN_PER_EXPERIMENT_SQL),
        (sv.run_outcomes, sv.RUN_OUTCOMES_SQL),
        (sv.dedupe_score_requests, sv.DEDUPE_SCORE_REQUESTS_SQL),
    ],
)
def test_registry_and_request_jobs_match_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duck(sql, mid_dir))


def test_request_body_rules(spark):
    # Made-up request bodies covering each rule.
    bodies = [
        '{"transaction_count_WOE": 1, "total_amount_WOE": "0.31", "average_amount_WOE": NaN,'
        ' "std_amount_WOE": null, "avg_transaction_hour_WOE": "abc", "mode_transaction_month_WOE": [1], "note": "x"}',
        '{"transaction_count_WOE": 1.5',
        "",
        None,
        '{"TRANSACTION_COUNT_WOE": 1, "total_amount_WOE": Infinity, "average_amount_WOE": 0,'
        ' "std_amount_WOE": 0, "avg_transaction_hour_WOE": 0, "mode_transaction_month_WOE": 0}',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    rows = with_request_fields(df).withColumnRenamed("reasons", "r").collect()
    assert rows[0]["r"] == [
        "average_amount_WOE:not_finite",
        "std_amount_WOE:missing",
        "avg_transaction_hour_WOE:not_a_number",
        "mode_transaction_month_WOE:not_a_number",
    ]
    assert rows[0]["total_amount_WOE"] == pytest.approx(0.31)
    assert rows[0]["parse_error"] is False
    for i in (1, 2, 3):
        assert rows[i]["r"] == ["body:malformed"] and rows[i]["parse_error"] is True
    assert rows[4]["r"] == ["transaction_count_WOE:missing", "total_amount_WOE:not_finite"]


def test_threshold_and_rounding(spark):
    df = spark.createDataFrame([(0.5,), (0.49996,)], "p double")
    rows = df.select(*scoring.score_columns(F.col("p"), "v1")).collect()
    assert [r["risk_probability"] for r in rows] == [0.5, 0.5]
    assert [r["risk_class"] for r in rows] == ["High Risk", "Low Risk"]


def test_metrics_example(spark):
    df = spark.createDataFrame(
        [("a", 0, 0.1), ("b", 0, 0.5), ("c", 1, 0.5), ("d", 1, 0.9)], "CustomerId string, y int, p double"
    )
    m = metrics.classification_metrics(df, "p", "y").first()
    assert (m["accuracy"], m["precision"], m["recall"]) == (0.75, 1.0, 0.5)
    assert m["f1_score"] == pytest.approx(0.666667, abs=1e-6)
    assert metrics.roc_auc(df, "p", "y", "CustomerId").first()["roc_auc"] == 0.875
    assert metrics.roc_auc(df.filter("y = 1"), "p", "y", "CustomerId").first()["roc_auc"] is None


def test_auc_matches_mllib(spark, small_dir):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    probs = sv._probabilities(spark, small_dir).filter(F.col("is_high_risk").isNotNull())
    ours = metrics.roc_auc(probs, "p", "is_high_risk", "CustomerId").first()["roc_auc"]
    ev = BinaryClassificationEvaluator(rawPredictionCol="p", labelCol="y", numBins=0)
    theirs = ev.evaluate(probs.withColumn("y", F.col("is_high_risk").cast("double")))
    assert ours == pytest.approx(theirs, abs=1e-12)
    approx = metrics.binned_roc_auc(probs, "p", "is_high_risk").first()["roc_auc"]
    assert abs(approx - ours) <= 0.01


def test_saved_pipeline_scores_like_batch(spark, small_dir):
    saved = sv.score_saved_model(spark, small_dir)
    assert saved.count() == saved.select("CustomerId").distinct().count()
    with pytest.raises(FileNotFoundError):
        sv.score_with_saved_pipeline(spark, "/nonexistent/pipeline", saved)


def test_missing_model_fails_before_reading(spark, tmp_path, small_dir):
    # A registry with no Production version at all.
    reg = spark.read.parquet(f"{small_dir}/model_versions.parquet").withColumn("stage", F.lit("Archived"))
    folder = tmp_path / "tables"
    reg.write.parquet(str(folder / "model_versions.parquet"))
    with pytest.raises(scoring.NoUsableModel):
        sv.score_requests_batch(spark, str(folder))


def test_match_requests_with_a_hot_customer(spark):
    import datetime as dt

    t = dt.datetime(2023, 1, 1)
    # Made-up requests: one customer named on most rows, a null ref, an unknown ref, repeats.
    reqs = [(i, t, "hot") for i in range(50)] + [(100, t, None), (101, t, "ghost"), (102, t, "cold"), (102, t, "cold")]
    requests = spark.createDataFrame(reqs, "request_id bigint, received_at timestamp_ntz, customer_ref string")
    aggs = spark.createDataFrame(
        [("hot", 900, 1.5e6), ("cold", 2, 30.0), ("Hot", 1, 1.0)],
        "CustomerId string, transaction_count bigint, total_amount double",
    )
    got = scoring.match_requests(requests, aggs, hot_share=0.1)
    rows = got.collect()
    assert len(rows) == len(reqs)
    by_ref = {}
    for r in rows:
        by_ref.setdefault(r["customer_ref"], []).append(r)
    assert all(r["known"] and r["transaction_count"] == 900 for r in by_ref["hot"])
    assert len(by_ref["cold"]) == 2 and all(r["known"] for r in by_ref["cold"])
    assert not by_ref[None][0]["known"] and by_ref[None][0]["transaction_count"] is None
    assert not by_ref["ghost"][0]["known"]


def test_score_bands_follow_their_edges(spark, small_dir):
    bands = sv.score_distribution(spark, small_dir).orderBy("band").collect()
    assert [r["band"] for r in bands] == list(range(20))
    assert sum(r["customers"] for r in bands) == sv._probabilities(spark, small_dir).count()
    assert all(r["high_risk"] == 0 for r in bands[:10])
