"""Watching the scorecard in use: drift of callers' inputs and scores, and reasons behind a score."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.functions.request_body import with_request_fields
from txrisk.functions.rows import keep_where
from txrisk.operators import drift, scoring
from txrisk.operators.features import summary_of, with_rfm
from txrisk.operators.history import add_up_to_requests, split_at_requests
from txrisk.operators.state import feature_columns, merge_states
from txrisk.plans.customers import label_table
from txrisk.plans.encoding import filled, run_design
from txrisk.plans.serving import dedupe_score_requests
from txrisk.plans.transactions import load_clean
from txrisk.schema import FEATURES, KEY, LABEL, WOE_FEATURES
from txrisk.session import cut_lineage
from txrisk.sources.tables import read_model_versions


def _valid_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid request once, with the features it sends."""
    checked = with_request_fields(dedupe_score_requests(spark, folder))
    return keep_where(checked, F.size("reasons") == 0).select("received_at", "source", *WOE_FEATURES)


def score_drift_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Spread of the Production scores per day and source, to spot callers whose inputs drift."""
    model = scoring.resolve_model(read_model_versions(spark, folder))
    scored = _valid_requests(spark, folder).select(F.to_date("received_at").alias("day"), "source", scoring.probability(model).alias("p"))
    return drift.daily_score_drift(scored)


def woe_stability_index(spark: SparkSession, folder: str) -> DataFrame:
    """Population stability of each encoded feature between training customers and requests."""
    training = run_design(spark, folder).encoded().where(F.col(LABEL).isNotNull())
    index = drift.population_stability(training, _valid_requests(spark, folder), WOE_FEATURES)
    return index.withColumn("feature", F.regexp_replace("feature", "_WOE$", ""))


def score_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """What each feature adds to a customer's score, strongest push towards high risk first."""
    model = scoring.resolve_model(read_model_versions(spark, folder))
    run = run_design(spark, folder)
    return scoring.reasons(run.encoder.transform(run.numeric), model, KEY, dict(zip(WOE_FEATURES, FEATURES)))


def request_feature_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The encoded features that callers send against those the customer's transactions gave at that time.

    One row per valid request that names a customer known by then.  The
    expected features come from the customer's clean rows received up to the
    request, the encoder from all clean rows; both add up the same steps.
    ``worst_feature`` is the one furthest from what was sent, the first in
    model order on a tie.
    """
    model = scoring.resolve_model(read_model_versions(spark, folder))
    checked = with_request_fields(dedupe_score_requests(spark, folder))
    valid = keep_where(checked, F.size("reasons") == 0).withColumn("sent_probability", scoring.probability(model))
    sent = {name: f"sent_{name}" for name in WOE_FEATURES}
    asked = ["request_id", "source", "customer_ref", "sent_probability", *sent.values()]
    requests, steps = split_at_requests(load_clean(spark, folder), valid.withColumnsRenamed(sent), "customer_ref", asked)
    customers = cut_lineage(with_rfm(summary_of(merge_states(steps))))
    encoder = run_design(spark, folder, labels=label_table(customers)).encoder.with_mode("fitted")
    # Filling in refers to a feature three times, so each is computed before.
    found = add_up_to_requests(requests, steps).select(*asked, *[column.alias(name) for name, column in feature_columns().items()])
    expected = found.select(*asked, *[filled(F.col(name)).alias(name) for name in feature_columns()])
    gaps = [
        F.struct((-F.abs(F.col(name) - F.col(sent[name]))).alias("closeness"), F.lit(place).alias("place"), F.lit(name).alias("feature"))
        for place, name in enumerate(WOE_FEATURES)
    ]
    compared = encoder.transform(expected).withColumns({"expected_probability": scoring.probability(model), "worst": F.array_min(F.array(*gaps))})
    high = lambda p: F.col(p) >= 0.5
    return compared.select(
        "request_id", "source", "customer_ref", "sent_probability", "expected_probability", F.col("worst.feature").alias("worst_feature"),
        (-F.col("worst.closeness")).alias("largest_gap"), (high("sent_probability") != high("expected_probability")).alias("class_differs"),
    )
