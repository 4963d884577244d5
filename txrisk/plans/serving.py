"""Serving jobs: the registry, request validation and scoring.

The model is always resolved from the registry before any feature or request
is read, so a missing model fails fast.  Scoring is a projection with the
model's coefficients inlined.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txrisk.functions.request_body import with_request_fields
from txrisk.functions.rows import keep_where
from txrisk.operators import metrics, registry, scoring
from txrisk.operators.history import DAY, states_by_day
from txrisk.operators.scoring import LinearRiskScorer, load_saved_pipeline, resolve_model
from txrisk.operators.state import feature_columns
from txrisk.operators.woe import WoeEncoderModel
from txrisk.plans.customers import customer_aggregates as customer_aggregates_job
from txrisk.plans.encoding import filled, run_design
from txrisk.plans.transactions import CLEAN_ROWS_SQL, load_clean
from txrisk.schema import FEATURES, KEY, LABEL, WOE_FEATURES
from txrisk.session import run_folder
from txrisk.sources.tables import read_model_versions, read_score_requests, read_tracking_runs

PRODUCTION_MODEL_SQL = """
SELECT model_name, arg_max(version, version) AS version, arg_max(family, version) AS family,
       arg_max(run_id, version) AS run_id, arg_max(created_at, version) AS created_at
FROM model_versions WHERE stage = 'Production' GROUP BY model_name
"""

BEST_RUN_PER_EXPERIMENT_SQL = """
WITH c AS (
  SELECT *, metrics.roc_auc AS auc FROM tracking_runs
  WHERE status = 'FINISHED' AND run_name IS NOT NULL AND metrics.roc_auc IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY experiment, run_name ORDER BY auc DESC, started_at, run_id) AS rn,
         count(*) OVER (PARTITION BY experiment, run_name) AS runs
  FROM c
)
SELECT experiment, run_name, run_id, auc AS roc_auc, started_at, params, runs FROM r WHERE rn = 1
"""

RUN_OUTCOMES_SQL = """
SELECT experiment, json_extract_string(params, '$.model_type') AS family, status,
       count(*) AS runs, min(metrics.roc_auc) AS min_auc, max(metrics.roc_auc) AS max_auc,
       avg(metrics.roc_auc) AS mean_auc,
       avg(date_diff('microsecond', started_at, ended_at) / 60000000.0) AS mean_minutes
FROM tracking_runs GROUP BY 1, 2, 3
"""

DEDUPE_SCORE_REQUESTS_SQL = """
SELECT request_id, received_at, customer_ref, source, body FROM (
  SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_at,
         body ASC NULLS LAST, customer_ref ASC NULLS LAST, source ASC NULLS LAST) AS rn
  FROM score_requests
) WHERE rn = 1
"""


REQUEST_CUSTOMER_MATCH_SQL = CLEAN_ROWS_SQL + """
, agg AS (SELECT CustomerId, count(TransactionId) AS tc, sum(Value) AS ta FROM clean GROUP BY 1)
SELECT r.request_id, r.received_at, r.customer_ref, a.CustomerId IS NOT NULL AS known,
       a.tc AS transaction_count, a.ta AS total_amount
FROM score_requests r LEFT JOIN agg a ON r.customer_ref = a.CustomerId
"""

PROMOTE_BEST_RUN_SQL = """
WITH c AS (
  SELECT * FROM tracking_runs
  WHERE experiment = 'credit_risk_scorecard' AND status = 'FINISHED' AND run_name IS NOT NULL
    AND metrics.roc_auc IS NOT NULL
), best AS (
  SELECT run_name FROM c ORDER BY metrics.roc_auc DESC, (run_name = 'LogisticRegression_GridSearch') DESC LIMIT 1
), latest AS (
  SELECT run_name, run_id FROM tracking_runs
  WHERE experiment = 'credit_risk_scorecard' AND run_name = (SELECT run_name FROM best)
  ORDER BY started_at DESC, run_id DESC LIMIT 1
)
SELECT model_name, version, stage, family, run_id FROM model_versions
UNION ALL
SELECT 'credit_risk_best',
       CAST((SELECT coalesce(max(version), 0) FROM model_versions WHERE model_name = 'credit_risk_best') + 1 AS INTEGER),
       'Production',
       CASE run_name WHEN 'LogisticRegression_GridSearch' THEN 'logistic_regression'
                     WHEN 'RandomForest_GridSearch' THEN 'random_forest' END,
       run_id
FROM latest
"""


def production_model(spark: SparkSession, folder: str) -> DataFrame:
    return registry.production_model(read_model_versions(spark, folder))


def best_run_per_experiment(spark: SparkSession, folder: str) -> DataFrame:
    return registry.best_run_per_experiment(read_tracking_runs(spark, folder))


def run_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    return registry.run_outcomes(read_tracking_runs(spark, folder))


def promote_best_run(spark: SparkSession, folder: str, experiment: str = "credit_risk_scorecard") -> DataFrame:
    """Registers the best family's latest run as a new Production version.

    The registry with the new row is written as a new table and read back.
    """
    versions = read_model_versions(spark, folder)
    new = registry.promotion(read_tracking_runs(spark, folder), versions, experiment)
    row = new.withColumns(
        {"created_at": F.localtimestamp(), "feature_names": F.array(*(F.lit(f) for f in WOE_FEATURES))}
    )
    updated = versions.unionByName(row, allowMissingColumns=True)
    out = run_folder(spark, "registry")
    updated.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("model_name", "version", "stage", "family", "run_id")


def dedupe_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    """First arrival per request id (ties by body, ref, source; nulls last)."""
    req = read_score_requests(spark, folder)
    order = F.struct(
        "received_at",
        F.col("body").isNull(), "body",
        F.col("customer_ref").isNull(), "customer_ref",
        F.col("source").isNull(), "source",
    )
    first = F.min_by(F.struct("received_at", "customer_ref", "source", "body"), order)
    return req.groupBy("request_id").agg(first.alias("r")).select(
        "request_id", "r.received_at", "r.customer_ref", "r.source", "r.body"
    )


def parse_score_requests(spark: SparkSession, folder: str) -> DataFrame:
    req = with_request_fields(read_score_requests(spark, folder))
    return req.select("request_id", "received_at", *WOE_FEATURES, "parse_error")


def validate_features(spark: SparkSession, folder: str) -> DataFrame:
    req = with_request_fields(read_score_requests(spark, folder))
    return req.select("request_id", "received_at", (F.size("reasons") == 0).alias("valid"), "reasons")


def request_validation_summary(spark: SparkSession, folder: str) -> DataFrame:
    req = with_request_fields(read_score_requests(spark, folder))
    reasons = F.col("reasons")
    tagged = req.select(
        "request_id", "source",
        F.explode(F.when(F.size(reasons) == 0, F.array(F.lit("ok"))).otherwise(reasons)).alias("reason"),
    )
    return tagged.groupBy("source", "reason").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("request_id").alias("distinct_requests")
    )


def score_requests_frame(requests: DataFrame, model: scoring.RegisteredModel) -> tuple[DataFrame, DataFrame]:
    """(scores of valid requests, rejected requests with reasons)."""
    checked = with_request_fields(requests)
    valid = keep_where(checked, F.size("reasons") == 0).select("request_id", "received_at", *WOE_FEATURES)
    scores = scoring.score(valid, model, ["request_id", "received_at"])
    rejected = keep_where(checked, F.size("reasons") > 0).select(
        "request_id", "received_at", "source", "body", "reasons"
    )
    return scores, rejected


def score_requests_batch(spark: SparkSession, folder: str) -> DataFrame:
    model = resolve_model(read_model_versions(spark, folder))
    scores, rejected = score_requests_frame(read_score_requests(spark, folder), model)
    out = run_folder(spark, "score_requests")
    rejected.write.mode("overwrite").parquet(f"{out}/rejected")
    return scores


def _scored_customers(spark: SparkSession, folder: str, stage: str = "Production"):
    model = resolve_model(read_model_versions(spark, folder), stage=stage)
    design = run_design(spark, folder)
    return model, design


def score_batch(spark: SparkSession, folder: str) -> DataFrame:
    model, design = _scored_customers(spark, folder)
    return scoring.score(design.encoded(), model, [KEY])


def _probabilities(spark: SparkSession, folder: str) -> DataFrame:
    model, design = _scored_customers(spark, folder)
    return design.encoded().select(KEY, LABEL, scoring.probability(model).alias("p"))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.classification_metrics(_probabilities(spark, folder), "p", LABEL)


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.roc_auc(_probabilities(spark, folder), "p", LABEL, KEY)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.binned_roc_auc(_probabilities(spark, folder), "p", LABEL)


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Do the Production model's probabilities mean what they say, tenth by tenth of the customers?"""
    return metrics.calibration(_probabilities(spark, folder), "p", LABEL, KEY)


def score_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and high-risk customers per 0.05-wide probability band."""
    probs = _probabilities(spark, folder)
    # Band b starts at 0.05 b: count the band starts at or below p (band 19 also holds p = 1).
    starts = F.array(*[F.lit(0.05 * b) for b in range(1, 20)])
    band = F.size(F.filter(starts, lambda e: F.col("p") >= e)).cast("int")
    counts = probs.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("customers"), F.count_if(F.col("p") >= F.lit(0.5)).alias("high_risk")
    )
    bands = spark.range(20).select(F.col("id").cast("int").alias("band"))
    return bands.join(F.broadcast(counts), "band", "left").select(
        "band",
        (F.col("band") * F.lit(0.05)).alias("lower"),
        ((F.col("band") + 1) * F.lit(0.05)).alias("upper"),
        F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"),
        F.coalesce("high_risk", F.lit(0)).cast("bigint").alias("high_risk"),
    )


def version_score_comparison(spark: SparkSession, folder: str) -> DataFrame:
    versions = read_model_versions(spark, folder)
    a = resolve_model(versions, stage="Production")
    try:
        b = resolve_model(versions, stage="Staging")
    except scoring.NoUsableModel:
        return spark.createDataFrame([], "class_a string, class_b string, customers bigint, mean_shift double")
    design = run_design(spark, folder)
    pa, pb = scoring.probability(a), scoring.probability(b)

    def cls(p):
        return F.when(p >= F.lit(0.5), F.lit("High Risk")).otherwise(F.lit("Low Risk"))

    return (
        design.encoded()
        .select(cls(pa).alias("class_a"), cls(pb).alias("class_b"), (pb - pa).alias("shift"))
        .groupBy("class_a", "class_b")
        .agg(F.count(F.lit(1)).alias("customers"), F.avg("shift").alias("mean_shift"))
    )


def high_risk_customer_report(spark: SparkSession, folder: str) -> DataFrame:
    model, design = _scored_customers(spark, folder)
    scored = scoring.score(design.encoded(), model, [KEY])
    customers = design.labels.customers.filter(F.col(LABEL) == 1).select(
        KEY, "Recency", "Frequency", "Monetary", "Cluster",
        "transaction_count", "total_amount", "avg_transaction_hour",
    )
    return customers.join(scored.select(KEY, "risk_probability", "risk_class"), KEY, "inner")


def save_scoring_pipeline(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    """Saves encoder (fitted mode) and Production model as one pipeline: its path, and the customers' features."""
    model = resolve_model(read_model_versions(spark, folder))
    design = run_design(spark, folder)
    pipeline = PipelineModel(stages=[design.encoder.with_mode("fitted"), LinearRiskScorer.of(model)])
    path = f"{run_folder(spark, 'pipeline')}/v{model.version}"
    pipeline.write().overwrite().save(path)
    return path, design.numeric


def score_saved_model(spark: SparkSession, folder: str) -> DataFrame:
    """Saves the scoring pipeline, loads it and scores every customer."""
    path, features = save_scoring_pipeline(spark, folder)
    return score_with_saved_pipeline(spark, path, features)


def customer_risk_history(spark: SparkSession, folder: str, pipeline: str | None = None) -> DataFrame:
    """From which day to which day each customer was in which risk class, under one saved scoring pipeline."""
    path = pipeline or save_scoring_pipeline(spark, folder)[0]
    encoder, scorer = load_saved_pipeline(spark, path).stages
    return risk_periods(load_clean(spark, folder), encoder, scorer.registered())


def risk_periods(clean: DataFrame, encoder: WoeEncoderModel, model: scoring.RegisteredModel) -> DataFrame:
    """Unbroken runs of days with the same risk class, from each customer's first arrival on.

    A day's features come from all rows received by its end, and hold until the
    customer's next arrival.  ``valid_to`` is null for the latest run, and
    ``risk_probability`` is that of the first day.
    """
    daily = states_by_day(clean).select(KEY, DAY, *[filled(column).alias(name) for name, column in feature_columns().items()])
    scored = encoder.transform(daily).select(KEY, DAY, *scoring.score_columns(scoring.probability(model), model.label))
    order = Window.partitionBy(KEY).orderBy(DAY)  # at most one row per customer and day
    before = F.lag("risk_class").over(order)
    starts = scored.withColumn("before", before).filter(~F.col("risk_class").eqNullSafe(F.col("before")))
    return starts.select(
        KEY, F.col(DAY).alias("valid_from"), F.date_sub(F.lead(DAY).over(order), 1).alias("valid_to"), "risk_class", "risk_probability"
    )


def score_with_saved_pipeline(spark: SparkSession, path: str, features: DataFrame) -> DataFrame:
    """Loads a saved scoring pipeline (failing first if it is missing) and applies it."""
    loaded = load_saved_pipeline(spark, path)
    return loaded.transform(features).select(KEY, "risk_probability", "risk_class", "model_version")


def request_customer_match(spark: SparkSession, folder: str, hot_share: float = 0.01) -> DataFrame:
    """Each request with the named customer's aggregates (null when unknown)."""
    aggs = customer_aggregates_job(spark, folder).select(KEY, "transaction_count", "total_amount")
    return scoring.match_requests(read_score_requests(spark, folder), aggs, hot_share)
