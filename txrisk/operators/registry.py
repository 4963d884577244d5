"""Model registry and experiment-run queries.

Choices such as "best run per family" use ``min_by`` / ``max_by`` with a
struct ordering key: a grouped aggregate with a partial form, rather than a
window that sorts every run of a group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators.scoring import BEST_MODEL

RUN_FAMILY = {
}


def production_model(registry: DataFrame) -> DataFrame:
    """Highest Production version per model name."""
    best = F.max_by(F.struct("version", "family", "run_id", "created_at"), F.col("version"))
    return (
        registry.filter(F.col("stage") == "Production")
        .groupBy("model_name")
        .agg(best.alias("b"))
        .select("model_name", "b.version", "b.family", "b.run_id", "b.created_at")
    )


def counted_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(
        (F.col("status") == "FINISHED") & F.col("run_name").isNotNull() & F.col("metrics.roc_auc").isNotNull()
    )


def best_run_per_experiment(runs: DataFrame) -> DataFrame:
    """Highest test AUC per (experiment, run name); earliest start, then run id, on ties."""
    rank_key = F.struct(-F.col("metrics.roc_auc"), F.col("started_at"), F.col("run_id"))
    pick = F.min_by(F.struct("run_id", F.col("metrics.roc_auc").alias("roc_auc"), "started_at", "params"), rank_key)
    return (
        counted_runs(runs)
        .groupBy("experiment", "run_name")
        .agg(pick.alias("b"), F.count(F.lit(1)).alias("runs"))
        .select("experiment", "run_name", "b.run_id", "b.roc_auc", "b.started_at", "b.params", "runs")
    )


def run_outcomes(runs: DataFrame) -> DataFrame:
    family = F.get_json_object("params", "$.model_type")
    minutes = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at")) / F.lit(60_000_000.0)
    auc = F.col("metrics.roc_auc")
    return (
        runs.withColumns({"family": family, "_minutes": minutes})
        .groupBy("experiment", "family", "status")
        .agg(
            F.count(F.lit(1)).alias("runs"),
            F.min(auc).alias("min_auc"),
            F.max(auc).alias("max_auc"),
            F.avg(auc).alias("mean_auc"),
            F.avg("_minutes").alias("mean_minutes"),
        )
    )


def promotion(runs: DataFrame, registry: DataFrame, experiment: str) -> DataFrame:
    """The registry row a promotion adds (zero or one row).

    The best family is the run name of the highest AUC among counted runs
    (logistic regression first on a tie); the promoted run is that family's
    latest-started run in the experiment, whatever its status.
    """
    exp_runs = runs.filter(F.col("experiment") == experiment)
    lr_first = (F.col("run_name") == "LogisticRegression_GridSearch").cast("int")
    best = (
        counted_runs(exp_runs)
        .agg(F.max_by(F.col("run_name"), F.struct(F.col("metrics.roc_auc"), lr_first)).alias("run_name"))
        .filter(F.col("run_name").isNotNull())
    )
    latest = (
        exp_runs.join(best, "run_name", "left_semi")
        .groupBy("run_name")
        .agg(F.max_by(F.col("run_id"), F.struct("started_at", "run_id")).alias("run_id"))
    )
    top_version = registry.filter(F.col("model_name") == BEST_MODEL).agg(
        F.coalesce(F.max("version"), F.lit(0)).alias("_v")
    )
    family = F.lit(None).cast("string")
    for name, fam in RUN_FAMILY.items():
        family = F.when(F.col("run_name") == name, F.lit(fam)).otherwise(family)
    return latest.crossJoin(top_version).select(
        F.lit(BEST_MODEL).alias("model_name"),
        (F.col("_v") + 1).cast("int").alias("version"),
        F.lit("Production").alias("stage"),
        family.alias("family"),
        "run_id",
    )
