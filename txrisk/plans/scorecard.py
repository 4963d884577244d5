"""The scorecard as credit officers and regulators read it: points per value range, and features that repeat one another."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.scorecard import PointsScorecard, collinearity
from txrisk.operators.training import PenalizedLogisticRegression
from txrisk.plans.encoding import run_design
from txrisk.schema import FEATURES, KEY, LABEL
from txrisk.session import run_folder


def points_scorecard(spark: SparkSession, folder: str, even: float = 600.0, doubling: float = 20.0, saved: str | None = None) -> DataFrame:
    """Points of each value range of each feature, from a scorecard trained on all labelled customers.

    Below ``saved`` (a new folder unless given) it keeps the encoder and the
    model as one ``pipeline``, and every customer's total in ``customers``.
    """
    design = run_design(spark, folder, mode="fitted")
    model = PenalizedLogisticRegression(C=1.0, penalty="l2").fit(design.encoder.transform(design.numeric.filter(F.col(LABEL).isNotNull())))
    card = PointsScorecard(design.encoder, model, even, doubling)
    saved = saved or run_folder(spark, "scorecard")
    PipelineModel(stages=[card.encoder, model]).write().save(f"{saved}/pipeline")
    scored = card.score(design.numeric)
    scored.write.parquet(f"{saved}/customers")
    return card.table(spark, spark.read.schema(scored.schema).parquet(f"{saved}/customers"))


def feature_collinearity(spark: SparkSession, folder: str) -> DataFrame:
    """How much each encoded feature repeats the others, over all customers."""
    encoded = run_design(spark, folder).encoded()
    return collinearity(encoded.select(KEY, *[F.col(f"{f}_WOE").alias(f) for f in FEATURES]), FEATURES)
