"""Scoring with a registered logistic model.

The registry row of the chosen version is resolved first (one small lookup)
and its intercept and coefficients are inlined as literals, so scoring a table
is a pure projection with no join and no Python.  The same arithmetic is
available as an MLlib Transformer so that it can be saved inside a pipeline.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import keyword_only
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BEST_MODEL = "credit_risk_best"


@dataclass
class RegisteredModel:
    name: str
    version: int
    intercept: float
    coefficients: list[float]
    feature_names: list[str]
    run_id: str

    @property
    def label(self) -> str:
        return f"v{self.version}"


class NoUsableModel(RuntimeError):
    pass


def resolve_model(registry: DataFrame, name: str = BEST_MODEL, stage: str = "Production") -> RegisteredModel:
    """Highest version of ``name`` in ``stage`` that has logistic coefficients."""
    row = (
        registry.filter(
            (F.col("model_name") == name) & (F.col("stage") == stage) & F.col("coefficients").isNotNull()
        )
        .orderBy(F.desc("version"))
        .limit(1)
        .collect()
    )
    if not row:
        raise NoUsableModel(f"no {stage} version of {name} with coefficients")
    r = row[0]
    return RegisteredModel(
        r["model_name"],
        int(r["version"]),
        float(r["intercept"] or 0.0),
        [float(c) for c in r["coefficients"]],
        list(r["feature_names"]),
        r["run_id"],
    )


def logit(model: RegisteredModel) -> Column:
    """intercept + sum of coefficient x feature, features matched by name."""
    z = F.lit(model.intercept)
    for coef, name in zip(model.coefficients, model.feature_names):
        z = z + F.lit(coef) * F.col(name).cast("double")
    return z


def probability(model: RegisteredModel) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-logit(model)))


def score_columns(p: Column, version_label: str) -> list[Column]:
    return [
        F.round(p, 4).alias("risk_probability"),
        F.when(p >= F.lit(0.5), F.lit("High Risk")).otherwise(F.lit("Low Risk")).alias("risk_class"),
        F.lit(version_label).alias("model_version"),
    ]


def score(df: DataFrame, model: RegisteredModel, keep: list[str]) -> DataFrame:
    p = probability(model)
    return df.select(*keep, *score_columns(p, model.label))


def reasons(df: DataFrame, model: RegisteredModel, key: str, names: dict[str, str]) -> DataFrame:
    """One row per row of ``df`` and model feature; ``names`` maps encoded columns to the plain ones.

    The contributions and the intercept add up to the log-odds of the score.
    """
    parts = [
        F.struct(
            (-F.lit(weight) * F.col(woe).cast("double")).alias("order"), F.lit(names[woe]).alias("feature"),
            F.col(names[woe]).cast("double").alias("value"), F.col(woe).cast("double").alias("woe"),
            (F.lit(weight) * F.col(woe).cast("double")).alias("contribution"),
        )
        for weight, woe in zip(model.coefficients, model.feature_names)
    ]
    ranked = df.select(key, F.posexplode(F.array_sort(F.array(*parts))).alias("position", "r"))
    return ranked.select(key, "r.feature", "r.value", "r.woe", "r.contribution", (F.col("position") + 1).alias("rank"))


class LinearRiskScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Scores WoE columns with a stored logistic model (persistable stage)."""

    model = Param(Params._dummy(), "model", "registered model as JSON", TypeConverters.toString)
    keyCol = Param(Params._dummy(), "keyCol", "key kept in the output", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, model=None, keyCol="CustomerId"):
        super().__init__()
        self._setDefault(keyCol="CustomerId")
        self._set(**self._input_kwargs)

    @classmethod
    def of(cls, m: RegisteredModel, key: str = "CustomerId") -> "LinearRiskScorer":
        return cls(model=json.dumps(m.__dict__), keyCol=key)

    def registered(self) -> RegisteredModel:
        return RegisteredModel(**json.loads(self.getOrDefault("model")))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        m = self.registered()
        return score(dataset, m, [self.getOrDefault("keyCol")])


@contextmanager
def _missing_means(message: str) -> Iterator[None]:
    """Turns Spark's report of a missing path into ``FileNotFoundError``."""
    try:
        yield
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FileNotFoundError(message) from e


def load_saved_pipeline(spark: SparkSession, path: str) -> PipelineModel:
    """A saved pipeline; ``FileNotFoundError`` if there is none at ``path``."""
    with _missing_means(f"no saved pipeline at {path}"):
        spark.read.text(f"{path}/metadata")
    return PipelineModel.load(path)


def winner_path(saved: str, version: int) -> str:
    """Where a leaderboard run that writes below ``saved`` keeps the model of a version."""
    return f"{saved}/registry/{BEST_MODEL}/v{version}"


def load_winner(spark: SparkSession, saved: str) -> tuple[PipelineModel, str, int]:
    """The winner that a leaderboard run saved below ``saved``, with its family and version."""
    with _missing_means(f"no leaderboard run at {saved}"):
        versions = spark.read.parquet(f"{saved}/model_versions")
    newest = versions.filter(F.col("model_name") == BEST_MODEL).orderBy(F.desc("version")).first()
    return load_saved_pipeline(spark, winner_path(saved, newest["version"])), newest["family"], newest["version"]


def match_requests(requests: DataFrame, aggregates: DataFrame, hot_share: float = 0.01) -> DataFrame:
    """Attaches each request to its named customer's aggregates; skew-aware.

    Customers named by more than ``hot_share`` of all requests are joined
    through a broadcast of their few aggregate rows; the rest use a regular
    shuffle join.  At most 1 / hot_share keys can pass the threshold, so the
    hot list collected to the driver and the broadcast are bounded whatever
    the data size.  A request that names nobody goes around the joins.
    """
    aggs = aggregates.select(
        F.col("CustomerId").alias("customer_ref"), "transaction_count", "total_amount", F.lit(True).alias("_known")
    )
    total = requests.count()
    unnamed = requests.filter(F.col("customer_ref").isNull())
    requests = requests.filter(F.col("customer_ref").isNotNull())
    hot = [
        r[0]
        for r in requests.groupBy("customer_ref")
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > F.lit(max(1, int(total * hot_share))))
        .select("customer_ref")
        .collect()
    ]
    is_hot = F.col("customer_ref").isin(hot) if hot else F.lit(False)
    hot_part = requests.filter(is_hot).join(F.broadcast(aggs.filter(is_hot)), "customer_ref", "left")
    cold_part = requests.filter(~is_hot).join(aggs, "customer_ref", "left")
    cols = [
        "request_id",
        "received_at",
        "customer_ref",
        F.coalesce("_known", F.lit(False)).alias("known"),
        "transaction_count",
        "total_amount",
    ]
    nobody = unnamed.select(
        "request_id", "received_at", "customer_ref", F.lit(False).alias("known"),
        *(F.lit(None).cast(aggs.schema[c].dataType).alias(c) for c in ("transaction_count", "total_amount")),
    )
    return hot_part.select(*cols).unionByName(cold_part.select(*cols)).unionByName(nobody)
