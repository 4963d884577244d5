"""Does the scorecard hold? Tests on later months, and of the choices behind its label."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress
from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import metrics, scoring, training
from txrisk.operators.features import summary_of, whole_days
from txrisk.operators.history import MOMENT, states_at
from txrisk.operators.segmentation import RFM, finite, label_runs
from txrisk.operators.state import UNITS, contributions
from txrisk.operators.woe import WoeEncoder, WoeEncoderModel
from txrisk.plans.encoding import numeric_matrix_from
from txrisk.plans.transactions import load_clean
from txrisk.schema import FEATURES, KEY, LABEL, MODEL_VERSIONS_SCHEMA
from txrisk.session import cut_lineage, run_folder
from txrisk.sources.tables import read_model_versions

CUTOFFS = tuple(dt.datetime(2023, month, 1) for month in range(2, 7))
CLUSTERS = 3


def a_month_later(moment: dt.datetime) -> dt.datetime:
    """The same time on the first day of the next month."""
    return (moment.replace(day=1) + dt.timedelta(days=32)).replace(day=1)


def monthly_backtest(spark: SparkSession, folder: str, cutoffs: Sequence[dt.datetime] = CUTOFFS) -> DataFrame:
    """Trains the scorecard at each month's start and tests it on the customers as they stand a month later."""
    return backtest(load_clean(spark, folder, before=a_month_later(max(cutoffs))), cutoffs)


class PastCustomers:
    """Customers as they stood at some moments, from one pass over the clean rows.

    Features and labels of a moment use only what was known then.  Labels alone
    need few of a customer's sums: without ``features`` the others aren't taken.
    """

    def __init__(self, clean: DataFrame, moments: Iterable[dt.datetime], features: bool = True):
        ordered = sorted(set(moments))
        self.number = {m: n for n, m in enumerate(ordered)}
        states = summary_of(states_at(clean, ordered), MOMENT)
        self.states = cut_lineage(states if features else states.select(MOMENT, KEY, "last_transaction_time", "transaction_count", "total_amount"))
        snapshots = self.states.groupBy(MOMENT).agg((F.max("last_transaction_time") + F.expr("INTERVAL 24 HOURS")).alias("snapshot"))  # one row per moment
        self.rfm = cut_lineage(self.states.join(F.broadcast(snapshots), MOMENT).select(
            F.col(MOMENT).cast("string").alias("part"), KEY, whole_days(F.col("last_transaction_time"), F.col("snapshot")).alias("Recency"),
            F.col("transaction_count").alias("Frequency"), F.col("total_amount").alias("Monetary"),
        ))
        self._sizes = {int(r["part"]): r["count"] for r in self.rfm.filter(finite(F.col("Monetary"))).groupBy("part").count().collect()}

    def enough(self, *moments: dt.datetime) -> bool:
        """Whether each moment has customers for all clusters of the label."""
        return min(self._sizes.get(self.number[m], 0) for m in moments) >= CLUSTERS

    def labels(self, moments: Iterable[dt.datetime]) -> DataFrame:
        """``moment`` (its number), key and label of the customers that have one."""
        runs = {str(self.number[m]): (str(self.number[m]), CLUSTERS) for m in moments}
        return label_runs(self.rfm, runs).select(F.col("part").cast("int").alias(MOMENT), KEY, LABEL)

    def matrix(self, moments: Iterable[dt.datetime]) -> DataFrame:
        """``moment``, key, numeric features and label of all customers."""
        return cut_lineage(numeric_matrix_from(self.states.join(self.labels(moments), [MOMENT, KEY], "left"), MOMENT))


def fit_scorecard(known: DataFrame) -> tuple[WoeEncoderModel, training.PenalizedLogisticModel]:
    """Encoder and model fitted on the customers of one moment."""
    encoder = WoeEncoder(inputCols=FEATURES, labelCol=LABEL, mode="fitted").fit(known)
    return encoder, training.PenalizedLogisticRegression(C=1.0, penalty="l2").fit(encoder.transform(known.filter(F.col(LABEL).isNotNull())))


def backtest(clean: DataFrame, cutoffs: Sequence[dt.datetime]) -> DataFrame:
    """Customers and AUC of each cutoff's scorecard, in training and one month later.

    The encoder and the model fitted at a cutoff also score the later state.  A
    cutoff with too few customers to label in either state has no row; an AUC
    is null if a class is absent.
    """
    past = PastCustomers(clean, [*cutoffs, *map(a_month_later, cutoffs)])
    tested = [c for c in cutoffs if past.enough(c, a_month_later(c))]
    schema = "cutoff date, train_customers bigint, test_customers bigint, train_auc double, test_auc double"
    if not tested:
        return clean.sparkSession.createDataFrame([], schema)
    matrix = past.matrix([*tested, *map(a_month_later, tested)])

    def scored(cutoff: dt.datetime) -> DataFrame:
        """Probabilities of the labelled customers of both states under the cutoff's scorecard."""
        now, later = past.number[cutoff], past.number[a_month_later(cutoff)]
        encoder, model = fit_scorecard(matrix.filter(F.col(MOMENT) == now))
        both = encoder.transform(matrix.filter(F.col(MOMENT).isin(now, later) & F.col(LABEL).isNotNull()))
        side = F.when(F.col(MOMENT) == now, "train").otherwise("test")
        return model.transform(both).select(F.lit(cutoff.date()).alias("cutoff"), side.alias("side"), KEY, LABEL, F.col(training.SCORE_COL).alias("p"))

    with ThreadPool(len(tested)) as pool:  # one small fit each
        results = pool.map(inheritable_thread_target(clean.sparkSession)(scored), tested)
    auc = metrics.roc_auc(reduce(DataFrame.unionByName, results), "p", LABEL, KEY, by=["cutoff", "side"])
    of = lambda side, value: F.max(F.when(F.col("side") == side, value))
    customers = F.col("positives") + F.col("negatives")
    return auc.groupBy("cutoff").agg(
        of("train", customers).alias("train_customers"), of("test", customers).alias("test_customers"),
        of("train", F.col("roc_auc")).alias("train_auc"), of("test", F.col("roc_auc")).alias("test_auc"),
    )


def proxy_label_outcomes(spark: SparkSession, folder: str, cutoffs: Sequence[dt.datetime] = CUTOFFS) -> DataFrame:
    """Do customers labelled high risk at a month's start really stay away in that month?"""
    return label_outcomes(load_clean(spark, folder, before=a_month_later(max(cutoffs))), cutoffs)


def label_outcomes(clean: DataFrame, cutoffs: Sequence[dt.datetime]) -> DataFrame:
    """What the customers of each class did in the month that starts at each cutoff.

    Labels use only what was known at the cutoff; later rows count whenever
    they arrived.  Both classes have a row for each cutoff with enough
    customers to label.
    """
    past = PastCustomers(clean, cutoffs, features=False)
    labelled = [c for c in past.number if past.enough(c)]
    schema = "cutoff date, moment int, is_high_risk int"
    classes = clean.sparkSession.createDataFrame([(c.date(), past.number[c], y) for c in labelled for y in (0, 1)], schema)
    later = [
        F.when(F.col("TransactionStartTime").between(F.lit(c).cast("timestamp_ntz"), F.lit(a_month_later(c) - dt.timedelta(microseconds=1)).cast("timestamp_ntz")), past.number[c])
        for c in labelled
    ]
    moments = F.array_compact(F.array(*later)) if later else F.array().cast("array<int>")
    known_value = F.when(finite(F.col("Value")), F.col("Value"))
    rows = clean.select(KEY, "TransactionStartTime", "TransactionId", known_value.alias("Value"), F.explode(moments).alias(MOMENT))
    parts = contributions()
    money = ("units", "other_total")
    activity = rows.groupBy(MOMENT, KEY).agg(F.count(F.lit(1)).alias("later"), *[F.sum(parts[name]).alias(name) for name in money])
    if not labelled:
        found = clean.sparkSession.createDataFrame([], f"moment int, {LABEL} int, customers long, returned long, later long, units double, other_total double")
    else:
        found = past.labels(labelled).join(activity, [MOMENT, KEY], "left").groupBy(MOMENT, LABEL).agg(
            F.count(F.lit(1)).alias("customers"), F.count("later").alias("returned"), F.sum("later").alias("later"), *[F.sum(name).alias(name) for name in money]
        )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    value = F.coalesce(F.col("units").cast("double") / UNITS + F.col("other_total"), F.lit(0.0))
    return classes.join(F.broadcast(found), [MOMENT, LABEL], "left").select(
        "cutoff", LABEL, count("customers").alias("customers"), count("returned").alias("returned"),
        F.try_divide("returned", "customers").alias("returned_share"), count("later").alias("later_transactions"), value.alias("later_value"),
    )


def champion_challenger(spark: SparkSession, folder: str, cutoff: dt.datetime = dt.datetime(2023, 6, 1), saved: str | None = None) -> DataFrame:
    """Trains a new scorecard and lets it serve only if it beats the Production model a month later."""
    clean = load_clean(spark, folder, before=a_month_later(cutoff))
    return challenge(clean, read_model_versions(spark, folder), cutoff, saved or run_folder(spark, "challenge"))


def challenge(clean: DataFrame, versions: DataFrame, cutoff: dt.datetime, saved: str) -> DataFrame:
    """Compares a scorecard trained at ``cutoff`` with the serving one on the customers a month later.

    The challenger serves if its AUC is higher or if there is no champion.  Its
    encoder and model are then saved as ``pipeline`` below ``saved``, and the
    registry with its new version as ``registry``; a refused challenger leaves
    nothing there.  Too few customers to label at either time are an error.
    """
    spark, later = clean.sparkSession, a_month_later(cutoff)
    past = PastCustomers(clean, [cutoff, later])
    if not past.enough(cutoff, later):
        raise ValueError(f"a test at {cutoff} needs at least {CLUSTERS} customers to label then and a month later")
    matrix = past.matrix([cutoff, later])
    encoder, model = fit_scorecard(matrix.filter(F.col(MOMENT) == past.number[cutoff]))
    tested = encoder.transform(matrix.filter((F.col(MOMENT) == past.number[later]) & F.col(LABEL).isNotNull()))

    newest = versions.filter(F.col("model_name") == scoring.BEST_MODEL).agg(F.max("version")).first()[0]
    challenger = scoring.RegisteredModel(
        scoring.BEST_MODEL, (newest or 0) + 1, model.getOrDefault("intercept"), model.getOrDefault("weights"), model.getOrDefault("inputCols"), uuid.uuid4().hex
    )
    roles = {"challenger": challenger}
    with suppress(scoring.NoUsableModel):
        roles["champion"] = scoring.resolve_model(versions)
    each = F.explode(F.array(*[F.struct(F.lit(role).alias("role"), scoring.probability(m).alias("p")) for role, m in roles.items()]))
    auc = {r["role"]: r for r in metrics.roc_auc(tested.select(KEY, LABEL, each.alias("s")).select(KEY, LABEL, "s.*"), "p", LABEL, KEY, by=["role"]).collect()}

    values = {role: auc[role]["roc_auc"] for role in roles}
    better = "champion" not in roles or (None not in values.values() and values["challenger"] > values["champion"])
    if better:
        PipelineModel(stages=[encoder, scoring.LinearRiskScorer.of(challenger)]).write().save(f"{saved}/pipeline")
        row = (challenger.name, challenger.version, "Production", "logistic_regression", challenger.run_id, dt.datetime.now(), challenger.intercept,
               challenger.coefficients, challenger.feature_names, f"trained on what was known at {cutoff}")
        versions.unionByName(spark.createDataFrame([row], MODEL_VERSIONS_SCHEMA), allowMissingColumns=True).write.parquet(f"{saved}/registry")
    rows = [
        (role, m.version, auc[role]["positives"] + auc[role]["negatives"], values[role], (role == "challenger") == better)
        for role, m in roles.items()
    ]
    return spark.createDataFrame(rows, "role string, version int, customers bigint, roc_auc double, serves boolean")


#: Value column, time column and number of clusters of each way to derive the label.
BASE = ("Value", "TransactionStartTime", 3)
SETTINGS = {
    "value=Amount": ("Amount", "TransactionStartTime", 3),
    "time=received_at": ("Value", "received_at", 3),
    **{f"clusters={k}": ("Value", "TransactionStartTime", k) for k in (2, 4, 5)},
}


def label_sensitivity(spark: SparkSession, folder: str, settings: Mapping[str, tuple[str, str, int]] = SETTINGS) -> DataFrame:
    """How many customers change label when it is derived from other columns or another number of clusters."""
    return compare_labels(load_clean(spark, folder), settings)


def _money(column: str) -> list[Column]:
    """Sums of a value column that don't depend on the order of the rows."""
    parts = contributions(column)
    return [F.sum(parts["units"]).alias(f"units_{column}"), F.sum(parts["other_total"]).alias(f"other_{column}")]


def compare_labels(clean: DataFrame, settings: Mapping[str, tuple[str, str, int]], base: tuple[str, str, int] = BASE) -> DataFrame:
    """``setting, customers, base_high, setting_high, changed`` for each setting.

    Counts the customers that have a label both under ``base`` and under the
    setting.  All labellings share one pass over the transactions, and their
    clusterings advance together.
    """
    every = {"base": base, **settings}
    values, times = (sorted({choice[n] for choice in every.values()}) for n in (0, 1))
    customers = cut_lineage(clean.groupBy(KEY).agg(
        F.count("TransactionId").alias("Frequency"), *[c for v in values for c in _money(v)], *[F.max(t).alias(f"last_{t}") for t in times]
    ))
    latest = customers.agg(*[F.max(f"last_{t}").alias(t) for t in times]).first()
    if latest[times[0]] is None:
        raise ValueError("there are no customers to label")
    parts = [
        F.struct(
            F.lit(f"{v}/{t}").alias("part"), whole_days(F.col(f"last_{t}"), F.lit(latest[t] + dt.timedelta(days=1)).cast("timestamp_ntz")).alias("Recency"),
            "Frequency", (F.col(f"units_{v}").cast("double") / UNITS + F.col(f"other_{v}")).alias("Monetary"),
        )
        for v, t in sorted({choice[:2] for choice in every.values()})
    ]
    rfm = customers.select(KEY, F.inline(F.array(*parts))).select("part", KEY, *RFM)
    labels = label_runs(rfm, {name: (f"{v}/{t}", k) for name, (v, t, k) in every.items()})
    own = labels.groupBy(KEY).agg(F.max(F.when(F.col("run") == "base", F.col(LABEL))).alias("base"), F.map_from_entries(F.collect_list(F.struct("run", LABEL))).alias("found"))
    each = own.filter(F.col("base").isNotNull()).select("base", F.explode("found").alias("setting", "high")).filter(F.col("setting") != "base")
    counted = each.groupBy("setting").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("base").cast("bigint").alias("base_high"), F.sum("high").cast("bigint").alias("setting_high"),
        F.count_if(F.col("base") != F.col("high")).alias("changed"),
    )
    names = clean.sparkSession.createDataFrame([(name,) for name in settings], "setting string")
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("customers", "base_high", "setting_high", "changed")]
    return names.join(F.broadcast(counted), "setting", "left").select("setting", *zero)
