"""Evaluation metrics as aggregations over scored tables.

Exact AUC uses the rank-sum identity with mid-ranks for ties; the ranks come
from the distributed rank helper, so no task sees every score.  The binned
AUC needs only a fixed number of (bin, positives, negatives) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.ranking import rank_rows


def classification_metrics(df: DataFrame, prob: str, label: str) -> DataFrame:
    """Accuracy and class-1 precision, recall and F1; predicted 1 when p > 0.5."""
    y = F.col(label)
    yhat = (F.col(prob) > F.lit(0.5)).cast("int")
    counts = df.filter(y.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(yhat == y).alias("correct"),
        F.count_if((yhat == 1) & (y == 1)).alias("tp"),
        F.count_if(yhat == 1).alias("pred1"),
        F.count_if(y == 1).alias("act1"),
    )
    zero = F.lit(0.0)
    precision = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("pred1")), zero)
    recall = F.coalesce(F.try_divide(F.col("tp").cast("double"), F.col("act1")), zero)
    return counts.select(
        F.coalesce(F.try_divide(F.col("correct").cast("double"), F.col("n")), zero).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        F.coalesce(F.try_divide(2 * precision * recall, precision + recall), zero).alias("f1_score"),
        F.col("n").alias("customers"),
    )


def roc_auc(df: DataFrame, prob: str, label: str, key: str, by: Sequence[str] = ()) -> DataFrame:
    """Exact AUC: share of (positive, negative) pairs ordered right, ties half; one row for each ``by``."""
    rows = df.filter(F.col(label).isNotNull()).select(*by, key, F.col(prob).alias("_p"), F.col(label).alias("_y"))
    ranked = rank_rows(rows, order_by=["_p", key], group_by=by)
    per_score = ranked.groupBy(*by, "_p").agg(
        F.min("_rank").alias("r0"), F.count(F.lit(1)).alias("c"), F.sum("_y").alias("pos")
    )
    totals = per_score.groupBy(*by).agg(
        F.sum(F.col("pos") * (F.col("r0") + F.lit(1.0) + (F.col("c") - 1) / F.lit(2.0))).alias("rsum"),
        F.sum("pos").cast("bigint").alias("positives"),
        (F.sum("c") - F.sum("pos")).cast("bigint").alias("negatives"),
    )
    p, n = F.col("positives"), F.col("negatives")
    auc = (F.col("rsum") - p * (p + 1) / F.lit(2.0)) / (p * n)
    return totals.select(
        *by,
        F.when((p > 0) & (n > 0), auc).alias("roc_auc"),
        F.coalesce(p, F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce(n, F.lit(0)).cast("bigint").alias("negatives"),
    )


def calibration(df: DataFrame, prob: str, label: str, key: str, groups: int = 10) -> DataFrame:
    """Predicted and observed share of class 1 by tenth of the labelled rows, highest probabilities first.

    Equal probabilities share a tenth, so a tenth can be larger than others or
    absent.  ``captured_high`` and ``captured_low`` add up from the first tenth
    on: the shares of all rows of class 1 and of class 0 found so far, null if
    there are none.
    """
    rows = df.filter(F.col(label).isNotNull()).select(key, F.col(prob).alias("_p"), F.col(label).alias("_y"))
    ranked = rank_rows(rows, order_by=["_p", key])
    scores = ranked.groupBy("_p").agg((F.max("_rank") + 1).alias("upto"), F.count(F.lit(1)).alias("c"), F.sum("_y").cast("bigint").alias("pos"))
    total = ranked.agg(F.count(F.lit(1)).alias("n"))  # one row
    higher = F.col("n") - F.col("upto")
    tenth = (F.lit(1) + F.floor(F.lit(groups) * higher / F.col("n"))).cast("int")
    found = scores.crossJoin(F.broadcast(total)).groupBy(tenth.alias("tenth")).agg(
        F.sum("c").alias("customers"), (F.sum(F.col("_p") * F.col("c")) / F.sum("c")).alias("mean_probability"), F.sum("pos").alias("high_risk")
    )
    # At most one row per tenth from here on.
    every, so_far = Window.partitionBy(), Window.orderBy("tenth")
    low = F.col("customers") - F.col("high_risk")
    return found.select(
        "tenth", "customers", "mean_probability", "high_risk", (F.col("high_risk") / F.col("customers")).alias("high_risk_share"),
        F.try_divide(F.sum("high_risk").over(so_far), F.sum("high_risk").over(every)).alias("captured_high"),
        F.try_divide(F.sum(low).over(so_far), F.sum(low).over(every)).alias("captured_low"),
    )


def binned_roc_auc(df: DataFrame, prob: str, label: str, bins: int = 1000) -> DataFrame:
    """AUC from probability bins of width 1/bins; pairs in one bin count one half.

    The error is at most the share of pairs whose probabilities fall in the
    same bin, which is within 1/bins of each other.
    """
    spark = df.sparkSession
    b = F.least(F.floor(F.col(prob) * F.lit(bins)), F.lit(bins - 1)).cast("int")
    counts = (
        df.filter(F.col(label).isNotNull())
        .groupBy(b.alias("bin"))
        .agg(F.sum(F.col(label)).alias("pos"), F.sum(1 - F.col(label)).alias("neg"))
        .orderBy("bin")
        .collect()
    )
    neg_below = 0
    credit = 0.0
    for r in counts:
        credit += r["pos"] * (neg_below + 0.5 * r["neg"])
        neg_below += r["neg"]
    positives = sum(r["pos"] for r in counts)
    negatives = sum(r["neg"] for r in counts)
    auc = credit / (positives * negatives) if positives and negatives else None
    return spark.createDataFrame(
        [(auc, int(positives), int(negatives))], "roc_auc double, positives bigint, negatives bigint"
    )
