"""Has what callers send, or how it scores, moved away from what the scorecard was built on?"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.functions.value_counts import quantiles, running_counts
from txrisk.session import cut_lineage

#: Keeps the logarithm finite for a level that one side lacks.
SMOOTHING = 0.0001


def daily_score_drift(scored: DataFrame) -> DataFrame:
    """Per day and source: how the probabilities ``p`` are spread, and their drift.

    Drift is the greatest distance between the day's distribution function and
    that of all days of the source.  Between two of the day's values its
    function is flat and the other only rises, so the greatest distance lies
    at, or just below, one of the day's own values.
    """
    scored = cut_lineage(scored.select("day", "source", "p"))
    group = ["day", "source"]
    days, sources = running_counts(scored, "p", group), running_counts(scored, "p", ["source"])
    spread = days.groupBy(*group).agg(
        F.sum("n").alias("requests"),
        (F.sum(F.col("p") * F.col("n")) / F.sum("n")).alias("mean_probability"),
        (F.sum(F.when(F.col("p") >= 0.5, F.col("n")).otherwise(0)) / F.sum("n")).alias("high_risk_share"),
    )
    sizes = sources.groupBy("source").agg(F.max("upto").alias("_all"))
    overall = sources.join(sizes, "source").select(
        "source", "p", (F.col("below") / F.col("_all")).alias("_below"), (F.col("upto") / F.col("_all")).alias("_upto")
    )
    gap = F.greatest(F.abs(F.col("below") / F.col("requests") - F.col("_below")), F.abs(F.col("upto") / F.col("requests") - F.col("_upto")))
    drift = days.join(overall, ["source", "p"]).join(spread.select(*group, "requests"), group).groupBy(*group).agg(F.max(gap).alias("drift"))
    tenths = quantiles(days, "p", group, {"p10": (1, 10), "p50": (1, 2), "p90": (9, 10)})
    return spread.join(tenths, group).join(drift, group).select(
        *group, "requests", "mean_probability", "p10", "p50", "p90", "high_risk_share", "drift"
    )


def population_stability(training: DataFrame, batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``feature, levels, customers, requests, psi`` per column of encoded values.

    The levels are the distinct training values, at most one per bin, so they
    fit into the expression that finds the level nearest to a batch value (the
    lower one on a tie).
    """
    spark = training.sparkSession

    def long(df: DataFrame) -> DataFrame:
        return df.select(*columns).unpivot([], list(columns), "feature", "value").where(F.col("value").isNotNull())

    expected = long(training).groupBy("feature", "value").agg(F.count(F.lit(1)).alias("customers")).collect()
    levels = {c: sorted((r["value"], r["customers"]) for r in expected if r["feature"] == c) for c in columns}

    def nearest(column: str):
        values, x = [v for v, _ in levels[column]], F.col(column)
        passed = [F.when(x - F.lit(a) > F.lit(b) - x, 1).otherwise(0) for a, b in zip(values, values[1:])]
        return F.when(x.isNotNull(), sum(passed, F.lit(0))).alias(column)

    counts = long(batch.select(*[nearest(c) for c in columns])).groupBy("feature", F.col("value").alias("level")).agg(F.count(F.lit(1)).alias("_sent"))
    frame = spark.createDataFrame(
        [(p, c, i, n, sum(m for _, m in levels[c])) for p, c in enumerate(columns) for i, (_, n) in enumerate(levels[c])],
        "position int, feature string, level int, _at long, _customers long",
    )
    counted = frame.join(F.broadcast(counts), ["feature", "level"], "left").fillna(0, "_sent")
    requests = counted.groupBy("feature").agg(F.sum("_sent").alias("requests"))
    e, a = F.col("_at") / F.col("_customers"), F.try_divide("_sent", "requests")
    return (
        counted.join(F.broadcast(requests), "feature").groupBy("position", "feature")
        .agg(
            F.count(F.lit(1)).cast("int").alias("levels"), F.first("_customers").alias("customers"), F.first("requests").alias("requests"),
            F.sum((a - e) * F.log((a + SMOOTHING) / (e + SMOOTHING))).alias("psi"),
        )
        .orderBy("position").drop("position")
    )
