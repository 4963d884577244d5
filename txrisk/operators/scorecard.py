"""A logistic scorecard in points, and whether its features repeat one another."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import binning
from txrisk.operators.training import PenalizedLogisticModel
from txrisk.operators.woe import WoeEncoderModel
from txrisk.schema import KEY

#: The bin of values that are in none of a feature's bins.
NO_BIN = -1


@dataclass
class PointsScorecard:
    """Points for each bin of each feature, from a fitted encoder and a logistic model of high risk.

    A customer with ``even`` points is as likely high risk as not, and every
    further ``doubling`` points double the odds of low risk.  The intercept and
    the starting points are shared out equally among the features.
    """

    encoder: WoeEncoderModel
    model: PenalizedLogisticModel
    even: float = 600.0
    doubling: float = 20.0

    @property
    def features(self) -> list[str]:
        return self.encoder.getOrDefault("inputCols")

    def entries(self) -> list[tuple[str, int, float | None, float | None, float, float]]:
        """``feature, bin, lower, upper, woe, points`` of every bin, few in number."""
        fitted = self.encoder.fitted
        weights = dict(zip(self.model.getOrDefault("inputCols"), self.model.getOrDefault("weights")))
        factor, share = self.doubling / math.log(2), self.model.getOrDefault("intercept") / len(self.features)
        rows = []
        for feature in self.features:
            edges, woe = fitted["edges"].get(feature, []), fitted["woe"][feature]
            bins = [(NO_BIN, None, None, 0.0)]
            if len(woe) >= 2:
                bins += [(i, float(edges[i]), float(edges[i + 1]), float(w)) for i, w in enumerate(woe)]
            for number, lower, upper, w in bins:
                points = self.even / len(self.features) - factor * (weights[f"{feature}_WOE"] * w + share)
                rows.append((feature, number, lower, upper, w, points))
        return rows

    def bin_of(self, feature: str) -> Column:
        """The bin that the encoder uses for a value."""
        fitted = self.encoder.fitted
        if len(fitted["woe"][feature]) < 2:
            return F.lit(NO_BIN)
        return F.coalesce(binning.bin_index(F.col(feature).cast("double"), fitted["edges"][feature], clamp_range=True), F.lit(NO_BIN))

    def score(self, customers: DataFrame) -> DataFrame:
        """Each customer's bins, named like the features, and total ``points``."""
        points: dict[str, list[float]] = {}
        for feature, _, _, _, _, value in self.entries():  # the bins of a feature in order, from -1
            points.setdefault(feature, []).append(value)
        binned = customers.select(KEY, *[self.bin_of(f).alias(f) for f in self.features])
        parts = [F.get(F.array(*map(F.lit, points[f])), F.col(f) - NO_BIN) for f in self.features]
        return binned.withColumn("points", sum(parts[1:], parts[0]))

    def table(self, spark: SparkSession, scored: DataFrame) -> DataFrame:
        """The scorecard with the number of ``scored`` customers in each bin."""
        counts = scored.unpivot([KEY], self.features, "feature", "bin").groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("customers"))
        bins = spark.createDataFrame(self.entries(), "feature string, bin int, lower double, upper double, woe double, points double")
        return bins.join(F.broadcast(counts), ["feature", "bin"], "left").select(
            "feature", "bin", "lower", "upper", "woe", F.coalesce("customers", F.lit(0)).cast("bigint").alias("customers"), "points"
        )


def correlations(df: DataFrame, columns: Sequence[str]) -> tuple[list[str], np.ndarray]:
    """The columns that vary, and their Pearson correlations.

    Sums run around the means, so that a large mean costs no digits.  Only one
    row of sums returns to the driver.
    """
    first = df.agg(*[f(c).alias(f"{name}_{c}") for c in columns for name, f in (("mean", F.avg), ("min", F.min), ("max", F.max))]).first()
    varying = [c for c in columns if first[f"min_{c}"] != first[f"max_{c}"]]
    if not varying:
        return [], np.zeros((0, 0))
    around = {c: F.col(c) - F.lit(first[f"mean_{c}"]) for c in varying}
    pairs = [(i, j) for i in range(len(varying)) for j in range(i, len(varying))]
    sums = df.agg(*[F.sum(around[varying[i]] * around[varying[j]]) for i, j in pairs]).first()
    products = np.zeros((len(varying),) * 2)
    for (i, j), total in zip(pairs, sums):
        products[i, j] = products[j, i] = total
    scale = np.sqrt(np.diag(products))
    return varying, products / np.outer(scale, scale)


def collinearity(df: DataFrame, columns: Sequence[str], exact: float = 1e-12) -> DataFrame:
    """``feature, closest, correlation, vif`` of each column.

    ``closest`` is the other column of the strongest correlation, the first by
    name on a tie.  ``vif`` says by how much the others inflate the variance of
    the column's weight: infinite where they determine it up to ``exact``.
    Columns with a single value have nulls; an empty table has only such.
    """
    varying, r = correlations(df, columns)
    rows = []
    for column in columns:
        if column not in varying:
            rows.append((column, None, None, None))
            continue
        at = varying.index(column)
        others = [i for i in range(len(varying)) if i != at]
        if not others:
            rows.append((column, None, None, 1.0))
            continue
        # Rounding makes ties of correlations that differ by the order of additions only.
        closest = min(others, key=lambda i: (-round(abs(r[at, i]), 12), varying[i]))
        own = r[others, at]
        explained = float(own @ np.linalg.lstsq(r[np.ix_(others, others)], own, rcond=1e-12)[0])
        explained = max(explained, float(r[at, closest]) ** 2)
        rows.append((column, varying[closest], float(r[at, closest]), math.inf if explained >= 1 - exact else 1 / (1 - explained)))
    return df.sparkSession.createDataFrame(rows, "feature string, closest string, correlation double, vif double")
