"""Seeded stratified train/test split and cross-validation folds with exact sizes.

``randomSplit`` and ``sampleBy`` only give approximate sizes, and a window
partitioned by a two-valued class column runs on two tasks.  Instead each
customer gets a seeded hash, customers are ranked by it within their class
with the distributed rank helper, and exact per-class quotas (computed from two
class counts) decide the side.  Membership depends only on the seed and the
key, never on partitioning or row order.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.ranking import rank_rows
from txrisk.schema import KEY, LABEL


def seeded_hash(seed: int, key: str = KEY) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def split_quotas(class_counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Training rows per class: largest remainder on train_size * n_c / n."""
    n = sum(class_counts.values())
    for c, m in class_counts.items():
        if m < 2:
            raise ValueError(f"class {c} has {m} member(s); a stratified split needs at least 2")
    test = math.ceil(Fraction(str(test_share)) * n)
    train = n - test
    exact = {c: Fraction(train * m, n) for c, m in class_counts.items()}
    quota = {c: math.floor(v) for c, v in exact.items()}
    left = train - sum(quota.values())
    # Largest remainder first; class 1 before class 0 on an equal remainder.
    for c in sorted(exact, key=lambda c: (-(exact[c] - quota[c]), -c))[:left]:
        quota[c] += 1
    return quota


def stratified_split(
    df: DataFrame, test_share: float = 0.3, seed: int = 42, label: str = LABEL
) -> DataFrame:
    """Adds ``split`` ('train' or 'test') to every row with a non-null label."""
    labelled = df.filter(F.col(label).isNotNull()).withColumn("_h", seeded_hash(seed))
    counts = {r[label]: r["n"] for r in labelled.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    quota = split_quotas(counts, test_share)
    ranked = rank_rows(labelled, order_by=["_h", KEY], group_by=[label])
    limit = F.lit(None).cast("long")
    for c, q in quota.items():
        limit = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(limit)
    return ranked.withColumn(
        "split", F.when(F.col("_rank") < limit, F.lit("train")).otherwise(F.lit("test"))
    ).drop("_h", "_rank")


def stratified_folds(train: DataFrame, folds: int = 3, seed: int = 42, label: str = LABEL) -> DataFrame:
    """Adds ``fold`` (0 .. folds-1); within a class fold sizes differ by at most one."""
    ranked = rank_rows(train.withColumn("_h", seeded_hash(seed)), order_by=["_h", KEY], group_by=[label])
    return ranked.withColumn("fold", (F.col("_rank") % F.lit(folds)).cast("int")).drop("_h", "_rank")
