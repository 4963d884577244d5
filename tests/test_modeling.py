from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.operators import sampling
from txrisk.schema import WOE_FEATURES


def test_split_quotas_exact():
    q = sampling.split_quotas({0: 1273, 1: 227}, 0.3)
    assert sum(q.values()) == 1050 and q[1] == 159
    with pytest.raises(ValueError):
        sampling.split_quotas({0: 10, 1: 1}, 0.3)


def _labelled(spark, n=500, seed=5):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, len(WOE_FEATURES)))
    logits = 0.8 * x[:, 0] - 1.2 * x[:, 1] + 0.3
    y = (rng.random(n) < 1 / (1 + np.exp(-logits))).astype(int)
    rows = [(f"c{i}", *map(float, x[i]), int(y[i])) for i in range(n)]
    schema = "CustomerId string, " + ", ".join(f"{c} double" for c in WOE_FEATURES) + ", is_high_risk int"
    return spark.createDataFrame(rows, schema), x, y


def test_split_and_folds_are_exact_and_stable(spark):
    df, _, y = _labelled(spark)
    split = sampling.stratified_split(df)
    counts = {(r["is_high_risk"], r["split"]): r["count"] for r in split.groupBy("is_high_risk", "split").count().collect()}
    n = len(y)
    assert counts[(0, "test")] + counts[(1, "test")] == int(np.ceil(0.3 * n))
    again = sampling.stratified_split(df.repartition(7))
    assert split.exceptAll(again).count() == 0
    train = split.filter(F.col("split") == "train")
    folds = sampling.stratified_folds(train)
    per = folds.groupBy("is_high_risk", "fold").count().collect()
    for cls in (0, 1):
        sizes = [r["count"] for r in per if r["is_high_risk"] == cls]
        assert max(sizes) - min(sizes) <= 1
    assert folds.count() == train.count()
