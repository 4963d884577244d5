from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from txrisk.operators import binning
from txrisk.operators.woe import WoeEncoder, woe_table


def _frame(spark, xs, ys=None):
    ys = ys if ys is not None else [0] * len(xs)
    rows = [(f"c{i}", float(x) if x is not None else None, y) for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(rows, "CustomerId string, x double, is_high_risk int")


def _edges(spark, xs, q):
    return binning.quantile_edges(binning.long_values(_frame(spark, xs), ["x"]), {"x": q})["x"]


def test_constant_and_collapsing_columns(spark):
    assert _edges(spark, [5, 5, 5, 5], 2) == []
    assert _edges(spark, [0, 0, 0, 1], 2) == [0.0, 1.0]


def test_empty_middle_bin(spark):
    xs, ys = [1, 2, 2, 3, 3], [0, 0, 1, 0, 1]
    edges = _edges(spark, xs, 3)
    assert edges == pytest.approx([1, 2, 2.666667, 3], abs=1e-6)
    rows = woe_table(_frame(spark, xs, ys), ["x"], "is_high_risk", {"x": edges}).orderBy("bin").collect()
    assert [r["total"] for r in rows] == [3, 0, 2]
    assert rows[1]["woe"] == 0.0


def test_basic_woe_and_iv(spark):
    xs, ys = [0, 0, 0, 0, 1, 1, 1, 1], [0, 0, 0, 1, 0, 1, 1, 1]
    model = WoeEncoder(inputCols=["x"]).fit(_frame(spark, xs, ys))
    st = model.fitted
    assert st["woe"]["x"] == pytest.approx([1.098346, -1.098346], abs=1e-6)
    assert st["iv"]["x"] == pytest.approx(1.098346, abs=1e-6)


def test_equal_width_edges_and_bins(spark):
    long = binning.long_values(_frame(spark, [0, 2, 5, 10]), ["x"])
    edges = binning.equal_width_edges(long, {"x": 5})["x"]
    assert edges == pytest.approx([-0.01, 2, 4, 6, 8, 10])
    df = _frame(spark, [0, 2, 5, 10]).select(binning.bin_index(F.col("x"), edges).alias("b"))
    assert [r["b"] for r in df.collect()] == [0, 0, 2, 4]


def test_two_transform_modes(spark):
    xs = [1, 1, 1, 1, 1, 1, 2, 2, 3, 4, 5, 6]
    ys = [0, 0, 0, 0, 0, 1, 0, 0, 0, 1, 1, 1]
    df = _frame(spark, xs, ys)
    model = WoeEncoder(inputCols=["x"]).fit(df)
    assert model.fitted["edges"]["x"] == pytest.approx([1, 1.5, 2.333333, 4.166667, 6], abs=1e-6)
    assert model.fitted["iv"]["x"] == pytest.approx(6.644921, abs=1e-5)
    expect_fitted = [0.916051] * 6 + [7.824446] * 2 + [-0.692747] * 2 + [-8.517393] * 2
    expect_batch = [0.916051] * 6 + [7.824446] * 3 + [-0.692747] * 3
    for mode, expect in (("fitted", expect_fitted), ("batch", expect_batch)):
        got = model.with_mode(mode).transform(df).orderBy("x", "CustomerId").select("x_WOE").collect()
        assert [r[0] for r in got] == pytest.approx(expect, abs=1e-5), mode


def test_one_row_batch_encodes_to_zero(spark):
    xs = [1, 2, 3, 4, 5, 6, 7, 8]
    ys = [0, 1, 0, 1, 1, 0, 1, 0]
    model = WoeEncoder(inputCols=["x"]).fit(_frame(spark, xs, ys))
    one = _frame(spark, [3.0]).select("CustomerId", "x")
    assert model.transform(one).first()["x_WOE"] == 0.0


def test_fitted_mode_is_batch_independent(spark):
    xs = list(range(20))
    ys = [i % 3 == 0 for i in xs]
    model = WoeEncoder(inputCols=["x"], mode="fitted").fit(_frame(spark, xs, [int(y) for y in ys]))
    full = {r["CustomerId"]: r["x_WOE"] for r in model.transform(_frame(spark, xs)).collect()}
    alone = model.transform(_frame(spark, [xs[7]])).first()["x_WOE"]
    assert alone == full["c7"]


def test_quantile_edges_match_numpy(spark, mid_dir):
    rng = np.random.default_rng(7)
    xs = np.round(rng.lognormal(8, 2, 3000), 2).tolist() + [None, float("nan"), float("inf")]
    got = _edges(spark, xs, 10)
    finite = np.array([x for x in xs if x is not None and np.isfinite(x)])
    expect = np.unique(np.quantile(finite, np.linspace(0, 1, 11)))
    assert got == pytest.approx(expect.tolist(), rel=1e-12)


def test_information_value_never_negative(spark):
    rng = np.random.default_rng(3)
    xs = rng.normal(size=400).tolist()
    ys = (rng.random(400) < 0.3).astype(int).tolist()
    model = WoeEncoder(inputCols=["x"]).fit(_frame(spark, xs, ys))
    assert model.fitted["iv"]["x"] >= 0.0
