from __future__ import annotations

import math
import statistics

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from txrisk.operators import profiling
from txrisk.plans import exploration as ex


@pytest.mark.parametrize(
    "job,sql",
    [
        (ex.category_counts, ex.CATEGORY_COUNTS_SQL),
        (ex.channel_counts, ex.CHANNEL_COUNTS_SQL),
        (ex.describe_numeric, ex.DESCRIBE_NUMERIC_SQL),
        (ex.value_histogram, ex.VALUE_HISTOGRAM_SQL),
        (ex.box_stats, ex.BOX_STATS_SQL),
    ],
)
def test_profiling_jobs_match_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duck(sql, mid_dir), rel=1e-9, abs_=1e-6)


def _values(spark, xs, group=0):
    return spark.createDataFrame([(float(x), group, i) for i, x in enumerate(xs)], "v double, FraudResult int, rid long")


def test_describe_example(spark):
    long = _values(spark, [100, 50, 200, 200, 300]).select(F.lit("Value").alias("column_name"), "v")
    row = profiling.describe(long, ["Value"]).first()
    assert row["count"] == 5 and row["mean"] == 170.0 and row["min"] == 50.0 and row["max"] == 300.0
    assert row["std"] == pytest.approx(97.467943, abs=1e-6)
    assert (row["q25"], row["q50"], row["q75"]) == (100.0, 200.0, 200.0)


def test_box_example(spark):
    row = profiling.box_stats(_values(spark, [1, 2, 3, 4, 100]), "FraudResult").first()
    assert (row["q1"], row["median"], row["q3"]) == (2.0, 3.0, 4.0)
    assert (row["lower_whisker"], row["upper_whisker"], row["outliers"]) == (1.0, 4.0, 1)


def test_histogram_example(spark):
    rows = profiling.value_histogram(_values(spark, [0, 2, 5, 10]), bins=5).orderBy("bin").collect()
    assert [r["count"] for r in rows] == [1, 1, 1, 0, 1]


def test_density_integrates_to_one(spark):
    xs = [float(i % 37) for i in range(500)]
    rows = profiling.value_density(_values(spark, xs)).orderBy("point").collect()
    assert len(rows) == 200
    step = rows[1]["x"] - rows[0]["x"]
    area = sum(r["density"] for r in rows) * step
    assert 0.8 < area < 1.05
    assert profiling.value_density(_values(spark, [3.0, 3.0])).count() == 0


def test_preview_rows_order(spark, small_dir):
    rows = ex.preview_rows(spark, small_dir).collect()
    assert [r["ordinal"] for r in rows] == [1, 2, 3, 4, 5]
    times = [r["received_at"] for r in rows]
    assert times == sorted(times)


def test_column_profile_counts(spark, small_dir):
    prof = {r["column_name"]: r for r in ex.column_profile(spark, small_dir).collect()}
    raw = spark.read.parquet(f"{small_dir}/txn_log.parquet")
    assert prof["TransactionId"]["non_null"] == raw.filter(F.col("TransactionId").isNotNull()).count()
    assert prof["received_at"]["data_type"] == "timestamp_ntz"
    assert {r["position"] for r in prof.values()} == set(range(1, 18))


def test_density_equals_all_kernels_at_all_points(spark):
    xs = [0.0] * 40 + [float(i % 11) for i in range(60)] + [5000.0, 90000.0, 90001.5]
    s, n, a, b = statistics.stdev(xs), len(xs), min(xs), max(xs)
    h = s * n**-0.2
    for r in profiling.value_density(_values(spark, xs)).collect():
        x = a + r["point"] * (b - a) / 199
        plain = sum(math.exp(-(((x - v) / h) ** 2) / 2) for v in xs) / (n * h * math.sqrt(2 * math.pi))
        assert r["x"] == pytest.approx(x) and r["density"] == pytest.approx(plain, rel=1e-9, abs=1e-300)
        assert r["count_scale"] == pytest.approx(plain * n * (b - a) / 50)
