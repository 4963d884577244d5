from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, duck
from txrisk.plans import activity as ac
from txrisk.plans import transactions as tx


@pytest.mark.parametrize(
    "job,sql",
    [
        (ac.daily_volume, ac.DAILY_VOLUME_SQL),
        (ac.top_customers_by_value, ac.TOP_CUSTOMERS_BY_VALUE_SQL),
        (ac.fraud_rate_by_category, ac.FRAUD_RATE_BY_CATEGORY_SQL),
        (ac.customer_monthly_activity, ac.CUSTOMER_MONTHLY_ACTIVITY_SQL),
        (ac.account_customer_links, ac.ACCOUNT_CUSTOMER_LINKS_SQL),
    ],
)
def test_activity_jobs_match_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duck(sql, mid_dir), rel=1e-9, abs_=1e-6)


def test_approx_distinct_within_bounds(spark, mid_dir):
    got = {r["event_date"]: r for r in ac.approx_distinct_customers_daily(spark, mid_dir).collect()}
    exact = duck(ac.APPROX_DISTINCT_CUSTOMERS_DAILY_SQL, mid_dir)
    for day, n, c in exact.rows:
        assert got[day]["transactions"] == n
        if c < 100:
            assert got[day]["customers"] == c
        assert abs(got[day]["customers"] - c) <= 0.05 * c


def test_batch_reconciliation_adds_up(spark, small_dir):
    rec = ac.batch_reconciliation(spark, small_dir)
    assert rec.filter(F.col("kept") + F.col("quarantined") != F.col("received")).count() == 0
    totals = rec.agg(F.sum("received"), F.sum("kept")).first()
    raw = spark.read.parquet(f"{small_dir}/txn_log.parquet")
    assert totals[0] == raw.count()
    assert totals[1] == tx.load_clean(spark, small_dir).count()
    copies = rec.agg(F.sum("copies")).first()[0]
    assert copies == raw.count() - raw.distinct().count()


def test_csv_round_trip(spark, small_dir):
    back = tx.csv_scan(spark, small_dir)
    assert dict(back.dtypes)["CountryCode"] == "int"
    assert dict(back.dtypes)["Value"] == "string"
    raw = spark.read.parquet(f"{small_dir}/txn_log.parquet")
    assert back.count() == raw.count()
    from txrisk.functions.parsing import null_missing_tokens

    expect = raw.select(
        *[null_missing_tokens(F.col(c)).alias(c) if t == "string" else F.col(c) for c, t in raw.dtypes]
    ).withColumn("received_at", F.date_format("received_at", "yyyy-MM-dd HH:mm:ss.SSSSSS"))
    assert back.exceptAll(expect).count() == 0 and expect.exceptAll(back).count() == 0


def test_upsert_equals_one_shot(spark, small_dir):
    from tests.helpers import assert_same_rows as same
    from txrisk.plans import customers as cu

    merged = tx.upsert_customer_features(spark, small_dir)
    summary = cu.feat.customer_summary(tx.load_clean(spark, small_dir)).select(
        "CustomerId", "transaction_count", "total_amount", "average_amount", "std_amount",
        "avg_transaction_hour", "mode_transaction_month", "last_received_at",
    )
    same(merged, summary, rel=1e-9, abs_=1e-6)


def test_upsert_rerun_of_merged_day_changes_nothing(spark, tmp_path):
    import datetime as dt

    from tests.helpers import assert_same_rows as same
    from txrisk.operators.upsert import FeatureTable

    def rows(day, items):
        t = dt.datetime(2023, 1, day, 10)
        return spark.createDataFrame(
            [(c, tid, v, t, t, 0) for c, tid, v in items],
            "CustomerId string, TransactionId string, Value double, TransactionStartTime timestamp_ntz, "
            "received_at timestamp_ntz, FraudResult int",
        )

    table = FeatureTable(spark, str(tmp_path / "features"))
    day1 = rows(1, [("a", "1", 10.0), ("a", None, 30.0), ("b", "2", 5.0)])
    day2 = rows(2, [("a", "3", 20.0), ("c", "4", float("inf"))])
    assert table.merge_day(dt.date(2023, 1, 1), day1)
    assert table.merge_day(dt.date(2023, 1, 2), day2)
    before = table.features().collect()
    assert not table.merge_day(dt.date(2023, 1, 2), day2)
    assert not table.merge_day(dt.date(2023, 1, 1), day1)
    same(table.features(), spark.createDataFrame(before, table.features().schema))
    got = {r["CustomerId"]: r for r in before}
    assert got["a"]["transaction_count"] == 2 and got["a"]["total_amount"] == 60.0
    assert abs(got["a"]["std_amount"] - 10.0) < 1e-9
    assert got["c"]["total_amount"] == float("inf")
