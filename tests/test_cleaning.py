from __future__ import annotations

import datetime as dt
import re

import pytest

from txrisk.functions.parsing import parse_number, parse_wallclock
from txrisk.operators import cleaning
from txrisk.plans import transactions as tx
from txrisk.schema import TXN_LOG_SCHEMA
from tests.helpers import assert_same_rows, duck

from pyspark.sql import functions as F


def test_parse_number_grammar(spark):
    texts = [" 12 ", "1e3", "1,000", "inf", "NaN", "1d", "0x10", "", "-Infinity", "1.000e+03", None, "#N/A"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_number(F.col("s"))).collect()]
    assert got == [12.0, 1000.0, None, float("inf"), None, None, None, None, float("-inf"), 1000.0, None, None]


def test_parse_wallclock(spark):
    texts = [
        "2023-01-15T10:00:00+03:00",
        "2023-01-15 10:00:00",
        "2023-01-15T10:00:00Z",
        "2023-01-15",
        "2023-02-31 10:00:00",
        "2023-13-01T00:00:00Z",
        "31/02/2023 10:00",
        "TBD",
        "",
        None,
        " 2023-01-15T10:00:00.250Z ",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(parse_wallclock(F.col("s"))).collect()]
    assert got == [
        dt.datetime(2023, 1, 15, 10),
        dt.datetime(2023, 1, 15, 10),
        dt.datetime(2023, 1, 15, 10),
        dt.datetime(2023, 1, 15),
        None,
        None,
        None,
        None,
        None,
        None,
        dt.datetime(2023, 1, 15, 10, 0, 0, 250000),
    ]


@pytest.mark.parametrize(
    "job,sql",
    [
        (tx.coerce_numeric, tx.COERCE_NUMERIC_SQL),
        (tx.coerce_timestamp, tx.COERCE_TIMESTAMP_SQL),
        (tx.quarantine_transactions, tx.QUARANTINE_TRANSACTIONS_SQL),
        (tx.dedupe_transactions, tx.DEDUPE_TRANSACTIONS_SQL),
        (tx.late_arrivals, tx.LATE_ARRIVALS_SQL),
        (tx.time_parts, tx.TIME_PARTS_SQL),
        (tx.clean_transactions, tx.CLEAN_TRANSACTIONS_SQL),
    ],
)
def test_jobs_match_sql(spark, mid_dir, job, sql):
    assert_same_rows(job(spark, mid_dir), duck(sql, mid_dir))


def test_clean_and_quarantine_partition_input(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/txn_log.parquet")
    kept = cleaning.clean_rows(raw).count()
    dropped = cleaning.quarantine_rows(raw).count()
    assert kept + dropped == raw.count()
    assert cleaning.quarantine_rows(raw).filter(F.size("reasons") == 0).count() == 0


def test_clean_table_rewrite_is_idempotent(spark, small_dir, tmp_path):
    raw = spark.read.schema(TXN_LOG_SCHEMA).parquet(f"{small_dir}/txn_log.parquet")
    for _ in range(2):
        cleaning.write_clean_tables(raw, str(tmp_path / "clean"), str(tmp_path / "q"))
    back = cleaning.read_clean_table(spark, str(tmp_path / "clean"))
    assert_same_rows(back, cleaning.clean_rows(raw))


def test_later_jobs_find_the_clean_table_of_the_same_export(spark, small_dir, tmp_path):
    export = spark.read.parquet(f"{small_dir}/txn_log.parquet")
    export.limit(500).write.parquet(f"{tmp_path}/txn_log.parquet")
    parsed = tx.load_clean(spark, str(tmp_path))
    assert not any("event_month=" in f for f in parsed.inputFiles())
    written = tx.clean_transactions(spark, str(tmp_path))
    found = tx.load_clean(spark, str(tmp_path))
    assert found.inputFiles() and all("event_month=" in f for f in found.inputFiles())
    assert found.schema == parsed.schema and found.exceptAll(parsed).isEmpty() and written.count() == parsed.count()
    moment = dt.datetime(2023, 1, 1, 12)
    early = tx.load_clean(spark, str(tmp_path), before=moment)
    assert early.exceptAll(parsed.filter(F.col("TransactionStartTime") < F.lit(moment).cast("timestamp_ntz"))).isEmpty()
    assert re.search(r"PartitionFilters: \[[^\]]*event_month", early._jdf.queryExecution().toString())
    export.limit(20).write.mode("append").parquet(f"{tmp_path}/txn_log.parquet")
    assert not any("event_month=" in f for f in tx.load_clean(spark, str(tmp_path)).inputFiles())
