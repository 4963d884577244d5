"""Work and memory of a task stay bounded as tables grow, with the same results."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_right

from pyspark.sql import functions as F

from txrisk.operators import history, profiling, segmentation
from txrisk.plans.validation import PastCustomers
from txrisk.session import cut_lineage
from txrisk.sources import csv_export


def test_cluster_sums_do_not_depend_on_partitions(spark):
    z = spark.range(3000).select(F.lit("all").alias("part"), *[(F.sin(F.col("id") * n) * n).alias(name) for n, name in enumerate(segmentation.Z, 1)])
    centroids = {"two": [[-1.0, 0.0, 0.0], [1.0, 0.0, 0.0]], "one": [[0.0, 0.0, 0.0]]}
    found = [segmentation.cluster_sums(segmentation.pack_points(rows), centroids, dict.fromkeys(centroids, "all")) for rows in (z, z.repartition(5))]
    for run in centroids:
        assert found[0][run][0] == found[1][run][0] and sum(found[0][run][0]) == 3000
        assert found[0][run][2] == found[1][run][2]


def test_export_files_have_bounded_length(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_export, "ROWS_PER_FILE", 10)
    rows = spark.range(35).coalesce(1).select(F.col("id").cast("int").alias("n"), F.lit("two\nlines").alias("text"))
    csv_export.write_csv_export(rows, str(tmp_path / "export"))
    assert len(list((tmp_path / "export").glob("part-*"))) == 4
    back = csv_export.read_csv_export(spark, str(tmp_path / "export"))
    assert sorted(map(tuple, back.collect())) == [(n, "two\nlines") for n in range(35)]


def test_labels_alone_take_few_sums(spark):
    day = dt.datetime(2023, 1, 5)
    clean = spark.createDataFrame(
        [(f"t{n}", f"c{n % 4}", float(n), day, day, 0) for n in range(9)],
        "TransactionId string, CustomerId string, Value double, TransactionStartTime timestamp_ntz, received_at timestamp_ntz, FraudResult int",
    )
    whole, few = (PastCustomers(clean, [dt.datetime(2023, 2, 1)], features=f) for f in (True, False))
    assert len(few.states.columns) == 5 < len(whole.states.columns)
    assert sorted(few.rfm.collect()) == sorted(whole.rfm.collect())


def test_bins_are_found_by_halving_the_edges(spark):
    edges = [0.0, 1.0, 1.0, 2.5, 7.0]
    values = [-1.0, 0.0, 0.5, 1.0, 2.4, 2.5, 7.0, 9.0]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", profiling.bin_of(F.col("v"), edges)).collect()
    assert {v: n for v, n in rows} == {v: bisect_right(edges, v) for v in values}


def test_states_at_requests_keep_requests_and_not_transactions(spark, monkeypatch):
    kept = []

    def watched(df):
        kept.append(df.count())
        return cut_lineage(df)

    monkeypatch.setattr(history, "cut_lineage", watched)
    monkeypatch.setattr(history, "MANY_REQUESTS", 3)
    at = lambda minutes: dt.datetime(2023, 1, 5) + dt.timedelta(minutes=minutes)
    bought = [(f"{c}{n}", c, float(n), at(70 * n), at(70 * n)) for c in "abc" for n in range(1, 41)]
    bought += [("a41", "a", 41.0, at(700.2), at(700.2)), ("a42", "a", 42.0, at(700.6), at(700.6))]
    # "a" has many requests: at the time of a transaction, twice at once, within one minute and after the last transaction.
    asked = [("a", m) for m in (69, 70, 700, 700, 700.3, 700.5, 5000)] + [("b", 70), ("b", 1399), ("c", 1), ("d", 100), (None, 100)]
    clean = spark.createDataFrame(bought, "TransactionId string, CustomerId string, Value double, TransactionStartTime timestamp_ntz, received_at timestamp_ntz")
    requests = spark.createDataFrame([(n, c, at(m)) for n, (c, m) in enumerate(asked)], "id int, customer string, received_at timestamp_ntz")
    got = {r.id: (r.n_rows, int(r.units)) for r in history.states_at_requests(clean, requests, "customer", ["id"]).collect()}
    known = {n: [value for _, owner, value, _, received in bought if owner == c and received <= at(m)] for n, (c, m) in enumerate(asked)}
    assert got == {n: (len(values), int(sum(values)) * 1_000_000) for n, values in known.items() if values}
    # Besides the requests, only the minutes of the customer with many of them.
    assert max(kept) <= len(asked) + 40
