"""Customer state: the same features in any order, and from any number of merges."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from txrisk.operators import binning
from txrisk.operators.features import customer_summary, summary_of
from txrisk.operators.state import customer_state, merge_states
from txrisk.schema import FEATURES, KEY

SCHEMA = "CustomerId string, TransactionId string, Value double, TransactionStartTime timestamp_ntz, received_at timestamp_ntz"


def _rows(spark, values):
    at = dt.datetime(2023, 3, 1, 7)
    return spark.createDataFrame([(c, str(n), v, at, at) for n, (c, v) in enumerate(values)], SCHEMA)


def _many(spark):
    """Two customers for each of 60 lists of amounts, the second with the list in another order."""
    rng, values = random.Random(3), []
    for n in range(60):
        amounts = [round(rng.uniform(0, 10 ** rng.randrange(1, 7)), rng.randrange(0, 6)) for _ in range(rng.randrange(1, 40))]
        values += [(f"a{n}", v) for v in amounts] + [(f"b{n}", v) for v in rng.sample(amounts, len(amounts))]
    return values


def test_features_do_not_depend_on_order_or_partitions(spark):
    values = _many(spark)
    found = []
    for parts in (1, 5, 13):
        random.Random(parts).shuffle(values)
        found.append({r[KEY]: tuple(r[f] for f in FEATURES) for r in customer_summary(_rows(spark, values).repartition(parts)).collect()})
    assert found[0] == found[1] == found[2]
    assert all(found[0][f"a{n}"] == found[0][f"b{n}"] for n in range(60))


def test_bin_count_is_the_number_of_different_customers(spark):
    counts = {r["feature"]: r["distinct"] for r in binning.bin_counts(customer_summary(_rows(spark, _many(spark)).repartition(7)), ["std_amount", "total_amount"]).collect()}
    amounts = {}
    for c, v in _many(spark):
        amounts.setdefault(c, []).append(v)
    assert counts["total_amount"] == len({round(sum(a), 6) for a in amounts.values()})
    assert counts["std_amount"] == len({round(statistics.stdev(a), 6) if len(a) > 1 else 0.0 for a in amounts.values()})


@pytest.mark.parametrize(
    "values", [[0.1] * 9, [9_900_000.0, 9_900_000.0, 9_900_000.01], [-5.5, 7.25, 0.0], [3e9, 4e9, 5.0], [1 / 3, 2 / 3, 1.0], [1e-7, 2e-7], [12.0]]
)
def test_deviation(spark, values):
    row = customer_summary(_rows(spark, [("c", v) for v in values])).first()
    expected = statistics.stdev(values) if len(values) > 1 else 0.0
    assert row["std_amount"] == pytest.approx(expected, rel=1e-6, abs=1e-9)
    assert row["total_amount"] == pytest.approx(sum(values)) and row["average_amount"] == pytest.approx(sum(values) / len(values))


def test_merged_states_equal_one_pass(spark):
    rows = _rows(spark, _many(spark)).withColumn("batch", F.pmod(F.xxhash64("TransactionId"), F.lit(4)))
    merged = summary_of(merge_states(customer_state(rows, ["batch"]).drop("batch")))
    whole = customer_summary(rows)
    assert merged.exceptAll(whole).isEmpty() and merged.count() == whole.count() == 120
