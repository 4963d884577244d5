"""Texts are parsed once, however many outputs need them."""

from __future__ import annotations

import datetime as dt

from txrisk.operators.scoring import RegisteredModel
from txrisk.plans import exploration
from txrisk.schema import SCORE_REQUESTS_SCHEMA, TXN_LOG_SCHEMA, WOE_FEATURES
from txrisk.streaming import jobs


def _counted(monkeypatch, module, name):
    calls, real = [], getattr(module, name)
    monkeypatch.setattr(module, name, lambda *args: calls.append(name) or real(*args))
    return calls


def test_exploration_parses_numbers_once(spark, tmp_path, monkeypatch):
    def row(n):
        own = {"TransactionId": f"t{n}", "Value": str(n), "Amount": str(-n), "received_at": dt.datetime(2023, 1, 1 + n % 3), "FraudResult": n % 2}
        return tuple(own.get(f.name, 1 if f.dataType.simpleString() == "int" else "x") for f in TXN_LOG_SCHEMA.fields)

    spark.createDataFrame([row(n) for n in range(20)], TXN_LOG_SCHEMA).write.parquet(str(tmp_path / "txn_log.parquet"))
    calls = _counted(monkeypatch, exploration, "_parsed")
    found = exploration.explore_transactions(spark, str(tmp_path)).collect()
    assert len(calls) == 1
    for section, job in (("describe_numeric", exploration.describe_numeric), ("value_histogram", exploration.value_histogram), ("box_stats", exploration.box_stats)):
        assert sum(r["section"] == section for r in found) == job(spark, str(tmp_path)).count() > 0
    # Of the seven rows that arrived first, those with the smallest ids as text.
    assert [r["TransactionId"] for r in exploration.preview_rows(spark, str(tmp_path)).orderBy("ordinal").collect()] == ["t0", "t12", "t15", "t18", "t3"]


def test_request_bodies_are_parsed_once_a_batch(spark, tmp_path, monkeypatch):
    body = "{" + ", ".join(f'"{name}": 0.5' for name in WOE_FEATURES) + "}"
    now = dt.datetime(2023, 1, 1)
    rows = {"request_id": [1, 2], "received_at": [now, now], "customer_ref": ["c", None], "source": ["test", "test"], "body": [body, "no object"]}
    requests = [tuple(rows[f.name][n] for f in SCORE_REQUESTS_SCHEMA.fields) for n in range(2)]
    spark.createDataFrame(requests, SCORE_REQUESTS_SCHEMA).write.parquet(str(tmp_path / "landing"))
    calls = _counted(monkeypatch, jobs, "with_request_fields")
    model = RegisteredModel("m", 1, 0.0, [1.0] * len(WOE_FEATURES), list(WOE_FEATURES), "run")
    jobs.score_stream(spark, str(tmp_path / "landing"), model, str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    assert len(calls) == 1
    assert [r["request_id"] for r in jobs.read_batches(spark, str(tmp_path / "out/scores")).collect()] == [1]
    assert [r["request_id"] for r in jobs.read_batches(spark, str(tmp_path / "out/rejected")).collect()] == [2]
