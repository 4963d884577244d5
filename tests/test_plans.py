"""Physical plans of the main jobs: everything runs in the JVM, filters reach the scan."""

from __future__ import annotations

import shutil

import pytest

from txrisk.plans import activity, customers, encoding, exploration, serving, transactions

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "job",
    [
        transactions.clean_transactions,
        transactions.quarantine_transactions,
        customers.customer_aggregates,
        customers.customer_features_as_of,
        serving.validate_features,
        serving.score_requests_batch,
        serving.request_customer_match,
        activity.daily_volume,
        activity.batch_reconciliation,
        exploration.describe_numeric,
        exploration.value_density,
        encoding.woe_transform,
        serving.score_batch,
    ],
)
def test_no_python_in_plans(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, small_dir, tmp_path):
    # An export of its own, for which no job has written a clean table.
    shutil.copy(f"{small_dir}/txn_log.parquet", tmp_path)
    plan = _plan(customers.customer_aggregates(spark, str(tmp_path)))
    assert "ReadSchema: struct<TransactionId:string,CustomerId:string,Value:string,TransactionStartTime:string>" in plan


def test_request_bodies_are_parsed_once(spark, small_dir):
    assert _plan(serving.validate_features(spark, small_dir)).count("from_json(") == 1
