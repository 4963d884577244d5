"""Session helpers: where jobs write their tables, and how lineage is cut.

Jobs that persist tables (the cleaned export, saved pipelines, streaming
checkpoints) write below the shared folder named by ``spark.checkpoint.dir``.
On a cluster that setting must point at shared storage.  Only when it is unset
on a local master does this module pick a fresh temporary folder, so that
tests and notebooks run without setup.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        # getCheckpointDir returns a unique sub-folder of the configured dir.
        return root
    configured = spark.conf.get(_CONF_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{_CONF_KEY} is not set; set it to a shared folder on the cluster"
            )
        configured = tempfile.mkdtemp(prefix="txrisk-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder that all applications with the same checkpoint setting share."""
    root = spark.conf.get(_CONF_KEY, None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/txrisk/{name}"


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, below the checkpoint root."""
    root = checkpoint_root(spark)
    path = f"{root.rstrip('/')}/txrisk/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the reliable checkpoint folder and return it.

    Used before iterative work (k-means rounds, grid search) so that a lost
    executor re-reads the checkpoint rather than re-running the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
