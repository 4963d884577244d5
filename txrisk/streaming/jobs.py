"""Structured Streaming jobs over arriving export files and scoring requests.

Every job reads a landing folder of Parquet files with a declared schema and
writes through ``foreachBatch`` into one sub-folder per micro-batch id, with
overwrite.  A batch replayed after a failure rewrites the same folder, so each
input row lands exactly once; the checkpoint folder lets a stopped job resume
where it left off.

Stateful jobs (running totals, hourly windows) keep their state in Spark's
state store and emit only updated keys per batch; the current table is the
latest row per key over all batch folders.  No watermark is set on purpose:
late rows, even weeks late, must still update their customer or hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txrisk.functions.request_body import with_request_fields
from txrisk.functions.rows import keep_where
from txrisk.operators import cleaning, scoring
from txrisk.schema import KEY, SCORE_REQUESTS_SCHEMA, TXN_LOG_SCHEMA, WOE_FEATURES

BATCH = "batch_id"


def read_stream(spark: SparkSession, landing: str, schema, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(landing)


def _per_batch_writer(outputs):
    """foreachBatch sink writing each named output to <path>/batch_id=<id>."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if len(outputs) > 1:
            batch.persist()
        try:
            for path, make in outputs:
                make(batch).write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")
        finally:
            batch.unpersist()

    return write


def _start(df: DataFrame, sink, checkpoint: str, mode: str = "append", available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def clean_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Cleans arriving export rows into ``out/clean`` and ``out/quarantine``."""
    raw = read_stream(spark, landing, TXN_LOG_SCHEMA, max_files)
    sink = _per_batch_writer([(f"{out}/clean", cleaning.clean_rows), (f"{out}/quarantine", cleaning.quarantine_rows)])
    return _start(raw, sink, checkpoint, available_now=available_now)


def customer_running_totals_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Per-customer count, value and latest arrival, kept in streaming state."""
    clean = cleaning.clean_rows(read_stream(spark, landing, TXN_LOG_SCHEMA, max_files))
    totals = clean.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("Value").alias("total_value"),
        F.max("received_at").alias("last_received_at"),
    )
    return _start(totals, _per_batch_writer([(f"{out}/updates", lambda b: b)]), checkpoint, "update", available_now)


def txn_hourly_counts_stream(
    spark: SparkSession, landing: str, out: str, checkpoint: str, max_files: int | None = None, available_now: bool = True
) -> StreamingQuery:
    """Hourly counts, value and frauds by event time; late rows update their hour."""
    clean = cleaning.clean_rows(read_stream(spark, landing, TXN_LOG_SCHEMA, max_files))
    hourly = clean.groupBy(F.window("TransactionStartTime", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("Value").alias("total_value"),
        F.count_if(F.col("FraudResult") == 1).alias("frauds"),
    )
    return _start(hourly, _per_batch_writer([(f"{out}/updates", lambda b: b)]), checkpoint, "update", available_now)


def _score_outputs(model: scoring.RegisteredModel):
    """The scores and the rejections of a batch of requests whose bodies are parsed."""

    def scores(batch: DataFrame) -> DataFrame:
        valid = keep_where(batch, F.size("reasons") == 0)
        return scoring.score(
            valid.select("request_id", "received_at", *WOE_FEATURES), model, ["request_id", "received_at"]
        )

    def rejected(batch: DataFrame) -> DataFrame:
        return keep_where(batch, F.size("reasons") > 0).select(
            "request_id", "received_at", "source", "body", "reasons"
        )

    return scores, rejected


def score_stream(
    spark: SparkSession,
    landing: str,
    model: scoring.RegisteredModel,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Scores arriving requests with a model resolved once, before the stream starts."""
    requests = with_request_fields(read_stream(spark, landing, SCORE_REQUESTS_SCHEMA, max_files))
    scores, rejected = _score_outputs(model)
    sink = _per_batch_writer([(f"{out}/scores", scores), (f"{out}/rejected", rejected)])
    return _start(requests, sink, checkpoint, available_now=available_now)


def risk_class_counts_stream(
    spark: SparkSession,
    landing: str,
    model: scoring.RegisteredModel,
    out: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running hourly counts of scored requests per risk class (by arrival time)."""
    requests = read_stream(spark, landing, SCORE_REQUESTS_SCHEMA, max_files)
    valid = keep_where(with_request_fields(requests), F.size("reasons") == 0).select("received_at", *WOE_FEATURES)
    p = scoring.probability(model)
    classed = valid.select(
        "received_at", F.when(p >= F.lit(0.5), F.lit("High Risk")).otherwise(F.lit("Low Risk")).alias("risk_class")
    )
    counts = classed.groupBy(F.window("received_at", "1 hour").start.alias("window_start"), "risk_class").agg(
        F.count(F.lit(1)).alias("requests")
    )
    return _start(counts, _per_batch_writer([(f"{out}/updates", lambda b: b)]), checkpoint, "update", available_now)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All rows written by a per-batch sink, without the batch column."""
    return spark.read.parquet(path).drop(BATCH)


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current state of an update-mode sink: each key's row from its latest batch."""
    updates = spark.read.parquet(path)
    values = [c for c in updates.columns if c not in keys and c != BATCH]
    latest = F.max_by(F.struct(*values), F.col(BATCH))
    return updates.groupBy(*keys).agg(latest.alias("_l")).select(*keys, *[F.col(f"_l.{c}").alias(c) for c in values])
