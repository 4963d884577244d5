"""Customer-level jobs: features, RFM, segmentation and the proxy label.

The customer table (one row per customer with every feature and the RFM
values) comes from one ``groupBy`` over the clean rows.  Jobs that iterate
over it (k-means) first write it to the checkpoint folder, so each round reads
a small materialized table instead of re-running the scan and shuffle, and a
lost executor re-reads the checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import features as feat
from txrisk.operators import segmentation as seg
from txrisk.plans.transactions import CLEAN_ROWS_SQL, load_clean
from txrisk.schema import KEY
from txrisk.session import cut_lineage, run_folder

DEFAULT_AS_OF = dt.datetime(2023, 4, 1)

CUSTOMER_AGGREGATES_SQL = CLEAN_ROWS_SQL + """
SELECT CustomerId,
       count(TransactionId) AS transaction_count,
       sum(Value) AS total_amount,
       avg(Value) AS average_amount,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(Value) END AS std_amount
FROM clean GROUP BY CustomerId
"""

TEMPORAL_FEATURES_SQL = CLEAN_ROWS_SQL + """
, months AS (
  SELECT CustomerId, month(TransactionStartTime) AS mo, count(*) AS c FROM clean GROUP BY 1, 2
), modes AS (
  SELECT CustomerId, CAST(arg_max(mo, c * 100 - mo) AS INTEGER) AS mode_transaction_month FROM months GROUP BY 1
)
SELECT a.CustomerId, a.avg_transaction_hour, m.mode_transaction_month
FROM (SELECT CustomerId, avg(hour(TransactionStartTime)) AS avg_transaction_hour FROM clean GROUP BY 1) a
JOIN modes m USING (CustomerId)
"""

RFM_METRICS_SQL = CLEAN_ROWS_SQL + """
, snap AS (SELECT max(TransactionStartTime) + INTERVAL 24 HOUR AS s FROM clean)
SELECT CustomerId,
       CAST(date_diff('microsecond', max(TransactionStartTime), any_value(s)) // 86400000000 AS BIGINT) AS Recency,
       count(TransactionId) AS Frequency,
       sum(Value) AS Monetary
FROM clean CROSS JOIN snap GROUP BY CustomerId
"""

CUSTOMER_FEATURES_AS_OF_SQL = CLEAN_ROWS_SQL + """
, known AS (
  SELECT * FROM clean
  WHERE TransactionStartTime < TIMESTAMP '2023-04-01 00:00:00' AND received_at <= TIMESTAMP '2023-04-01 00:00:00'
), months AS (
  SELECT CustomerId, month(TransactionStartTime) AS mo, count(*) AS c FROM known GROUP BY 1, 2
), modes AS (
  SELECT CustomerId, CAST(arg_max(mo, c * 100 - mo) AS INTEGER) AS m FROM months GROUP BY 1
)
SELECT k.CustomerId,
       count(TransactionId) AS transaction_count,
       sum(Value) AS total_amount,
       avg(Value) AS average_amount,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(Value) END AS std_amount,
       avg(hour(TransactionStartTime)) AS avg_transaction_hour,
       any_value(m) AS mode_transaction_month,
       CAST(date_diff('microsecond', max(TransactionStartTime), TIMESTAMP '2023-04-01 00:00:00') // 86400000000 AS BIGINT) AS Recency,
       count(TransactionId) AS Frequency,
       sum(Value) AS Monetary
FROM known k JOIN modes USING (CustomerId) GROUP BY k.CustomerId
"""

RFM_STANDARDIZE_SQL = CLEAN_ROWS_SQL + """
, snap AS (SELECT max(TransactionStartTime) + INTERVAL 24 HOUR AS s FROM clean)
, rfm AS (
  SELECT CustomerId,
         CAST(date_diff('microsecond', max(TransactionStartTime), any_value(s)) // 86400000000 AS BIGINT) AS Recency,
         count(TransactionId) AS Frequency,
         sum(Value) AS Monetary
  FROM clean CROSS JOIN snap GROUP BY CustomerId
), ok AS (SELECT * FROM rfm WHERE isfinite(Monetary))
, st AS (
  SELECT avg(Recency) AS mr, avg(Frequency) AS mf, avg(Monetary) AS mm,
         CASE WHEN stddev_pop(Recency) = 0 THEN 1 ELSE stddev_pop(Recency) END AS sr,
         CASE WHEN stddev_pop(Frequency) = 0 THEN 1 ELSE stddev_pop(Frequency) END AS sf,
         CASE WHEN stddev_pop(Monetary) = 0 THEN 1 ELSE stddev_pop(Monetary) END AS sm
  FROM ok
)
SELECT CustomerId, (Recency - mr) / sr AS z_recency, (Frequency - mf) / sf AS z_frequency,
       (Monetary - mm) / sm AS z_monetary, mr AS mean_recency, mf AS mean_frequency,
       mm AS mean_monetary, sr AS sd_recency, sf AS sd_frequency, sm AS sd_monetary
FROM ok CROSS JOIN st
"""

LABEL_DISTRIBUTION_COLUMNS = ["is_high_risk", "customers", "percentage"]


def customer_table(spark: SparkSession, folder: str, value: str = "Value", time: str = "TransactionStartTime") -> DataFrame:
    """Per customer: the six features, RFM values and the latest times.

    ``value`` and ``time`` name the clean columns that count as the
    transaction's value and time.
    """
    chosen = {"Value": F.col(value), "TransactionStartTime": F.col(time)}
    return feat.with_rfm(feat.customer_summary(load_clean(spark, folder).withColumns(chosen)))


def customer_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    return feat.customer_aggregates(feat.customer_summary(load_clean(spark, folder)))


def temporal_features(spark: SparkSession, folder: str) -> DataFrame:
    return feat.temporal_features(feat.customer_summary(load_clean(spark, folder)))


def rfm_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return feat.rfm_metrics(feat.customer_summary(load_clean(spark, folder)))


def customer_features_as_of(
    spark: SparkSession, folder: str, as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    return feat.customer_features_as_of(load_clean(spark, folder, before=as_of), as_of)


@dataclass
class LabelRun:
    """Everything one labelling run produces."""

    customers: DataFrame  # materialized customer table with Cluster and is_high_risk
    state: seg.ProxyLabelState
    kmeans: seg.KMeansResult
    k: int

    @property
    def labels(self) -> DataFrame:
        return self.customers.select(KEY, "Recency", "Frequency", "Monetary", "Cluster", "is_high_risk")


def run_labels(
    spark: SparkSession, folder: str, k: int = 3, max_iter: int = 300, tol: float = 1e-4,
    value: str = "Value", time: str = "TransactionStartTime",
) -> LabelRun:
    """Fits the proxy label on all clean rows and labels the same customers."""
    return label_table(cut_lineage(customer_table(spark, folder, value, time)), k, max_iter, tol)


def label_table(table: DataFrame, k: int = 3, max_iter: int = 300, tol: float = 1e-4) -> LabelRun:
    """Fits the proxy label on a materialized customer table and labels its customers."""
    labeler = seg.ProxyLabeler(k, max_iter, tol)
    state, km = labeler.fit(table.select(KEY, *seg.RFM))
    labelled = labeler.transform(table.select(KEY, *seg.RFM), state).select(KEY, "Cluster", "is_high_risk")
    # The customer table and the label come from the same rows: a one-to-one
    # join on the key, both sides already materialized.
    customers = table.join(labelled, KEY, "inner")
    return LabelRun(customers, state, km, k)


def save_state(spark: SparkSession, path: str, state: seg.ProxyLabelState) -> None:
    """Writes the fitted scaler, centroids and high-risk cluster as one JSON row."""
    spark.createDataFrame([(json.dumps(asdict(state)),)], "state string").write.mode("overwrite").text(path)


def load_state(spark: SparkSession, path: str) -> seg.ProxyLabelState:
    raw = json.loads(spark.read.text(path).first()[0])
    return seg.ProxyLabelState(
        seg.ScalerState(**raw["scaler"]), raw["centroids"], raw["high_risk_cluster"], raw["mean_recency"]
    )


def label_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Labels customers and writes the label table, its side outputs and the fitted state.

    The folder it writes can be loaded with :func:`load_label_run`, so that
    downstream jobs reuse one labelling run instead of clustering again.
    """
    run = run_labels(spark, folder)
    out = run_folder(spark, "label_customers")
    save_state(spark, f"{out}/state", run.state)
    run.customers.write.mode("overwrite").parquet(f"{out}/customers")
    run.labels.write.mode("overwrite").parquet(f"{out}/labels")
    seg.cluster_profile(run.labels, run.state, run.k).write.mode("overwrite").parquet(f"{out}/cluster_profile")
    seg.label_distribution(run.labels).write.mode("overwrite").parquet(f"{out}/label_distribution")
    customer_matrix_from(run).write.mode("overwrite").parquet(f"{out}/customer_matrix")
    return spark.read.parquet(f"{out}/labels")


def load_label_run(spark: SparkSession, path: str) -> LabelRun:
    """A labelling run written by :func:`label_customers`, read back."""
    state = load_state(spark, f"{path}/state")
    customers = spark.read.parquet(f"{path}/customers")
    return LabelRun(customers, state, seg.KMeansResult(centroids=state.centroids), len(state.centroids))


def customer_matrix_from(run: LabelRun) -> DataFrame:
    return run.customers.select(
        KEY,
        "transaction_count",
        "total_amount",
        "average_amount",
        "std_amount",
        "avg_transaction_hour",
        "mode_transaction_month",
        "is_high_risk",
    )


def customer_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return customer_matrix_from(run_labels(spark, folder))


def preview_customer_matrix(
    spark: SparkSession, folder: str, columns: Sequence[str] = (KEY, "total_amount", "avg_transaction_hour", "is_high_risk"), n: int = 5
) -> DataFrame:
    """Chosen columns of the first ``n`` customers by id."""
    matrix = customer_matrix(spark, folder)
    if unknown := [c for c in columns if c not in matrix.columns]:
        raise ValueError(f"the customer matrix has no column {', '.join(unknown)}")
    return matrix.orderBy(KEY).limit(n).select(*columns)


def cluster_profile(spark: SparkSession, folder: str) -> DataFrame:
    run = run_labels(spark, folder)
    return seg.cluster_profile(run.labels, run.state, run.k)


def label_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return seg.label_distribution(run_labels(spark, folder).labels)


def high_risk_cluster(spark: SparkSession, folder: str) -> DataFrame:
    run = run_labels(spark, folder)
    return spark.createDataFrame(
        [(run.state.high_risk_cluster, run.state.mean_recency)], "Cluster int, mean_recency double"
    )


def rfm_standardize(spark: SparkSession, folder: str) -> DataFrame:
    rfm = feat.rfm_metrics(feat.customer_summary(load_clean(spark, folder)))
    scaler = seg.fit_scaler(rfm)
    names = ["recency", "frequency", "monetary"]
    stats = {f"mean_{n}": F.lit(m) for n, m in zip(names, scaler.means)}
    stats.update({f"sd_{n}": F.lit(s) for n, s in zip(names, scaler.sds)})
    return seg.standardize(rfm, scaler).select(KEY, *seg.Z, *[v.alias(k) for k, v in stats.items()])


def _z_table(spark: SparkSession, folder: str) -> DataFrame:
    rfm = cut_lineage(feat.rfm_metrics(feat.customer_summary(load_clean(spark, folder))))
    return cut_lineage(seg.standardize(rfm, seg.fit_scaler(rfm)))


def rfm_kmeans(spark: SparkSession, folder: str, k: int = 3, max_iter: int = 300, tol: float = 1e-4) -> DataFrame:
    z = _z_table(spark, folder)
    km = seg.lloyd(z, k, max_iter, tol)
    return seg.assign_clusters(z, km.centroids).select(KEY, "Cluster")


def kmeans_inertia_by_k(spark: SparkSession, folder: str, ks=range(2, 9)) -> DataFrame:
    """Inertia and non-empty clusters of the RFM clustering for each k."""
    z = _z_table(spark, folder)
    n = z.count()
    ks = [k for k in ks if k <= n]
    if not ks:
        return spark.createDataFrame([], "k int, inertia double, non_empty int")
    found = seg.lloyd_runs(z, {str(k): start for k, start in seg.seed_centroids_for(z, ks).items()})
    points = seg.pack_points(z.withColumn("part", F.lit("all")))
    final = seg.cluster_sums(points, {run: result.centroids for run, result in found.items()}, dict.fromkeys(found, "all"))
    rows = [(int(run), inertia, sum(size > 0 for size in sizes)) for run, (sizes, inertia, _) in final.items()]
    return spark.createDataFrame(rows, "k int, inertia double, non_empty int")


def kmeans_round_trace(spark: SparkSession, folder: str, k: int = 3, max_iter: int = 300, tol: float = 1e-4) -> DataFrame:
    """One row per k-means round: centroid movement, inertia and cluster sizes."""
    z = _z_table(spark, folder)
    km = seg.lloyd(z, k, max_iter, tol)
    rows = [(r.round, r.shift, r.inertia, *[int(s) for s in r.sizes[:3]]) for r in km.rounds]
    return spark.createDataFrame(
        rows, "round int, shift double, inertia double, size_0 bigint, size_1 bigint, size_2 bigint"
    )


def proxy_label(spark: SparkSession, folder: str, fit_before: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Fits the label on one period and applies the fitted state to all rows."""
    clean = load_clean(spark, folder)
    fit_rfm = cut_lineage(feat.rfm_metrics(feat.customer_summary(load_clean(spark, folder, before=fit_before))))
    state, _ = seg.ProxyLabeler().fit(fit_rfm)
    save_state(spark, f"{run_folder(spark, 'proxy_label')}/state", state)
    return seg.ProxyLabeler.transform(feat.rfm_metrics(feat.customer_summary(clean)), state)


def segment_migration(spark: SparkSession, folder: str, split_at: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """How customers move between RFM segments from one period to the next.

    The proxy label is fitted on the rows before ``split_at``; the same fitted
    scaler and centroids then label each customer's activity before and from
    ``split_at`` (each period with its own snapshot).  One row per (cluster
    before, cluster after) pair among customers active in both periods, with
    the count and the share of the "before" cluster's customers.
    """
    clean = load_clean(spark, folder)
    moment = F.lit(split_at).cast("timestamp_ntz")
    before_rows = clean.filter(F.col("TransactionStartTime") < moment)
    after_rows = clean.filter(F.col("TransactionStartTime") >= moment)
    before_rfm = cut_lineage(feat.rfm_metrics(feat.customer_summary(before_rows)))
    state, _ = seg.ProxyLabeler().fit(before_rfm)
    before = seg.ProxyLabeler.transform(before_rfm, state).select(KEY, F.col("Cluster").alias("cluster_before"))
    after = seg.ProxyLabeler.transform(feat.rfm_metrics(feat.customer_summary(after_rows)), state).select(
        KEY, F.col("Cluster").alias("cluster_after")
    )
    pairs = (
        before.join(after, KEY, "inner")
        .filter(F.col("cluster_before").isNotNull() & F.col("cluster_after").isNotNull())
        .groupBy("cluster_before", "cluster_after")
        .agg(F.count(F.lit(1)).alias("customers"))
    )
    totals = pairs.groupBy("cluster_before").agg(F.sum("customers").alias("_all"))
    return pairs.join(F.broadcast(totals), "cluster_before").select(
        "cluster_before",
        "cluster_after",
        "customers",
        (F.col("customers") / F.col("_all")).alias("share"),
        (F.col("cluster_before") == F.lit(state.high_risk_cluster)).cast("int").alias("was_high_risk"),
        (F.col("cluster_after") == F.lit(state.high_risk_cluster)).cast("int").alias("is_high_risk"),
    )
