"""Jobs that turn the customer matrix into the WoE-encoded design matrix.

The labelled customer table is materialized once per run; binning, the WoE
table and both transform modes then work from it.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators import binning, sampling
from txrisk.operators.features import USAGE, usage_counts
from txrisk.operators.woe import WoeEncoder, WoeEncoderModel, woe_table as build_woe_table
from txrisk.plans.customers import LabelRun, customer_matrix_from, customer_table, run_labels
from txrisk.plans.transactions import CLEAN_ROWS_SQL, load_clean
from txrisk.schema import FEATURES, KEY, LABEL, WOE_FEATURES
from txrisk.session import cut_lineage, run_folder


# The six numeric features per customer (null and NaN as 0.0) and their finite values.
FEATURE_VALUES_SQL = CLEAN_ROWS_SQL + """
, months AS (
  SELECT CustomerId, month(TransactionStartTime) AS mo, count(*) AS c FROM clean GROUP BY 1, 2
), modes AS (
  SELECT CustomerId, arg_max(mo, c * 100 - mo) AS mode_m FROM months GROUP BY 1
), f AS (
  SELECT c.CustomerId,
         count(TransactionId)::DOUBLE AS transaction_count,
         sum(Value) AS total_amount,
         avg(Value) AS average_amount,
         CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(Value) END AS std_amount,
         avg(hour(TransactionStartTime))::DOUBLE AS avg_transaction_hour,
         any_value(mode_m)::DOUBLE AS mode_transaction_month
  FROM clean c JOIN modes USING (CustomerId) GROUP BY c.CustomerId
), long AS (
  SELECT CustomerId, feature, CASE WHEN value IS NULL OR isnan(value) THEN 0.0 ELSE value END AS value
  FROM f UNPIVOT INCLUDE NULLS (value FOR feature IN
    (transaction_count, total_amount, average_amount, std_amount, avg_transaction_hour, mode_transaction_month))
), fin AS (SELECT * FROM long WHERE isfinite(value))
, names AS (
  SELECT * FROM (VALUES ('transaction_count', 0), ('total_amount', 1), ('average_amount', 2), ('std_amount', 3),
                        ('avg_transaction_hour', 4), ('mode_transaction_month', 5)) t(feature, pos)
), counts AS (
  SELECT n.feature, n.pos, count(DISTINCT fin.value) AS distinct_values, count(fin.value) AS m
  FROM names n LEFT JOIN fin USING (feature) GROUP BY 1, 2
), bins AS (
  SELECT feature, pos, distinct_values, m, CAST(least(10, greatest(2, distinct_values)) AS INTEGER) AS q FROM counts
)
"""

QUANTILE_BINS_SQL = FEATURE_VALUES_SQL + """
, ranked AS (
  SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY value, CustomerId) - 1 AS r FROM fin
), pos AS (
  SELECT b.feature, i, ((b.m - 1) * i) // b.q AS lo, ((b.m - 1) * i) % b.q AS rem, b.q
  FROM bins b, range(0, 11) t(i) WHERE i <= b.q AND b.m > 0
), edges AS (
  SELECT p.feature, p.i,
         CASE WHEN p.rem = 0 THEN a.value ELSE a.value + (h.value - a.value) * (p.rem / p.q) END AS e
  FROM pos p JOIN ranked a ON a.feature = p.feature AND a.r = p.lo
  LEFT JOIN ranked h ON h.feature = p.feature AND h.r = p.lo + 1
), lists AS (SELECT feature, array_agg(DISTINCT e ORDER BY e) AS edges FROM edges GROUP BY 1)
SELECT b.feature,
       CASE WHEN len(coalesce(l.edges, [])) >= 2 THEN l.edges ELSE []::DOUBLE[] END AS edges,
       CAST(CASE WHEN len(coalesce(l.edges, [])) >= 2 THEN len(l.edges) - 1 ELSE 0 END AS INTEGER) AS n_bins
FROM bins b LEFT JOIN lists l USING (feature)
"""

EQUAL_WIDTH_BINS_SQL = FEATURE_VALUES_SQL + """
, mm AS (SELECT feature, min(value) AS a, max(value) AS b FROM fin GROUP BY 1)
, spans AS (
  SELECT bins.feature, q, a, b,
         CASE WHEN a < b THEN a ELSE a - CASE WHEN a = 0 THEN 0.001 ELSE 0.001 * abs(a) END END AS lo,
         CASE WHEN a < b THEN b ELSE a + CASE WHEN a = 0 THEN 0.001 ELSE 0.001 * abs(a) END END AS hi
  FROM bins JOIN mm USING (feature)
), edges AS (
  SELECT feature, i,
         CASE WHEN a < b AND i = 0 THEN a - 0.001 * (b - a)
              WHEN a < b THEN a + i * (b - a) / q
              ELSE lo + i * (hi - lo) / q END AS e
  FROM spans, range(0, 11) t(i) WHERE i <= q
)
SELECT b.feature, coalesce(list(e ORDER BY i), []::DOUBLE[]) AS edges,
       CAST(CASE WHEN count(e) > 0 THEN b.q ELSE 0 END AS INTEGER) AS n_bins
FROM bins b LEFT JOIN edges USING (feature) GROUP BY b.feature, b.q
"""


def filled(feature: Column) -> Column:
    """A feature as a double, null and NaN set to 0.0, infinities kept."""
    x = feature.cast("double")
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)


def numeric_matrix_from(matrix: DataFrame, *keep: str) -> DataFrame:
    """The filled features of each customer with the label, and the columns to ``keep``."""
    return matrix.select(*keep, KEY, *[filled(F.col(f)).alias(f) for f in FEATURES], F.col(LABEL).cast("int").alias(LABEL))


@dataclass
class DesignRun:
    labels: LabelRun
    numeric: DataFrame  # materialized numeric feature matrix with label
    encoder: WoeEncoderModel
    edges: dict

    def encoded(self) -> DataFrame:
        return self.encoder.transform(self.numeric).select(KEY, *WOE_FEATURES, LABEL)


def run_design(spark: SparkSession, folder: str, mode: str = "batch", labels: LabelRun | None = None) -> DesignRun:
    """Numeric matrix and fitted encoder; ``labels`` reuses an earlier labelling run."""
    labels = labels or run_labels(spark, folder)
    numeric = cut_lineage(numeric_matrix_from(customer_matrix_from(labels)))
    encoder = WoeEncoder(inputCols=FEATURES, labelCol=LABEL, mode=mode).fit(numeric)
    return DesignRun(labels, numeric, encoder, encoder.fitted["edges"])


def numeric_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return numeric_matrix_from(customer_matrix_from(run_labels(spark, folder)))


def _numeric(spark: SparkSession, folder: str) -> DataFrame:
    return cut_lineage(numeric_feature_matrix(spark, folder))


def _features(spark: SparkSession, folder: str) -> DataFrame:
    """The numeric features of all customers; bins don't need a label, so nothing is clustered."""
    return cut_lineage(numeric_matrix_from(customer_table(spark, folder).withColumn(LABEL, F.lit(None))))


def bin_count(spark: SparkSession, folder: str) -> DataFrame:
    return binning.bin_counts(_features(spark, folder), FEATURES)


def _bins(matrix: DataFrame, features: Sequence[str] = FEATURES) -> dict[str, int]:
    return {r["feature"]: r["n_bins"] for r in binning.bin_counts(matrix, features).collect()}


def quantile_bins(spark: SparkSession, folder: str) -> DataFrame:
    matrix = _features(spark, folder)
    edges = binning.quantile_edges(binning.long_values(matrix, FEATURES), _bins(matrix))
    return binning.edges_frame(spark, edges, FEATURES)


def equal_width_bins(spark: SparkSession, folder: str) -> DataFrame:
    matrix = _features(spark, folder)
    edges = binning.equal_width_edges(binning.long_values(matrix, FEATURES), _bins(matrix))
    return binning.edges_frame(spark, edges, FEATURES)


def approx_quantile_bins(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Equal-frequency edges from ``percentile_approx`` (rank error at most m / accuracy).

    Minimum and maximum stay exact.  One aggregate over the long table serves
    every feature; the sketch is mergeable, so it runs with partial
    aggregation and never holds all values of a feature.
    """
    matrix = _features(spark, folder)
    bins = _bins(matrix)
    long = binning.long_values(matrix, FEATURES)
    probs = sorted({i / q for q in bins.values() for i in range(1, q)})
    stats = long.groupBy("feature").agg(
        F.min("value").alias("a"),
        F.max("value").alias("b"),
        F.percentile_approx("value", probs, accuracy).alias("qs") if probs else F.lit(None).alias("qs"),
    ).collect()
    by_f = {r["feature"]: r for r in stats}
    edges = {}
    for f in FEATURES:
        r = by_f.get(f)
        if r is None:
            edges[f] = []
            continue
        q = bins[f]
        lookup = dict(zip(probs, r["qs"] or []))
        raw = [r["a"]] + [lookup[i / q] for i in range(1, q)] + [r["b"]]
        e = binning.dedupe_edges(sorted(raw))
        edges[f] = e if len(e) >= 2 else []
    return binning.edges_frame(spark, edges, FEATURES)


def _woe_table(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    edges = binning.quantile_edges(binning.long_values(matrix, features), _bins(matrix, features))
    return build_woe_table(matrix, features, LABEL, edges)


def woe_table(spark: SparkSession, folder: str) -> DataFrame:
    return _woe_table(_numeric(spark, folder), FEATURES)


def information_value(spark: SparkSession, folder: str) -> DataFrame:
    return _information(woe_table(spark, folder), FEATURES)


def _information(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """``feature, iv, n_bins`` of each feature, also of those without bins."""
    names = table.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    per = table.groupBy("feature").agg(F.sum("iv_part").alias("iv"), F.count(F.lit(1)).alias("n_bins"))
    return (
        names.join(per, "feature", "left")
        .select(
            "feature",
            F.coalesce("iv", F.lit(0.0)).alias("iv"),
            F.coalesce("n_bins", F.lit(0)).cast("int").alias("n_bins"),
        )
    )


def candidate_feature_screen(spark: SparkSession, folder: str) -> DataFrame:
    """How well category and channel usage would separate high-risk customers.

    The candidate features are also written as a table, one row per customer.
    """
    path = f"{run_folder(spark, 'candidate_features')}/features"
    usage_counts(load_clean(spark, folder)).write.parquet(path)
    return screen_features(spark.read.parquet(path), run_labels(spark, folder).labels, list(USAGE))


def screen_features(counts: DataFrame, labels: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per count feature: the customers with any, its bins and its information value."""
    users = counts.unpivot([KEY], list(features), "feature", "value").groupBy("feature").agg(F.count_if(F.col("value") > 0).alias("users"))
    matrix = cut_lineage(counts.join(labels.select(KEY, LABEL), KEY, "left"))
    named = _information(_woe_table(matrix, features), features).join(users, "feature", "left")
    return named.select("feature", F.coalesce("users", F.lit(0)).alias("users"), "n_bins", "iv")


def woe_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fits the encoder on all customers, saves it and lists its bins."""
    encoder = run_design(spark, folder).encoder
    encoder.write().overwrite().save(f"{run_folder(spark, 'woe_encoder')}/encoder")
    return encoder.summary_frame(spark)


def woe_transform(spark: SparkSession, folder: str) -> DataFrame:
    run = run_design(spark, folder)
    return run.encoder.with_mode("batch").transform(run.numeric).select(KEY, *WOE_FEATURES)


def woe_transform_fitted(spark: SparkSession, folder: str) -> DataFrame:
    run = run_design(spark, folder)
    return run.encoder.with_mode("fitted").transform(run.numeric).select(KEY, *WOE_FEATURES)


def full_data_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The WoE design matrix; the fitted encoder is saved beside it."""
    run = run_design(spark, folder)
    run.encoder.write().overwrite().save(f"{run_folder(spark, 'woe_encoder')}/encoder")
    return run.encoded()


def woe_fit_train_only(spark: SparkSession, folder: str) -> DataFrame:
    """The encoder fitted on the training customers only (no test-label leakage)."""
    numeric = _numeric(spark, folder)
    split = sampling.stratified_split(numeric.select(KEY, LABEL))
    train = numeric.join(split.filter(F.col("split") == "train").select(KEY), KEY, "left_semi")
    encoder = WoeEncoder(inputCols=FEATURES, labelCol=LABEL).fit(cut_lineage(train))
    return encoder.summary_frame(spark)


def stratified_split(spark: SparkSession, folder: str, test_share: float = 0.3, seed: int = 42) -> DataFrame:
    labels = _numeric(spark, folder).select(KEY, LABEL)
    return sampling.stratified_split(labels, test_share, seed).select(KEY, LABEL, "split")


def stratified_folds(spark: SparkSession, folder: str, folds: int = 3, seed: int = 42) -> DataFrame:
    split = sampling.stratified_split(_numeric(spark, folder).select(KEY, LABEL), 0.3, seed)
    train = split.filter(F.col("split") == "train").select(KEY, LABEL)
    return sampling.stratified_folds(train, folds, seed).select(KEY, LABEL, "fold")
