"""Weight of Evidence encoding and Information Value.

The encoder is a pair of MLlib stages: :class:`WoeEncoder` (an Estimator) fits
edges, per-bin WoE and IV; :class:`WoeEncoderModel` (a Model) encodes rows.
Its state is a few numbers per feature, stored as params, so the model saves
and loads with the standard ML persistence and can sit inside a saved
``PipelineModel`` next to a classifier.

Two transform modes:

* ``batch`` re-bins the rows being encoded with their own quantiles (with as
  many bins as were fitted) and looks up the fitted WoE by bin position, so a
  row's encoding depends on its batch, as the training pipeline has always done;
* ``fitted`` reuses the stored edges: a pure projection, the same for a row in
  any batch, and the mode to use when scoring.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txrisk.operators import binning
from txrisk.schema import KEY

EPSILON = 0.0001


def woe_table(matrix: DataFrame, features: Sequence[str], label: str, edges: dict[str, list[float]]) -> DataFrame:
    """Per (feature, bin): counts, class shares, smoothed WoE and IV part.

    Rows are binned with literal edges and unpivoted, then one small
    ``groupBy(feature, bin)`` counts them; empty bins come from a left join
    against the full list of bins so that they keep their position.
    """
    spark = matrix.sparkSession
    binned_cols = {
        f: binning.bin_index(F.col(f).cast("double"), edges.get(f, []), clamp_range=False)
        for f in features
        if len(edges.get(f, [])) >= 2
    }
    all_bins = [
        (f, i, float(e[i]), float(e[i + 1]))
        for f in features
        for e in [edges.get(f, [])]
        if len(e) >= 2
        for i in range(len(e) - 1)
    ]
    schema = "feature string, bin int, lower double, upper double"
    bins_df = spark.createDataFrame(all_bins, schema)
    if not binned_cols:
        return bins_df.select(
            "feature", "bin", "lower", "upper",
            *[F.lit(0).cast("bigint").alias(c) for c in ("total", "bads", "goods")],
            *[F.lit(0.0).alias(c) for c in ("pg", "pb", "woe", "iv_part")],
        ).limit(0)
    binned = matrix.filter(F.col(label).isNotNull()).select(
        F.col(label).cast("int").alias("_y"), *[c.alias(f) for f, c in binned_cols.items()]
    )
    long = binned.unpivot(["_y"], list(binned_cols), "feature", "bin").filter(F.col("bin").isNotNull())
    counts = long.groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("total"), F.sum("_y").cast("bigint").alias("bads")
    )
    full = bins_df.join(F.broadcast(counts), ["feature", "bin"], "left").select(
        "feature",
        "bin",
        "lower",
        "upper",
        F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce("bads", F.lit(0)).cast("bigint").alias("bads"),
    ).withColumn("goods", F.col("total") - F.col("bads"))
    totals = full.groupBy("feature").agg(F.sum("goods").alias("_g"), F.sum("bads").alias("_b"))
    pg = F.when(F.col("_g") > 0, F.col("goods") / F.col("_g")).otherwise(F.lit(0.0))
    pb = F.when(F.col("_b") > 0, F.col("bads") / F.col("_b")).otherwise(F.lit(0.0))
    woe = F.log((F.col("pg") + F.lit(EPSILON)) / (F.col("pb") + F.lit(EPSILON)))
    return (
        full.join(F.broadcast(totals), "feature")
        .withColumns({"pg": pg, "pb": pb})
        .withColumn("woe", woe)
        .withColumn("iv_part", (F.col("pg") - F.col("pb")) * F.col("woe"))
        .select("feature", "bin", "lower", "upper", "total", "bads", "goods", "pg", "pb", "woe", "iv_part")
    )


class _WoeParams(Params):
    inputCols = Param(Params._dummy(), "inputCols", "features to encode", TypeConverters.toListString)
    labelCol = Param(Params._dummy(), "labelCol", "0/1 label, 1 = bad", TypeConverters.toString)
    mode = Param(Params._dummy(), "mode", "'batch' or 'fitted'", TypeConverters.toString)
    strategy = Param(Params._dummy(), "strategy", "'quantile' or 'equal_width'", TypeConverters.toString)
    keyCol = Param(Params._dummy(), "keyCol", "row key kept in the output", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(labelCol="is_high_risk", mode="batch", strategy="quantile", keyCol=KEY)


class WoeEncoder(Estimator, _WoeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits bins, WoE per bin and IV for every input column."""

    @keyword_only
    def __init__(self, *, inputCols=None, labelCol="is_high_risk", mode="batch", strategy="quantile", keyCol=KEY):
        super().__init__()
        self._set(**self._input_kwargs)

    def fit_edges(self, matrix: DataFrame) -> dict[str, list[float]]:
        features = self.getOrDefault("inputCols")
        counts = {r["feature"]: r["n_bins"] for r in binning.bin_counts(matrix, features).collect()}
        long = binning.long_values(matrix, features)
        if self.getOrDefault("strategy") == "equal_width":
            return binning.equal_width_edges(long, counts)
        return binning.quantile_edges(long, counts)

    def _fit(self, dataset: DataFrame) -> "WoeEncoderModel":
        features = self.getOrDefault("inputCols")
        label = self.getOrDefault("labelCol")
        edges = self.fit_edges(dataset)
        table = woe_table(dataset, features, label, edges).collect()
        woe: dict[str, list[float]] = {f: [] for f in features}
        iv: dict[str, float] = {f: 0.0 for f in features}
        for r in sorted(table, key=lambda r: (r["feature"], r["bin"])):
            woe[r["feature"]].append(float(r["woe"]))
            iv[r["feature"]] += float(r["iv_part"])
        model = WoeEncoderModel()
        model._set(
            inputCols=features,
            labelCol=label,
            mode=self.getOrDefault("mode"),
            strategy=self.getOrDefault("strategy"),
            keyCol=self.getOrDefault("keyCol"),
            state=json.dumps({"edges": edges, "woe": woe, "iv": iv}),
        )
        return model


class WoeEncoderModel(Model, _WoeParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each input column with ``<column>_WOE``."""

    state = Param(Params._dummy(), "state", "fitted edges, WoE and IV as JSON", TypeConverters.toString)

    def __init__(self):
        super().__init__()

    @property
    def fitted(self) -> dict:
        return json.loads(self.getOrDefault("state"))

    def with_mode(self, mode: str) -> "WoeEncoderModel":
        copy = self.copy()
        copy._set(mode=mode)
        return copy

    def summary_frame(self, spark) -> DataFrame:
        """One row per feature: edges, WoE per bin, IV."""
        st = self.fitted
        rows = [
            (f, [float(e) for e in st["edges"][f]], [float(w) for w in st["woe"][f]], float(st["iv"][f]))
            for f in self.getOrDefault("inputCols")
        ]
        return spark.createDataFrame(rows, "feature string, edges array<double>, woe array<double>, iv double")

    def _batch_edges(self, dataset: DataFrame) -> dict[str, list[float]]:
        st = self.fitted
        q = {f: len(st["woe"][f]) for f in self.getOrDefault("inputCols") if len(st["woe"][f]) >= 2}
        if not q:
            return {}
        long = binning.long_values(dataset, list(q))
        if self.getOrDefault("strategy") == "equal_width":
            return binning.equal_width_edges(long, q)
        return binning.quantile_edges(long, q)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        st = self.fitted
        features = self.getOrDefault("inputCols")
        batch = self.getOrDefault("mode") == "batch"
        edges = self._batch_edges(dataset) if batch else st["edges"]
        out = {}
        for f in features:
            woe = st["woe"][f]
            e = edges.get(f, [])
            if len(woe) < 2 or len(e) < 2:
                out[f"{f}_WOE"] = F.lit(0.0)
                continue
            idx = binning.bin_index(F.col(f).cast("double"), e, clamp_range=not batch)
            lookup = F.array(*[F.lit(float(w)) for w in woe])
            out[f"{f}_WOE"] = F.coalesce(F.get(lookup, idx), F.lit(0.0))
        return dataset.withColumns(out)
