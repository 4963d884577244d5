"""Binning of customer features: bin counts, equal-frequency and equal-width edges.

Features are unpivoted into one long ``(feature, value)`` table so that every
feature is handled by the same jobs; the number of jobs does not grow with the
number of features.  Exact quantiles come from global ranks
(:func:`txrisk.functions.ranking.rank_rows`), never from a single buffer that
holds every value of a feature.  Edges are small (at most eleven per feature),
so they return to the driver and are inlined as literals when rows are binned.

Bins are right-closed: value x is in bin i when edges[i] < x <= edges[i+1], and
bin 0 also holds x = edges[0].
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.ranking import rank_rows
from txrisk.schema import KEY

MAX_BINS = 10
MIN_BINS = 2


def is_finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def long_values(matrix: DataFrame, features: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """(key, *extra, feature, value) for the finite values of each feature."""
    long = matrix.unpivot(
        [KEY, *extra], list(features), variableColumnName="feature", valueColumnName="value"
    )
    return long.filter(is_finite(F.col("value").cast("double"))).withColumn(
        "value", F.col("value").cast("double")
    )


def bin_counts(matrix: DataFrame, features: Sequence[str]) -> DataFrame:
    """Per feature: exact distinct count of finite values and the clamped bin count."""
    spark = matrix.sparkSession
    names = spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _pos int")
    distinct = (
        long_values(matrix, features)
        .select("feature", "value")
        .distinct()
        .groupBy("feature")
        .agg(F.count(F.lit(1)).alias("distinct"))
    )
    d = F.coalesce(F.col("distinct"), F.lit(0)).cast("bigint")
    return (
        names.join(distinct, "feature", "left")
        .select(
            "feature",
            d.alias("distinct"),
            F.least(F.lit(MAX_BINS), F.greatest(F.lit(MIN_BINS), d)).cast("int").alias("n_bins"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def dedupe_edges(edges: list[float]) -> list[float]:
    """Ascending edges with repeats kept once."""
    out: list[float] = []
    for e in edges:
        if not out or e != out[-1]:
            out.append(e)
    return out


def quantile_edges(long: DataFrame, bins: dict[str, int]) -> dict[str, list[float]]:
    """Equal-frequency edges per feature, linearly interpolated, repeats dropped.

    Edge i of a feature with m values sits at 0-based position (m - 1) i / q;
    positions are kept as exact integers (quotient and remainder) and only the
    interpolation itself is done in floating point.
    """
    spark = long.sparkSession
    counts = {r["feature"]: r["m"] for r in long.groupBy("feature").agg(F.count(F.lit(1)).alias("m")).collect()}
    wanted = []
    plan: dict[str, list[tuple[int, int, int]]] = {}
    for feature, q in bins.items():
        m = counts.get(feature, 0)
        if m == 0 or q < 1:
            continue
        plan[feature] = []
        for i in range(q + 1):
            lo, rem = divmod((m - 1) * i, q)
            plan[feature].append((lo, rem, q))
            wanted.append((feature, lo))
            if rem:
                wanted.append((feature, lo + 1))
    if not wanted:
        return {f: [] for f in bins}
    targets = spark.createDataFrame(sorted(set(wanted)), "feature string, _rank long")
    ranked = rank_rows(long.select("feature", "value", KEY), order_by=["value", KEY], group_by=["feature"])
    found = ranked.join(F.broadcast(targets), ["feature", "_rank"], "inner").select("feature", "_rank", "value")
    at = {(r["feature"], r["_rank"]): r["value"] for r in found.collect()}
    edges: dict[str, list[float]] = {f: [] for f in bins}
    for feature, positions in plan.items():
        raw = []
        for lo, rem, q in positions:
            a = at[(feature, lo)]
            raw.append(a if rem == 0 else a + (at[(feature, lo + 1)] - a) * (rem / q))
        e = dedupe_edges(raw)
        edges[feature] = e if len(e) >= 2 else []
    return edges


def equal_width_edges(long: DataFrame, bins: dict[str, int]) -> dict[str, list[float]]:
    """Equal-width edges from min to max, lowest edge moved down by 0.1% of the range."""
    stats = {
        r["feature"]: (r["a"], r["b"])
        for r in long.groupBy("feature").agg(F.min("value").alias("a"), F.max("value").alias("b")).collect()
    }
    out: dict[str, list[float]] = {}
    for feature, q in bins.items():
        if feature not in stats:
            out[feature] = []
            continue
        a, b = stats[feature]
        if a < b:
            e = [a + i * (b - a) / q for i in range(q + 1)]
            e[0] = a - 0.001 * (b - a)
        else:
            pad = 0.001 * abs(a) if a != 0 else 0.001
            lo, hi = a - pad, a + pad
            e = [lo + i * (hi - lo) / q for i in range(q + 1)]
        out[feature] = e
    return out


def bin_index(x: Column, edges: list[float], clamp_range: bool = True) -> Column:
    """0-based right-closed bin of ``x``; null when missing, non-finite or outside."""
    if len(edges) < 2:
        return F.lit(None).cast("int")
    inner = F.array(*[F.lit(float(e)) for e in edges[1:-1]]) if len(edges) > 2 else None
    idx = F.size(F.filter(inner, lambda e: x > e)) if inner is not None else F.lit(0)
    ok = is_finite(x)
    if clamp_range:
        ok = ok & (x >= F.lit(float(edges[0]))) & (x <= F.lit(float(edges[-1])))
    return F.when(ok, idx.cast("int"))


def edges_frame(spark, edges: dict[str, list[float]], features: Sequence[str]) -> DataFrame:
    rows = [(f, [float(e) for e in edges.get(f, [])], max(len(edges.get(f, [])) - 1, 0)) for f in features]
    return spark.createDataFrame(rows, "feature string, edges array<double>, n_bins int")
