"""Profiling of the raw export: the tables behind the exploration charts.

Exact quartiles, density and outliers work from the number of rows per distinct
value, so repeated values cost nothing extra and no buffer holds a whole column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.functions.rows import keep_where
from txrisk.functions.value_counts import quantiles, running_counts
from txrisk.operators.binning import is_finite

QUARTILES = {"q25": (1, 4), "q50": (1, 2), "q75": (3, 4)}


def column_profile(raw: DataFrame) -> DataFrame:
    """Row count, stored type and non-null count per column, in table order."""
    spark = raw.sparkSession
    fields = raw.schema.fields
    counts = raw.agg(
        F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_c{i}") for i, f in enumerate(fields)]
    )
    meta = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString(), f"_c{i}") for i, f in enumerate(fields)],
        "position int, column_name string, data_type string, _slot string",
    )
    long = counts.unpivot(["_rows"], [f"_c{i}" for i in range(len(fields))], "_slot", "non_null")
    return meta.join(F.broadcast(long), "_slot").select(
        "position", "column_name", "data_type", F.col("non_null").cast("bigint"), F.col("_rows").alias("total_rows")
    )


def numeric_long(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column_name, v) for the finite values of each column."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).unpivot([], list(columns), "column_name", "v")
    return long.filter(is_finite(F.col("v")))


def _in_order(stats: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per column in the order given, also for columns without a value."""
    order = stats.sparkSession.createDataFrame([(c, i) for i, c in enumerate(columns)], "column_name string, _pos int")
    return order.join(stats, "column_name", "left").orderBy("_pos").select(
        "column_name", F.coalesce("count", F.lit(0)).cast("bigint").alias("count"), "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def describe(long: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, std, min, exact quartiles and max per column of a long table.

    Everything comes from the counts per distinct value, so the rows are read once.
    """
    group = ["column_name"]
    running = running_counts(long, "v", group)
    sums = running.groupBy(*group).agg(
        F.sum("n").alias("count"),
        (F.sum(F.col("v") * F.col("n")) / F.sum("n")).alias("mean"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    off = F.col("v") - F.col("mean")
    # At most one row per column of the export.
    spread = running.join(F.broadcast(sums), group).groupBy(*group).agg(F.sum(off * off * F.col("n")).alias("_squares"))
    stats = sums.join(F.broadcast(spread), group).join(F.broadcast(quantiles(running, "v", group, QUARTILES)), group)
    return _in_order(stats.withColumn("std", F.when(F.col("count") > 1, F.sqrt(F.col("_squares") / (F.col("count") - 1)))), columns)


def approx_describe(long: DataFrame, columns: Sequence[str], accuracy: int) -> DataFrame:
    """Like :func:`describe`, with quartiles from a sketch of rank error 1 / accuracy."""
    stats = long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
        F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy).alias("qs"),
    )
    return _in_order(stats.select("*", *[F.col("qs")[i].alias(n) for i, n in enumerate(QUARTILES)]), columns)


def histogram_edges(a: float, b: float, bins: int) -> list[float]:
    if a == b:
        a, b = a - 0.5, a + 0.5
    return [a + i * (b - a) / bins for i in range(bins + 1)]


def bin_of(value: Column, inner: Sequence[float], first: int = 0) -> Column:
    """``first`` plus how many of the ascending ``inner`` edges ``value`` has reached, by halving the edges."""
    if not inner:
        return F.lit(first)
    middle = len(inner) // 2
    return F.when(value < F.lit(inner[middle]), bin_of(value, inner[:middle], first)).otherwise(bin_of(value, inner[middle + 1 :], first + middle + 1))


def value_histogram(values: DataFrame, col: str = "v", bins: int = 50) -> DataFrame:
    """Counts in equal-width bins [lower, upper), the last bin closed."""
    spark = values.sparkSession
    finite = keep_where(values.select(col), is_finite(F.col(col)))
    ab = finite.agg(F.min(col).alias("a"), F.max(col).alias("b")).first()
    schema = "bin int, lower double, upper double, count bigint"
    if ab["a"] is None:
        return spark.createDataFrame([], schema)
    edges = histogram_edges(ab["a"], ab["b"], bins)
    counts = finite.groupBy(bin_of(F.col(col), edges[1:-1]).alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    frame = spark.createDataFrame([(i, edges[i], edges[i + 1]) for i in range(bins)], "bin int, lower double, upper double")
    return frame.join(F.broadcast(counts), "bin", "left").select(
        "bin", "lower", "upper", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")
    )


def value_density(values: DataFrame, col: str = "v", points: int = 200, bins: int = 50) -> DataFrame:
    """Gaussian KDE (bandwidth s n^-1/5) on an evenly spaced grid, also scaled to counts.

    Values are first reduced to (value, multiplicity).  Each then adds only to
    the points within 39 bandwidths of it: beyond, its share is 0 in double
    precision.
    """
    spark = values.sparkSession
    finite = values.filter(is_finite(F.col(col)))
    st = finite.agg(
        F.count(F.lit(1)).alias("n"), F.min(col).alias("a"), F.max(col).alias("b"), F.stddev_samp(col).alias("s")
    ).first()
    schema = "point int, x double, density double, count_scale double"
    n, a, b, s = st["n"], st["a"], st["b"], st["s"]
    if n < 2 or not s:
        return spark.createDataFrame([], schema)
    h = s * n ** (-0.2)
    grid = spark.createDataFrame(
        [(j, a + j * (b - a) / (points - 1)) for j in range(points)], "point int, x double"
    )
    position, reach = (F.col("v") - a) * F.lit((points - 1) / (b - a)), 39 * h * (points - 1) / (b - a)
    first = F.greatest(F.ceil(position - reach), F.lit(0)).cast("int")
    last = F.least(F.floor(position + reach), F.lit(points - 1)).cast("int")
    near = F.when(first <= last, F.sequence(first, F.greatest(first, last)))
    distinct = finite.groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("w"))
    norm = 1.0 / math.sqrt(2.0 * math.pi)
    u = (F.lit(a) + F.col("point") * F.lit(b - a) / F.lit(points - 1) - F.col("v")) / F.lit(h)
    kernel = F.col("w") * F.lit(norm) * F.exp(-0.5 * u * u)
    sums = distinct.select("v", "w", F.explode(near).alias("point")).groupBy("point").agg(F.sum(kernel).alias("_k"))
    density = F.coalesce("_k", F.lit(0.0)) / F.lit(n * h)
    return grid.join(F.broadcast(sums), "point", "left").select(
        "point", "x", density.alias("density"), (density * F.lit(n * (b - a) / bins)).alias("count_scale")
    )


def category_counts(raw: DataFrame, col: str) -> DataFrame:
    """Rows per distinct non-null text, ranked by count then text."""
    counts = raw.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("category")).agg(
        F.count(F.lit(1)).alias("count")
    )
    # One row per distinct category: the window sorts the (small) result only.
    w = Window.orderBy(F.desc("count"), F.col("category").cast("binary"))
    return counts.select(F.row_number().over(w).cast("int").alias("rank"), "category", "count")


def channel_counts(raw: DataFrame, col: str) -> DataFrame:
    return raw.filter(F.col(col).isNotNull()).groupBy(F.col(col).alias("channel")).agg(
        F.count(F.lit(1)).alias("count")
    )


def box_stats(values: DataFrame, group: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier counts per group, of which there are a few.

    A value is below the lower whisker exactly if it is below the fence, so
    whiskers and outliers come from one pass over the counts per value.
    """
    running = running_counts(values.filter(is_finite(F.col("v"))), "v", [group])
    quartiles = quantiles(running, "v", [group], QUARTILES)
    reach = 1.5 * (F.col("q75") - F.col("q25"))
    low, high = F.col("v") >= F.col("q25") - reach, F.col("v") <= F.col("q75") + reach
    return running.join(F.broadcast(quartiles), group).groupBy(group).agg(
        F.sum("n").alias("n"),
        *[F.first(q).alias(name) for q, name in zip(QUARTILES, ("q1", "median", "q3"))],
        F.min(F.when(low, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(high, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when(low & high, F.lit(0)).otherwise(F.col("n"))).alias("outliers"),
    )
