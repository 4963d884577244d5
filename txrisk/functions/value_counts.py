"""Exact quantiles and running counts from the number of rows per distinct value.

Equal values of a group are counted before anything is sorted, so that only
distinct values are shuffled, and a value shared by many rows is one row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import cut_lineage


def running_counts(rows: DataFrame, value: str, group_by: Sequence[str]) -> DataFrame:
    """``*group_by, value, n, below, upto``: rows with the value, with smaller ones, and both together.

    One output row per distinct value of a group.  Values are dealt out in
    ranges; each range is counted by itself and starts from the totals of the
    ranges before it (one small row per range and group, broadcast).
    """
    counts = rows.groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("n"))
    dealt = cut_lineage(counts.repartitionByRange(*group_by, value).withColumn("_range", F.spark_partition_id()))
    earlier = Window.partitionBy(*group_by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("_range", *group_by).agg(F.sum("n").alias("_in_range"))
        .select("_range", *group_by, F.coalesce(F.sum("_in_range").over(earlier), F.lit(0)).alias("_before"))
    )
    so_far = F.sum("n").over(Window.partitionBy("_range", *group_by).orderBy(value))
    return (
        dealt.withColumn("_so_far", so_far)
        .join(F.broadcast(starts), ["_range", *group_by])
        .withColumn("upto", F.col("_before") + F.col("_so_far"))
        .select(*group_by, value, "n", (F.col("upto") - F.col("n")).alias("below"), "upto")
    )


def quantiles(running: DataFrame, value: str, group_by: Sequence[str], fractions: Mapping[str, tuple[int, int]]) -> DataFrame:
    """Per group, one column per fraction ``name: (numerator, denominator)``, linearly interpolated.

    Positions (rows - 1) x fraction are whole numbers plus a remainder; only
    the interpolation uses floating point.
    """
    sizes = running.groupBy(*group_by).agg(F.max("upto").alias("_rows"))
    sized = running.join(sizes, list(group_by))
    found, columns = [], []
    for name, (numerator, denominator) in fractions.items():
        steps = (F.col("_rows") - 1) * numerator
        rest = steps % denominator
        position = ((steps - rest) / denominator).cast("bigint")
        for side, at in (("low", position), ("high", position + F.signum(rest).cast("bigint"))):
            found.append(F.max(F.when((F.col("below") <= at) & (at < F.col("upto")), F.col(value))).alias(f"_{name}_{side}"))
        found.append((F.max(rest) / denominator).alias(f"_{name}_share"))
        low, high, share = (F.col(f"_{name}_{part}") for part in ("low", "high", "share"))
        columns.append(F.when(share == 0, low).otherwise(low + (high - low) * share).alias(name))
    return sized.groupBy(*group_by).agg(*found).select(*group_by, *columns)
