"""Exact global ranks without funnelling rows through one task.

A window ordered over a whole table (or over a two-valued class column) runs
in one or two tasks.  Instead the rows are range-partitioned on the ordering
keys, sorted within each partition, and numbered with
``monotonically_increasing_id`` (whose low bits are the position inside the
partition).  Per-partition counts, one small row per partition and group, give
each partition's starting offset, which is broadcast back.  A tie-break
column spreads rows with equal keys over partitions, so a heavy value does
not land in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txrisk.session import cut_lineage

_LOCAL_BITS = 33
_LOCAL_MASK = (1 << _LOCAL_BITS) - 1


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def rank_rows(
    df: DataFrame,
    order_by: Sequence[str],
    group_by: Sequence[str] = (),
    rank_col: str = "_rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``rank_col``: the 0-based position of each row within its group.

    ``order_by`` must identify rows uniquely within a group (add a key or a
    hash as the last element) so that ranks are deterministic.
    """
    keys = list(group_by) + list(order_by)
    # Without an explicit count, adaptive execution may merge neighbouring
    # ranges (which keeps them in order) to size partitions to the data.
    ranged = df.repartitionByRange(num_partitions, *keys) if num_partitions else df.repartitionByRange(*keys)
    ordered = cut_lineage(
        ranged
        .sortWithinPartitions(*keys)
        .withColumn("_mono", F.monotonically_increasing_id())
        .withColumns(
            {
                "_part": F.shiftright(F.col("_mono"), _LOCAL_BITS),
                "_local": F.col("_mono").bitwiseAND(F.lit(_LOCAL_MASK)),
            }
        )
    )
    # One row per (partition, group): how many rows, and where they start.
    counts = ordered.groupBy("_part", *group_by).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    w = Window.partitionBy(*group_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).select(
        "_part", *group_by, "_before", "_first"
    )
    join_keys = ["_part", *group_by]
    return (
        ordered.join(F.broadcast(offsets), on=join_keys, how="inner")
        .withColumn(rank_col, F.col("_before") + F.col("_local") - F.col("_first"))
        .drop("_mono", "_part", "_local", "_before", "_first")
    )


def values_at_ranks(
    ranked: DataFrame, targets: DataFrame, group_by: Sequence[str], rank_col: str = "_rank"
) -> DataFrame:
    """Rows of ``ranked`` at the (group, rank) pairs listed in ``targets``.

    ``targets`` is small (a few positions per group), so it is broadcast.
    """
    return ranked.join(F.broadcast(targets), on=[*group_by, rank_col], how="inner")
