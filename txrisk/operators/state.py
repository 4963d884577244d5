"""Customer state that adds up, and the behaviour features that follow from it.

Every transaction adds whole numbers to its customer's state: counts, hours,
and its value and squared value in millionths, kept as decimals.  Whole numbers
give the same sum in any order, so features don't depend on partitioning, and
customers with the same values get the same features to the last bit.  States of
separate days, months or batches are merged by adding them.

Values from 100 million on, or with more than six decimals, don't fit; their
customers' sums are taken in floating point instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from txrisk.schema import KEY

UNITS = 1e6
LARGEST = 1e8
MONTHS = [f"month_{i}" for i in range(1, 13)]
#: The parts of a state that add up, with their types.
SUMS = {
    "n_ids": "long", "n_rows": "long", "n_values": "long", "hours": "long", **dict.fromkeys(MONTHS, "long"),
    "units": "decimal(38,0)", "squares": "decimal(38,0)", "n_other": "long", "other_total": "double", "other_squares": "double",
}
#: The parts of which the latest counts.
LATEST = ["last_transaction_time", "last_received_at"]


def contributions(value: str = "Value", time: str = "TransactionStartTime") -> dict[str, Column]:
    """What one transaction adds to each of ``SUMS``."""
    v, month = F.col(value), F.month(time)
    whole = F.rint(v * F.lit(UNITS))
    fits = F.coalesce((F.abs(v) < LARGEST) & (whole / F.lit(UNITS) == v), F.lit(False))
    other = v.isNotNull() & ~fits
    units = F.when(fits, whole.cast("long")).otherwise(F.lit(0)).cast("decimal(15,0)")
    flag = lambda c: c.cast("int").cast("long")
    return {
        "n_ids": flag(F.col("TransactionId").isNotNull()), "n_rows": F.lit(1).cast("long"), "n_values": flag(v.isNotNull()), "hours": F.hour(time).cast("long"),
        **{name: flag(month == i) for i, name in enumerate(MONTHS, 1)},
        "units": units, "squares": units * units,
        "n_other": flag(other), "other_total": F.when(other, v).otherwise(0.0), "other_squares": F.when(other, v * v).otherwise(0.0),
    }


def added(parts: dict[str, Column] | None = None, over: WindowSpec | None = None) -> list[Column]:
    """The sums of a state: of transactions' ``parts``, or of states when none are given."""
    total = lambda c: F.sum(c) if over is None else F.sum(c).over(over)
    return [total(parts[name] if parts else F.col(name)).cast(kind).alias(name) for name, kind in SUMS.items()]


def customer_state(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The state of each customer (and of each ``by``) from clean rows."""
    fraud = [F.max((F.col("FraudResult") == 1).cast("int")).alias("has_fraud")] if "FraudResult" in rows.columns else []
    latest = [F.max("TransactionStartTime").alias(LATEST[0]), F.max("received_at").alias(LATEST[1])]
    return rows.groupBy(*by, KEY).agg(*added(contributions()), *latest, *fraud)


def merge_states(states: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One state per customer (and ``by``) from any number of them."""
    return states.groupBy(*by, KEY).agg(*added(), *(F.max(c).alias(c) for c in LATEST))


def _spread() -> Column:
    """Sum of squared distances from the mean, in squared value."""
    n, units, squares = F.greatest("n_values", F.lit(1)), F.col("units"), F.col("squares")
    # With the mean split into a whole number and a rest, all large numbers stay whole.
    mean = F.expr("units div cast(greatest(n_values, 1) as decimal(20,0))").cast("decimal(20,0)")
    rest = units - mean * n.cast("decimal(20,0)")
    around_mean = (squares - mean * (units + rest)).cast("double") - rest.cast("double") * rest.cast("double") / n
    total = units.cast("double") / UNITS + F.col("other_total")
    floating = squares.cast("double") / (UNITS * UNITS) + F.col("other_squares") - total * total / n
    return F.greatest(F.when(F.col("n_other") == 0, around_mean / (UNITS * UNITS)).otherwise(floating), F.lit(0.0))


def feature_columns() -> dict[str, Column]:
    """The six behaviour features of a state."""
    total = F.col("units").cast("double") / UNITS + F.col("other_total")
    n = F.col("n_values")
    # The first of the months with the top count.
    month = F.array_position(F.array(*MONTHS), F.greatest(*MONTHS)).cast("int")
    return {
        "transaction_count": F.col("n_ids"),
        "total_amount": total,
        "average_amount": F.when(n > 0, total / F.greatest(n, F.lit(1))),
        "std_amount": F.when(n > 1, F.sqrt(_spread() / F.greatest(n - 1, F.lit(1)))).otherwise(0.0),
        "avg_transaction_hour": F.col("hours") / F.col("n_rows"),
        "mode_transaction_month": month,
    }
