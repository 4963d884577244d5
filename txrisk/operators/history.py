"""Customer states as they stood at past moments.

States add up, so a history needs one pass over the transactions: each row counts
from the first moment at which it was known, and later moments add up what came
before.  Nothing that arrives later can change an earlier state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txrisk.operators.state import LATEST, SUMS, added, customer_state, merge_states
from txrisk.schema import KEY
from txrisk.session import cut_lineage

MOMENT = "moment"
DAY = "day"
#: Customers with more requests than this are dealt out by minutes; the others have one slice, ``WHOLE``.
MANY_REQUESTS = 100
WHOLE = -1


def states_at(clean: DataFrame, moments: Sequence[dt.datetime]) -> DataFrame:
    """The state of each customer at each of the ascending ``moments``, numbered from 0.

    A row counts from the first moment that it happened before and had arrived by.
    """
    at = [F.lit(m).cast("timestamp_ntz") for m in moments]
    too_late = [(F.col("TransactionStartTime") >= m) | (F.col("received_at") > m) for m in at]
    known = clean.withColumn("known_from", sum((late.cast("int") for late in too_late), F.lit(0))).filter(F.col("known_from") < len(at))
    # A customer has at most one state per moment here, however many transactions.
    steps = customer_state(known.drop("FraudResult"), ("known_from",))
    return merge_states(steps.withColumn(MOMENT, F.explode(F.sequence("known_from", F.lit(len(at) - 1)))), (MOMENT,))


def states_by_day(clean: DataFrame) -> DataFrame:
    """The state of each customer after each ``day`` on which rows of theirs arrived.

    Days are added up before they are put in order, so a customer has one row
    per day there, however many transactions.
    """
    days = customer_state(clean.drop("FraudResult").withColumn(DAY, F.to_date("received_at")), (DAY,))
    so_far = Window.partitionBy(KEY).orderBy(DAY).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(KEY, DAY, *added(over=so_far))


def split_at_requests(clean: DataFrame, requests: DataFrame, customer: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The requests that name a customer, and what each customer's rows add up to between them.

    Each transaction finds its customer's next request and is added up there,
    or after the last one.  A customer's steps make up the state of all their
    rows, so one pass over the transactions is enough for both.  Customers with
    many requests are dealt out by minutes: a transaction then looks no further
    than its own minute.
    """
    asked = cut_lineage(requests.filter(F.col(customer).isNotNull()).select(F.col(customer).alias(KEY), F.col("received_at").alias(MOMENT), F.struct(*columns).alias("request")))
    # Few customers: at most one for every MANY_REQUESTS requests.
    busy = F.broadcast(asked.groupBy(KEY).count().filter(F.col("count") > MANY_REQUESTS).select(KEY, F.lit(True).alias("busy")))
    asked, rows = (_with_slice(df.join(busy, KEY, "left"), time).drop("busy") for df, time in ((asked, MOMENT), (clean, "received_at")))
    # The moments of a slice are few, so they are looked up without sorting the transactions.
    moments = asked.groupBy(KEY, "slice").agg(F.collect_set(MOMENT).alias("moments")).hint("shuffle_hash")
    later = F.filter("moments", lambda moment: moment >= F.col("received_at"))
    known = rows.join(moments, [KEY, "slice"], "left").withColumn(MOMENT, F.array_min(later))
    return asked, cut_lineage(customer_state(known.drop("FraudResult"), ("slice", MOMENT)))


def add_up_to_requests(asked: DataFrame, steps: DataFrame) -> DataFrame:
    """Each request with its customer's state over the rows received by then, from :func:`split_at_requests`.

    Requests of customers without such a row are left out.  Only requests and
    steps are put in order; the totals of whole minutes are added up afterwards.
    """
    whole = F.col("slice") == WHOLE
    order = Window.partitionBy(KEY, "slice").orderBy(F.col(MOMENT).asc_nulls_last(), F.col("request").isNotNull())
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = cut_lineage(
        steps.drop(*LATEST).filter(F.col(MOMENT).isNotNull() | ~whole).unionByName(asked, allowMissingColumns=True)
        .select(KEY, "slice", "request", *added(over=so_far), F.lead(F.lit(1)).over(order).isNull().alias("last"))
        .filter(F.col("request").isNotNull() | (F.col("last") & ~whole))
    )
    # One row per minute of a customer with many requests: the total of all earlier minutes.
    earlier = Window.partitionBy(KEY).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    before = running.filter(F.col("last") & ~whole).select(KEY, "slice", *added(over=earlier)).withColumnsRenamed({name: f"before_{name}" for name in SUMS})
    sums = [(F.coalesce(name, F.lit(0)) + F.coalesce(f"before_{name}", F.lit(0))).cast(kind).alias(name) for name, kind in SUMS.items()]
    found = running.filter(F.col("request").isNotNull())
    by_minute = found.filter(~whole).join(before, [KEY, "slice"], "left").select(KEY, "request.*", *sums)
    return found.filter(whole).select(KEY, "request.*", *SUMS).unionByName(by_minute).filter(F.col("n_rows") > 0)


def states_at_requests(clean: DataFrame, requests: DataFrame, customer: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of each request with its customer's state over the rows received by then."""
    return add_up_to_requests(*split_at_requests(clean, requests, customer, columns))


def _with_slice(rows: DataFrame, time: str) -> DataFrame:
    """Adds the ``slice`` of a row: its minute if the customer is ``busy``, else the same for all."""
    # From the parts of the wall clock, so that no time zone can change the order.
    minute = (F.unix_date(F.to_date(time)) * 24 + F.hour(time)) * 60 + F.minute(time)
    return rows.withColumn("slice", F.when(F.col("busy"), minute).otherwise(F.lit(WHOLE)))
