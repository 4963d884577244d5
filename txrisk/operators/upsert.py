"""Keeping a customer feature table current with daily merges.

Customer state adds up (:mod:`txrisk.operators.state`), so a day is merged by
writing the state of its arrivals and nothing else: the cost follows the day,
not the table.  Readers add up the merges.  After a month of merges they are
folded into one base, which keeps reading cheap.

Every merge writes a folder of its own, and counts once the table's manifest
names that folder.  A merge that breaks off leaves nothing that is read, and is
simply done again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.features import summary_of
from txrisk.operators.state import LATEST, SUMS, customer_state, merge_states
from txrisk.schema import FEATURES, KEY
from txrisk.sources.manifest import Manifest

DAY = "arrival_day"
FOLD_AFTER_MERGES = 30
_STATE = ", ".join([f"{KEY} string", *(f"{name} {kind}" for name, kind in SUMS.items()), *(f"{c} timestamp_ntz" for c in LATEST)])


class FeatureTable:
    """A customer feature table in ``root``, merged by day of arrival, oldest first."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._manifest = Manifest(spark, f"{self.root}/manifest", "through date, folder string, is_base boolean")
        entries = sorted(self._manifest.entries(), key=lambda e: (e.through, e.is_base))
        bases = [n for n, e in enumerate(entries) if e.is_base]
        self._folders = [e.folder for e in entries[bases[-1] if bases else 0 :]]
        self._through = entries[-1].through if entries else None

    def _add(self, state: DataFrame, through: dt.date | None, is_base: bool) -> bool:
        """Writes a state and lists it; without ``through`` the last day in it counts."""
        folder = f"{'base' if is_base else 'merge'}-{uuid.uuid4().hex}"
        state.write.parquet(f"{self.root}/{folder}")
        through = through or self.spark.read.parquet(f"{self.root}/{folder}").agg(F.max(DAY)).first()[0]
        if through is None:
            return False
        self._manifest.add(through, folder, is_base)
        self._through, self._folders = through, [folder] if is_base else [*self._folders, folder]
        return True

    def merged_through(self) -> dt.date | None:
        return self._through

    def merge_day(self, day: dt.date, rows: DataFrame) -> bool:
        """Merges one arrival day of clean rows; False (and no change) if already merged."""
        if self._through and day <= self._through:
            return False
        return self._merge(rows.filter(F.to_date("received_at") == F.lit(day)), day)

    def merge_days(self, rows: DataFrame) -> bool:
        """Merges every day of arrival in ``rows`` that is later than those merged; False if there is none.

        Each day stays a batch of its own in what is written, so any number of
        days takes one pass.
        """
        return self._merge(rows.filter(F.to_date("received_at") > F.lit(self._through)) if self._through else rows)

    def _merge(self, rows: DataFrame, day: dt.date | None = None) -> bool:
        daily = customer_state(rows.withColumn(DAY, F.to_date("received_at")), (DAY,))
        merged = self._add(daily.select(DAY, KEY, *SUMS, *LATEST), day, False)
        if len(self._folders) > FOLD_AFTER_MERGES:
            self.fold()
        return merged

    def state(self) -> DataFrame:
        """One state per customer over all merged days."""
        return merge_states(self.spark.read.schema(_STATE).parquet(*(f"{self.root}/{folder}" for folder in self._folders)))

    def fold(self) -> None:
        """Adds up all merges into a new base."""
        self._add(self.state(), self._through, True)

    def features(self) -> DataFrame:
        return summary_of(self.state()).select(KEY, *FEATURES, "last_received_at")
