"""The leaderboard's winner, saved, loaded and used; grid search and training-only encoding."""

from __future__ import annotations

import pytest
from txrisk.plans import encoding
from txrisk.schema import WOE_FEATURES


def test_usage_features_and_their_value(spark):
    from txrisk.operators.features import USAGE, usage_counts

    # Made-up rows: case and white space don't count, other and missing texts count nowhere.
    texts = [("a", " Airtime ", "ChannelId_1"), ("a", "AIRTIME", "channelid_1\t"), ("b", None, None), ("c", "financial_services", "ChannelId_9"), ("c", "tv", "ChannelId_5"), ("d", "airtime", "")]
    counts = usage_counts(spark.createDataFrame(texts, "CustomerId string, ProductCategory string, ChannelId string"))
    got = {r.CustomerId: tuple(r)[1:] for r in counts.collect()}
    assert got == {"a": (2, 0, 2, 0, 0, 0), "b": (0,) * 6, "c": (0, 1, 0, 0, 0, 1), "d": (1, 0, 0, 0, 0, 0)}
    labels = spark.createDataFrame([("a", 1), ("b", 0), ("c", 0), ("d", 0)], "CustomerId string, is_high_risk int")
    screen = {r.feature: r for r in encoding.screen_features(counts, labels, list(USAGE)).collect()}
    assert set(screen) == set(USAGE) and {f: r.users for f, r in screen.items()} == dict(zip(USAGE, (2, 1, 1, 0, 0, 1)))
    # Edges 0, 1 and 2: only the high-risk customer is in the upper bin.
    assert screen["airtime_count"].iv > 1 and screen["channel_2_count"].iv == 0.0 and all(r.iv >= 0 for r in screen.values())
