"""Figures per arrival day of an invented trade feed, with stops and repeated deliveries."""

from __future__ import annotations

import datetime as dt

import pytest

from alphaweave.session import scratch_path
from alphaweave.streaming import arrivals

SCHEMA = ("tick_id bigint, ticker string, ts timestamp, price double, size bigint, "
          "venue string, ingested_at timestamp")


def at(day, hour=12):
    return dt.datetime(2026, 6, day, hour, tzinfo=dt.timezone.utc)


def tick(number, traded, arrived, ticker="AA", price=5.0):
    return number, ticker, traded, price, 1, "X", arrived


# Day 1 brings two good ticks, one of them twice, and one without a price. Day 2 repeats tick 1 with
# a bad price, brings a late trade of day 1 and an unknown name. Day 3 brings only a repeat.
FEED = [tick(1, at(1), at(1, 13)), tick(1, at(1), at(1, 14)), tick(2, at(1), at(1, 13)),
        tick(3, at(1), at(1, 13), price=None),
        tick(1, at(1), at(2, 1), price=-1.0), tick(4, at(1, 23), at(2, 1)), tick(5, at(2), at(2, 13), "ZZ"),
        tick(6, at(2), at(2, 13)), tick(7, at(2), at(2, 13), None),
        tick(2, at(1), at(3)), tick(8, at(2), None)]
DAYS = [(dt.date(2026, 6, 1), 4, 2, 1, 1, 0), (dt.date(2026, 6, 2), 5, 2, 2, 1, 1),
        (dt.date(2026, 6, 3), 1, 0, 0, 1, 0)]


@pytest.fixture
def names(spark):
    return spark.createDataFrame([("AA",), ("BB",), ("AA",), (None,)], "ticker string")


def _figures(spark, out):
    return sorted(tuple(r) for r in arrivals.day_figures(spark, out).collect())


@pytest.mark.parametrize("runs", [[1, 1, 1], [3], [2, 1], [1, 0, 2]])
def test_stops_between_days_change_nothing(spark, names, runs):
    out = scratch_path(spark, "arrivals")
    days = arrivals.split_by_arrival(spark.createDataFrame(FEED, SCHEMA), f"{out}/days")
    assert len(days) == len(DAYS)
    for count in runs:
        for _ in range(count):
            arrivals.hand_over(spark, days.pop(0), f"{out}/arrived")
        stream = arrivals.start_arrival_stream(spark, f"{out}/arrived", out, names, available_now=True)
        stream.awaitTermination()
        assert _figures(spark, out) == DAYS[:len(DAYS) - len(days)]


def test_an_empty_feed_has_no_days(spark, names):
    out = scratch_path(spark, "arrivals")
    assert arrivals.split_by_arrival(spark.createDataFrame([], SCHEMA), f"{out}/days") == []
    arrivals.start_arrival_stream(spark, f"{out}/arrived", out, names, available_now=True).awaitTermination()
    assert _figures(spark, out) == []


def test_a_small_feed_keeps_its_state_in_one_partition(spark, names):
    most = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert arrivals.state_partitions(spark, 0) == arrivals.state_partitions(spark, 300_000) == 1
    assert arrivals.state_partitions(spark, 10 ** 12) == most
    out = scratch_path(spark, "arrivals")
    for day in arrivals.split_by_arrival(spark.createDataFrame(FEED, SCHEMA), f"{out}/days"):
        arrivals.hand_over(spark, day, f"{out}/arrived")
    stream = arrivals.start_arrival_stream(spark, f"{out}/arrived", out, names, available_now=True, partitions=1)
    stream.awaitTermination()
    assert stream.lastProgress["stateOperators"][0]["numShufflePartitions"] == 1
    assert _figures(spark, out) == DAYS
