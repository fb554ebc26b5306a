"""Tests for running Spark actions concurrently."""

import time

import pytest

from clicksieve.session import map_concurrently


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    def action(delay):
        time.sleep(delay)
        return delay, spark.sparkContext.getLocalProperty("team")

    spark.sparkContext.setLocalProperty("team", "fraud")
    try:
        assert map_concurrently(spark, action, [0.2, 0.0]) == [
            (0.2, "fraud"),
            (0.0, "fraud"),
        ]
    finally:
        spark.sparkContext.setLocalProperty("team", None)


def test_map_concurrently_propagates_failure_and_cancels_pending_actions(spark):
    started = []

    def action(divisor):
        started.append(divisor)
        time.sleep(0.1)
        return 1 / divisor

    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, action, range(100), workers=1)
    assert len(started) < 100
