"""Detect when no logger was subscribed to a symbol, to distinguish downtime from a quiet market."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlemill.operators.frames import subscriptions
from candlemill.plans.scratch import materialize
from candlemill.plans.timeline import Timeline, running_max


def finished_runs(connections: DataFrame, frames: DataFrame) -> DataFrame:
    """Add `ended_at` (close time, else last frame time); keep connections of positive duration."""
    last_frames = frames.groupBy("conn_id").agg(
        F.max("received_at").alias("last_frame")
    )
    joined = connections.join(last_frames, "conn_id", "left")
    runs = joined.withColumn("ended_at", F.coalesce("closed_at", "last_frame")).drop(
        "last_frame"
    )
    return runs.where(F.col("ended_at") > F.col("opened_at"))


def find_outages(runs: DataFrame) -> DataFrame:
    """Find the intervals (`down_from` to `down_until`) in which no run was subscribed to a symbol.

    Coverage is expected from a symbol's first run to the latest end time of any run. An outage is
    `ongoing` if it lasts until then. Runs may be overlapping, nested or adjacent.
    """
    runs = materialize(runs)
    subscribed = subscriptions(runs).join(
        runs.select("conn_id", "opened_at", "ended_at"), "conn_id"
    )
    intervals = subscribed.groupBy("sym", "opened_at").agg(
        F.max("ended_at").alias("ended_at")
    )
    inner_gaps = (
        Timeline.of(intervals, order=["opened_at"], reach=0)
        .with_earlier(down_from=running_max(F.col("ended_at")))
        .select(
            "sym", "down_from", F.col("opened_at").alias("down_until"), F.lit(False)
        )
    )
    max_end = runs.agg(F.max("ended_at")).scalar()
    trailing_gaps = (
        intervals.groupBy("sym")
        .agg(F.max("ended_at"))
        .select("*", max_end, F.lit(True))
    )
    gaps = inner_gaps.union(trailing_gaps).toDF(
        "sym", "down_from", "down_until", "ongoing"
    )
    return gaps.where(F.col("down_from") < F.col("down_until"))
