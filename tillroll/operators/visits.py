"""Visits of users, from a table of their events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PURCHASE = "purchase"


def visit_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's events in visits: series in which no pause is longer than ``gap_minutes``.

    Events are first joined to stretches within one day, in parallel for all
    days of a user; only the stretches are then put in order per user.  So a
    user with very many events is no bottleneck.  Events without user or time
    are left out; ``events`` counts distinct ids.
    """
    pause = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")

    def first_of_series(by: list[str], end: str) -> Column:
        """For rows in order of their start: the start of the series that each belongs to."""
        order = Window.partitionBy(*by).orderBy("start")
        new = F.coalesce(F.col("start") > F.lag(end).over(order) + pause, F.lit(True))
        return F.when(new, F.col("start"))

    def filled(by: list[str], column: str) -> Column:
        return F.last(column, ignorenulls=True).over(Window.partitionBy(*by).orderBy("start"))

    known = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    known = known.select("user_id", "event_id", "event_type", F.col("ts").alias("start"), F.to_date("ts").alias("_day"))
    in_day = ["user_id", "_day"]
    placed = known.withColumn("_new", first_of_series(in_day, "start")).withColumn("_stretch", filled(in_day, "_new"))
    stretches = placed.groupBy("user_id", F.col("_stretch").alias("start")).agg(F.max("start").alias("_end"))
    visits = stretches.withColumn("_new", first_of_series(["user_id"], "_end")).withColumn("visit_start", filled(["user_id"], "_new"))
    joined = placed.join(visits.select("user_id", F.col("start").alias("_stretch"), "visit_start"), ["user_id", "_stretch"])
    # Each id is counted once, however often its row was delivered.
    by_id = joined.groupBy("user_id", "visit_start", "event_id").agg(
        F.max("start").alias("_end"), F.max(F.coalesce(F.col("event_type") == PURCHASE, F.lit(False))).alias("_purchased")
    )
    return by_id.groupBy("user_id", "visit_start").agg(
        F.max("_end").alias("visit_end"), F.count("event_id").alias("events"), F.max("_purchased").alias("purchased")
    )
