"""Purchases credited to the clicks before them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.operators.visits import PURCHASE

CLICK = "click"
EVENT_KEY = ["event_id", "user_id", "ts", "event_type"]


def usable_events(events: DataFrame) -> DataFrame:
    """Clicks and purchases with a user and a time, each once however often it was delivered."""
    known = F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("event_type").isin(CLICK, PURCHASE)
    return events.where(known).select(*EVENT_KEY).distinct()


def _slot(ts: str, minutes: int) -> Column:
    """Number of the stretch of ``minutes`` that holds a time."""
    minute = F.unix_date(F.to_date(ts)).cast("long") * 1440 + F.hour(ts) * 60 + F.minute(ts)
    return F.floor(minute / F.lit(minutes))


def click_before_purchase(events: DataFrame, within_minutes: int = 60) -> DataFrame:
    """Each purchase with the latest earlier click of its user, if at most ``within_minutes`` lie between.

    ``events`` are :func:`usable_events`.  Of clicks at one time, the smallest id
    counts; a click at the purchase's own time doesn't.  Purchases without such a
    click have no row.  Time is cut into slots of ``within_minutes``, and a click
    also stands in the slot after its own: so slots are worked out by themselves,
    and a user with very many events is spread over tasks.
    """
    is_click = F.col("event_type") == CLICK
    own = _slot("ts", within_minutes)
    placed = events.withColumn("_slot", F.explode(F.when(is_click, F.array(own, own + 1)).otherwise(F.array(own))))
    earlier = "OVER (PARTITION BY user_id, _slot ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '0.000001' SECOND PRECEDING)"
    click = F.expr(f"max(CASE WHEN event_type = '{CLICK}' THEN struct(ts, -event_id AS id) END) {earlier}")
    found = placed.withColumn("_click", click).where(F.col("event_type") == PURCHASE)
    in_time = F.col("_click.ts") + F.expr(f"INTERVAL {int(within_minutes)} MINUTE") >= F.col("ts")
    return found.where(in_time).select(
        F.col("event_id").alias("purchase_id"),
        "user_id",
        F.col("ts").alias("purchase_ts"),
        (-F.col("_click.id")).alias("click_id"),
        F.col("_click.ts").alias("click_ts"),
    )
