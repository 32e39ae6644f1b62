"""Purchases credited to clicks, against a plain search, in one piece and streamed in parts."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
import time

from tillroll.operators.credits import click_before_purchase, usable_events
from tillroll.streaming import credits

START = dt.datetime(2024, 3, 30, 22)


def _events(seed: int = 5) -> list[tuple]:
    """Made-up events: ties, copies, exact limits, other types and missing values."""
    rng = random.Random(seed)
    rows = [
        (i, START + dt.timedelta(minutes=rng.randrange(0, 900, 5)), rng.choice([1, 1, 1, 2, 3, None]),
         rng.choice(["click", "purchase", "view", "Click", None]))
        for i in range(300)
    ]
    microsecond = dt.timedelta(microseconds=1)
    hour = dt.timedelta(hours=1)
    rows += [(900, START, 9, "click"), (901, START + hour, 9, "purchase"), (902, START + hour + microsecond, 9, "purchase")]
    rows += [(903, None, 9, "click"), (904, START, 9, "purchase"), *rows[:40]]
    return sorted(rows, key=lambda r: (r[1] or START, r[0]))


def _plain(rows: list[tuple]) -> list[tuple]:
    rows = {r for r in rows if r[1] is not None and r[2] is not None}
    out = []
    for i, ts, user, kind in rows:
        if kind == "purchase":
            clicks = [(c[1], -c[0]) for c in rows if c[2:] == (user, "click") and ts - dt.timedelta(hours=1) <= c[1] < ts]
            if clicks:
                at, click = max(clicks)
                out.append((i, user, ts, -click, at))
    return sorted(out)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "event_id long, ts timestamp_ntz, user_id long, event_type string")


def test_latest_earlier_click_within_the_hour(spark):
    rows = _events()
    got = click_before_purchase(usable_events(_frame(spark, rows))).collect()
    assert sorted(map(tuple, got)) == _plain(rows)


def test_streamed_in_parts_with_a_restart(spark):
    rows = _events(6)
    work = tempfile.mkdtemp(prefix="credits-")
    landing, out, checkpoint = (os.path.join(work, n) for n in ("landing", "out", "checkpoint"))
    now = int(time.time()) - 1000
    for part in range(3):
        # The cuts fall between events of one time, too.
        path = os.path.join(landing, f"part={part}")
        _frame(spark, rows[part * 115 : (part + 1) * 115]).coalesce(1).write.parquet(path)
        for f in os.listdir(path):
            os.utime(os.path.join(path, f), (now + part, now + part))
        if part != 1:
            credits.run_click_credits(spark, landing, out, checkpoint, shuffle_partitions=2)
    assert sorted(map(tuple, credits.credited_purchases(spark, out).collect())) == _plain(rows)
    last = spark.read.parquet(os.path.join(out, credits.RECENT, "batch_id=2"))
    assert 0 < last.count() < 40
