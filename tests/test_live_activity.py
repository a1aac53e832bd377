"""The live activity distribution equals the one counted from all rows, after every batch,
for any split of the ratings, and after restarts."""

from __future__ import annotations

import datetime as dt
import random

from shelfwise.operators.activity import activity_distribution
from shelfwise.sources.tables import RATINGS_RAW
from shelfwise.streaming import live_activity
from shelfwise.streaming.live_activity import follow_activity, read_activity

T0 = dt.datetime(2024, 1, 1)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_current_after_every_batch_and_restart(spark, tmp_path):
    pick = random.Random(4)
    # Made-up ratings; one reader has a third of them, and some rows come twice.
    events = [(i, pick.choice([1, pick.randrange(2, 9), pick.randrange(2, 30)]), "b", pick.choice(["7", None, "x"]),
               pick.choice(["old", "new"]), T0, T0) for i in range(150)]
    events += events[:5]
    feed, table, checkpoint = (str(tmp_path / n) for n in ("feed", "table", "checkpoint"))
    for start, end in [(0, 1), (1, 60), (60, 155)]:
        spark.createDataFrame(events[start:end], RATINGS_RAW).repartition(2).write.mode("append").parquet(feed)
        follow_activity(spark, feed, table, checkpoint)
        want = activity_distribution(spark.createDataFrame(events[:end], RATINGS_RAW))
        assert _rows(read_activity(spark, table)) == _rows(want)
    follow_activity(spark, feed, table, checkpoint)
    assert _rows(read_activity(spark, table)) == _rows(want)
    follow_activity(spark, feed, table + "-2", checkpoint + "-2", files_at_once=1)
    assert _rows(read_activity(spark, table + "-2")) == _rows(want)


def test_readers_are_counted_in_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live_activity, "BUCKETS", 2)
    # Made-up ratings of 40 readers; some have no reader.
    events = [(i, None if i % 9 == 0 else i % 40, "b", "7", "old", T0, T0) for i in range(200)]
    feed, table, checkpoint = (str(tmp_path / n) for n in ("feed", "table", "checkpoint"))
    for start, end in [(0, 70), (70, 200)]:
        spark.createDataFrame(events[start:end], RATINGS_RAW).write.mode("append").parquet(feed)
        follow_activity(spark, feed, table, checkpoint)
        assert _rows(read_activity(spark, table)) == _rows(activity_distribution(spark.createDataFrame(events[:end], RATINGS_RAW)))
    assert spark.read.format("statestore").load(checkpoint).count() == 3
