"""Global positions and per-group ranks from a distributed sort."""

from __future__ import annotations

from pyspark.sql import functions as F

from shelfwise.functions.ranking import global_positions, positions_within


def test_global_positions_are_dense_and_ordered(spark):
    df = spark.range(2000).select((F.col("id") % 37).alias("a"), F.col("id").alias("b")).repartition(7)
    got = global_positions(df, [F.desc("a"), F.asc("b")], "pos", partitions=5).collect()
    want = sorted(((r["a"], r["b"]) for r in got), key=lambda t: (-t[0], t[1]))
    assert [(r["a"], r["b"]) for r in sorted(got, key=lambda r: r["pos"])] == want
    assert sorted(r["pos"] for r in got) == list(range(1, 2001))


def test_positions_restart_in_each_group(spark):
    rows = [(g, i, (i * 7) % 11) for g in ("x", "y", None) for i in range(50 if g else 5)]
    df = spark.createDataFrame(rows, "g string, i int, v int").repartition(4)
    got = positions_within(df, ["g"], [F.desc("v"), F.asc("i")], "rank").collect()
    for g in ("x", "y", None):
        mine = sorted((r for r in got if r["g"] == g), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        assert [(r["v"], r["i"]) for r in mine] == sorted(((r["v"], r["i"]) for r in mine),
                                                           key=lambda t: (-t[0], t[1]))
