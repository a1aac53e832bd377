"""The merged table that is kept current, against a full merge of the same rows."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

from pyspark.sql import functions as F

from shelfwise.plans import cleaning
from shelfwise.streaming.merge_upkeep import FEEDS, keep_merged, read_merged


def test_any_split_gives_the_full_merge(spark, tmp_path, odd_dir):
    src = cleaning.Sources.read(spark, odd_dir)
    tables = {name: getattr(src, name).withColumn("_part", F.pmod(F.xxhash64("*"), F.lit(3))) for name in FEEDS}
    feeds = {name: str(tmp_path / "feeds" / name) for name in FEEDS}
    arrived = {name: set() for name in FEEDS}

    def arrive(name: str, *parts: int) -> None:
        for part in parts:
            tables[name].where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(feeds[name])
            arrived[name].add(part)

    def current() -> Counter:
        keep_merged(spark, feeds, src, str(tmp_path / "table"), str(tmp_path / "checkpoint"), files_at_once=1)
        return Counter(map(tuple, read_merged(spark, str(tmp_path / "table")).drop("age").collect()))

    def full() -> Counter:
        so_far = {name: df.where(F.col("_part").isin(*arrived[name])).drop("_part") for name, df in tables.items()}
        merged = cleaning.clean_sources(replace(src, **so_far)).merged
        return Counter(map(tuple, merged.drop("age").collect()))

    # Ratings come before most of their books, and readers in between.
    arrive("ratings", 0, 1)
    arrive("books", 0)
    arrive("users", 0)
    first = current()
    assert first == full() and first
    # Each call continues from the checkpoint; one without arrivals changes nothing.
    arrive("users", 1, 2)
    arrive("books", 1, 2)
    arrive("ratings", 2)
    assert current() == full() == current()
    ages = {r["age"] for r in read_merged(spark, str(tmp_path / "table")).collect()}
    assert None not in ages and all(13 <= age <= 100 for age in ages)
