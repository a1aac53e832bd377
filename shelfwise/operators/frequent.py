"""Values that a stated share of a table's rows hold, for all columns at once.

Every value that is frequent in the table is frequent in at least one of its parts. So each
task keeps a summary of each column with a bounded number of counters: whenever it is full,
all its counters go down together, and no value with more than its share can be lost. The
summaries are added up in the same way, and what is left are a few candidates per column.
Their rows are then counted exactly in a second pass. Rare values, which are most of them,
are never shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.session import written


def as_text(df: DataFrame, name: str) -> Column:
    """A column's value as text; times in UTC (the session's time zone) with six decimals."""
    column = F.col(f"`{name}`")
    if isinstance(df.schema[name].dataType, T.TimestampType):
        return F.date_format(column, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return column.cast("string")


def trimmed(counts: Counter, most: int) -> Counter:
    """At most ``most`` counters, each lowered by the same number."""
    if len(counts) <= most:
        return counts
    lost = sorted(counts.values(), reverse=True)[most]
    return Counter({value: n - lost for value, n in counts.items() if n > lost})


def _candidates(df: DataFrame, most: int) -> DataFrame:
    """column, value: a set that holds all values of more than 1 / (most + 1) of the rows."""
    names = df.columns

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [Counter() for _ in names]
        for batch in batches:
            for i, column in enumerate(batch.columns):
                found = column.value_counts()
                kept[i].update(dict(zip(found.field("values").to_pylist(), found.field("counts").to_pylist())))
                kept[i] = trimmed(kept[i], most)
        rows = [(name, value, n) for name, counts in zip(names, kept) for value, n in counts.items()]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()), pa.array([r[1] for r in rows], pa.string()),
                                          pa.array([r[2] for r in rows], pa.int64())], names=["column", "value", "n"])

    # A frequent value's counters add up to more than what trimming the tasks took from it.
    summaries = df.mapInArrow(summarize, "column string, value string, n long")
    return summaries.groupBy("column", "value").agg(F.sum("n").alias("n"))


def frequent_values(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """column, value, n, share: each value, missing included, that at least ``min_share`` of
    the rows hold. Values are compared as text."""
    texts = df.select(*[as_text(df, name).alias(name) for name in df.columns])
    rows = df.count()
    least = math.ceil(rows * min_share - 1e-9)
    # With twice as many counters as there can be frequent values, trimming takes at most
    # half of what makes a value frequent.
    most = 2 * math.ceil(1 / min_share)
    found = written(_candidates(texts, most).where(F.col("n") >= least / 2 - 1), "candidates")

    def counted(name: str) -> DataFrame:
        mine = F.broadcast(found.where(F.col("column") == name).select(F.col("value").alias("_value")))
        return (texts.select(F.col(f"`{name}`").alias("value")).join(mine, F.col("value").eqNullSafe(F.col("_value")), "left_semi")
                .groupBy("value").agg(F.count("*").alias("n")).select(F.lit(name).alias("column"), "value", "n"))

    exact = reduce(DataFrame.unionByName, map(counted, df.columns))
    return exact.where(F.col("n") >= max(least, 1)).withColumn("share", F.col("n") / F.lit(float(max(rows, 1))))
