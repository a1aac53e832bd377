"""Sharding by rendezvous hashing of stable record keys over weighted shards.

Every record scores every shard with a hash of its key and the shard's number,
and goes to the shard with the best score. The scores of the old shards do not
change when a shard is added, so records move only into the new shard.

Edge cases: records without a key all go to one shard; repeated keys stay
together; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.session import written


def shard_for(key: Column, weights: Sequence[float]) -> Column:
    """The shard (from 0) of a key; a shard gets records in proportion to its weight."""
    def score(i: int, weight: float) -> Column:
        unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(i)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(-float(weight)) / F.log(unit)).alias("score"), F.lit(i).alias("shard"))
    return F.array_max(F.array(*[score(i, w) for i, w in enumerate(weights)]))["shard"]


def with_slots(df: DataFrame, shard: str = "shard", name: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without gaps.

    Rows are sorted by shard within their own partition and written with their
    row number. A row's slot is its place in this partition's run of the shard
    plus the lengths of the runs before it, so no shard is ever gathered in one
    task. The slots follow the order of the input's partitions.
    """
    rows = written(df.sortWithinPartitions(shard).withColumn("_row", F.monotonically_increasing_id()), "slots")
    runs = rows.groupBy(F.col(shard).alias("_shard"), F.shiftright("_row", 33).alias("_part")).agg(
        F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("_shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(runs.select("_shard", "_part", "_first",
                                 F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")), "slot-starts")
    return (rows.join(starts, (F.col(shard) == F.col("_shard")) & (F.shiftright("_row", 33) == F.col("_part")))
            .withColumn(name, F.col("_row") - F.col("_first") + F.col("_start"))
            .drop("_row", "_shard", "_part", "_first", "_start"))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], key: str = "doc_id") -> None:
    """Write the records to one folder ``shard=<n>`` per shard."""
    docs.withColumn("shard", shard_for(F.col(key), weights)).write.partitionBy("shard").parquet(path)
