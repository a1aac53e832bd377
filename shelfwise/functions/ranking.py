"""Dense 1-based positions in a global order, without a single-partition window.

The rows are range-partitioned and sorted within partitions (a distributed
sort); each partition's row count is a tiny aggregate read back to the
driver, and a row's position is its partition's offset plus its index
within the partition. The sorted partitions are checkpointed to the shared
work folder first: range bounds come from sampling, and a recomputed input
whose rows arrive in another order could be sampled differently, so the
counts and the positions must be read from the same partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def global_positions(df: DataFrame, order: list[Column], name: str = "position",
                     partitions: int | None = None) -> DataFrame:
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ensure_checkpoint_dir(spark)
    fixed = df.repartitionByRange(n, *order).sortWithinPartitions(*order).checkpoint(eager=True)
    sorted_df = (fixed.withColumn("_pid", F.spark_partition_id())
                      .withColumn("_mid", F.monotonically_increasing_id()))
    counts = sorted_df.groupBy("_pid").count().collect()
    offsets: dict[int, int] = {}
    running = 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets[row["_pid"]] = running
        running += row["count"]
    if offsets:
        pids = sorted(offsets)
        offset_map = F.map_from_arrays(F.array(*[F.lit(p) for p in pids]),
                                       F.array(*[F.lit(offsets[p]).cast("bigint") for p in pids]))
        offset = F.element_at(offset_map, F.col("_pid"))
    else:
        offset = F.lit(0).cast("bigint")
    pos = offset + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1
    return sorted_df.withColumn(name, pos).drop("_pid", "_mid")


def positions_within(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Dense 1-based positions in ``order`` that restart in each group.

    For tables with a few large groups (cohorts), where a window partitioned
    by the group would sort each group in one task: the rows are numbered
    in one distributed order (group first), and each group's first position
    is joined and subtracted.
    """
    keys = [F.col(c).asc_nulls_first() for c in group_cols]
    ranked = global_positions(df, keys + list(order), "_gpos")
    starts = ranked.groupBy(*[F.col(c).alias(f"_g{i}") for i, c in enumerate(group_cols)]).agg(
        F.min("_gpos").alias("_start"))
    same = [F.col(c).eqNullSafe(F.col(f"_g{i}")) for i, c in enumerate(group_cols)]
    return (ranked.join(starts, same).withColumn(name, F.col("_gpos") - F.col("_start") + 1)
            .drop("_gpos", "_start", *[f"_g{i}" for i in range(len(group_cols))]))
