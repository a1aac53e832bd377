"""How far mean errors, and their differences, could be down to chance.

The targets are drawn anew many times, with replacement, and the spread of the means over
these resamples is the interval. Targets with the same errors are interchangeable, so they
are counted first. Equal shares of the distinct errors then form buckets. How many draws of
each resample fall into each bucket is decided once, for all buckets together, and every
bucket draws its part on its own. That gives the same result as drawing from the whole table
at once, and it depends on the seed and the errors alone.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.similarity import round9
from shelfwise.session import written

BUCKETS = 256
RESAMPLES = 1000
LOW, HIGH = 0.025, 0.975


def _resampled_means(counted: DataFrame, names: list[str], sizes: dict[int, int], resamples: int, seed: int) -> DataFrame:
    """Per resample, the mean of each named column over as many rows as were counted."""
    total = sum(sizes.values())
    at = {bucket: i for i, bucket in enumerate(sorted(sizes))}
    shares = [sizes[bucket] / total for bucket in at] or [1.0]
    draws = np.random.default_rng(seed).multinomial(total, shares, resamples)

    def draw(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(names)
        bucket = int(rows["bucket"].iloc[0])
        pick = np.random.default_rng([seed, bucket])
        share, values = (rows["n"] / rows["n"].sum()).to_numpy(), rows[names].to_numpy()
        sums = np.array([pick.multinomial(n, share) @ values for n in draws[:, at[bucket]]])
        return pd.DataFrame(sums, columns=names).assign(resample=np.arange(resamples))

    sums = counted.groupBy("bucket").applyInPandas(draw, ", ".join([*[f"`{c}` double" for c in names], "resample long"]))
    # Decimals add up to the same sum in any order.
    return sums.groupBy("resample").agg(*[
        (F.sum(F.col(c).cast("decimal(38,9)")).cast("double") / F.lit(total)).alias(c) for c in names])


def error_intervals(errors: DataFrame, baseline: str, seed: int, resamples: int = RESAMPLES) -> DataFrame:
    """Per column of ``errors`` (one row per target, one column per method): its mean, its gain
    over the baseline's mean, and the 95 % interval of both.

    All methods share the resamples, so what makes a target hard for each of them doesn't blur
    their difference. Without targets, everything but the count is missing.
    """
    names = errors.columns
    counted = (errors.select(*[round9(F.col(c)).alias(c) for c in names]).groupBy(*names).agg(F.count("*").alias("n"))
               .withColumn("bucket", F.pmod(F.xxhash64(*names), F.lit(BUCKETS))))
    counted = written(counted, "errors")
    sizes = {r["bucket"]: r["n"] for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    total = sum(sizes.values())
    sums = counted.agg(*[F.sum((F.col(c) * F.col("n")).cast("decimal(38,9)")).cast("double").alias(c) for c in names]).first()
    mean = {c: sums[c] / total if total else None for c in names}
    means = _resampled_means(counted, names, sizes, resamples, seed)

    def bounds(value: F.Column, name: str) -> list[F.Column]:
        return [F.percentile(value, F.lit(q)).alias(f"{name}_{end}") for end, q in (("low", LOW), ("high", HIGH))]

    def row(name: str) -> F.Column:
        gain = mean[baseline] - mean[name] if total else None
        return F.struct(F.lit(name).alias("method"), F.lit(total).cast("long").alias("n_common"),
                        F.lit(mean[name]).cast("double").alias("mae_common"), *bounds(F.col(name), "mae"),
                        F.lit(gain).cast("double").alias("gain"), *bounds(F.col(baseline) - F.col(name), "gain"))

    return means.agg(F.array(*[row(c) for c in names]).alias("rows")).select(F.inline("rows"))
