"""Intervals of mean errors against the normal approximation, and their edge cases."""

from __future__ import annotations

import random
import statistics

import pytest

from shelfwise.operators.intervals import error_intervals

SCHEMA = "near double, reader_mean double"


def _errors(n):
    pick = random.Random(3)
    rows = [(pick.choice([0.0, 1.0, pick.random() * 4]), pick.random() * 5) for _ in range(n)]
    return rows + rows[:n // 3]


def test_intervals_fit_the_spread_of_the_errors(spark):
    rows = _errors(600)
    n = len(rows)
    found = {r["method"]: r for r in error_intervals(spark.createDataFrame(rows, SCHEMA), "reader_mean", 7).collect()}
    near, plain = zip(*rows)
    wanted = {("near", "mae"): near, ("reader_mean", "mae"): plain, ("near", "gain"): [p - e for e, p in rows]}
    for (method, name), values in wanted.items():
        row, mean, step = found[method], statistics.fmean(values), statistics.stdev(values) / n ** 0.5
        assert row["n_common"] == n
        assert row["mae_common" if name == "mae" else name] == pytest.approx(mean, abs=1e-8)
        assert abs(row[f"{name}_low"] - (mean - 1.96 * step)) < 0.4 * step
        assert abs(row[f"{name}_high"] - (mean + 1.96 * step)) < 0.4 * step
    assert [found["reader_mean"][c] for c in ("gain", "gain_low", "gain_high")] == [0, 0, 0]


def test_the_seed_alone_decides(spark):
    df = spark.createDataFrame(_errors(90), SCHEMA)
    first, again, other = (sorted(map(tuple, error_intervals(d, "reader_mean", seed).collect())) for d, seed in (
        (df, 1), (df.repartition(7).orderBy("near"), 1), (df, 2)))
    assert first == again != other


def test_one_target_and_none(spark):
    one = error_intervals(spark.createDataFrame([(1.5, 2.0)], SCHEMA), "reader_mean", 1).collect()
    assert [tuple(r) for r in one] == [("near", 1, 1.5, 1.5, 1.5, 0.5, 0.5, 0.5), ("reader_mean", 1, 2.0, 2.0, 2.0, 0, 0, 0)]
    none = error_intervals(spark.createDataFrame([], SCHEMA), "reader_mean", 1).collect()
    assert [tuple(r) for r in none] == [(m, 0, *[None] * 6) for m in ("near", "reader_mean")]
