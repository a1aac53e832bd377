"""Repairs: hot-deck imputation, exact seeded samples, patches and remaps."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import repair
from shelfwise.plans import jobs


def _ages(spark, n_old=400, n_new=50):
    rows = []
    for i in range(n_old):
        rows.append((i, "old", None if i % 3 == 0 else 13 + (i * 7) % 60))
    for i in range(n_new):
        rows.append((10_000 + i, "new", None if i % 2 == 0 else 90 + i % 5))
    rows.append((99_999, "old", None))
    rows.append((99_999, "old", None))
    return spark.createDataFrame(rows, "user_id long, cohort string, age int")


@pytest.mark.parametrize("width", [1, 7, 1024])
def test_imputed_ages_are_observed_values_of_the_cohort(spark, width):
    df = _ages(spark)
    out = repair.impute_hot_deck(df, "age", 11, ["cohort"], ["user_id"], bucket_width=width).collect()
    assert len(out) == df.count()
    observed = {c: {r["age"] for r in df.where(F.col("cohort") == c).collect() if r["age"] is not None}
                for c in ("old", "new")}
    for r in out:
        assert r["age"] is not None
        if r["imputed"]:
            assert r["age"] in observed[r["cohort"]]


def test_imputation_is_repeatable_and_independent_of_bucket_width(spark):
    df = _ages(spark)
    a = repair.impute_hot_deck(df, "age", 5, ["cohort"], ["user_id"], bucket_width=3).collect()
    b = repair.impute_hot_deck(df.repartition(5), "age", 5, ["cohort"], ["user_id"]).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_imputation_keeps_the_distribution(spark):
    rows = [(i, "old", None if i % 2 else [20, 30, 30, 40][i % 4]) for i in range(20_000)]
    df = spark.createDataFrame(rows, "user_id long, cohort string, age int")
    out = repair.impute_hot_deck(df, "age", 3, ["cohort"], ["user_id"]).where("imputed").collect()
    obs = Counter(r[2] for r in rows if r[2] is not None)
    imp = Counter(r["age"] for r in out)
    n_obs, n_imp = sum(obs.values()), sum(imp.values())
    for value, c in obs.items():
        assert abs(imp[value] / n_imp - c / n_obs) <= 4 / math.sqrt(n_imp) + 0.01


def test_group_without_observed_values_stays_missing(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "b", 30)], "user_id long, cohort string, age int")
    out = {r["user_id"]: r for r in repair.impute_hot_deck(df, "age", 1, ["cohort"], ["user_id"]).collect()}
    assert out[1]["age"] is None and out[1]["imputed"] is False
    assert out[2]["age"] == 30


def test_sample_exact(spark):
    df = spark.range(1000).withColumn("x", F.col("id") % 7)
    s1 = repair.sample_exact(df, 100, 42).collect()
    s2 = repair.sample_exact(df.repartition(9), 100, 42).collect()
    assert len(s1) == 100 and len({r["id"] for r in s1}) == 100
    assert sorted(map(tuple, s1)) == sorted(map(tuple, s2))
    assert repair.sample_exact(df, 5000, 42).count() == 1000


@pytest.mark.parametrize("n", [1, 10, 300, 999, 1000])
def test_sample_exact_equals_full_ordering(spark, n):
    from shelfwise.functions.draws import seeded_hash
    df = spark.range(1000).withColumn("x", F.col("id") % 7).unionByName(
        spark.range(20).withColumn("x", F.lit(3).cast("long")))
    full = (df.withColumn("_d", seeded_hash(9, F.col("id"), F.col("x")))
              .orderBy("_d", "id", "x").limit(n).drop("_d").collect())
    assert sorted(map(tuple, repair.sample_exact(df, n, 9).collect())) == sorted(map(tuple, full))


def test_extract_age_examples(spark):
    vals = ['34"', "-25", "25.0", "12", "101", "abc", "13", "100", None, "n/a", "1.0.0"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i int, age string")
    got = [r["age"] for r in repair.extract_age(df).orderBy("i").collect()]
    assert got == [34, 25, 25, None, None, None, 13, 100, None, None, None]


def test_remap_applies_once_and_is_case_sensitive(spark):
    rows = spark.createDataFrame([("a",), ("A",), ("b",), (None,)], "isbn string")
    fixes = spark.createDataFrame([("a", "b"), ("b", "c")], "old_value string, new_value string")
    got = sorted(((r["isbn"], r["was_fixed"]) for r in repair.remap_values(rows, fixes).collect()),
                 key=str)
    assert got == sorted([("b", True), ("A", False), ("c", True), (None, False)], key=str)


def test_hot_deck_job_on_odd_rows(spark, odd_dir):
    out = jobs.impute_age_hot_deck(spark, odd_dir)
    assert out.count() == jobs.extract_age(spark, odd_dir).count()
    assert out.where("imputed AND age IS NULL").count() == 0
