"""Profiles and audits on built rows with edge values."""

from __future__ import annotations

import random
from collections import Counter

from shelfwise.operators import frequent, quality


def test_histogram_bins_are_half_open_except_the_last(spark):
    df = spark.createDataFrame([(a,) for a in [13, 19, 20, 99, 100, 100, None, 12, 101]], "age int")
    got = {(r["lo"], r["hi"]): r["n"] for r in quality.histogram(df, "age", [13, 20, 100]).collect()}
    assert got == {(13, 20): 2, (20, 100): 4}


def test_null_profile_counts_tokens_as_missing(spark):
    # Made-up rows: null tokens, a token with a leading space, and a NULL number.
    df = spark.createDataFrame([("n/a", 1), (" n/a", None), ("x", 3), (None, 4)], "t string, v int")
    got = {r["column"]: r for r in quality.null_profile(df).collect()}
    assert (got["t"]["n_present"], got["t"]["n_missing"]) == (2, 2)
    assert (got["v"]["n_present"], got["v"]["n_missing"]) == (3, 1)
    assert got["t"]["total_missing"] == got["v"]["total_missing"] == 3


def test_isbn_audit_flags_lower_case_x_and_missing(spark):
    df = spark.createDataFrame([("123456789X",), ("123456789x",), ("9781234567897",), (None,),
                                ("12345 6789",), ("B00ABCDEFG",)], "isbn string")
    got = sorted((r["isbn"] or "", r["n_chars"]) for r in quality.audit_isbn_format(df, "t").collect())
    assert got == sorted([("123456789x", 10), ("", None), ("12345 6789", 10), ("B00ABCDEFG", 10)])


def test_high_predictions_round_and_order(spark):
    from shelfwise.operators import evaluate
    rows = [(1, 1, "a", 9, 8.0), (2, 1, "b", None, 8.0), (3, 2, "c", 10, 8.0), (4, 2, "d", 3, 7.9999999999),
            (5, 3, "e", 7, 7.99), (6, 3, "f", 5, 9.5), (6, 3, "f", 5, 9.5)]
    pred = spark.createDataFrame(rows, "rating_id long, user_id long, isbn string, rating int, predicted_rating double")
    got = [(r["rating_id"], r["position"]) for r in evaluate.high_predictions(pred).orderBy("position").collect()]
    assert got == [(6, 1), (6, 2), (3, 3), (1, 4), (2, 5), (4, 6)]
    top = [(r["isbn"], r["n_high"], r["rank"]) for r in evaluate.top_recommended_books(pred).orderBy("rank").collect()]
    assert top == [("f", 2, 1), ("a", 1, 2), ("b", 1, 3), ("c", 1, 4), ("d", 1, 5)]


def test_no_frequent_value_is_lost(spark):
    # Made-up values: one just frequent, one just not, many rare ones, spread over all tasks.
    rows = [("often",)] * 20 + [("seldom",)] * 19 + [(None,)] * 161 + [(f"v{i}",) for i in range(1800)]
    random.Random(3).shuffle(rows)
    found = frequent.frequent_values(spark.createDataFrame(rows, "value string").repartition(13))
    assert {tuple(r) for r in found.collect()} == {("value", "often", 20, 0.01), ("value", None, 161, 0.0805)}
    assert frequent.frequent_values(spark.createDataFrame([], "value string")).count() == 0


def test_trimmed_counters_keep_what_is_frequent():
    assert frequent.trimmed(Counter("aaaabbbccd"), 2) == Counter({"a": 2, "b": 1})
