"""Predictions from title similarity, checked against the plain-Python rules."""

from __future__ import annotations

import math

import pytest

from shelfwise.operators import matches, recommend
from shelfwise.plans import jobs, recommendation

import brute

COLS = "rating_id long, user_id long, isbn string, title string, rating int"

# Made-up rating rows for the test: repeated documents, a title with no
# term ("a"), missing and empty titles, a book whose ratings are all missing,
# a reader who rated the same book twice, and a reader with no history.
HISTORY = [
    (1, 10, "111", "great cat", 8), (2, 10, "111", "great cat", 6), (3, 10, "222", "dog day", 3),
    (4, 10, "333", "a", 5), (5, 11, "111", "great cat", 10), (6, 11, "444", None, 7),
    (7, 12, "555", "cat tale", None), (8, 12, "222", "dog day", 0), (9, 13, "666", "", 4),
    (10, 10, "777", "day of the dog", 9), (11, 12, "111", "great cat", 2),
]
TARGETS = [
    (100, 10, "900", "great cat", 7), (101, 10, "901", "dog", 5), (102, 10, "902", "zebra", 4),
    (103, 11, "903", "cat", None), (104, 12, "904", "cat", 9), (105, 14, "905", "cat", 1),
    (106, 10, "906", "b", 2), (107, 10, "900", "great cat", 7), (108, 10, "907", None, 3),
    (109, 13, "908", "anything", 6),
]


def _rows(tuples):
    keys = ["rating_id", "user_id", "isbn", "title", "rating"]
    return [dict(zip(keys, t)) for t in tuples]


def _compare(got_rows, want_rows):
    key = lambda r: (r["rating_id"], r["isbn"])
    got = sorted((r.asDict() for r in got_rows), key=key)
    want = sorted(want_rows, key=key)
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert g["branch"] == w["branch"], (g, w)
        if w["predicted_rating"] is None:
            assert g["predicted_rating"] is None, (g, w)
        else:
            assert math.isclose(g["predicted_rating"], w["predicted_rating"], abs_tol=1e-9), (g, w)


@pytest.mark.parametrize("metric,unit,distinct", [
    ("cosine", "row", False), ("cosine", "row", True), ("cosine", "item", True),
    ("euclidean", "row", False),
])
def test_predictions_match_rules_on_built_rows(spark, metric, unit, distinct):
    hist = spark.createDataFrame(HISTORY, COLS)
    tgt = spark.createDataFrame(TARGETS, COLS)
    inp = recommend.Inputs(targets=tgt, history=hist,
                           corpus=hist.select("isbn", "title").unionByName(tgt.select("isbn", "title")))
    got = recommend.predict_ratings(inp, metric=metric, unit=unit, distinct=distinct).collect()
    h, t = _rows(HISTORY), _rows(TARGETS)
    want = brute.predict(t, h, h + t, metric=metric, unit=unit, distinct=distinct)
    _compare(got, want)


def test_branches_on_built_rows(spark):
    hist = spark.createDataFrame(HISTORY, COLS)
    tgt = spark.createDataFrame(TARGETS, COLS)
    inp = recommend.Inputs(targets=tgt, history=hist,
                           corpus=hist.select("isbn", "title").unionByName(tgt.select("isbn", "title")))
    got = {r["rating_id"]: r for r in recommend.predict_ratings(inp).collect()}
    assert got[100]["branch"] == "exact" and got[100]["predicted_rating"] == 8.0
    assert got[102]["branch"] == "no_overlap" and got[102]["predicted_rating"] is None
    assert got[105]["branch"] == "no_history"
    assert got[109]["branch"] == "no_history"
    assert 108 not in got


@pytest.fixture(scope="module")
def tiny_merged(spark, tiny_dir):
    return jobs.merged_table(spark, tiny_dir)


@pytest.mark.parametrize("metric,distinct", [("cosine", False), ("cosine", True), ("euclidean", False)])
def test_predictions_match_rules_on_tables(spark, tiny_merged, metric, distinct):
    merged = tiny_merged
    inp = recommendation.inputs_from_merged(merged)
    got = recommend.predict_ratings(inp, metric=metric, distinct=distinct).collect()
    rows = [r.asDict() for r in merged.collect()]
    old = [r for r in rows if r["cohort"] == "old"]
    new = [r for r in rows if r["cohort"] == "new"]
    want = brute.predict(new, old, rows, metric=metric, distinct=distinct)
    _compare(got, want)


def test_prediction_does_not_depend_on_partitioning(spark):
    hist = spark.createDataFrame(HISTORY, COLS)
    tgt = spark.createDataFrame(TARGETS, COLS)
    corpus = hist.select("isbn", "title").unionByName(tgt.select("isbn", "title"))
    a = recommend.predict_ratings(recommend.Inputs(tgt, hist, corpus)).collect()
    b = recommend.predict_ratings(recommend.Inputs(tgt.repartition(7), hist.repartition(5),
                                                   corpus.repartition(3))).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_sampled_predictions_match_rules(spark, tiny_merged):
    inp = recommendation.sampled_inputs(tiny_merged, seed=7, n_old=300, n_new=60)
    targets = [r.asDict() for r in inp.targets.collect()]
    corpus = [r.asDict() for r in inp.corpus.collect()]
    pool = {r["isbn"] for r in inp.pool.collect()}
    history = [r.asDict() for r in inp.history.collect()]
    assert len(targets) <= 60 and len(pool) > 0
    got = recommend.predict_ratings(inp).collect()
    want = brute.predict(targets, history, corpus, pool=pool)
    _compare(got, want)


def test_recommend_from_cohort_tables(spark, tiny_merged):
    old = tiny_merged.where("cohort = 'old'")
    new = tiny_merged.where("cohort = 'new'")
    full = recommendation.recommend_from_cohorts(old, new).collect()
    direct = recommend.predict_ratings(recommendation.inputs_from_merged(tiny_merged)).collect()
    assert sorted(map(tuple, full), key=str) == sorted(map(tuple, direct), key=str)
    sampled = recommendation.recommend_from_cohorts(old, new, n_old=200, n_new=30, seed=3).collect()
    assert len(sampled) <= 30


def test_only_the_history_of_readers_with_targets_is_kept(spark):
    hist, tgt = spark.createDataFrame(HISTORY, COLS), spark.createDataFrame(TARGETS[:3], COLS)
    inp = recommend.Inputs(targets=tgt, history=hist, corpus=hist.select("isbn", "title"))
    means = {(r["user_id"], r["isbn"]): r["mean"] for r in recommend.prepare(inp).history.collect()}
    # A book's mean counts the ratings of all readers.
    assert {user for user, _ in means} == {10} and means[10, "111"] == 6.5


def _built_inputs(spark):
    hist, tgt = spark.createDataFrame(HISTORY, COLS), spark.createDataFrame(TARGETS, COLS)
    return recommend.Inputs(targets=tgt, history=hist, corpus=hist.select("isbn", "title").unionByName(tgt.select("isbn", "title")))


@pytest.mark.parametrize("side", [1, 4_000])
def test_euclidean_pairs_match_rules_and_are_not_moved(spark, monkeypatch, side):
    monkeypatch.setattr(matches, "EVERY", side)
    # One more title of a rated book and of a target: the most similar titles count.
    monkeypatch.setitem(globals(), "HISTORY", [*HISTORY, (1, 10, "111", "dog tale", 8)])
    monkeypatch.setitem(globals(), "TARGETS", [*TARGETS, (101, 10, "901", "tale", 5)])
    pairs = recommend.euclidean_pairs(_built_inputs(spark))
    above, found, _ = pairs._jdf.queryExecution().executedPlan().toString().partition("MapInArrow")
    assert found and "Exchange" not in above
    h, t = _rows(HISTORY), _rows(TARGETS)
    vec, want = brute.vectors(h + t), {}
    for target in brute.titled(t):
        for isbn in {r["isbn"] for r in h if r["user_id"] == target["user_id"]}:
            near = [brute.euclid(vec[target["title"]], vec[r["title"]]) for r in brute.titled(h + t) if r["isbn"] == isbn]
            key = target["rating_id"], isbn
            want[key] = max([*near, want.get(key) or 0.0]) if near else None
    got = {(r["rating_id"], r["candidate_isbn"]): r["similarity"] for r in pairs.collect()}
    assert pairs.count() == len(got) and got == {k: v and pytest.approx(v, abs=1e-8) for k, v in want.items()}


def test_history_candidates_are_paired_last(spark):
    plan = recommend.history_candidates(_built_inputs(spark))._jdf.queryExecution().optimizedPlan().toString()
    last_join = next(line for line in plan.splitlines() if "Join" in line)
    assert "user_id" in last_join
