"""TF-IDF vectors, similarity pairs, candidates, neighbours and reports,
checked against plain-Python versions on the smallest table folder."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import evaluate, features, recommend, similarity
from shelfwise.plans import jobs, recommendation

import brute


@pytest.fixture(scope="module")
def merged(spark, tiny_dir):
    return jobs.merged_table(spark, tiny_dir)


@pytest.fixture(scope="module")
def rows(merged):
    return [r.asDict() for r in merged.collect()]


@pytest.mark.parametrize("unit", ["row", "item"])
def test_tfidf_weights(merged, rows, unit):
    got = features.title_tfidf(merged, unit).collect()
    vec = brute.vectors(rows, unit)
    docs = defaultdict(int)
    for r in brute.titled(rows):
        docs[(r["isbn"], r["title"])] += 1
    want = {(i, t, term): w for (i, t) in docs for term, w in vec[t].items()}
    assert len(got) == len(want)
    norms = defaultdict(float)
    for g in got:
        assert math.isclose(g["weight"], want[(g["isbn"], g["title"], g["term"])], abs_tol=1e-9)
        norms[(g["isbn"], g["title"])] += g["weight"] ** 2
        if unit == "row":
            assert g["m"] == docs[(g["isbn"], g["title"])]
    assert all(math.isclose(n, 1.0, abs_tol=1e-9) for n in norms.values())


def test_cosine_pairs_and_top_k(merged, rows):
    new_docs = features.documents(merged.where(F.col("cohort") == "new")).select("isbn", "title")
    old_docs = features.documents(merged.where(F.col("cohort") == "old")).select("isbn", "title")
    docs = features.documents(merged)
    pairs = similarity.book_pairs(new_docs, old_docs, features.title_vectors(docs))
    got = {(r[0], r[1], r[2], r[3]): r[4] for r in pairs.collect()}
    vec = brute.vectors(rows)
    nd = {(r["isbn"], r["title"]) for r in brute.titled(rows) if r["cohort"] == "new"}
    od = {(r["isbn"], r["title"]) for r in brute.titled(rows) if r["cohort"] == "old"}
    want = {}
    for ni, nt in nd:
        for oi, ot in od:
            if set(vec[nt]) & set(vec[ot]):
                want[(ni, nt, oi, ot)] = brute.cosine(vec[nt], vec[ot])
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], min(v, 1.0), abs_tol=1e-9)
        assert 0 < got[k] <= 1
    by_distance = {(ni, nt, oi, ot): brute.euclid(vec[nt], vec[ot]) for ni, nt in nd for oi, ot in od}
    for metric, scores in (("cosine", want), ("euclidean", by_distance)):
        top = similarity.top_k_books(new_docs, old_docs, features.title_vectors(docs), 3, metric).collect()
        best = defaultdict(dict)
        for (ni, _, oi, _), v in scores.items():
            best[ni][oi] = max(best[ni].get(oi, 0.0), brute.round9(v))
        expect = set()
        for ni, olds in best.items():
            ranked = sorted(olds.items(), key=lambda kv: (-kv[1], kv[0]))[:3]
            expect |= {(ni, oi, s, rank + 1) for rank, (oi, s) in enumerate(ranked)}
        assert {tuple(r) for r in top} == expect


def _inputs(merged):
    return recommendation.inputs_from_merged(merged)


def test_history_candidates(merged, rows):
    got = {(r["rating_id"], r["candidate_isbn"]): r["m"]
           for r in recommend.history_candidates(_inputs(merged)).collect()}
    old = [r for r in rows if r["cohort"] == "old"]
    rated = defaultdict(set)
    for r in old:
        rated[r["user_id"]].add(r["isbn"])
    m = defaultdict(int)
    for r in brute.titled(rows):
        m[r["isbn"]] += 1
    want = {}
    for t in brute.titled([r for r in rows if r["cohort"] == "new"]):
        for isbn in rated[t["user_id"]]:
            want[(t["rating_id"], isbn)] = m[isbn]
    assert got == want


def test_top_k_neighbours_and_exact_matches(merged, rows):
    inp = _inputs(merged)
    places = recommend.top_k_neighbours(inp, 3).collect()
    old = [r for r in rows if r["cohort"] == "old"]
    vec = brute.vectors(rows)
    rated = defaultdict(set)
    for r in old:
        rated[r["user_id"]].add(r["isbn"])
    docs = [(r["isbn"], r["title"]) for r in brute.titled(rows)]
    want = {}
    for t in brute.titled([r for r in rows if r["cohort"] == "new"]):
        cands = sorted(((brute.round9(brute.cosine(vec[t["title"]], vec[title])), isbn)
                        for isbn, title in docs if isbn in rated[t["user_id"]]),
                       key=lambda c: (-c[0], c[1]))
        for p, (s, isbn) in enumerate(cands[:3]):
            want[(t["rating_id"], t["title"], p + 1)] = (isbn, s)
    got = {(r["rating_id"], r["title"], r["place"]): (r["candidate_isbn"], r["similarity"]) for r in places}
    assert set(got) == set(want)
    for k in want:
        assert got[k][0] == want[k][0] and math.isclose(got[k][1], want[k][1], abs_tol=1e-9)
    exact = recommend.exact_matches(inp).collect()
    for e in exact:
        assert want[(e["rating_id"], next(r["title"] for r in rows if r["rating_id"] == e["rating_id"]
                                          and r["cohort"] == "new"), 1)][1] == 1.0


def test_reports_from_predictions(spark, merged, rows):
    pred = recommend.predict_ratings(_inputs(merged)).cache()
    p = [r.asDict() for r in pred.collect()]
    scored = [r for r in p if r["rating"] is not None and r["predicted_rating"] is not None]
    mae = evaluate.mean_absolute_error(pred).first()
    assert mae["n_total"] == len(p) and mae["n_scored"] == len(scored)
    if scored:
        assert math.isclose(mae["mae"], sum(abs(r["rating"] - r["predicted_rating"]) for r in scored)
                            / len(scored), abs_tol=1e-9)
    cal = {r["rating"]: r for r in evaluate.calibration_table(pred).collect()}
    by = defaultdict(list)
    for r in scored:
        by[r["rating"]].append(r["predicted_rating"])
    assert set(cal) == set(by)
    means = {k: sum(v) / len(v) for k, v in by.items()}
    for k, r in cal.items():
        assert math.isclose(r["mean_predicted"], means[k], abs_tol=1e-9)
        assert math.isclose(r["mean_of_means"], sum(means.values()) / len(means), abs_tol=1e-9)
    high = [r for r in p if r["predicted_rating"] is not None and brute.round9(r["predicted_rating"]) >= 8]
    top = evaluate.top_recommended_books(pred).collect()
    counts = defaultdict(int)
    for r in high:
        counts[r["isbn"]] += 1
    ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
    assert [(r["isbn"], r["n_high"], r["rank"]) for r in sorted(top, key=lambda r: r["rank"])] == \
        [(i, n, k + 1) for k, (i, n) in enumerate(ranked)]
    hp = evaluate.high_predictions(pred).orderBy("position").collect()
    assert len(hp) == len(high)
    keys = [(-r["predicted_rating"], r["rating"] is None, -(r["rating"] or 0), r["rating_id"], r["isbn"])
            for r in hp]
    assert keys == sorted(keys)
    assert [r["position"] for r in hp] == list(range(1, len(hp) + 1))


def test_calibration_example(spark):
    pred = spark.createDataFrame([(7, 8.0), (7, 9.0), (9, 7.0), (None, 3.0), (5, None)],
                                 "rating int, predicted_rating double")
    cal = {r["rating"]: r for r in evaluate.calibration_table(pred).collect()}
    assert set(cal) == {7, 9}
    assert cal[7]["mean_predicted"] == 8.5 and cal[9]["mean_predicted"] == 7.0
    assert cal[7]["mean_of_means"] == 7.75


def test_history_activity_distribution(spark, tiny_dir, rows):
    got = {(r["scope"], r["n_ratings"]): r["n_users"]
           for r in jobs.history_activity_distribution(spark, tiny_dir).collect()}
    per_user = defaultdict(int)
    for r in rows:
        if r["cohort"] == "old":
            per_user[r["user_id"]] += 1
    want = defaultdict(int)
    for n in per_user.values():
        want[("full", n)] += 1
    want[("full", 0)] = 0
    assert {k: v for k, v in got.items() if k[0] == "full"} == dict(want)
    sample_rows = sum(k[1] * v for k, v in got.items() if k[0] == "sample")
    titled_old = sum(1 for r in brute.titled(rows) if r["cohort"] == "old")
    old_rows = sum(1 for r in rows if r["cohort"] == "old")
    if old_rows <= 5000:
        assert sample_rows == titled_old
    else:
        assert sample_rows <= 5000
    assert got[("sample", 0)] == 0
