"""The search for the best matches, against all pairs of made-up titles."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import features, matches, similarity


@pytest.mark.parametrize("cell", [10, 100_000])
def test_only_the_best_matches_leave_the_search(spark, monkeypatch, cell):
    for name in ("ASKED", "OFFERED", "FEW"):
        monkeypatch.setattr(matches, name, cell)
    draw = random.Random(5)
    # Made up for the test: every title holds the word "sky", so that all pairs share a term.
    titles = sorted({" ".join(["sky", *draw.choices([f"w{i}" for i in range(25)], k=draw.randint(0, 4))]) for _ in range(90)})
    docs = spark.createDataFrame([(t, t, 1) for t in titles], "isbn string, title string, m long")
    vectors = features.title_vectors(docs).localCheckpoint()
    whole = matches.whole_vectors(vectors)
    found = matches.best_matches(whole, whole, [], F.struct("title"), F.struct("title"), 3).select(
        "target.title", F.col("found.title").alias("found"), "score").collect()
    weights = {t: {} for t in titles}
    for title, term, weight in vectors.collect():
        weights[title][term] = weight
    cells = -(-len(titles) // cell)
    assert len(found) <= 3 * len(titles) * cells and (cells > 1 or len(found) == 3 * len(titles))
    for title in titles:
        dots = [(-round(sum(w * weights[other].get(term, 0.0) for term, w in weights[title].items()), 9), other) for other in titles]
        got = sorted((-round(r["score"], 9), r["found"]) for r in found if r["title"] == title)
        assert got[:3] == sorted(dots)[:3]


def test_large_searches_move_few_rows(spark, monkeypatch):
    monkeypatch.setattr(matches, "FEW", 10)
    asked, offered = spark.range(400).withColumn("reader", F.lit(1)), spark.range(1600).withColumn("reader", F.lit(1))
    for keys in (["reader"], []):
        rows, columns = matches.grid(asked, offered, keys).select("_rows", "_columns").first()
        assert rows * columns >= 32 and 1600 * rows + 400 * columns <= 5 * (400 + 1600)


def test_only_the_largest_searches_are_split(spark, monkeypatch):
    monkeypatch.setattr(matches, "FEW", 1)
    titles = spark.range(6400).select(F.when(F.col("id") < 400, 0).otherwise(F.col("id") % 150 + 1).alias("reader"))
    cells = {r["reader"]: r["_rows"] * r["_columns"] for r in matches.grid(titles, titles, ["reader"]).collect()}
    assert cells.pop(0) > 1 and len(cells) == 150 and set(cells.values()) == {1}


def test_book_pairs_are_not_moved_once_found(spark):
    docs = spark.createDataFrame([("1", "blue sky", 1), ("2", "sky", 1)], "isbn string, title string, m long")
    pairs = similarity.book_pairs(docs, docs, features.title_vectors(docs))
    above, found, _ = pairs._jdf.queryExecution().executedPlan().toString().partition("MapInArrow")
    assert found and "Exchange" not in above and pairs.count() == 4


def test_pairs_of_an_active_reader_are_dealt_over_many_cells(spark, monkeypatch):
    monkeypatch.setattr(matches, "EVERY", 10)
    asked, offered = spark.range(300).withColumn("reader", F.lit(1)), spark.range(500).withColumn("reader", F.lit(1))
    left, right = matches.sides(asked, offered, ["reader"], F.struct("id"), F.struct("id"), every=True)
    pairs = left.select("cell", F.col("id").alias("a")).join(right.select("cell", F.col("id").alias("b")), "cell")
    assert pairs.select("a", "b").distinct().count() == pairs.count() == 300 * 500
    assert pairs.groupBy("cell").count().agg(F.max("count")).first()[0] < 10 * 10 * 10
