"""Repairs and audits row by row, on made-up rows with the expected outcome."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import activity, enrich, names, quality, repair
from shelfwise.plans import cleaning
from shelfwise.sources.catalog import flatten_catalog_responses, latest_replies
from shelfwise.sources.tables import RATINGS_RAW

T0 = dt.datetime(2024, 1, 1)
REPLIES = [
    ("date", 200, '{"book": {"date_published": "1999-05-01", "title_long": "Long", "title": "Short", "publisher": "P"}}'),
    ("none", 200, '{"book": {"title": "Short", "authors": ["Ann B. Lee"]}}'),
    ("empty", 200, '{"book": {"date_published": "", "title_long": "", "publisher": ""}}'),
    ("text", 200, '{"book": {"date_published": "May 1999", "authors": ["Lee"]}}'),
    ("lost", 404, '{"error": "not found"}'),
    ("quotes", 200, "{'book': {'date_published': '1999'}}"),
    ("more", 200, '{"book": {"date_published": "1999"}}<html>'),
]


@pytest.fixture(scope="module")
def latest(spark):
    rows = [(*r, T0) for r in REPLIES]
    df = spark.createDataFrame(rows, "isbn string, status int, body string, fetched_at timestamp")
    return latest_replies(flatten_catalog_responses(df))


def _column(df, *columns):
    rows = sorted(df.collect(), key=lambda r: r["i"])
    return [r[columns[0]] if len(columns) == 1 else tuple(r[c] for c in columns) for r in rows]


def _books(spark, rows, column):
    return spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"i int, isbn string, {column} string")


def test_every_year_repair_outcome(spark, latest):
    books = _books(spark, [("date", "0"), ("date", " 1850"), ("none", "2030"), ("empty", "0"), ("text", "0"),
                           ("lost", "0"), ("nobody", "0"), ("date", None), ("date", "unknown"),
                           ("date", "20240000000"), ("quotes", "0"), ("more", "0")], "year")
    assert _column(enrich.repair_years(books, latest), "year", "year_status") == [
        (1999, "repaired"), (1850, "ok"), (None, "no_date"), (None, "empty_date"), (None, "bad_date"),
        (None, "lookup_failed"), (None, "lookup_failed"), (None, "non_integer"), (None, "non_integer"),
        (1999, "repaired"), (None, "lookup_failed"), (None, "lookup_failed")]


def test_titles_and_publishers_are_filled(spark, latest):
    rows = [("date", None), ("date", "Mine"), ("none", ""), ("empty", None), ("lost", None)]
    assert _column(enrich.fill_titles(_books(spark, rows, "title"), latest), "title", "filled") == [
        ("Long", True), ("Mine", False), ("Short", True), (None, False), (None, False)]
    assert _column(enrich.fill_publishers(_books(spark, rows, "publisher"), latest), "publisher") == [
        "P", "Mine", "Unknown", "Unknown", None]


def test_one_word_authors_are_completed(spark, latest):
    rows = [("none", "lee"), ("none", "ann lee"), ("text", "lee"), ("lost", "lee"), ("none", None)]
    assert _column(enrich.complete_authors(_books(spark, rows, "author"), latest), "author") == [
        "ann b lee", "ann lee", "lee", "lee", None]


def test_patches_overwrite_years(spark):
    books = spark.createDataFrame([(0, "a", 1990), (1, "b", None), (2, None, 1)], "i int, isbn string, year int")
    patches = spark.createDataFrame([("b", 2001), ("c", 2002)], "isbn string, year int")
    assert _column(repair.apply_patches(books, patches, "isbn", ["year"]), "year", "patched") == [
        (1990, False), (2001, True), (1, False)]


def test_country_aliases(spark):
    aliases = spark.createDataFrame([
        ("usa", False, "usa", None), ("u k", False, "united kingdom", None), ("king", True, "monarchy", 5),
        ("united k", True, "united kingdom", 2), ("united", True, "usa", 2), ("u k", True, "wrong", 1)],
        "alias string, is_regex boolean, country string, priority int")
    texts = ["usa", "u k", "the united kingdom", "a king", "far away", None, ""]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, country string")
    assert _column(names.standardize_countries(df, "country", aliases), "country") == [
        "usa", "united kingdom", "usa", "monarchy", None, None, None]


def test_rating_audits(spark):
    texts = ["7", " 8", "11", "-1", "99999999999", "7.5", None, "", "0"]
    df = spark.createDataFrame([(i, 1, "0000000001", t, "old", T0, T0) for i, t in enumerate(texts)], RATINGS_RAW)
    fixes = spark.createDataFrame([("0000000001", "0000000002")], "old_value string, new_value string")
    rows = sorted(cleaning.clean_ratings(df, fixes).collect(), key=lambda r: r["rating_id"])
    assert [r["rating_in_range"] for r in rows] == [True, True, False, False, False, True, True, True, True]
    assert [r["rating_is_integer"] for r in rows] == [True] * 5 + [False] * 3 + [True]
    assert [r["rating"] for r in rows] == [7, 8, 11, -1, None, None, None, None, 0]
    assert {r["isbn"] for r in rows} == {"0000000002"}
    assert sorted(map(tuple, quality.audit_range(df, "rating_id", "rating").collect())) == [(2, 11), (3, -1), (4, None)]


def test_year_classes(spark):
    years = ["1999", "0", "1850", "2030", "20240000000", None, "x", " 2001"]
    df = spark.createDataFrame([(y,) for y in years], "year string")
    assert {r["class"]: r["n"] for r in quality.year_error_counts(df).collect()} == {
        "non_integer": 2, "zero": 1, "early": 1, "future": 2, "valid": 2, "total": 8}


def test_activity(spark):
    ratings = spark.createDataFrame([(1, "a", 4, "old"), (1, "b", None, "old"), (2, "a", 8, "old"), (3, "a", 1, "new")],
                                    "user_id long, isbn string, rating int, cohort string")
    got = {tuple(r) for r in activity.activity_distribution(ratings).collect()}
    assert got == {("old", 0, 0), ("old", 1, 1), ("old", 2, 1), ("new", 0, 0), ("new", 1, 1)}
    books = spark.createDataFrame([("a", "old"), ("c", "old")], "isbn string, cohort string")
    found = activity.rating_vs_popularity(ratings, books).select("cohort", "isbn", "n_ratings", "n_scored", "mean_rating")
    assert {tuple(r) for r in found.where(F.col("n_ratings") > 0).collect()} == {("old", "a", 2, 2, 6.0)}
