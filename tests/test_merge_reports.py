"""Reconciliation, works and method comparison on made-up rows and on the smallest tables."""

from __future__ import annotations

from shelfwise.operators import editions, evaluate
from shelfwise.plans import cleaning, jobs


def test_reconcile_merge_gives_each_reason(spark):
    ratings = spark.createDataFrame([(i, "old", u, b) for i, (u, b) in enumerate(
        [(1, "a"), (1, "x"), (8, "a"), (9, "a"), (1, "b"), (2, "a")])], "rating_id long, cohort string, user_id long, isbn string")
    books = spark.createDataFrame([("a", "old"), ("b", "old"), ("b", "old"), ("x", "new")], "isbn string, cohort string")
    users = spark.createDataFrame([(1, "old"), (2, "old"), (2, "old")], "user_id long, cohort string")
    raw = spark.createDataFrame([(1, "old"), (2, "old"), (2, "old"), (9, "old"), (8, "new")], "user_id long, cohort string")
    found = {r["rating_id"]: (r["n_merged"], r["reason"]) for r in cleaning.reconcile_merge(ratings, books, users, raw).collect()}
    assert found == {1: (0, "book_not_listed"), 2: (0, "reader_unknown"), 3: (0, "reader_dropped"),
                     4: (2, "repeated"), 5: (2, "repeated")}


def test_reconciled_rows_add_up(spark, tiny_dir):
    c = jobs.cleaned_tables(spark, tiny_dir)
    raw = spark.read.parquet(f"{tiny_dir}/users_raw.parquet")
    rows = cleaning.reconcile_merge(c.ratings, c.books, c.users, raw).collect()
    assert sum(r["n_merged"] - 1 for r in rows) == c.merged.count() - c.ratings.count()


def test_merged_ratings_are_never_sorted(spark, tiny_dir, tmp_path):
    c = jobs.cleaned_tables(spark, tiny_dir)
    least = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for large tables
    try:
        raw = spark.read.parquet(f"{tiny_dir}/users_raw.parquet")
        for df in (cleaning.merge_cohort(c.ratings, c.books, c.users), cleaning.reconcile_merge(c.ratings, c.books, c.users, raw)):
            plan = df._jdf.queryExecution().executedPlan().toString()
            assert "ShuffledHashJoin" in plan and "Sort" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", least)
    written = cleaning.write_merged(c.ratings, c.books, c.users, str(tmp_path / "merged"))
    assert written.exceptAll(c.merged).isEmpty() and written.count() == c.merged.count() > 0


def test_editions_are_linked_in_chains(spark):
    books = spark.createDataFrame([
        ("4", "t", "a"), ("3", "t", "a"), ("3", "u", "a"), ("2", "u", "a"), ("1", "u", "b"), ("9", None, "a"),
        ("8", None, "a"), ("4", "t", "a")], "isbn string, title string, author string")
    assert {tuple(r) for r in editions.link_editions(books).collect()} == {
        ("4", "2", 3), ("3", "2", 3), ("2", "2", 3), ("1", "1", 1), ("9", "9", 1), ("8", "8", 1)}


def test_methods_are_compared_on_common_targets(spark):
    schema = "rating_id long, user_id long, isbn string, title string, rating int, predicted_rating double"
    rows = [(1, 1, "a", "t", 8, 6.0), (1, 1, "a", "t", 8, 6.0), (2, 1, "b", "u", 4, None), (3, 2, "a", "t", None, 5.0)]
    cosine = spark.createDataFrame(rows, schema)
    other = spark.createDataFrame([r[:5] + (7.0,) for r in rows], schema)
    history = spark.createDataFrame([(1, 5), (1, 7), (1, None)], "user_id long, rating int")
    got = [tuple(r) for r in evaluate.compare_methods({"cosine": cosine, "euclidean": other}, history).collect()]
    assert got == [("cosine", 2, 2.0, 2, 2.0), ("euclidean", 3, 5 / 3, 2, 1.0), ("reader_mean", 3, 2.0, 2, 2.0)]
