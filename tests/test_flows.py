"""The cleaning flows agree with the single-step jobs they are made of, the
merge is an exact inner join per cohort, and the exported file reads back."""

from __future__ import annotations

import glob
import os
import shutil
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelfwise.plans import cleaning, jobs
from shelfwise.sources.csv import write_csv_table
from shelfwise.sources.tables import SCHEMAS, read_table


@pytest.fixture(scope="module", params=["tiny_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def _bag(df, cols):
    return Counter(tuple(r) for r in df.select(*cols).collect())


def test_clean_books_is_the_composition_of_its_steps(spark, folder):
    books = cleaning.clean_books(cleaning.Sources.read(spark, folder)).cache()
    assert _bag(books, ["cohort", "author"]) == _bag(jobs.author_match_key(spark, folder), ["cohort", "author"])
    repaired = jobs.repair_years(spark, folder)
    patched = jobs.apply_year_patches(spark, folder)
    assert books.count() == repaired.count() == patched.count()
    statuses = Counter(r[0] for r in books.select("year_status").collect())
    assert statuses["patched"] == patched.where("patched").count()
    cols = ["isbn", "cohort", "year", "year_status"]
    want = _bag(repaired, cols)
    got = _bag(books.where(F.col("year_status") != "patched"), cols)
    assert all(want[k] >= n for k, n in got.items())


def test_clean_users_rows_are_complete(spark, folder):
    src = cleaning.Sources.read(spark, folder)
    users = jobs.clean_users(spark, folder)
    rows = users.collect()
    countries = {r["country"] for r in src.country_aliases.collect()}
    kept = jobs.drop_missing_rows(spark, folder).count()
    assert len(rows) <= kept
    for r in rows:
        assert r["city"] and r["state"] and r["country"] in countries
        assert r["age"] is None or 13 <= r["age"] <= 100
    observed = {c for c, in users.where("age IS NOT NULL").select("cohort").distinct().collect()}
    assert all(r["age"] is not None for r in rows if r["cohort"] in observed)


def test_merge_is_an_inner_join_within_each_cohort(spark, folder):
    c = jobs.cleaned_tables(spark, folder)
    books = Counter((r["isbn"], r["cohort"]) for r in c.books.collect())
    users = Counter((r["user_id"], r["cohort"]) for r in c.users.collect())
    expected = sum(books[(r["isbn"], r["cohort"])] * users[(r["user_id"], r["cohort"])]
                   for r in c.ratings.select("isbn", "user_id", "cohort").collect())
    assert c.merged.count() == expected
    union = jobs.union_cohorts(spark, folder)
    assert union.count() == jobs.merge_cohort(spark, folder).count()


def test_exported_predictions_read_back(spark, tiny_dir):
    back = jobs.export_predictions(spark, tiny_dir)
    assert back.columns == ["rating_id", "user_id", "isbn", "predicted_rating"]
    pred = jobs.predict_new_ratings(spark, tiny_dir).where("predicted_rating IS NOT NULL")
    assert _bag(back, back.columns) == _bag(pred, back.columns)


def test_merged_table_follows_its_input(spark, tiny_dir, tmp_path):
    copy = tmp_path / "tables"
    shutil.copytree(tiny_dir, copy)
    before = jobs.merge_cohort(spark, str(copy)).count()
    ratings = copy / "ratings_raw.parquet"
    old = ratings.stat()
    half = pq.read_table(ratings).slice(0, pq.read_metadata(ratings).num_rows // 2)
    os.chmod(ratings, 0o644)
    pq.write_table(half, ratings)
    # The same size and time as before must not pass for the same data.
    with open(ratings, "r+b") as f:
        assert f.seek(0, 2) <= old.st_size
    os.utime(ratings, ns=(old.st_atime_ns, old.st_mtime_ns))
    spark.catalog.refreshByPath(str(ratings))
    assert jobs.merge_cohort(spark, str(copy)).count() < before


def test_cleaning_reads_csv_feeds(spark, tiny_dir, tmp_path):
    for path in glob.glob(os.path.join(tiny_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        if name in SCHEMAS:
            write_csv_table(read_table(spark, tiny_dir, name), str(tmp_path / f"{name}.csv"))
    for job in (jobs.clean_books, jobs.clean_users, jobs.clean_ratings):
        want = job(spark, tiny_dir)
        assert _bag(job(spark, str(tmp_path)), want.columns) == _bag(want, want.columns)


def test_quality_report_by_cohort_adds_up(spark, tiny_dir):
    total = {(r["table"], r["check"], r["stage"]): r["n"] for r in jobs.data_quality_report(spark, tiny_dir).collect()}
    split = Counter()
    for r in jobs.data_quality_report_by_cohort(spark, tiny_dir).collect():
        assert r["cohort"] in ("old", "new")
        split[(r["table"], r["check"], r["stage"])] += r["n"]
    assert {k: v for k, v in total.items() if k[1] != "missing_cohort"} == dict(split)
    assert total[("ratings", "rows", "raw")] == spark.read.parquet(f"{tiny_dir}/ratings_raw.parquet").count()
