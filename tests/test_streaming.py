"""The ratings stream survives restarts without loss or repeats, and the
catalog table gives the same result for any batch split or replay."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from shelfwise.sources.tables import RATINGS_RAW
from shelfwise.streaming.catalog_upsert import read_catalog_table, upsert_replies
from shelfwise.streaming.ratings_ingest import ingest_ratings, read_ratings_table

T0 = dt.datetime(2024, 1, 1)


def _t(minutes):
    return T0 + dt.timedelta(minutes=minutes)


# Made-up rating events: rating 2 re-delivers rating 1, rating 5 re-delivers
# rating 4 in a later file, rating 7 has the same key as 6 but an earlier
# loaded_at and arrives in a later file, and one event has a missing score.
EVENTS = [
    [(1, 10, "111", "7", "old", _t(0), _t(1)), (2, 10, "111", "7", "old", _t(0), _t(5)),
     (3, 11, "bad", " 8", "new", _t(2), _t(3))],
    [(4, 12, "222", None, "old", _t(4), _t(6)), (6, 13, "333", "n/a", "new", _t(7), _t(9))],
    [(5, 12, "222", None, "old", _t(4), _t(8)), (7, 13, "333", "n/a", "new", _t(7), _t(8)),
     (8, 14, "444", "11", "old", _t(9), _t(10))],
]


def test_ratings_stream_restarts_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="stream-test-")
    src, table, ckpt = (os.path.join(base, d) for d in ("src", "table", "ckpt"))
    fixes = spark.createDataFrame([("bad", "0000000001")], "old_value string, new_value string")
    for rows in EVENTS:
        spark.createDataFrame(rows, RATINGS_RAW).coalesce(1).write.mode("append").parquet(src)
        ingest_ratings(spark, src, fixes, table, ckpt)
    ingest_ratings(spark, src, fixes, table, ckpt)
    got = {r["rating_id"]: r for r in read_ratings_table(spark, table).collect()}
    assert sorted(got) == [1, 3, 4, 7, 8]
    assert got[3]["isbn"] == "0000000001" and got[3]["rating"] == 8
    assert got[4]["rating"] is None and got[7]["rating"] is None and got[8]["rating"] == 11


def test_one_file_and_a_folder_of_files_give_the_same_ratings(spark, tmp_path):
    fixes = spark.createDataFrame([], "old_value string, new_value string")
    every = spark.createDataFrame([r for rows in EVENTS for r in rows], RATINGS_RAW)
    folder, one = str(tmp_path / "many" / "ratings.parquet"), str(tmp_path / "one" / "ratings.parquet")
    every.repartition(3).write.parquet(folder)
    os.makedirs(tmp_path / "one")
    every.toPandas().to_parquet(one, coerce_timestamps="us")
    found = []
    for name, source in (("a", folder), ("b", one)):
        table = str(tmp_path / name)
        ingest_ratings(spark, source, fixes, table, table + "-checkpoint")
        found.append(sorted(r["rating_id"] for r in read_ratings_table(spark, table).collect()))
    assert found[0] == found[1] == [1, 3, 4, 7, 8]


# Made-up catalog replies for the test: two replies for one ISBN, a later
# failed lookup, a cut-short body and a reply repeated exactly.
REPLIES = [
    ("111", 200, '{"book": {"title": "Old", "publisher": "P", "authors": ["Ann Lee"]}}', _t(0)),
    ("111", 200, '{"book": {"title": "New", "date_published": "1999-01-01"}}', _t(5)),
    ("222", 200, '{"book": {"title": "X"}}', _t(1)),
    ("222", 404, '{"error": "not found"}', _t(3)),
    ("333", 200, '{"book": {"title": "cut', _t(2)),
    ("333", 200, '{"book": {"title": "cut', _t(2)),
]


def test_catalog_table_is_idempotent_and_split_independent(spark):
    df = spark.createDataFrame(REPLIES, "isbn string, status int, body string, fetched_at timestamp")
    one = os.path.join(tempfile.mkdtemp(prefix="catalog-test-"), "t")
    upsert_replies(one, df)
    two = os.path.join(tempfile.mkdtemp(prefix="catalog-test-"), "t")
    late = F.col("fetched_at") > F.lit(_t(2))
    for batch in (df.where(late), df.where(~late), df.where(late), df):
        upsert_replies(two, batch)
    a = sorted(map(tuple, read_catalog_table(spark, one).collect()))
    b = sorted(map(tuple, read_catalog_table(spark, two).collect()))
    assert a == b
    got = {r["isbn"]: r for r in read_catalog_table(spark, one).collect()}
    assert got["111"]["title"] == "New" and got["111"]["n_replies"] == 2
    assert got["222"]["status"] == 404 and got["222"]["parse_ok"] is False
    assert got["333"]["parse_ok"] is False and got["333"]["n_replies"] == 1


def test_a_small_batch_leaves_what_is_stored_alone(spark, tmp_path):
    schema = "isbn string, status int, body string, fetched_at timestamp"
    many = [(str(i), 200, f'{{"book": {{"title": "T{i}"}}}}', _t(0)) for i in range(300)]
    table = str(tmp_path / "t")
    upsert_replies(table, spark.createDataFrame(many, schema))
    stored = {f: os.stat(tmp_path / "t" / f).st_mtime_ns for f in os.listdir(table) if f.startswith("part-")}
    upsert_replies(table, spark.createDataFrame([("7", 404, None, _t(9))], schema))
    now = {f: os.stat(tmp_path / "t" / f).st_mtime_ns for f in os.listdir(table) if f.startswith("part-")}
    assert stored.items() < now.items() and sum(spark.read.parquet(f"{table}/{f}").count() for f in now.keys() - stored) == 1
    got = {r["isbn"]: (r["status"], r["n_replies"]) for r in read_catalog_table(spark, table).collect()}
    assert len(got) == 300 and got["7"] == (404, 2) and got["8"] == (200, 1)
