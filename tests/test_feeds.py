"""CSV feeds: columns by header, and the run from feeds to merged files. All rows are made up."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from shelfwise.sources.csv import read_csv_table, write_csv_table
from shelfwise.sources.tables import ISBN_FIXES, RATINGS_RAW, read_table


def _save(path, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)
    return str(path)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_columns_follow_the_header_of_each_file(spark, tmp_path):
    feed = tmp_path / "isbn fixes"
    _save(str(feed / "a.csv"), "old_value,new_value\nbad1,good1\n")
    one = _save(str(feed / "b.csv"), ',new_value,note,old_value\n0,good2,"a, ""b""",bad2\n1,"",x,bad3\n2,,x,bad4\n')
    want = [("bad2", "good2"), ("bad3", ""), ("bad4", None)]
    assert sorted(map(tuple, read_csv_table(spark, one, ISBN_FIXES, []).collect()), key=str) == want
    whole = read_csv_table(spark, str(feed), ISBN_FIXES, [])
    assert sorted(map(tuple, whole.collect()), key=str) == [("bad1", "good1"), *want]


def test_a_missing_column_is_an_error(spark, tmp_path):
    with pytest.raises(ValueError, match="new_value"):
        read_csv_table(spark, _save(str(tmp_path / "f.csv"), "old_value\nx\n"), ISBN_FIXES)


def test_an_empty_feed_has_no_rows(spark, tmp_path):
    assert read_csv_table(spark, _save(str(tmp_path / "f.csv"), ""), ISBN_FIXES).count() == 0
    assert read_csv_table(spark, _save(str(tmp_path / "g.csv"), "new_value,old_value\n"), ISBN_FIXES).count() == 0


def test_difficult_fields_survive(spark, tmp_path):
    texts = ["", None, " a ", "0123", "a\nb", "a\r\nb", "a\rb", 'say "x"', "a,b", "é中", "\t", '"', "\\", "\\\"", "null", "#"]
    rows = [(i, i, t, t, "old", None, None) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, RATINGS_RAW).withColumn("rated_at", F.timestamp_micros(F.lit(1700000000123456)))
    write_csv_table(df.select("rating", *[c for c in df.columns if c != "rating"]), str(tmp_path / "feed"))
    back = read_csv_table(spark, str(tmp_path / "feed"), RATINGS_RAW, [])
    assert sorted(back.collect()) == sorted(df.collect())
