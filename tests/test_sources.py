"""Header CSV round trips, null tokens and catalog reply flattening."""

from __future__ import annotations

import os
import tempfile

from shelfwise.sources import catalog, csv, tables


def test_csv_round_trip_keeps_odd_text(spark):
    # Made-up reader rows with odd text: accents, quotes, commas, a line
    # break, empty text beside NULL, and a repeated row.
    rows = [(1, "São Paulo", ' say "hi" ', "a,b", 30, "old"),
            (2, "", None, "line\nbreak", None, "new"),
            (2, "", None, "line\nbreak", None, "new"),
            (3, "  ", "n/a", "x", 13, "old")]
    schema = "user_id long, city string, state string, country string, age int, cohort string"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "t")
    csv.write_csv_table(df, path)
    back = csv.read_csv_table(spark, path, df.schema, null_tokens=[])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)


def test_null_tokens_are_exact(spark):
    df = spark.createDataFrame([("n/a",), (" n/a",), ("NaN",), ("none",), ("",), (None,), ("x",)], "v string")
    got = [r[0] for r in tables.nullify_tokens(df).collect()]
    assert got == [None, " n/a", None, "none", None, None, "x"]


def test_flatten_catalog_replies(spark):
    # Made-up replies: a full record, an empty author list, a cut-short
    # body, an error page and a 200 without a book object.
    rows = [("1", 200, '{"book": {"title": "T", "title_long": "T: L", "date_published": "1999",'
                       ' "publisher": "", "authors": ["A B", "C"]}}'),
            ("2", 200, '{"book": {"authors": []}}'),
            ("3", 200, '{"book": {"title": "cut'),
            ("4", 429, "<html>rate limited</html>"),
            ("5", 200, '{"error": "none"}')]
    df = spark.createDataFrame(rows, "isbn string, status int, body string") \
        .selectExpr("*", "timestamp'2024-01-01 00:00:00' AS fetched_at")
    got = {r["isbn"]: r for r in catalog.flatten_catalog_responses(df).collect()}
    assert got["1"]["parse_ok"] and got["1"]["first_author"] == "A B" and got["1"]["n_authors"] == 2
    assert got["1"]["publisher"] == "" and got["1"]["date_published"] == "1999"
    assert got["2"]["parse_ok"] and got["2"]["first_author"] is None and got["2"]["n_authors"] == 0
    for k in ("3", "4", "5"):
        assert not got[k]["parse_ok"] and got[k]["title"] is None and got[k]["n_authors"] is None


def test_written_users_read_back_unchanged(spark, tiny_dir):
    from shelfwise.plans import cleaning, jobs
    back = jobs.write_cleaned_table(spark, tiny_dir)
    src = cleaning.Sources.read(spark, tiny_dir)
    users = cleaning.clean_users(src.users, src.country_aliases, cleaning.DEFAULT_SEED)
    assert back.columns == users.columns
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, users.collect()), key=str)
