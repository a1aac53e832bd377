"""Damaged ISBNs, misspelt names and replies known at a time, against plain versions.
All rows are made up."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from shelfwise.operators import asof, isbns, misspellings
from shelfwise.plans import jobs
from shelfwise.sources import catalog
from shelfwise.sources.tables import CATALOG_RESPONSES, read_table


def _valid(isbn: str) -> bool:
    if not isbn.isascii():
        return False
    if len(isbn) == 10 and isbn[:9].isdigit() and (isbn[9].isdigit() or isbn[9] == "X"):
        return sum((10 - i) * (10 if c == "X" else int(c)) for i, c in enumerate(isbn)) % 11 == 0
    return len(isbn) == 13 and isbn.isdigit() and sum((1, 3)[i % 2] * int(c) for i, c in enumerate(isbn)) % 10 == 0


def _corrections(listings: list[str], ratings: list[str]) -> list[tuple]:
    listed, rated = Counter(listings), Counter(ratings)
    good, found = {i for i in listed if _valid(i)}, []
    for isbn in listed | rated:
        if _valid(isbn):
            continue
        changes = {isbn[:i] + c + isbn[i + 1:]: "replaced" for i in range(len(isbn)) for c in "0123456789X"}
        changes |= {isbn[:i] + isbn[i + 1] + isbn[i] + isbn[i + 2:]: "swapped" for i in range(len(isbn) - 1)}
        if len(hits := [c for c in changes if c in good]) == 1:
            found.append((isbn, hits[0], changes[hits[0]], listed[isbn], rated[isbn]))
    return sorted(found)


def _isbn10(start: str) -> str:
    rest = -sum((10 - i) * int(c) for i, c in enumerate(start)) % 11
    return start + ("X" if rest == 10 else str(rest))


def test_damaged_isbns_equal_a_plain_search(spark):
    pick = random.Random(4)
    good = [_isbn10("".join(pick.choice("012") for _ in range(9))) for _ in range(300)]
    good += [s + str(-sum((1, 3)[i % 2] * int(c) for i, c in enumerate(s)) % 10)
             for s in ("978" + "".join(pick.choice("01") for _ in range(9)) for _ in range(100))]
    damaged = []
    for isbn in good * 3:
        i = pick.randrange(len(isbn) - 1)
        damaged.append(pick.choice([isbn[:i] + pick.choice("0123456789Xx \u0661") + isbn[i + 1:], isbn[:-1] + "x",
                                    isbn[:i] + isbn[i + 1] + isbn[i] + isbn[i + 2:], isbn[1:]]))
    listings, ratings = good[::2] + damaged[::3], damaged + good + ["", "x"]
    frames = [spark.createDataFrame([(i,) for i in t], "isbn string") for t in (listings, ratings)]
    want = _corrections(listings, ratings)
    assert len(want) > 100 and {w[2] for w in want} == {"replaced", "swapped"}
    assert sorted(map(tuple, isbns.correct_damaged(*frames).collect())) == want


def test_damaged_isbns_of_a_table_folder(spark, odd_dir):
    fixes = {r["old_value"]: r["new_value"] for r in read_table(spark, odd_dir, "isbn_fixes").collect()}
    listings, ratings = ([fixes.get(r["isbn"], r["isbn"]) for r in read_table(spark, odd_dir, t).collect()]
                         for t in ("books_raw", "ratings_raw"))
    assert sorted(map(tuple, jobs.correct_damaged_isbns(spark, odd_dir).collect())) == _corrections(listings, ratings)


def _near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def _near_authors(rows: list[tuple]) -> list[tuple]:
    n, titles = Counter(a for a, _ in rows if a is not None), defaultdict(set)
    for a, t in rows:
        if t:
            titles[a].add(t)
    out = []
    for a in filter(None, n):
        for b in filter(None, n):
            if (n[a], b) < (n[b], a) and _near(a, b):
                out.append((a, b, n[a], n[b], len(titles[a] & titles[b])))
    return sorted(out)


def test_near_names_equal_a_comparison_of_all(spark):
    pick = random.Random(8)
    rows = [("".join(pick.choice("ab \u00e9\U0001f600") for _ in range(pick.randint(0, 6))) if pick.random() < .95 else None,
             pick.choice([None, "", "x", "y", "z"])) for _ in range(600)]
    got = misspellings.misspelt_authors(spark.createDataFrame(rows, "author string, title string"))
    assert got.columns == ["author", "likely_author", "n_listings", "n_likely", "n_shared_titles"]
    assert sorted(map(tuple, got.collect())) == _near_authors(rows)


def test_near_authors_of_a_table_folder(spark, odd_dir):
    authors, books = jobs.normalize_authors(spark, odd_dir), jobs.normalize_titles(spark, odd_dir)
    # Both keep the rows of the listings, but not their order; count names and titles apart.
    n = Counter(r["author"] for r in authors.collect() if r["author"] is not None)
    got = jobs.find_misspelt_authors(spark, odd_dir).collect()
    assert books.count() == authors.count()
    want = {(a, b) for a in filter(None, n) for b in filter(None, n) if (n[a], b) < (n[b], a) and _near(a, b)}
    assert {(r["author"], r["likely_author"]) for r in got} == want
    assert all((r["n_listings"], r["n_likely"]) == (n[r["author"]], n[r["likely_author"]]) for r in got)


def test_replies_as_of_a_time(spark, monkeypatch):
    monkeypatch.setattr(asof, "SLICE_DAYS", 2)
    pick = random.Random(2)
    at = F.timestamp_micros((F.lit(1_700_000_000) + F.col("hour") * 3600) * 1_000_000)
    replies = [(pick.choice("aab"), pick.choice([200, 404, 500]), f'{{"book": {{"title": "t{i}"}}}}', pick.randrange(400))
               for i in range(80)]
    listings = [(i, pick.choice("aaabc"), pick.randrange(-20, 500)) for i in range(300)]
    known = spark.createDataFrame(replies, "isbn string, status int, body string, hour long").select(
        "isbn", "status", "body", at.alias("fetched_at")).to(CATALOG_RESPONSES)
    books = spark.createDataFrame(listings, "id int, isbn string, hour long").select("id", "isbn", at.alias("loaded_at"))
    rows = asof.attach_reply_as_of(books, catalog.flatten_catalog_responses(known)).select(
        "id", "reply_status", F.unix_seconds("fetched_at").alias("at")).collect()
    want = {}
    for i, isbn, hour in listings:
        before = [(h, status) for name, status, _, h in replies if name == isbn and h <= hour]
        want[i] = (max(before)[1], 1_700_000_000 + max(before)[0] * 3600) if before else (None, None)
    assert len(rows) == len(listings) and {r["id"]: (r["reply_status"], r["at"]) for r in rows} == want
    none = asof.attach_reply_as_of(books.limit(0), catalog.flatten_catalog_responses(known))
    assert none.count() == 0


def test_books_as_of_loading_keep_every_listing(spark, odd_dir):
    rows = jobs.enrich_books_as_of_loading(spark, odd_dir).collect()
    listed = read_table(spark, odd_dir, "books_raw").count()
    assert len(rows) == listed and all(r["fetched_at"] is None or r["fetched_at"] <= r["loaded_at"] for r in rows)
