"""Enrichment of book listings from the latest catalog reply per ISBN.

One left join of the listings to the latest replies serves every repair
(years, titles, publishers, authors); each repair is then a column
expression over the joined reply columns (prefixed ``reply_``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.names import clean_catalog_author
from shelfwise.functions import text as tx

REPLY_COLS = ["status", "parse_ok", "date_published", "title_long", "title", "publisher",
              "first_author"]


def attach_latest_reply(books: DataFrame, latest: DataFrame, key: str = "isbn") -> DataFrame:
    r = latest.select(F.col("isbn").alias("_reply_isbn"),
                      *[F.col(c).alias(f"reply_{c}") for c in REPLY_COLS])
    return books.join(r, books[key] == r["_reply_isbn"], "left").drop("_reply_isbn")


def drop_reply(df: DataFrame) -> DataFrame:
    return df.drop(*[f"reply_{c}" for c in REPLY_COLS])


def _usable() -> Column:
    return F.coalesce(F.col("reply_parse_ok"), F.lit(False))


def parse_year(col: Column) -> Column:
    """Trimmed text of digits only, as an int; otherwise NULL."""
    t = tx.strip(col)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def repaired_year(year_text: Column, hi: int = 2024) -> tuple[Column, Column]:
    """(year, year_status) after replacing a year of 0 or above ``hi`` with the
    first (up to) four characters of the catalog date, when those are digits.

    Status: ok, repaired, non_integer, lookup_failed (no usable reply),
    no_date (no date field), empty_date, bad_date. Failed repairs give NULL.
    """
    text = tx.strip(year_text)
    digits = F.coalesce(text.rlike(r"^[0-9]+\z"), F.lit(False))
    # As a double, so that a year too long for an int still counts as one.
    number = text.try_cast("double")
    needs = (number == 0) | (number > hi)
    date = F.col("reply_date_published")
    head = F.substring(date, 1, 4)
    head_ok = head.rlike(r"^[0-9]+\z")
    status = (F.when(~digits, "non_integer")
               .when(~needs, "ok")
               .when(~_usable(), "lookup_failed")
               .when(date.isNull(), "no_date")
               .when(date == "", "empty_date")
               .when(head_ok, "repaired")
               .otherwise("bad_date"))
    value = (F.when(~digits, F.lit(None).cast("int"))
              .when(~needs, text.try_cast("int"))
              .when(_usable() & date.isNotNull() & (date != "") & head_ok, head.try_cast("int")))
    return value, status


def filled_title(col: Column) -> tuple[Column, Column]:
    """(title, filled): a missing or empty title takes the reply's long title,
    else its short title (each only when non-empty); without one it is NULL."""
    missing = col.isNull() | (col == "")
    long_ = F.when(_usable() & (F.col("reply_title_long") != ""), F.col("reply_title_long"))
    short = F.when(_usable() & (F.col("reply_title") != ""), F.col("reply_title"))
    found = F.coalesce(long_, short)
    filled = missing & found.isNotNull()
    return F.when(missing, found).otherwise(col), filled


def filled_publisher(col: Column) -> Column:
    """A missing or empty publisher takes the reply's publisher; a parsed 200
    reply with no publisher gives 'Unknown'; without a usable reply it is NULL."""
    missing = col.isNull() | (col == "")
    pub = F.col("reply_publisher")
    found = (F.when(_usable() & pub.isNotNull() & (pub != ""), pub)
              .when(_usable(), F.lit("Unknown")))
    return F.when(missing, found).otherwise(col)


def fill_all(df: DataFrame) -> DataFrame:
    """Years, titles and publishers filled from the attached reply, with ``year_status``."""
    year, status = repaired_year(F.col("year"))
    title, _ = filled_title(F.col("title"))
    return df.withColumns({"year": year, "year_status": status, "title": title,
                           "publisher": filled_publisher(F.col("publisher"))})


def completed_author(cleaned: Column) -> Column:
    """A cleaned one-token author becomes the reply's first author, cleaned,
    when that has two or more tokens."""
    cat = clean_catalog_author(F.col("reply_first_author"))
    one_token = F.size(tx.tokens(cleaned)) == 1
    cat_ok = _usable() & (F.size(tx.tokens(cat)) >= 2)
    return F.when(one_token & F.coalesce(cat_ok, F.lit(False)), cat).otherwise(cleaned)


def repair_years(books: DataFrame, latest: DataFrame, col: str = "year", hi: int = 2024) -> DataFrame:
    df = attach_latest_reply(books, latest)
    year, status = repaired_year(F.col(col), hi)
    return drop_reply(df.withColumns({col: year, "year_status": status}))


def fill_titles(books: DataFrame, latest: DataFrame, col: str = "title") -> DataFrame:
    df = attach_latest_reply(books, latest)
    title, filled = filled_title(F.col(col))
    return drop_reply(df.withColumns({col: title, "filled": filled}))


def fill_publishers(books: DataFrame, latest: DataFrame, col: str = "publisher") -> DataFrame:
    df = attach_latest_reply(books, latest)
    return drop_reply(df.withColumn(col, filled_publisher(F.col(col))))


def complete_authors(books: DataFrame, latest: DataFrame, col: str = "author") -> DataFrame:
    """``col`` must already be cleaned (see names.normalize_author)."""
    df = attach_latest_reply(books, latest)
    return drop_reply(df.withColumn(col, completed_author(F.col(col))))
