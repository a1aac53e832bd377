"""Catalog replies: JSON bodies of a book-metadata lookup, made typed.

A reply with status 200 carries ``{"book": {date_published, title_long,
title, publisher, authors[]}}``; any field may be absent. Other statuses
carry an error message, an HTML page or nothing, and some 200 bodies are cut
short. Bodies are parsed with ``from_json`` against a declared schema, so a
malformed body yields no book instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BODY_SCHEMA = ("book struct<date_published:string, title_long:string, title:string, "
               "publisher:string, authors:array<string>>")

REPLY_FIELDS = ["status", "fetched_at", "parse_ok", "date_published", "title_long", "title",
                "publisher", "first_author", "n_authors"]


def flatten_catalog_responses(replies: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One typed row per reply: isbn, status, fetched_at, parse_ok and the book
    fields (missing unless the reply is a 200 whose body is JSON with a book)."""
    # As the only element of an array, a body followed by anything else fails to parse.
    body = F.from_json(F.concat(F.lit("["), "body", F.lit("]")), f"array<struct<{BODY_SCHEMA.replace(' ', ':', 1)}>>",
                       {"allowSingleQuotes": "false", "mode": "PERMISSIVE"})
    parsed = F.when((F.col("status") == 200) & (F.size(body) == 1), F.element_at(body, 1))
    df = replies.withColumn("_j", parsed)
    ok = (F.col("status") == 200) & F.col("_j.book").isNotNull()
    df = df.withColumn("parse_ok", F.coalesce(ok, F.lit(False)))

    def field(name: str):
        return F.when(F.col("parse_ok"), F.col(f"_j.book.{name}"))

    authors = field("authors")
    return df.select(
        "isbn", "status", "fetched_at", "parse_ok",
        field("date_published").alias("date_published"),
        field("title_long").alias("title_long"),
        field("title").alias("title"),
        field("publisher").alias("publisher"),
        F.try_element_at(authors, F.lit(1)).alias("first_author"),
        F.when(authors.isNotNull(), F.size(authors)).cast("int").alias("n_authors"),
        *keep,
    )


def reply_order(flat: DataFrame):
    """Order of replies for one ISBN: later fetched_at wins, then higher
    status, then the content itself so that the choice is deterministic."""
    return F.struct(F.col("fetched_at"), F.col("status"),
                    F.xxhash64(*[F.col(c) for c in REPLY_FIELDS if c not in ("fetched_at", "status")]))


def latest_replies(flat: DataFrame) -> DataFrame:
    """The latest reply per ISBN (ties: highest status), with the number of
    replies seen. A partial aggregate (``max_by``), so no reply list is built."""
    winner = F.struct(*[F.col(c) for c in REPLY_FIELDS])
    agg = (flat.groupBy("isbn")
               .agg(F.max_by(winner, reply_order(flat)).alias("_w"),
                    F.count(F.lit(1)).alias("n_replies")))
    return agg.select("isbn", *[F.col(f"_w.{c}").alias(c) for c in REPLY_FIELDS], "n_replies")
