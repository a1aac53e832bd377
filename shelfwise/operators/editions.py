"""Editions of one work, linked by cleaned title and author."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components


def link_editions(books: DataFrame) -> DataFrame:
    """isbn, work_id (the least ISBN that links lead to) and n_isbns of every ISBN.

    Two ISBNs are linked when they are listed under the same title and author. Each
    is linked with the least ISBN of its title and author, which connects the same
    ISBNs as all pairs would.
    """
    named = books.where(F.col("title").isNotNull() & F.col("author").isNotNull()).select("isbn", "title", "author")
    least = named.groupBy("title", "author").agg(F.min("isbn").alias("b"))
    links = named.join(least, ["title", "author"]).select(F.col("isbn").alias("a"), "b")
    works = connected_components(links)
    isbns = books.select("isbn").distinct().join(works, F.col("isbn") == F.col("node"), "left").select(
        "isbn", F.coalesce("component", "isbn").alias("work_id"))
    return isbns.join(isbns.groupBy("work_id").agg(F.count("*").alias("n_isbns")), "work_id").select(
        "isbn", "work_id", "n_isbns")
