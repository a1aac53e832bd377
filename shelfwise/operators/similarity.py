"""Similarity of title vectors.

Dot products are computed only for pairs that share a term; others have dot product 0.
Books are compared in the cells of :mod:`shelfwise.operators.matches`, which write each pair once
and never move it, or only the best matches where no others count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.features import has_terms
from shelfwise.operators.matches import all_matches, best_matches, whole_vectors
from shelfwise.session import written

SCALE = 1e9


def round9(c: Column) -> Column:
    """Round to 9 decimal places (half up); used before ranking, the
    exact-match test and thresholds, so summation noise cannot split ties."""
    return F.floor(c * SCALE + 0.5) / SCALE


def cosine_score(dot: Column) -> Column:
    return round9(dot)


def euclidean_score(t_has: Column, c_has: Column, dot: Column) -> Column:
    """1 / (1 + d) with d the distance of two vectors of norm 0 or 1."""
    nt = F.when(t_has, F.lit(1.0)).otherwise(F.lit(0.0))
    nc = F.when(c_has, F.lit(1.0)).otherwise(F.lit(0.0))
    d2 = round9(F.greatest(F.lit(0.0), nt + nc - 2.0 * dot))
    return round9(1.0 / (1.0 + F.sqrt(d2)))


def book_pairs(new_docs: DataFrame, old_docs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Cosine similarity of each new document to each old document sharing a
    title term: new_isbn, new_title, old_isbn, old_title, similarity."""
    whole = written(whole_vectors(vectors), "whole-vectors")
    pairs = all_matches(new_docs.join(whole, "title"), old_docs.join(whole, "title"), [],
                        F.struct(F.col("isbn").alias("new_isbn"), F.col("title").alias("new_title")),
                        F.struct(F.col("isbn").alias("old_isbn"), F.col("title").alias("old_title")))
    return pairs.select("target.*", "found.*", F.least(F.col("score"), F.lit(1.0)).alias("similarity"))


def top_k_books(new_docs: DataFrame, old_docs: DataFrame, vectors: DataFrame, k: int = 3,
                metric: str = "cosine") -> DataFrame:
    """For each new ISBN its k most similar old ISBNs (best over titles; ties by ISBN):
    new_isbn, old_isbn, similarity, rank.

    Titles are scored, not ISBNs. Of the old ISBNs with one title only the first k can
    take a place, and of a new title's old ISBNs only its k best, so a title stands for
    at most k rows however many books bear it.

    By cosine, titles must share a term. By Euclidean similarity, all titles without a
    shared term are equally near, given which of both have terms; the first k ISBNs of
    each kind stand for them.
    """
    new_titles = new_docs.select(F.col("title").alias("new_title")).distinct()
    whole = written(whole_vectors(vectors), "whole-vectors")
    by_title = Window.partitionBy("title").orderBy("isbn")
    first = (old_docs.select("title", "isbn").withColumn("_r", F.row_number().over(by_title)).where(F.col("_r") <= k)
             .select("title", F.col("isbn").alias("old_isbn")))
    apart = []
    if metric == "euclidean":
        for has in (True, False):
            rows = (old_docs.where(has_terms(F.col("title")) == F.lit(has)).select("isbn").distinct()
                    .orderBy("isbn").limit(k).collect())
            if rows:
                near = euclidean_score(has_terms(F.col("new_title")), F.lit(has), F.lit(0.0))
                # Two titles without terms are the same vector.
                near = F.when(~has_terms(F.col("new_title")) & F.lit(not has), 1.0).otherwise(near)
                apart.append((F.array(*[F.lit(r["isbn"]) for r in rows]), near))

    def best(rows: DataFrame, new: str) -> DataFrame:
        order = Window.partitionBy(new).orderBy(F.desc("score"), "old_isbn")
        return (rows.groupBy(new, "old_isbn").agg(F.max("score").alias("score"))
                .withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k))

    found = best_matches(whole.join(new_titles, whole["title"] == new_titles["new_title"]), whole.join(first, "title"), [],
                         F.struct("new_title"), F.struct("old_isbn", "title"), k, metric, "old_isbn")
    matches = found.select("target.new_title", "found.old_isbn", "score")
    for books, near in apart:
        matches = matches.unionByName(new_titles.select("new_title", F.explode(books).alias("old_isbn"), near.alias("score")))
    matches = written(best(matches, "new_title").drop("rank"), "title-matches")
    isbns = new_docs.select(F.col("isbn").alias("new_isbn"), F.col("title").alias("new_title"))
    return best(matches.join(isbns, "new_title"), "new_isbn").select(
        "new_isbn", "old_isbn", F.col("score").alias("similarity"), "rank")
