"""Names that differ by one inserted, deleted or replaced character.

Each name is filed under itself and under every text that is left when one of its
characters is deleted. Two names of one length that differ in one place leave the same text
there, and a name with one character more leaves the other name. So near names meet in a
join on these entries, and no name is compared with all others. Entries are hashes; a pair
is confirmed by its edit distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import written


def near_names(names: DataFrame, col: str = "name") -> DataFrame:
    """Pairs (a, b), a < b, of different names at edit distance 1. ``names`` has distinct names."""
    name = F.col("name")
    names = names.select(F.col(col).alias("name")).where(F.length(col) > 0)
    # The part before the gap and the part after it, hashed apart, name the gap's place too.
    left = names.select("name", F.explode(F.sequence(F.lit(1), F.length("name"))).alias("at"))
    before, after = name.substr(F.lit(1), F.col("at") - 1), name.substr(F.col("at") + 1, F.length("name"))
    gaps = left.select("name", F.xxhash64(before, F.lit("|"), after).alias("gap"), F.xxhash64(F.concat(before, after)).alias("rest"))
    gaps = written(gaps, "name-gaps")
    one, other = gaps.select(F.col("name").alias("a"), "gap"), gaps.select(F.col("name").alias("b"), "gap")
    replaced = one.join(other, "gap").where("a < b").select("a", "b")
    whole = names.select(F.col("name").alias("_short"), F.xxhash64("name").alias("rest"))
    longer = gaps.select("name", "rest").distinct().join(whole, "rest").select(
        F.least("name", "_short").alias("a"), F.greatest("name", "_short").alias("b"))
    return replaced.unionByName(longer).distinct().where(F.levenshtein("a", "b") == 1)


def misspelt_authors(listings: DataFrame) -> DataFrame:
    """Near pairs of cleaned author names, with their evidence.

    listings: author and title, both cleaned. Returns author (the name with fewer listings;
    of two with as many the later one), likely_author, their numbers of listings, and the
    number of distinct titles that both are listed with."""
    listings = written(listings.where("author is not null").select("author", "title"), "author-titles")
    counts = written(listings.groupBy("author").agg(F.count("*").alias("n")), "author-counts")
    pairs = (near_names(counts, "author").join(counts.select(F.col("author").alias("a"), F.col("n").alias("n_a")), "a")
             .join(counts.select(F.col("author").alias("b"), F.col("n").alias("n_b")), "b"))
    rarer = F.col("n_a") < F.col("n_b")
    pairs = written(pairs.select(
        F.when(rarer, F.col("a")).otherwise(F.col("b")).alias("author"),
        F.when(rarer, F.col("b")).otherwise(F.col("a")).alias("likely_author"),
        F.least("n_a", "n_b").alias("n_listings"), F.greatest("n_a", "n_b").alias("n_likely")), "near-authors")
    titles = listings.where("title <> ''").distinct()
    shared = (pairs.join(titles, "author").join(titles.withColumnRenamed("author", "likely_author"), ["likely_author", "title"])
              .groupBy("author", "likely_author").agg(F.count("*").alias("n_shared_titles")))
    return pairs.join(shared, ["author", "likely_author"], "left").na.fill(0, ["n_shared_titles"])
