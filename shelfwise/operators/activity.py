"""Reader activity and book popularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ratings_per_user(ratings: DataFrame) -> DataFrame:
    """Rating rows per (cohort, reader); every row counts."""
    return ratings.groupBy("cohort", "user_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def activity_distribution(ratings: DataFrame) -> DataFrame:
    """Readers per number of ratings, per cohort, plus a (0, 0) row per cohort."""
    per_user = ratings_per_user(ratings)
    dist = per_user.groupBy("cohort", "n_ratings").agg(F.count(F.lit(1)).alias("n_users"))
    zeros = ratings.select("cohort").distinct().select(
        "cohort", F.lit(0).cast("bigint").alias("n_ratings"), F.lit(0).cast("bigint").alias("n_users"))
    return dist.unionByName(zeros)


def item_mean_rating(ratings: DataFrame) -> DataFrame:
    """Mean integer rating per isbn (zeros and out-of-range values included)."""
    return (ratings.where(F.col("rating").isNotNull())
                   .groupBy("isbn")
                   .agg(F.avg("rating").alias("mean_rating"), F.count(F.lit(1)).alias("n_ratings")))


def rating_vs_popularity(ratings: DataFrame, books: DataFrame) -> DataFrame:
    """Per (cohort, isbn) listed in the same cohort: rows, integer ratings and
    their mean. A semi-join, so a book listed twice counts its ratings once."""
    listed = ratings.join(books.select("cohort", "isbn"), ["cohort", "isbn"], "left_semi")
    return (listed.groupBy("cohort", "isbn")
                  .agg(F.count(F.lit(1)).alias("n_ratings"),
                       F.count("rating").alias("n_scored"),
                       F.avg("rating").alias("mean_rating")))
