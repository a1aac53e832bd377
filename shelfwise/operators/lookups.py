"""Which books still need a catalog lookup, the most wanted first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.ranking import global_positions
from shelfwise.operators import enrich

NEEDS = ["needs_year", "needs_title", "needs_publisher"]


def _missing(name: str) -> Column:
    return F.coalesce(F.col(name) == "", F.lit(True))


def plan_lookups(books: DataFrame, ratings: DataFrame, latest: DataFrame, year_patches: DataFrame) -> DataFrame:
    """ISBNs of which a listing lacks its year, title or publisher and whose latest reply, if
    any, is no answer, ranked by their ratings.

    A parsed reply and a 404 are answers, whatever they lack: asking again gives the same.
    A year that was corrected by hand needs no lookup.
    """
    _, year_status = enrich.repaired_year(F.col("year"))
    reason = (F.when(F.col("reply_status").isNull(), "never_asked")
               .when((F.col("reply_status") != 404) & ~F.col("reply_parse_ok"), "failed"))
    patched = year_patches.select("isbn", F.lit(True).alias("patched")).distinct()
    listed = enrich.attach_latest_reply(books, latest).join(patched, "isbn", "left")
    wanted = (listed.select("isbn", reason.alias("reason"),
                            (~year_status.isin("ok", "non_integer") & F.col("patched").isNull()).alias("needs_year"),
                            _missing("title").alias("needs_title"), _missing("publisher").alias("needs_publisher"))
              .where("reason is not null and (needs_year or needs_title or needs_publisher)")
              .groupBy("isbn", "reason").agg(*[F.max(c).alias(c) for c in NEEDS]))
    counts = ratings.groupBy("isbn").agg(F.count("*").alias("n_ratings"))
    rated = wanted.join(counts, "isbn", "left").withColumn("n_ratings", F.coalesce("n_ratings", F.lit(0)))
    return (global_positions(rated, [F.desc("n_ratings"), F.asc("isbn")], "rank")
            .select("isbn", "reason", *NEEDS, "n_ratings", F.col("rank").cast("int").alias("rank")))
