"""The merged table, kept current while listings, readers and ratings arrive.

The three feeds are read as one stream. A batch cleans its own rows, adds them to the
cleaned ratings, books and users, and joins only what is new: new ratings with all books and
readers, earlier ratings with new books, and earlier ratings and books with new readers.
Together these are exactly the merged rows that didn't exist before, so they are appended,
and no earlier row is joined or written again.

Two values of a row can change later, since they depend on all rows of the cohort: the
canonical publisher and an imputed age. They are looked up when the table is read, from one
small row per publisher name or reader.

Each batch writes its own folders, and a batch that is run again replaces them. The
stream's checkpoint remembers what was read, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import os
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators import names, repair
from shelfwise.plans import cleaning
from shelfwise.session import written
from shelfwise.sources.tables import BOOKS_RAW, RATINGS_RAW, USERS_RAW

FEEDS = {"ratings": RATINGS_RAW, "books": BOOKS_RAW, "users": USERS_RAW}
STORED = {
    "ratings": "rating_id long, user_id long, isbn string, rating int, cohort string",
    "books": "isbn string, title string, author string, year int, publisher string, cohort string",
    "users": "user_id long, city string, state string, country string, age int, cohort string, loaded_at timestamp, "
             "age_raw string, reader long",
    "merged": "rating_id long, user_id long, isbn string, rating int, title string, author string, year int, "
              "publisher string, city string, state string, country string, age int, reader long, cohort string",
}


def _stored(spark: SparkSession, table_path: str, name: str) -> DataFrame:
    schema = T.StructType.fromDDL(f"{STORED[name]}, batch long")
    return spark.read.schema(schema).parquet(os.path.join(table_path, name))


def _clean(arrived: DataFrame, lookups: cleaning.Sources) -> dict[str, DataFrame]:
    raw = {kind: arrived.where(F.col("kind") == kind).select(f"{kind}.*") for kind in FEEDS}
    users = cleaning.located_users(raw["users"], lookups.country_aliases)
    return {
        "ratings": cleaning.clean_ratings(raw["ratings"], lookups.isbn_fixes),
        "books": cleaning.clean_books(replace(lookups, books=raw["books"]), canonical_publishers=False),
        "users": users.withColumn("reader", F.xxhash64("cohort", *cleaning.DRAW_COLS)),
    }


def _batch_merger(table_path: str, lookups: cleaning.Sources):
    """The ``foreachBatch`` function for one merged table."""
    def save(df: DataFrame, name: str, batch: int, **options) -> None:
        columns = T.StructType.fromDDL(STORED[name]).names
        df.select(*columns).write.mode("overwrite").parquet(os.path.join(table_path, name, f"batch={batch}"), **options)

    def merge_batch(arrived: DataFrame, batch: int) -> None:
        arrived = written(arrived, "arrived")
        for name, rows in _clean(arrived, lookups).items():
            save(rows, name, batch)
        stored = {name: _stored(arrived.sparkSession, table_path, name) for name in FEEDS}
        every = {name: df.where(F.col("batch") <= batch).drop("batch") for name, df in stored.items()}
        new = {name: df.where(F.col("batch") == batch).drop("batch") for name, df in stored.items()}
        old = {name: df.where(F.col("batch") < batch).drop("batch") for name, df in stored.items()}
        came = {r["kind"] for r in arrived.select("kind").distinct().collect()}
        parts = [("ratings", (new["ratings"], every["books"], every["users"])),
                 ("books", (old["ratings"], new["books"], every["users"])),
                 ("users", (old["ratings"], old["books"], new["users"]))]
        joined = [r.join(b, ["isbn", "cohort"]).join(u, ["user_id", "cohort"]).select(*T.StructType.fromDDL(STORED["merged"]).names)
                  for kind, (r, b, u) in parts if kind in came]
        if joined:
            save(reduce(DataFrame.unionByName, joined), "merged", batch, partitionBy="cohort")

    return merge_batch


def keep_merged(spark: SparkSession, feeds: dict[str, str], lookups: cleaning.Sources, table_path: str,
                checkpoint_path: str, files_at_once: int | None = None) -> None:
    """Merge everything that has arrived since the last call, then stop.

    feeds: the folders of Parquet files to which raw ``ratings``, ``books`` and ``users``
    come. Of ``lookups`` only the other tables are used. With ``files_at_once``, a batch
    takes at most so many new files of each feed."""
    streams = []
    for kind, folder in feeds.items():
        reader = spark.readStream.schema(FEEDS[kind])
        if files_at_once:
            reader = reader.option("maxFilesPerTrigger", files_at_once)
        streams.append(reader.parquet(folder).select(F.lit(kind).alias("kind"), *[
            (F.struct("*") if name == kind else F.lit(None).cast(schema)).alias(name) for name, schema in FEEDS.items()]))
    (reduce(DataFrame.unionByName, streams).writeStream.foreachBatch(_batch_merger(table_path, lookups))
     .option("checkpointLocation", checkpoint_path).trigger(availableNow=True).start().awaitTermination())


def read_merged(spark: SparkSession, table_path: str, seed: int = cleaning.DEFAULT_SEED) -> DataFrame:
    """The merged rows of all that has arrived so far."""
    listed = _stored(spark, table_path, "books").where("publisher is not null").select(
        "isbn", "cohort", "publisher", F.col("publisher").alias("name"))
    publishers = names.canonicalize_publishers(listed).select(
        F.col("cohort").alias("_cohort"), "name", F.col("publisher").alias("_publisher")).distinct()
    readers = repair.impute_hot_deck(_stored(spark, table_path, "users"), "age", seed, ["cohort"], cleaning.DRAW_COLS)
    ages = readers.where("imputed").select(F.col("reader").alias("_reader"), F.col("age").alias("_age")).distinct()
    merged = _stored(spark, table_path, "merged").drop("batch")
    merged = merged.join(publishers, (F.col("cohort") == F.col("_cohort")) & (F.col("publisher") == F.col("name")), "left")
    merged = merged.join(ages, F.col("reader") == F.col("_reader"), "left")
    return merged.withColumns({"publisher": F.col("_publisher"), "age": F.coalesce("age", "_age")}).select(*cleaning.MERGED_COLS)
