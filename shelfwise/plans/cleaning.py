"""Cleaning flows for the three feeds, applied to both cohorts at once.

Cohorts travel as a ``cohort`` column, so "per cohort" steps group or join
on it instead of running the flow twice.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.functions import text as tx
from shelfwise.operators import enrich, names, repair, titles
from shelfwise.session import new_run_dir, written
from shelfwise.sources.catalog import flatten_catalog_responses, latest_replies
from shelfwise.sources.tables import nullify_tokens, read_table

DEFAULT_SEED = 1375531

# The raw tables that the cleaning flows read.
RAW_TABLES = ["books_raw", "users_raw", "ratings_raw", "catalog_responses", "isbn_fixes",
              "year_patches", "country_aliases", "lexicon", "stop_words"]


@dataclass
class Sources:
    """The raw feeds and reference tables of one table folder."""
    books: DataFrame
    users: DataFrame
    ratings: DataFrame
    catalog: DataFrame
    isbn_fixes: DataFrame
    year_patches: DataFrame
    country_aliases: DataFrame
    lexicon: DataFrame
    stop_words: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, tables_dir: str) -> "Sources":
        def t(name: str) -> DataFrame:
            return read_table(spark, tables_dir, name)

        return cls(books=t("books_raw"), users=t("users_raw"), ratings=t("ratings_raw"),
                   catalog=t("catalog_responses"), isbn_fixes=t("isbn_fixes"),
                   year_patches=t("year_patches"), country_aliases=t("country_aliases"),
                   lexicon=t("lexicon"), stop_words=t("stop_words"))

# --- ratings ----------------------------------------------------------------

def clean_ratings(ratings: DataFrame, isbn_fixes: DataFrame) -> DataFrame:
    """Fix known bad ISBN spellings, type the score and add audit flags.

    Nothing is dropped: out-of-range and unreadable scores stay, flagged.
    """
    fixed = repair.remap_values(ratings, isbn_fixes, "isbn", flag=None)
    r = F.col("rating")
    rating_int = repair.integer_or_null(r)
    return fixed.select(
        "rating_id", "user_id", "isbn",
        rating_int.alias("rating"),
        repair.isbn_ok(F.col("isbn")).alias("isbn_ok"),
        repair.is_integer_text(r).alias("rating_is_integer"),
        (~repair.out_of_range(r, 0, 10)).alias("rating_in_range"),
        "cohort", "rated_at",
    )


# --- users ------------------------------------------------------------------

LOCATION_COLS = ["city", "state", "country"]


# What a reader's draw of an age depends on.
DRAW_COLS = ["user_id", "loaded_at", "city", "state", "country", "age_raw"]


def located_users(users: DataFrame, country_aliases: DataFrame, min_age: int = 13, max_age: int = 100) -> DataFrame:
    """Normalise locations, map countries, drop rows without a location and read ages."""
    df = nullify_tokens(users, LOCATION_COLS + ["age"])
    df = names.normalize_locations(df, LOCATION_COLS)
    df = names.standardize_countries(df, "country", country_aliases)
    df = repair.drop_missing(df, LOCATION_COLS)
    return df.withColumns({"age_raw": F.col("age"),
                           "age": repair.nullify_out_of_range(repair.extract_integer(F.col("age")),
                                                              min_age, max_age)})


def clean_users(users: DataFrame, country_aliases: DataFrame, seed: int = DEFAULT_SEED,
                min_age: int = 13, max_age: int = 100) -> DataFrame:
    """The located readers, with missing ages replaced by seeded draws from the surviving
    observed ages of the same cohort."""
    df = located_users(users, country_aliases, min_age, max_age)
    df = repair.impute_hot_deck(df, "age", seed, ["cohort"], DRAW_COLS, flag=None)
    return df.select("user_id", "city", "state", "country", "age", "cohort")


# --- books ------------------------------------------------------------------

def clean_books(src: Sources, hi: int = 2024, complete_authors: bool = False,
                canonical_publishers: bool = True) -> DataFrame:
    """Fix ISBNs, repair years from the catalog and hand patches, then clean
    authors, titles and publishers. Text emptied by a step becomes NULL. All steps look
    at one listing alone, but for the choice of canonical publishers."""
    books = repair.remap_values(src.books, src.isbn_fixes, "isbn", flag=None)
    latest = latest_replies(flatten_catalog_responses(src.catalog))
    df = enrich.attach_latest_reply(books, latest)

    year, status = enrich.repaired_year(F.col("year"), hi)
    df = df.withColumns({"year": year, "year_status": status})
    df = repair.apply_patches(df, src.year_patches, "isbn", ["year"], flag="_patched")
    df = df.withColumn("year_status", F.when(F.col("_patched"), "patched").otherwise(F.col("year_status")))

    title, _ = enrich.filled_title(F.col("title"))
    df = df.withColumns({"title": title, "publisher": enrich.filled_publisher(F.col("publisher"))})
    # Written once: each of the following steps reads its column twice, for the
    # distinct texts and for the rows.
    keep = ["isbn", "title", "author", "year", "year_status", "publisher", "cohort"]
    df = written(df.select(*keep, *[c for c in df.columns if c.startswith("reply_")]), "enriched-books")

    df = names.normalize_authors(df, "author", src.stop_words)
    if complete_authors:
        df = df.withColumn("author", enrich.completed_author(F.col("author")))
    df = enrich.drop_reply(df).withColumn("author", names.author_key(F.col("author")))
    df = names.normalize_publishers(df, "publisher", src.stop_words)
    df = written(df.withColumn("publisher", tx.empty_to_null(F.col("publisher"))), "named-books")
    if canonical_publishers:
        df = names.canonicalize_publishers(df, "publisher", "cohort", "isbn")
    df = titles.normalize_titles(df, "title", src.stop_words, src.lexicon)
    return df.withColumn("title", tx.empty_to_null(F.col("title"))).select(*keep)


# --- merge ------------------------------------------------------------------

MERGED_COLS = ["rating_id", "user_id", "isbn", "rating", "title", "author", "year", "publisher",
               "city", "state", "country", "age", "cohort"]


def join_feeds(ratings: DataFrame, books: DataFrame, users: DataFrame) -> DataFrame:
    """Ratings with all columns of their readers and books, within each cohort.

    Readers come first, so that titles and names are never moved with a rating. The
    ratings meet hash tables of the others and are not sorted, so a bestseller or a very
    active reader takes no more memory than others.
    """
    return (ratings.join(users.hint("shuffle_hash"), ["user_id", "cohort"])
            .join(books.hint("shuffle_hash"), ["isbn", "cohort"]))


def merge_cohort(ratings: DataFrame, books: DataFrame, users: DataFrame) -> DataFrame:
    """Inner join of ratings to readers on (user_id, cohort) and to books on
    (isbn, cohort). Orphan ratings vanish; repeated keys multiply rows."""
    r = ratings.select("rating_id", "user_id", "isbn", "rating", "cohort")
    b = books.select("isbn", "cohort", "title", "author", "year", "publisher")
    u = users.select("user_id", "cohort", "city", "state", "country", "age")
    return join_feeds(r, b, u).select(*MERGED_COLS)


def reconcile_merge(ratings: DataFrame, books: DataFrame, users: DataFrame, raw_users: DataFrame) -> DataFrame:
    """The ratings that do not stand exactly once in the merged table, with the number of
    books and readers they meet there and the first reason that applies."""
    def counted(df: DataFrame, key: str, name: str) -> DataFrame:
        return df.groupBy(key, "cohort").agg(F.count("*").alias(name))

    met = (ratings.select("rating_id", "cohort", "user_id", "isbn")
           .join(counted(books, "isbn", "n_books").hint("shuffle_hash"), ["isbn", "cohort"], "left")
           .join(counted(users, "user_id", "n_readers").hint("shuffle_hash"), ["user_id", "cohort"], "left")
           .na.fill(0, ["n_books", "n_readers"])
           .withColumn("n_merged", F.col("n_books") * F.col("n_readers")).where("n_merged <> 1"))
    reason = (F.when(F.col("n_books") == 0, "book_not_listed").when(F.col("_raw").isNull(), "reader_unknown")
              .when(F.col("n_readers") == 0, "reader_dropped").otherwise("repeated"))
    return met.join(counted(raw_users, "user_id", "_raw").hint("shuffle_hash"), ["user_id", "cohort"], "left").select(
        "rating_id", "cohort", "user_id", "isbn", "n_books", "n_readers", "n_merged", reason.alias("reason"))


def union_cohorts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Stack two cohorts, duplicates kept."""
    return old.unionByName(new)


@dataclass
class Cleaned:
    books: DataFrame
    users: DataFrame
    ratings: DataFrame
    merged: DataFrame


def write_by_cohort(df: DataFrame, path: str) -> DataFrame:
    """Write a table partitioned by cohort and read it back in the same column order."""
    df.write.mode("errorifexists").partitionBy("cohort").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def write_merged(ratings: DataFrame, books: DataFrame, users: DataFrame, path: str) -> DataFrame:
    """Merge tables that were written per cohort and write the result in the same way.

    Each cohort is merged on its own from its own files. Writing both at once would
    sort all merged rows by cohort, and those of a bestseller in one task.
    """
    cohorts = [r["cohort"] for r in ratings.select("cohort").distinct().where("cohort is not null").collect()]
    for cohort in cohorts:
        own = (df.where(F.col("cohort") == F.lit(cohort)) for df in (ratings, books, users))
        merge_cohort(*own).drop("cohort").write.parquet(os.path.join(path, f"cohort={quote(str(cohort), safe=' ')}"))
    return ratings.sparkSession.read.parquet(path).select(*MERGED_COLS)


def clean_sources(src: Sources, seed: int = DEFAULT_SEED, out_dir: str | None = None) -> Cleaned:
    """Clean the three feeds, write them per cohort, merge the written tables
    and write the merged table per cohort.

    The three cleanings do not depend on each other, so their writes are
    submitted together from three threads; the scheduler runs their stages
    side by side when one of them alone does not fill the cluster.
    """
    out_dir = out_dir or new_run_dir(src.ratings.sparkSession, "cleaned")
    plans = {
        "books": lambda: clean_books(src),
        "users": lambda: clean_users(src.users, src.country_aliases, seed),
        "ratings": lambda: clean_ratings(src.ratings, src.isbn_fixes),
    }
    with ThreadPoolExecutor(max_workers=len(plans)) as pool:
        futures = {name: pool.submit(lambda n=name, p=plan: write_by_cohort(p(), os.path.join(out_dir, n)))
                   for name, plan in plans.items()}
        done = {name: f.result() for name, f in futures.items()}
    merged = write_merged(done["ratings"], done["books"], done["users"], os.path.join(out_dir, "merged"))
    return Cleaned(done["books"], done["users"], done["ratings"], merged)
