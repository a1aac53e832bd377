"""Table-folder entry points: each job takes a session and the folder that
holds the raw parquet tables, and returns its result as a DataFrame.

Jobs that the flows describe as written (cleaned, merged and prediction
tables, exported files) write below a fresh folder of the session's shared
work folder (``spark.checkpoint.dir``) and return what they read back, which
also cuts the lineage of the later steps.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import activity, asof, editions, enrich, evaluate, features, names, quality, recommend, repair
from shelfwise.operators import frequent, intervals, isbns, lookups, misspellings, reading_list, similarity, titles
from shelfwise.plans import cleaning, recommendation, reports
from shelfwise.plans.cleaning import DEFAULT_SEED, Sources
from shelfwise.session import new_run_dir, written
from shelfwise.sources import catalog, csv, tables

AGE_EDGES = [13, 20, 30, 40, 50, 60, 70, 80, 90, 100]


def _src(spark: SparkSession, tables_dir: str) -> Sources:
    return Sources.read(spark, tables_dir)


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path).select(*df.columns)


def _latest(src: Sources) -> DataFrame:
    return catalog.latest_replies(catalog.flatten_catalog_responses(src.catalog))


def _fixed_books(src: Sources) -> DataFrame:
    return repair.remap_values(src.books, src.isbn_fixes, "isbn", flag=None)


# --- written intermediates ---------------------------------------------------

def cleaned_tables(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                   out_dir: str | None = None) -> cleaning.Cleaned:
    """Clean the three feeds, merge them and write all four tables per cohort.

    The tables are cleaned anew on every call. To share them between reports, give
    an ``out_dir`` and read it with :func:`read_cleaned_tables`.
    """
    return cleaning.clean_sources(_src(spark, tables_dir), seed, out_dir)


_CLEANED_COLS = {
    "books": ["isbn", "title", "author", "year", "year_status", "publisher", "cohort"],
    "users": ["user_id", "city", "state", "country", "age", "cohort"],
    "ratings": ["rating_id", "user_id", "isbn", "rating", "isbn_ok", "rating_is_integer",
                "rating_in_range", "cohort", "rated_at"],
    "merged": cleaning.MERGED_COLS,
}


def read_cleaned_tables(spark: SparkSession, out_dir: str) -> cleaning.Cleaned:
    """The tables that :func:`cleaned_tables` wrote to ``out_dir``."""
    read = {n: spark.read.parquet(os.path.join(out_dir, n)).select(*cols) for n, cols in _CLEANED_COLS.items()}
    return cleaning.Cleaned(read["books"], read["users"], read["ratings"], read["merged"])


def merged_table(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The merged table of both cohorts, cleaned from the raw tables and written per cohort."""
    return cleaned_tables(spark, tables_dir, seed).merged


def _predictions(spark: SparkSession, tables_dir: str, **kw) -> DataFrame:
    merged = merged_table(spark, tables_dir)
    pred = recommend.predict_ratings(recommendation.inputs_from_merged(merged), **kw)
    return _write(pred, os.path.join(new_run_dir(spark, "predictions"), "predictions"))


# --- scans, sources and sinks ----------------------------------------------

def load_with_null_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader records with their declared schema; null tokens in text columns become NULL."""
    return tables.load_with_null_tokens(spark, tables_dir, "users_raw")


def flatten_catalog_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog replies as typed columns; unparseable or failed replies give no book fields."""
    return catalog.flatten_catalog_responses(tables.read_table(spark, tables_dir, "catalog_responses"))


def write_cleaned_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned readers written as header CSV and read back with the declared schema."""
    src = _src(spark, tables_dir)
    users = cleaning.clean_users(src.users, src.country_aliases, DEFAULT_SEED)
    path = os.path.join(new_run_dir(spark, "users-csv"), "users")
    csv.write_csv_table(users, path)
    return csv.read_csv_table(spark, path, users.schema, null_tokens=[])


def export_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored predictions written as header CSV (row id, reader, book, prediction) and read back."""
    pred = _predictions(spark, tables_dir)
    path = os.path.join(new_run_dir(spark, "export"), "predictions_csv")
    evaluate.export_predictions(pred, path)
    return evaluate.read_exported(spark, path)


# --- profiling and validation ------------------------------------------------

def null_profile(spark: SparkSession, tables_dir: str,
                 table_names: tuple[str, ...] = ("books_raw", "users_raw", "ratings_raw")) -> DataFrame:
    """Present and missing values per column of the raw feeds, with each table's total missing."""
    parts = [quality.null_profile(tables.read_table(spark, tables_dir, t)).select(F.lit(t).alias("table"), "*")
             for t in table_names]
    return reduce(DataFrame.unionByName, parts)


def value_frequencies(spark: SparkSession, tables_dir: str, column: str = "country") -> DataFrame:
    """Rows per distinct raw value of one reader column (default: country), NULL included."""
    return quality.value_frequencies(tables.read_table(spark, tables_dir, "users_raw"), column)


def frequent_values(spark: SparkSession, tables_dir: str, min_share: float = 0.01,
                    table_names: tuple[str, ...] = ("books_raw", "users_raw", "ratings_raw")) -> DataFrame:
    """The values that dominate each column of the raw feeds, such as placeholders and
    defaults: those that at least ``min_share`` of a table's rows hold."""
    parts = [frequent.frequent_values(tables.read_table(spark, tables_dir, t), min_share).select(F.lit(t).alias("table"), "*")
             for t in table_names]
    return reduce(DataFrame.unionByName, parts)


def age_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader ages (digits kept, outside 13..100 blanked) counted in fixed bins, empty bins kept."""
    users = repair.extract_age(tables.read_table(spark, tables_dir, "users_raw"))
    return quality.histogram(users, "age", AGE_EDGES)


def audit_isbn_format(spark: SparkSession, tables_dir: str,
                      table_names: tuple[str, ...] = ("books_raw", "ratings_raw")) -> DataFrame:
    """Listings and ratings whose ISBN is missing or not a well-formed ISBN-10 or ISBN-13."""
    parts = [quality.audit_isbn_format(tables.read_table(spark, tables_dir, t), t) for t in table_names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def audit_integer_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings whose score text is not an optional minus sign and digits."""
    return quality.audit_integer(tables.read_table(spark, tables_dir, "ratings_raw"), "rating_id", "rating")


def audit_rating_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Integer ratings outside 0..10."""
    return quality.audit_range(tables.read_table(spark, tables_dir, "ratings_raw"), "rating_id", "rating")


def year_error_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per publication-year error class (non-integer, zero, early, future, valid) and in total."""
    return quality.year_error_counts(tables.read_table(spark, tables_dir, "books_raw"))


def repair_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How year repairs ended: kept, repaired, or why the repair failed, with a total."""
    return quality.repair_outcome_counts(repair_years(spark, tables_dir))


# --- repairs -----------------------------------------------------------------

def remap_isbns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings with known bad ISBN spellings replaced by the correct ISBN, flagged."""
    src = _src(spark, tables_dir)
    return repair.remap_values(src.ratings, src.isbn_fixes, "isbn", flag="was_fixed")


def correct_damaged_isbns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISBNs with a typing error and the one listed ISBN that was meant, so that their
    ratings and listings can take part in the merge."""
    src = _src(spark, tables_dir)
    return isbns.correct_damaged(_fixed_books(src), repair.remap_values(src.ratings, src.isbn_fixes, "isbn", flag=None))


def apply_year_patches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing years overwritten from the hand-corrections table, flagged."""
    src = _src(spark, tables_dir)
    books = _fixed_books(src).withColumn("year", enrich.parse_year(F.col("year")))
    patched = repair.apply_patches(books, src.year_patches, "isbn", ["year"], flag="patched")
    return patched.select("isbn", "year", "patched", "cohort")


def extract_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader ages read from messy text; values outside 13..100 blanked."""
    users = tables.read_table(spark, tables_dir, "users_raw")
    return repair.extract_age(users.withColumn("age_raw", F.col("age")), "age_raw") \
        .select("user_id", "cohort", "age_raw", "age")


def impute_age_hot_deck(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Missing reader ages filled with seeded draws from the observed ages of the same cohort."""
    users = tables.read_table(spark, tables_dir, "users_raw")
    aged = repair.extract_age(users.withColumn("age_raw", F.col("age")), "age_raw")
    filled = repair.impute_hot_deck(aged, "age", seed, ["cohort"],
                                    ["user_id", "loaded_at", "city", "state", "country", "age_raw"])
    return filled.select("user_id", "cohort", "age", "imputed")


def drop_missing_rows(spark: SparkSession, tables_dir: str,
                      columns: tuple[str, ...] = ("city", "state", "country")) -> DataFrame:
    """Reader rows with every listed column present and non-empty."""
    return repair.drop_missing(tables.read_table(spark, tables_dir, "users_raw"), list(columns))


def sample_exact_rows(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Seeded exact samples of the merged cohorts (5,000 history and 1,000 target rows)."""
    return recommendation.sample_cohorts(merged_table(spark, tables_dir), seed)


# --- catalog enrichment ------------------------------------------------------

def repair_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero and future years replaced from the latest catalog date, with the repair status."""
    src = _src(spark, tables_dir)
    return enrich.repair_years(_fixed_books(src), _latest(src)).select("isbn", "year", "year_status", "cohort")


def fill_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing titles filled from the latest catalog reply's long title, else its title."""
    src = _src(spark, tables_dir)
    return enrich.fill_titles(_fixed_books(src), _latest(src)).select("isbn", "title", "filled", "cohort")


def fill_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing publishers filled from the latest catalog reply; Unknown when it has none."""
    src = _src(spark, tables_dir)
    return enrich.fill_publishers(_fixed_books(src), _latest(src)).select("isbn", "publisher", "cohort")


def complete_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-word cleaned authors replaced by the catalog's first author when that has two or more words."""
    src = _src(spark, tables_dir)
    books = names.normalize_authors(_fixed_books(src), "author", src.stop_words)
    return enrich.complete_authors(books, _latest(src)).select("isbn", "cohort", "author")


def enrich_books_from_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years, titles and publishers filled from the latest reply; the number
    of unparseable replies is written as a small report beside the result."""
    src = _src(spark, tables_dir)
    flat = catalog.flatten_catalog_responses(src.catalog)
    run = new_run_dir(spark, "enrich")
    (flat.agg(F.count(F.lit(1)).alias("replies"),
              F.count_if((F.col("status") == 200) & ~F.col("parse_ok")).alias("unparseable"))
         .write.parquet(os.path.join(run, "parse_report")))
    df = enrich.fill_all(enrich.attach_latest_reply(_fixed_books(src), catalog.latest_replies(flat)))
    return df.select("isbn", "title", "author", "year", "year_status", "publisher", "cohort")


def enrich_books_as_of_loading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Years, titles and publishers filled from the latest catalog reply that had come when
    each listing was loaded, so that later replies never change past results."""
    src = _src(spark, tables_dir)
    df = asof.attach_reply_as_of(_fixed_books(src), catalog.flatten_catalog_responses(src.catalog))
    return enrich.fill_all(df).select("isbn", "title", "author", "year", "year_status", "publisher", "cohort",
                                      "loaded_at", "fetched_at")


def plan_catalog_lookups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The books that still need a catalog lookup, since they lack a year, title or publisher
    and were never asked for or got no answer; most-rated first."""
    src = _src(spark, tables_dir)
    ratings = repair.remap_values(src.ratings.select("isbn"), src.isbn_fixes, "isbn", flag=None)
    return lookups.plan_lookups(_fixed_books(src), ratings, _latest(src), src.year_patches)


# --- text normalisation ------------------------------------------------------

def normalize_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader city, state and country trimmed, lower-cased and reduced to ASCII letters and spaces."""
    users = tables.read_table(spark, tables_dir, "users_raw")
    return names.normalize_locations(users, cleaning.LOCATION_COLS) \
        .select("user_id", "cohort", "city", "state", "country")


def standardize_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reader country text mapped to one canonical country through the alias table."""
    src = _src(spark, tables_dir)
    users = src.users.select("user_id", "cohort", F.col("country").alias("country_raw"),
                             names.normalize_location(F.col("country")).alias("country"))
    return names.standardize_countries(users, "country", src.country_aliases)


def _books_text(spark: SparkSession, tables_dir: str, col: str) -> tuple[Sources, DataFrame]:
    src = _src(spark, tables_dir)
    return src, src.books.select("isbn", "cohort", col)


def remove_stopwords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased titles without stop words, order and repeats kept."""
    src, books = _books_text(spark, tables_dir, "title")
    return titles.remove_stopwords(books, "title", src.stop_words)


def spell_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles with integer tokens written out as English number words."""
    return titles.spell_numbers(_books_text(spark, tables_dir, "title")[1], "title")


def lemmatize_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title tokens replaced by their noun lemma from the lexicon."""
    src, books = _books_text(spark, tables_dir, "title")
    return titles.lemmatize(books, "title", src.lexicon)


def stem_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title tokens reduced to their Porter stems."""
    return titles.stem(_books_text(spark, tables_dir, "title")[1], "title")


def normalize_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Titles normalised into stemmed content words for matching."""
    src, books = _books_text(spark, tables_dir, "title")
    return titles.normalize_titles(books, "title", src.stop_words, src.lexicon)


def normalize_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Author names without bracketed notes, punctuation, honorifics, stop words and et al."""
    src, books = _books_text(spark, tables_dir, "author")
    return names.normalize_authors(books, "author", src.stop_words)


def author_match_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned author names reduced to an initial-plus-surname key that ignores token order."""
    books = normalize_authors(spark, tables_dir)
    return books.withColumn("author", names.author_key(F.col("author")))


def find_misspelt_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned author names that are one character apart, the rarer one first, with their
    listings and the titles that they share."""
    src = _src(spark, tables_dir)
    books = titles.normalize_titles(src.books.select("author", "title"), "title", src.stop_words, src.lexicon)
    return misspellings.misspelt_authors(names.normalize_authors(written(books, "titled-authors"), "author", src.stop_words))


def normalize_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publisher names without notes, punctuation, plurals, numbers, trade words and single letters."""
    src, books = _books_text(spark, tables_dir, "publisher")
    return names.normalize_publishers(books, "publisher", src.stop_words)


def publisher_token_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each publisher token per cohort, its first appearance and its rank."""
    return names.publisher_token_frequencies(normalize_publishers(spark, tables_dir))


def canonicalize_publishers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each publisher name replaced by its own best-ranked token within the cohort."""
    return names.canonicalize_publishers(normalize_publishers(spark, tables_dir)) \
        .select("isbn", "cohort", "publisher")


# --- cleaning flows ----------------------------------------------------------

def clean_users(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Cleaned readers, written per cohort, with missing counts before and after."""
    src = _src(spark, tables_dir)
    run = new_run_dir(spark, "clean-users")
    users = cleaning.write_by_cohort(cleaning.clean_users(src.users, src.country_aliases, seed),
                             os.path.join(run, "users"))
    reports.table_checks(src.users, "users", "raw").unionByName(
        reports.table_checks(users, "users", "clean")).write.parquet(os.path.join(run, "profile"))
    return users


def clean_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ratings, written per cohort, with format, type and range audit counts."""
    src = _src(spark, tables_dir)
    run = new_run_dir(spark, "clean-ratings")
    ratings = cleaning.write_by_cohort(cleaning.clean_ratings(src.ratings, src.isbn_fixes),
                               os.path.join(run, "ratings"))
    (ratings.groupBy("cohort")
            .agg(F.count_if(~F.col("isbn_ok")).alias("bad_isbn"),
                 F.count_if(~F.col("rating_is_integer")).alias("non_integer_rating"),
                 F.count_if(~F.col("rating_in_range")).alias("out_of_range_rating"))
            .write.parquet(os.path.join(run, "audit")))
    return ratings


def clean_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned books, written per cohort, with year classes and missing
    counts before and after cleaning."""
    src = _src(spark, tables_dir)
    run = new_run_dir(spark, "clean-books")
    books = cleaning.write_by_cohort(cleaning.clean_books(src), os.path.join(run, "books"))
    reports.table_checks(src.books, "books", "raw", isbn="isbn", year="year").unionByName(
        reports.table_checks(books, "books", "clean", isbn="isbn", year="year")) \
        .write.parquet(os.path.join(run, "profile"))
    return books


def merge_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned ratings joined to cleaned books and readers within each cohort."""
    return merged_table(spark, tables_dir)


def reconcile_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating that the merge loses or multiplies, with the reason."""
    c = cleaned_tables(spark, tables_dir)
    return cleaning.reconcile_merge(c.ratings, c.books, c.users, tables.read_table(spark, tables_dir, "users_raw"))


def link_book_editions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ISBNs grouped into works: those with the same cleaned title and author, directly or in a chain."""
    return editions.link_editions(written(cleaning.clean_books(_src(spark, tables_dir)), "books"))


def union_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The old and new merged tables stacked, duplicates and cohort labels kept."""
    merged = merged_table(spark, tables_dir)
    return cleaning.union_cohorts(merged.where(F.col("cohort") == "old"),
                                  merged.where(F.col("cohort") == "new"))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Issue counts per table and check, for the raw and the cleaned tables."""
    src = _src(spark, tables_dir)
    c = cleaned_tables(spark, tables_dir)
    return reports.data_quality_report(src.books, src.users, src.ratings, c.books, c.users, c.ratings)


def data_quality_report_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The data-quality report split by cohort, since each cohort is cleaned
    on its own and their issues differ: cohort, table, check, stage, n."""
    src = _src(spark, tables_dir)
    c = cleaned_tables(spark, tables_dir)
    report = reports.data_quality_report(src.books, src.users, src.ratings, c.books, c.users, c.ratings,
                                         by=["cohort"])
    return report.where(F.col("check") != "missing_cohort").select("cohort", "table", "check", "stage", "n")


# --- aggregations ------------------------------------------------------------

def ratings_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows per reader and cohort."""
    return activity.ratings_per_user(tables.read_table(spark, tables_dir, "ratings_raw"))


def activity_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readers per number of rating rows, per cohort, with a (0, 0) row."""
    return activity.activity_distribution(tables.read_table(spark, tables_dir, "ratings_raw"))


def history_activity_distribution(spark: SparkSession, tables_dir: str,
                                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Readers per number of rated rows in the merged history, for the whole
    history (scope ``full``) and for the seeded history sample that the
    sampled recommendation run uses (scope ``sample``: 5,000 rows drawn,
    then untitled rows dropped). Each scope has a (0, 0) row. Comparing the
    two shows how much reader activity the sample keeps."""
    merged = merged_table(spark, tables_dir)
    old = merged.where(F.col("cohort") == "old").select("user_id", "isbn", "title")
    sample = repair.drop_missing(repair.sample_exact(old, recommendation.HISTORY_SAMPLE, seed), ["title"])
    scoped = (old.select(F.lit("full").alias("cohort"), "user_id")
                 .unionByName(sample.select(F.lit("sample").alias("cohort"), "user_id")))
    return activity.activity_distribution(scoped).select(
        F.col("cohort").alias("scope"), "n_ratings", "n_users")


def item_mean_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    src = _src(spark, tables_dir)
    ratings = cleaning.clean_ratings(src.ratings, src.isbn_fixes).where(F.col("cohort") == "old")
    return activity.item_mean_rating(ratings)


def rating_vs_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cohort and listed book: rating rows, integer ratings and their mean."""
    src = _src(spark, tables_dir)
    ratings = cleaning.clean_ratings(src.ratings, src.isbn_fixes)
    return activity.rating_vs_popularity(ratings, _fixed_books(src)) \
        .select("cohort", "isbn", "n_ratings", "n_scored", "mean_rating")


# --- features and similarity --------------------------------------------------

def title_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF title weights with each titled merged row as one document."""
    return features.title_tfidf(merged_table(spark, tables_dir), "row")


def title_tfidf_per_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    """TF-IDF title weights with each distinct (isbn, title) counted once."""
    return features.title_tfidf(merged_table(spark, tables_dir), "item")


def cosine_similarity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cosine similarity of each new document to each old document sharing a title term."""
    merged = merged_table(spark, tables_dir)
    docs = features.documents(merged.select("isbn", "title", "cohort").where(F.col("title") != ""))
    vectors = features.title_vectors(docs, "row")
    new_docs = features.documents(merged.where(F.col("cohort") == "new")).select("isbn", "title")
    old_docs = features.documents(merged.where(F.col("cohort") == "old")).select("isbn", "title")
    return similarity.book_pairs(new_docs, old_docs, vectors)


def similar_books_top_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each new book, its k most similar old books by title."""
    return _similar_books(spark, tables_dir, k, "cosine")


def similar_books_top_k_euclidean(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """For each new book, the k old books whose titles are nearest by Euclidean similarity."""
    return _similar_books(spark, tables_dir, k, "euclidean")


def _similar_books(spark: SparkSession, tables_dir: str, k: int, metric: str) -> DataFrame:
    merged = merged_table(spark, tables_dir)
    docs = written(features.documents(merged), "documents")
    vectors = written(features.title_vectors(docs), "vectors")
    new, old = (merged.where(F.col("cohort") == c).select("isbn", "title") for c in ("new", "old"))
    return similarity.top_k_books(features.documents(new), features.documents(old), vectors, k, metric)


def euclidean_similarity_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Euclidean title similarity of each new rating to each candidate book its reader rated."""
    return recommend.euclidean_pairs(recommendation.inputs_from_merged(merged_table(spark, tables_dir)))


# --- prediction ----------------------------------------------------------------

def history_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each new rating, the history books its reader rated, with their document counts."""
    return recommend.history_candidates(recommendation.inputs_from_merged(merged_table(spark, tables_dir)))


def top_k_neighbours(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k most similar candidate documents of each new rating."""
    return recommend.top_k_neighbours(recommendation.inputs_from_merged(merged_table(spark, tables_dir)), k)


def exact_match_rating(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New ratings whose title matches a book the reader rated, with that rating."""
    return recommend.exact_matches(recommendation.inputs_from_merged(merged_table(spark, tables_dir)))


def predict_new_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted new ratings from title similarity (cosine, top 3, documents as places), written."""
    return _predictions(spark, tables_dir)


def predict_ratings_distinct_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As predict_new_ratings, with each candidate book taking at most one place."""
    return _predictions(spark, tables_dir, distinct=True)


def predict_ratings_item_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As the distinct-neighbour prediction, with TF-IDF fitted on distinct books."""
    return _predictions(spark, tables_dir, distinct=True, unit="item")


def predict_ratings_euclidean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As predict_new_ratings, with Euclidean similarity of titles."""
    return _predictions(spark, tables_dir, metric="euclidean")


def predict_ratings_sampled(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Predictions on seeded samples of 5,000 history and 1,000 target rows."""
    merged = merged_table(spark, tables_dir)
    return recommend.predict_ratings(recommendation.sampled_inputs(merged, seed))


def _predictions_by_method(spark: SparkSession, tables_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    inputs = recommendation.inputs_from_merged(merged_table(spark, tables_dir))
    return {m: written(recommend.predict_ratings(inputs, metric=m), m) for m in ("cosine", "euclidean")}, inputs.history


def compare_prediction_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Errors of cosine and Euclidean predictions and of plain reader means on the same new ratings."""
    return evaluate.compare_methods(*_predictions_by_method(spark, tables_dir))


def prediction_error_interval(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """The error of each prediction method and its gain over plain reader means, each with the
    interval in which it could lie by chance."""
    return intervals.error_intervals(evaluate.common_errors(*_predictions_by_method(spark, tables_dir)), "reader_mean", seed)


def recommend_books_to_readers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """For each reader with a history, the k new books that they haven't rated in either
    cohort and are predicted to rate highest."""
    c = cleaned_tables(spark, tables_dir)
    return reading_list.books_to_read(recommendation.inputs_from_merged(c.merged), c.ratings, k)


# --- evaluation ----------------------------------------------------------------

def mean_absolute_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean absolute error of the predictions, with scored and total rows."""
    return evaluate.mean_absolute_error(_predictions(spark, tables_dir))


def calibration_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean prediction per actual rating and the unweighted mean of those means."""
    return evaluate.calibration_table(_predictions(spark, tables_dir))


def evaluate_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calibration rows per actual rating, each carrying the report-wide error figures."""
    return evaluate.evaluate_predictions(_predictions(spark, tables_dir))


def high_predictions(spark: SparkSession, tables_dir: str, threshold: float = 8) -> DataFrame:
    """Predictions at or above the threshold, numbered by prediction then actual rating."""
    return evaluate.high_predictions(_predictions(spark, tables_dir), threshold)


def top_recommended_books(spark: SparkSession, tables_dir: str, threshold: float = 8) -> DataFrame:
    """New books ranked by how many of their predictions reach the threshold."""
    return evaluate.top_recommended_books(_predictions(spark, tables_dir), threshold)


def full_recommendation_run(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """Raw tables -> cleaned and merged tables (written) -> predictions
    (written) -> error and calibration report (written) -> exported CSV ->
    the ranking of new books by high predictions."""
    run = new_run_dir(spark, "recommendation-run")
    cleaned = cleaned_tables(spark, tables_dir, seed, os.path.join(run, "tables"))
    pred = recommend.predict_ratings(recommendation.inputs_from_merged(cleaned.merged))
    pred = _write(pred, os.path.join(run, "predictions"))
    evaluate.evaluate_predictions(pred).write.parquet(os.path.join(run, "evaluation"))
    evaluate.export_predictions(pred, os.path.join(run, "export"))
    top = evaluate.top_recommended_books(pred)
    return _write(top, os.path.join(run, "top_books"))


# --- streaming and upserts ------------------------------------------------------

def ratings_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream ratings_raw into a deduplicated ratings table, then restart the
    stream from its checkpoint (which must find nothing new) and read the table."""
    from shelfwise.streaming.ratings_ingest import ingest_ratings, read_ratings_table
    run = new_run_dir(spark, "ratings-stream")
    fixes = tables.read_table(spark, tables_dir, "isbn_fixes")
    table, checkpoint = os.path.join(run, "ratings"), os.path.join(run, "checkpoint")
    for _ in range(2):
        ingest_ratings(spark, tables.table_path(tables_dir, "ratings_raw"), fixes, table, checkpoint)
    return read_ratings_table(spark, table)


def catalog_response_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the catalog replies into the keyed table in two batches split at
    the median fetch time, then apply the second batch again."""
    from shelfwise.streaming.catalog_upsert import read_catalog_table, upsert_replies
    replies = tables.read_table(spark, tables_dir, "catalog_responses")
    table = os.path.join(new_run_dir(spark, "catalog-table"), "catalog")
    ts = F.unix_micros(F.col("fetched_at"))
    median = replies.select(ts.alias("t")).approxQuantile("t", [0.5], 0.01)
    cut = median[0] if median else 0
    early, late = replies.where(ts <= F.lit(cut)), replies.where(ts > F.lit(cut))
    for batch in (early, late, late):
        upsert_replies(table, batch)
    return read_catalog_table(spark, table)
