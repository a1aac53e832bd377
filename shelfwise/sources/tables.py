"""Declared schemas of the raw feeds and the readers that use them.

Schemas are declared, never inferred: inference would turn an ISBN such as
``0123456789`` into a number and drop its leading zero.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts that mean "missing" in the raw feeds; matched exactly (case and
# surrounding spaces matter).
NULL_TOKENS = ["", "n/a", "N/A", "NA", "nan", "NaN", "null", "NULL", "None"]

BOOKS_RAW = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("year", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("cohort", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

USERS_RAW = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("age", T.StringType()),
    T.StructField("cohort", T.StringType()),
    T.StructField("loaded_at", T.TimestampType()),
])

RATINGS_RAW = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("rating", T.StringType()),
    T.StructField("cohort", T.StringType()),
    T.StructField("rated_at", T.TimestampType()),
    T.StructField("loaded_at", T.TimestampType()),
])

CATALOG_RESPONSES = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ISBN_FIXES = T.StructType([
    T.StructField("old_value", T.StringType()),
    T.StructField("new_value", T.StringType()),
])

YEAR_PATCHES = T.StructType([
    T.StructField("isbn", T.StringType()),
    T.StructField("year", T.IntegerType()),
])

COUNTRY_ALIASES = T.StructType([
    T.StructField("alias", T.StringType()),
    T.StructField("is_regex", T.BooleanType()),
    T.StructField("country", T.StringType()),
    T.StructField("priority", T.IntegerType()),
])

LEXICON = T.StructType([
    T.StructField("form", T.StringType()),
    T.StructField("lemma", T.StringType()),
])

STOP_WORDS = T.StructType([T.StructField("word", T.StringType())])

SCHEMAS = {
    "books_raw": BOOKS_RAW,
    "users_raw": USERS_RAW,
    "ratings_raw": RATINGS_RAW,
    "catalog_responses": CATALOG_RESPONSES,
    "isbn_fixes": ISBN_FIXES,
    "year_patches": YEAR_PATCHES,
    "country_aliases": COUNTRY_ALIASES,
    "lexicon": LEXICON,
    "stop_words": STOP_WORDS,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def is_folder(spark: SparkSession, path: str) -> bool:
    files, where = _file_system(spark, path)
    return files.exists(where) and files.getFileStatus(where).isDirectory()


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema: ``NAME.parquet``, or
    where there is none ``NAME.csv``, a header CSV file or folder."""
    from shelfwise.sources.csv import read_csv_table

    files, where = _file_system(spark, table_path(tables_dir, name))
    if files.exists(where):
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
    return read_csv_table(spark, os.path.join(tables_dir, f"{name}.csv"), SCHEMAS[name], null_tokens=[])


def null_if_token(col: Column, tokens: list[str] | None = None) -> Column:
    """NULL where the text equals one of the null tokens, else the text."""
    tokens = NULL_TOKENS if tokens is None else tokens
    return F.when(col.isin(tokens), F.lit(None).cast("string")).otherwise(col)


def nullify_tokens(df: DataFrame, cols: list[str] | None = None,
                   tokens: list[str] | None = None) -> DataFrame:
    """Turn null tokens into NULL in the given (default: all string) columns."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    return df.withColumns({c: null_if_token(F.col(c), tokens) for c in cols})


def load_with_null_tokens(spark: SparkSession, tables_dir: str, name: str,
                          tokens: list[str] | None = None) -> DataFrame:
    """Read a raw table with its declared schema, null tokens made missing.

    Every row is kept; only text columns change.
    """
    return nullify_tokens(read_table(spark, tables_dir, name), tokens=tokens)
