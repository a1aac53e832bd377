"""Profiles and audits. Each returns its findings as a table and changes no row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.operators.repair import integer_or_null, is_integer_text, isbn_ok, out_of_range
from shelfwise.sources.tables import NULL_TOKENS


def is_missing(df: DataFrame, col: str, tokens: list[str] | None = None) -> Column:
    tokens = NULL_TOKENS if tokens is None else tokens
    c = F.col(col)
    if isinstance(df.schema[col].dataType, T.StringType):
        return c.isNull() | c.isin(tokens)
    return c.isNull()


def null_profile(df: DataFrame, tokens: list[str] | None = None) -> DataFrame:
    """Present and missing counts per column, plus the table's total missing.

    One pass: a single aggregate of per-column counts, then unpivoted.
    """
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(is_missing(df, c, tokens)).alias(f"_m{i}") for i, c in enumerate(cols)]
    wide = df.agg(*aggs)
    total = sum((F.col(f"_m{i}") for i in range(len(cols))), F.lit(0))
    wide = wide.withColumn("_total", total)
    out = wide.select(
        F.inline(F.array(*[
            F.struct(F.lit(c).alias("column"),
                     (F.col("_rows") - F.col(f"_m{i}")).alias("n_present"),
                     F.col(f"_m{i}").alias("n_missing"),
                     F.col("_total").alias("total_missing"))
            for i, c in enumerate(cols)])))
    return out.select("column", F.col("n_present").cast("bigint"),
                      F.col("n_missing").cast("bigint"), F.col("total_missing").cast("bigint"))


def value_frequencies(df: DataFrame, col: str) -> DataFrame:
    """Rows per distinct exact value, NULL as its own value."""
    return df.groupBy(F.col(col).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("n"))


def histogram(df: DataFrame, col: str, edges: list[int]) -> DataFrame:
    """Counts per bin [lo, hi); the last bin also holds hi. Empty bins are kept.

    One aggregate with a conditional count per bin, so no join is needed to
    keep empty bins.
    """
    c = F.col(col)
    bins = list(zip(edges[:-1], edges[1:]))
    aggs = []
    for i, (lo, hi) in enumerate(bins):
        upper = (c <= hi) if i == len(bins) - 1 else (c < hi)
        aggs.append(F.count_if((c >= lo) & upper).alias(f"_b{i}"))
    wide = df.agg(*aggs)
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(lo).cast("int").alias("lo"), F.lit(hi).cast("int").alias("hi"),
                 F.col(f"_b{i}").cast("bigint").alias("n"))
        for i, (lo, hi) in enumerate(bins)])))


def audit_isbn_format(df: DataFrame, source: str, col: str = "isbn") -> DataFrame:
    """Rows whose ISBN is missing or not well formed (no checksum test)."""
    return (df.where(~isbn_ok(F.col(col)))
              .select(F.lit(source).alias("source"), F.col(col).alias("isbn"),
                      F.length(col).cast("int").alias("n_chars")))


def audit_integer(df: DataFrame, key: str, col: str) -> DataFrame:
    """Rows whose value cannot be read as an integer (missing included)."""
    return df.where(~is_integer_text(F.col(col))).select(key, F.col(col).alias("value"))


def audit_range(df: DataFrame, key: str, col: str, lo: int = 0, hi: int = 10) -> DataFrame:
    """Rows whose integer value is outside [lo, hi]; non-integers are not flagged.
    An integer that does not fit an int is listed with a missing value."""
    return df.where(out_of_range(F.col(col), lo, hi)).select(key, integer_or_null(F.col(col)).alias(col))


YEAR_CLASSES = ["non_integer", "zero", "early", "future", "valid"]


def year_class(col: Column, lo: int = 1900, hi: int = 2024) -> Column:
    """First matching class of a year given as text."""
    text = F.trim(col)
    digits = text.rlike(r"^[0-9]+\z")
    value = text.try_cast("double")
    return (F.when(col.isNull() | ~F.coalesce(digits, F.lit(False)), "non_integer")
             .when(value == 0, "zero")
             .when(value < lo, "early")
             .when(value > hi, "future")
             .otherwise("valid"))


def year_error_counts(df: DataFrame, col: str = "year", lo: int = 1900, hi: int = 2024) -> DataFrame:
    """Counts of the five year classes, all present, plus their total."""
    cls = year_class(F.col(col), lo, hi)
    return _class_counts(df.select(cls.alias("_c")), "_c", YEAR_CLASSES, "class")


REPAIR_STATUSES = ["ok", "repaired", "non_integer", "no_date", "lookup_failed",
                   "empty_date", "bad_date"]


def repair_outcome_counts(df: DataFrame, col: str = "year_status") -> DataFrame:
    """Counts of each year repair outcome, all present, plus their total."""
    return _class_counts(df, col, REPAIR_STATUSES, "status")


def _class_counts(df: DataFrame, col: str, classes: list[str], name: str) -> DataFrame:
    aggs = [F.count_if(F.col(col) == c).alias(f"_k{i}") for i, c in enumerate(classes)]
    aggs.append(F.count(F.lit(1)).alias("_total"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias(name), F.col(f"_k{i}").cast("bigint").alias("n"))
               for i, c in enumerate(classes)]
    entries.append(F.struct(F.lit("total").alias(name), F.col("_total").cast("bigint").alias("n")))
    return wide.select(F.inline(F.array(*entries)))
