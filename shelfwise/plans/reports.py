"""The data-quality report: issue counts per table, raw and clean."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.quality import YEAR_CLASSES, is_missing, year_class
from shelfwise.operators.repair import is_integer_text, isbn_ok, out_of_range


def table_checks(df: DataFrame, table: str, stage: str, isbn: str | None = None,
                 rating: str | None = None, year: str | None = None,
                 by: list[str] | None = None) -> DataFrame:
    """One aggregate pass computing every check that applies to the table,
    per group of ``by`` when given (the group columns lead the output)."""
    checks: list[tuple[str, F.Column]] = [("rows", F.count(F.lit(1)))]
    checks += [(f"missing_{c}", F.count_if(is_missing(df, c))) for c in df.columns]
    if isbn:
        checks.append(("bad_isbn", F.count_if(~isbn_ok(F.col(isbn)))))
    if rating:
        text = F.col(rating).cast("string")
        checks.append(("non_integer_rating", F.count_if(~is_integer_text(text))))
        checks.append(("out_of_range_rating", F.count_if(out_of_range(text, 0, 10))))
    if year:
        cls = year_class(F.col(year).cast("string"))
        checks += [(f"year_{c}", F.count_if(cls == c)) for c in YEAR_CLASSES]
    aggs = [agg.alias(f"_c{i}") for i, (_, agg) in enumerate(checks)]
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return wide.select(*(by or []), F.inline(F.array(*[
        F.struct(F.lit(table).alias("table"), F.lit(name).alias("check"), F.lit(stage).alias("stage"),
                 F.col(f"_c{i}").cast("bigint").alias("n"))
        for i, (name, _) in enumerate(checks)])))


def data_quality_report(raw_books: DataFrame, raw_users: DataFrame, raw_ratings: DataFrame,
                        books: DataFrame, users: DataFrame, ratings: DataFrame,
                        by: list[str] | None = None) -> DataFrame:
    """Checks of the raw and cleaned tables side by side, optionally per group
    (such as the cohort)."""
    parts = [
        table_checks(raw_books, "books", "raw", isbn="isbn", year="year", by=by),
        table_checks(raw_users, "users", "raw", by=by),
        table_checks(raw_ratings, "ratings", "raw", isbn="isbn", rating="rating", by=by),
        table_checks(books, "books", "clean", isbn="isbn", year="year", by=by),
        table_checks(users, "users", "clean", by=by),
        table_checks(ratings, "ratings", "clean", isbn="isbn", rating="rating", by=by),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
