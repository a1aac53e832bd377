"""Correction of mistyped ISBNs by their check digit.

An ISBN's digits, each times its weight, add up to a multiple of 11 (ISBN-10, where X as
last digit means ten) or of 10 (ISBN-13). So once a position is taken to be wrong, the
others leave one digit for it at most. A damaged ISBN thus has about as many possible
originals as it has characters, and as many again by swapping neighbours. Those that no
book is listed under are dropped in a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _form(length: int) -> tuple[list[int], int]:
    """Weights and modulus of ISBNs of this length."""
    return (list(range(10, 0, -1)), 11) if length == 10 else ([1, 3] * 6 + [1], 10)


def _digit(char: Column, last: bool, length: int) -> Column:
    """What a character stands for; NULL where it can't stand."""
    number = F.when(char.rlike(r"^[0-9]\z"), char.try_cast("int"))
    return F.when(char == "X", 10).otherwise(number) if last and length == 10 else number


def _digits(isbn: Column, length: int) -> list[Column]:
    return [_digit(F.substring(isbn, i, 1), i == length, length) for i in range(1, length + 1)]


def _total(digits: list[Column], weights: list[int]) -> Column:
    return reduce(Column.__add__, (F.coalesce(d, F.lit(0)) * w for d, w in zip(digits, weights)))


def is_valid_isbn(isbn: Column) -> Column:
    """Ten or thirteen ASCII digits (or a final X) with the right check digit."""
    def holds(length: int, pattern: str) -> Column:
        weights, modulus = _form(length)
        return isbn.rlike(pattern) & (_total(_digits(isbn, length), weights) % modulus == 0)
    return F.coalesce(holds(10, r"^[0-9]{9}[0-9X]\z") | holds(13, r"^[0-9]{13}\z"), F.lit(False))


def _possible(damaged: DataFrame, length: int) -> DataFrame:
    """isbn, corrected_isbn, reason: the valid ISBNs that one change makes of each of this length."""
    weights, modulus = _form(length)
    isbn = F.col("isbn")
    rows = damaged.where(F.length("isbn") == length).select("isbn", F.array(*_digits(isbn, length)).alias("_digits"))
    digits = [F.col("_digits")[i] for i in range(length)]
    rows = rows.withColumns({"_total": _total(digits, weights), "_bad": reduce(Column.__add__, (
        d.isNull().cast("int") for d in digits))})

    def changed(at: int, text: Column, span: int) -> Column:
        return F.concat(F.substring(isbn, 1, at), text, F.substring(isbn, at + span + 1, length))

    def replaced(i: int) -> Column:
        others = F.col("_total") - F.coalesce(digits[i], F.lit(0)) * weights[i]
        # The factor that undoes the weight gives the digit that makes the total right.
        digit = F.pmod(-others * pow(weights[i], -1, modulus), F.lit(modulus))
        text = F.when(digit < 10, digit.cast("string")).when(F.lit(i == length - 1), "X")
        return F.when(F.col("_bad") == digits[i].isNull().cast("int"), changed(i, text, 1))

    def swapped(i: int) -> Column:
        return changed(i, F.concat(F.substring(isbn, i + 2, 1), F.substring(isbn, i + 1, 1)), 2)

    ways = {"replaced": [replaced(i) for i in range(length)], "swapped": [swapped(i) for i in range(length - 1)]}
    parts = [rows.select("isbn", F.explode(F.array_compact(F.array_distinct(F.array(*columns)))).alias("corrected_isbn"),
                         F.lit(reason).alias("reason")) for reason, columns in ways.items()]
    return parts[0].unionByName(parts[1].where(is_valid_isbn(F.col("corrected_isbn"))))


def correct_damaged(listings: DataFrame, ratings: DataFrame) -> DataFrame:
    """The ISBNs in either table that aren't valid and are one replaced character or one swap
    of neighbours away from exactly one valid listed ISBN: isbn, corrected_isbn, reason
    (replaced or swapped), n_listings and n_ratings (rows of each table that hold it)."""
    held = (listings.groupBy("isbn").agg(F.count("*").alias("n_listings"))
            .join(ratings.groupBy("isbn").agg(F.count("*").alias("n_ratings")), "isbn", "full")
            .na.fill(0, ["n_listings", "n_ratings"]).withColumn("_valid", is_valid_isbn(F.col("isbn"))))
    damaged = held.where(~F.col("_valid")).select("isbn")
    listed = held.where(F.col("_valid") & (F.col("n_listings") > 0)).select(F.col("isbn").alias("corrected_isbn"))
    found = _possible(damaged, 10).unionByName(_possible(damaged, 13)).join(listed, "corrected_isbn")
    single = found.groupBy("isbn").agg(F.min("corrected_isbn").alias("corrected_isbn"), F.min("reason").alias("reason"),
                                       F.count("*").alias("_n")).where("_n = 1")
    return single.join(held, "isbn").select("isbn", "corrected_isbn", "reason", "n_listings", "n_ratings")
