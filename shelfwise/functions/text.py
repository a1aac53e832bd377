"""String and token-array expressions used by the normalisation jobs.

All of these are built-in Spark expressions, evaluated in the JVM.
Regular expressions that use ``\\b``, ``\\w`` or ``\\s`` carry the ``(?U)``
flag so that word and space classes are Unicode-aware.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Newline plus every ASCII punctuation character except the apostrophe; each
# of them is turned into a space before tokens are split.
PUNCTUATION = "\n" + string.punctuation.replace("'", "")

# Honorifics and name linkers deleted from author names, as whole words.
HONORIFICS = ["dr", "mr", "mrs", "ms", "jr", "md", "de", "phd"]

# Trade words deleted from publisher names, as whole words (matched after a
# final "s" has been dropped from each word, hence "pres").
TRADE_WORDS = ("for usa house square le publishing publication book collection llc "
               "gmbh classic ag br com pres pr co intl corp ltd pub plc tb pty sud "
               "inc assn st group").split()

# Characters deleted outright from catalog author names.
CATALOG_AUTHOR_DELETE = ":;,'&\\\"/!)(-"


def bind(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    An expression that refers to its input several times would otherwise
    copy the whole input expression into each place, and a long cleaning
    chain would run once per copy. Binding the value to a lambda variable
    (a one-element array passed through ``transform``) evaluates it once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def punctuation_to_spaces(col: Column) -> Column:
    """Replace each punctuation character (see PUNCTUATION) with a space."""
    return F.translate(col, PUNCTUATION, " " * len(PUNCTUATION))


def tokens(col: Column) -> Column:
    """Split on white space, Unicode's included. NULL stays NULL."""
    return F.regexp_extract_all(col, F.lit(r"(?U)\S+"), 0)


def join_tokens(arr: Column) -> Column:
    """Join tokens with single spaces."""
    return F.array_join(arr, " ")


def strip(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def collapse_spaces(col: Column) -> Column:
    return F.regexp_replace(col, r"(?U)\s+", " ")


def delete_brackets(col: Column, square: bool = True) -> Column:
    """Delete from the first '(' to the last ')' (and likewise for '[...]')."""
    out = F.regexp_replace(col, r"(?s)\(.*\)", "")
    if square:
        out = F.regexp_replace(out, r"(?s)\[.*\]", "")
    return out


def delete_words(col: Column, words: list[str]) -> Column:
    """Delete whole words (word boundaries on both sides)."""
    pattern = r"(?U)\b(?:" + "|".join(words) + r")\b"
    return F.regexp_replace(col, pattern, "")


def empty_to_null(col: Column) -> Column:
    return F.nullif(col, F.lit(""))
