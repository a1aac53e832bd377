"""Title normalisation: stop words, number words, lemmas, Porter stems.

Each step works on the distinct tokens of a text column; see
:mod:`shelfwise.operators.tokens`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text as tx
from shelfwise.functions.numbers import spelled_token
from shelfwise.functions.porter import stem_token
from shelfwise.operators.tokens import replaced_words, rewrite_tokens, without_words


def base_tokens(col: Column) -> Column:
    """Lower-case, punctuation to spaces, split on white space."""
    return tx.tokens(tx.punctuation_to_spaces(F.lower(col)))


def _spelled(words: DataFrame) -> DataFrame:
    """Digit tokens become their number words, one row each."""
    return words.select("token", F.posexplode(F.split(spelled_token("word"), " ")).alias("at", "word"))


def remove_stopwords(df: DataFrame, col: str, stop_words: DataFrame) -> DataFrame:
    return rewrite_tokens(df, col, base_tokens, lambda words: without_words(words, stop_words))


def spell_numbers(df: DataFrame, col: str) -> DataFrame:
    return rewrite_tokens(df, col, base_tokens, _spelled)


def lemmatize(df: DataFrame, col: str, lexicon: DataFrame) -> DataFrame:
    return rewrite_tokens(df, col, base_tokens, lambda words: replaced_words(words, lexicon))


def stem(df: DataFrame, col: str) -> DataFrame:
    return rewrite_tokens(df, col, base_tokens, lambda words: words.withColumn("word", stem_token("word")))


def normalize_titles(df: DataFrame, col: str, stop_words: DataFrame, lexicon: DataFrame) -> DataFrame:
    """The full title chain, in order: lower-case; hyphens to spaces; a word
    of digits followed by letters becomes its digits (21st -> 21); punctuation
    to spaces; stop words out; apostrophes out; integers spelled as words;
    stop words out again; lemmas; Porter stems. Bracketed text is kept."""
    def split(text: Column) -> Column:
        plain = F.translate(F.lower(text), "-", " ")
        plain = F.regexp_replace(plain, r"(?U)\b(\d+)[a-zA-Z]+\b", "$1")
        return tx.tokens(tx.punctuation_to_spaces(plain))

    def rewrite(words: DataFrame) -> DataFrame:
        words = without_words(words, stop_words)
        words = words.withColumn("word", F.regexp_replace("word", "'", "")).where("word <> ''")
        words = replaced_words(without_words(_spelled(words), stop_words), lexicon)
        return words.withColumn("word", stem_token("word"))

    return rewrite_tokens(df, col, split, rewrite)
