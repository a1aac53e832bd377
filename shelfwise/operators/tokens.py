"""Rewriting the tokens of a text column with word tables of any size.

What becomes of a token does not depend on its neighbours. So each distinct token
of the distinct texts is looked up once, by joins that the planner may broadcast,
and the texts are put together again from the results. The tables never pass
through the driver or the plan.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rewrite_tokens(df: DataFrame, col: str, split: Callable[[Column], Column],
                   rewrite: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Replace each text of ``df[col]`` by its rewritten tokens, joined with single spaces.

    split: from a text to its array of tokens. rewrite: from the distinct tokens
    (token, word; both equal at first) to their words (token, word, and ``at`` to order
    several words of one token); a token that it leaves out is deleted. Missing texts
    stay missing.
    """
    texts = df.select(F.col(col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    tokens = texts.select("_text", F.posexplode(split(F.col("_text"))).alias("_place", "token"))
    words = rewrite(tokens.select("token").distinct().withColumn("word", F.col("token")))
    if "at" not in words.columns:
        words = words.withColumn("at", F.lit(0))
    placed = F.array_sort(F.collect_list(F.struct("_place", "at", "word")))
    done = (tokens.join(words, "token").groupBy("_text")
            .agg(F.array_join(F.transform(placed, lambda p: p["word"]), " ").alias("_new")))
    # Rows without a text match nothing; a key of their own keeps them apart.
    key = F.coalesce(F.col(col), F.concat(F.lit("\0"), F.xxhash64(*df.columns).cast("string")))
    out = df.withColumn("_key", key).join(done, F.col("_key") == F.col("_text"), "left")
    text = F.when(F.col(col).isNotNull(), F.coalesce("_new", F.lit("")))
    return out.withColumn(col, text).select(*df.columns)


def without_words(words: DataFrame, listed: DataFrame, column: str = "word") -> DataFrame:
    """The words that are not in ``listed``."""
    return words.join(listed.select(F.col(column).alias("_listed")), F.col("word") == F.col("_listed"), "left_anti")


def replaced_words(words: DataFrame, lexicon: DataFrame, form: str = "form", lemma: str = "lemma") -> DataFrame:
    """Words that the lexicon lists become their lemma; others stay. A form listed
    more than once takes its least lemma."""
    forms = lexicon.groupBy(F.col(form).alias("_form")).agg(F.min(lemma).alias("_lemma"))
    return (words.join(forms, F.col("word") == F.col("_form"), "left")
            .withColumn("word", F.coalesce("_lemma", "word")).drop("_form", "_lemma"))
