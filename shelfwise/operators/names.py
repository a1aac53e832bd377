"""Normalisation of places, countries, author names and publisher names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import text as tx
from shelfwise.functions.ranking import positions_within
from shelfwise.operators.tokens import rewrite_tokens, without_words


# --- places -----------------------------------------------------------------

def normalize_location(col: Column) -> Column:
    """Strip, lower-case, then delete everything but ASCII letters and white
    space. No second strip: inner and trailing spaces left by deletions stay."""
    return F.regexp_replace(F.lower(tx.strip(col)), r"(?U)[^a-zA-Z\s]", "")


def normalize_locations(df: DataFrame, cols: list[str]) -> DataFrame:
    return df.withColumns({c: normalize_location(F.col(c)) for c in cols})


def standardize_countries(df: DataFrame, col: str, aliases: DataFrame,
                          out: str | None = None) -> DataFrame:
    """Canonical country of a normalised country text, or NULL.

    An equal plain alias wins (of repeated ones the least country); otherwise the
    regular-expression alias found anywhere in the text with the lowest priority
    (ties: alias text). Plain aliases are joined. The patterns, written by hand, are
    tried in their order on each distinct text.
    """
    texts = df.select(F.col(col).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    plain = aliases.where(~F.col("is_regex")).groupBy(F.col("alias").alias("_text")).agg(
        F.min("country").alias("_equal"))
    found = F.lit(None).cast("string")
    patterns = aliases.where("is_regex").orderBy(F.asc_nulls_last("priority"), "alias", "country")
    for row in reversed(patterns.select("alias", "country").collect()):
        found = F.when(F.col("_text").rlike(row["alias"]), F.lit(row["country"])).otherwise(found)
    known = texts.join(plain, "_text", "left").select("_text", F.coalesce("_equal", found).alias("_country"))
    return (df.join(known, F.col(col) == F.col("_text"), "left").withColumn(out or col, F.col("_country"))
            .drop("_text", "_country"))


# --- authors ----------------------------------------------------------------

def normalize_authors(df: DataFrame, col: str, stop_words: DataFrame) -> DataFrame:
    """lower -> drop bracketed notes -> punctuation to spaces -> collapse
    spaces -> drop honorifics -> drop stop words -> drop apostrophes -> drop
    "et al" -> strip. An emptied name gives NULL."""
    s = tx.delete_brackets(F.lower(col))
    s = tx.collapse_spaces(tx.punctuation_to_spaces(s))
    df = df.withColumn(col, tx.delete_words(s, tx.HONORIFICS))
    df = rewrite_tokens(df, col, tx.tokens, lambda words: without_words(words, stop_words))
    s = F.regexp_replace(F.regexp_replace(col, "'", ""), r"(?U)\bet al\b", "")
    return df.withColumn(col, tx.empty_to_null(tx.strip(s)))


def author_key(col: Column) -> Column:
    """Initial-plus-surname key of a cleaned name, ignoring token order.

    Tokens are sorted stably by their first character only; the key is the
    first sorted token's initial, a space and the last sorted token. One
    token is kept as is; no token gives NULL.
    """
    def key(toks: Column) -> Column:
        keyed = F.transform(toks, lambda t, i: F.struct(F.substring(t, 1, 1).alias("c"),
                                                         i.alias("i"), t.alias("t")))
        ordered = F.array_sort(keyed)
        first = F.element_at(ordered, 1)
        last = F.element_at(ordered, -1)
        return (F.when(F.size(toks) == 0, F.lit(None).cast("string"))
                 .when(F.size(toks) == 1, F.element_at(toks, 1))
                 .otherwise(F.concat(first["c"], F.lit(" "), last["t"])))

    return tx.bind(tx.tokens(col), key)


def clean_catalog_author(col: Column) -> Column:
    """Cleaning of an author name that comes from the catalog: lower-case,
    drop round-bracket notes, delete : ; , ' & \\ " / ! ) ( -, full stop to
    space, drop "et al" and honorifics, collapse spaces, strip. Stop words stay."""
    s = F.lower(col)
    s = tx.delete_brackets(s, square=False)
    s = F.translate(s, tx.CATALOG_AUTHOR_DELETE, "")
    s = F.translate(s, ".", " ")
    s = F.regexp_replace(s, r"(?U)\bet al\b", "")
    s = tx.delete_words(s, tx.HONORIFICS)
    s = tx.collapse_spaces(s)
    return tx.strip(s)


# --- publishers -------------------------------------------------------------

def normalize_publishers(df: DataFrame, col: str, stop_words: DataFrame) -> DataFrame:
    """lower -> drop notes -> punctuation to spaces -> collapse spaces ->
    drop stop words -> drop apostrophes -> drop one final s per word ->
    drop all-digit words -> drop trade words -> drop single letters -> strip.
    Inner double spaces left by deletions remain."""
    s = tx.delete_brackets(F.lower(col))
    df = df.withColumn(col, tx.collapse_spaces(tx.punctuation_to_spaces(s)))
    df = rewrite_tokens(df, col, tx.tokens, lambda words: without_words(words, stop_words))
    s = F.regexp_replace(col, "'", "")
    s = F.regexp_replace(s, r"(?U)\b(\w+)s\b", "$1")
    s = F.regexp_replace(s, r"(?U)\b(\d+)\b", "")
    s = tx.delete_words(s, tx.TRADE_WORDS)
    s = F.regexp_replace(s, r"(?U)\b[a-zA-Z]\b", "")
    return df.withColumn(col, tx.strip(s))


def publisher_token_frequencies(df: DataFrame, col: str = "publisher", group: str = "cohort",
                                key: str = "isbn") -> DataFrame:
    """Every occurrence of each token per group, with its first appearance
    (smallest (key, position)) and a rank (1 = most frequent).

    Counting is a partial aggregate; only the per-group vocabulary is ranked,
    by a distributed sort rather than one task per group.
    """
    toks = df.select(group, key, F.posexplode(tx.tokens(F.col(col))).alias("pos", "token"))
    stats = (toks.groupBy(group, "token")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.min(F.struct(F.col(key).alias("k"), F.col("pos").alias("p"))).alias("first")))
    # The token itself breaks the rare tie of two tokens first seen at the
    # same (key, position) of two different rows of one key.
    ranked = positions_within(stats, [group], [F.desc("n"), F.col("first.k"), F.col("first.p"), F.col("token")],
                              "rank")
    return ranked.select(group, "token", "n", F.col("first.k").alias(f"first_{key}"),
                         F.col("first.p").cast("int").alias("first_pos"), F.col("rank").cast("int"))


def canonicalize_publishers(df: DataFrame, col: str = "publisher", group: str = "cohort",
                            key: str = "isbn") -> DataFrame:
    """Replace each name by its own token that ranks best in its group.

    Works on the distinct (group, name) pairs with their number of rows and
    least key: these give the tokens' counts and first appearances, and each
    name's best token is joined back to the rows once. Empty and missing names stay
    as they are.
    """
    names = (df.where(F.col(col) != "").groupBy(F.col(group).alias("_group"), F.col(col).alias("_name"))
             .agg(F.count("*").alias("n"), F.min(key).alias("k")))
    toks = names.select("_group", "_name", "n", "k", F.posexplode(tx.tokens(F.col("_name"))).alias("p", "token"))
    stats = toks.groupBy("_group", "token").agg(F.sum("n").alias("n"), F.min(F.struct("k", "p")).alias("first"))
    best = (toks.select("_group", "_name", "token").join(stats, ["_group", "token"]).groupBy("_group", "_name")
            .agg(F.min_by("token", F.struct(-F.col("n"), F.col("first.k"), F.col("first.p"), F.col("token")))
                 .alias("_canon")))
    # Rows without a name match nothing; a key of their own keeps them apart.
    name = F.coalesce(F.nullif(F.col(col), F.lit("")), F.concat(F.lit("\0"), F.xxhash64(*df.columns).cast("string")))
    out = df.withColumn("_key", name).join(
        best, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_key") == F.col("_name")), "left")
    return out.withColumn(col, F.coalesce("_canon", col)).select(*df.columns)
