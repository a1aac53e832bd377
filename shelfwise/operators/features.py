"""TF-IDF title vectors, computed relationally.

Terms are lower-cased runs of two or more Unicode letters, digits or
underscores. A term's weight in a title is ``count * (ln((1 + N) / (1 + df)) + 1)``,
scaled so that each title's weights have unit Euclidean length; a title with
no term is the zero vector.

A document is either a rating row (``unit="row"``: a book rated m times is m
documents, so popular books weigh more in N and df) or a distinct book
(``unit="item"``). A vector depends on the title text only, so vectors are
computed once per distinct title and documents carry a multiplicity ``m``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"


def title_terms(col: Column) -> Column:
    return F.regexp_extract_all(F.lower(col), F.lit(TERM_PATTERN), 0)


def has_terms(col: Column) -> Column:
    return F.size(title_terms(col)) > 0


def documents(rows: DataFrame, key: str = "isbn", text: str = "title") -> DataFrame:
    """Distinct (key, text) documents with their number of rows ``m``.

    Rows with a missing or empty text are not documents.
    """
    return (rows.where(F.col(text).isNotNull() & (F.col(text) != ""))
                .groupBy(key, text).agg(F.count(F.lit(1)).alias("m")))


def title_vectors(docs: DataFrame, unit: str = "row", text: str = "title") -> DataFrame:
    """(text, term, weight) for every distinct text of ``docs`` that has terms.

    ``docs`` holds one row per document kind with multiplicity ``m``.
    The corpus size N is a single aggregate read back as a literal.
    """
    if unit not in ("row", "item"):
        raise ValueError("unit must be 'row' or 'item'")
    mult = F.col("m") if unit == "row" else F.lit(1)
    per_text = docs.groupBy(text).agg(F.sum(mult).alias("_dw"))
    n_docs = docs.agg(F.sum(mult)).first()[0] or 0
    tf = (per_text.select(text, "_dw", F.explode(title_terms(F.col(text))).alias("term"))
                  .groupBy(text, "term").agg(F.count(F.lit(1)).alias("_tf"), F.first("_dw").alias("_dw")))
    dfs = tf.groupBy("term").agg(F.sum("_dw").alias("_df"))
    raw = (tf.join(dfs, "term")
             .withColumn("_w", F.col("_tf") * (F.log((1.0 + n_docs) / (1.0 + F.col("_df"))) + 1.0)))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(text)))
    return raw.select(text, "term", (F.col("_w") / norm).alias("weight"))


def title_tfidf(rows: DataFrame, unit: str = "row") -> DataFrame:
    """Per document (isbn, title) its term weights; with ``unit='row'`` also
    ``m``, the number of rows that are this document."""
    docs = documents(rows)
    vectors = title_vectors(docs, unit)
    out = docs.join(vectors, "title").select("isbn", "title", "term", "weight", "m")
    return out if unit == "row" else out.drop("m")
