"""From raw documents to sharded training data.

Each stage takes (spark, docs, tables_dir) and returns the documents that it keeps.
A stage's result is written as Parquet and read again by the next one, so a lost
executor never sends the work back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import langid, minhash, mixing, sharding, tiling
from shelfwise.llm.corpus import read_corpus
from shelfwise.session import written

LEAST_SCORE = 0.5
LEAST_KNOWN = 0.5
MIX_WEIGHTS = [5.0, 2.0, 1.0]
SHARDS = 24


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without letters, and those of
    which most words are in a script that the model hasn't learned.

    The model learns from the documents that have a language; if none has one,
    all documents stay.
    """
    model = langid.learn(docs)
    if not model.languages:
        return docs
    known = (F.col("lang_pred") != langid.UNKNOWN) & (F.col("score") >= LEAST_SCORE) & (
        F.col("known") >= LEAST_KNOWN)
    rows = docs.select(F.struct("*").alias("document"), "text")
    return langid.identify(rows, model, ["document"]).filter(known).select("document.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose sets of five-word shingles overlap by 80 %."""
    return minhash.keep_one(docs, size=5, threshold=0.8)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold most of a benchmark item."""
    return tiling.decontaminate(docs, read_corpus(spark, tables_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents once, repeatedly or not at all, so that sources get their weights."""
    return mixing.mix_documents(docs, MIX_WEIGHTS)


def assign_shards(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the shard of every document, in place of a column ``shard`` that it may have."""
    return docs.withColumn("shard", sharding.shard_for(F.col("doc_id"), [1.0] * SHARDS))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_text),
    ("mixing", mix_sources),
    ("sharding", assign_shards),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a table folder."""
    docs = read_corpus(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
