"""The latest catalog reply per ISBN, kept as replies arrive.

Each batch of replies is flattened and appended as plain Parquet. The latest reply and the
number of distinct ones are one aggregate over all appended rows. A maximum and a distinct
count don't change when rows come again or in another order, so replies may be applied
twice or split into other batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.sources.catalog import flatten_catalog_responses

FIELDS = ["parse_ok", "date_published", "title_long", "title", "publisher", "first_author"]


def upsert_replies(table_path: str, replies: DataFrame) -> None:
    """Add raw replies to the table. Rows of a batch that are equal are stored once."""
    marked = replies.withColumn("fingerprint", F.xxhash64("isbn", "status", "fetched_at", "body"))
    (flatten_catalog_responses(marked, keep=("fingerprint",))
     .select("isbn", "status", "fetched_at", "fingerprint", *FIELDS).distinct().write.mode("append").parquet(table_path))


def read_catalog_table(spark: SparkSession, table_path: str) -> DataFrame:
    """One row per ISBN: its latest reply (ties: highest status) and ``n_replies``."""
    reply = F.struct("fetched_at", "status", "fingerprint", *FIELDS)
    return (spark.read.parquet(table_path).groupBy("isbn", "fingerprint").agg(F.max(reply).alias("reply"))
            .groupBy("isbn").agg(F.max("reply").alias("reply"), F.count("*").alias("n_replies"))
            .select("isbn", "reply.status", "reply.fetched_at", *[f"reply.{c}" for c in FIELDS], "n_replies"))
