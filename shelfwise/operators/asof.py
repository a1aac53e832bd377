"""The catalog reply that was known when a listing was loaded.

A reply holds from the time it was fetched until the next reply for its ISBN. These spans
are cut at the borders of fixed slices of time, and a listing looks only into its own slice
of its own ISBN. So an ISBN that is listed or looked up very often is worked on in many
parts, and each listing meets few replies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.enrich import REPLY_COLS
from shelfwise.sources.catalog import REPLY_FIELDS, reply_order

SLICE_DAYS = 30


def _slice(time: Column) -> Column:
    return F.floor(F.unix_micros(time) / F.lit(SLICE_DAYS * 86_400_000_000))


def attach_reply_as_of(listings: DataFrame, replies: DataFrame, time: str = "loaded_at") -> DataFrame:
    """The listings with the latest reply for their ISBN fetched at or before ``time`` (of
    replies fetched together, the one with the highest status), as ``reply_`` columns and
    ``fetched_at``; these are NULL where there was none yet.

    listings: isbn and ``time``, never NULL. replies: typed catalog replies."""
    at_once = replies.groupBy("isbn", "fetched_at").agg(
        F.max_by(F.struct(*REPLY_FIELDS), reply_order(replies)).alias("_reply"))
    following = F.lead("fetched_at").over(Window.partitionBy("isbn").orderBy("fetched_at"))
    latest = listings.agg(F.max(time)).first()[0]
    # Replies from after the last listing are never used.
    held = at_once.withColumn("_until", following).where(F.col("fetched_at") <= F.lit(latest))
    last_slice = _slice(F.least(F.coalesce("_until", F.lit(latest)), F.lit(latest)))
    spans = held.select(F.col("isbn").alias("_isbn"), "fetched_at", "_until", "_reply",
                        F.explode(F.sequence(_slice(F.col("fetched_at")), last_slice)).alias("_slice"))
    known = ((listings["isbn"] == F.col("_isbn")) & (_slice(listings[time]) == F.col("_slice"))
             & (F.col("fetched_at") <= listings[time]) & (F.col("_until").isNull() | (listings[time] < F.col("_until"))))
    return listings.join(spans, known, "left").select(
        *[listings[c] for c in listings.columns], "fetched_at", *[F.col(f"_reply.{c}").alias(f"reply_{c}") for c in REPLY_COLS])
