"""Streaming ingest of rating events into a deduplicated ratings table.

A re-delivery is an event equal to an earlier one in (user_id, isbn, rating
text, cohort, rated_at); of each such group only the event with the
earliest loaded_at (ties: lowest rating_id) is kept, however late it arrives.

The stream is a keyed streaming aggregate: per event key the state store
keeps the least (loaded_at, rating_id, ...) seen so far. In update mode each
micro-batch emits only the keys whose winner changed, so a batch costs in
proportion to its own size, not to the table's. ``foreachBatch`` cleans
those winners (ISBN fixes, typed score) and writes them to the table folder
``batch_id=<id>`` with overwrite, so a batch replayed after a crash between
the write and the checkpoint commit replaces its own earlier output. The
checkpoint folder keeps the source offsets and the state, so a restarted
query continues where it stopped, without loss or repeats.

A key whose winner changed after it was first written (a tie on loaded_at
broken by a lower rating_id that arrived later) has rows in two batches;
``read_ratings_table`` keeps the least of them.

State grows with the number of distinct events, since a re-delivery may come
at any time; sessions built by :func:`shelfwise.session.build_session` keep
it in RocksDB, which spills to local disk and checkpoints incrementally.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators import repair
from shelfwise.sources.tables import RATINGS_RAW, is_folder

EVENT_KEY = ["user_id", "isbn_raw", "rating_raw", "cohort", "rated_at"]
OUTPUT_COLS = ["rating_id", "user_id", "isbn", "rating", "cohort", "rated_at"]


def _winner() -> F.Column:
    """Least first: earliest loaded_at, then lowest rating_id."""
    return F.struct(F.col("loaded_at"), F.col("rating_id"))


def batch_writer(table_path: str, isbn_fixes: DataFrame):
    """The ``foreachBatch`` function for one target table."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        winners = batch.select(*EVENT_KEY, "_w.loaded_at", "_w.rating_id")
        fixed = repair.remap_values(winners.withColumn("isbn", F.col("isbn_raw")), isbn_fixes,
                                    "isbn", flag=None)
        out = fixed.withColumn("rating", repair.integer_or_null(F.col("rating_raw")))
        (out.select(*OUTPUT_COLS, "isbn_raw", "rating_raw", "loaded_at")
            .write.mode("overwrite").parquet(os.path.join(table_path, f"batch_id={batch_id}")))

    return write_batch


def ingest_ratings(spark: SparkSession, source: str, isbn_fixes: DataFrame, table_path: str,
                   checkpoint_path: str, max_files_per_trigger: int | None = None) -> None:
    """Run the ingest over everything available now, then stop.

    source: a folder of Parquet files, or one Parquet file.

    Calling it again with the same checkpoint continues from the last
    committed batch (a restart); files that arrived since are picked up.
    """
    reader = spark.readStream.schema(RATINGS_RAW)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_folder(spark, source):
        stream = reader.option("pathGlobFilter", "*.parquet").parquet(source)
    else:
        # A stream reads folders only: take the file's own and leave out the rest.
        folder, _, name = source.rpartition("/")
        stream = reader.option("pathGlobFilter", name).parquet(folder)
    events = stream.select("rating_id", "user_id", F.col("isbn").alias("isbn_raw"),
                           F.col("rating").alias("rating_raw"), "cohort", "rated_at", "loaded_at")
    winners = events.groupBy(*EVENT_KEY).agg(F.min(_winner()).alias("_w"))
    query = (winners.writeStream
                    .outputMode("update")
                    .foreachBatch(batch_writer(table_path, isbn_fixes))
                    .option("checkpointLocation", checkpoint_path)
                    .trigger(availableNow=True)
                    .start())
    query.awaitTermination()


def read_ratings_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The deduplicated ratings: one row per kept event."""
    df = spark.read.parquet(table_path)
    best = (df.groupBy(*EVENT_KEY)
              .agg(F.min_by(F.struct(*OUTPUT_COLS), _winner()).alias("_w")))
    return best.select("_w.*").select(*OUTPUT_COLS)
