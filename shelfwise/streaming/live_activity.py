"""How many readers have each number of ratings, kept current while ratings arrive.

The stream keeps one count per reader. When more ratings of a reader arrive, they leave the
old count and join the new one, and a batch adds these changes, summed per count. Readers are
dealt into buckets whose counts are kept and changed together, since one call for each
reader takes far longer than the counting. The distribution is the sum of all changes, and no rating is read twice.

Rows are counted before they are shuffled, so a very active reader sends one number for
each chunk of the input. A batch that is run again replaces its own changes, and the
checkpoint keeps the counts, so a restart neither loses nor repeats ratings.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfwise.sources.tables import RATINGS_RAW

# Buckets of readers in each cohort. A checkpoint keeps the number that it began with.
BUCKETS = 1024

COUNTED = "cohort string, user_id long, n long"
CHANGES = "cohort string, n_ratings long, n_users long"


def _count_chunk(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunks:
        counts = pa.Table.from_batches([chunk]).group_by(["cohort", "user_id"]).aggregate([([], "count_all")])
        yield from counts.select(["cohort", "user_id", "count_all"]).rename_columns(["cohort", "user_id", "n"]).to_batches()


def _move_readers(key: tuple, counts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """The readers of a bucket leave their old counts for the new ones. A new reader leaves no count,
    which still gives the cohort its row for 0 ratings."""
    came = pd.concat(counts).groupby("user_id")["n"].sum()
    users, n = (np.frombuffer(part, np.int64) for part in state.get) if state.exists else (np.zeros(0, np.int64),) * 2
    known = pd.Series(n, users)
    old = known.reindex(came.index, fill_value=0)
    new = old + came
    known = pd.concat([known.drop(came.index, errors="ignore"), new])
    state.update((known.index.to_numpy(np.int64).tobytes(), known.to_numpy(np.int64).tobytes()))
    moves = pd.DataFrame({"n_ratings": np.concatenate([old, new]), "n_users": np.repeat([-1, 1], len(new))})
    moves.loc[moves["n_ratings"] == 0, "n_users"] = 0
    yield moves.groupby("n_ratings", as_index=False)["n_users"].sum().assign(cohort=key[0])[["cohort", "n_ratings", "n_users"]]


def follow_activity(spark: SparkSession, feed: str, table_path: str, checkpoint_path: str,
                    files_at_once: int | None = None) -> None:
    """Count everything that has come to the folder ``feed`` since the last call, then stop.
    With ``files_at_once``, a batch takes at most so many new files."""
    def save(changes: DataFrame, batch: int) -> None:
        (changes.groupBy("cohort", "n_ratings").agg(F.sum("n_users").alias("n_users"))
         .write.mode("overwrite").parquet(os.path.join(table_path, f"batch={batch}")))

    reader = spark.readStream.schema(RATINGS_RAW)
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    # Ratings without a reader have a bucket of their own.
    bucket = F.when(F.col("user_id").isNotNull(), F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)))
    moves = (reader.parquet(feed).select("cohort", "user_id").mapInArrow(_count_chunk, COUNTED)
             .select("cohort", bucket.alias("bucket"), F.coalesce("user_id", F.lit(0)).alias("user_id"), "n")
             .groupBy("cohort", "bucket")
             .applyInPandasWithState(_move_readers, CHANGES, "users binary, counts binary", "update", GroupStateTimeout.NoTimeout))
    (moves.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint_path)
     .trigger(availableNow=True).start().awaitTermination())


def read_activity(spark: SparkSession, table_path: str) -> DataFrame:
    """Per cohort, the readers with each number of ratings among all that has arrived, plus a
    row for 0 ratings."""
    changes = spark.read.schema(f"{CHANGES}, batch long").parquet(table_path)
    return (changes.groupBy("cohort", "n_ratings").agg(F.sum("n_users").alias("n_users"))
            .where("n_users > 0 or n_ratings = 0"))
