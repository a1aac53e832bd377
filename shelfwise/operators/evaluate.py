"""Reports over predictions: error, calibration, high predictions, ranking,
and the exported prediction file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.ranking import global_positions
from shelfwise.operators.similarity import round9


def _scored() -> F.Column:
    return F.col("rating").isNotNull() & F.col("predicted_rating").isNotNull()


def mean_absolute_error(pred: DataFrame) -> DataFrame:
    """mae over rows with both ratings present, n_scored and n_total."""
    err = F.abs(F.col("rating") - F.col("predicted_rating"))
    return pred.agg(F.avg(F.when(_scored(), err)).alias("mae"),
                    F.count_if(_scored()).alias("n_scored"),
                    F.count(F.lit(1)).alias("n_total"))


def _by_rating(pred: DataFrame) -> DataFrame:
    """Per (scored, rating) group: sums needed by the reports. Grouping
    unscored rows too lets one aggregate give both n_scored and n_total."""
    err = F.abs(F.col("rating") - F.col("predicted_rating"))
    return (pred.withColumn("_s", _scored())
                .groupBy("_s", F.when(F.col("_s"), F.col("rating")).alias("rating"))
                .agg(F.count(F.lit(1)).alias("n_rows"),
                     F.sum(F.when(F.col("_s"), F.col("predicted_rating"))).alias("_sum_pred"),
                     F.sum(F.when(F.col("_s"), err)).alias("_sum_err")))


def evaluate_predictions(pred: DataFrame) -> DataFrame:
    """Per actual rating: mean prediction and rows; on every row the report
    values mae, mean_of_means (unweighted), n_scored and n_total.

    The windows below run over the grouped table (one row per rating value).
    """
    g = _by_rating(pred)
    everything = Window.partitionBy()
    scored_n = F.sum(F.when(F.col("_s"), F.col("n_rows"))).over(everything)
    out = g.select(
        "_s", F.col("rating").cast("int").alias("rating"),
        (F.col("_sum_pred") / F.col("n_rows")).alias("mean_predicted"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        (F.sum("_sum_err").over(everything) / scored_n).alias("mae"),
        F.avg(F.when(F.col("_s"), F.col("_sum_pred") / F.col("n_rows"))).over(everything).alias("mean_of_means"),
        F.coalesce(scored_n, F.lit(0)).cast("bigint").alias("n_scored"),
        F.sum("n_rows").over(everything).cast("bigint").alias("n_total"),
    )
    return out.where("_s").drop("_s")


def calibration_table(pred: DataFrame) -> DataFrame:
    """Mean prediction for each actual rating and the unweighted mean of those means."""
    return evaluate_predictions(pred).select("rating", "mean_predicted", "n_rows", "mean_of_means")


def high_predictions(pred: DataFrame, threshold: float = 8) -> DataFrame:
    """Rows predicted at or above the threshold, with their 1-based position
    by prediction desc, actual rating desc (missing last), rating_id, isbn."""
    high = (pred.where(round9(F.col("predicted_rating")) >= threshold)
                .select("rating_id", "user_id", "isbn", "rating", "predicted_rating"))
    order = [F.desc("predicted_rating"), F.desc_nulls_last("rating"), F.asc("rating_id"), F.asc("isbn")]
    return global_positions(high, order, "position")


def top_recommended_books(pred: DataFrame, threshold: float = 8) -> DataFrame:
    """Books by their number of high predictions; dense distinct ranks
    (ties by isbn)."""
    counts = (pred.where(round9(F.col("predicted_rating")) >= threshold)
                  .groupBy("isbn").agg(F.count(F.lit(1)).alias("n_high")))
    ranked = global_positions(counts, [F.desc("n_high"), F.asc("isbn")], "rank")
    return ranked.select("isbn", "n_high", F.col("rank").cast("int").alias("rank"))


EXPORT_SCHEMA = T.StructType([
    T.StructField("rating_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("isbn", T.StringType()),
    T.StructField("predicted_rating", T.DoubleType()),
])


def export_predictions(pred: DataFrame, path: str) -> None:
    """Write scored predictions as header CSV: rating_id, user_id, isbn,
    predicted_rating. Rows without a prediction are left out."""
    from shelfwise.sources.csv import write_csv_table
    out = pred.where(F.col("predicted_rating").isNotNull()).select(*EXPORT_SCHEMA.fieldNames())
    write_csv_table(out, path)


def read_exported(spark: SparkSession, path: str) -> DataFrame:
    from shelfwise.sources.csv import read_csv_table
    return read_csv_table(spark, path, EXPORT_SCHEMA, null_tokens=[])


def _by_method(predictions: dict[str, DataFrame], history: DataFrame) -> tuple[DataFrame, list[str], F.Column]:
    """The rated targets with one column per method, these columns, and whether all are present."""
    first, *others = predictions
    means = history.groupBy("user_id").agg(F.avg("rating").alias("reader_mean"))
    # Predictions depend on reader and title, so a repeated target has one for all its rows.
    key = ["rating_id", "user_id", "isbn", "title"]
    table = predictions[first].where(F.col("rating").isNotNull()).select(
        *key, "rating", F.col("predicted_rating").alias(first))
    for name in others:
        other = predictions[name].groupBy(*key).agg(F.first("predicted_rating").alias(name))
        table = table.join(other, key, "left")
    table = table.join(means, "user_id", "left")
    methods = [*predictions, "reader_mean"]
    common = F.lit(True)
    for name in methods:
        common = common & F.col(name).isNotNull()
    return table, methods, common


def common_errors(predictions: dict[str, DataFrame], history: DataFrame) -> DataFrame:
    """The error of each method, and of the reader's mean history rating (``reader_mean``), at
    every target that all of them predict."""
    table, methods, common = _by_method(predictions, history)
    return table.where(common).select(*[F.abs(F.col("rating") - F.col(name)).alias(name) for name in methods])


def compare_methods(predictions: dict[str, DataFrame], history: DataFrame) -> DataFrame:
    """Per prediction method, and for the reader's mean history rating (``reader_mean``), the
    scored targets and their mean absolute error, over all it predicts and over the
    targets that every method predicts."""
    table, methods, common = _by_method(predictions, history)
    error = {name: F.abs(F.col("rating") - F.col(name)) for name in methods}
    wide = table.agg(F.count_if(common).alias("n_common"), *[
        agg for name in methods for agg in (
            F.count(name).alias(f"n_{name}"), F.avg(error[name]).alias(f"mae_{name}"),
            F.avg(F.when(common, error[name])).alias(f"common_{name}"))])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("method"), F.col(f"n_{name}").alias("n_scored"), F.col(f"mae_{name}").alias("mae"),
                 F.col("n_common"), F.col(f"common_{name}").alias("mae_common")) for name in methods])))
