"""Mixing sources to target weights by hash-threshold histograms.

Every document draws a fixed 60-bit number from its content. A source's share
of the mix is all its documents with a draw below a threshold, so a larger
budget always keeps what a smaller one took. The threshold is found without
sorting: sizes are summed by source and leading bits of the draw, the bucket in
which the budget runs out is located, and only this bucket is summed again by
the next bits, until one draw is left in it.

Edge cases: a missing text has size 0 and is never counted; a missing source is
a source of its own; exact copies of a row share one draw and are taken or left
together; an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shelfwise.functions.ranking import global_positions
from shelfwise.session import written

DIGIT_BITS = 10
DIGITS = 6


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for a missing text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(*cols: Column) -> Column:
    """A number from 0 to 2**60 - 1 that depends on the given values only."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 64 - DIGIT_BITS * DIGITS)


def repeating_weights(sources: DataFrame, weights: list[float]) -> DataFrame:
    """Give the sources, in code-point order with a missing one last, the
    weights in turn."""
    placed = global_positions(sources, [F.col("source").asc_nulls_last()], "_place")
    turn = F.pmod(F.col("_place") - 1, F.lit(len(weights))).cast("int")
    return placed.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1)
                             ).drop("_place")


def fill_targets(sources: DataFrame, budget: float, max_repeats: float) -> DataFrame:
    """Share ``budget`` among sources (source, source_size, weight) by weight.

    A target stops at ``max_repeats`` times its source's size; what is left over
    is shared again by weight until no target is above its limit. Only sums
    reach the driver.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    level = 0.0
    while True:
        full = F.col("weight") * F.lit(level) >= limit
        row = sources.agg(F.sum(F.when(full, limit)).alias("full"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        if not row["open"]:
            break
        raised = (budget - (row["full"] or 0.0)) / row["open"]
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def mix_plan(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``copies`` that every document gets, and the draw below which
    a document gets one more (``threshold``).

    sized: source, size, draw. targets: source, source_size, target. The words
    taken differ from the target by half of one document at most, or of one
    group of exact copies.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + F.lit(1e-9))
                   ).otherwise(F.lit(0)).cast("long")
    state = targets.withColumn("copies", whole).select(
        "source", "source_size", "target", "copies",
        F.greatest(F.lit(0.0), F.col("target") - F.col("copies") * F.col("source_size")).alias("left"),
        F.lit(0).cast("long").alias("prefix"), F.lit(None).cast("long").alias("threshold"))
    state = written(state, "mix-state")
    for level in range(1, DIGITS + 1):
        shift = DIGIT_BITS * (DIGITS - level)
        open_ = state.filter(F.col("threshold").isNull()).select(
            F.col("source").alias("_source"), "left", "prefix")
        inside = sized.join(open_, F.col("source").eqNullSafe(F.col("_source"))
                            & (F.shiftright("draw", shift + DIGIT_BITS) == F.col("prefix")))
        buckets = inside.groupBy("_source", "left", F.shiftright("draw", shift).alias("bucket")).agg(
            F.sum("size").alias("size"), F.min("draw").alias("least"), F.max("draw").alias("most"))
        order = Window.partitionBy("_source").orderBy("bucket")
        # The boundary bucket: the first in which the budget runs out.
        boundary = (buckets.withColumn("upto", F.sum("size").over(order))
                    .filter(F.col("upto") > F.col("left"))
                    .groupBy("_source").agg(F.min_by(
                        F.struct("bucket", "size", "least", "most", "upto"), "bucket").alias("b")))
        before = F.col("b.upto") - F.col("b.size")
        single = F.col("b.least") == F.col("b.most")
        nearer = (F.col("left") - before) * 2 > F.col("b.size")
        found = (F.when(F.col("b").isNull(), F.lit(1 << (DIGIT_BITS * DIGITS)))
                 .when(single, F.col("b.least") + nearer.cast("long")))
        is_open = F.col("threshold").isNull()
        state = written(state.join(boundary, F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "copies",
            F.when(is_open & F.col("b").isNotNull(), F.col("left") - before).otherwise(F.col("left")).alias("left"),
            F.when(is_open & F.col("b").isNotNull(), F.col("b.bucket")).otherwise(F.col("prefix")).alias("prefix"),
            F.when(is_open, found).otherwise(F.col("threshold")).alias("threshold")), "mix-state")
        if state.filter(F.col("threshold").isNull()).isEmpty():
            break
    return state.select("source", "source_size", "target", "copies", "threshold")


def plan_for(sized: DataFrame, weights: list[float], max_repeats: float = 3.0, share: float = 1.0) -> DataFrame:
    """The plan that mixes ``share`` of all words with the given weights in turn."""
    sources = written(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "mix-sources")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    weighted = written(repeating_weights(sources, weights), "mix-weights")
    return mix_plan(sized, fill_targets(weighted, total * share, max_repeats))


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``times``, how often the mix takes the row.

    docs needs source and draw.
    """
    p = plan.withColumnRenamed("source", "_source")
    return (docs.join(p, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source")
            .withColumn("times", F.col("copies") + (F.col("draw") < F.col("threshold")).cast("long"))
            .drop("copies", "threshold"))


def sized_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and draw of every document, written once
    so that the passes over it do not read the texts again."""
    return written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                               draw(F.col("doc_id"), F.col("text")).alias("draw")), "mix-sizes")


def mix_documents(docs: DataFrame, weights: list[float], max_repeats: float = 3.0) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it.

    A document without words carries none into the mix, so it follows its draw
    like any other row of its source.
    """
    plan = plan_for(sized_documents(docs), weights, max_repeats)
    drawn = docs.select(F.struct("*").alias("document"), "source", draw(F.col("doc_id"), F.col("text")).alias("draw"))
    taken = with_copies(drawn, plan).filter(F.col("times") > 0)
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("times"))).alias("copy")
    return taken.select("document", copies).select("document.*")
