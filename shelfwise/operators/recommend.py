"""Content-based prediction of new ratings from title similarity.

For a target rating (reader u, title t) the candidates are the documents
(isbn, title, multiplicity m) whose isbn u rated in the history and which lie
in the candidate pool. Each candidate scores the similarity of its title to
t, rounded to 9 places. Then:

* a candidate with score 1 gives u's own history rating of it (smallest
  isbn; the rating with the lowest rating_id): branch ``exact``;
* no candidate at all: NULL, branch ``no_history``;
* best score 0: NULL, branch ``no_overlap``;
* otherwise the top-k places (a document fills up to m places unless
  ``distinct`` is set; ties by isbn) give sum(score * mean) / sum(score),
  mean being the isbn's mean history rating: branch ``weighted``.

Plan shape. Predictions depend on (reader, title) only, so targets are
deduplicated to those pairs first. Of the candidates that share a term only the best
leave the search. Pairs sharing no term all score the same constant for
a given pair of vector kinds (unit or zero), so only each reader's first k
unit-vector and first k zero-vector candidates by isbn can ever fill a place
beyond the term-sharing ones; those 2k rows are added for the targets that have
too few better ones. No step writes or moves every target with every candidate.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.operators.features import documents, has_terms, title_vectors
from shelfwise.operators.matches import all_distances, best_matches, sides, tasks, whole_vectors
from shelfwise.operators.similarity import cosine_score, euclidean_score
from shelfwise.session import written

PREDICTION_COLS = ["rating_id", "user_id", "isbn", "title", "rating", "predicted_rating", "branch"]


@dataclass
class Inputs:
    """targets: rows to predict (rating_id, user_id, isbn, title, rating);
    history: past rows (user_id, isbn, rating, rating_id), titled or not;
    corpus: rows whose titles are the documents (isbn, title);
    pool: optional rows whose isbns may be candidates (default: all)."""
    targets: DataFrame
    history: DataFrame
    corpus: DataFrame
    pool: DataFrame | None = None


def titled(df: DataFrame, col: str = "title") -> DataFrame:
    return df.where(F.col(col).isNotNull() & (F.col(col) != ""))


@dataclass
class Prepared:
    """What every prediction reads, written once: documents (isbn, title, m), title
    vectors, and per reader and book of the history the reader's own rating (the one
    with the lowest rating_id) and the book's mean rating over all readers (unreadable
    ratings are ignored, zeros count)."""
    docs: DataFrame
    vectors: DataFrame
    history: DataFrame


def prepare(inp: Inputs, unit: str = "row", every_reader: bool = False) -> Prepared:
    """The history is kept of readers with targets, or of ``every_reader``."""
    docs = written(documents(titled(inp.corpus)), "documents")
    means = inp.history.groupBy("isbn").agg(F.try_divide(F.sum("rating").cast("double"), F.count("rating")).alias("mean"))
    history = inp.history
    if not every_reader:
        history = history.join(written(titled(inp.targets).select("user_id").distinct(), "readers"), "user_id", "left_semi")
    own = history.groupBy("user_id", "isbn").agg(F.min_by("rating", "rating_id").alias("own_rating"))
    history = written(own.join(means, "isbn").select("user_id", "isbn", "own_rating", "mean"), "history")
    return Prepared(docs, written(title_vectors(docs, unit), "vectors"), history)


def _rated_books(inp: Inputs) -> DataFrame:
    """user_id, isbn: the pool books that each reader rated in the history."""
    rated = inp.history.select("user_id", "isbn").distinct()
    return rated if inp.pool is None else rated.join(inp.pool.select("isbn").distinct(), "isbn", "left_semi")


def candidate_documents(inp: Inputs, docs: DataFrame) -> DataFrame:
    """(user_id, isbn, ctitle, m, c_has): documents of the books each reader
    rated in the history, restricted to the pool."""
    d = docs.select("isbn", F.col("title").alias("ctitle"), "m",
                    has_terms(F.col("title")).alias("c_has"))
    return _rated_books(inp).join(d, "isbn")


def target_titles(targets: DataFrame) -> DataFrame:
    return (titled(targets).select("user_id", F.col("title").alias("ttitle")).distinct()
            .withColumn("t_has", has_terms(F.col("ttitle"))))


def place_finder(inp: Inputs, k: int = 3, metric: str = "cosine", unit: str = "row",
                 distinct: bool = False, ready: Prepared | None = None) -> Callable[[DataFrame], DataFrame]:
    """What finds the top-k places of any targets (user_id, ttitle, t_has): user_id, ttitle,
    place, isbn, score. The candidates are prepared once."""
    if metric not in ("cosine", "euclidean"):
        raise ValueError("metric must be 'cosine' or 'euclidean'")
    ready = ready or prepare(inp, unit)
    cands = written(candidate_documents(replace(inp, history=ready.history), ready.docs), "candidates")

    def score(t_has: Column, c_has: Column, dot: Column) -> Column:
        return cosine_score(dot) if metric == "cosine" else euclidean_score(t_has, c_has, dot)

    first_k = Window.partitionBy("user_id", "c_has").orderBy("isbn", "ctitle")
    # Where a book counts once, its other titles must not use up the first k.
    each = cands if not distinct else cands.groupBy("user_id", "isbn", "c_has").agg(
        F.min("ctitle").alias("ctitle"), F.max("m").alias("m"))
    apart = each.withColumn("_r", F.row_number().over(first_k)).where(F.col("_r") <= k)
    whole = written(whole_vectors(ready.vectors), "whole-vectors")
    offered = cands.join(whole.withColumnRenamed("title", "ctitle"), "ctitle")
    asked = whole.withColumnRenamed("title", "ttitle")
    # No candidate without a shared term scores more, unless neither title has terms.
    apart_most = 0.0 if metric == "cosine" else 0.5

    def search(targets: DataFrame) -> DataFrame:
        found = written(best_matches(
            targets.join(asked, "ttitle"), offered, ["user_id"], F.struct("user_id", "ttitle"), F.struct("isbn", "ctitle", "m"),
            k, metric, "isbn" if distinct else None).select("target.*", "found.*", "score"), "matches")
        done = found.where(F.col("score") > apart_most).groupBy("user_id", "ttitle").agg(
            F.count_distinct("isbn").alias("_n") if distinct else F.count("*").alias("_n")).where(F.col("_n") >= k)
        fill = targets.join(done, ["user_id", "ttitle"], "left_anti").join(apart, "user_id").select(
            "user_id", "ttitle", "isbn", "ctitle", "m", score(F.col("t_has"), F.col("c_has"), F.lit(0.0)).alias("score"))
        entries = found.unionByName(fill).groupBy("user_id", "ttitle", "isbn", "ctitle").agg(
            F.max("score").alias("score"), F.max("m").alias("m"))
        if distinct:
            entries = (entries.groupBy("user_id", "ttitle", "isbn").agg(F.max("score").alias("score"))
                       .withColumn("_copies", F.lit(1)).withColumn("ctitle", F.lit(None).cast("string")))
        else:
            entries = entries.withColumn("_copies", F.least(F.col("m"), F.lit(k)).cast("int"))
        expanded = entries.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        w = Window.partitionBy("user_id", "ttitle").orderBy(F.desc("score"), "isbn", "ctitle", "_copy")
        return (expanded.withColumn("place", F.row_number().over(w).cast("int"))
                .where(F.col("place") <= k)
                .select("user_id", "ttitle", "place", "isbn", "score"))

    return search


def ranked_places(inp: Inputs, k: int = 3, metric: str = "cosine", unit: str = "row",
                  distinct: bool = False, ready: Prepared | None = None) -> DataFrame:
    """(user_id, ttitle, place, isbn, score): the top-k places per target."""
    return place_finder(inp, k, metric, unit, distinct, ready)(target_titles(inp.targets))


def predict_by_title(history: DataFrame, places: DataFrame) -> DataFrame:
    """(user_id, ttitle, predicted_rating, branch, match_isbn) per target title."""
    p = places.join(history, ["user_id", "isbn"], "left")
    agg = (p.groupBy("user_id", "ttitle")
             .agg(F.min_by(F.struct("isbn", "score", "own_rating"), "place").alias("_top"),
                  F.array_sort(F.collect_list(F.struct("place", "score", "mean"))).alias("_places"),
                  F.max(F.col("mean").isNull()).alias("_null_mean")))
    exact = agg["_top.score"] == 1.0
    agg = agg.withColumns({"match_isbn": F.when(exact, F.col("_top.isbn")),
                           "own_rating": F.when(exact, F.col("_top.own_rating"))})
    # Summed in the order of the places, so that equal places give equal predictions.
    num, den = (F.aggregate("_places", F.lit(0.0), add) for add in (
        lambda total, p: total + p["score"] * p["mean"], lambda total, p: total + p["score"]))
    weighted = F.when(~F.col("_null_mean"), F.try_divide(num, den))
    return agg.select(
        "user_id", "ttitle", "match_isbn", "own_rating",
        F.when(exact, F.col("own_rating").cast("double"))
         .when(F.col("_top.score") == 0.0, F.lit(None).cast("double"))
         .otherwise(weighted).alias("predicted_rating"),
        F.when(exact, "exact").when(F.col("_top.score") == 0.0, "no_overlap")
         .otherwise("weighted").alias("branch"))


def predict_ratings(inp: Inputs, k: int = 3, metric: str = "cosine", unit: str = "row",
                    distinct: bool = False) -> DataFrame:
    """One prediction per titled target row (repeats kept)."""
    ready = prepare(inp, unit)
    places = ranked_places(inp, k, metric, unit, distinct, ready)
    by_title = predict_by_title(ready.history, places).withColumnRenamed("ttitle", "title")
    t = titled(inp.targets).select("rating_id", "user_id", "isbn", "title", "rating")
    out = t.join(by_title.select("user_id", "title", "predicted_rating", "branch"),
                 ["user_id", "title"], "left")
    return out.select("rating_id", "user_id", "isbn", "title", "rating", "predicted_rating",
                      F.coalesce(F.col("branch"), F.lit("no_history")).alias("branch"))


def exact_matches(inp: Inputs, k: int = 3) -> DataFrame:
    """Target rows with a candidate of cosine 1: rating_id, user_id, isbn,
    match_isbn, own_rating."""
    ready = prepare(inp)
    places = ranked_places(inp, k, ready=ready)
    by_title = predict_by_title(ready.history, places).where(F.col("branch") == "exact")
    t = titled(inp.targets).select("rating_id", "user_id", "isbn", "title")
    return (t.join(by_title.withColumnRenamed("ttitle", "title"), ["user_id", "title"])
             .select("rating_id", "user_id", "isbn", "match_isbn", "own_rating"))


def top_k_neighbours(inp: Inputs, k: int = 3) -> DataFrame:
    """Places per distinct target (rating_id, title)."""
    places = ranked_places(inp, k)
    t = titled(inp.targets).select("rating_id", "user_id", F.col("title").alias("ttitle")).distinct()
    return (t.join(places, ["user_id", "ttitle"])
             .select("rating_id", F.col("ttitle").alias("title"), "place",
                     F.col("isbn").alias("candidate_isbn"), F.col("score").alias("similarity")))


def history_candidates(inp: Inputs) -> DataFrame:
    """Per distinct target rating, each pool book its reader rated in the
    history, with m = the number of titled corpus rows of that book.

    This is every (target, rated book) pair of a reader by definition, so its
    size is the sum over readers of targets x rated books. Pairs are formed last and
    never moved, and those of a very active reader are dealt over many tasks.
    """
    m = titled(inp.corpus).groupBy("isbn").agg(F.count(F.lit(1)).alias("m"))
    books = written(_rated_books(inp).join(m, "isbn", "left").select(
        "user_id", F.col("isbn").alias("candidate_isbn"), F.coalesce("m", F.lit(0)).cast("bigint").alias("m")), "rated-books")
    targets = written(titled(inp.targets).select("rating_id", "user_id", F.col("isbn").alias("target_isbn")).distinct(), "targets")
    asked, offered = sides(targets, books, ["user_id"], F.struct("rating_id"), F.struct("candidate_isbn"), every=True)
    asked, offered = (side.repartition(tasks(side), "user_id", "cell") for side in (asked, offered))
    return asked.join(offered, ["user_id", "cell"]).select("rating_id", "user_id", "target_isbn", "candidate_isbn", "m")


def euclidean_pairs(inp: Inputs) -> DataFrame:
    """Euclidean similarity 1 / (1 + d) of each history-candidate pair
    (best over the titles of both; NULL when the book has no titled row).
    Pairs are written where they are found, like those of :func:`history_candidates`."""
    docs = written(documents(titled(inp.corpus)), "documents")
    whole = written(whole_vectors(title_vectors(docs)), "whole-vectors")

    def with_vectors(rows: DataFrame) -> DataFrame:
        # A title that has terms but isn't in the corpus is as far from all others as any without a shared term.
        alone = has_terms(F.col("title"))
        return rows.join(whole, "title", "left").withColumns({
            "terms": F.coalesce("terms", F.when(alone, F.array(F.xxhash64("title"))), F.array().cast("array<bigint>")),
            "weights": F.coalesce("weights", F.when(alone, F.array(F.lit(1.0))), F.array().cast("array<double>"))})

    targets = titled(inp.targets).select("user_id", "rating_id", "title").distinct()
    books = _rated_books(inp).join(docs.select("isbn", "title"), "isbn", "left")
    pairs = all_distances(written(with_vectors(targets), "targets"), written(with_vectors(books), "rated-books"), ["user_id"],
                          F.struct("rating_id"), F.struct("isbn", F.col("title").isNotNull().alias("titled")))
    return pairs.select("target.rating_id", F.col("found.isbn").alias("candidate_isbn"),
                        F.when(F.col("found.titled"), F.col("score")).alias("similarity"))
