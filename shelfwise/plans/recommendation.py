"""From merged tables to predictions and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators import recommend
from shelfwise.operators.recommend import predict_ratings as recommend_ratings
from shelfwise.operators.repair import drop_missing, sample_exact

HISTORY_SAMPLE = 5000
TARGET_SAMPLE = 1000


def inputs_from_merged(merged: DataFrame) -> recommend.Inputs:
    """Targets are the new cohort, history the old one, and the corpus is
    every merged row of both cohorts (titled rows become documents)."""
    cols = ["rating_id", "user_id", "isbn", "title", "rating"]
    old = merged.where(F.col("cohort") == "old").select(*cols)
    new = merged.where(F.col("cohort") == "new").select(*cols)
    return recommend.Inputs(targets=new, history=old, corpus=merged.select("isbn", "title"))


def sampled_inputs(merged: DataFrame, seed: int, n_old: int | None = HISTORY_SAMPLE,
                   n_new: int | None = TARGET_SAMPLE) -> recommend.Inputs:
    """Seeded exact samples of both cohorts (a cohort without a size stays whole),
    taken before untitled rows are dropped. The corpus is the two samples; candidates must be in the
    history sample and rated by the reader anywhere in the full history,
    whose means and own ratings are used."""
    cols = ["rating_id", "user_id", "isbn", "title", "rating"]
    full_old = merged.where(F.col("cohort") == "old").select(*cols)
    old_s, new_s = (merged.where(F.col("cohort") == c) for c in ("old", "new"))
    old_s = drop_missing(old_s if n_old is None else sample_exact(old_s, n_old, seed), ["title"])
    new_s = drop_missing(new_s if n_new is None else sample_exact(new_s, n_new, seed), ["title"])
    return recommend.Inputs(targets=new_s.select(*cols), history=full_old,
                            corpus=old_s.select("isbn", "title").unionByName(new_s.select("isbn", "title")),
                            pool=old_s.select("isbn"))


def sample_cohorts(merged: DataFrame, seed: int, n_old: int = HISTORY_SAMPLE,
                   n_new: int = TARGET_SAMPLE) -> DataFrame:
    old_s = sample_exact(merged.where(F.col("cohort") == "old"), n_old, seed)
    new_s = sample_exact(merged.where(F.col("cohort") == "new"), n_new, seed)
    return old_s.unionByName(new_s)


def recommend_from_cohorts(old_merged: DataFrame, new_merged: DataFrame, n_old: int | None = None,
              n_new: int | None = None, seed: int = 1375531, **options) -> DataFrame:
    """From the merged tables of the two cohorts to one prediction per titled
    target row. With ``n_old`` and ``n_new`` the run works on seeded exact
    samples of that size; a cohort without a size is used
    whole. ``options`` go to
    :func:`shelfwise.operators.recommend.predict_ratings` (k, metric, unit,
    distinct)."""
    merged = old_merged.unionByName(new_merged)
    if n_old is None and n_new is None:
        inp = inputs_from_merged(merged)
    else:
        inp = sampled_inputs(merged, seed, n_old, n_new)
    return recommend_ratings(inp, **options)
