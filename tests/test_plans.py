"""Physical plans of the heavy jobs: no Cartesian product or nested-loop
join, no row-at-a-time Python UDF, and no exchange into a single partition."""

from __future__ import annotations

import pytest

from shelfwise.operators import features, recommend, similarity
from shelfwise.plans import cleaning, jobs, recommendation

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "SinglePartition"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def merged(spark, tiny_dir):
    return jobs.merged_table(spark, tiny_dir)


def _plans(spark, tiny_dir, merged):
    src = cleaning.Sources.read(spark, tiny_dir)
    inp = recommendation.inputs_from_merged(merged)
    docs = features.documents(merged)
    return {
        "clean_books": cleaning.clean_books(src),
        "clean_users": cleaning.clean_users(src.users, src.country_aliases),
        "clean_ratings": cleaning.clean_ratings(src.ratings, src.isbn_fixes),
        "predict": recommend.predict_ratings(inp),
        "predict_euclidean": recommend.predict_ratings(inp, metric="euclidean"),
        "neighbours": recommend.top_k_neighbours(inp),
        "pairs": similarity.book_pairs(docs.select("isbn", "title"), docs.select("isbn", "title"),
                                       features.title_vectors(docs)),
    }


def test_heavy_plans_avoid_forbidden_operators(spark, tiny_dir, merged):
    for name, df in _plans(spark, tiny_dir, merged).items():
        plan = _plan(df)
        for op in FORBIDDEN:
            assert op not in plan, f"{name} uses {op}"


def test_title_stemmer_is_arrow_batched(spark, tiny_dir):
    src = cleaning.Sources.read(spark, tiny_dir)
    plan = _plan(cleaning.clean_books(src))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_predictions_scan_the_merged_table_a_few_times(spark, merged):
    plan = _plan(recommend.predict_ratings(recommendation.inputs_from_merged(merged)))
    assert 0 < plan.count("/merged]") <= 4
