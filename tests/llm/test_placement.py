"""Source mixing, sharding and the pipeline of all stages, on made-up rows."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import corpus_pipeline
from corpora import SCHEMA, documents, words
from pyspark.sql import functions as F

from shelfwise.llm import jobs, mixing, sharding


def _mixed(docs):
    sized = mixing.sized_documents(docs)
    return mixing.with_copies(sized, mixing.plan_for(sized, [5.0, 2.0, 1.0])).collect()


def test_sources_come_near_their_targets(spark):
    texts, source = [], []
    for i in range(900):
        texts.append(" ".join(words(i, 5 + i % 40)))
        source.append([None, "a", "b", "c"][i % 4] if i % 3 else "a")
    rows = _mixed(documents(spark, texts, source=source))
    taken, size, target = Counter(), Counter(), {}
    for r in rows:
        taken[r["source"]] += r["size"] * r["times"]
        size[r["source"]] += r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["times"] <= 3
    assert abs(sum(target.values()) - sum(size.values())) < 1e-6 * sum(size.values())
    assert all(abs(taken[s] - target[s]) <= 25 and target[s] <= 3 * size[s] + 1e-6 for s in size)
    # a, b, c, missing: weights 5, 2, 1, 5.
    free = {s: target[s] / w for s, w in (("a", 5), ("b", 2), ("c", 1), (None, 5)) if target[s] < 3 * size[s] - 1e-6}
    assert max(free.values()) - min(free.values()) < 1e-6 * max(free.values())
    again = _mixed(documents(spark, texts, source=source).repartition(5))
    assert {(r["doc_id"], r["times"]) for r in rows} == {(r["doc_id"], r["times"]) for r in again}


def test_mixing_odd_tables(spark):
    assert _mixed(spark.createDataFrame([], SCHEMA)) == []
    rows = _mixed(documents(spark, [None, "", "one"], source=["a", "b", "c"]))
    assert {r["doc_id"]: r["size"] * r["times"] for r in rows} == {0: 0, 1: 0, 2: 1}
    docs = documents(spark, ["x y", "z"], source=["a", "b"]).withColumn("target", F.lit("mine"))
    mixed = mixing.mix_documents(docs, [1.0])
    assert mixed.columns == docs.columns and mixed.count() == 2


def test_one_more_shard_takes_rows_only_into_itself(spark):
    weights = [1.0, 1.0, 2.0]
    rows = (spark.range(8000).select(sharding.shard_for(F.col("id"), weights).alias("old"),
                                     sharding.shard_for(F.col("id"), [*weights, 1.0]).alias("new")).collect())
    assert all(r["new"] in (r["old"], 3) for r in rows)
    share = Counter(r["old"] for r in rows)
    assert abs(share[2] - 4000) < 300 and abs(share[0] - 2000) < 250


def test_slots_have_no_gaps(spark, tmp_path):
    df = spark.range(0, 3000, 1, 7).withColumn("shard", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5))
    slots = defaultdict(list)
    for r in sharding.with_slots(df).collect():
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and sum(map(len, slots.values())) == 3000
    assert sharding.with_slots(df.filter("false")).count() == 0
    sharding.write_shards(documents(spark, ["a", None]), str(tmp_path / "out"), [1.0, 1.0])
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2


def test_pipeline_stages_hand_on_documents(spark, tmp_path):
    item = " ".join(words(500, 25))
    texts = [" ".join(words(i, 60)) for i in range(40)]
    texts += [texts[0], texts[1] + " tail", "123 456", None, "start " + item + " end"]
    docs = documents(spark, texts, source=["a", "b", "c"] * 15).withColumn("score", F.lit("mine"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept, left = docs, []
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
        left.append({r["doc_id"] for r in kept.select("doc_id").collect()})
    assert left[0] == set(range(45)) - {42, 43}
    assert left[1] == set(range(40)) | {44} and left[2] == set(range(40))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "shard"]
    assert {r["doc_id"] for r in result.collect()} <= left[2]


def test_jobs_return_every_document(spark, odd_dir):
    n = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).count()
    for job in (jobs.mix_sources, jobs.shard_documents, jobs.identify_languages, jobs.find_personal_data,
                jobs.fingerprint_documents, jobs.near_duplicate_documents, jobs.remove_repeated_strings,
                jobs.repeated_lines):
        assert job(spark, odd_dir).count() == n, job.__name__


def test_unlearned_scripts_are_dropped(spark):
    # Made-up sentences in two learned languages, and one in a script of neither.
    english, german = "the house and the garden are old", "das haus und der garten sind alt"
    texts = [f"{t} {i}" for i in range(20) for t in (english, german)] + ["\u0434\u043e\u043c \u0438 \u0441\u0430\u0434 \u043e\u0447\u0435\u043d\u044c " * 30]
    docs = documents(spark, texts, lang=["en", "de"] * 20 + [None]).withColumn("known", F.lit("mine"))
    kept = corpus_pipeline.identify_language(spark, docs, "")
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(range(40))
