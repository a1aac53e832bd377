"""Near-duplicates, repeated strings and repeated lines against brute force.

All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from corpora import SCHEMA, documents, words
from pyspark.sql import functions as F

from shelfwise.llm import lines, minhash, repeats
from shelfwise.operators.components import connected_components


def _roots(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    pick = random.Random(1)
    chain = [(i, i + 1) for i in range(60)]
    star = [(100, i) for i in range(101, 140)]
    links = chain + star + [(200, 200), (300, 301), (301, 300)]
    pick.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    want = _roots({n for link in links for n in link} - {200}, [(a, b) for a, b in links if a != b])
    assert {r["node"]: r["component"] for r in found} == want
    assert len(found) == len(want)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def _near_texts():
    pick = random.Random(5)
    texts = [None, "", "  \n", "one", "ONE", "one two"]
    for group in range(12):
        base = words(group, 60)
        for copy in range(pick.choice([1, 2, 9])):
            edited = list(base)
            for _ in range(pick.choice([0, 1, 3, 5, 9])):
                edited[pick.randrange(60)] = pick.choice("xyz") * 3
            texts.append(" ".join(edited))
    return texts + texts[6:9] + [texts[7].upper()]


@pytest.mark.parametrize("block", [1_000_000, 150])
def test_near_duplicates_are_all_linked(spark, monkeypatch, block):
    # Small blocks make a group meet in many parts.
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    texts = _near_texts()

    def shingles(text):
        w = (text or "").encode().lower().split()
        return set(zip(w, w[1:])) or {tuple(w)} - {()}

    sets = [shingles(t) for t in texts]
    links = [(i, j) for j in range(len(sets)) for i in range(j)
             if sets[i] and len(sets[i] & sets[j]) * 100 >= 80 * len(sets[i] | sets[j])]
    want = _roots(range(len(texts)), links)
    found = minhash.near_duplicates(documents(spark, texts), size=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == want
    assert all(r["n_shingles"] == len(sets[r["doc_id"]]) for r in found)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)


def test_keep_one_keeps_one_row_of_each_group(spark):
    text = " ".join(words(3, 40))
    rows = [(1, text, "en", "s", 1), (1, text, "en", "s", 1), (2, text, None, None, 1),
            (None, text, "en", "s", 1), (None, " ".join(words(4, 40)), "en", "s", 1), (7, "", "en", "s", 0)]
    kept = minhash.keep_one(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(r["doc_id"] for r in kept) == {1: 1, None: 1, 7: 1}


def test_keep_one_keeps_all_texts_of_a_doc_id(spark):
    texts = [" ".join(words(i, 40)) for i in range(5)]
    rows = [(0, t, "en", "s", 1) for t in texts] + [(0, texts[0], "en", "s", 1), (0, texts[1] + " end", "en", "s", 1)]
    kept = [r["text"] for r in minhash.keep_one(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert len(kept) == 5 and {t.removesuffix(" end") for t in kept} == set(texts)


def test_equal_signature_coordinates_estimate_similarity():
    pick = np.random.default_rng(0)
    common, mine, theirs = (pick.integers(0, 1 << 63, n, np.uint64) for n in (700, 150, 150))
    a, b = (minhash.signature(np.unique(np.concatenate([common, x])), 600) for x in (mine, theirs))
    assert abs((a == b).mean() - 0.7) < 0.08


def test_repeated_starts_by_suffix_sorting():
    pick = np.random.default_rng(2)
    data = pick.integers(97, 99, 3000).astype(np.uint8)
    data[2000:2040] = data[100:140]
    starts = np.arange(0, 2950)
    whole = data.tobytes()
    count = Counter(whole[i:i + 24] for i in starts)
    want = [i for i in starts if count[whole[i:i + 24]] > 1]
    assert repeats.repeated_starts(data, starts, length=24, gram=4).tolist() == want and len(want) > 30


@pytest.mark.parametrize("crowded", [10_000, 1])
def test_repeated_strings_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    passage = " ".join(words(9, 120))
    texts = [None, "", "short", "short", "é" * 500, "ab" * 600, passage, passage]
    for i in range(6):
        texts.append(" ".join(words(20 + i, 80)) + passage[i * 30:i * 30 + 430 - i * 10] + " ".join(words(40 + i, 50)))
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + 400] for d in data for i in range(len(d) - 399))
    found = repeats.without_repeats(documents(spark, texts), ["doc_id"]).collect()
    assert len(found) == len(texts)
    for row in found:
        d = data[row["doc_id"]]
        gone = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - 399):
            if count[d[i:i + 400]] > 1:
                gone[i:i + 400] = True
        assert bytes(row["kept"]) == bytes(np.frombuffer(d, np.uint8)[~gone[:-1]])
        assert row["n_removed"] == gone.sum() and row["n_bytes"] == len(d)
        assert row["n_spans"] == (np.diff(gone.astype(int), prepend=0) == 1).sum()


def test_repeated_lines_keep_the_first(spark):
    line = " ".join(words(50, 40))
    edited = line.replace(line.split()[20], "zz")
    texts = [f"{line}\n\nmenu\n" + " ".join(words(51, 30)), f"menu\n\n{edited}", None, "", " \nmenu\nmenu x"]
    docs = documents(spark, texts)
    found = lines.repeated_lines(docs)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert {i: r["removed"] for i, r in rows.items()} == {0: [], 1: [0, 2], 2: [], 3: [], 4: [1]}
    assert [rows[i]["n_lines"] for i in range(5)] == [4, 3, 0, 1, 3]
    cleaned = {r["doc_id"]: r["text"] for r in lines.drop_lines(docs, found).collect()}
    assert cleaned == {0: texts[0], 1: "", 2: None, 3: "", 4: " \nmenu x"}


@pytest.mark.parametrize("block", [5_000, 20])
def test_near_copies_behind_a_common_beginning(spark, monkeypatch, block):
    # Small blocks make the lines under a leader meet in many parts.
    monkeypatch.setattr(lines, "LINES_IN_BLOCK", block)
    common = " ".join(words(60, 24))
    texts = [f"{common} {' '.join(words(100 + i, 14))}" for i in range(60)]
    copies = [t + " end" for t in texts]

    def shingles(t):
        return {t[i:i + 5] for i in range(len(t) - 4)}

    # Pairs that share a bucket have to be joined, and no others.
    docs = documents(spark, texts + copies)
    keys = {r[0]: set(r[1]) for r in docs.select("doc_id", lines.band_keys(docs.text)).collect()}
    sets = [shingles(t) for t in texts + copies]
    linked = [(i, j) for i in range(120) for j in range(i) if keys[i] & keys[j]
              and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    roots = _roots(range(120), linked)
    removed = {r["doc_id"] for r in lines.repeated_lines(docs).collect() if r["removed"]}
    assert removed == {i for i in range(120) if roots[i] != i} and len(removed) >= 50


def test_line_similarity(spark):
    df = spark.createDataFrame([("abcdefgh", "abcdefgx"), ("ab", "ab"), ("ab", "ac")], "a string, b string")
    got = [r[0] for r in df.select(lines.similarity(df.a, df.b)).collect()]
    assert got == [3 / 5, 1.0, 0.0]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert minhash.near_duplicates(empty).count() == 0
    assert repeats.without_repeats(empty, ["doc_id"]).count() == 0
    assert lines.repeated_lines(empty).count() == 0


def test_kept_documents_keep_all_their_columns(spark):
    docs = documents(spark, ["one two three four five six", "one two three four five six", None])
    docs = docs.withColumns({"_key": F.lit("mine"), "key": F.col("doc_id") + 1, "document": F.lit(0)})
    kept = minhash.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["_key"], r["key"], r["document"]) for r in kept.collect()) == [(0, "mine", 1, 0), (2, "mine", 3, 0)]
