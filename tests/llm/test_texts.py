"""Personal data, pages, languages, fingerprints and benchmark passages.

All texts, names, addresses and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from corpora import SCHEMA, documents, words

from shelfwise.llm import langid, merkle, pii, tiling

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
         "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
PERSONAL = [
    "write to ann.lee@mail.example.com or a@b@c.example.org, a@b", "x@y.z_w@v.example", "@@a.b @c.d",
    "1.2.3.4.5.6.7.8 and 256.1.1.1 and 1.2.3 and 010.0.0.1", "card 4111 1111 1111 1111, 4111-1111-1111-1112",
    "+1 (527) 555-9774 +1 5 ++49 30 555 0199 8", "", None, "é 4111111111111111 ü", "+4111111111111111",
]


def test_plain_spans_follow_the_patterns():
    def passes(kind, text):
        digits = re.sub(r"\D", "", text)
        return {"email": True, "ip": all(int(p) < 256 for p in text.split(".")) if kind == "ip" else True,
                "card": 14 <= len(digits) <= 19 and pii.luhn_valid(digits), "phone": 10 <= len(digits) <= 15}[kind]

    for text in filter(None, PERSONAL):
        want = sorted((m.start(), i, m.end()) for i, kind in enumerate(pii.KINDS)
                      for m in re.finditer(PLAIN[kind], text) if passes(kind, m[0]))
        assert pii.plain_spans(text) == want, text


def test_long_runs_take_linear_time():
    assert pii.plain_spans("a" * 300_000 + " " + "1" * 300_000 + " " + "a.b" * 100_000) == []


def test_span_model_adds_looser_forms(spark):
    texts = [f"{' '.join(words(i, 6))} +1 (527) 555-{1000 + i} or bob{i}@mail.example.com {' '.join(words(i, 5))} v {i}"
             for i in range(80)]
    model = pii.learn(documents(spark, texts))
    docs = documents(spark, ["call (527) 555-4321 now", "see page 12 of 40", texts[0], None])
    rows = {r["doc_id"]: r for r in pii.find_spans(docs, model, ["doc_id"]).collect()}
    assert [s["kind"] for s in rows[0]["spans"]] == ["phone"] and not rows[0]["base_spans"]
    assert not rows[1]["spans"] and not rows[3]["spans"]
    assert rows[2]["spans"] == rows[2]["base_spans"] and len(rows[2]["spans"]) == 2
    assert pii.find_spans(docs, pii.SpanModel(), ["doc_id"]).count() == 4


def test_no_examples_add_no_spans(spark):
    # Dense made-up numbers, and texts without anything to learn from.
    table = "\n".join(" ".join(str(i * j % 97) for j in range(1, 30)) for i in range(1, 40))
    asked = documents(spark, ["see page 12", table, "4111 1111 1111 1111 and 7 @ 8", None])
    for taught in ([table] * 3, ["no digits here", None, ""], []):
        rows = pii.find_spans(asked, pii.learn(documents(spark, taught)), ["doc_id"]).collect()
        assert len(rows) == 4 and all(r["spans"] == r["base_spans"] for r in rows)


def test_long_stretches_are_learned_in_pieces():
    text = " ".join(f"{i} +49 30 555 {1000 + i}" for i in range(60))
    pieces = list(pii._examples(text))
    assert len(pieces) > 5 and all(len(tokens) <= pii.LEARNED_TOKENS for tokens, _ in pieces)
    assert sum(len(gold) for _, gold in pieces) == len(pii.plain_spans(text)) > 0


def test_stretches_give_the_result_of_the_whole_text():
    pick = np.random.default_rng(3)
    model = pii.SpanModel()
    # Made-up addresses and numbers, some of them across the pieces of a long run.
    some = ["jane @ example . com", "555 0199 8", "a", "b", "see", "(527)", "x . y", "12"]
    for share in (0.1, 0.5, 0.9):
        model.weights = pick.normal(size=model.weights.shape)
        model.follows = pick.normal(size=model.follows.shape)
        # Other words differ in length, so that no two segmentations are equally good.
        text = " ".join(some[pick.integers(0, 8)] if pick.random() < share else "w" * (i % 89 + 1) for i in range(500))
        tokens = list(pii.TOKEN.finditer(text))
        whole = [(tokens[a].start(), kind, tokens[b].end()) for a, b, kind in model.best([m[0] for m in tokens])]
        strip = [(s + len(t) - len(t.lstrip(pii.PUNCTUATION)), k, e - len(t) + len(t.rstrip(pii.PUNCTUATION)))
                 for s, k, e in whole for t in [text[s:e]]]
        assert pii._added(text, [], model) == strip and len(strip) > 10


def test_languages_of_held_out_texts(spark):
    # Two made-up languages with their own letters and a few common words.
    def text(i, letters, common):
        return " ".join(w.translate(str.maketrans("abcdefgh", letters)) + " " + common for w in words(i, 12))

    texts = [text(i, "abcdefgh", "the") if i % 2 else text(i, "aecdurst", "das") for i in range(120)]
    docs = documents(spark, texts, lang=["aa" if i % 2 else "bb" for i in range(120)])
    model = langid.learn(docs.filter("doc_id < 80"))
    found = langid.identify(docs.filter("doc_id >= 80"), model, ["doc_id", "lang"]).collect()
    assert all(r["lang_pred"] == r["lang"] and 0.5 < r["score"] <= 1 for r in found) and len(found) == 40
    odd = langid.identify(documents(spark, [None, "", "12 ² !", "the"]), model).collect()
    assert [r["lang_pred"] for r in sorted(odd, key=lambda r: r["doc_id"])] == ["und", "und", "und", "aa"]
    none = langid.learn(docs.filter("false"))
    assert {r["lang_pred"] for r in langid.identify(docs, none).collect()} == {"und"}


def test_rare_languages_are_learned(spark):
    texts = [" ".join(words(i, 12)) for i in range(200)] + ["zu xo yz zu xo", "zu yz xo xo"]
    docs = documents(spark, texts, lang=["aa"] * 200 + ["zz"] * 2)
    model = langid.learn(docs, sample_documents=20, max_words=30)
    assert model.languages == ["aa", "zz"] and {"zu", "xo", "yz"} <= set(model.words)
    assert model.prior[0] > model.prior[1] + 3
    assert langid.identify(documents(spark, ["xo yz zu"]), model).first()["lang_pred"] == "zz"


@pytest.mark.parametrize("size", [2_000, 3])
def test_fingerprints_of_edited_documents(spark, monkeypatch, size):
    monkeypatch.setattr(merkle, "ROWS_IN_RANGE", size)
    texts = [" ".join(words(i, 40 + i)) for i in range(17)] + ["", None, "é\n\nx", "a"]
    texts[5] = texts[4]
    found = {r["doc_id"]: r for r in merkle.compare_with_edits(documents(spark, texts)).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        text, following = text or "", texts[(i + 1) % len(texts)] or ""
        cut = len(text) // 4
        edited = text[:len(text) - cut] + following[:cut]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["n_chars"] == len(text)
        if len(text) > 100 and i != 4:
            assert found[i]["near_edited"] > 0.5 > 0.1 > found[i]["near_next"]
    assert found[4]["fingerprint"] == found[5]["fingerprint"] and found[4]["near_next"] == 1.0
    assert len({r["fingerprint"] for r in found.values()}) == len(texts) - 2


def test_tiles_find_moved_passages(spark):
    item = words(70, 30)
    moved = " ".join(words(71, 20) + item[15:] + words(72, 9) + item[:15])
    part = " ".join(words(73, 20) + item[:15])
    docs = documents(spark, [moved.upper(), part, None, "", " ".join(item), "a b"])
    bench = spark.createDataFrame([(7, " ".join(item)), (8, "a b"), (9, None)], "item_id long, text string")
    found = {r["doc_id"]: (r["item_id"], r["coverage"], r["tiles"]) for r in tiling.contaminated(docs, bench).collect()}
    assert found == {0: (7, 1.0, 2), 4: (7, 1.0, 1)}
    assert sorted(r["doc_id"] for r in tiling.decontaminate(docs, bench).collect()) == [1, 2, 3, 5]
    assert tiling.contaminated(docs, bench.filter("false")).count() == 0
    assert tiling.decontaminate(spark.createDataFrame([], SCHEMA), bench).count() == 0


def test_repeated_words_in_an_item():
    items = tiling.Items([(1, "a b c d e a b c d e")])
    assert list(items.matches(pa.array(["a b c d e", "x a b c d e a b c d e"]), 0.8)) == [(1, 0, 1.0, 1)]


def _brute_force_tiles(document, item, tile):
    free_d, free_i, found = [True] * len(document), [True] * len(item), []
    for length in range(min(len(document), len(item)), tile - 1, -1):
        for i in range(len(item) - length + 1):
            for d in range(len(document) - length + 1):
                if (item[i:i + length] == document[d:d + length] and all(free_i[i:i + length])
                        and all(free_d[d:d + length])):
                    free_i[i:i + length] = free_d[d:d + length] = [False] * length
                    found.append((length, i, d))
    return found


def test_tiles_equal_those_of_brute_force():
    pick = random.Random(8)
    values = np.random.default_rng(8).integers(1, 1 << 63, 9, np.uint64)
    several = 0
    for _ in range(400):
        kinds = pick.randint(1, 9)
        document, item = ([pick.randrange(kinds) for _ in range(pick.randint(0, n))] for n in (40, 40))
        parts = [item[i:i + 7] for i in range(0, len(item), 7)]
        pick.shuffle(parts)
        document += [w for part in parts for w in [*part, pick.randrange(9)]]
        want = _brute_force_tiles(document, item, 3)
        assert tiling.tiles(values[document], values[np.array(item, int)], 3) == want
        several += len(want) > 2
    assert several > 100


@pytest.mark.parametrize("at_once", [1 << 20, 1])
def test_items_that_share_seeds_are_all_found(monkeypatch, at_once):
    monkeypatch.setattr(tiling, "SEEDS_AT_ONCE", at_once)
    common = words(74, 12)
    texts = [" ".join(common + words(200 + i, 4)) for i in range(9)]
    found = list(tiling.Items(list(enumerate(texts))).matches(pa.array([*texts, None, " ".join(common[:9])]), 0.9))
    assert [(row, item) for row, item, _, _ in found] == [(i, i) for i in range(9)]


def test_a_long_text_of_one_word_needs_little_memory():
    items = tiling.Items([(1, "a " * 200), (2, "a " * 150 + "b " * 50)])
    text = pa.array(["a " * 1_000_000])
    tracemalloc.start()
    found = list(items.matches(text, 0.8))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == [(0, 0, 1.0, 1)] and peak < 500e6
