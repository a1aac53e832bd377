"""Token counts against the tokenizer itself. All texts are made up."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from corpora import SCHEMA, documents
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm import jobs, tokencounts

PARTS = [" ", "  ", "\n", "\t", "'s", "'", "'re", "'ll", "'ve", "'S", "a", "re", "7", "½", "é", "я", "中", "　", "\xa0",
         "\x85", "\x1c", "!", "''", "<|endoftext|>", "<|endof", "hello", " world", "\U0001F600", "d", "ll"]


@pytest.fixture(scope="module")
def tokenizer_json() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def _direct(tokenizer_json: str, texts: list[str | None]) -> list[int]:
    encoded = Tokenizer.from_str(tokenizer_json).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [len(e) for e in encoded]


def test_counts_equal_the_tokenizers(tokenizer_json, monkeypatch):
    pick = random.Random(5)
    texts = [None, "", *("".join(pick.choice(PARTS) for _ in range(pick.randint(0, 14))) for _ in range(8000))]
    texts.append(" ".join(texts[2:]))
    lookup = tokencounts._Lookup(tokencounts.frequent_lengths(tokenizer_json))
    want = _direct(tokenizer_json, texts)
    assert tokencounts.text_lengths(pa.array(texts), lookup).tolist() == want
    # Pieces of a few bytes cut almost every text; a full cache starts anew.
    monkeypatch.setattr(tokencounts, "PIECE_BYTES", 7)
    monkeypatch.setattr(tokencounts, "CACHED", 10)
    assert tokencounts.text_lengths(pa.array(texts).slice(1), lookup).tolist() == want[1:]


def test_columns_and_repeated_rows(spark, tokenizer_json):
    docs = documents(spark, ["one two", None, "one two"]).withColumn("n_tokens", F.lit("mine"))
    rows = tokencounts.count_tokens(docs.union(docs), tokenizer_json, docs.columns)
    assert rows.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_bytes", "n_tokens"]
    assert sorted((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in rows.collect()) == [
        (0, 7, 2), (0, 7, 2), (1, 0, 0), (1, 0, 0), (2, 7, 2), (2, 7, 2)]
    assert tokencounts.count_tokens(spark.createDataFrame([], SCHEMA), tokenizer_json, ["doc_id"]).count() == 0


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        with pytest.raises(ValueError):
            tokencounts.frequent_lengths(f.read())


def test_documents_table(spark, odd_dir, tokenizer_json):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    rows = jobs.count_tokens(spark, odd_dir).collect()
    assert {r["doc_id"]: r["n_tokens"] for r in rows} == dict(zip(texts, _direct(tokenizer_json, list(texts.values()))))
    assert all(r["over_limit"] == (r["n_tokens"] > 1024) for r in rows)
