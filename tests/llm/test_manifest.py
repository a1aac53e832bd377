"""The document manifest against a tree that is built in one piece. All rows are made up."""

from __future__ import annotations

import zlib
from hashlib import sha256

import pytest
from corpora import SCHEMA

from shelfwise.llm import jobs, manifest


def _hash(parts) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row) -> str:
    return _hash("-" if row[f] is None else f"{len(str(row[f]).encode())}:{row[f]}" for f in manifest.FIELDS)


def _tree(nodes):
    levels = []
    while len(nodes) > 1:
        levels.append(nodes)
        nodes = [_hash(nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], levels


def _siblings(levels, place):
    for nodes in levels:
        start = place // 16 * 16
        yield nodes[start:place], nodes[place + 1:start + 16]
        place //= 16


def _plain(rows):
    sources = {}
    for row in rows:
        sources.setdefault(row["source"], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([_leaf(r) for r in sorted(sources[s], key=lambda r: (r["doc_id"], _leaf(r)))]) for s in order}
    root, top = _tree([trees[s][0] for s in order])
    for number, source in enumerate(order):
        for place, row in enumerate(sorted(sources[source], key=lambda r: (r["doc_id"], _leaf(r)))):
            path = [*_siblings(trees[source][1], place), *_siblings(top, number)]
            node = _leaf(row)
            if zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0 and row["text"] is not None:
                node = _leaf(row | {"text": "".join(c.lower() if "A" <= c <= "Z" else c for c in row["text"])})
            for before, after in path:
                node = _hash([*before, node, *after])
            yield (row["doc_id"], _leaf(row), trees[source][0], root, _hash(h for b, a in path for h in b + a), node, node == root)


@pytest.fixture(scope="module")
def rows():
    # A large source, some small ones and one that is missing; a repeated row and a repeated doc_id.
    out = [{"doc_id": i, "text": None if i % 50 == 0 else f"Text É {i}", "lang": [None, "en"][i % 2],
            "source": "big" if i % 3 else [None, "a", "", "Z"][i % 4], "n_chars": i} for i in range(1500)]
    out += [{"doc_id": 9000 + i, "text": "alone", "lang": "en", "source": f"s{i}", "n_chars": 5} for i in range(20)]
    return out + [out[7], out[8] | {"text": "another"}]


@pytest.mark.parametrize("block_levels", [3, 1])
def test_proofs_equal_a_plain_tree(spark, tmp_path, monkeypatch, rows, block_levels):
    # With one level in a block, the upper two or three levels come from the exchange.
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    spark.createDataFrame([[r[f] for f in ("doc_id", "text", "lang", "source", "n_chars")] for r in rows], SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet"))
    got = [tuple(r) for r in jobs.prove_documents(spark, str(tmp_path)).collect()]
    assert sorted(got) == sorted(_plain(rows))


def test_small_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(str(tmp_path / "none" / "documents.parquet"))
    assert jobs.prove_documents(spark, str(tmp_path / "none")).count() == 0
    spark.createDataFrame([(1, None, None, None, None)], SCHEMA).write.parquet(str(tmp_path / "one" / "documents.parquet"))
    row = jobs.prove_documents(spark, str(tmp_path / "one")).first()
    assert row["leaf"] == row["subroot"] == row["root"] == row["folded_root"] and row["verified"]
    assert row["proof_sha256"] == _hash([])
