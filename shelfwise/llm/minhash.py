"""Near-duplicate documents by circulant MinHash and exact verification.

A document is the set of its distinct word shingles, and documents with equal
sets are one node. A first permutation places the shingles on a ring of positions;
a second one gives each position a rank. Signature coordinate k is the least
rank found k steps after a shingle's position, so one table, shifted round the
ring, yields all coordinates, and a shingle's ranks lie side by side in memory.

Nodes that agree on all rows of a band fall into one bucket, and a bucket's least
node leads it. Links are then confirmed on the full sets:

1. every node against the leaders of its buckets;
2. where a node fails, against all other nodes under the same leader, in blocks
   of bounded size. A block returns a spanning forest of its links, never all of
   its pairs.

Two linked sets share a bucket with a chance of at least 1 - (1 - t**rows)**bands
for a similarity threshold t; with the defaults, one link in 150,000 at exactly
0.8 is missed. Sets are told apart by 64-bit hashes.

Edge cases: documents without words are linked with nothing; equal texts, also
repeated rows, are in one component; a missing doc_id is never a component's
name unless all of them are missing; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.components import connected_components
from shelfwise.session import written
from shelfwise.llm.textbytes import blocks, mix64, shingles

RING = 1 << 20
BANDS = 30
ROWS = 5
SHINGLES_AT_ONCE = 1 << 14
# Shingles in one block of step 2, which holds at most twice as many.
BLOCK_SHINGLES = 1_000_000


@lru_cache(1)
def _ring(width: int) -> np.ndarray:
    """Row i: the ranks of ring positions i, i + 1, ..., i + width - 1."""
    ranks = np.random.Generator(np.random.PCG64(7)).permutation(RING).astype(np.uint32)
    return np.lib.stride_tricks.sliding_window_view(np.concatenate([ranks, ranks[:width - 1]]), width)


def signature(shingle_set: np.ndarray, width: int = BANDS * ROWS) -> np.ndarray:
    """The circulant MinHash signature of a set of shingle hashes."""
    ring = _ring(width)
    at = (mix64(shingle_set + np.uint64(0x5851F42D4C957F2D)) >> np.uint64(44)).astype(np.int64)
    out = np.full(width, RING, np.uint32)
    for start in range(0, len(at), SHINGLES_AT_ONCE):
        np.minimum(out, ring[at[start:start + SHINGLES_AT_ONCE]].min(axis=0), out=out)
    return out


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per document and band."""
    rows = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    key = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2])
    for k in range(ROWS):
        key = mix64(key * np.uint64(RING * 2 + 1) + rows[:, :, k] + np.uint64(1))
    return key


def _sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for block in blocks(texts):
        found, first = shingles(block, size)
        for i in range(block.rows):
            yield np.unique(found[first[i]:first[i + 1]])


def _node(shingle_set: np.ndarray) -> int:
    mixed = mix64(shingle_set)
    both = np.array([mixed.sum(), np.bitwise_xor.reduce(mixed) if len(mixed) else 0], np.uint64)
    return int(mix64(both[:1] * np.uint64(3) + mix64(both[1:] + np.uint64(len(mixed)))).view(np.int64)[0])


def _signed(docs: DataFrame, size: int) -> DataFrame:
    """key, doc_id, n_shingles, node and band keys of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                counts, nodes, signed = [], [], []
                for s in _sets(part.column(2), size):
                    counts.append(len(s))
                    nodes.append(_node(s) if len(s) else None)
                    signed.append(signature(s))
                keys = band_keys(np.array(signed)).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1) * BANDS, pa.int32()),
                                                 pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(counts, pa.int64()), pa.array(nodes, pa.int64()), lists],
                    names=["key", "doc_id", "n_shingles", "node", "bands"])

    keyed = docs.select(_key().alias("key"), F.col("doc_id").cast("long"), "text")
    return keyed.mapInArrow(run, "key long, doc_id long, n_shingles long, node long, bands array<long>")


def _key():
    """A hash of doc_id and text: unrelated texts may share a doc_id."""
    return F.xxhash64(F.col("doc_id").cast("long"), "text")


def _shingle_sets(docs: DataFrame, wanted: DataFrame, size: int) -> DataFrame:
    """node and shingles of the wanted nodes (node, key)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                found = [s for s in _sets(batch.column(0).slice(start, 500), size) if len(s)]
                ends = np.cumsum([0, *map(len, found)])
                values = np.concatenate([*found, np.zeros(0, np.uint64)]).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_node(s) for s in found], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))],
                    names=["node", "shingles"])

    texts = docs.select(_key().alias("key"), "text").join(wanted.select("key"), "key", "left_semi").select("text")
    sets = texts.mapInArrow(run, "node long, shingles array<long>")
    # Equal rows bring a set twice.
    return sets.dropDuplicates(["node"])


def _block_links(table: pa.Table, threshold: float) -> pa.Table:
    """A spanning forest of the links between the asking nodes and all nodes of a block."""
    table = table.combine_chunks()
    nodes = table.column("node").to_numpy()
    asking = nodes[table.column("asks").to_numpy()]
    table = table.take(pa.array(np.unique(nodes, return_index=True)[1])).combine_chunks()
    nodes, linked = table.column("node").to_numpy(), table.column("linked").to_numpy()
    lists = table.column("shingles").combine_chunks()
    lists = lists.chunk(0) if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.diff(lists.offsets.to_numpy())
    words, at = np.unique(lists.flatten().to_numpy(), return_inverse=True)
    first = np.concatenate([[0], np.cumsum(sizes)])
    group = np.arange(len(nodes))
    # The nodes that the leader links with are in one component already.
    group[linked] = np.argmax(linked)
    found = []
    for i in np.flatnonzero(np.isin(nodes, asking)):
        mark = np.zeros(len(words), np.int32)
        mark[at[first[i]:first[i + 1]]] = 1
        common = np.add.reduceat(mark[at], first[:-1])
        similar = common >= threshold * (sizes + sizes[i] - common) - 1e-9
        for other in np.unique(group[similar & (group != group[i])]):
            j = int(np.flatnonzero(similar & (group == other))[0])
            found.append((nodes[i], nodes[j]))
            group[group == other] = group[i]
    return pa.table({"a": pa.array([f[0] for f in found], pa.int64()), "b": pa.array([f[1] for f in found], pa.int64())})


def _links(docs: DataFrame, nodes: DataFrame, size: int, threshold: float) -> DataFrame:
    """Confirmed links that connect all similar nodes: a, b."""
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    leaders = buckets.groupBy("bucket").agg(F.min("node").alias("leader"), F.count("*").alias("n")).filter("n > 1")
    pairs = written(buckets.join(leaders, "bucket").filter("node <> leader").select("leader", "node").distinct(),
                    "candidates")
    ids = pairs.select("node").unionByName(pairs.select(F.col("leader").alias("node"))).distinct()
    sets = written(_shingle_sets(docs, nodes.select("node", "key").join(ids, "node"), size), "shingle-sets")

    theirs = sets.select(F.col("node").alias("leader"), F.col("shingles").alias("theirs"))
    common = F.size(F.array_intersect("shingles", "theirs"))
    compared = written(pairs.join(sets, "node").join(theirs, "leader").select(
        "leader", "node", F.size("shingles").alias("size"),
        (common >= F.lit(threshold) * (F.size("shingles") + F.size("theirs") - common) - F.lit(1e-9)).alias("linked")),
        "compared")
    # Where a node is not linked with its leader, it may still be with others there.
    open_ = compared.groupBy("leader").agg(
        F.count("*").alias("n"), F.sum((~F.col("linked")).cast("int")).alias("failed"),
        F.ceil(F.sum("size") / BLOCK_SHINGLES).cast("int").alias("parts")).filter("n > 1 and failed > 0")
    members = compared.join(open_.select("leader", "parts"), "leader")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    asking = members.filter(~F.col("linked")).select(
        "leader", "node", "linked", part.alias("row"), F.explode(others).alias("column"), F.lit(True).alias("asks"))
    asked = members.select(
        "leader", "node", "linked", F.explode(others).alias("row"), part.alias("column"), F.lit(False).alias("asks"))
    # Rows are told apart from columns, so a large group is compared in parts x parts blocks.
    block = asking.unionByName(asked).join(sets, "node")
    more = block.groupBy("leader", "row", "column").applyInArrow(
        lambda table: _block_links(table, threshold), "a long, b long")
    return compared.filter("linked").select(F.col("leader").alias("a"), F.col("node").alias("b")).unionByName(more)


def _components(docs: DataFrame, size: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """key, doc_id, n_shingles and component of every row (none without words), and
    the document that each component keeps: component, first (doc_id, key)."""
    signed = written(_signed(docs, size), "signatures")
    nodes = written(signed.filter("node is not null").groupBy("node").agg(
        F.min("key").alias("key"), F.first("bands").alias("bands")), "nodes")
    components = connected_components(_links(docs, nodes, size, threshold))
    placed = (signed.select("key", "doc_id", "n_shingles", "node").join(components, "node", "left")
              .withColumn("component", F.coalesce("component", "node")).drop("node"))
    least = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))
    return placed, placed.filter("component is not null").groupBy("component").agg(least.alias("first"))


def near_duplicates(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """doc_id, n_shingles, component_id (the least doc_id of the near-duplicates
    that links lead to) and kept (true for that document) of every row."""
    placed, kept = _components(docs, size, threshold)
    named = placed.join(kept, "component", "left").withColumn(
        "component_id", F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")))
    return named.select("doc_id", "n_shingles", "component_id",
                        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def keep_one(docs: DataFrame, size: int = 5, threshold: float = 0.8) -> DataFrame:
    """The documents without near-duplicates of another one. Of rows with the same
    doc_id and text one stays; other documents without words all stay."""
    placed, kept = _components(docs, size, threshold)
    keys = written(kept.select("first.key").unionByName(placed.filter("component is null").select("key")), "kept")
    keyed = docs.select(F.struct("*").alias("document"), _key().alias("key")).join(keys, "key", "left_semi")
    return keyed.dropDuplicates(["key"]).select("document.*")
