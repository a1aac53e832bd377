"""A Merkle manifest of a document table: one root that fixes every row, and for every
row the proof that leads from it to the root.

A row's leaf is the hash of its fields. The leaves of a source, in order of doc_id, are
hashed in runs of ``FANOUT`` until one node is left, the source's subroot; the subroots,
in order of the sources, are hashed on in the same way to the root.

The leaves are dealt into aligned blocks of ``FANOUT`` ** ``BLOCK_LEVELS`` leaves, and one
task hashes the lower levels of a block at a time. The upper levels are a butterfly
exchange over the blocks' roots. In each round, a block meets one block of each sibling
subtree, the one at its own place there. They swap their subtrees' roots, and each of
them hashes the common parent. So after the last round every block knows the subroot and
all hashes beside its path, and nothing has to be sent down the tree again. A last subtree
that lacks some places lets its blocks stand in for the missing ones. The tree of the
subroots is built by the same exchange.

Edge cases: missing fields are hashed as ``-``; a missing source is a source of its own,
before all others; equal keys are ordered by their leaves; a source with one row has its
leaf as subroot; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import written

FANOUT = 16
BLOCK_LEVELS = 3
DIGEST = 64
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
STEP = "struct<before: string, after: string>"
ROWS_AT_ONCE = 1024


def leaf_hash(fields: dict[str, Column]) -> Column:
    """The hash of a row's fields, each with its length in bytes before it."""
    def part(value: Column) -> Column:
        value = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))
    return F.sha2(F.concat(*[part(fields[name]) for name in FIELDS]).cast("binary"), 256)


def _ranked(rows: DataFrame) -> DataFrame:
    """Rows with their ``position`` (from 0, by key and leaf) in their group and its size ``n``.

    Rows are numbered in sorted partitions. The runs of a group in the partitions before
    come from one small table, so no group is gathered in one task."""
    # The row's place in the input spreads rows that are equal in everything.
    order = [F.asc_nulls_first(c) for c in ("grp", "key", "leaf", "_read")]
    rows = rows.withColumn("_read", F.monotonically_increasing_id())
    rows = written(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_read").withColumn(
        "_row", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("_row", 33).alias("_part")
    runs = rows.groupBy(F.col("grp").alias("_grp"), part).agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    whole = Window.partitionBy("_grp")
    before = whole.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = written(runs.select("_grp", "_part", "_first", F.sum("_n").over(whole).alias("n"),
                               F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")), "leaf-runs")
    return rows.join(runs, F.col("grp").eqNullSafe(F.col("_grp")) & (F.shiftright("_row", 33) == F.col("_part"))).select(
        "grp", "key", "leaf", "n", (F.col("_row") - F.col("_first") + F.col("_start")).alias("position"))


def _climb(nodes: list[str]) -> tuple[list[str], list[tuple[str, str]]]:
    """The parents of a level's nodes, and what stands before and after each node in its run."""
    parents, steps = [], []
    for start in range(0, len(nodes), FANOUT):
        run = "".join(nodes[start:start + FANOUT])
        parents.append(sha256(run.encode()).hexdigest())
        steps += [(run[:i], run[i + DIGEST:]) for i in range(0, len(run), DIGEST)]
    return parents, steps


def _block_steps(leaves: list[str], levels: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of a block, and the steps of its nodes in each of its levels."""
    nodes, steps = leaves, []
    for _ in range(levels):
        nodes, level = _climb(nodes)
        steps.append(level)
    return nodes[0], steps


def _blocks(rows: DataFrame) -> DataFrame:
    """The rows dealt into aligned blocks: grp, block, the group's numbers of ``blocks`` and
    ``levels``, the block's own levels, and its keys and leaves."""
    size = FANOUT ** BLOCK_LEVELS
    dealt = _ranked(rows).groupBy("grp", "n", F.expr(f"position div {size}").alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("position", "key", "leaf"))).alias("items"))
    # A tree of n leaves has as many levels as there are powers of FANOUT below n.
    levels = F.size(F.filter(F.array(*[F.lit(FANOUT ** i) for i in range(15)]), lambda power: power < F.col("n")))
    return written(dealt.select(
        "grp", "block", F.ceil(F.col("n") / size).alias("blocks"), levels.alias("levels"),
        F.least(levels, F.lit(BLOCK_LEVELS)).alias("own_levels"), F.col("items.key").alias("keys"),
        F.col("items.leaf").alias("leaves")), "leaf-blocks")


def _block_roots(blocks: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = [_block_steps(leaves.as_py(), levels.as_py())[0]
                     for levels, leaves in zip(batch.column("own_levels"), batch.column("leaves"))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(roots, pa.string())],
                                             names=["grp", "block", "blocks", "levels", "node"])

    kind = blocks.schema["grp"].dataType.simpleString()
    return blocks.select("grp", "block", "blocks", "levels", "own_levels", "leaves").mapInArrow(
        run, f"grp {kind}, block long, blocks long, levels int, node string")


def _exchange(roots: DataFrame) -> DataFrame:
    """Every block with the root of its group's tree (``node``) and the steps to it
    (``path``) from its own root."""
    state = written(roots.withColumn("path", F.array().cast(f"array<{STEP}>")), "block-roots")
    highest = state.agg(F.max("levels")).first()[0] or 0
    for level in range(BLOCK_LEVELS, highest):
        width = FANOUT ** (level - BLOCK_LEVELS)
        spot, subtree = F.col("block") % width, F.expr(f"block div {width}")
        place = subtree % FANOUT
        # The group's last subtree may have fewer blocks than the others have; each of them
        # then also stands at every further spot, its own number of blocks apart.
        present = F.least(F.lit(width), F.col("blocks") - subtree * width)
        last = F.when(place == 0, spot).otherwise(F.lit(width - 1))
        here = state.filter(F.col("levels") > level).withColumns({"_place": place, "_parent": F.expr(
            f"block div {width * FANOUT}"), "_own": spot}).withColumn("_spot", F.explode(F.sequence(spot, last, present)))
        group = Window.partitionBy("grp", "_parent", "_spot")
        met = here.withColumn("_met", F.sort_array(F.collect_list(F.struct("_place", "node")).over(group)))

        def joined(keep) -> Column:
            return F.array_join(F.filter("_met", keep)["node"], "")

        step = F.struct(joined(lambda m: m["_place"] < F.col("_place")).alias("before"),
                        joined(lambda m: m["_place"] > F.col("_place")).alias("after"))
        parent = F.sha2(F.array_join(F.col("_met.node"), "").cast("binary"), 256)
        climbed = met.filter("_spot = _own").select("grp", "block", "blocks", "levels", parent.alias("node"),
                                                    F.concat("path", F.array(step)).alias("path"))
        state = written(climbed.unionByName(state.filter(F.col("levels") <= level)), "exchanged-roots")
    return state


def _with_paths(blocks: DataFrame, above: DataFrame) -> DataFrame:
    """One row per leaf: key, leaf, and the columns of ``above`` with the whole path."""
    upper = above.withColumnsRenamed({"grp": "_grp", "block": "_block"})
    joined = blocks.join(upper, F.col("grp").eqNullSafe(F.col("_grp")) & (F.col("block") == F.col("_block"))).select(
        "own_levels", "keys", "leaves", "path", "subroot", "root")
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                levels, keys, leaves, path, subroot, root = (c[i] for c in batch.columns)
                _, steps = _block_steps(leaves.as_py(), levels.as_py())
                upper = [(s["before"], s["after"]) for s in path.as_py()]
                for start in range(0, len(leaves), ROWS_AT_ONCE):
                    part = leaves.values.slice(start, ROWS_AT_ONCE)
                    paths = [[level[leaf // FANOUT ** height] for height, level in enumerate(steps)] + upper
                             for leaf in range(start, start + len(part))]
                    yield pa.RecordBatch.from_arrays(
                        [keys.values.slice(start, ROWS_AT_ONCE), part, pa.array(paths, kind),
                         *(pa.array([v.as_py()] * len(part), pa.string()) for v in (subroot, root))],
                        names=["key", "leaf", "path", "subroot", "root"])

    key = blocks.schema["keys"].dataType.elementType.simpleString()
    return joined.mapInArrow(run, f"key {key}, leaf string, path array<{STEP}>, subroot string, root string")


def manifest(rows: DataFrame) -> DataFrame:
    """The proof of every row.

    rows: grp (the source), key (by which its rows are ordered) and leaf. Returns key, leaf,
    path, subroot and root; ``path`` leads from the leaf to the root: each of its steps has
    the hashes before and after the row's own node."""
    blocks = _blocks(rows.select("grp", "key", "leaf"))
    groups = _exchange(_block_roots(blocks))
    subroots = groups.filter("block = 0").select(F.lit(0).alias("grp"), F.struct("grp").alias("key"),
                                                 F.col("node").alias("leaf"))
    tops = _blocks(subroots)
    above = _exchange(_block_roots(tops)).withColumns({"subroot": F.col("node"), "root": F.col("node")})
    sources = _with_paths(tops, above).select(F.col("key.grp").alias("_source"), F.col("path").alias("_path"),
                                              F.col("root").alias("root"))
    whole = groups.join(sources, F.col("grp").eqNullSafe(F.col("_source"))).select(
        "grp", "block", F.concat("path", "_path").alias("path"), F.col("node").alias("subroot"), "root")
    return _with_paths(blocks, written(whole, "block-proofs"))


def proof_text(path: Column) -> Column:
    """All hashes of a path, one after another."""
    return F.array_join(F.transform(path, lambda s: F.concat(s["before"], s["after"])), "")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf leads to; it is the manifest's if the row was not changed."""
    return F.aggregate(path, leaf, lambda node, s: F.sha2(
        F.concat(s["before"], node, s["after"]).cast("binary"), 256))
