"""Benchmark decontamination by greedy string tiling.

Documents and benchmark items are sequences of words. Runs of ``TILE`` words that
both hold, found by a running hash, are the seeds. Where seeds can cover enough of an
item, the longest run of free words that both hold is marked as a tile, again and
again. Each scan for it hashes all free runs of one length, so memory grows with the
number of words, never with the number of matches. A document is contaminated by an
item if tiles cover enough of the item's words, in whatever order its passages appear.

The benchmark is compared block by block: each block has at most about
``BLOCK_BYTES`` of text and is sent to all tasks, so its size never depends on the
corpus or the benchmark.

Edge cases: items with fewer than TILE words can't be told from chance and never
match; missing texts hold no words; repeated items are separate items; an empty
benchmark contaminates nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.textbytes import ByteHashes, blocks, shingles

TILE = 5
COVERAGE = 0.8
BLOCK_BYTES = 8 << 20
# Seeds of a block of documents that are looked at together, unless one document has more.
SEEDS_AT_ONCE = 1 << 20
_FILTER_BITS = np.uint64(64 - 20)


class _Words:
    """A sequence of words, given by their hashes, of which some are used up."""

    def __init__(self, words: np.ndarray, used: np.ndarray | None = None):
        self.words = words
        self.used = np.zeros(len(words), bool) if used is None else used
        self.hashes = ByteHashes(np.arange(len(words)), words)

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts and hashes of the runs of ``length`` free words."""
        used = np.concatenate([[0], np.cumsum(self.used)])
        starts = np.flatnonzero(used[length:] == used[:-length])
        return starts, self.hashes.windows(length)[starts]


def _shared(item: _Words, document: _Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the document's free runs that the item has too."""
    wanted = np.unique(item.runs(length)[1])
    starts, hashes = document.runs(length)
    if not len(wanted):
        return starts[:0], hashes[:0]
    held = wanted[np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)] == hashes
    return starts[held], hashes[held]


def _mark(item: _Words, document: _Words, length: int) -> Iterator[tuple[int, int]]:
    """Use up equal runs of this length, first places first, until none is left."""
    starts, hashes = _shared(item, document, length)
    order = np.argsort(hashes, kind="stable")
    starts, hashes = starts[order], hashes[order]
    free = np.ones(len(document.words), bool)
    places, wanted = item.runs(length)
    lefts, rights = (np.searchsorted(hashes, wanted, side) for side in ("left", "right"))
    open_starts = {}
    for i, left, right in zip(places.tolist(), lefts.tolist(), rights.tolist()):
        if left == right or item.used[i:i + length].any():
            continue
        group = open_starts.get(left, starts[left:right])
        group = open_starts[left] = group[free[group]]
        # Long runs of a few words can have equal hashes without being equal.
        if len(group) and np.array_equal(item.words[i:i + length], document.words[group[0]:group[0] + length]):
            d = int(group[0])
            item.used[i:i + length] = document.used[d:d + length] = True
            free[max(d - length + 1, 0):d + length] = False
            yield i, d


def tiles(document: np.ndarray, item: np.ndarray, tile: int = TILE) -> list[tuple[int, int, int]]:
    """Greedy tiling of two sequences of word hashes: (length, place in the item,
    place in the document), longest first, then by place."""
    theirs = _Words(item)
    # Only words in a shared run of ``tile`` words can be in a tile. One used word after
    # each stretch of them keeps the stretches apart.
    starts = _shared(theirs, _Words(document), tile)[0]
    steps = np.zeros(len(document) + 1, np.int64)
    steps[starts] += 1
    steps[starts + tile] -= 1
    inside = np.cumsum(steps[:-1]) > 0
    kept = np.flatnonzero(inside | np.concatenate([[False], inside[:-1]]))
    ours = _Words(document[kept], ~inside[kept])
    found, most = [], min(len(item), len(kept))
    while most >= tile:
        # Two sequences that share a run share all shorter ones too.
        none, length = most + 1, tile - 1
        while none - length > 1:
            middle = (none + length) // 2
            if len(_shared(theirs, ours, middle)[0]):
                length = middle
            else:
                none = middle
        if length < tile:
            break
        found += [(length, i, int(kept[d])) for i, d in _mark(theirs, ours, length)]
        most = min(length - 1, np.count_nonzero(~theirs.used))
    return found


class Items:
    """A block of benchmark items, indexed by the hashes of their seeds."""

    def __init__(self, items: list[tuple[int, str]]):
        self.ids = [i for i, _ in items]
        hashes, owners, places, self.words = [], [], [], []
        for block in blocks(pa.array([t for _, t in items], pa.string())):
            found, first = shingles(block, TILE)
            words, start = shingles(block, 1)
            for row in range(block.rows):
                self.words.append(words[start[row]:start[row + 1]])
                if len(self.words[-1]) >= TILE:
                    hashes.append(found[first[row]:first[row + 1]])
                    owners.append(np.full(len(hashes[-1]), block.first_row + row))
                    places.append(np.arange(len(hashes[-1])))
        every = np.concatenate([*hashes, np.zeros(0, np.uint64)])
        order = np.argsort(every, kind="stable")
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.hashes = every[order]
        self.owners = np.concatenate([*owners, np.zeros(0, np.int64)])[order]
        self.places = np.concatenate([*places, np.zeros(0, np.int64)])[order]
        self.filter = np.zeros(1 << 20, bool)
        self.filter[(self.hashes >> _FILTER_BITS).astype(np.int64)] = True

    def _seeded(self, found: np.ndarray, first: np.ndarray, coverage: float) -> Iterator[tuple[int, int]]:
        """Rows and items whose common seeds, each counted once, cover enough of the item."""
        at = np.flatnonzero(self.filter[(found >> _FILTER_BITS).astype(np.int64)])
        left = np.searchsorted(self.hashes, found[at], "left")
        hits = np.searchsorted(self.hashes, found[at], "right") - left
        at, left, hits = at[hits > 0], left[hits > 0], hits[hits > 0]
        row = np.searchsorted(first, at, "right") - 1
        _, once = np.unique(row * (len(self.hashes) + 1) + left, return_index=True)
        row, left, hits = row[once], left[once], hits[once]
        total = np.concatenate([[0], np.cumsum(hits)])
        ends = np.flatnonzero(np.diff(row, append=-1)) + 1
        start = 0
        while start < len(row):
            fit = ends[(ends > start) & (total[ends] <= total[start] + SEEDS_AT_ONCE)]
            stop = int(fit[-1] if len(fit) else ends[ends > start][0])
            n = hits[start:stop]
            seed = np.repeat(left[start:stop] - total[start:stop], n) + np.arange(total[start], total[stop])
            rows, owner, place = np.repeat(row[start:stop], n), self.owners[seed], self.places[seed]
            order = np.lexsort((place, owner, rows))
            rows, owner, place = rows[order], owner[order], place[order]
            fresh = np.concatenate([[True], (np.diff(rows) != 0) | (np.diff(owner) != 0)])
            covers = np.where(fresh, TILE, np.minimum(np.diff(place, prepend=0), TILE))
            pair = np.flatnonzero(fresh)
            enough = np.add.reduceat(covers, pair) / self.lengths[owner[pair]] >= coverage
            yield from zip(rows[pair[enough]].tolist(), owner[pair[enough]].tolist())
            start = stop

    def matches(self, texts: pa.Array, coverage: float) -> Iterator[tuple[int, int, float, int]]:
        """Row, place of the item, share of its words covered, and number of tiles."""
        for block in blocks(texts):
            words = None
            for row, owner in self._seeded(*shingles(block, TILE), coverage):
                if words is None:
                    words, start = shingles(block, 1)
                marked = tiles(words[start[row]:start[row + 1]], self.words[owner])
                covered = sum(t[0] for t in marked) / len(self.words[owner])
                if covered >= coverage:
                    yield block.first_row + row, owner, covered, len(marked)


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark (item_id, text), a bounded block at a time."""
    items = benchmark.filter(F.col("text").isNotNull()).select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // BLOCK_BYTES + 1
    for i in range(n):
        rows = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == i).collect()
        if rows:
            yield Items([(r["item_id"], r["text"]) for r in rows])


def contaminated(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """doc_id, item_id, coverage and tiles of every document and item that match."""
    spark = docs.sparkSession
    schema = "doc_id long, item_id long, coverage double, tiles int"
    texts, found = docs.select(F.col("doc_id").cast("long"), "text"), spark.createDataFrame([], schema)
    for items in item_blocks(benchmark):
        shared = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                rows = list(items.matches(batch.column(1), coverage))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                    pa.array([items.ids[r[1]] for r in rows], pa.int64()),
                    pa.array([r[2] for r in rows], pa.float64()), pa.array([r[3] for r in rows], pa.int32())],
                    names=["doc_id", "item_id", "coverage", "tiles"])

        found = found.unionByName(texts.mapInArrow(run, schema))
    return found


def decontaminate(docs: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """The documents that match no item, in their own columns."""
    at = docs.columns.index("text")
    for items in item_blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(batch.num_rows, bool)
                clean[[r[0] for r in shared.value.matches(batch.column(at), coverage)]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
