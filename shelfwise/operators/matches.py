"""The best matches of each title, found without a row for each pair of titles.

The titles asked for and those on offer are dealt into cells of bounded size, so that each
of the former meets each of the latter with the same keys in one cell. A cell is searched
term by term, rare terms first. The rest of a title's terms is not searched once titles
that share only these could no longer be among its best. So only the best matches of each
cell leave it, and what is moved grows with the titles and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.session import written

# Titles asked for and titles on offer in one cell, at most about.
ASKED, OFFERED = 100_000, 200_000
# Smaller searches are split too where they have more than one SHARED-th of all pairs, so that many
# tasks can work, but not below FEW times FEW pairs in a cell.
SHARED, FEW = 32, 15_000
# Where every pair is a result, a cell has EVERY times EVERY pairs, at most about.
EVERY = 4_000
PAIRS_AT_ONCE = 50_000
# Dot products closer than this may round to the same score.
SLACK = 1e-7
_ODD = np.int64(0x5851F42D4C957F2D)


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """One row per title with terms: title, ``terms`` (hashed) and their ``weights``."""
    parts = F.sort_array(F.collect_list(F.struct(F.xxhash64("term").alias("term"), "weight")))
    return vectors.groupBy("title").agg(parts.alias("_parts")).select(
        "title", F.col("_parts.term").alias("terms"), F.col("_parts.weight").alias("weights"))


def _rounded(x: np.ndarray) -> np.ndarray:
    return np.floor(x * 1e9 + 0.5) / 1e9


def similarities(squares: np.ndarray) -> np.ndarray:
    """Rounded Euclidean similarity of vectors with these squared distances."""
    return _rounded(1.0 / (1.0 + np.sqrt(_rounded(np.maximum(0.0, squares)))))


def scores(dots: np.ndarray, metric: str) -> np.ndarray:
    """Rounded similarity of unit vectors with these dot products."""
    return _rounded(np.minimum(dots, 1.0)) if metric == "cosine" else similarities(2.0 - 2.0 * dots)


class _Offer:
    """Titles on offer, with the list of titles that hold each term."""

    def __init__(self, terms: np.ndarray, weights: np.ndarray, ends: np.ndarray) -> None:
        self.weights, self.starts, self.sizes = weights, ends[:-1], np.diff(ends)
        order = np.argsort(terms, kind="stable")
        self.listed = terms[order]
        self.titles = np.repeat(np.arange(len(self.sizes)), self.sizes)[order]
        self.listed_weights = weights[order]
        self.first = np.searchsorted(self.listed, terms)  # a term's number is where its list begins
        self.total, self.asked = np.zeros(len(self.sizes)), np.zeros(len(terms) + 1)

    def dots(self, titles: np.ndarray, lists: np.ndarray, weights: np.ndarray) -> np.ndarray:
        self.asked[lists] = weights
        sizes = self.sizes[titles]
        begin = np.cumsum(sizes) - sizes
        at = np.arange(sizes.sum()) + np.repeat(self.starts[titles] - begin, sizes)
        found = np.add.reduceat(self.asked[self.first[at]] * self.weights[at], begin)
        self.asked[lists] = 0.0
        return found

    def best(self, lists: np.ndarray, until: np.ndarray, weights: np.ndarray, k: int,
             metric: str) -> tuple[np.ndarray, np.ndarray]:
        """The k best titles for one with these terms, and their scores; ties by position."""
        rest, least, seen = float(weights @ weights), 0.0, []
        for i in np.argsort(until - lists, kind="stable").tolist():
            part = slice(lists[i], until[i])
            titles = self.titles[part]
            total = self.total[titles] + weights[i] * self.listed_weights[part]
            self.total[titles] = total
            seen.append(titles)
            rest -= float(weights[i]) ** 2
            if len(total) >= k:
                least = max(least, float(np.partition(total, -k)[-k]))
            if least - SLACK > max(rest, 0.0) ** 0.5:
                break
        titles = np.concatenate(seen)
        near = np.unique(titles[self.total[titles] >= least - max(rest, 0.0) ** 0.5 - SLACK])
        self.total[titles] = 0.0
        score = scores(self.dots(near, lists, weights), metric)
        order = np.argsort(-score, kind="stable")[:k]
        return near[order], score[order]


def _opened(rows: pa.Table) -> tuple:
    """Complete cells: the structs of both sides, the titles on offer, and for each title asked
    for a function that gives where its terms are listed, and their weights."""
    rows = pa.concat_tables([rows.filter(rows.column(side).is_valid()) for side in ("target", "found")])
    n = rows.column("found").null_count
    lists = rows.column("terms").combine_chunks()
    ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    terms = lists.flatten().to_numpy() + np.repeat(rows.column("cell").to_numpy() * _ODD, np.diff(ends))
    weights = rows.column("weights").combine_chunks().flatten().to_numpy()
    target, found = rows.column("target").combine_chunks().slice(0, n), rows.column("found").combine_chunks().slice(n)
    offer = _Offer(terms[ends[n]:], weights[ends[n]:], ends[n:] - ends[n])
    begin, until = (np.searchsorted(offer.listed, terms[:ends[n]], side) for side in ("left", "right"))

    def listed(i: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        part = np.arange(ends[i], ends[i + 1])
        part = part[until[part] > begin[part]]
        return begin[part], until[part], weights[part]

    return target, found, rows.column("cell"), offer, listed


def _found(target: pa.Array, found: pa.Array, which: list, titles: list, score: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        target.take(pa.array(np.concatenate(which))), found.take(pa.array(np.concatenate(titles))),
        pa.array(np.concatenate(score))], names=["target", "found", "score"])


def _search(rows: pa.Table, k: int, metric: str, once: str | None) -> Iterator[pa.RecordBatch]:
    """The best matches in complete cells."""
    target, found, cell, offer, listed = _opened(rows)
    cell = cell.slice(len(target))
    if not len(target) or not len(found):
        return
    if once:  # Of one with several titles only the best counts, so more must be kept.
        same = pa.table({"cell": cell, "once": found.field(once)})
        k *= max(same.group_by(["cell", "once"]).aggregate([([], "count_all")]).column("count_all").to_pylist())
    for start in range(0, len(target), 10_000):
        which, titles, score = [], [], []
        for i in range(start, min(start + 10_000, len(target))):
            lists, until, weights = listed(i)
            if len(lists):
                best, its = offer.best(lists, until, weights, k, metric)
                which.append(np.full(len(best), i))
                titles.append(best)
                score.append(its)
        if which:
            yield _found(target, found, which, titles, score)


def _pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """All pairs in complete cells that share a term, some at a time."""
    target, found, _, offer, listed = _opened(rows)
    which, titles, dots, size = [], [], [], 0
    for i in range(len(target)):
        lists, until, weights = listed(i)
        if not len(lists):
            continue
        near = np.unique(np.concatenate([offer.titles[a:b] for a, b in zip(lists, until)]))
        which.append(np.full(len(near), i))
        titles.append(near)
        dots.append(offer.dots(near, lists, weights))
        size += len(near)
        if size >= PAIRS_AT_ONCE:
            yield _found(target, found, which, titles, dots)
            which, titles, dots, size = [], [], [], 0
    if which:
        yield _found(target, found, which, titles, dots)


def _groups(cell: np.ndarray, one: pa.Array) -> np.ndarray:
    """Where each run of rows with the same cell and struct begins, and the end of all."""
    new = np.ones(len(cell) + 1, bool)
    new[1:-1] = cell[1:] != cell[:-1]
    for field in one.flatten():
        code = field.dictionary_encode(null_encoding="encode").indices.to_numpy()
        new[1:-1] |= code[1:] != code[:-1]
    return np.flatnonzero(new)


def _distances(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """Every pair in complete cells with its best Euclidean similarity, some at a time. Rows without terms
    are zero vectors."""
    target, found, cell, offer, listed = _opened(rows)
    cell = cell.to_numpy()
    asked_cell, found_cell = cell[:len(target)], cell[len(target):]
    asked, offered = _groups(asked_cell, target), _groups(found_cell, found)
    has = [pc.list_value_length(side).to_numpy(zero_copy_only=False) > 0 for side in (
        rows.filter(rows.column(name).is_valid()).column("terms") for name in ("target", "found"))]
    begin, until = (np.searchsorted(found_cell, asked_cell[asked[:-1]], side) for side in ("left", "right"))
    which, titles, near, size = [], [], [], 0
    for first, last, a, b in zip(asked[:-1], asked[1:], begin, until):
        if a == b:
            continue
        ones = offered[np.searchsorted(offered, a):np.searchsorted(offered, b)]
        best = np.zeros(len(ones))
        for i in range(first, last):
            dots = np.zeros(b - a)
            for start, end, weight in zip(*listed(i)):
                dots[offer.titles[start:end] - a] += weight * offer.listed_weights[start:end]
            score = similarities(float(has[0][i]) + has[1][a:b] - 2.0 * dots)
            best = np.maximum(best, np.maximum.reduceat(score, ones - a))
        which.append(np.full(len(ones), first))
        titles.append(ones)
        near.append(best)
        size += len(ones)
        if size >= PAIRS_AT_ONCE:
            yield _found(target, found, which, titles, near)
            which, titles, near, size = [], [], [], 0
    if which:
        yield _found(target, found, which, titles, near)


def complete_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that are sorted by ``cell``, in tables that end where a cell ends."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += batch.num_rows
        if size >= OFFERED:
            table = pa.Table.from_batches(held)
            cell = table.column("cell").to_numpy()
            cut = int(np.searchsorted(cell, cell[-1]))
            if cut:
                yield table.slice(0, cut)
                held, size = table.slice(cut).to_batches(), size - cut
    if size:
        yield pa.Table.from_batches(held)


def grid(asked: DataFrame, offered: DataFrame, keys: list[str], every: bool = False) -> DataFrame:
    """keys, ``_rows`` and ``_columns``: into how many parts the titles asked for and those on offer are dealt.

    Each title goes to all parts of the other side, so the larger side is cut into more parts. Where
    ``every`` pair is a result, there are as many cells as the number of pairs takes. Otherwise only the keys
    with a large share of all pairs are split, and the number of copies grows with the titles.
    """
    both = asked.groupBy(*keys).agg(F.count("*").alias("_a")), offered.groupBy(*keys).agg(F.count("*").alias("_o"))
    both = (both[0].join(both[1], keys) if keys else both[0].crossJoin(both[1])).where("_a > 0 and _o > 0")
    a, o = F.col("_a").cast("double"), F.col("_o").cast("double")
    if every:
        cells = F.ceil(a * o / EVERY ** 2)
    else:
        both = written(both, "searches")
        pairs = both.agg(F.sum(a * o)).first()[0] or 1.0
        cells = F.least(F.ceil(SHARED * (a * o / pairs)), F.ceil(a * o / FEW ** 2))
    rows = F.greatest(F.ceil(a / ASKED), F.round(F.sqrt(cells * a / o)).cast("long"))
    return both.withColumn("_rows", rows).withColumn("_columns", F.greatest(F.ceil(o / OFFERED), F.ceil(cells / F.col("_rows")))).select(
        *keys, "_rows", "_columns")


def tasks(rows: DataFrame) -> int:
    """The session's number of shuffle partitions. Given as a number it stays, also where few rows make many pairs."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sides(asked: DataFrame, offered: DataFrame, keys: list[str], target: Column, found: Column,
          every: bool = False) -> tuple[DataFrame, DataFrame]:
    """The rows of both sides in all their ``cell``s, with ``target`` or ``found`` as ``_one``. Rows with the
    same ``_one`` stay together."""
    cells = grid(asked, offered, keys, every)
    # Without keys there is one search, and none if a side is empty.
    parts = {} if keys else {c: F.lit(n).cast("long") for c, n in zip(("_rows", "_columns"), cells.first() or (0, 0))}

    def side(rows: DataFrame, one: Column, own: str, other: str) -> DataFrame:
        columns = rows.columns
        rows = (rows.join(cells, keys) if keys else rows.withColumns(parts).where("_rows > 0")).withColumn("_one", one)
        places = {own: F.pmod(F.xxhash64("_one"), F.col(own)), other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}
        rows = rows.select(*columns, "_one", *[places[c].alias(c) for c in (own, other)])
        return rows.withColumn("cell", F.xxhash64(*keys, "_rows", "_columns")).drop("_rows", "_columns")

    return side(asked, target, "_rows", "_columns"), side(offered, found, "_columns", "_rows")


def dealt(asked: DataFrame, offered: DataFrame, keys: list[str], target: Column, found: Column,
          every: bool = False) -> DataFrame:
    """cell, target, found, terms and weights: both sides' rows in all their cells, each cell in one
    partition and sorted by ``found``, which is missing in the rows asked for, then ``target``."""
    left, right = sides(asked, offered, keys, target, found, every)
    left = left.select("cell", F.col("_one").alias("target"), "terms", "weights")
    right = right.select("cell", F.col("_one").alias("found"), "terms", "weights")
    both = left.unionByName(right, allowMissingColumns=True)
    both = both.repartition(tasks(both), "cell") if every else both.repartition("cell")
    return both.sortWithinPartitions("cell", "found", "target")


def best_matches(asked: DataFrame, offered: DataFrame, keys: list[str], target: Column, found: Column, k: int,
                 metric: str = "cosine", once: str | None = None) -> DataFrame:
    """target, found and score of the best matches that share a term, at least the k best of each target.

    ``asked`` and ``offered`` hold ``keys``, which must be equal, and the columns of
    :func:`whole_vectors`. ``target`` and ``found`` are the structs that stand for their rows; ties go
    by ``found``. With ``once``, a field of ``found``, the k best count each of its values once.
    """
    return _in_cells(dealt(asked, offered, keys, target, found), lambda cells: _search(cells, k, metric, once))


def all_matches(asked: DataFrame, offered: DataFrame, keys: list[str], target: Column, found: Column) -> DataFrame:
    """target, found and score, the dot product, of all pairs that share a term. No pair is moved."""
    return _in_cells(dealt(asked, offered, keys, target, found), _pairs)


def all_distances(asked: DataFrame, offered: DataFrame, keys: list[str], target: Column, found: Column) -> DataFrame:
    """target, found and score, the Euclidean similarity, of all pairs with equal keys, also of those without
    a shared term. Of rows with the same struct the most similar count. No pair is moved."""
    return _in_cells(dealt(asked, offered, keys, target, found, every=True), _distances)


def _in_cells(rows: DataFrame, search: Callable[[pa.Table], Iterator[pa.RecordBatch]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in complete_cells(batches):
            yield from search(cells)

    kinds = [rows.schema[c].dataType.simpleString() for c in ("target", "found")]
    return rows.mapInArrow(run, f"target {kinds[0]}, found {kinds[1]}, score double")
