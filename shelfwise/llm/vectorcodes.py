"""Short codes for vectors, from one small codebook for each part of a vector.

Components become integers, so that sums and distances are exact and a run gives the same
codes however its rows are dealt. Every vector is cut into equal parts. For each part,
rounds of assigning to the nearest entry and averaging improve a codebook; a vector's code
is the number of the nearest entry in each part.

The points of a part are sorted along a Hilbert curve and stored in flat blocks, each with
the box around its points and their sum. In a round, the distances between a block's box
and the entries give a shortlist: an entry stays off it if another one is nearer to the
whole box. A block with one entry on its list adds its stored sum to that entry, unread.
Only the others compare their points, with the listed entries alone.

Edge cases: vectors that are missing or hold missing or non-finite components are left
out; with fewer vectors than entries, each is an entry; ties go to the lower entry, and
equal vec_ids are ordered by their vectors; an empty table gives an empty result. Vectors
must have one length, a multiple of the number of parts, and components below 32,768 in
size; others end the job with an error, since their distances may not fit a long.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import written

SCALE = 4096
LARGEST = 1 << 27
POINTS_IN_BLOCK = 256
BLOCK = "part int, n int, low array<long>, high array<long>, total array<long>, ids array<long>, points array<int>"


@dataclass
class Codebooks:
    """Entries as integers: entries[part, entry, component]."""
    entries: np.ndarray

    def text(self) -> str:
        return ",".join(map(str, self.entries.reshape(-1).tolist()))


def hilbert_keys(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The places of points along a Hilbert curve through the box from low to high; points
    outside take the place of the nearest ones inside. Of very long parts, the first 63
    components count."""
    points, low, high = points[:, :63], low[:63], high[:63]
    size = points.shape[1]
    if not size:
        return np.zeros(len(points), np.int64)
    bits = max(1, min(10, 63 // size))
    cells = (points - low) * (1 << bits) // np.maximum(high - low + 1, 1)
    x = np.clip(cells, 0, (1 << bits) - 1).T.copy()
    # From coordinates to the curve's transposed index, one bit at a time (Skilling, 2004).
    for shift in range(bits - 1, 0, -1):
        rest = (1 << shift) - 1
        for i in range(size):
            inverted = (x[i] >> shift & 1).astype(bool)
            swapped = np.where(inverted, 0, (x[0] ^ x[i]) & rest)
            x[0] = np.where(inverted, x[0] ^ rest, x[0] ^ swapped)
            x[i] ^= swapped
    for i in range(1, size):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for shift in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> shift & 1, (1 << shift) - 1, 0)
    x ^= flip
    keys = np.zeros_like(x[0])
    for shift in range(bits - 1, -1, -1):
        for i in range(size):
            keys = keys << 1 | x[i] >> shift & 1
    return keys


def _matrix(column: pa.Array, dtype=np.int64) -> np.ndarray:
    """A list column whose lists have one length, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(matrix.reshape(-1)))


def _points(kept: DataFrame, parts: int, first: Codebooks) -> DataFrame:
    """Every part of every vector: part, its place on the curve, the vector's id, the point."""
    spread = np.ptp(first.entries, axis=1)
    low, high = first.entries.min(axis=1) - spread // 2, first.entries.max(axis=1) + spread // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(1))
            if np.abs(vectors).max(initial=0) >= LARGEST:
                raise ValueError(f"components must be below {LARGEST // SCALE} in size")
            for part, points in enumerate(np.split(vectors, parts, axis=1)):
                keys = hilbert_keys(points, low[part], high[part])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(points), part, np.int32)), pa.array(keys), batch.column(0),
                     _lists(points.astype(np.int32))], names=["part", "key", "id", "point"])

    return kept.select("id", "vector").mapInArrow(run, "part int, key long, id long, point array<int>")


def _blocks(points: DataFrame) -> DataFrame:
    """Blocks of neighbouring points. Equal points are told apart by their ids, so that
    also very many of them are dealt over several tasks."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = batch.column(0).to_numpy()
            bounds = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
            for first, last in zip(bounds[:-1], bounds[1:]):
                for start in range(first, last, POINTS_IN_BLOCK):
                    rows = batch.slice(start, min(POINTS_IN_BLOCK, last - start))
                    at = _matrix(rows.column(2))
                    yield pa.RecordBatch.from_arrays(
                        [rows.column(0)[:1], pa.array([len(at)], pa.int32()),
                         *(_lists(v[None]) for v in (at.min(axis=0), at.max(axis=0), at.sum(axis=0))),
                         _lists(rows.column(1).to_numpy()[None]), _lists(at.astype(np.int32).reshape(1, -1))],
                        names=["part", "n", "low", "high", "total", "ids", "points"])

    order = ["part", "key", "id"]
    in_order = points.repartitionByRange(*order).sortWithinPartitions(*order).select("part", "id", "point")
    return written(in_order.mapInArrow(run, BLOCK), "vector-blocks")


def shortlists(low: np.ndarray, high: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """For each box, which entries may be nearest to a point in it."""
    low, high = low[:, None], high[:, None]
    least = (np.maximum(np.maximum(low - entries, entries - high), 0) ** 2).sum(axis=2)
    most = (np.maximum(np.abs(entries - low), np.abs(high - entries)) ** 2).sum(axis=2)
    return least <= most.min(axis=1, keepdims=True)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each point (the lower one of equals), and its squared distance."""
    distances = ((points[:, None] - entries) ** 2).sum(axis=2)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(points)), best]


def _listed(batch: pa.RecordBatch, books: Codebooks) -> Iterator[tuple[int, int, np.ndarray]]:
    """Row, part and shortlist of every block of a batch."""
    parts = batch.column("part").to_numpy()
    low, high = _matrix(batch.column("low")), _matrix(batch.column("high"))
    for part in np.unique(parts):
        rows = np.flatnonzero(parts == part)
        for row, listed in zip(rows, shortlists(low[rows], high[rows], books.entries[part])):
            yield int(row), int(part), np.flatnonzero(listed)


def _block_points(batch: pa.RecordBatch, row: int) -> np.ndarray:
    return batch.column("points")[row].values.to_numpy().astype(np.int64).reshape(batch.column("n")[row].as_py(), -1)


def _improved(blocks: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry becomes the mean of the points that are nearest to it, rounded down."""
    shape = books.entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            sums, sizes = _matrix(batch.column("total")), batch.column("n").to_numpy()
            for row, part, listed in _listed(batch, books):
                if len(listed) == 1:
                    total[part, listed[0]] += sums[row]
                    count[part, listed[0]] += sizes[row]
                else:
                    points = _block_points(batch, row)
                    best = listed[nearest(points, books.entries[part][listed])[0]]
                    np.add.at(total[part], best, points)
                    count[part] += np.bincount(best, minlength=shape[1])
        part, entry = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(count[part, entry]),
                                          _lists(total[part, entry])], names=["part", "entry", "n", "total"])

    sums = blocks.drop("ids").mapInArrow(run, "part long, entry long, n long, total array<long>").groupBy("part", "entry").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("total")[i]) for i in range(shape[2])]).alias("total"))
    entries = books.entries.copy()
    for row in sums.collect():  # one row per entry of the codebooks
        entries[row["part"], row["entry"]] = np.array(row["total"], np.int64) // row["n"]
    return Codebooks(entries)


def _assigned(blocks: DataFrame, books: Codebooks) -> DataFrame:
    """id, entries (the nearest one in each part) and error (the squared distance to them)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part, listed in _listed(batch, books):
                best, distance = nearest(_block_points(batch, row), books.entries[part][listed])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, pa.array(np.full(len(best), part, np.int32)),
                     pa.array(listed[best].astype(np.int32)), pa.array(distance)], names=["id", "part", "entry", "distance"])

    found = blocks.select("part", "n", "low", "high", "ids", "points").mapInArrow(
        run, "id long, part int, entry int, distance long")
    return found.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("part", "entry")))["entry"].alias("entries"),
                                   F.sum("distance").alias("error"))


def compress(vectors: DataFrame, columns: list[str], parts: int = 8, entries: int = 16,
             rounds: int = 6) -> tuple[DataFrame, Codebooks]:
    """``columns`` of the usable vectors with ``entries`` (the code: one entry per part) and
    ``error`` (the squared distance between the vector and its code), and the codebooks.

    vectors: vec_id and embedding. The codebooks start from the vectors with the least vec_ids."""
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    kept = written(vectors.filter(usable).select(
        F.monotonically_increasing_id().alias("id"), F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"),
        F.col("vec_id").alias("_vec_id"), whole.alias("vector")), "whole-vectors")
    first = kept.orderBy(F.asc_nulls_last("_vec_id"), "vector").limit(entries).select("vector").collect()
    if not first:
        nothing = kept.select("row.*", F.array().cast("array<int>").alias("entries"), F.lit(0).cast("long").alias("error"))
        return nothing, Codebooks(np.zeros((parts, 0, 0), np.int64))
    start = np.array([r["vector"] for r in first], np.int64)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components can't be cut into {parts} equal parts")
    books = Codebooks(start.reshape(len(start), parts, -1).swapaxes(0, 1).copy())
    blocks = _blocks(_points(kept, parts, books))
    for _ in range(rounds):
        books = _improved(blocks, books)
    return kept.select("id", "row").join(_assigned(blocks, books), "id").select("row.*", "entries", "error"), books


def summed_by(rows: DataFrame, key: str, value: str, name: str, salts: int = 32) -> DataFrame:
    """Rows with the sum of ``value`` over all rows of equal ``key``, missing keys together.
    The sums are copied to ``salts`` places, so that a key with very many rows is joined in
    several tasks."""
    sums = rows.groupBy(F.col(key).alias("_key")).agg(F.sum(value).alias(name)).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    salt = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns]), F.lit(salts)).cast("int")
    return rows.withColumn("_dealt", salt).join(
        sums, F.col(key).eqNullSafe(F.col("_key")) & (F.col("_dealt") == F.col("_salt"))).drop("_key", "_salt", "_dealt")
