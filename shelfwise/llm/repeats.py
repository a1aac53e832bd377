"""Removal of long repeated strings by suffix sorting with bucket pointers.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts anywhere
else in the corpus. Suffixes are sorted only as deep as that, in buckets:

1. Every window of LENGTH bytes has an anchor, its least ``GRAM``-byte gram by
   hash. Equal windows have equal anchors, so a gram is an initial bucket, and
   neighbouring windows with one anchor travel as one run.
2. Runs that occur as a whole more than once are settled by a count.
3. The other runs of a bucket bring their bytes together with one copy of each
   settled run. Their suffixes are sorted by bucket and by the bucket pointer of
   a later offset. This refines the buckets and doubles the depth of the
   pointers, which the next refinement uses, until LENGTH bytes are compared.

A bucket with more than ``CROWDED`` different runs, such as a passage found all over
the corpus, is not brought together: its windows are counted by their hash.
Texts and windows are told apart by 64-bit hashes.

Edge cases: a missing text is empty; strings never cross texts; equal texts of
LENGTH bytes or more, also repeated rows, vanish completely, shorter ones stay;
an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import written
from shelfwise.llm.textbytes import Block, ByteHashes, blocks, mix64

LENGTH = 400
GRAM = 64
CROWDED = 10_000
RUNS_AT_ONCE = 1_000
FILTER_BITS = 1 << 26
_ODD = np.uint64(0xD6E8FEB86659FD93)


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    upto = np.minimum.accumulate(rows, axis=1).ravel()
    onward = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(onward[:n], upto[width - 1:width - 1 + n])


def anchored_runs(block: Block, hashes: ByteHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last start of each run of windows that share an anchor, the
    anchor's gram, and a hash of the run as a whole."""
    grams = hashes.windows(GRAM)
    width = LENGTH - GRAM + 1
    if len(grams) < width:
        none = np.zeros(0, np.int64)
        return none, none, none.view(np.uint64), none.view(np.uint64)
    # The upper half decides, the lower half says where; the leftmost of equals wins.
    low = np.uint64(32)
    minima = window_minima((grams >> low << low) | np.arange(len(grams), dtype=np.uint64), width)
    at = (minima & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.repeat(block.offsets[1:], np.diff(block.offsets))[:len(at)]
    fits = np.arange(len(at)) + LENGTH <= ends
    change = np.ones(len(at) + 1, bool)
    change[1:-1] = (at[1:] != at[:-1]) | (ends[1:] != ends[:-1]) | (fits[1:] != fits[:-1])
    edges = np.flatnonzero(change)
    runs = fits[edges[:-1]]
    first, last = edges[:-1][runs], edges[1:][runs] - 1
    anchor = at[first]
    shape = ((anchor - first) * LENGTH + last - first).astype(np.uint64)
    return first, last, grams[anchor], mix64(hashes.of(first, last + LENGTH) * _ODD + shape)


def among(rows: DataFrame, column: str, keys: DataFrame, inside: bool) -> DataFrame:
    """The rows whose key may be in ``keys`` (key), or those whose key is certainly not.

    A bitmap of fixed size, with a bit for each hashed key, is sent to all tasks. So
    texts that no join can match need not be shuffled for it.
    """
    place = F.pmod("key", F.lit(FILTER_BITS)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect()
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts:
        piece = np.frombuffer(row["bits"], np.uint8)
        bits[(row["part"] - 1) * len(piece):row["part"] * len(piece)] = piece
    shared, at = rows.sparkSession.sparkContext.broadcast(bits), rows.columns.index(column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bit = batch.column(at).to_numpy() & (FILTER_BITS - 1)
            found = (shared.value[bit >> 3] >> (bit & 7)) & 1 == 1
            yield batch.filter(pa.array(found == inside))

    return rows.mapInArrow(run, rows.schema)


def _runs(texts: DataFrame) -> DataFrame:
    """The runs of all texts (key, text): gram, whole, key, start, more (starts after the first)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                first, last, gram, whole = anchored_runs(block, ByteHashes(block.data))
                row = np.searchsorted(block.offsets, first, "right") - 1
                yield pa.RecordBatch.from_arrays([
                    pa.array(gram.view(np.int64)), pa.array(whole.view(np.int64)),
                    pa.array(keys[block.first_row + row]), pa.array(first - block.offsets[row]),
                    pa.array((last - first).astype(np.int32))], names=["gram", "whole", "key", "start", "more"])

    return texts.mapInArrow(run, "gram long, whole long, key long, start long, more int")


def _with_bytes(texts: DataFrame, asked: DataFrame) -> DataFrame:
    """gram, key, start, more and the bytes of the asked runs."""
    by_text = written(asked.groupBy("key").agg(F.collect_list(F.struct("gram", "start", "more")).alias("runs")), "asked")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = batch.column(1)[row].as_buffer().to_pybytes() if batch.column(1)[row].is_valid else b""
                runs = batch.column(2)[row].values
                gram, start, more = (runs.field(i) for i in range(3))
                cuts = [data[s:s + m + LENGTH] for s, m in zip(start.to_pylist(), more.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [gram, pa.array([batch.column(0)[row].as_py()] * len(cuts), pa.int64()), start, more,
                     pa.array(cuts, pa.binary())], names=["gram", "key", "start", "more", "data"])

    return among(texts, "key", by_text, True).dropDuplicates(["key"]).join(by_text, "key").select("key", "text", "runs").mapInArrow(
        run, "gram long, key long, start long, more int, data binary")


def repeated_starts(data: np.ndarray, starts: np.ndarray, length: int = LENGTH, gram: int = GRAM) -> np.ndarray:
    """Which of the ``starts`` begin a string of ``length`` bytes that another one begins too."""
    pointers = ByteHashes(data).windows(gram)
    live, bucket, depth = np.arange(len(starts)), pointers[starts], gram
    while len(live) and depth < length:
        step = min(depth, length - depth)
        later = pointers[starts[live] + step]
        order = np.lexsort((later, bucket))
        bucket, later = bucket[order], later[order]
        new = np.ones(len(order), bool)
        new[1:] = (bucket[1:] != bucket[:-1]) | (later[1:] != later[:-1])
        number = np.cumsum(new) - 1
        shared = np.bincount(number)[number] > 1
        live, bucket = live[order[shared]], number[shared]
        pointers = mix64(pointers[:-step] * _ODD + pointers[step:])
        depth += step
    return np.sort(live)


def _starts(offsets: np.ndarray, more: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run and position of every window of the runs that begin at ``offsets``."""
    run = np.repeat(np.arange(len(more)), more + 1)
    return run, offsets[run] + np.arange(len(run)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)


def _refined(runs: pa.Table) -> pa.RecordBatch:
    """key, start and end of the repeated stretches in complete buckets."""
    keys, start, more = (runs.column(c).to_numpy() for c in ("key", "start", "more"))
    bytes_ = np.frombuffer(b"".join(runs.column("data").to_pylist()), np.uint8)
    offsets = np.concatenate([[0], np.cumsum(more.astype(np.int64) + LENGTH)])[:-1]
    run, at = _starts(offsets, more.astype(np.int64))
    hit = repeated_starts(bytes_, at)
    # Neighbouring hits of one run make one stretch.
    apart = np.ones(len(hit) + 1, bool)
    apart[1:-1] = (hit[1:] != hit[:-1] + 1) | (run[hit[1:]] != run[hit[:-1]])
    edges = np.flatnonzero(apart)
    first, last = (hit[edges[:-1]], hit[edges[1:] - 1]) if len(hit) else (hit, hit)
    place = start[run[first]] + at[first] - offsets[run[first]]
    return pa.RecordBatch.from_arrays([pa.array(keys[run[first]]), pa.array(place),
                                       pa.array(place + last - first + LENGTH)], names=["key", "start", "end"])


def _refine(runs: DataFrame) -> DataFrame:
    """Sort the suffixes of all buckets; only complete buckets are looked at."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            gram = table.column("gram").to_numpy()
            cut = int(np.searchsorted(gram, gram[-1])) if len(gram) else 0
            rest = table.slice(cut)
            # A few buckets at a time keep the arrays small.
            start = 0
            while start < cut:
                end = int(np.searchsorted(gram, gram[min(start + RUNS_AT_ONCE, cut) - 1], "right"))
                yield _refined(table.slice(start, end - start))
                start = end
        if rest is not None and rest.num_rows:
            yield _refined(rest)

    return runs.repartition("gram").sortWithinPartitions("gram").mapInArrow(run, "key long, start long, end long")


def _counted(runs: DataFrame) -> DataFrame:
    """The same for crowded buckets: every window is a row, counted by its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                more = part.column(3).to_numpy().astype(np.int64)
                data = np.frombuffer(b"".join(part.column(4).to_pylist()), np.uint8)
                offsets = np.concatenate([[0], np.cumsum(more + LENGTH)])[:-1]
                which, at = _starts(offsets, more)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ByteHashes(data).of(at, at + LENGTH).view(np.int64)),
                     pa.array(part.column(1).to_numpy()[which]),
                     pa.array(part.column(2).to_numpy()[which] + at - offsets[which])], names=["window", "key", "start"])

    windows = written(runs.mapInArrow(run, "window long, key long, start long"), "windows")
    repeated = windows.groupBy("window").count().filter("count > 1").select("window")
    return windows.join(repeated, "window", "left_semi").select(
        "key", "start", (F.col("start") + LENGTH).alias("end"))


def repeated_ranges(texts: DataFrame) -> DataFrame:
    """key and ranges (start, end in bytes, may overlap) of the texts (key, text) with repeated strings."""
    runs = written(_runs(texts), "runs")
    wholes = runs.groupBy("gram", "whole").agg(F.count("*").alias("n"),
                                               F.min(F.struct("key", "start", "more")).alias("one"))
    sizes = wholes.groupBy("gram").agg(F.count("*").alias("variants"))
    buckets = written(wholes.join(sizes, "gram").filter("n > 1 or variants > 1"), "buckets")

    # A run's hash covers its gram, so it is enough to find the run again.
    settled = runs.drop("gram").join(buckets.filter("n > 1").select("whole"), "whole", "left_semi").select(
        "key", "start", (F.col("start") + F.col("more") + LENGTH).alias("end"))
    asked = buckets.filter("variants > 1").select("gram", "variants", "one.*")
    found = settled.unionByName(_refine(_with_bytes(texts, asked.filter(F.col("variants") <= CROWDED))))
    crowded = asked.filter(F.col("variants") > CROWDED)
    if not crowded.isEmpty():
        found = found.unionByName(_counted(_with_bytes(texts, crowded)))
    return found.groupBy("key").agg(F.collect_set(F.struct("start", "end")).alias("ranges"))


def without_repeats(docs: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of all documents with n_bytes, n_removed, n_spans (stretches
    removed) and kept, the bytes that are left."""
    key = F.xxhash64("text").alias("_key")
    ranges = written(repeated_ranges(docs.select(key.alias("key"), "text")), "ranges")
    source = docs.select(*[F.col(f"`{c}`") for c in columns], key, F.col("text").alias("_text"))
    with_ranges = among(source, "_key", ranges, True).join(ranges.withColumnRenamed("key", "_key"), "_key", "left")
    without = among(source, "_key", ranges, False).withColumn("ranges", F.lit(None).cast(ranges.schema["ranges"].dataType))
    joined = with_ranges.unionByName(without).select(
        *[F.col(f"`{c}`") for c in columns], "_text", F.col("ranges").alias("_ranges"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for i in range(0, whole.num_rows, 500):
                batch = whole.slice(i, 500)
                rows = []
                for text, found in zip(batch.column(len(columns)), batch.column(len(columns) + 1)):
                    data = text.as_buffer().to_pybytes() if text.is_valid else b""
                    kept, at, spans = [], 0, 0
                    if found.is_valid:
                        start, end = (found.values.field(k).to_numpy() for k in range(2))
                        order, covered = np.argsort(start, kind="stable"), -1
                        for s, e in zip(start[order].tolist(), end[order].tolist()):
                            if s > covered:
                                kept.append(data[at:s])
                                spans += 1
                            at = covered = max(covered, e)
                    kept = b"".join([*kept, data[at:]])
                    rows.append((len(data), len(data) - len(kept), spans, kept))
                numbers = [pa.array([r[k] for r in rows], pa.int64()) for k in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:len(columns)], *numbers, pa.array([r[3] for r in rows], pa.binary())],
                    names=[*columns, "n_bytes", "n_removed", "n_spans", "kept"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema[:len(columns)])
    return joined.mapInArrow(run, f"{fields}n_bytes long, n_removed long, n_spans long, kept binary")
