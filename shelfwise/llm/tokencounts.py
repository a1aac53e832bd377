"""Numbers of tokens that a byte-level BPE tokenizer makes of each text.

Such a tokenizer first cuts a text into pre-tokens (a word with the space before it, a
number, punctuation, white space) and then encodes each on its own. So a text's number
of tokens is the sum of its pre-tokens' numbers, which are looked up in two tiers:

* a compact hash table, broadcast once, holds the frequent pre-tokens: the entries of
  the vocabulary, which are what its training text repeated most. Its size is bounded by
  the vocabulary, whatever the corpus holds;
* any other pre-token is encoded when a worker first meets it, and stays in the worker's
  own cache.

Pre-tokens are never shuffled or counted across tasks; one pass over the texts is all.
The texts of a batch are cut and looked up together with NumPy.

Edge cases: a missing text is an empty one and has no tokens; a special string inside a
text is one token, as the tokenizer takes it by default; long texts are worked on in
pieces, cut where a pre-token ends; an empty table gives an empty result.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfwise.llm.textbytes import SPACE, Block, ByteHashes, blocks

ROWS_AT_ONCE = 4096
PIECE_BYTES = 1 << 20
CACHED = 1 << 20
OTHER, LETTER, NUMBER, WHITE, SPECIAL = range(5)
# What may follow an apostrophe as a pre-token of its own.
ENDINGS = ["s", "t", "m", "d", "re", "ve", "ll"]


@dataclass
class TokenLengths:
    """A tokenizer (its JSON), and the hashes of frequent pre-tokens, in order, with
    their numbers of tokens."""
    tokenizer: str
    specials: list[str]
    hashes: np.ndarray
    lengths: np.ndarray


def _byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


def _hashes_of(pieces: list[bytes]) -> np.ndarray:
    ends = np.cumsum([len(p) for p in pieces], dtype=np.int64)
    return ByteHashes(np.frombuffer(b"".join(pieces), np.uint8)).of(np.concatenate([[0], ends[:-1]]), ends)


def _encoded_lengths(tokenizer: Tokenizer, pieces: list[str]) -> np.ndarray:
    return np.array([len(e) for e in tokenizer.encode_batch(pieces, add_special_tokens=False)], np.int64)


def frequent_lengths(tokenizer_json: str) -> TokenLengths:
    """The table of the vocabulary's entries, also of words without their space.

    Only byte-level BPE tokenizers that don't change the text have such lengths."""
    settings = json.loads(tokenizer_json)
    cutter = settings["pre_tokenizer"] or {}
    added = settings["added_tokens"]
    plain = not any(t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"]) for t in added)
    if not (plain and settings["normalizer"] is None and cutter.get("type") == "ByteLevel"
            and cutter.get("use_regex", True) and not cutter["add_prefix_space"]):
        raise ValueError("not a byte-level BPE tokenizer that keeps the text as it is")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    bytes_of = _byte_characters()
    specials = [t["content"] for t in added]
    texts = set(specials)
    for entry in settings["model"]["vocab"]:
        if entry not in specials:
            try:
                text = bytes(map(bytes_of.__getitem__, entry)).decode()
            except UnicodeDecodeError:  # a part of a character is never a pre-token
                continue
            texts |= {text, text.removeprefix(" ")} - {""}
    pieces = sorted(texts)
    hashes = _hashes_of([p.encode() for p in pieces])
    order = np.argsort(hashes)
    return TokenLengths(tokenizer_json, specials, hashes[order], _encoded_lengths(tokenizer, pieces)[order])


@lru_cache(1)
def _classes() -> np.ndarray:
    """The class of every character: letter, number, white space or other."""
    points = np.delete(np.arange(0x110000, dtype=np.uint32), slice(0xD800, 0xE000))
    everything = points.astype("<u4").tobytes().decode("utf-32-le")
    classes = np.zeros(0x110000, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\s+")):
        for run in regex.finditer(pattern, everything):
            classes[points[run.start():run.end()]] = kind
    return classes


def _special_spans(block: Block, specials: list[str]) -> np.ndarray:
    """Start and end of each special string that lies within one text."""
    if not specials:
        return np.zeros((0, 2), np.int64)
    pattern = re.compile(b"|".join(re.escape(s.encode()) for s in sorted(specials, key=len, reverse=True)))
    spans = np.array([m.span() for m in pattern.finditer(block.data)], np.int64).reshape(-1, 2)
    text = np.searchsorted(block.offsets, spans, "right")
    return spans[text[:, 0] == np.searchsorted(block.offsets, spans[:, 1], "left")]


def pre_tokens(block: Block, specials: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all pre-tokens of a block, in bytes."""
    data = block.data
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
    kind = _classes()[points]
    edge = np.zeros(len(points) + 1, bool)
    edge[np.searchsorted(at, block.offsets)] = True
    for first, last in np.searchsorted(at, _special_spans(block, specials)):
        edge[[first, last]] = True
        kind[first:last] = SPECIAL

    start = edge.copy()
    start[1:-1] |= kind[1:] != kind[:-1]
    # The last white character before other text leaves its run; a plain space joins that text.
    before = np.flatnonzero((kind[:-1] == WHITE) & (kind[1:] != WHITE) & ~edge[1:-1])
    start[before] = True
    start[before[points[before] == 0x20] + 1] = False
    # An apostrophe that starts a pre-token takes one of the endings with it.
    quotes = np.flatnonzero(start[:-1] & (points == 0x27))
    for ending in ENDINGS:
        n = len(ending)
        found = quotes[quotes + n < len(points)]
        for i, c in enumerate(ending, 1):
            found = found[(points[found + i] == ord(c)) & ~edge[found + i]]
        start[found + 1] = False
        start[found + n + 1] = True
    starts = np.flatnonzero(start[:-1])
    return at[starts], np.concatenate([at[starts[1:]], [len(data)]])


class _Lookup:
    """Lengths of pre-tokens in one worker: the shared table, then the worker's cache."""

    def __init__(self, table: TokenLengths):
        self.table = table
        self.tokenizer = Tokenizer.from_str(table.tokenizer)
        self.cache: dict[int, int] = {}

    def lengths(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        hashes = ByteHashes(data).of(starts, ends)
        place = np.minimum(np.searchsorted(self.table.hashes, hashes), len(self.table.hashes) - 1)
        out = self.table.lengths[place]
        missed = np.flatnonzero(self.table.hashes[place] != hashes)
        if len(missed):
            distinct, first, inverse = np.unique(hashes[missed], return_index=True, return_inverse=True)
            out[missed] = self._cached(distinct.tolist(), data, starts[missed[first]], ends[missed[first]])[inverse]
        return out

    def _cached(self, hashes: list[int], data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(self.cache) > CACHED:
            self.cache.clear()
        new = [i for i, h in enumerate(hashes) if h not in self.cache]
        pieces = [data[starts[i]:ends[i]].tobytes().decode() for i in new]
        self.cache.update(zip((hashes[i] for i in new), _encoded_lengths(self.tokenizer, pieces).tolist()))
        return np.array([self.cache[h] for h in hashes], np.int64)


_lookups: dict[str, _Lookup] = {}


def _lookup(table: TokenLengths) -> _Lookup:
    """The worker's lookup, which outlives the task."""
    if table.tokenizer not in _lookups:
        _lookups.clear()
        _lookups[table.tokenizer] = _Lookup(table)
    return _lookups[table.tokenizer]


def _pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The texts, long ones cut before a space that follows a visible ASCII character,
    and the number of the text that each piece belongs to."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    values = np.frombuffer(data or b"", np.uint8)
    cuts = []
    for i in np.flatnonzero(np.diff(offsets) > 2 * PIECE_BYTES):
        at, end = offsets[i] + PIECE_BYTES, offsets[i + 1]
        while at + 1 < end:
            window = values[at:min(at + PIECE_BYTES, end)]
            safe = np.flatnonzero((window[1:] == 0x20) & (window[:-1] < 0x80) & ~SPACE[window[:-1]] & (window[:-1] > 0x20))
            if len(safe):
                cuts.append(at + safe[0] + 1)
                at = cuts[-1] + PIECE_BYTES
            else:
                at += len(window) - 1
    bounds = np.sort(np.concatenate([offsets, np.array(cuts, np.int64)]))
    owner = np.repeat(np.arange(len(texts)), 1 + np.histogram(cuts, offsets)[0]) if cuts else np.arange(len(texts))
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds), data), owner


def text_lengths(texts: pa.Array, lookup: _Lookup) -> np.ndarray:
    """The number of tokens of each text of a column."""
    pieces, owner = _pieces(texts)
    total = np.zeros(len(texts), np.int64)
    for block in blocks(pieces, PIECE_BYTES):
        starts, ends = pre_tokens(block, lookup.table.specials)
        sums = np.concatenate([[0], np.cumsum(lookup.lengths(block.data, starts, ends))]) if len(starts) else np.zeros(1, int)
        counts = np.diff(sums[np.searchsorted(starts, block.offsets)])
        np.add.at(total, owner[block.first_row:block.first_row + block.rows], counts)
    return total


def count_tokens(docs: DataFrame, tokenizer_json: str, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of the text.

    A column of ``docs`` with one of these two names gives way to the new one."""
    shared = docs.sparkSession.sparkContext.broadcast(frequent_lengths(tokenizer_json))
    kept = [c for c in columns if c not in ("n_bytes", "n_tokens")]
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    source = docs.select(*[F.col(f"`{c}`") for c in kept], n_bytes.alias("n_bytes"), F.col("text").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _lookup(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(text_lengths(part.columns[-1], lookup))],
                                                 names=[*kept, "n_bytes", "n_tokens"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema[:-1])
    return source.mapInArrow(run, f"{fields}n_tokens long")
