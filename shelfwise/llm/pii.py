"""Personal data: fixed formats plus a semi-Markov conditional random field.

Emails, IP addresses, card and phone numbers in their plain format are found by
pattern and check digit. What is written less regularly is found by a semi-Markov
CRF. It scores whole candidate segments of up to ``MAX_TOKENS`` tokens with
features of the complete span (digits, separators, check digit, length), and a
dynamic program chooses boundaries and types of all segments together. A segment
without a digit or ``@`` can't be an entity, so the program runs on each stretch
within reach of such tokens by itself; this gives the same result as one run over
the whole text.

The CRF learns from plain-format spans of a bounded sample, each also shown in a
looser form (a phone number without its plus, an email with spaced dots), so it
does not just repeat the patterns.

Edge cases: a missing text counts as empty; an empty table gives an empty
result; without examples only the plain formats are found.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ["email", "ip", "card", "phone"]
MAX_TOKENS = 6
ROWS_AT_ONCE = 256
# Tokens whose segments' features are held at once.
TOKENS_AT_ONCE = 200
# Tokens in a piece that the model learns from.
LEARNED_TOKENS = 40

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# The optional tail makes a run of digits without it one cheap match, not one try per digit.
IP = re.compile(r"[0-9]++(\.[0-9]++\.[0-9]++\.[0-9]++)?")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
TRIGGER = re.compile(r"[0-9@]")
TOKEN = re.compile(r"\S+")
PUNCTUATION = ".,;:!?\"'()[]{}<>"
SPAN = "array<struct<kind:string,start:long,end:long>>"


def luhn_valid(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind's place in KINDS, end) of the plain-format spans, sorted."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            found.append((start, 0, m.end()))
            free = m.end()
        at = text.find("@", max(at + 1, free))
    if TRIGGER.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if m[1] and all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            if m.end() - m.start() > 13 and 14 <= len(d := _digits(m[0])) <= 19 and luhn_valid(d):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(found)


def span_features(tokens: list[str]) -> list[float]:
    """Features of a whole candidate segment."""
    text = " ".join(tokens).strip(PUNCTUATION)
    digits, letters = _digits(text), sum(map(str.isalpha, text))
    n, parts = len(digits), text.split(".")
    size = next(i for i, most in enumerate((3, 6, 9, 13, 16, 19, math.inf)) if n <= most)
    return [
        1.0, len(tokens) - 1.0, float(text.count("@") == 1), letters / max(len(text), 1),
        *(float(size == i) for i in range(7)),
        float(14 <= n <= 19 and luhn_valid(digits)),
        float(len(parts) == 4 and all(p.isdecimal() and len(p) < 4 and int(p) < 256 for p in parts)),
        float(bool(re.search(r"@ ?[\w-]+( ?\. ?[\w-]+)+$", text))),
        float("(" in text), float("-" in text), float(any(c in text for c in "=:/\"'_#$%")),
        float(any(0 < len(_digits(t)) == len(t) for t in tokens)), float(not digits),
        float(tokens[0].strip(PUNCTUATION) == "" or tokens[-1].strip(PUNCTUATION) == ""),
    ]


def _last_best(values: np.ndarray) -> int:
    """The last of the greatest values: of equal labels, "outside" wins."""
    return len(values) - 1 - int(values[::-1].argmax())


class SpanModel:
    """Weights of segment features by kind, and of one label after another.

    The last label stands for a token outside of any entity, scored 0.
    """

    def __init__(self) -> None:
        self.weights = np.zeros((len(KINDS), len(span_features(["0"]))))
        self.follows = np.zeros((len(KINDS) + 1, len(KINDS) + 1))

    @staticmethod
    def features(tokens: list[str], first: int = 0, last: int | None = None) -> np.ndarray:
        """By segment's end, from ``first`` to before ``last``, and length. Segments that
        do not fit or have no digit or ``@`` stay 0."""
        ends = range(len(tokens))[first:last]
        out = np.zeros((len(ends), MAX_TOKENS, len(span_features(["0"]))))
        for i, end in enumerate(ends):
            possible = False
            for length in range(min(end + 1, MAX_TOKENS)):
                possible = possible or bool(TRIGGER.search(tokens[end - length]))
                if possible:
                    out[i, length] = span_features(tokens[end - length:end + 1])
        return out

    def scores(self, features: np.ndarray) -> np.ndarray:
        """By segment's end, length and label."""
        out = np.full((len(features), MAX_TOKENS, len(KINDS) + 1), -np.inf)
        out[..., :-1] = np.where(features[..., :1] > 0, features @ self.weights.T, -np.inf)
        out[:, 0, -1] = 0.0
        return out

    def best(self, tokens: list[str]) -> list[tuple[int, int, int]]:
        """(first token, last token, kind) of the best joint segmentation."""
        n, labels = len(tokens), len(KINDS) + 1
        value = np.full((n + 1, labels), -np.inf)
        value[0, -1] = 0.0
        back = np.zeros((n + 1, labels, 2), np.int32)
        for end in range(n):
            at = end % TOKENS_AT_ONCE
            if at == 0:
                scores = self.scores(self.features(tokens, end, end + TOKENS_AT_ONCE))
            for label in range(labels):
                for length in range(min(end + 1, MAX_TOKENS)):
                    before = value[end - length] + self.follows[:, label]
                    total = before.max() + scores[at, length, label]
                    if total > value[end + 1, label]:
                        value[end + 1, label] = total
                        back[end + 1, label] = end - length, _last_best(before)
        found, at, label = [], n, _last_best(value[n])
        while at:
            start, previous = map(int, back[at, label])
            if label < len(KINDS):
                found.append((start, at - 1, label))
            at, label = start, previous
        return found[::-1]

    def fit(self, examples: list[tuple[list[str], list[tuple[int, int, int]]]], passes: int = 12,
            rate: float = 0.3, shrink: float = 1e-3) -> None:
        """Raise the likelihood of the examples' segmentations, one after another."""
        prepared = [(self.features(tokens), gold) for tokens, gold in examples]
        for step in range(passes):
            pace = rate / (1 + step / 4)
            for features, gold in prepared:
                weights, follows = self._expected(features)
                seen, after, previous, at = np.zeros_like(self.weights), np.zeros_like(self.follows), len(KINDS), 0
                for first, last, kind in [*gold, (len(features), len(features), None)]:
                    for _ in range(at, first):
                        after[previous, -1] += 1
                        previous = len(KINDS)
                    if kind is not None:
                        seen[kind] += features[last, last - first]
                        after[previous, kind] += 1
                        previous, at = kind, last + 1
                self.weights += pace * (seen - weights - shrink * self.weights)
                self.follows += pace * (after - follows - shrink * self.follows)

    def _expected(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Expected feature and label-pair counts over all segmentations."""
        scores, n, labels = self.scores(features), len(features), len(KINDS) + 1
        ending = np.full((n + 1, labels), -np.inf)   # segmentations up to here, by last label
        ending[0, -1] = 0.0
        opening = np.full((n + 1, labels), -np.inf)  # the same, before a segment with this label
        for at in range(n + 1):
            if at:
                spans = [scores[at - 1, k] + opening[at - 1 - k] for k in range(min(at, MAX_TOKENS))]
                ending[at] = np.logaddexp.reduce(spans, axis=0)
            opening[at] = np.logaddexp.reduce(ending[at][:, None] + self.follows, axis=0)
        total = np.logaddexp.reduce(ending[n])
        rest = np.full((n + 1, labels), -np.inf)     # continuations after a segment with this label
        rest[n] = 0.0
        weights, follows = np.zeros_like(self.weights), np.zeros_like(self.follows)
        for at in range(n - 1, -1, -1):
            lengths = range(min(n - at, MAX_TOKENS))
            spans = np.array([scores[at + k, k] + rest[at + k + 1] for k in lengths])
            chance = np.exp(opening[at] + spans - total)
            for k in lengths:
                weights += np.outer(chance[k, :-1], features[at + k, k])
            start = np.logaddexp.reduce(spans, axis=0)
            follows += np.exp(ending[at][:, None] + self.follows + start - total)
            rest[at] = np.logaddexp.reduce(self.follows + start, axis=1)
        return weights, follows


def _stretches(text: str) -> Iterator[list[re.Match]]:
    """Runs of tokens that can share an entity with a digit or ``@``, each with one more
    token after it. That one is in no entity, so what follows does not depend on the run."""
    tokens = list(TOKEN.finditer(text))
    hits = [i for i, m in enumerate(tokens) if TRIGGER.search(m[0])]
    first = 0
    for k, i in enumerate(hits):
        if k + 1 == len(hits) or hits[k + 1] - i >= 2 * MAX_TOKENS:
            yield tokens[max(hits[first] - MAX_TOKENS + 1, 0):i + MAX_TOKENS + 1]
            first = k + 1


def _added(text: str, plain: list[tuple[int, int, int]], model: SpanModel) -> list[tuple[int, int, int]]:
    """Spans of the model that touch no plain-format span."""
    taken = np.zeros(len(text) + 1, bool)
    for start, _, end in plain:
        taken[start:end] = True
    found = []
    for run in _stretches(text):
        if all(taken[m.start() + TRIGGER.search(m[0]).start()] for m in run if TRIGGER.search(m[0])):
            continue
        for first, last, kind in model.best([m[0] for m in run]):
            start, end = run[first].start(), run[last].end()
            inner = text[start:end]
            start += len(inner) - len(inner.lstrip(PUNCTUATION))
            end -= len(inner) - len(inner.rstrip(PUNCTUATION))
            if start < end and not taken[start:end].any():
                found.append((start, kind, end))
    return found


def _examples(text: str) -> Iterator[tuple[list[str], list[tuple[int, int, int]]]]:
    """Stretches of a text with its plain-format spans as segments of tokens."""
    plain = plain_spans(text)
    for run in _stretches(text):
        gold, free = [], 0
        for start, kind, end in plain:
            inside = [i for i, m in enumerate(run) if m.start() < end and m.end() > start]
            if inside and inside[0] >= free and len(inside) <= MAX_TOKENS:
                gold.append((inside[0], inside[-1], kind))
                free = inside[-1] + 1
        first = 0
        while first < len(run):
            last = min(first + LEARNED_TOKENS, len(run))
            # A piece ends before a segment that it can't hold whole.
            last = next((start for start, end, _ in gold if start < last <= end and start > first), last)
            yield ([m[0] for m in run[first:last]],
                   [(start - first, end - first, kind) for start, end, kind in gold if first <= start and end < last])
            first = last


def _loosened(tokens: list[str], gold: list[tuple[int, int, int]]) -> tuple[list[str], list[tuple[int, int, int]]]:
    """The same stretch with phone numbers without plus and emails spaced out."""
    out, moved, at = [], [], 0
    for first, last, kind in gold:
        out += tokens[at:first]
        inner = tokens[first:last + 1]
        if KINDS[kind] == "phone":
            inner = [inner[0].lstrip("+"), *inner[1:]]
            inner = inner[1:] if inner[0].isdecimal() and len(inner) > 2 else inner
        elif KINDS[kind] == "email":
            inner = " ".join(inner).replace("@", " @ ").split()[:MAX_TOKENS]
        moved.append((len(out), len(out) + len(inner) - 1, kind))
        out += inner
        at = last + 1
    return out + tokens[at:], moved


def learn(docs: DataFrame, sample_documents: int = 4_000, examples: int = 150) -> SpanModel:
    """Learn from at most ``examples`` stretches of about ``sample_documents`` texts."""
    share = min(sample_documents / max(docs.count(), 1), 1.0)
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).select("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [e for t in batch.column(0).to_pylist() for e in _examples(t or "")]
            yield pa.RecordBatch.from_arrays([
                pa.array([e[0] for e in found], pa.list_(pa.string())),
                pa.array([[n for g in e[1] for n in g] for e in found], pa.list_(pa.int64()))], names=["tokens", "gold"])

    rows = (chosen.mapInArrow(run, "tokens array<string>, gold array<long>").distinct()
            .orderBy(F.xxhash64("tokens"), "tokens").limit(examples).collect())
    model = SpanModel()
    known = [(r["tokens"], [tuple(r["gold"][i:i + 3]) for i in range(0, len(r["gold"]), 3)]) for r in rows]
    model.fit([x for e in known for x in ((e, _loosened(*e)) if e[1] else (e,))])
    return model


def find_spans(docs: DataFrame, model: SpanModel, columns: list[str]) -> DataFrame:
    """``columns`` of ``docs`` with ``base_spans`` (plain formats) and ``spans``
    (these and the model's), sorted by start; offsets count code points."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    source = docs.select(*[F.col(f"`{c}`") for c in columns], F.col("text").alias("_text"))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def named(spans: list[tuple[int, int, int]]) -> list[dict]:
        return [{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                plain, every = [], []
                for text in part.column(len(columns)).to_pylist():
                    base = plain_spans(text) if text else []
                    more = _added(text, base, shared.value) if text and TRIGGER.search(text) else []
                    plain.append(named(base))
                    every.append(named(sorted(base + more)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(plain, kind), pa.array(every, kind)],
                    names=[*columns, "base_spans", "spans"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema[:-1])
    return source.mapInArrow(run, f"{fields}, base_spans {SPAN}, spans {SPAN}")
