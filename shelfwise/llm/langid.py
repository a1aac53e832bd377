"""Language identification: known words first, then shorter and shorter n-grams.

Every known word adds its log frequency per language. An unseen word is scored
by the longest character n-grams of it that are known. The model is learned from
a bounded sample of each language's labelled texts, so rare languages are learned too.

Edge cases: a text that is missing or has no letter is ``und`` with score 0;
without any labelled text everything is ``und``; equal scores go to the language
that comes first by name.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
WORD = re.compile(r"[^\W\d_]+")
LONGEST_GRAM = 5
CACHED_WORDS = 200_000
ROWS_AT_ONCE = 256


@dataclass
class LanguageModel:
    languages: list[str]
    words: dict[str, int]       # known word -> row of weights
    grams: dict[str, int]       # character n-gram -> row of weights
    weights: np.ndarray         # log frequency of each word or gram by language
    prior: np.ndarray

    def unseen(self, word: str) -> np.ndarray:
        """Mean weights of the longest known n-grams of the word."""
        padded = f"<{word}>"
        for n in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            # The edges alone tell nothing of a word.
            text = padded if n > 1 else word
            known = [r for i in range(len(text) - n + 1)
                     if (r := self.grams.get(text[i:i + n])) is not None]
            if known:
                return self.weights[known].mean(axis=0)
        return np.zeros(len(self.languages))


def _log_frequencies(counts: dict[str, dict[str, float]], languages: list[str]) -> tuple[list[str], np.ndarray]:
    names = sorted(counts)
    table = np.array([[counts[n].get(lang, 0.0) for lang in languages] for n in names])
    table = table.reshape(len(names), len(languages)) + 0.1
    logs = np.log(table / table.sum(axis=0))
    return names, logs - logs.mean(axis=1, keepdims=True)


def learn(labelled: DataFrame, sample_documents: int = 5_000, max_words: int = 150_000) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang).

    sample_documents: about so many texts of each language, chosen by a hash, are read.
    max_words: so many of the (language, word) counts are kept. Languages take turns,
    each with its most frequent words first, so small ones keep theirs. Words seen
    once are left to the n-grams.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = {lang: n for lang, n in usable.groupBy("lang").count().collect()}
    shares = {lang: min(sample_documents / n, 1.0) for lang, n in sizes.items()}
    cut = {lang: share for lang, share in shares.items() if share < 1}
    least = F.lit(1 << 30)
    if cut:
        bounds = F.create_map(*[F.lit(x) for lang, share in cut.items() for x in (lang, int(share * (1 << 30)))])
        least = F.coalesce(F.element_at(bounds, F.col("lang")), least)
    chosen = usable.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 30)) < least)
    tokens = chosen.select("lang", F.explode(F.regexp_extract_all(
        F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    rows = tokens.groupBy("lang", "word").count().withColumn("place", place).orderBy(
        "place", "lang").limit(max_words).select("lang", "word", "count").collect()

    by_word: dict[str, dict[str, float]] = defaultdict(dict)
    by_gram: dict[int, dict[str, dict[str, float]]] = defaultdict(lambda: defaultdict(lambda: defaultdict(float)))
    total: Counter = Counter()
    for lang, word, n in rows:
        total[lang] += n
        if n > 1:
            by_word[word][lang] = n
        padded = f"<{word}>"
        for size in range(1, LONGEST_GRAM + 1):
            for i in range(len(padded) - size + 1):
                by_gram[size][padded[i:i + size]][lang] += 1
    languages = sorted(total)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((0, 0)), np.zeros(0))
    words, weights = _log_frequencies(by_word, languages)
    grams, parts = [], [weights]
    for size in sorted(by_gram):
        names, logs = _log_frequencies(by_gram[size], languages)
        grams += names
        parts.append(logs)
    prior = np.array([total[lang] / shares[lang] for lang in languages])
    return LanguageModel(languages, {w: i for i, w in enumerate(words)},
                         {g: i for i, g in enumerate(grams, len(words))},
                         np.concatenate(parts).astype(np.float32), np.log(prior / prior.sum()))


class _Scorer:
    """Scores texts in one task; remembers a bounded number of unseen words."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._reset()

    def _reset(self) -> None:
        self.rows = dict(self.model.words)
        self.weights = np.concatenate([self.model.weights, np.zeros((CACHED_WORDS, len(self.model.languages)),
                                                                    np.float32)])
        self.used = len(self.model.weights)

    def __call__(self, text: str | None) -> tuple[str, float, float]:
        words = WORD.findall(text.lower()) if text else []
        if not self.model.languages or not any(c.isalpha() for w in words for c in w):
            return UNKNOWN, 0.0, 0.0
        found = list(map(self.rows.get, words))
        if None in found:
            for i, row in enumerate(found):
                if row is None:
                    found[i] = self._add(words[i])
        rows = self.weights[found]
        total = self.model.prior + rows.sum(axis=0, dtype=np.float64)
        best = int(total.argmax())
        # Of one language alone, all weights are 0, and every text is as well known.
        known = float(rows.any(axis=1).mean()) if len(self.model.languages) > 1 else 1.0
        return self.model.languages[best], float(1 / np.exp(total - total[best]).sum()), known

    def _add(self, word: str) -> int:
        if (row := self.rows.get(word)) is not None:
            return row
        if self.used == len(self.weights):
            # The rows given out so far stay valid for the text at hand.
            self.rows = dict(self.model.words)
            self.weights = np.concatenate([self.weights, np.zeros((CACHED_WORDS, self.weights.shape[1]), np.float32)])
        self.weights[self.used] = self.model.unseen(word)
        self.rows[word] = self.used
        self.used += 1
        return self.used - 1

    def trim(self) -> None:
        if self.used > len(self.model.weights) + CACHED_WORDS // 2:
            self._reset()


def identify(docs: DataFrame, model: LanguageModel, columns: list[str] | None = None) -> DataFrame:
    """``columns`` (by default all) of ``docs`` with ``lang_pred``, ``score``, the
    probability of that language, and ``known``, the share of the words of which the
    model has learned at least a character."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = [c for c in (columns or docs.columns) if c not in ("lang_pred", "score", "known")]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.col("text").alias("_text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(shared.value)
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                found = [scorer(t) for t in part.column(len(kept)).to_pylist()]
                scorer.trim()
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array([f[0] for f in found], pa.string()),
                     pa.array([f[1] for f in found], pa.float64()), pa.array([f[2] for f in found], pa.float64())],
                    names=[*kept, "lang_pred", "score", "known"])

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in source.schema[:-1])
    return source.mapInArrow(run, f"{fields}lang_pred string, score double, known double")
