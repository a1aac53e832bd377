"""Plain-Python versions of the prediction rules, used to check the Spark
jobs on small inputs. They loop over every target and candidate, which is
only affordable on test-sized tables."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import regex

TERM = regex.compile(r"[\p{L}\p{N}_]{2,}")


def terms(title: str) -> list[str]:
    return TERM.findall(title.lower())


def round9(x: float) -> float:
    return math.floor(x * 1e9 + 0.5) / 1e9


def titled(rows: list[dict]) -> list[dict]:
    return [r for r in rows if r["title"] is not None and r["title"] != ""]


def vectors(corpus: list[dict], unit: str = "row") -> dict[str, dict[str, float]]:
    """title -> {term: weight}; documents are titled rows (unit='row') or
    distinct (isbn, title) pairs (unit='item')."""
    docs = [(r["isbn"], r["title"]) for r in titled(corpus)]
    if unit == "item":
        docs = sorted(set(docs))
    n = len(docs)
    df = Counter()
    for _, t in docs:
        for term in set(terms(t)):
            df[term] += 1
    out = {}
    for _, t in docs:
        if t in out:
            continue
        tf = Counter(terms(t))
        w = {term: c * (math.log((1 + n) / (1 + df[term])) + 1) for term, c in tf.items()}
        norm = math.sqrt(sum(v * v for v in w.values()))
        out[t] = {term: v / norm for term, v in w.items()} if norm > 0 else {}
    return out


def cosine(a: dict, b: dict) -> float:
    return sum(v * b.get(t, 0.0) for t, v in a.items())


def euclid(a: dict, b: dict) -> float:
    na = 1.0 if a else 0.0
    nb = 1.0 if b else 0.0
    d2 = round9(max(0.0, na + nb - 2 * cosine(a, b)))
    return 1.0 / (1.0 + math.sqrt(d2))


def predict(targets: list[dict], history: list[dict], corpus: list[dict], pool: set | None = None,
            k: int = 3, metric: str = "cosine", unit: str = "row", distinct: bool = False) -> list[dict]:
    """One prediction per titled target row, by the rules of the recommender."""
    vec = vectors(corpus, unit)
    rated = defaultdict(set)
    own = {}
    sums = defaultdict(lambda: [0.0, 0])
    for h in history:
        rated[h["user_id"]].add(h["isbn"])
        key = (h["user_id"], h["isbn"])
        if key not in own or h["rating_id"] < own[key][0]:
            own[key] = (h["rating_id"], h["rating"])
        if h["rating"] is not None:
            sums[h["isbn"]][0] += h["rating"]
            sums[h["isbn"]][1] += 1
    means = {i: s / c for i, (s, c) in sums.items() if c}
    docs_by_isbn = defaultdict(list)
    for r in titled(corpus):
        docs_by_isbn[r["isbn"]].append(r["title"])
    out = []
    for t in titled(targets):
        u = t["user_id"]
        tv = vec[t["title"]] if t["title"] in vec else {}
        cands = []
        for isbn in rated[u]:
            if pool is not None and isbn not in pool:
                continue
            for title in docs_by_isbn[isbn]:
                s = cosine(tv, vec[title]) if metric == "cosine" else euclid(tv, vec[title])
                cands.append((round9(s), isbn, title))
        pred, branch = None, "no_history"
        if cands:
            cands.sort(key=lambda c: (-c[0], c[1], c[2]))
            if cands[0][0] == 1.0:
                pred, branch = own[(u, cands[0][1])][1], "exact"
                pred = None if pred is None else float(pred)
            elif cands[0][0] == 0.0:
                pred, branch = None, "no_overlap"
            else:
                if distinct:
                    best = {}
                    for s, isbn, _ in cands:
                        best.setdefault(isbn, s)
                    cands = sorted(((s, i, "") for i, s in best.items()), key=lambda c: (-c[0], c[1]))
                top = cands[:k]
                branch = "weighted"
                if any(i not in means for _, i, _ in top):
                    pred = None
                else:
                    pred = sum(s * means[i] for s, i, _ in top) / sum(s for s, _, _ in top)
        out.append({"rating_id": t["rating_id"], "user_id": u, "isbn": t["isbn"],
                    "title": t["title"], "rating": t["rating"], "predicted_rating": pred,
                    "branch": branch})
    return out
