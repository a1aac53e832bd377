"""Vector codes against a plain run over all vectors. All vectors are made up."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from shelfwise.llm import vectorcodes

SCHEMA = "vec_id long, embedding array<float>, label int"


def _plain(rows, parts=8, entries=16, rounds=6):
    """(vec_id, code, error) of every usable vector, and the entries."""
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    whole = np.array([[int(np.floor(4096 * np.float64(np.float32(x)))) for x in r[1]] for r in kept], np.int64)
    points = whole.reshape(len(kept), parts, -1)
    first = sorted(range(len(kept)), key=lambda i: (kept[i][0] is None, kept[i][0] or 0, whole[i].tolist()))[:entries]
    books = points[first].swapaxes(0, 1).copy()

    def assigned():
        distances = ((points[:, :, None] - books[None]) ** 2).sum(axis=-1)
        best = distances.argmin(axis=-1)
        return best, np.take_along_axis(distances, best[..., None], axis=2)[..., 0]

    for _ in range(rounds):
        best, _distances = assigned()
        for p in range(parts):
            for e in set(best[:, p].tolist()):
                members = points[best[:, p] == e, p]
                books[p, e] = members.sum(axis=0) // len(members)
    best, distances = assigned()
    return Counter((r[0], tuple(b), int(d)) for r, b, d in zip(kept, best.tolist(), distances.sum(axis=1))), books


@pytest.mark.parametrize("n, spread", [(3000, 0.05), (9, 1.0)])
def test_codes_equal_a_plain_run(spark, monkeypatch, n, spread):
    monkeypatch.setattr(vectorcodes, "POINTS_IN_BLOCK", 16)
    pick = np.random.default_rng(n)
    centres = pick.normal(size=(7, 32))
    rows = [(i, (centres[i % 7] + spread * pick.normal(size=32)).astype(np.float32).tolist(), i % 3) for i in range(n)]
    # Missing and unusable vectors, a missing vec_id, rows with one vec_id, and many equal vectors.
    rows += [(n, None, 1), (n + 1, [float("nan")] * 32, 1), (n + 2, [float("-inf")] * 32, 1), (None, rows[0][1], None),
             (1, rows[2][1], None), (n + 3, [None] + [0.5] * 31, 0)]
    rows += [(n + 10 + i, rows[3][1], 2) for i in range(n // 2)]
    coded, books = vectorcodes.compress(spark.createDataFrame(rows, SCHEMA).repartition(3), ["vec_id", "label"])
    want, entries = _plain(rows)
    assert Counter((r["vec_id"], tuple(r["entries"]), r["error"]) for r in coded.collect()) == want
    assert books.text() == ",".join(map(str, entries.reshape(-1).tolist()))


def test_shortlists_keep_every_nearest_entry():
    pick = np.random.default_rng(1)
    for _ in range(200):
        points, entries = pick.integers(-6, 6, (5, 3)), pick.integers(-6, 6, (7, 3))
        listed = vectorcodes.shortlists(points.min(axis=0)[None], points.max(axis=0)[None], entries)[0]
        assert listed[vectorcodes.nearest(points, entries)[0]].all()


def test_the_curve_visits_neighbours_in_turn():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), axis=-1).reshape(-1, 3)
    # Three components have ten bits each, so a cell of this grid holds 128 places a side.
    keys = vectorcodes.hilbert_keys(cells * 128, np.zeros(3, int), np.full(3, 1023))
    walk = cells[np.argsort(keys)]
    assert len(set(keys.tolist())) == 512 and (np.abs(np.diff(walk, axis=0)).sum(axis=1) == 1).all()


def test_odd_vectors(spark):
    coded, books = vectorcodes.compress(spark.createDataFrame([(1, None, 1)], SCHEMA), ["vec_id"])
    assert coded.columns == ["vec_id", "entries", "error"] and coded.count() == 0 and books.text() == ""
    with pytest.raises(ValueError):
        vectorcodes.compress(spark.createDataFrame([(1, [0.5] * 9, 1)], SCHEMA), ["vec_id"])


def test_sums_by_label(spark):
    rows = spark.createDataFrame([(i, None if i % 4 == 0 else i % 2, i) for i in range(100)], "id int, label int, error long")
    got = {r["label"]: r["total"] for r in vectorcodes.summed_by(rows, "label", "error", "total", salts=4).collect()}
    assert got == {None: 1200, 0: 1250, 1: 2500}
    assert vectorcodes.summed_by(rows, "label", "error", "total").count() == 100
