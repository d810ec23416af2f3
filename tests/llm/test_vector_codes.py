"""Vector codes against plain nearest-entry search on small rows."""

import hashlib
import math

import numpy as np
import pytest

from churnspark.llm.metric_tree import build_tree, owned_ranges
from churnspark.llm.vector_codes import vector_codes, with_label_error


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Codes, errors and codebook digest by comparing all pairs."""
    kept = {i: [math.floor(1024 * x) for x in v] for i, v, _ in rows
            if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    ids = sorted(kept)
    x = np.array([kept[i] for i in ids], object)
    cut = np.split(x, parts, axis=1)
    books = [c[:entries].copy() for c in cut]

    def nearest(c, book):
        return [min(range(len(book)), key=lambda e: (sum((a - b) ** 2 for a, b in zip(p, book[e])), e)) for p in c]

    for _ in range(rounds):
        for c, book in zip(cut, books):
            owner = np.array(nearest(c, book))
            for e in range(len(book)):
                if (owner == e).any():
                    book[e] = [int(s) // int((owner == e).sum()) for s in c[owner == e].sum(0)]
    codes = [nearest(c, book) for c, book in zip(cut, books)]
    errors = [sum(int(((c[r] - book[code[r]]) ** 2).sum()) for c, book, code in zip(cut, books, codes))
              for r in range(len(ids))]
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.ravel()).encode()).hexdigest()
    return {i: ("".join(f"{c[r]:02x}" for c in codes), errors[r]) for r, i in enumerate(ids)}, digest


def made_rows(n, seed=1):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, 8))
    rows = [(int(i), [float(x) for x in centres[i % 6] + rng.normal(size=8) / 4], int(i % 3) if i % 7 else None)
            for i in rng.permutation(n)]
    rows[3] = (rows[3][0], rows[4][1], 1)  # a tie between equal vectors
    return rows + [(n + 1, None, 1), (n + 2, [float("nan")] * 8, 1), (n + 3, [None] + [0.0] * 7, 2),
                   (n + 4, [float("inf")] + [0.0] * 7, 2)]


@pytest.mark.parametrize(("n", "entries"), [(400, 16), (9, 256)])
def test_codes_equal_search_over_all_pairs(spark, n, entries):
    rows = made_rows(n)
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    rounded = [(i, None if v is None else [None if x is None else float(np.float32(x)) for x in v], k) for i, v, k in rows]
    expected, digest = plain_codes(rounded, entries=entries)
    codes, books = vector_codes(table.selectExpr("*", "1 AS code", "2 AS error", "3 AS id").repartition(3), entries=entries)
    got = {r["id"]: (r["code"], r["error"]) for r in codes.collect()}
    assert got == expected
    assert books.sha256() == digest
    label = {i: k for i, _, k in rows}
    totals = {k: sum(e for i, (_, e) in expected.items() if label[i] == k) for k in (None, 0, 1, 2)}
    assert all(r["label_error"] == totals[r["label"]] for r in with_label_error(codes).collect())
    assert with_label_error(codes).count() == len(expected)


def test_balls_own_the_nearest_entry_of_every_point():
    rng = np.random.default_rng(0)
    points = np.concatenate([rng.integers(-500, 500, (3000, 3)), np.zeros((200, 3), int)])
    entries = rng.integers(-500, 500, (40, 3))
    entries[7] = entries[3]
    tree = build_tree(points)
    assert sorted(tree.order) == list(range(len(points)))
    ordered, owner, whole = points[tree.order], np.full(len(points), -1), 0
    for b, owners in owned_ranges(tree, ordered, entries):
        first, end = tree.balls[b, :2]
        assert (ordered[first:end].sum(0) == tree.sums[b]).all()
        assert (owner[first:end] == -1).all()
        owner[first:end] = owners
        whole += isinstance(owners, int) and end - first
    assert (owner == ((ordered[:, None] - entries[None]) ** 2).sum(2).argmin(1)).all()
    assert whole > len(points) / 10  # points settled without a look at them


def test_an_empty_table_has_no_codes(spark):
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, label int")
    codes, books = vector_codes(empty)
    assert codes.count() == 0
    assert len(books.entries) == 4
