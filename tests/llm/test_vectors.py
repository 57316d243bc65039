"""Vector codes against a plain search over all entries."""

import hashlib
import math

import numpy as np
import pytest

from salesmart.llm import vectors
from tests.fixtures import write_tables

EMBEDDINGS = "vec_id bigint, label int, embedding array<float>, code string"


def plain_codes(rows, parts=4, entries=256, rounds=4):
    """Every entry tried for every part, in whole numbers."""
    kept = sorted((i, label, [math.floor(1024 * x) for x in v]) for i, label, v, *_ in rows
                  if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][2]) // parts
    cut = [[v[p * width:(p + 1) * width] for _, _, v in kept] for p in range(parts)]
    books = [[list(v) for v in c[:entries]] for c in cut]

    def assign(p):
        pairs = [min((sum((a - b) ** 2 for a, b in zip(v, e)), j) for j, e in enumerate(books[p])) for v in cut[p]]
        return [j for _, j in pairs], [d for d, _ in pairs]

    for _ in range(rounds):
        for p in range(parts):
            numbers, _ = assign(p)
            for j in set(numbers):
                own = [v for v, n in zip(cut[p], numbers) if n == j]
                books[p][j] = [sum(x) // len(own) for x in zip(*own)]
    final = [assign(p) for p in range(parts)]
    errors = [sum(f[1][i] for f in final) for i in range(len(kept))]
    by_label = {}
    for (_, label, _), e in zip(kept, errors):
        by_label[label] = by_label.get(label, 0) + e
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{f[0][k]:02x}" for f in final), errors[k], by_label[label], digest)
            for k, (i, label, _) in enumerate(kept)}


def test_codes_equal_a_plain_search(spark):
    draw = np.random.default_rng(3)
    rows = [(i, None if i % 7 == 0 else i % 3, [float(np.float32(x)) for x in draw.normal(0, .3, 8)], "x") for i in range(600)]
    rows += [(i, 1, rows[5][2], None) for i in range(600, 700)]  # repeated vectors
    rows += [(-1, 1, None, "x"), (-2, 1, [0.5] * 7 + [None], "x"), (-3, None, [math.nan] + [0.5] * 7, "x"),
             (-4, 2, [math.inf] + [0.5] * 7, "x"), (-5, 2, [], "x"), (-6, 2, [0.5] * 4, "x")]
    got = vectors.vector_codes(spark, write_tables(spark, embeddings=(rows, EMBEDDINGS)))
    assert got.columns == ["vec_id", "code", "error", "label_error", "codebooks_sha256"]
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == plain_codes([r for r in rows if r[0] > -5])


def test_nearest_entry_ties_and_odd_sums():
    draw = np.random.default_rng(5)
    for spread, scale in ((3, 1), (2000, 1), (3, 300_000)):
        parts, entries = (draw.integers(-spread, spread, (n, 4)) * scale for n in (2000, 256))
        distances = ((parts[:, None] - entries) ** 2).sum(axis=2)
        found, errors = vectors.nearest_entries(parts, entries)
        assert (found == distances.argmin(axis=1)).all() and (errors == distances.min(axis=1)).all()


def test_no_vectors_and_few_vectors(spark):
    empty = write_tables(spark, embeddings=([], EMBEDDINGS))
    assert vectors.vector_codes(spark, empty).count() == 0
    few = [(None, None, [1.0, 2.0, 3.0, 1e30], "x"), (4, None, [0.0, 0.0, 0.0, 0.0], None)]
    got = vectors.vector_codes(spark, write_tables(spark, embeddings=(few, EMBEDDINGS))).collect()
    assert sorted((r.code, r.error) for r in got) == [("00000000", 0), ("01010101", 0)]


def test_vectors_that_cannot_be_cut(spark):
    with pytest.raises(ValueError, match="equal parts"):
        vectors.vector_codes(spark, write_tables(spark, embeddings=([(1, 1, [1.0] * 6, "x")], EMBEDDINGS)))
