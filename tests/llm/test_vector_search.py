"""Vector search against scores of all pairs, with small blocks so that a search has many."""

import math

import numpy as np

from termsift.llm import vector_search
from termsift.llm.vector_search import Best, read_lists, reading_order, top_products

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string"


def brute_force(rows, queries, k):
    """(query id, rank, id, score) from every pair of rows."""
    width = max((len(v) for _, v in rows if v), default=0)
    whole = {(i, tuple(math.floor(256 * x) for x in v) + (0,) * (width - len(v))) for i, v in rows}
    found = []
    for q, a in whole:
        if q in queries:
            scores = sorted((-sum(x * y for x, y in zip(a, b, strict=True)), i) for i, b in whole if (i, b) != (q, a))
            found += [(q, r + 1, i, -s) for r, (s, i) in enumerate(scores[:k])]
    return sorted(found)


def test_equals_all_pairs(spark):
    draw = np.random.default_rng(5)
    centres = draw.normal(size=(6, 12))
    vectors = (centres[draw.integers(0, 6, 900)] + 0.2 * draw.normal(size=(900, 12))).astype(np.float32)
    vectors[100:400] = vectors[7]  # a third of the rows are one vector
    vectors[500:520] = 0
    rows = [(int(i), v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame([(i, v, 1, "x") for i, v in rows], SCHEMA).repartition(5)
    found = top_products(table, table.where("vec_id % 10 = 0"), 5, block_rows=16)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, set(range(0, 900, 10)), 5)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    good = [(0, [0.5, 0.25]), (1, [0.1]), (2, []), (3, [-1.0, 3.0, 0.001]), (3, [0.5, 0.25]), (7, [3e6, -3e6])]
    bad = [(0, None), (4, [None, 1.0]), (5, [nan, 1.0]), (6, [1.0, inf]), (None, [9.0, 9.0]), (8, [3e38, 1.0])]
    table = spark.createDataFrame([(i, v, None, "x") for i, v in good + bad + good[:2]], SCHEMA)
    rows = [(i, [float(np.float32(x)) for x in v]) for i, v in good]
    assert sorted(map(tuple, top_products(table, table, 3).collect())) == brute_force(rows, set(range(9)), 3)
    nothing = spark.createDataFrame([], SCHEMA)
    assert top_products(nothing, nothing).count() == top_products(table, nothing).count() == top_products(nothing, table).count() == 0


def test_stops_early(monkeypatch):
    """Where vectors differ much in length, few of them are scored."""
    draw, scored = np.random.default_rng(1), []
    rows = (draw.normal(size=(4000, 8)) * draw.pareto(1.0, 4000)[:, None] * 100).astype(np.int64)
    queries = rows[draw.integers(0, 4000, 50)]
    order, ends, limits = reading_order(rows)
    real = vector_search.products
    monkeypatch.setattr(vector_search, "products", lambda q, r: scored.append(len(q) * len(r)) or real(q, r))
    best = Best(50, 3)
    read_lists(best, queries, rows[order], order, ends, limits, 0)
    assert sum(scored) < 0.5 * 50 * 4000
    exact = -np.sort(-(queries @ rows.T), axis=1)[:, :3]
    assert (best.score.reshape(50, 3) == exact).all()
