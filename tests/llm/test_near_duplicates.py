"""Groups of near duplicates equal those of comparing all pairs."""

import random

import numpy as np
import pytest

import corpus_pipeline
from termsift.llm import near_duplicates as nd
from tests.llm.made_up import ODD, documents, empty, prose


def changed(text: str, words: int, seed: int) -> str:
    """``text`` with some words replaced by new ones."""
    draw, parts = random.Random(seed), text.split()
    for i in draw.sample(range(len(parts)), words):
        parts[i] = f"new{seed}x{i}"
    return " ".join(parts)


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected_groups(texts, percent):
    sets, group = [shingle_set(t) for t in texts], list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_all_pairs(spark, monkeypatch, percent):
    base, other = prose(1, 300), prose(2, 200)
    # A crowd of near copies, some close to each other and some to none, and smaller groups.
    crowd = [changed(base, i % 9, i) for i in range(90)]
    texts = [*ODD, *crowd, other, other.upper(), changed(other, 2, 500), *(prose(i, 60) for i in range(10, 40)), base]
    monkeypatch.setattr(nd, "CROWD", 8)
    found = nd.group_near_duplicates(documents(spark, texts), percent).collect()
    assert len(found) == len(texts) + 1
    expected = expected_groups(texts, percent)
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(expected))
    assert all(r.n_shingles == len(shingle_set(texts[r.doc_id])) and r.kept == (r.doc_id == r.component_id) for r in found)
    assert len(set(expected)) < len(texts) - 50


def test_pipeline_drops_copies_of_similarity_above_80_percent(spark):
    base = prose(1, 300)
    texts = [base, changed(base, 6, 3), changed(base, 12, 4)]
    sets = [shingle_set(t) for t in texts]
    likeness = [len(sets[0] & s) / len(sets[0] | s) for s in sets]
    assert 0.8 < likeness[1] < 0.85 and likeness[2] < 0.75
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").collect()} == {0, 2}


def test_odd_tables(spark):
    assert nd.group_near_duplicates(empty(spark)).count() == 0
    rows = [(None, "a b c d e f", None, None, 0, "", ""), (3, "a b c d e f", None, None, 0, "", "")]
    found = nd.group_near_duplicates(spark.createDataFrame(rows, empty(spark).schema)).collect()
    assert {(r.doc_id, r.component_id, r.kept) for r in found} == {(None, None, True), (3, 3, True)}


def test_sketches_estimate_similarity():
    draw = np.random.default_rng(3)
    common, a, b = (draw.integers(0, 1 << 63, n, dtype=np.uint64) for n in (800, 100, 100))
    x, y = np.union1d(common, a), np.union1d(common, b)
    sizes = np.array([float(len(x))])
    found = nd.estimate(nd.sketch(x)[None, :], nd.sketch(y)[None, :], sizes, sizes)
    assert abs(found[0] - 0.8) < 0.15
    # Sketches merge: the larger levels of two sets are those of their union.
    assert (np.maximum(nd.sketch(x), nd.sketch(y)) == nd.sketch(np.union1d(x, y))).all()
