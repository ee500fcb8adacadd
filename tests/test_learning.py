"""Feedback, clustering and the relevance model against brute-force versions."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from termsift.operators import feedback as fb
from termsift.operators import relevance as rl
from termsift.plans import jobs
from termsift.plans.tables import table
from termsift.session import written
from tests.conftest import data_root


@pytest.fixture(scope="module")
def index(spark):
    folder = os.path.join(data_root(), "sf0.001")
    return jobs.tfidf_index(table(spark, folder, "source_files"), table(spark, folder, "file_lines")).cache()


def _vectors(index):
    vec = {}
    for r in index.collect():
        vec.setdefault(r.doc_id, {})[r.term] = r.tfidf
    return vec


def _search(vec, pieces):
    scores = {}
    for p in pieces:
        for d, v in vec.items():
            if p.lower() in v:
                scores[d] = scores.get(d, 0.0) + v[p.lower()]
    return sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0]))


def test_feedback_matches_brute_force(index):
    vec = _vectors(index)
    query = ["tamove", "Irmi"]
    current, have = list(query), {q.lower() for q in query}
    for _ in range(2):
        best = [d for d, _ in _search(vec, current)[:3]]
        weights = {}
        for d in best:
            for t, w in vec[d].items():
                if t not in have:
                    weights[t] = weights.get(t, 0.0) + w
        added = [t for t, _ in sorted(weights.items(), key=lambda x: (-x[1], x[0]))[:4]]
        current += added
        have |= set(added)
    want = [(d, round(s, 6)) for d, s in _search(vec, current)]
    got = fb.expand_and_search(index, query, rounds=2, docs=3, terms=4, tie_places=9).orderBy("position").collect()
    assert [(r.doc_id, round(r.score, 6)) for r in got] == want
    assert got[0].n_terms == len(current)


def test_least_squares_recovers_coefficients(spark):
    rng = np.random.default_rng(7)
    x = rng.random((200, 4))
    grade = 0.5 + x @ np.array([1.0, -2.0, 0.25, 3.0])
    rows = [(float(g), *map(float, r)) for g, r in zip(grade, x)]
    train = spark.createDataFrame(rows, "grade double, score double, inv_rank double, match_share double, max_weight double")
    coef = rl.fit(train)
    assert np.allclose(coef, [0.5, 1.0, -2.0, 0.25, 3.0], atol=1e-4)


def test_model_error_on_held_out_requests(spark):
    folder = os.path.join(data_root(), "sf0.01")
    pairs = rl.training_pairs(
        rl.pair_features(table(spark, folder, "search_requests"), table(spark, folder, "stored_records")),
        table(spark, folder, "judgments"),
    ).cache()
    held = F.pmod(F.xxhash64("request_id"), F.lit(4)) == 0
    train, test = pairs.where(~held), pairs.where(held)
    coef = rl.fit(train)
    mean = train.agg(F.avg("grade")).first()[0]
    scored = rl.predict(test, coef)
    mse_model = scored.agg(F.avg((F.col("predicted") - F.col("grade")) ** 2)).first()[0]
    mse_mean = test.agg(F.avg((F.lit(mean) - F.col("grade")) ** 2)).first()[0]
    assert mse_model <= mse_mean * 1.05


def test_judged_pairs_are_not_broadcast(spark):
    """Features of judged pairs are the same with and without a join, and no broadcast holds all pairs."""
    folder = os.path.join(data_root(), "sf0.001")
    requests, records, judgments = (table(spark, folder, t) for t in ("search_requests", "stored_records", "judgments"))
    features = rl.pair_features(requests, records, 9)
    joined = rl.training_pairs(features, judgments)
    pairs = rl.pair_features(requests, records, 9, judgments)

    def rounded(df):
        return sorted((r.request_id, r.doc_id, *(round(r[c], 9) for c in ("grade", *rl.FEATURES))) for r in df.collect())

    assert rounded(pairs.where("grade IS NOT NULL")) == rounded(joined)
    assert pairs.count() == features.join(joined, ["request_id", "doc_id"], "full_outer").count()
    stored = written(features, "features")
    assert "BroadcastHashJoin" not in rl.training_pairs(stored, judgments)._jdf.queryExecution().sparkPlan().toString()
