"""A learned relevance model: predict a judged grade from search features.

Features of a (request, document) pair come from answering the request against
its stored index run: the summed score, the reciprocal of the rank, the share
of the request's pieces the document matches, and the document's largest
single matched weight.  A linear model is fitted by least squares: Spark sums
the normal equations (a few numbers per feature pair) over all judged pairs,
and the small system is solved on the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.operators.evaluation import consensus_grades
from termsift.operators.index import salted_join
from termsift.operators.ranking import score_order, position_within
from termsift.operators.requests import asked_postings, distinct_requests, request_pieces
from termsift.session import written

FEATURES = ["score", "inv_rank", "match_share", "max_weight"]
RIDGE = 1e-6


def pair_features(
    requests: DataFrame, records: DataFrame, tie_places: int | None = None, judgments: DataFrame | None = None
) -> DataFrame:
    """``request_id, doc_id`` and the features of every retrieved pair; with ``judgments``, of judged ones too, and their ``grade``.

    Judged documents that were not retrieved have zeros for features.  Grades travel with the matched postings, so the pairs, of which
    there are far more than postings or requests, are shuffled once and never broadcast.
    """
    pieces = request_pieces(distinct_requests(requests)).select("request_id", "run_id", "term")
    n_pieces = pieces.groupBy("request_id").agg(F.count(F.lit(1)).alias("n_pieces")).hint("merge")
    matched = salted_join(asked_postings(records, pieces), pieces, ["run_id", "term"], "doc_id")
    unknown = F.lit(None).cast("double")
    rows = matched.select("request_id", "doc_id", "tfidf", unknown.alias("grade"))
    if judgments is not None:
        grades = consensus_grades(judgments).select("request_id", F.col("base_name").alias("doc_id"), unknown.alias("tfidf"), "grade")
        rows = rows.unionByName(grades)
    per_pair = rows.repartition("request_id").groupBy("request_id", "doc_id").agg(
        F.sum("tfidf").alias("score"), F.count("tfidf").alias("n_matched"), F.max("tfidf").alias("max_weight"), F.max("grade").alias("grade")
    )
    # Without a score, documents that were not retrieved come last and move no other.
    ranked = position_within(per_pair, ["request_id"], score_order(tie_places=tie_places))
    features = ranked.join(n_pieces, "request_id", "left").select(
        "request_id",
        "doc_id",
        "grade",
        "score",
        F.when(F.col("n_matched") > 0, F.lit(1.0) / F.col("position")).alias("inv_rank"),
        (F.col("n_matched") / F.col("n_pieces")).alias("match_share"),
        "max_weight",
    )
    kept = ["request_id", "doc_id"] if judgments is None else ["request_id", "doc_id", "grade"]
    return features.select(*kept, *[F.coalesce(f, F.lit(0.0)).alias(f) for f in FEATURES])


def training_pairs(features: DataFrame, judgments: DataFrame) -> DataFrame:
    """Judged pairs with features; judged documents that were not retrieved get zeros."""
    grades = consensus_grades(judgments).withColumnRenamed("base_name", "doc_id")
    # Stored features compress so well that Spark would take them for small and broadcast them all.
    joined = grades.join(features.hint("merge"), ["request_id", "doc_id"], "left")
    return joined.select("request_id", "doc_id", "grade", *[F.coalesce(f, F.lit(0.0)).alias(f) for f in FEATURES])


def fit(train: DataFrame) -> list[float]:
    """Least-squares coefficients (intercept first) from sums over ``train``."""
    cols = [F.lit(1.0)] + [F.col(f) for f in FEATURES]
    p = len(cols)
    sums = [F.sum(cols[i] * cols[j]).alias(f"xx_{i}_{j}") for i in range(p) for j in range(i, p)]
    sums += [F.sum(cols[i] * F.col("grade")).alias(f"xy_{i}") for i in range(p)]
    row = train.agg(*sums).first()
    xx = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            xx[i, j] = xx[j, i] = row[f"xx_{i}_{j}"] or 0.0
    xy = np.array([row[f"xy_{i}"] or 0.0 for i in range(p)])
    return list(np.linalg.solve(xx + RIDGE * np.eye(p), xy))


def predict(pairs: DataFrame, coef: list[float]) -> DataFrame:
    """``pairs`` with ``predicted``, clipped to the grade range 0..3."""
    value = F.lit(coef[0])
    for c, f in zip(coef[1:], FEATURES):
        value = value + F.lit(c) * F.col(f)
    return pairs.withColumn("predicted", F.least(F.greatest(value, F.lit(0.0)), F.lit(3.0)))


def relevance_model(requests: DataFrame, records: DataFrame, judgments: DataFrame, tie_places: int | None = None) -> DataFrame:
    """``request_id, doc_id, grade, predicted`` for every retrieved or judged pair.

    The model is fitted on all judged pairs; ``grade`` is null where nobody judged.
    """
    pairs = written(pair_features(requests, records, tie_places, judgments), "features")
    return predict(pairs, fit(pairs.where(F.col("grade").isNotNull()))).select("request_id", "doc_id", "grade", "predicted")
