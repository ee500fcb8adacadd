"""Approximate statistics stay within their stated bounds of the exact values."""

import os

import pytest
from pyspark.sql import functions as F

from termsift.operators import analysis as an
from termsift.operators import index as ix
from termsift.operators.tokens import tokenize_documents
from termsift.plans import queries as q
from termsift.plans.tables import table
from tests.conftest import data_root


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_vocabulary_size_within_two_percent(spark, folder):
    est = q.approx_vocabulary_size(spark, folder).first()
    folded = q.folded_word_count(spark, folder).select("term").distinct().count()
    cased = q.doc_word_count_job(spark, folder).select("term").distinct().count()
    assert abs(est.n_terms_folded - folded) <= 0.02 * folded
    assert abs(est.n_terms_cased - cased) <= 0.02 * cased


def test_heavy_terms_bounds(spark, folder):
    d = q.corpus_size(spark, folder).first().n_docs
    exact = {r.term: r.df for r in q.document_frequency(spark, folder).collect()}
    got = {r.term: r.df_estimate for r in q.approx_heavy_terms(spark, folder).collect()}
    assert {t for t, df in exact.items() if df >= 0.01 * d} <= set(got)
    assert all(exact[t] >= 0.009 * d for t in got)
    assert all(abs(got[t] - exact[t]) <= 0.001 * d for t in got)


def test_length_quantiles_bounds(spark, folder):
    population = sorted(r.n_tokens for r in q.document_lengths(spark, folder).collect())
    d = len(population)
    for row in q.approx_document_length_quantiles(spark, folder).collect():
        assert row.value in population
        ranks = [i + 1 for i, v in enumerate(population) if v == row.value]
        assert min(abs(r - row.q * d) for r in ranks) <= 0.01 * d + 1


def test_top_query_terms_bounds(spark, folder):
    exact = {r.term: r.n_occurrences for r in q.query_term_popularity(spark, folder).collect()}
    s = sum(exact.values())
    got = {r.term: r.count_estimate for r in q.approx_top_query_terms(spark, folder).collect()}
    assert len(got) <= 100
    hundredth = sorted(exact.values(), reverse=True)[min(99, len(exact) - 1)]
    assert all(abs(got[t] - exact[t]) <= 0.001 * s for t in got)
    assert {t for t, c in exact.items() if c > hundredth + 0.002 * s} <= set(got)
    assert all(exact[t] >= hundredth - 0.002 * s for t in got)


def test_near_duplicates_match_all_pairs(spark):
    # The documents table holds exact and near copies, so pairs above 0.9 exist.
    docs = table(spark, os.path.join(data_root(), "sf0.001"), "documents").withColumn(
        "doc_id", F.col("doc_id").cast("string")
    )
    index = ix.tfidf_from_counts(ix.doc_word_count(tokenize_documents(docs, lowercase=True)), docs.count())
    norms = an.vector_norms(index)
    a = index.select(F.col("doc_id").alias("doc_a"), "term", F.col("tfidf").alias("wa"))
    b = index.select(F.col("doc_id").alias("doc_b"), "term", F.col("tfidf").alias("wb"))
    dots = a.join(b, "term").where(F.col("doc_a") < F.col("doc_b")).groupBy("doc_a", "doc_b").agg(
        F.sum(F.col("wa") * F.col("wb")).alias("dot")
    )
    na = norms.select(F.col("doc_id").alias("doc_a"), F.col("norm").alias("na"))
    nb = norms.select(F.col("doc_id").alias("doc_b"), F.col("norm").alias("nb"))
    brute = dots.join(na, "doc_a").join(nb, "doc_b").select(
        "doc_a", "doc_b", (F.col("dot") / (F.col("na") * F.col("nb"))).alias("cosine")
    )
    want = {(r.doc_a, r.doc_b) for r in brute.where(F.col("cosine") >= 0.9).collect()}
    got = {(r.doc_a, r.doc_b): r.cosine for r in an.similar_documents(index, 0.9).collect()}
    assert want
    assert set(got) == want
    assert all(c <= 1 + 1e-9 for c in got.values())
