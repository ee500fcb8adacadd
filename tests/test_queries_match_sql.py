"""Each named query equals its reference SQL on the small tables."""

import os

import pytest

from termsift.plans import oracle_sql as sql
from termsift.plans import queries as q
from tests.conftest import data_root, spark_rows, sql_rows


FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("threshold", [0.05, 0.11, 0.16])
def test_similar_documents_equals_all_pairs(spark, threshold):
    folder = os.path.join(data_root(), "sf0.001")
    got = spark_rows(q.similar_documents(spark, folder, threshold))
    want = sql_rows(folder, sql.similar_documents_sql(threshold))
    assert len(want) > 0
    assert got == want


@pytest.mark.parametrize("min_docs", [3, 8])
def test_term_cooccurrence_equals_self_join(spark, min_docs):
    folder = os.path.join(data_root(), "sf0.001")
    got = spark_rows(q.term_cooccurrence(spark, folder, min_docs))
    want = sql_rows(folder, sql.term_cooccurrence_sql(min_docs))
    assert len(want) > 0
    assert got == want


def test_term_cooccurrence_in_small_tiles(spark, monkeypatch):
    from termsift.operators import analysis

    monkeypatch.setattr(analysis, "TERM_TILE", 16)
    monkeypatch.setattr(analysis, "DOC_BLOCK", 4)
    folder = os.path.join(data_root(), "sf0.001")
    got = spark_rows(q.term_cooccurrence(spark, folder, 5))
    want = sql_rows(folder, sql.term_cooccurrence_sql(5))
    assert len(want) > 0
    assert got == want
