"""Query expansion by pseudo-relevance feedback.

A search is run; the best ``docs`` documents are taken as relevant; their
terms are summed by weight and the ``terms`` strongest ones not yet in the
query are added; the search is run again.  After ``rounds`` rounds the final
ranking is returned.  Each round moves only the query (a few terms) through the
driver; documents and weights stay in Spark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import fold_case
from termsift.operators.ranking import score_order, top_k
from termsift.operators.search import query_pieces, rank, search


def expansion_terms(index: DataFrame, ranked: DataFrame, have: Sequence[str], docs: int, terms: int) -> list[str]:
    """The ``terms`` strongest terms of the best ``docs`` documents not in ``have``."""
    best = ranked.where(F.col("position") <= docs).select("doc_id")
    weights = index.join(F.broadcast(best), "doc_id").where(~F.col("term").isin(list(have)))
    strongest = weights.groupBy("term").agg(F.sum("tfidf").alias("weight"))
    top = strongest.orderBy(F.desc("weight"), "term").limit(terms).collect()
    return [r.term for r in top]


def expand_and_search(
    index: DataFrame, query: Sequence[str], rounds: int = 2, docs: int = 10, terms: int = 5, tie_places: int | None = None
) -> DataFrame:
    """``position, doc_id, score, n_terms``: the ranking after ``rounds`` feedback rounds.

    ``index`` holds folded terms; the query's pieces are folded before they
    are compared with new terms.
    """
    spark = index.sparkSession
    pieces = query_pieces(query)
    folded = [r.t for r in spark.createDataFrame([(p,) for p in pieces], "p string").select(
        fold_case(F.col("p")).alias("t")).collect()]
    current = list(pieces)
    for _ in range(rounds):
        best = top_k(search(index, current, split=False), score_order(tie_places=tie_places), docs)
        added = expansion_terms(index, best, set(folded), docs, terms)
        if not added:
            break
        current += added
        folded += added
    return rank(search(index, current, split=False), tie_places).withColumn("n_terms", F.lit(len(current)))
