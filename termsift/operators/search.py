"""Keyword search over a TF-IDF index and ranking of the matches.

Search terms are split at commas; empty pieces are dropped; pieces are neither
trimmed nor tokenized.  A posting matches a piece when both lower-cased are
equal, and every occurrence of a piece counts, so a term given twice adds its
weight twice.  A document's score is the sum of its matched weights; documents
without a match are absent, not zero.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions.text import fold_case
from termsift.operators.ranking import score_order, top_k, with_position


def query_pieces(terms: Sequence[str], split: bool = True) -> list[str]:
    """Search terms split at commas, empty pieces dropped; fails when none is left.

    With ``split=False`` the terms are taken as pieces already, so a term such
    as "," taken from an index matches itself.
    """
    pieces = [p for t in terms for p in (t.split(",") if split else [t]) if p != ""]
    if not pieces:
        raise ValueError("no search terms: give at least one non-empty term")
    return pieces


def query_frame(spark: SparkSession, terms: Sequence[str], split: bool = True) -> DataFrame:
    """``occurrence, query_term, term``: one row per piece, folded as the index is."""
    pieces = query_pieces(terms, split)
    rows = [(i, p) for i, p in enumerate(pieces)]
    q = spark.createDataFrame(rows, "occurrence int, query_term string")
    return q.withColumn("term", fold_case(F.col("query_term")))


def folded_pieces(spark: SparkSession, terms: Sequence[str], split: bool = True) -> list[str]:
    """The distinct pieces of ``terms`` lower-cased as the index is (a query-sized list)."""
    q = query_frame(spark, terms, split)
    return sorted(r.term for r in q.select("term").distinct().collect())


def match_terms(
    index: DataFrame, terms: Sequence[str], value: str = "tfidf", folded: bool = True, split: bool = True
) -> DataFrame:
    """Postings equal to each query piece, once per occurrence of the piece.

    ``index`` has ``term, doc_id`` and ``value``.  With ``folded`` the index
    terms are already lower-case, so the term filter reaches a Parquet scan as a
    pushed ``In`` predicate; otherwise index terms are folded before matching.
    The query side is as small as the query and is broadcast.
    """
    spark = index.sparkSession
    q = query_frame(spark, terms, split)
    wanted = folded_pieces(spark, terms, split)
    if folded:
        postings = index.where(F.col("term").isin(wanted))
    else:
        postings = index.withColumn("term", fold_case(F.col("term"))).where(F.col("term").isin(wanted))
    return F.broadcast(q).join(postings, "term").select(
        "occurrence", "query_term", "term", "doc_id", value
    )


def ordered_sum(value: str) -> Column:
    """The sum of a group's few values, always added in the same order, so that equal groups have equal sums."""
    return F.aggregate(F.sort_array(F.collect_list(value)), F.lit(0.0), lambda total, v: total + v)


def search(
    index: DataFrame, terms: Sequence[str], value: str = "tfidf", folded: bool = True, split: bool = True
) -> DataFrame:
    """``doc_id, score``: summed weights of the matched postings per document."""
    matched = match_terms(index, terms, value, folded, split)
    return matched.groupBy("doc_id").agg(ordered_sum(value).alias("score"))


def rank(scores: DataFrame, tie_places: int | None = None) -> DataFrame:
    """``position, doc_id, score`` by score descending, ties by doc_id; all rows kept.

    ``tie_places`` treats scores equal to that many decimals as ties.
    """
    ranked = with_position(scores.select("doc_id", "score"), score_order(tie_places=tie_places))
    return ranked.select("position", "doc_id", "score")


def ranked_search(
    index: DataFrame, terms: Sequence[str], limit: int | None = None, tie_places: int | None = None
) -> DataFrame:
    """Search then rank; ``limit`` keeps only the best ``limit`` documents."""
    scores = search(index, terms)
    if limit is None:
        return rank(scores, tie_places)
    return top_k(scores, score_order(tie_places=tie_places), limit).select("position", "doc_id", "score")
