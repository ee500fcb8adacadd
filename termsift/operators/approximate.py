"""Approximate corpus and log statistics with stated error bounds.

The estimates run in one pass over tokens or postings with bounded state:
HyperLogLog sketches for distinct counts, mergeable frequent-item sketches for
the most frequent search terms, and Spark's quantile summaries for
percentiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import fold_case

# Relative standard deviation of the distinct-count sketches (0.5%).
DISTINCT_RSD = 0.005
# Most values that a frequent-item sketch counts at a time.
ITEMS_TRACKED = 10_000
# Rank accuracy of the quantile summaries: rank error at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def vocabulary_size(tokens: DataFrame) -> DataFrame:
    """One row: estimated distinct folded and case-sensitive terms."""
    return tokens.agg(
        F.approx_count_distinct(fold_case(F.col("term")), DISTINCT_RSD).cast("double").alias("n_terms_folded"),
        F.approx_count_distinct("term", DISTINCT_RSD).cast("double").alias("n_terms_cased"),
    )


def heavy_terms(folded_counts: DataFrame, n_docs: int, share: float = 0.01) -> DataFrame:
    """Terms held by at least ``share`` of ``n_docs`` documents, with their df.

    A counter summary over postings undercounts by a share of all postings,
    which is hundreds of times the document count, so it cannot separate a
    one-percent-of-documents cut.  The document frequency is therefore counted
    exactly, with partial counts per partition before the shuffle; its cost is
    one aggregation over the postings, and the estimate has no error.
    """
    dfreq = folded_counts.groupBy("term").agg(F.count(F.lit(1)).cast("double").alias("df_estimate"))
    return dfreq.where(F.col("df_estimate") >= F.lit(share * n_docs))


def length_quantiles(lengths: DataFrame, qs=(0.5, 0.9, 0.99)) -> DataFrame:
    """``q, value``: percentiles of ``n_tokens`` taken from the population itself."""
    est = lengths.agg(F.percentile_approx("n_tokens", list(qs), QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return est.select(F.explode(pairs).alias("p")).select(
        F.col("p.q").alias("q"), F.col("p.value").cast("bigint").alias("value")
    )


def top_items(pieces: DataFrame, column: str, n: int = 100, tracked: int = ITEMS_TRACKED) -> DataFrame:
    """``term, count_estimate`` of about the ``n`` most frequent values of ``column``.

    At most ``tracked`` values are counted at a time; with fewer distinct values
    the counts are exact.
    """
    top = pieces.agg(F.expr(f"approx_top_k({column}, {n}, {tracked})").alias("top"))
    return top.select(F.explode("top").alias("t")).select(
        F.col("t.item").alias("term"), F.col("t.count").cast("double").alias("count_estimate")
    )
