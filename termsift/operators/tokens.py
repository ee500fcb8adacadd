"""Splitting corpus text into terms, one row per token."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import fold_case, term_array


def tokenize_lines(corpus: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per token of every corpus line, with its 0-based ``pos`` in the line.

    All other columns of ``corpus`` are kept; the text column is replaced by
    ``term``.  Punctuation and whitespace runs between words are terms too.
    """
    keep = [c for c in corpus.columns if c != text_col]
    exploded = corpus.select(*keep, F.posexplode(term_array(F.col(text_col))).alias("pos", "term"))
    return exploded.where(F.col("term") != "").select(
        *keep, F.col("pos").cast("int").alias("pos"), non_null_term(F.col("term")).alias("term")
    )


def non_null_term(term):
    """The term, declared non-null.

    Terms are never null, but a nullable column makes the optimizer add
    ``isnotnull`` filters in front of joins on it, and only there.  Branches of
    one plan that count the same tokens then differ and cannot share one
    exchange, so the corpus would be tokenized once per branch.
    """
    return F.coalesce(term, F.lit(""))


def fold_case_tokens(tokens: DataFrame) -> DataFrame:
    """Tokens with ``term`` lower-cased one code point at a time, after splitting."""
    return tokens.withColumn("term", fold_case(F.col("term")))


def spread(df: DataFrame) -> DataFrame:
    """Spread a narrow scan over the session's parallelism before heavy per-row work.

    A small file is often one row group and so one task; tokenizing it in one
    task leaves the other cores idle.  A scan that is already wide is left as it
    is, so at scale this adds no shuffle.
    """
    spark = df.sparkSession
    want = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < want:
        return df.repartition(want)
    return df


def tokenize_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lowercase: bool = False
) -> DataFrame:
    """Tokens of a table with one document per row: ``doc_id, term``.

    The text is cut into lines at ``\\n``, ``\\r\\n`` or ``\\r``; no term crosses a
    line end.  Null or empty text gives no rows.
    """
    terms = F.explode(term_array(F.col(text_col))).alias("term")
    tokens = spread(docs.select(F.col(id_col).alias("doc_id"), text_col)).select("doc_id", terms)
    tokens = tokens.where(F.col("term") != "").select("doc_id", non_null_term(F.col("term")).alias("term"))
    if lowercase:
        tokens = tokens.withColumn("term", fold_case(F.col("term")))
    return tokens
