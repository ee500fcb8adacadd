"""Spelling suggestions for search words that the searched index doesn't hold.

Comparing every word with every term of an index would take their product.  A
term is instead cut into one part more than the edits allowed, so at least one
part is left whole by them and lies in the word, moved by no more than the edits
made before it.  Words and terms are joined on such parts and only the pairs
found are compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.operators.index import salted_join
from termsift.operators.requests import distinct_requests, index_postings, request_pieces
from termsift.session import written


def close_terms(words: DataFrame, terms: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of ``words`` (``run_id, word``) and ``terms`` (``run_id, term, n_docs``) of a run within ``edits`` edits.

    Returns ``run_id, word, term, n_docs, distance``; a pair can occur more than
    once.  An edit inserts, deletes or replaces one code point.
    """
    part = F.explode(F.sequence(F.lit(0), F.lit(edits))).alias("part")
    start, end = f"part * n div {edits + 1}", f"(part + 1) * n div {edits + 1}"
    keys = ["run_id", "n", "part", "text"]
    of_terms = terms.select("run_id", "term", "n_docs", F.length("term").alias("n"), part).withColumn(
        "text", F.expr(f"substring(term, int({start}) + 1, int({end} - {start}))")
    )
    lengths = F.expr(f"explode(sequence(greatest(1, length(word) - {edits}), length(word) + {edits}))").alias("n")
    moved = F.explode(F.sequence(F.lit(-edits), F.lit(edits))).alias("moved")
    of_words = (
        words.select("run_id", "word", lengths)
        .select("*", part)
        .select("*", moved)
        .where(f"{start} + moved >= 0 AND {end} + moved <= length(word)")
        .select("run_id", "word", "n", "part", F.expr(f"substring(word, int({start}) + moved + 1, int({end} - {start}))").alias("text"))
    )
    # Short parts are common to many terms of a large index.
    pairs = salted_join(of_terms, of_words, keys, "term")
    near = pairs.withColumn("distance", F.levenshtein("word", "term", edits))
    return near.where("distance >= 0").select("run_id", "word", "term", "n_docs", "distance")


def suggest_spellings(requests: DataFrame, records: DataFrame, edits: int = 2) -> DataFrame:
    """``run_id, word, n_requests, suggestion, distance, n_docs`` for logged words that their index run lacks.

    The suggestion is the run's nearest term, of equally near ones that with the
    most documents, then the least.  A word without a term within ``edits``
    edits, or with none that keeps a letter of it, gets no row.
    """
    asked = request_pieces(distinct_requests(requests)).groupBy("run_id", F.col("term").alias("word"))
    postings = index_postings(records).groupBy("run_id", "term")
    terms = written(postings.agg(F.count_distinct("doc_id").alias("n_docs")), "index-terms")
    # Small as files, all terms or missing words of a large log are too many to broadcast.
    held = terms.select("run_id", F.col("term").alias("word")).hint("merge")
    missing = written(
        asked.agg(F.count_distinct("request_id").alias("n_requests")).join(held, ["run_id", "word"], "left_anti"), "missing-words"
    )
    best = F.min(F.struct("distance", (-F.col("n_docs")).alias("fewer"), "term")).alias("best")
    found = close_terms(missing.select("run_id", "word"), terms, edits).where("distance < length(word)")
    return (
        found.groupBy("run_id", "word")
        .agg(best)
        .join(missing.hint("merge"), ["run_id", "word"])
        .select(
            "run_id",
            "word",
            "n_requests",
            F.col("best.term").alias("suggestion"),
            F.col("best.distance").alias("distance"),
            (-F.col("best.fewer")).alias("n_docs"),
        )
    )
