"""Term statistics and TF-IDF weights.

Counts are ``n`` tokens per (term, document); term frequency is
``tf = 1 + log10(n)``; document frequency ``df`` is the number of documents
holding a term; ``idf = log10(1 + N / df)``; the weight is ``tf * idf``.

Attaching ``df`` to every posting is a join on ``term``.  A term such as "."
or "the" is held by nearly every document, so a plain shuffle join would send
all its postings to one task.  ``attach_df`` splits the terms: the most
frequent ones (a bounded number) are joined by broadcast, without moving the
postings, and only the rest go through the shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import fold_case, idf, log10_tf
from termsift.session import written

# How many of the most frequent terms are joined by broadcast.  Their (term, df)
# rows are a few megabytes; every other term holds at most
# postings / HOT_TERMS postings, so no task of the shuffle join gets more.
HOT_TERMS = 100_000
# How many keys a salted join splits, and the pairs of one key that a task joins.
HOT_KEYS = 10_000
PAIRS_PER_TASK = 1_000_000


def doc_word_count(tokens: DataFrame) -> DataFrame:
    """``term, doc_id, n``: tokens per term and document (partial aggregation first)."""
    return tokens.groupBy("term", "doc_id").agg(F.count(F.lit(1)).alias("n"))


def term_frequency(counts: DataFrame) -> DataFrame:
    """``term, doc_id, tf`` with ``tf = 1 + log10(n)``; no length normalization."""
    return counts.select("term", "doc_id", log10_tf(F.col("n")).alias("tf"))


def document_frequency(postings: DataFrame, value: str = "n") -> DataFrame:
    """``term, df``: documents holding each term, over one row per (term, doc_id).

    Counting ``value > 0`` rather than rows keeps the value column alive, so the
    plan that counts documents and the plan that weighs postings share one
    tokenizing pass and one exchange instead of tokenizing the corpus twice.
    """
    return postings.groupBy("term").agg(F.count_if(F.col(value) > 0).alias("df"))


def inverse_document_frequency(dfreq: DataFrame, n_docs: int) -> DataFrame:
    """``term, df, idf`` with ``idf = log10(1 + N / df)``."""
    return dfreq.select("term", "df", idf(F.lit(n_docs), F.col("df")).alias("idf"))


def attach_df(postings: DataFrame, dfreq: DataFrame, hot_terms: int = HOT_TERMS) -> DataFrame:
    """Add each posting's ``df`` with a join on ``term`` that is safe for hot terms.

    The ``hot_terms`` terms of greatest ``df`` are broadcast with it, so their
    postings stay where they are; only the others are shuffled, and no task gets
    more than ``postings / hot_terms`` postings of one term.  Both inputs are
    read more than once.
    """
    hot = F.broadcast(dfreq.orderBy(F.desc("df"), "term").limit(hot_terms))
    rest = postings.join(hot.select("term"), "term", "left_anti")
    # A size estimated from compressed files is no reason to broadcast all terms.
    return postings.join(hot, "term").unionByName(rest.join(dfreq.hint("merge"), "term"))


def salt_count(spark) -> int:
    """The most ways a hot key's rows are split: the shuffle's width, at most 512."""
    return max(1, min(512, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def _hot_keys(freq: DataFrame, keys: list[str], hot_keys: int, most: int) -> DataFrame:
    """``keys, _salts`` of keys that make more than ``PAIRS_PER_TASK`` pairs, from ``keys, _pairs``.

    Stored, since both sides of a join must see the same salts.
    """
    salts = F.least(F.lit(most), F.ceil(F.col("_pairs") / F.lit(PAIRS_PER_TASK))).cast("int")
    hot = freq.where(F.col("_pairs") > PAIRS_PER_TASK).orderBy(F.desc("_pairs"), *keys).limit(hot_keys)
    return F.broadcast(written(hot.select(*keys, salts.alias("_salts")), "hot-keys"))


def _dealt(rows: DataFrame, hot: DataFrame, keys: list[str], spread_by: str, salt: str) -> DataFrame:
    """``rows`` with one salt each, drawn from ``spread_by``."""
    one = F.pmod(F.xxhash64(spread_by), F.coalesce("_salts", F.lit(1))).cast("int")
    return rows.join(hot, keys, "left").select(*rows.columns, one.alias(salt))


def _replicated(rows: DataFrame, hot: DataFrame, keys: list[str], salt: str) -> DataFrame:
    """``rows`` once for every salt of their key; never broadcast, as Spark can't tell how many rows that makes."""
    every = F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1))
    return rows.join(hot, keys, "left").select(*rows.columns, every.alias(salt)).hint("merge")


def salted_join(big: DataFrame, small: DataFrame, keys: list[str], spread_by: str, hot_keys: int = HOT_KEYS) -> DataFrame:
    """Inner join of ``big`` and ``small`` on ``keys``, safe when a key makes most of the pairs.

    A key with more than ``PAIRS_PER_TASK`` pairs is joined by as many tasks as
    that takes, at most ``salt_count``: its ``big`` rows get a salt from
    ``spread_by`` and its ``small`` rows are replicated once per salt.  At most
    ``hot_keys`` keys are split so; the others are joined by one task each.
    """
    of_big = big.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    of_small = small.groupBy(*keys).agg(F.count(F.lit(1)).alias("_s"))
    freq = of_big.join(of_small, keys).select(*keys, (F.col("_m") * F.col("_s")).alias("_pairs"))
    hot = _hot_keys(freq, keys, hot_keys, salt_count(big.sparkSession))
    right = _replicated(small, hot, keys, "_salt")
    return _dealt(big, hot, keys, spread_by, "_salt").join(right, [*keys, "_salt"]).drop("_salt")


def salted_self_join(rows: DataFrame, key: str, spread_by: str, hot_keys: int = HOT_KEYS) -> tuple[DataFrame, DataFrame]:
    """Both sides of a self-join on ``key``, salted so a hot key spans many tasks.

    As in ``salted_join``, the left rows of a key with many pairs get a salt from
    ``spread_by`` and its right rows are replicated once per salt.  Joining the two
    on ``[key, "salt"]`` meets every pair of rows of a key exactly once.
    """
    m = F.count(F.lit(1))
    hot = _hot_keys(rows.groupBy(key).agg((m * m).alias("_pairs")), [key], hot_keys, salt_count(rows.sparkSession))
    return _dealt(rows, hot, [key], spread_by, "salt"), _replicated(rows, hot, [key], "salt")


def tfidf_from_counts(
    counts: DataFrame, n_docs: int, hot_terms: int = HOT_TERMS, materialize: bool = True
) -> DataFrame:
    """``term, doc_id, tfidf`` from counts ``term, doc_id, n`` and the corpus size.

    The counts feed several branches (document frequency, the hot-term list and
    the postings).  Spark does not share an exchange between branches whose
    plans contain the tokenizer's ``explode``, so with ``materialize`` the
    counts are written once below the session's checkpoint folder instead
    of the corpus being tokenized once per branch.  This also cuts the
    lineage a lost executor would otherwise replay.
    """
    if materialize:
        counts = written(counts, "counts")
    dfreq = written(document_frequency(counts, "n"), "document-frequency")
    with_df = attach_df(counts, dfreq, hot_terms)
    return with_df.select(
        "term", "doc_id", (log10_tf(F.col("n")) * idf(F.lit(n_docs), F.col("df"))).alias("tfidf")
    )


def weight_postings(staged: DataFrame, hot_terms: int = HOT_TERMS) -> DataFrame:
    """TF-IDF weights from staged term frequencies ``term, doc_id, n_docs, tf``.

    ``df`` counts the distinct documents of each term within the input; every
    row keeps its own ``n_docs``.  Where a (term, doc_id) occurs on several
    lines, the one with the greatest (path, line_no) wins.
    """
    latest = staged.groupBy("term", "doc_id").agg(
        F.max(F.struct("path", "line_no", "n_docs", "tf")).alias("v")
    )
    rows = written(latest.select("term", "doc_id", "v.n_docs", "v.tf", F.lit(1).alias("one")), "staged")
    dfreq = written(document_frequency(rows, "one"), "document-frequency")
    with_df = attach_df(rows, dfreq, hot_terms)
    return with_df.select(
        "term", "doc_id", (F.col("tf") * idf(F.col("n_docs"), F.col("df"))).alias("tfidf")
    )


def posting_lists(counts: DataFrame) -> DataFrame:
    """``term, postings``: one list of (doc_id, tf) per term, sorted by doc_id.

    A list grows with the term's document frequency; it is meant for inspection
    and export of single terms, never as a step towards the weights.
    """
    entries = F.struct(F.col("doc_id"), log10_tf(F.col("n")).alias("tf"))
    return counts.groupBy("term").agg(F.sort_array(F.collect_list(entries)).alias("postings"))


def vocabulary_stats(folded_counts: DataFrame, cased_counts: DataFrame, n_docs: int) -> DataFrame:
    """Per folded term: ``df``, total occurrences ``cf``, ``idf`` and ``n_forms``.

    ``n_forms`` is the number of distinct case forms (unfolded terms) that fold
    to the term.
    """
    stats = folded_counts.groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("n").alias("cf")
    )
    forms = (
        cased_counts.select(fold_case(F.col("term")).alias("folded"), F.col("term").alias("form"))
        .distinct()
        .groupBy("folded")
        .agg(F.count(F.lit(1)).alias("n_forms"))
        .withColumnRenamed("folded", "term")
    )
    return stats.join(forms, "term", "left").select(
        "term",
        "df",
        "cf",
        idf(F.lit(n_docs), F.col("df")).alias("idf"),
        F.coalesce(F.col("n_forms"), F.lit(0)).cast("bigint").alias("n_forms"),
    )
