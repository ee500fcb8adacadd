"""Words to suggest while a user types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import has_word_char
from termsift.operators.ranking import top_k_within


def complete_words(dfreq: DataFrame, k: int = 10) -> DataFrame:
    """``prefix, rank, term, df``: the ``k`` most widespread words of ``dfreq`` (``term, df``) for each beginning.

    Every task keeps its own best ``k`` words of a prefix before they are shuffled, so one that
    begins a large part of the vocabulary costs no more than others.
    """
    words = dfreq.where(has_word_char("term") & (F.length("term") > 1))
    lengths = F.explode(F.sequence(F.lit(1), F.length("term") - 1))
    begun = words.select("term", "df", lengths.alias("n")).select(F.expr("substring(term, 1, n)").alias("prefix"), "term", "df")
    best = top_k_within(begun, ["prefix"], [F.desc("df"), F.asc("term")], k, "rank")
    return best.select("prefix", F.col("rank").cast("int").alias("rank"), "term", "df")
