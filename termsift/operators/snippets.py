"""The line to show for each document that a search finds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import fold_case, term_array
from termsift.operators.index import doc_word_count, tfidf_from_counts
from termsift.operators.search import folded_pieces, rank, search
from termsift.session import cut_lineage


def search_snippets(lines: DataFrame, n_docs: int, terms: Sequence[str], tie_places: int | None = None) -> DataFrame:
    """Rank the documents of ``lines`` for ``terms`` and give each its line with the most different search terms.

    ``lines`` has ``doc_id, path, byte_offset, piece, text``; ``n_docs`` is the
    corpus size.  Returns ``position, doc_id, score, path, byte_offset, piece,
    n_hits, snippet``.  Of lines with equally many terms the first in path and
    position is shown.

    The corpus is read once: lines with a search term are kept, and both the
    scores and the lines to show come from these.
    """
    wanted = folded_pieces(lines.sparkSession, terms)
    found = F.filter(F.transform(term_array("text"), fold_case), lambda t: t.isin(wanted))
    hits = cut_lineage(lines.withColumn("found", found).where(F.size("found") > 0))
    counts = doc_word_count(hits.select("doc_id", F.explode("found").alias("term")))
    ranked = rank(search(tfidf_from_counts(counts, n_docs), terms), tie_places)
    n_hits = F.size(F.array_distinct("found")).cast("bigint")
    first = F.min(F.struct((-n_hits).alias("fewer"), "path", "byte_offset", "piece", "text")).alias("line")
    return ranked.join(hits.groupBy("doc_id").agg(first), "doc_id").select(
        "position",
        "doc_id",
        "score",
        "line.path",
        "line.byte_offset",
        "line.piece",
        (-F.col("line.fewer")).alias("n_hits"),
        F.col("line.text").alias("snippet"),
    )
