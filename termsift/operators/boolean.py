"""Searches with AND, OR, NOT and brackets."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import fold_case

PART = re.compile(r'\s*(?:"([^"]*)"|([^\s()"]+|[()]))')


def parse_search(query: str) -> tuple:
    """``("term", text)``, ``("NOT", x)``, ``("AND", x, y)`` or ``("OR", x, y)``; a malformed query is a ``ValueError``."""
    parts, at = [], 0
    while query[at:].strip():
        found = PART.match(query, at)
        if not found:
            raise ValueError(f"a quote is never closed: {query}")
        quoted, plain = found.groups()
        parts.append(("term", quoted) if plain is None else plain if plain in ("AND", "OR", "NOT", "(", ")") else ("term", plain))
        at = found.end()

    def operand() -> tuple:
        part = parts.pop(0) if parts else None
        if part == "NOT":
            return "NOT", operand()
        if part == "(":
            inner = joined("OR")
            if not parts or parts.pop(0) != ")":
                raise ValueError(f"a bracket is never closed: {query}")
            return inner
        if not isinstance(part, tuple):
            raise ValueError(f"a term is missing: {query}")
        return part

    def joined(operator: str) -> tuple:
        def inner():
            return joined("AND") if operator == "OR" else operand()

        left = inner()
        while parts and parts[0] == operator:
            parts.pop(0)
            left = operator, left, inner()
        return left

    tree = joined("OR")
    if parts:
        raise ValueError(f"an operator is missing: {query}")
    return tree


def terms_of(tree: tuple, wanted: bool = True) -> list[tuple[str, bool]]:
    """Every term of a parsed search, and whether it stands under no NOT."""
    if tree[0] == "term":
        return [(tree[1], wanted)]
    return [t for part in tree[1:] for t in terms_of(part, wanted and tree[0] != "NOT")]


def boolean_search(index: DataFrame, names: DataFrame, query: str) -> DataFrame:
    """``doc_id, score`` of the documents of ``names`` for which ``query`` is true.

    Postings of the query's terms are gathered by document, so a document brings at most as
    many as the query has terms, and the query is one expression over them.  The
    score adds the weights of terms under no NOT.
    """
    tree, spark = parse_search(query), index.sparkSession
    written = sorted({t for t, _ in terms_of(tree)})
    rows = spark.createDataFrame([(t,) for t in written], "term string").select("term", fold_case("term").alias("folded")).collect()
    folded = {r.term: r.folded for r in rows}
    weights = F.map_from_entries(F.collect_list(F.struct("term", "tfidf")))
    held = index.where(F.col("term").isin(sorted(set(folded.values())))).groupBy("doc_id").agg(weights.alias("held"))

    def weight(term: str) -> Column:
        return F.try_element_at("held", F.lit(folded[term]))

    def holds(part: tuple) -> Column:
        if part[0] == "term":
            return weight(part[1]).isNotNull()
        if part[0] == "NOT":
            return ~holds(part[1])
        return reduce(lambda a, b: a & b if part[0] == "AND" else a | b, map(holds, part[1:]))

    score = sum((F.coalesce(weight(t), F.lit(0.0)) for t, wanted in terms_of(tree) if wanted), F.lit(0.0))
    docs = names.select("doc_id").distinct().join(held, "doc_id", "left")
    return docs.where(holds(tree)).select("doc_id", score.alias("score"))
