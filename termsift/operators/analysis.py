"""Corpus analysis over counts and weights: lengths, characteristic terms,
vector norms, similar and duplicate documents, vocabulary oddities and term
co-occurrence.

Pairwise measures never join every posting of a term with every other: similar
documents and co-occurring terms are found by products of the document x term
matrix with itself, in bounded blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.functions.text import fold_case, has_word_char, term_array
from termsift.operators.index import document_frequency, salted_join
from termsift.operators.matrix import row_products
from termsift.operators.ranking import top_k, top_k_within, with_position
from termsift.operators.tokens import spread, tokenize_lines
from termsift.session import written
from termsift.sources.corpus import read_corpus, resolve_file_versions

# Largest query-vector side joined by broadcast in more_like_this.
BROADCAST_ROWS = 100_000
# Places of the vectors that similar documents are first compared by: one for each of the most
# widespread terms, and those that all others share.
OWN_PLACES = 4096
SHARED_PLACES = 8192
# More than such a comparison can be too small by, as its values have three digits.
ROUNDING = 0.002
# Terms, and documents at a time, of which a task counts the terms' joint occurrences.
TERM_TILE = 8192
DOC_BLOCK = 2048


def document_lengths(names: DataFrame, lines: DataFrame, folded_counts: DataFrame) -> DataFrame:
    """Per document: files, lines, tokens and distinct folded terms (zero where none).

    ``names`` has one row per current visible file (``doc_id``); ``lines`` one
    row per corpus line; ``folded_counts`` is ``term, doc_id, n``.
    """
    files = names.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_files"))
    per_lines = lines.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_lines"))
    per_terms = folded_counts.groupBy("doc_id").agg(
        F.sum("n").alias("n_tokens"), F.count(F.lit(1)).alias("n_terms")
    )
    joined = files.join(per_lines, "doc_id", "left").join(per_terms, "doc_id", "left")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "doc_id",
        "n_files",
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("n_tokens", zero).alias("n_tokens"),
        F.coalesce("n_terms", zero).alias("n_terms"),
    )


def lengths_by_language(docs: DataFrame) -> DataFrame:
    """Per ``lang``: documents, their tokens and words, and the median, 90th and 99th percentile and maximum of both.

    Words are the tokens that hold a letter, digit or underscore.  A percentile is the
    length of a document, never one between two.
    """
    terms = F.filter(term_array("text"), lambda t: t != "")
    sizes = spread(docs.select("lang", "text")).select("lang", terms.alias("terms")).select(
        "lang",
        F.coalesce(F.size("terms"), F.lit(0)).cast("bigint").alias("tokens"),
        F.coalesce(F.size(F.filter("terms", has_word_char)), F.lit(0)).cast("bigint").alias("words"),
    )

    def spans(unit: str) -> list[Column]:
        shares = {"median": 0.5, "p90": 0.9, "p99": 0.99}
        cut = [F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {unit})").cast("bigint").alias(f"{n}_{unit}") for n, q in shares.items()]
        return [*cut, F.max(unit).alias(f"max_{unit}")]

    totals = [F.count(F.lit(1)).alias("n_docs"), F.sum("tokens").alias("n_tokens"), F.sum("words").alias("n_words")]
    return sizes.groupBy("lang").agg(*totals, *spans("tokens"), *spans("words"))


def top_terms(index: DataFrame, k: int = 10) -> DataFrame:
    """Each document's ``k`` terms of greatest weight, ties by term."""
    order = [F.col("tfidf").desc(), F.col("term").asc()]
    best = top_k_within(index, ["doc_id"], order, k, "rank")
    return best.select("doc_id", F.col("rank").cast("int").alias("rank"), "term", "tfidf")


def vector_norms(index: DataFrame) -> DataFrame:
    """``doc_id, n_terms, norm``: Euclidean length of each document's weight vector."""
    return index.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_terms"), F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm")
    )


def unit_vectors(index: DataFrame) -> DataFrame:
    """``term, doc_id, w``: weights divided by their document's norm."""
    norms = written(vector_norms(index).select("doc_id", "norm"), "norms")
    return index.join(norms, "doc_id").select("term", "doc_id", (F.col("tfidf") / F.col("norm")).alias("w"))


def _dot(unit: DataFrame, pairs: DataFrame) -> DataFrame:
    """Exact cosine of candidate pairs ``doc_a, doc_b`` from their unit vectors."""
    a = unit.select(F.col("doc_id").alias("doc_a"), "term", F.col("w").alias("w_a"))
    b = unit.select(F.col("doc_id").alias("doc_b"), "term", F.col("w").alias("w_b"))
    joined = pairs.join(a, "doc_a").join(b, ["doc_b", "term"])
    return joined.groupBy("doc_a", "doc_b").agg(F.sum(F.col("w_a") * F.col("w_b")).alias("cosine"))


def similar_documents(index: DataFrame, threshold: float = 0.8) -> DataFrame:
    """All document pairs ``doc_a < doc_b`` with cosine of at least ``threshold``.

    Every document is compared with every other, first on shortened vectors: the most widespread
    terms have a place each, the others share ``SHARED_PLACES``, and a place holds the norm
    of its terms' weights.  The product of two such vectors is never less than the cosine, so
    only pairs that reach the threshold by it are scored, exactly and on all terms.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must lie in (0, 1]")
    index = written(index, "weights")
    docs = written(with_position(vector_norms(index), [F.col("doc_id").asc()], "number"), "documents")
    widespread = top_k(index.groupBy("term").agg(F.count(F.lit(1)).alias("df")), [F.desc("df"), F.asc("term")], OWN_PLACES, "place")
    widespread = F.broadcast(written(widespread.select("term", "place"), "widespread-terms"))
    shared = F.pmod(F.xxhash64("term"), F.lit(SHARED_PLACES)) + OWN_PLACES
    shortened = index.join(widespread, "term", "left").join(docs, "doc_id").select(
        (F.col("number") - 1).alias("row"), F.coalesce(F.col("place") - 1, shared).alias("column"), (F.col("tfidf") / F.col("norm")).alias("value")
    )
    near = written(row_products(shortened, docs.count(), threshold - ROUNDING), "near-documents")
    of_a, of_b = (docs.select((F.col("number") - 1).alias(x), F.col("doc_id").alias(f"doc_{x}")) for x in "ab")
    candidates = written(near.join(of_a, "a").join(of_b, "b").select("doc_a", "doc_b"), "candidates")
    held = candidates.select(F.explode(F.array("doc_a", "doc_b")).alias("doc_id")).distinct()
    unit = index.join(docs.join(held, "doc_id", "left_semi"), "doc_id").select("term", "doc_id", (F.col("tfidf") / F.col("norm")).alias("w"))
    scored = _dot(unit, candidates)
    return scored.where(F.col("cosine") >= F.lit(threshold)).select("doc_a", "doc_b", "cosine")


def more_like_this(index: DataFrame, doc, k: int = 20, tie_places: int | None = None) -> DataFrame:
    """Documents most similar to ``doc`` by cosine, best first, ties by doc_id.

    The given document's vector is broadcast when its size is checked to be
    small, and joined by shuffle otherwise.  ``tie_places`` treats cosines
    equal to that many decimals as ties.
    """
    unit = unit_vectors(index)
    target = unit.where(F.col("doc_id") == F.lit(doc)).select("term", F.col("w").alias("w_q"))
    if target.count() <= BROADCAST_ROWS:
        target = F.broadcast(target)
    others = unit.where(F.col("doc_id") != F.lit(doc))
    scores = others.join(target, "term").groupBy("doc_id").agg(F.sum(F.col("w") * F.col("w_q")).alias("cosine"))
    key = F.col("cosine") if tie_places is None else F.round("cosine", tie_places)
    order = [key.desc(), F.col("doc_id").asc()]
    best = scores.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("position"), "doc_id", "cosine")


def duplicate_documents(folded_counts: DataFrame, names: DataFrame) -> DataFrame:
    """Documents with identical folded term counts: ``doc_id, group_id, group_size``.

    Each document gets an order-independent signature of its (term, n) set
    (its size and two XOR-combined 64-bit hashes); documents are grouped by
    signature, and every member is then checked against the group's first
    document posting by posting, so the groups are exact.  Documents without
    terms form one group.
    """
    folded_counts = written(folded_counts, "counts")
    pair_hash_a = F.xxhash64("term", "n")
    pair_hash_b = F.xxhash64(F.lit("second"), "n", "term")
    sigs = folded_counts.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_terms"), F.bit_xor(pair_hash_a).alias("h_a"), F.bit_xor(pair_hash_b).alias("h_b")
    )
    all_docs = names.select("doc_id").distinct()
    sigs = all_docs.join(sigs, "doc_id", "left").select(
        "doc_id",
        F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
        F.coalesce("h_a", F.lit(0)).alias("h_a"),
        F.coalesce("h_b", F.lit(0)).alias("h_b"),
    )
    sig_cols = ["n_terms", "h_a", "h_b"]
    groups = sigs.groupBy(*sig_cols).agg(F.min("doc_id").alias("group_id"), F.count(F.lit(1)).alias("size"))
    members = written(sigs.join(groups.where(F.col("size") >= 2), sig_cols).select("doc_id", "group_id", "n_terms"), "members")
    # Exact check: count each member's (term, n) rows found in its group's first document.
    firsts = members.select("group_id").distinct()
    rep = folded_counts.select(F.col("doc_id").alias("group_id"), "term", "n").join(firsts, "group_id", "left_semi")
    mine = folded_counts.join(members.select("doc_id", "group_id"), "doc_id")
    matched = mine.join(rep, ["group_id", "term", "n"]).groupBy("doc_id").agg(F.count(F.lit(1)).alias("matched"))
    verified = members.join(matched, "doc_id", "left").where(
        F.coalesce(F.col("matched"), F.lit(0)) == F.col("n_terms")
    )
    # Counted before they are joined: all documents without terms are one group.
    verified = written(verified.select("doc_id", "group_id"), "duplicates")
    sizes = verified.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size")).where("group_size >= 2")
    return salted_join(verified, sizes, ["group_id"], "doc_id").select("doc_id", "group_id", "group_size")


def stop_term_candidates(dfreq: DataFrame, n_docs: int, share: float = 0.5) -> DataFrame:
    """Terms in at least ``share`` of the documents, with their share."""
    return dfreq.where(F.col("df") >= F.lit(share * n_docs)).select(
        "term", "df", (F.col("df") / F.lit(float(n_docs))).alias("doc_share")
    )


def case_variants(cased_counts: DataFrame) -> DataFrame:
    """Folded terms written in two or more case forms, forms by total descending."""
    totals = cased_counts.groupBy("term").agg(F.sum("n").alias("total"))
    keyed = totals.select(fold_case(F.col("term")).alias("folded"), F.struct(
        (-F.col("total")).alias("neg"), F.col("term").alias("form"), F.col("total").alias("total")
    ).alias("e"))
    grouped = keyed.groupBy("folded").agg(F.sort_array(F.collect_list("e")).alias("es"))
    return grouped.where(F.size("es") >= 2).select(
        F.col("folded").alias("term"),
        F.transform("es", lambda e: e["form"]).alias("forms"),
        F.transform("es", lambda e: e["total"]).alias("totals"),
    )


def punctuation_terms(vocabulary: DataFrame) -> DataFrame:
    """Vocabulary terms without any letter, digit or underscore."""
    return vocabulary.where(~has_word_char(F.col("term"))).select(
        "term", F.length("term").cast("int").alias("n_chars"), "df", "cf"
    )


def hapax_terms(folded_counts: DataFrame) -> DataFrame:
    """Per document: folded terms occurring once in the whole corpus, and the smallest."""
    # A term that occurs once has one document, so the least is that one.
    once = folded_counts.groupBy("term").agg(F.sum("n").alias("cf"), F.min("doc_id").alias("doc_id")).where("cf = 1")
    return once.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hapax"), F.min("term").alias("example"))


def duplicate_base_names(files: DataFrame) -> DataFrame:
    """Base names shared by several current visible files, with their paths."""
    return (
        files.groupBy("base_name")
        .agg(F.count(F.lit(1)).alias("n_files"), F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("n_files") >= 2)
    )


def directory_of(path: Column) -> Column:
    """The path up to, not including, its last '/'."""
    return F.regexp_extract(path, r"^(.*)/[^/]*$", 1)


def term_cooccurrence(folded_counts: DataFrame, min_docs: int = 50) -> DataFrame:
    """Pairs of folded terms held together by at least ``min_docs`` documents.

    Only terms with ``df >= min_docs`` can qualify, so others are dropped first,
    and the rest are numbered in code point order.  The counts are the product
    of the term x document incidence matrix with its transpose.
    """
    folded_counts = written(folded_counts, "counts")
    frequent = document_frequency(folded_counts, "n").where(F.col("df") >= min_docs)
    ids = written(with_position(frequent, [F.col("term").asc()], "tid"), "frequent-terms")
    docs = written(with_position(folded_counts.select("doc_id").distinct(), [F.col("doc_id").asc()], "number"), "documents")
    held = folded_counts.join(ids, "term").join(docs, "doc_id").select(
        (F.col("tid") - 1).alias("row"), (F.col("number") - 1).alias("column"), F.lit(1.0).alias("value")
    )
    together = row_products(held, ids.count(), max(min_docs, 1), TERM_TILE, DOC_BLOCK)
    da = ids.select((F.col("tid") - 1).alias("a"), F.col("term").alias("term_a"), F.col("df").alias("df_a"))
    db = ids.select((F.col("tid") - 1).alias("b"), F.col("term").alias("term_b"), F.col("df").alias("df_b"))
    n_docs = F.col("product").cast("bigint")
    return together.join(da, "a").join(db, "b").select(
        "term_a", "term_b", n_docs.alias("n_docs"), (n_docs / (F.col("df_a") + F.col("df_b") - n_docs)).alias("jaccard")
    )


def corpus_profile(source_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Per directory: listed rows, current, hidden and empty files, lines and tokens."""
    listed = source_files.groupBy(directory_of(F.col("path")).alias("directory")).agg(
        F.count(F.lit(1)).alias("n_listed")
    )
    current = resolve_file_versions(source_files)
    has_lines = file_lines.select("file_id").distinct().withColumn("has_lines", F.lit(True))
    files = current.join(has_lines, "file_id", "left").select(
        directory_of(F.col("path")).alias("directory"), "path", "hidden", "has_lines"
    )
    per_files = files.groupBy("directory").agg(
        F.count(F.lit(1)).alias("n_current"),
        F.count_if(F.col("hidden")).alias("n_hidden"),
        F.count_if(~F.col("hidden") & F.col("has_lines").isNull()).alias("n_empty"),
    )
    lines = read_corpus(source_files, file_lines)
    per_lines = lines.groupBy(directory_of(F.col("path")).alias("directory")).agg(F.count(F.lit(1)).alias("n_lines"))
    tokens = tokenize_lines(lines).groupBy(directory_of(F.col("path")).alias("directory")).agg(
        F.count(F.lit(1)).alias("n_tokens")
    )
    zero = F.lit(0).cast("bigint")
    out = listed.join(per_files, "directory", "left").join(per_lines, "directory", "left").join(
        tokens, "directory", "left"
    )
    return out.select(
        "directory",
        "n_listed",
        F.coalesce("n_current", zero).alias("n_current"),
        F.coalesce("n_hidden", zero).alias("n_hidden"),
        F.coalesce("n_empty", zero).alias("n_empty"),
        F.coalesce("n_lines", zero).alias("n_lines"),
        F.coalesce("n_tokens", zero).alias("n_tokens"),
    )
