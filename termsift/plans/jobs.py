"""Whole jobs: read the corpus, compute, and store the result in a new folder.

Each job is one Spark plan from input tables to output files; no intermediate
folder is handed from one job to the next.  Outputs are Parquet tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.functions.text import fold_case
from termsift.operators.index import doc_word_count, term_frequency, tfidf_from_counts
from termsift.operators.requests import batch_search, compare_answers, zero_result_requests
from termsift.operators.search import query_pieces, rank, search
from termsift.operators.snippets import search_snippets
from termsift.operators.tokens import tokenize_lines
from termsift.session import write_attempt, written
from termsift.sources.corpus import count_input_files, line_shares, lines_of_shares, n_files_of, read_corpus, read_text_files


def corpus_tokens(source_files: DataFrame, file_lines: DataFrame, lowercase: bool = False) -> DataFrame:
    """Tokens of the current visible files: ``doc_id, path, byte_offset, piece, pos, term``."""
    tokens = tokenize_lines(read_corpus(source_files, file_lines))
    if lowercase:
        tokens = tokens.withColumn("term", fold_case(tokens["term"]))
    return tokens


def word_counts(source_files: DataFrame, file_lines: DataFrame, lowercase: bool = False) -> DataFrame:
    """``term, doc_id, n`` over the corpus; case-sensitive unless ``lowercase``.

    The tokens of a document that is one file of usual size are counted where its
    lines were put together; only counts of documents in several shares are
    shuffled to be added up.
    """
    shares = written(line_shares(source_files, file_lines), "line-shares")
    of_doc = shares.groupBy("doc_id").agg((F.count(F.lit(1)) == 1).alias("whole"))
    shares = written(shares.join(of_doc, "doc_id"), "line-shares")

    def counted(some: DataFrame) -> DataFrame:
        tokens = tokenize_lines(lines_of_shares(some, file_lines).select("file_id", "share", "doc_id", "text"))
        if lowercase:
            tokens = tokens.withColumn("term", fold_case(tokens["term"]))
        return tokens.groupBy("file_id", "share", "term", "doc_id").agg(F.count(F.lit(1)).alias("n"))

    whole = counted(shares.where("whole")).select("term", "doc_id", "n")
    return whole.unionByName(counted(shares.where("NOT whole")).groupBy("term", "doc_id").agg(F.sum("n").alias("n")))


def tfidf_index(source_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """``term, doc_id, tfidf`` with folded terms, N = current visible files."""
    n_docs = n_files_of(source_files)
    return tfidf_from_counts(word_counts(source_files, file_lines, lowercase=True), n_docs)


def doc_word_count_job(source_files: DataFrame, file_lines: DataFrame, output: str) -> str:
    """Store case-sensitive counts ``term, doc_id, n``; fails if ``output`` exists."""
    word_counts(source_files, file_lines).write.mode("errorifexists").parquet(output)
    return output


def term_frequency_job(source_files: DataFrame, file_lines: DataFrame, output: str) -> str:
    """Store ``term, doc_id, tf`` with ``tf = 1 + log10(n)``; fails if ``output`` exists."""
    term_frequency(word_counts(source_files, file_lines)).write.mode("errorifexists").parquet(output)
    return output


def tfidf_index_job(source_files: DataFrame, file_lines: DataFrame, output: str) -> str:
    """Store the TF-IDF index below ``output``; returns the folder written.

    Each run writes a new attempt folder and readers take the newest one
    (``read_latest``), so a rerun after a stop replaces the stopped run's
    output, never adds to it, and nothing is deleted.

    Each part file is sorted by term, so its row groups cover narrow term
    ranges and a later search skips those that cannot match.  The sort stays
    within partitions: a global range sort would first sample the whole plan.
    """
    index = tfidf_index(source_files, file_lines)
    return write_attempt(index.sortWithinPartitions("term", "doc_id"), output)


def search_job(index: DataFrame, terms: Sequence[str], output: str) -> str:
    """Store ``doc_id, score`` for ``terms`` against ``index``; rejects no terms."""
    query_pieces(terms)
    search(index, terms).write.mode("errorifexists").parquet(output)
    return output


def rank_job(scores: DataFrame, output: str, tie_places: int | None = None) -> str:
    """Store ``position, doc_id, score`` in rank order."""
    rank(scores, tie_places).write.mode("errorifexists").parquet(output)
    return output


def ranked_search_job(
    spark: SparkSession,
    source_files: DataFrame,
    file_lines: DataFrame,
    terms: Sequence[str],
    output: str,
    tie_places: int | None = None,
) -> dict[str, str]:
    """Build and store the index, search it, store the scores and the ranking."""
    query_pieces(terms)
    index_path = tfidf_index_job(source_files, file_lines, output + "/index")
    scores_path = search_job(spark.read.parquet(index_path), terms, output + "/scores")
    ranking_path = rank_job(spark.read.parquet(scores_path), output + "/ranking", tie_places)
    return {"index": index_path, "scores": scores_path, "ranking": ranking_path}


def batch_search_job(requests: DataFrame, records: DataFrame, output: str, tie_places: int | None = None) -> dict[str, str]:
    """Answer every logged search against the stored run it names.

    Writes ``results`` (each request's ranking cut at its limit) and
    ``unanswered`` (requests without usable terms, index or match), each as a
    new attempt folder; readers take the newest attempt, so a rerun after a
    stop replaces the stopped run's output and never answers a request twice.
    """
    results = write_attempt(batch_search(requests, records, tie_places), output + "/results")
    stored = requests.sparkSession.read.parquet(results)
    unanswered = write_attempt(zero_result_requests(requests, records, stored), output + "/unanswered")
    return {"results": results, "unanswered": unanswered}


def replay_job(requests: DataFrame, records: DataFrame, a: int, b: int, output: str) -> str:
    """Before run ``b`` replaces run ``a``: store how the logged queries' first results change; fails if ``output`` exists."""
    compare_answers(requests, records, a, b).write.mode("errorifexists").parquet(output)
    return output


def snippets_job(
    source_files: DataFrame, file_lines: DataFrame, terms: Sequence[str], output: str, tie_places: int | None = None
) -> str:
    """Search the corpus and store each match with its rank and best line; fails if ``output`` exists."""
    lines = read_corpus(source_files, file_lines)
    search_snippets(lines, n_files_of(source_files), terms, tie_places).write.mode("errorifexists").parquet(output)
    return output


def text_file_counts(spark: SparkSession, paths, lowercase: bool = False) -> DataFrame:
    """``term, doc_id, n`` over real text files (comma-separated paths, folders or globs)."""
    lines = read_text_files(spark, paths)
    tokens = tokenize_lines(lines)
    if lowercase:
        tokens = tokens.withColumn("term", fold_case(tokens["term"]))
    return doc_word_count(tokens.select("term", "doc_id"))


def count_text_files(spark: SparkSession, paths, output: str) -> str:
    """Store case-sensitive counts of real text files; fails if ``output`` exists."""
    text_file_counts(spark, paths).write.mode("errorifexists").parquet(output)
    return output


def tfidf_text_files(spark: SparkSession, paths, output: str) -> str:
    """Store the TF-IDF index of real text files below ``output``; returns the folder written.

    N counts every input file, empty ones too.  Like ``tfidf_index_job`` each
    run writes a new attempt folder.
    """
    n_docs = count_input_files(spark, paths)
    index = tfidf_from_counts(text_file_counts(spark, paths, lowercase=True), n_docs)
    return write_attempt(index.sortWithinPartitions("term", "doc_id"), output)


def term_frequency_text_files(spark: SparkSession, paths, output: str) -> str:
    """Store case-sensitive ``tf = 1 + log10(n)`` of real text files; fails if ``output`` exists."""
    term_frequency(text_file_counts(spark, paths)).write.mode("errorifexists").parquet(output)
    return output
