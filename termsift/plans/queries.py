"""Named queries over a data folder: each takes ``(spark, folder)`` and returns a DataFrame.

The folder holds one Parquet table per name (``source_files``, ``file_lines``,
``stored_records``, ``search_requests``, ``judgments``, ``documents``).
Doubles in the returned frames are rounded to six places, after all sums, so
results compare across engines whose logarithms differ in the last bit; the
operators themselves never round.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from termsift.functions.text import fold_case
from termsift.operators import analysis as an
from termsift.operators import approximate as ap
from termsift.operators import boolean as bo
from termsift.operators import bursts as bu
from termsift.operators import completion as cp
from termsift.operators import feedback as fb
from termsift.operators import index as ix
from termsift.operators import relevance as rl
from termsift.operators import requests as rq
from termsift.operators import spelling as sp
from termsift.operators.ranking import score_order, top_k, top_k_within, with_position
from termsift.operators.search import match_terms as match_postings
from termsift.operators.search import folded_pieces, rank, search
from termsift.operators.tokens import tokenize_documents
from termsift.operators.tokens import tokenize_lines as split_lines
from termsift.plans import history as hist
from termsift.plans import jobs
from termsift.plans.tables import table
from termsift.session import new_output_dir, written
from termsift.sources import corpus as src
from termsift.sources import records as rec

# Search terms used by the file-corpus queries: a repeat, a comma-joined pair,
# an accented term and mixed case.
CORPUS_TERMS = ["Tamove", "elmï", "renta,pra", "tamove"]
# The flagship query's terms: an accent, and a repeated term counted twice.
FLAGSHIP_TERMS = ["the", "für", "avec", "avec"]
# Search terms of the results page: two terms, one of them given twice.
SNIPPET_TERMS = ["Sto", "dra", "sto"]
TOP_K = 10
# Where results are compared between runs or shown to people, scores equal to nine decimals rank as ties.
TIE_PLACES = 9


def report(df: DataFrame, places: int = 6) -> DataFrame:
    """``df`` with every double column rounded to ``places`` decimals."""
    cols = [
        F.round(F.col(f.name), places).alias(f.name) if isinstance(f.dataType, DoubleType) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*cols)


def _files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "source_files"), table(spark, folder, "file_lines")


def _documents_index(spark: SparkSession, folder: str, terms=None) -> DataFrame:
    """The documents table's index; with ``terms`` only the postings of those terms.

    A term's df depends on its own postings only and N is counted over all
    documents, so restricting the counts to the searched terms before weighting
    gives the same weights for them while the rest of the vocabulary is never
    weighed.
    """
    docs = table(spark, folder, "documents")
    n_docs = docs.select("doc_id").distinct().count()
    counts = ix.doc_word_count(tokenize_documents(docs, lowercase=True))
    if terms is not None:
        counts = counts.where(F.col("term").isin(folded_pieces(spark, terms)))
    return ix.tfidf_from_counts(counts, n_docs)


def _corpus_index(spark: SparkSession, folder: str, terms=None, split: bool = True) -> DataFrame:
    """The file corpus's index; with ``terms`` only the postings of those terms."""
    sf, fl = _files(spark, folder)
    counts = jobs.word_counts(sf, fl, lowercase=True)
    if terms is not None:
        counts = counts.where(F.col("term").isin(folded_pieces(spark, terms, split)))
    return ix.tfidf_from_counts(counts, src.n_files_of(sf))


# ---- documents table ---------------------------------------------------------


def tfidf_documents_table(spark: SparkSession, folder: str) -> DataFrame:
    """TF-IDF index of the documents table, keyed by its own doc_id."""
    return report(_documents_index(spark, folder))


def ranked_search_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents table ranked for: the, für, avec, avec."""
    return report(rank(search(_documents_index(spark, folder, FLAGSHIP_TERMS), FLAGSHIP_TERMS)))


def ranked_search_documents_k(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The flagship search's best ``k`` documents of each language."""
    scores = search(_documents_index(spark, folder, FLAGSHIP_TERMS), FLAGSHIP_TERMS)
    langs = table(spark, folder, "documents").groupBy("doc_id").agg(F.min("lang").alias("lang"))
    best = top_k_within(scores.join(langs, "doc_id"), ["lang"], score_order(tie_places=TIE_PLACES), k)
    return report(best.select("lang", "position", "doc_id", "score"))


def search_documents_table(spark: SparkSession, folder: str, terms=None) -> DataFrame:
    """The documents table ranked for any term list."""
    terms = terms or ["Avec", "der,und", "the"]
    return report(rank(search(_documents_index(spark, folder, terms), terms)))


def doc_word_count_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Case-sensitive term counts per row of the documents table."""
    return ix.doc_word_count(tokenize_documents(table(spark, folder, "documents")))


def document_lengths_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """How long documents are in each language, in tokens and in words."""
    return an.lengths_by_language(table(spark, folder, "documents"))


# ---- file corpus -------------------------------------------------------------


def read_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the current visible files."""
    return src.read_corpus(*_files(spark, folder))


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per token of the corpus lines."""
    return split_lines(src.read_corpus(*_files(spark, folder)))


def fold_case_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Corpus tokens, lower-cased after splitting."""
    return jobs.corpus_tokens(*_files(spark, folder), lowercase=True)


def folded_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased term counts per document."""
    return jobs.word_counts(*_files(spark, folder), lowercase=True)


def doc_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the counting job into a new folder and read its output."""
    out = jobs.doc_word_count_job(*_files(spark, folder), new_output_dir(spark, "counts"))
    return spark.read.parquet(out)


def term_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the term-frequency job into a new folder and read its output."""
    out = jobs.term_frequency_job(*_files(spark, folder), new_output_dir(spark, "tf"))
    return report(spark.read.parquet(out))


def tfidf_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the indexing job into a new folder and read the stored index."""
    out = jobs.tfidf_index_job(*_files(spark, folder), new_output_dir(spark, "index"))
    return report(spark.read.parquet(out))


def ranked_search_job(spark: SparkSession, folder: str, terms=None) -> DataFrame:
    """Index, search and rank the file corpus; read back the stored ranking."""
    paths = jobs.ranked_search_job(
        spark, *_files(spark, folder), terms or CORPUS_TERMS, new_output_dir(spark, "ranked")
    )
    return report(spark.read.parquet(paths["ranking"]))


def search_result_snippets(spark: SparkSession, folder: str, terms=None) -> DataFrame:
    """Every document that a search of the file corpus finds, with its rank and the line that matches best."""
    out = jobs.snippets_job(*_files(spark, folder), terms or SNIPPET_TERMS, new_output_dir(spark, "snippets"), TIE_PLACES)
    return report(spark.read.parquet(out))


def corpus_size(spark: SparkSession, folder: str) -> DataFrame:
    """Current visible files and distinct document names."""
    return src.corpus_size(table(spark, folder, "source_files"))


def resolve_file_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Current version of every listed path."""
    return src.resolve_file_versions(table(spark, folder, "source_files"))


def document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Documents holding each lower-cased term."""
    return ix.document_frequency(jobs.word_counts(*_files(spark, folder), lowercase=True))


def inverse_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """idf of every lower-cased term."""
    sf, fl = _files(spark, folder)
    dfreq = ix.document_frequency(jobs.word_counts(sf, fl, lowercase=True))
    return report(ix.inverse_document_frequency(dfreq, src.n_files_of(sf)))


def posting_lists(spark: SparkSession, folder: str) -> DataFrame:
    """One sorted (doc_id, tf) list per lower-cased term."""
    lists = ix.posting_lists(jobs.word_counts(*_files(spark, folder), lowercase=True))
    return lists.select(
        "term",
        F.transform("postings", lambda p: F.struct(p["doc_id"].alias("doc_id"), F.round(p["tf"], 6).alias("tf"))).alias(
            "postings"
        ),
    )


def vocabulary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """df, cf, idf and case forms of every lower-cased term."""
    return report(_vocabulary(*_files(spark, folder)))


def _vocabulary(source_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Vocabulary statistics; the corpus is tokenized once, and folded counts are sums of cased ones."""
    cased = written(jobs.word_counts(source_files, file_lines), "counts")
    folded = cased.groupBy(fold_case(F.col("term")).alias("term"), "doc_id").agg(F.sum("n").alias("n"))
    return ix.vocabulary_stats(folded, cased, src.n_files_of(source_files))


def match_terms(spark: SparkSession, folder: str, terms=None) -> DataFrame:
    """Index postings per occurrence of each query piece."""
    terms = terms or CORPUS_TERMS
    return report(match_postings(_corpus_index(spark, folder, terms), terms))


def search_index(spark: SparkSession, folder: str, terms=None) -> DataFrame:
    """Summed matched weights per document of the freshly built index."""
    terms = terms or CORPUS_TERMS
    return report(search(_corpus_index(spark, folder, terms), terms))


def top_k_search(spark: SparkSession, folder: str, terms=None, k: int = TOP_K) -> DataFrame:
    """The best k documents of a ranked search."""
    terms = terms or CORPUS_TERMS
    scores = search(_corpus_index(spark, folder, terms), terms)
    return report(top_k(scores, score_order(), k).select("position", "doc_id", "score"))


def term_postings_lookup(spark: SparkSession, folder: str, term: str = "Tamove") -> DataFrame:
    """Every document holding one term, strongest first."""
    index = _corpus_index(spark, folder, [term], split=False)
    folded = spark.range(1).select(fold_case(F.lit(term)).alias("t")).first()["t"]
    hits = index.where(F.col("term") == folded).select("doc_id", "tfidf")
    return report(with_position(hits, score_order("tfidf")).select("position", "doc_id", "tfidf"))


SUBJECT_TERMS = ["Sto", "bre", "dra"]


def boolean_search(spark: SparkSession, folder: str, query: str = "(Sto OR bre) AND NOT dra") -> DataFrame:
    """Documents for which a search with AND, OR, NOT and brackets is true."""
    sf, fl = _files(spark, folder)
    return report(bo.boolean_search(_corpus_index(spark, folder, [t for t, _ in bo.terms_of(bo.parse_search(query))], split=False), _names(sf), query))


def search_as_of(spark: SparkSession, folder: str, terms=None, times=None) -> DataFrame:
    """The ranked results of a search as they stood at past times, by default after every day with arrivals."""
    sf, fl = _files(spark, folder)
    out = new_output_dir(spark, "search-as-of")
    return report(spark.read.parquet(hist.search_as_of_job(sf, fl, terms or SNIPPET_TERMS, times or hist.day_ends(sf), out)))


def file_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each new version of a file adds and removes."""
    return spark.read.parquet(hist.version_changes_job(*_files(spark, folder), new_output_dir(spark, "version-changes")))


def complete_search_words(spark: SparkSession, folder: str, k: int = TOP_K) -> DataFrame:
    """The most widespread words of the corpus for every beginning."""
    return cp.complete_words(ix.document_frequency(jobs.word_counts(*_files(spark, folder), lowercase=True)), k)


# ---- stored runs ---------------------------------------------------------------

# Search terms used against stored index runs.
STORED_TERMS = ["Tamove", "elmï,pra", "renta", "tamove"]


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "stored_records")


def runs_of_kind(records: DataFrame, *kinds: str) -> list[int]:
    """Stored run ids of the given kinds, ascending (one small row per run)."""
    runs = records.where(F.col("kind").isin(list(kinds))).select("run_id").distinct().orderBy("run_id")
    return [r.run_id for r in runs.collect()]


def read_postings(spark: SparkSession, folder: str) -> DataFrame:
    """Typed postings of all stored index, counts and tf runs."""
    return rec.read_postings(_records(spark, folder))


def read_staged_tf(spark: SparkSession, folder: str) -> DataFrame:
    """Typed staged term frequencies of all staged runs."""
    return rec.read_staged_tf(_records(spark, folder))


def read_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Typed scores and rankings, with an ok flag per line."""
    return rec.read_scores(_records(spark, folder))


def validate_stored_records(spark: SparkSession, folder: str) -> DataFrame:
    """Stored lines that fail their layout, with a reason; written to a quarantine table."""
    out = new_output_dir(spark, "quarantine")
    rec.validate_stored_records(_records(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


# ---- search log and judgments --------------------------------------------------


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "search_requests")


def batch_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Answer every logged search; store the results and report unanswerable requests."""
    requests, records = _requests(spark, folder), _records(spark, folder)
    paths = jobs.batch_search_job(requests, records, new_output_dir(spark, "batch"))
    return report(spark.read.parquet(paths["results"]))


def zero_result_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Searches without results, with the reason."""
    return rq.zero_result_requests(_requests(spark, folder), _records(spark, folder))


def search_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's search sessions and how often a search was rephrased in them."""
    return rq.search_sessions(_requests(spark, folder))


def replay_searches_on_new_index(spark: SparkSession, folder: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """Replay the logged searches on two index runs, by default the first and the last, and store what changes."""
    records = _records(spark, folder)
    runs = runs_of_kind(records, "index")
    out = jobs.replay_job(_requests(spark, folder), records, runs[0] if a is None else a, runs[-1] if b is None else b, new_output_dir(spark, "replay"))
    return spark.read.parquet(out)


def suggest_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """A term to offer for each logged search word that its index run doesn't hold."""
    return sp.suggest_spellings(_requests(spark, folder), _records(spark, folder))


def query_term_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Folded search terms by occurrences, requests and users."""
    return rq.query_term_popularity(_requests(spark, folder))


def frequent_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Searches grouped by their bag of folded terms."""
    return rq.frequent_queries(_requests(spark, folder))


def bursty_search_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a search term is suddenly popular."""
    return report(bu.bursty_terms(_requests(spark, folder)))


def requests_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Searches per event-time hour."""
    return rq.requests_per_hour(_requests(spark, folder))


def user_search_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Searching summary per known user."""
    return rq.user_search_activity(_requests(spark, folder))


# ---- corpus analysis -----------------------------------------------------------

SIMILARITY_THRESHOLD = 0.8
MORE_LIKE_THIS_K = 20
COOCCURRENCE_MIN_DOCS = 50
STOP_SHARE = 0.5


def _names(source_files: DataFrame) -> DataFrame:
    return src.current_files(source_files).select(F.col("base_name").alias("doc_id"), "path")


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines, tokens and distinct folded terms per document."""
    sf, fl = _files(spark, folder)
    return an.document_lengths(_names(sf), src.read_corpus(sf, fl), jobs.word_counts(sf, fl, lowercase=True))


def top_terms_per_document(spark: SparkSession, folder: str) -> DataFrame:
    """Ten terms of greatest weight per document."""
    return report(an.top_terms(jobs.tfidf_index(*_files(spark, folder)), 10))


def document_vector_norms(spark: SparkSession, folder: str) -> DataFrame:
    """Euclidean length of each document's weight vector."""
    return report(an.vector_norms(jobs.tfidf_index(*_files(spark, folder))))


def similar_documents(spark: SparkSession, folder: str, threshold: float = SIMILARITY_THRESHOLD) -> DataFrame:
    """Document pairs with cosine of at least the threshold."""
    return report(an.similar_documents(jobs.tfidf_index(*_files(spark, folder)), threshold))


def more_like_this(spark: SparkSession, folder: str, doc: str | None = None, k: int = MORE_LIKE_THIS_K) -> DataFrame:
    """Documents most like a given one (by default the first document name)."""
    sf, fl = _files(spark, folder)
    index = jobs.tfidf_index(sf, fl)
    if doc is None:
        doc = _names(sf).agg(F.min("doc_id")).first()[0]
    return report(an.more_like_this(index, doc, k, TIE_PLACES))


def duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with identical folded term counts."""
    sf, fl = _files(spark, folder)
    return an.duplicate_documents(jobs.word_counts(sf, fl, lowercase=True), _names(sf))


def stop_term_candidates(spark: SparkSession, folder: str, share: float = STOP_SHARE) -> DataFrame:
    """Folded terms present in at least half of the documents."""
    sf, fl = _files(spark, folder)
    n_docs = src.corpus_size(sf).first()["n_docs"]
    dfreq = ix.document_frequency(jobs.word_counts(sf, fl, lowercase=True))
    return report(an.stop_term_candidates(dfreq, n_docs, share))


def case_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Folded terms seen in several case forms."""
    return an.case_variants(jobs.word_counts(*_files(spark, folder)))


def punctuation_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Indexed terms made of punctuation and whitespace only."""
    return an.punctuation_terms(_vocabulary(*_files(spark, folder)))


def hapax_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the folded terms found once in the whole corpus."""
    return an.hapax_terms(jobs.word_counts(*_files(spark, folder), lowercase=True))


def duplicate_base_names(spark: SparkSession, folder: str) -> DataFrame:
    """Base names shared by several current visible files."""
    return an.duplicate_base_names(src.current_files(table(spark, folder, "source_files")))


def corpus_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Files, versions, hidden and empty files, lines and tokens per directory."""
    return an.corpus_profile(*_files(spark, folder))


def term_cooccurrence(spark: SparkSession, folder: str, min_docs: int = COOCCURRENCE_MIN_DOCS) -> DataFrame:
    """Pairs of folded terms held together by many documents."""
    return report(an.term_cooccurrence(jobs.word_counts(*_files(spark, folder), lowercase=True), min_docs))


# ---- text export ---------------------------------------------------------------


# ---- approximate statistics ----------------------------------------------------


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct folded and cased terms."""
    return ap.vocabulary_size(jobs.corpus_tokens(*_files(spark, folder)).select("term"))


def approx_heavy_terms(spark: SparkSession, folder: str) -> DataFrame:
    """Folded terms in at least one percent of documents, with estimated df."""
    sf, fl = _files(spark, folder)
    n_docs = src.corpus_size(sf).first()["n_docs"]
    return ap.heavy_terms(jobs.word_counts(sf, fl, lowercase=True), n_docs)


def approx_document_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median, 90th and 99th percentile of document length in tokens."""
    sf, fl = _files(spark, folder)
    lengths = an.document_lengths(_names(sf), src.read_corpus(sf, fl), jobs.word_counts(sf, fl, lowercase=True))
    return ap.length_quantiles(lengths)


def approx_top_query_terms(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred most frequent folded search terms with approximate counts."""
    pieces = rq.request_pieces(rq.distinct_requests(_requests(spark, folder))).select("term")
    return ap.top_items(pieces, "term", 100)


def approx_similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate pairs (cosine at least 0.9), found by comparing shortened vectors first."""
    return report(an.similar_documents(jobs.tfidf_index(*_files(spark, folder)), 0.9))


# ---- streaming -----------------------------------------------------------------


# ---- feedback, clustering, learned relevance -------------------------------------


def query_expansion_feedback(spark: SparkSession, folder: str, terms=None) -> DataFrame:
    """The file corpus ranked after two rounds of pseudo-relevance feedback."""
    index = written(jobs.tfidf_index(*_files(spark, folder)), "weights")
    return report(fb.expand_and_search(index, terms or CORPUS_TERMS, rounds=2, docs=10, terms=5, tie_places=TIE_PLACES))


def relevance_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted relevance grade of every retrieved or judged (request, document) pair."""
    return report(
        rl.relevance_model(_requests(spark, folder), _records(spark, folder), table(spark, folder, "judgments"), TIE_PLACES)
    )
