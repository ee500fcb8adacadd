"""The search log: answering logged searches and describing how the log is used."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.functions.text import fold_case
from termsift.operators.index import salted_join
from termsift.operators.search import ordered_sum
from termsift.operators.ranking import position_within, running_sums_within, score_order, top_k_within, with_previous_within
from termsift.session import written
from termsift.sources import records as rec

HOUR_MICROS = 3_600_000_000
SESSION_GAP_MICROS = HOUR_MICROS // 2
# Postings of a run, and terms asked of it, that meet in one group when only first results are wanted.
POSTINGS_AT_ONCE = 250_000
ASKED_AT_ONCE = 50_000


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: client retries repeat whole rows."""
    return requests.dropDuplicates(["request_id"])


def request_pieces(requests: DataFrame) -> DataFrame:
    """``request_id, run_id, user_id, occurrence, piece, term``: one row per piece.

    Each argument is split at commas; empty pieces are dropped; pieces are not
    trimmed.  ``term`` is the lower-cased piece.
    """
    args = requests.select("request_id", "run_id", "user_id", F.posexplode("args").alias("arg_pos", "arg"))
    pieces = args.select(
        "request_id", "run_id", "user_id", "arg_pos", F.posexplode(F.split("arg", ",", -1)).alias("piece_pos", "piece")
    ).where(F.col("piece") != "")
    return pieces.select(
        "request_id",
        "run_id",
        "user_id",
        F.struct("arg_pos", "piece_pos").alias("occurrence"),
        "piece",
        fold_case(F.col("piece")).alias("term"),
    )


def index_postings(records: DataFrame) -> DataFrame:
    """``run_id, term, doc_id, tfidf`` of all stored index runs, terms folded."""
    postings = rec.read_postings(records, ("index",))
    return postings.select("run_id", fold_case(F.col("term")).alias("term"), "doc_id", F.col("value").alias("tfidf"))


def asked_postings(records: DataFrame, pieces: DataFrame) -> DataFrame:
    """The ``index_postings`` whose run and term are among ``pieces``."""
    # Not broadcast: the terms asked grow with the log.
    asked = pieces.select("run_id", "term").distinct().hint("merge")
    return written(index_postings(records).join(asked, ["run_id", "term"], "left_semi"), "asked-postings")


def request_scores(requests: DataFrame, records: DataFrame) -> DataFrame:
    """``request_id, doc_id, score`` for every logged search against its run.

    Piece occurrences join the postings of their run on the folded term; a
    piece given twice adds its weights twice.  The weights per (request,
    document) are added where a request's rows are together, so ranking them
    needs no further shuffle.
    """
    pieces = request_pieces(distinct_requests(requests)).select("request_id", "run_id", "term")
    # A common term of a shared run holds many postings and many requests ask
    # for it; salting spreads that one key over many join tasks.
    matched = salted_join(asked_postings(records, pieces), pieces, ["run_id", "term"], "doc_id")
    matched = matched.select("request_id", "doc_id", "tfidf").repartition("request_id")
    return matched.groupBy("request_id", "doc_id").agg(ordered_sum("tfidf").alias("score"))


def _first_of_block(postings: pa.Table, asked: pa.Table, k: int, near: float) -> pa.Table:
    """What may be among each request's first ``k`` results, from some documents of its run.

    Scores less than ``near`` apart may rank as ties, so those near the ``k``th are returned
    too; of equal scores only the first ``k`` documents can count.
    """
    terms, docs = (postings[c].combine_chunks().dictionary_encode() for c in ("term", "doc_id"))
    # Documents are numbered in the order that breaks ties.
    names = docs.dictionary.take(by_name := pc.array_sort_indices(docs.dictionary))
    number = np.empty(len(names), np.int64)
    number[by_name.to_numpy()] = np.arange(len(names))
    term, doc, weight = terms.indices.to_numpy(), number[docs.indices.to_numpy()], postings["tfidf"].to_numpy()
    by_term = np.argsort(term, kind="stable")
    doc, weight = doc[by_term], weight[by_term]
    ends = np.searchsorted(term[by_term], np.arange(len(terms.dictionary) + 1))

    asked = asked.append_column("held", pc.index_in(asked["term"], value_set=terms.dictionary))
    asked = asked.filter(pc.is_valid(asked["held"])).sort_by("request_id")
    request, held = asked["request_id"].to_numpy(), asked["held"].to_numpy()
    out: list[tuple] = []
    for of_request in np.split(np.arange(len(request)), np.flatnonzero(np.diff(request)) + 1) if len(request) else []:
        rows = np.concatenate([np.arange(ends[t], ends[t + 1]) for t in held[of_request]])
        # A document's weights are added in ascending order, so that equal weights have equal sums.
        rows = rows[np.lexsort((weight[rows], doc[rows]))]
        starts = np.diff(doc[rows], prepend=-1) != 0
        score, found = np.bincount(np.cumsum(starts) - 1, weights=weight[rows]), doc[rows][starts]
        best = np.lexsort((found, -score, ~np.isnan(score)))
        score, found = score[best], found[best]
        if len(score) > k:
            at = np.arange(len(score))
            first_equal = np.maximum.accumulate(np.where(np.append(True, score[1:] != score[:-1]), at, 0))
            kept = (at - first_equal < k) & ~(score < score[k - 1] - near)
            score, found = score[kept], found[kept]
        out.append((np.full(len(score), request[of_request[0]]), found, score))
    requests, found, scores = (np.concatenate(c) for c in zip(*out)) if out else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    run = pa.array(np.full(len(scores), postings["run_id"][0].as_py() if len(scores) else 0, np.int64))
    return pa.table({"request_id": requests, "run_id": run, "doc_id": names.take(pa.array(found)), "score": scores})


def first_results_of(
    pieces: DataFrame,
    records: DataFrame,
    k: int,
    tie_places: int | None = None,
    postings_at_once: int = POSTINGS_AT_ONCE,
    asked_at_once: int = ASKED_AT_ONCE,
) -> DataFrame:
    """``request_id, run_id, doc_id, score, position``: the first ``k`` results of each request in the runs it asks.

    ``pieces`` is ``request_id, run_id, term``.  A frequent term asked by many requests matches far more
    documents than are wanted.  So a run's documents and its requests are dealt into blocks, each
    pair of blocks is searched where it meets, and only what may be among the first results leaves it.
    """
    pieces = written(pieces.select("request_id", "run_id", "term"), "asked-terms")
    postings = asked_postings(records, pieces)

    def dealt(rows: DataFrame, at_once: int, name: str) -> DataFrame:
        return rows.groupBy("run_id").agg(F.ceil(F.count(F.lit(1)) / at_once).cast("int").alias(name))

    runs = F.broadcast(written(dealt(postings, postings_at_once, "blocks").join(dealt(pieces, asked_at_once, "shares"), "run_id"), "asked-runs"))

    def one(column: str, n: str):
        return F.pmod(F.xxhash64(column), F.col(n)).cast("int")

    def every(n: str):
        return F.explode(F.sequence(F.lit(0), F.col(n) - 1))

    keys = ["run_id", "block", "share"]
    held = postings.join(runs, "run_id").select("run_id", one("doc_id", "blocks").alias("block"), every("shares").alias("share"), "term", "doc_id", "tfidf")
    asked = pieces.join(runs, "run_id").select("run_id", every("blocks").alias("block"), one("request_id", "shares").alias("share"), "request_id", "term")
    near = 0.0 if tie_places is None else 2 * 10.0**-tie_places
    found = held.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(
        lambda some, terms: _first_of_block(some, terms, k, near), "request_id bigint, run_id bigint, doc_id string, score double"
    )
    return top_k_within(found, ["request_id", "run_id"], score_order(tie_places=tie_places), k)


def batch_search(requests: DataFrame, records: DataFrame, tie_places: int | None = None, use_limit: bool = True) -> DataFrame:
    """``request_id, doc_id, score, position``: each request's ranking cut at its limit.

    One task ranks a request, which has at most a result for each document of its
    run; Spark sorts them on disk if they don't fit in memory.
    """
    reqs = distinct_requests(requests).select("request_id", "limit_k")
    scores = request_scores(requests, records)
    ranked = position_within(scores, ["request_id"], score_order(tie_places=tie_places))
    if not use_limit:
        return ranked.select("request_id", "doc_id", "score", "position")
    cut = ranked.join(reqs, "request_id").where(F.col("limit_k").isNull() | (F.col("position") <= F.col("limit_k")))
    return cut.select("request_id", "doc_id", "score", "position")


def zero_result_requests(requests: DataFrame, records: DataFrame, results: DataFrame | None = None) -> DataFrame:
    """Requests without results and why: no_terms, no_index or no_match.

    ``results`` are stored answers of ``batch_search``; without them the
    stored postings of the requested terms tell which have a match.
    """
    reqs = distinct_requests(requests)
    with_terms = request_pieces(reqs).select("request_id").distinct().withColumn("has_terms", F.lit(True))
    index_runs = (
        records.where(F.col("kind") == "index").select("run_id").distinct().withColumn("has_index", F.lit(True))
    )
    if results is None:
        pieces = request_pieces(reqs).select("request_id", "run_id", "term")
        held = asked_postings(records, pieces).select("run_id", "term").distinct()
        results = pieces.join(held, ["run_id", "term"]).select("request_id")
    answered = results.select("request_id").distinct().withColumn("answered", F.lit(True))
    status = (
        reqs.select("request_id", "run_id")
        .join(with_terms, "request_id", "left")
        .join(index_runs, "run_id", "left")
        .join(answered, "request_id", "left")
    )
    reason = (
        F.when(F.col("has_terms").isNull(), "no_terms")
        .when(F.col("has_index").isNull(), "no_index")
        .otherwise("no_match")
    )
    return status.where(F.col("answered").isNull()).select("request_id", "run_id", reason.alias("reason"))


def query_term_popularity(requests: DataFrame) -> DataFrame:
    """Per folded search term: occurrences, requests and known users asking for it."""
    pieces = request_pieces(distinct_requests(requests))
    return pieces.groupBy("term").agg(
        F.count(F.lit(1)).alias("n_occurrences"),
        F.count_distinct("request_id").alias("n_requests"),
        F.count_distinct("user_id").alias("n_users"),
    )


def frequent_queries(requests: DataFrame) -> DataFrame:
    """Requests grouped by their bag of folded pieces, regardless of case and order."""
    reqs = distinct_requests(requests)
    pieces = request_pieces(reqs)
    bags = pieces.groupBy("request_id").agg(F.sort_array(F.collect_list("term")).alias("terms"))
    return (
        bags.join(reqs.select("request_id", "user_id", "sent_at"), "request_id")
        .groupBy("terms")
        .agg(
            F.count(F.lit(1)).alias("n_requests"),
            F.count_distinct("user_id").alias("n_users"),
            F.min("sent_at").alias("first_sent"),
        )
    )


def hour_of(ts) -> F.Column:
    """The UTC hour a timestamp falls in, whatever the session's time zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR_MICROS)))


def search_sessions(requests: DataFrame, gap_micros: int = SESSION_GAP_MICROS) -> DataFrame:
    """Each known user's sessions: ``user_id, session, started, ended, n_requests, n_rephrased``.

    A request sent more than ``gap_micros`` after the user's last one starts a
    session.  A request rephrases the one before it in its session when their
    pieces differ but some are shared.
    """
    reqs = distinct_requests(requests).where(F.col("user_id").isNotNull())
    bags = request_pieces(reqs).groupBy("request_id").agg(F.sort_array(F.collect_list("term")).alias("terms"))
    rows = reqs.select("user_id", "request_id", "sent_at").join(bags, "request_id", "left")
    pause = F.unix_micros("sent_at") - F.unix_micros("previous.sent_at")
    starts = F.coalesce(pause > gap_micros, F.lit(True))
    rephrased = (F.col("terms") != F.col("previous.terms")) & F.arrays_overlap("terms", "previous.terms")
    order = ["sent_at", "request_id"]
    marked = with_previous_within(rows, ["user_id"], order).select(
        "user_id", *order, starts.alias("starts"), (~starts & F.coalesce(rephrased, F.lit(False))).alias("rephrased")
    )
    numbered = running_sums_within(marked, ["user_id"], [F.col(c) for c in order], {"session": F.col("starts").cast("int")})
    return numbered.groupBy("user_id", F.col("session").cast("bigint").alias("session")).agg(
        F.min("sent_at").alias("started"),
        F.max("sent_at").alias("ended"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if("rephrased").alias("n_rephrased"),
    )


def compare_answers(requests: DataFrame, records: DataFrame, a: int, b: int, k: int = 10, tie_places: int = 9) -> DataFrame:
    """How the first ``k`` results of each logged query differ between index runs ``a`` and ``b``.

    ``terms, n_requests, n_a, n_b, n_common, same_first``, one row per query with
    a result in either run, whichever run its requests named.
    """
    # Numbered, so that its results carry a number instead of all terms of the query.
    queries = written(frequent_queries(requests).select(F.monotonically_increasing_id().alias("query"), "terms", "n_requests"), "queries")
    runs = F.explode(F.array(*[F.lit(r).cast("bigint") for r in sorted({a, b})]))
    pieces = queries.select(F.col("query").alias("request_id"), F.explode("terms").alias("term")).select("*", runs.alias("run_id"))
    best = first_results_of(pieces, records, k, tie_places).withColumnRenamed("request_id", "query")

    def of(run: int, first: bool = False):
        wanted = (F.col("run_id") == run) & ((F.col("position") == 1) if first else F.lit(True))
        return F.collect_set(F.when(wanted, F.col("doc_id")))

    found = best.groupBy("query").agg(
        of(a).alias("in_a"), of(b).alias("in_b"), of(a, True).alias("first_a"), of(b, True).alias("first_b")
    )
    return found.join(queries, "query").select(
        "terms",
        "n_requests",
        F.size("in_a").cast("bigint").alias("n_a"),
        F.size("in_b").cast("bigint").alias("n_b"),
        F.size(F.array_intersect("in_a", "in_b")).cast("bigint").alias("n_common"),
        F.arrays_overlap("first_a", "first_b").alias("same_first"),
    )


def requests_per_hour(requests: DataFrame) -> DataFrame:
    """Searches per event-time hour: requests, known users, anonymous, late-logged."""
    reqs = distinct_requests(requests)
    late = (F.unix_micros("logged_at") - F.unix_micros("sent_at")) > F.lit(HOUR_MICROS)
    return reqs.groupBy(hour_of(F.col("sent_at")).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_if(F.col("user_id").isNull()).alias("n_anonymous"),
        F.count_if(late).alias("n_late"),
    )


def user_search_activity(requests: DataFrame) -> DataFrame:
    """Per known user: requests, first and last search, distinct terms and runs."""
    reqs = distinct_requests(requests).where(F.col("user_id").isNotNull())
    base = reqs.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
        F.count_distinct("run_id").alias("n_runs"),
    )
    terms = request_pieces(reqs).groupBy("user_id").agg(F.count_distinct("term").alias("n_terms"))
    return base.join(terms, "user_id", "left").select(
        "user_id",
        "n_requests",
        "first_sent",
        "last_sent",
        F.coalesce("n_terms", F.lit(0)).cast("bigint").alias("n_terms"),
        "n_runs",
    )
