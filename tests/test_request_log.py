"""Comparing two index runs by the searches people made; all rows are made up for the test."""

import random

from termsift.operators.ranking import with_previous_within
from termsift.operators.requests import batch_search, compare_answers, first_results_of, request_pieces

REQUESTS = "request_id bigint, user_id bigint, run_id bigint, args array<string>, limit_k int, sent_at timestamp, logged_at timestamp"


def test_replayed_searches(spark):
    asked = [(1, ["Red", "blue"]), (2, ["blue,red"]), (3, ["green"]), (4, ["none"]), (5, [None])]
    requests = spark.createDataFrame([(i, 7, 1, args, None, None, None) for i, args in asked], REQUESTS)
    postings = {1: ["red#####x\t2.0", "blue#####y\t1.0"], 2: ["RED#####y\t2.0", "blue#####y\t1.0", "green#####z\t1.0"]}
    lines = [(run, "index", f"part-{run}", i, line) for run, some in postings.items() for i, line in enumerate(some)]
    records = spark.createDataFrame(lines, "run_id bigint, kind string, path string, line_no bigint, line string")
    found = {tuple(r.terms): tuple(r)[1:] for r in compare_answers(requests, records, 1, 2).collect()}
    assert found == {("blue", "red"): (2, 2, 1, 1, False), ("green",): (1, 0, 1, 0, False)}
    same = compare_answers(requests, records, 1, 1).collect()
    assert [tuple(r)[1:] for r in same] == [(2, 2, 2, 2, True)]


def test_previous_row_across_partitions(spark):
    rows = spark.range(20_000).selectExpr("if(id % 3 = 0, id % 50, 1) AS g", "id AS at")
    found = with_previous_within(rows, ["g"], ["at"]).select("g", "at", "previous.at").collect()
    last, wanted = {}, set()
    for g, at in sorted(tuple(r) for r in rows.collect()):
        wanted.add((g, at, last.get(g)))
        last[g] = at
    assert len(found) == 20_000 and {tuple(r) for r in found} == wanted


def test_first_results_of_many_requests(spark):
    """Found in small blocks, they are those of whole rankings, with ties, repeated terms and odd weights."""
    rng = random.Random(5)
    weights = ["1.0", "0.1", "0.2", "0.30000000000000004", "0.3000000001", "-1.0", "0.0", "NaN", "Infinity"]
    lines = [(run, "index", f"part-{run}", i, f"t{rng.randrange(6)}#####d{i % 40}\t{rng.choice(weights)}") for run in (1, 2) for i in range(300)]
    records = spark.createDataFrame(lines, "run_id bigint, kind string, path string, line_no bigint, line string")
    asked = [(i, 7, rng.choice([1, 2, 3]), [f"T{rng.randrange(8)}" for _ in range(rng.randrange(5))], None, None, None) for i in range(60)]
    requests = spark.createDataFrame(asked, REQUESTS)
    pieces = request_pieces(requests)
    for places in (None, 9):
        whole = batch_search(requests, records, places, use_limit=False).where("position <= 5").select("request_id", "position", "doc_id", "score")
        first = first_results_of(pieces, records, 5, places, postings_at_once=50, asked_at_once=20).select(*whole.columns)
        want = sorted(map(str, whole.collect()))
        assert len(want) > 100 and sorted(map(str, first.collect())) == want
