"""Subject search, central documents, bursts, boolean queries and phrases on small invented rows."""

import datetime as dt
import itertools
import math
import os
import random
import tempfile

import numpy as np
import pytest

from termsift.operators.analysis import similar_documents
from termsift.operators.boolean import boolean_search, parse_search
from termsift.operators.bursts import bursty_terms
from termsift.operators.search import rank, search
from termsift.operators.tokens import tokenize_lines
from termsift.sources.corpus import read_text_files


def weights(n_docs, n_terms, seed):
    """A dense matrix of two subjects with their own vocabularies, and some noise."""
    draw = np.random.default_rng(seed)
    dense = draw.random((n_docs, n_terms)) * (draw.random((n_docs, n_terms)) < 0.08)
    half = n_terms // 2
    dense[::2, :half] += (draw.random((len(dense[::2]), half)) < 0.4) * 2
    dense[1::2, half:] += draw.random((len(dense[1::2]), n_terms - half)) < 0.4
    return dense


def postings(spark, dense):
    rows = [(f"t{j}", f"d{i}", float(dense[i, j])) for i, j in zip(*np.nonzero(dense), strict=True)]
    return spark.createDataFrame(rows, "term string, doc_id string, tfidf double")


def test_comparing_documents_shuffles_no_row_for_each_pair_and_term(spark):
    """A term that all documents hold would make a row for each pair of them."""
    rows = [("common", f"d{i:03}", 1.0) for i in range(300)] + [(f"own{i}", f"d{i:03}", 1.0) for i in range(300)]
    index = spark.createDataFrame([*rows, ("own0", "d001", 1.0)], "term string, doc_id string, tfidf double")
    found = similar_documents(index, 0.8)
    assert [(r.doc_a, r.doc_b) for r in found.collect()] == [("d000", "d001")]
    assert "salt" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_bursts_are_the_cheapest_courses(spark):
    draw, hours = random.Random(8), [dt.datetime(2024, 5, 1, h) for h in (0, 1, 2, 5, 6, 9, 10, 11)]
    rows, uses = [], {}
    for i in range(400):
        hour = draw.randrange(len(hours))
        terms = [t for t, often in (("a", hour in (2, 3)), ("b", hour == 6)) if draw.random() < (0.4 if often else 0.03)]
        rows.append((i, None, 1, [",".join(terms), "common"], None, hours[hour] + dt.timedelta(minutes=i % 60), hours[hour]))
        for t in [*terms, "common"]:
            uses.setdefault(t, [0] * len(hours))[hour] += 1
    sizes = [sum(r[6] == h for r in rows) for h in hours]
    schema = "request_id bigint, user_id bigint, run_id bigint, args array<string>, limit_k int, sent_at timestamp, logged_at timestamp"
    found = sorted(tuple(r) for r in bursty_terms(spark.createDataFrame(rows, schema)).collect())
    want = []
    for term, used in uses.items():
        p = sum(used) / 400
        if 5 * p >= 1:
            continue
        gain = [r * math.log(5) + (d - r) * math.log((1 - 5 * p) / (1 - p)) for r, d in zip(used, sizes, strict=True)]

        def cost(course, gain=gain):
            starts = sum(b and not a for a, b in zip((0, *course), course, strict=False))
            return 3 * starts - sum(g for g, b in zip(gain, course, strict=True) if b), sum(course)

        course, start = (*min(itertools.product((0, 1), repeat=len(hours)), key=cost), 0), None
        for i, b in enumerate(course):
            if b and start is None:
                start = i
            if not b and start is not None:
                want.append((term, hours[start], hours[i - 1], sum(used[start:i]), pytest.approx(sum(gain[start:i]))))
                start = None
    assert want and found == sorted(want, key=lambda w: w[:2])


def test_boolean_queries(spark):
    assert parse_search('a OR NOT "b OR c" AND d') == ("OR", ("term", "a"), ("AND", ("NOT", ("term", "b OR c")), ("term", "d")))
    for query in ("", "  ", "a b", "a AND", "(a", "a)", "NOT", '"a', "a OR OR b", "()"):
        with pytest.raises(ValueError):
            parse_search(query)
    index = spark.createDataFrame([("a", "1", 1.0), ("b", "1", 2.0), ("b", "2", 4.0)], "term string, doc_id string, tfidf double")
    names = spark.createDataFrame([("1",), ("2",), ("3",), ("3",)], "doc_id string")

    def found(query):
        return {(r.doc_id, r.score) for r in boolean_search(index, names, query).collect()}

    assert found("A OR b") == {("1", 3.0), ("2", 4.0)}
    assert found("NOT (a OR b)") == found("NOT a AND NOT b") == {("3", 0.0)}
    assert found("b AND b AND NOT a") == {("2", 8.0)}


def test_close_scores_keep_their_order(spark):
    rows = [("a", "x", 1.0), ("a", "y", 1.0 + 1e-10), ("b", "x", 0.3), ("b", "y", 0.3), ("a", "z", 0.3), ("b", "z", 1.0)]
    index = spark.createDataFrame(rows, "term string, doc_id string, tfidf double").repartition(5)
    assert [r.doc_id for r in rank(search(index, ["a", "b"])).orderBy("position").collect()] == ["y", "x", "z"]


def test_only_the_first_byte_order_mark_of_a_file_is_dropped(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8") as f:
        f.write("﻿first\n﻿second\n")
    assert sorted(r.text for r in read_text_files(spark, folder).collect()) == ["first", "﻿second"]
