"""Spelling suggestions against a comparison of every word with every term; all words are made up for the test."""

import random
import re

from termsift.operators.spelling import suggest_spellings

REQUESTS = "request_id bigint, user_id bigint, run_id bigint, args array<string>"


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_brute_force(spark):
    rng = random.Random(5)

    def word() -> str:
        return "".join(rng.choice("abé𝄞 ") for _ in range(rng.randint(1, 9)))

    asked = [(i, i % 3, i % 2, [word(), word() + "," + word(), None]) for i in range(80)]
    held = {(run, "x" + word() if run else word() + "x", f"d{rng.randint(0, 3)}") for run in (0, 1) for _ in range(120)}
    lines = [(run, "index", f"part-{run}", i, f"{term}#####{doc}\t1.0") for i, (run, term, doc) in enumerate(sorted(held))]
    records = spark.createDataFrame(lines, "run_id bigint, kind string, path string, line_no bigint, line string")
    requests = spark.createDataFrame(asked + asked[:9], REQUESTS)

    docs: dict[tuple, set] = {}
    for run, term, doc in held:
        docs.setdefault((run, term), set()).add(doc)
    wanted = {}
    for run, w in {(run, p) for _, _, run, args in asked for a in args if a for p in a.split(",")}:
        if (run, w) in docs:
            continue
        d, fewer, term = min((edits_between(w, t), -len(ids), t) for (r, t), ids in docs.items() if r == run)
        if d <= 2 and d < len(w):
            n = sum(run == r and any(w in a.split(",") for a in args if a) for _, _, r, args in asked)
            wanted[run, w] = (n, term, d, -fewer)
    found = suggest_spellings(requests, records).collect()
    assert len(wanted) > 40
    assert {(r.run_id, r.word): tuple(r)[2:] for r in found} == wanted and len(found) == len(wanted)


def test_no_suggestions_without_an_index(spark):
    requests = spark.createDataFrame([(1, 1, 1, ["word"]), (2, 1, 9, ["word"])], REQUESTS)
    records = spark.createDataFrame([(1, "scores", "p", 0, "word\t1.0")], "run_id bigint, kind string, path string, line_no bigint, line string")
    assert suggest_spellings(requests, records).count() == 0


def test_missing_words_are_not_broadcast(spark):
    """However small their files are, a large log misses more words than a driver can hold."""
    requests = spark.createDataFrame([(1, 1, 1, ["wrod"])], REQUESTS)
    records = spark.createDataFrame([(1, "index", "p", 0, "word#####d1\t1.0")], "run_id bigint, kind string, path string, line_no bigint, line string")
    found = suggest_spellings(requests, records)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert re.search(r"SortMergeJoin \[run_id#\d+L?, word#\d+\]", plan) and [r.suggestion for r in found.collect()] == ["word"]
