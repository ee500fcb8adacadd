"""Hand-worked cases: tokenizer, a three-document corpus end to end, real files,
stored record lines and ranking order."""

import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from termsift.functions.text import fold_case, term_array
from termsift.operators import index as ix
from termsift.operators.search import query_pieces, rank, search
from termsift.operators.tokens import tokenize_documents
from termsift.plans.jobs import word_counts
from termsift.plans.tables import table
from termsift.sources import records as rec
from termsift.sources.corpus import count_input_files, read_text_files

TOKEN_CASES = [
    ("Hello, world!", ["Hello", ",", "world", "!"]),
    ("don't", ["don", "'", "t"]),
    ("3.14 a_b x-y", ["3", ".", "14", "a_b", "x", "-", "y"]),
    ('said, "go"', ["said", ', "', "go", '"']),
    ("  two  words  ", ["two", "words"]),
    ("  - item", ["  -", "item"]),
    ("end.  ", ["end", ".  "]),
    ("   ", ["   "]),
    ("* * *", ["* * *"]),
    ("a.\n- b", ["a", ".", "-", "b"]),
    ("a\r\nb\rc", ["a", "b", "c"]),
    ("a\tb", ["a", "b"]),
    ("a,\t;b", ["a", ",\t;", "b"]),
    ("C# x ##### y", ["C", "#", "x", "#####", "y"]),
    ("Été für año", ["Été", "für", "año"]),
    ("cafés", ["cafés"]),
    ("日本語 x²", ["日本語", "x", "²"]),
    ("a 😀 b", ["a", "😀", "b"]),
    ("", []),
    (None, []),
]


def test_tokenizer_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "i int, t string")
    got = {r.i: [x for x in (r.a or []) if x != ""] for r in df.select("i", term_array(F.col("t")).alias("a")).collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert got[i] == want, TOKEN_CASES[i]


def test_fold_case_is_per_code_point(spark):
    row = spark.range(1).select(fold_case(F.lit("İSTANBUL ΑΣ Kalo")).alias("f")).first()
    assert row.f == "istanbul ασ kalo"


@pytest.fixture(scope="module")
def three_docs(spark):
    rows = [
        ("a.txt", "Spark is fast. Spark is lazy.\n"),
        ("b.txt", "spark runs jobs\nJobs, jobs\n"),
        ("c.txt", "lazy cats"),
    ]
    return spark.createDataFrame(rows, "doc_id string, text string")


def _index(docs):
    return ix.tfidf_from_counts(ix.doc_word_count(tokenize_documents(docs, lowercase=True)), 3)


def test_counts_keep_case(three_docs):
    counts = {(r.term, r.doc_id): r.n for r in ix.doc_word_count(tokenize_documents(three_docs)).collect()}
    assert len(counts) == 12
    assert counts[("Spark", "a.txt")] == 2 and counts[(".", "a.txt")] == 2
    assert counts[("jobs", "b.txt")] == 2 and counts[("Jobs", "b.txt")] == 1


def test_index_weights(three_docs):
    got = {(r.term, r.doc_id): round(r.tfidf, 6) for r in _index(three_docs).collect()}
    assert got == {
        (",", "b.txt"): 0.60206,
        (".", "a.txt"): 0.783298,
        ("cats", "c.txt"): 0.60206,
        ("fast", "a.txt"): 0.60206,
        ("is", "a.txt"): 0.783298,
        ("jobs", "b.txt"): 0.889316,
        ("lazy", "a.txt"): 0.39794,
        ("lazy", "c.txt"): 0.39794,
        ("runs", "b.txt"): 0.60206,
        ("spark", "a.txt"): 0.517732,
        ("spark", "b.txt"): 0.39794,
    }


@pytest.mark.parametrize(
    "terms, want",
    [
        (["SPARK", "lazy"], [("a.txt", 0.915672), ("b.txt", 0.39794), ("c.txt", 0.39794)]),
        (["jobs", "jobs"], [("b.txt", 1.778631)]),
        (["cats,runs"], [("b.txt", 0.60206), ("c.txt", 0.60206)]),
        (["."], [("a.txt", 0.783298)]),
        (["fast."], []),
        (["missing"], []),
    ],
)
def test_ranked_search(three_docs, terms, want):
    ranked = rank(search(_index(three_docs), terms), tie_places=9).orderBy("position").collect()
    assert [(r.doc_id, round(r.score, 6)) for r in ranked] == want
    assert [r.position for r in ranked] == list(range(1, len(want) + 1))


def test_no_terms_is_an_error():
    with pytest.raises(ValueError):
        query_pieces([])
    with pytest.raises(ValueError):
        query_pieces([",", ""])


def test_text_files(spark):
    # Made-up files for the test, including a byte that is not valid UTF-8.
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    i, j = os.path.join(root, "i"), os.path.join(root, "j")
    os.makedirs(i)
    os.makedirs(j)
    with open(os.path.join(i, "a.txt"), "wb") as f:
        f.write(b"\xef\xbb\xbfx\r\ny\rz")
    with open(os.path.join(j, "a.txt"), "wb") as f:
        f.write(b"w\xff")
    with open(os.path.join(i, "my f+%.txt"), "wb") as f:
        f.write(b"q")
    with open(os.path.join(i, "blank.txt"), "wb") as f:
        f.write(b"\n")
    open(os.path.join(i, "empty.txt"), "wb").close()
    with gzip.open(os.path.join(j, "z.txt.gz"), "wb") as f:
        f.write(b"gz")
    for hidden in ("_h", ".h"):
        with open(os.path.join(i, hidden), "wb") as f:
            f.write(b"h")
    lines = read_text_files(spark, f"{i},{j}")
    got = sorted((r.doc_id, r.text) for r in lines.collect())
    assert got == sorted(
        [("a.txt", "x"), ("a.txt", "y"), ("a.txt", "z"), ("a.txt", "w�"), ("my f+%.txt", "q"), ("blank.txt", ""), ("z.txt.gz", "gz")]
    )
    assert count_input_files(spark, [i, j]) == 6
    assert lines.select("doc_id").distinct().count() == 4


def _records(spark, kind, lines):
    rows = [(1, kind, "/out/part-00000", n, line) for n, line in enumerate(lines)]
    return spark.createDataFrame(rows, "run_id long, kind string, path string, line_no long, line string")


def test_stored_posting_lines(spark):
    # Made-up damaged records for the test.
    lines = [
        "cat#####a.txt\t0.5",
        "cat#####a.txt 0.5",
        ", -#####a.txt\t0.5",
        "######a.txt\t0.5",
        "cat#####my file.txt\t0.5",
        "cat#####a.txt\toops",
        "junk",
        "",
        "x#####b.txt\t1.0E-4",
        "x#####b.txt\tNaN",
    ]
    got = sorted((r.line_no, r.term, r.doc_id, r.value) for r in rec.read_postings(_records(spark, "index", lines)).collect()
                 if r.line_no != 9)
    assert got == [
        (0, "cat", "a.txt", 0.5),
        (1, "cat", "a.txt", 0.5),
        (2, ", -", "a.txt", 0.5),
        (3, "#", "a.txt", 0.5),
        (4, "cat", "my file.txt", 0.5),
        (8, "x", "b.txt", 0.0001),
    ]
    reasons = {r.line_no: r.reason for r in rec.validate_stored_records(_records(spark, "index", lines)).collect()}
    assert reasons == {5: "number", 6: "layout", 7: "blank", 9: "nonfinite"}


def test_only_failing_stored_lines_are_searched_for_repeats(spark):
    records = _records(spark, "index", ["cat#####a.txt\t0.5", "junk", "cat#####a.txt\toops"])
    checked = rec.validate_stored_records(records.unionByName(records))
    assert sorted((r.line_no, r.reason) for r in checked.collect()) == [(1, "layout"), (2, "number")]
    assert checked._jdf.queryExecution().optimizedPlan().nodeName() == "Aggregate"


def test_stored_staged_lines(spark):
    lines = ["cat#####a.txt#####3\t1.5", "##########a.txt#####3\t1.0", "cat#####a.txt#####x\t1.0", "cat#####a.txt#####3 1.0"]
    got = sorted((r.line_no, r.term, r.doc_id, r.n_docs, r.tf) for r in rec.read_staged_tf(_records(spark, "staged_tf", lines)).collect())
    assert got == [(0, "cat", "a.txt", 3, 1.5), (1, "#####", "a.txt", 3, 1.0)]


def test_command_line_chain(spark):
    from termsift.cli import main

    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    corpus = os.path.join(root, "in")
    os.makedirs(corpus)
    for name, text in [("a.txt", "Spark is fast. Spark is lazy.\n"), ("b.txt", "spark runs jobs\nJobs, jobs\n"), ("c.txt", "lazy cats")]:
        with open(os.path.join(corpus, name), "w", encoding="utf-8") as f:
            f.write(text)

    def out(name):
        return os.path.join(root, name)

    assert main(["tfidf", corpus, out("index")]) == 0
    assert main(["search", out("index"), out("scores"), "jobs", "jobs"]) == 0
    assert main(["rank", out("scores"), out("ranking")]) == 0
    ranked = spark.read.parquet(out("ranking")).collect()
    assert [(r.position, r.doc_id, round(r.score, 6)) for r in ranked] == [(1, "b.txt", 1.778631)]
    assert main(["wordcount", corpus, out("counts")]) == 0
    assert spark.read.parquet(out("counts")).count() == 12


def test_counting_a_document_of_one_share_needs_no_second_shuffle(spark, folder, monkeypatch):
    source_files, file_lines = table(spark, folder, "source_files"), table(spark, folder, "file_lines")
    want = word_counts(source_files, file_lines)
    plan = want._jdf.queryExecution().executedPlan().toString()
    whole = [line for line in plan.splitlines() if line.startswith("   :")]
    assert whole and not any("hashpartitioning(term" in line for line in whole)
    # A document cut into many shares has the same counts.
    monkeypatch.setattr("termsift.sources.corpus.SHARE_BITS", 6)
    cut = word_counts(source_files, file_lines)
    assert cut.exceptAll(want).isEmpty() and want.exceptAll(cut).isEmpty()
