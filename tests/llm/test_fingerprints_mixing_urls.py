"""Fingerprints of edited texts, source mixes and URL rules."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from termsift.llm import fingerprints, mixing, queries, url_rules
from tests.llm.made_up import ODD, documents, empty, prose


def test_lexicon_keeps_every_term_of_the_band(spark):
    words = [f"w{i}" for i in range(6000)]  # so many that some share a slot
    docs = spark.createDataFrame([(" ".join(words[i::3]),) for i in range(3)], "text string")
    [row] = fingerprints.build_lexicon(docs, rarest=0.1, commonest=0.5).collect()
    terms = [t for slot in row.slots for t in slot or []]
    assert len(set(terms)) == len(terms) == len(words) and max(len(slot or []) for slot in row.slots) > 1
    # Texts that differ in one term, whichever it is, have different fingerprints.
    pairs = spark.createDataFrame([(f"{w} w0",) for w in words[1:]], "text string")
    marked = fingerprints.add_fingerprints(pairs, fingerprints.build_lexicon(docs, 0.1, 0.5), parts="text")
    assert marked.select("parts").distinct().count() == len(words) - 1


def test_fingerprints_of_edited_texts(spark):
    texts = [*ODD, *(prose(i, 80) for i in range(20)), prose(3, 80)]
    found = {r.doc_id: r for r in fingerprints.compare_with_edits(documents(spark, texts)).collect()}
    for i, text in enumerate(t or "" for t in texts):
        half, following = len(text) // 2, texts[(i + 1) % len(texts)] or ""
        edited = text[: len(text) - half] + following[:half]
        assert found[i].n_chars == len(text)
        assert found[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= found[i].near_next <= 1 and 0 <= found[i].near_edited <= 1
    assert found[len(texts) - 1].fingerprint == found[len(ODD) + 3].fingerprint
    assert found[0].fingerprint == found[1].fingerprint != found[3].fingerprint
    assert fingerprints.compare_with_edits(empty(spark)).count() == 0


def test_mix_reaches_targets(spark):
    docs = documents(spark, [*ODD, *(prose(i, 20 + i % 50) for i in range(400))])
    rows = queries.mix_by_source(docs).collect()
    assert len(rows) == docs.count()
    taken = {}
    for r in rows:
        assert r.taken in (0, r.size, 2 * r.size, 3 * r.size)
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert len(taken) == 4
    assert all(abs(n - target) <= 25 for (_, target), n in taken.items())
    assert sorted(map(repr, rows)) == sorted(map(repr, queries.mix_by_source(docs).collect()))
    assert queries.mix_by_source(empty(spark)).count() == 0


def test_mixed_documents_keep_those_without_id(spark):
    rows = [(None if i % 3 else i // 6, prose(i, 30), "s") for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    # One source fills the whole mix, so each document is taken once.
    assert Counter(map(tuple, corpus_pipeline.mix(spark, docs, "").collect())) == Counter(rows)
    rows = [(None, text, "t" if i % 2 else "s") for i, (_, text, _) in enumerate(rows)]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(rows, docs.schema), "").collect()
    # Weights of 5 and 2 for 60 documents of equal size.
    assert Counter(r.source for r in mixed) == {"s": 43, "t": 17}
    assert set(map(tuple, mixed)) <= set(rows)


def test_targets_are_shared_anew_above_the_bound(spark):
    sources = spark.createDataFrame([("a", 10, 5), ("b", 100, 2), ("c", 100, 1)], "source string, size bigint, weight int")
    assert {r.source: r.target for r in mixing.source_targets(sources, 210).collect()} == pytest.approx({"a": 30, "b": 120, "c": 60})
    assert {r.source: r.target for r in mixing.source_targets(sources, 10_000).collect()} == {"a": 30, "b": 300, "c": 300}


def test_mix_of_very_many_sources(spark):
    docs = spark.range(60_000).selectExpr("id AS doc_id", "repeat('word ', 5) AS text", "concat('site', id % 20000) AS source")
    rows = queries.mix_by_source(docs).groupBy("source_size", "target").agg(F.count("*").alias("n"), F.sum("taken").alias("taken")).collect()
    # 15 words a source, shared by weights of 5, 2 and 1: whole documents of 5 words come as near as they can.
    assert sum(r.n for r in rows) == 60_000 and len(rows) == 3
    assert all(abs(r.taken / (r.n / 3) - r.target) <= 2.5 for r in rows)


def test_overlapping_sources(spark):
    docs = spark.range(900).selectExpr("id AS doc_id", "10L AS size", "array(array('a'), array('a', 'b'), array('b'), array())[cast(id % 4 AS int)] AS sources")
    weights = spark.createDataFrame([("a", 1), ("b", 3)], "source string, weight int")
    mixed, targets = mixing.mix_sources(docs, weights)
    taken = {tuple(r.sources): r.taken for r in mixed.groupBy("sources").agg(F.sum("taken").alias("taken")).collect()}
    assert {r.source: (r.size, r.target) for r in targets.collect()} == {"a": (4500, 2250), "b": (4500, 6750)}
    assert taken[()] == 0 and taken["a",] == 2250 and taken["a", "b"] + taken["b",] == 6750


def test_flow_prefers_new_words_to_repeats():
    # "b" can be filled by the shared pattern without repeats only if "a" leaves it alone.
    patterns, sizes = [("a",), ("a", "b"), ("b",)], [100, 100, 10]
    assert mixing.cheapest_flow(patterns, sizes, {"a": 100, "b": 110}) == [100, 100, 10]
    # 90 words must be taken twice, of either pattern, but none three times.
    only_a, shared, only_b = mixing.cheapest_flow(patterns, sizes, {"a": 0, "b": 200})
    assert only_a == 0 and shared + only_b == 200 and shared <= 200 and only_b <= 20
    assert sum(mixing.cheapest_flow(patterns, sizes, {"a": 900, "b": 0})) == 600


def test_url_rules(spark):
    rules = spark.createDataFrame([*queries.URL_RULES, ("a.example.net/en/x", "block")], "rule string, verdict string")
    cases = {
        None: ("", "", None, "allow"),
        "no scheme.net/": ("", "", None, "allow"),
        "http://NET/": ("net", "/", "net/", "block"),
        "http://x.net": ("x.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "https://b.a.Example.net/en/xyz?q=/de/": ("b.a.example.net", "/en/xyz", "a.example.net/en/x", "block"),
        "https://ba.example.net/en/xyz#top": ("ba.example.net", "/en/xyz", "example.net/en/", "allow"),
        "ftp://example.com/de": ("example.com", "/de", None, "allow"),
        "ftp://m.example.com/de/": ("m.example.com", "/de/", "example.com/de/", "block"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate([*cases, "http://NET/"])], "page_id int, url string, host string")
    found = url_rules.judge_urls(pages, rules).collect()
    assert len(found) == len(cases) + 1
    urls = [*cases, "http://NET/"]
    assert all((r.host, r.path, r.rule, r.verdict) == cases[urls[r.page_id]] for r in found)
    assert url_rules.judge_urls(pages.limit(0), rules).count() == 0
