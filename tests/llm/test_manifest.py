"""The manifest against trees built by hand in Python, with small runs so that trees have several rounds."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from termsift.llm.manifest import folded_root, leaf_digest, merkle_manifest, siblings_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(nodes):
    """The root of a list of digests, and each one's siblings on the way to it."""
    siblings, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            siblings[i] += [nodes[place ^ 1]] if place ^ 1 < len(nodes) else []
            at[i] = place // 2
        nodes = [digest("".join(nodes[i : i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], siblings


def documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, path_note string")
    return docs.withColumn("leaf", leaf_digest(F.col("doc_id"), F.col("lang"), F.col("text"))).drop("text")


def test_leaf(spark):
    shown = spark.range(1).select(leaf_digest(F.lit(12), F.lit(None), F.lit("é:"), F.lit("")).alias("d")).first().d
    assert shown == digest("2:12-3:é:0:")


@pytest.mark.parametrize("height", [12, 2])
def test_trees(spark, height):
    draw = random.Random(height)
    langs = {None: 1, "": 5, "a": 37, "é": 64, "b": 2, "zz": 17, "z": 1}
    ids = iter(draw.sample(range(-40_000, 40_000), 200) + [2**62, -(2**62)])
    rows = [(next(ids), lang, f"text {i}", "x") for lang, n in langs.items() for i in range(n)]
    rows += [(next(ids) if i else 2**62 + 5, "a", "far", "x") for i in range(3)]
    found = merkle_manifest(documents(spark, rows), height).withColumns(
        {"folded": folded_root(F.col("leaf"), F.col("path")), "proof": siblings_digest(F.col("path"))}
    )
    found = {r.doc_id: r for r in found.collect()}
    assert len(found) == len(rows)
    subroots, proofs = {}, {}
    for lang in langs:
        own = sorted(i for i, of, *_ in rows if of == lang)
        subroots[lang], siblings = tree([found[i].leaf for i in own])
        proofs |= dict(zip(own, siblings, strict=True))
    order = sorted(langs, key=lambda lang: (lang is not None, (lang or "").encode()))
    root, above = tree([subroots[lang] for lang in order])
    for doc_id, lang, text, _ in rows:
        r = found[doc_id]
        shown = "-" if lang is None else f"{len(lang.encode())}:{lang}"
        assert r.leaf == digest(f"{len(str(doc_id))}:{doc_id}{shown}{len(text)}:{text}")
        assert (r.subroot, r.root, r.folded) == (subroots[lang], root, root)
        assert r.proof == digest("".join(proofs[doc_id] + above[order.index(lang)]))


def test_odd_rows(spark):
    rows = [(1, "a", "one", "x"), (1, "a", "one", "x"), (2, "a", "two", "x"), (2, "a", "another two", "x"), (None, "a", "none", "x")]
    found = merkle_manifest(documents(spark, rows)).withColumn("right", folded_root(F.col("leaf"), F.col("path")) == F.col("root")).collect()
    assert len(found) == len(rows)
    assert sorted((r.doc_id or 0, str(r.right)) for r in found) == [(0, "None"), (1, "True"), (1, "True"), (2, "False"), (2, "True")]
    alone = merkle_manifest(documents(spark, rows[2:3])).first()
    assert alone.leaf == alone.subroot == alone.root and alone.path == ""
    assert merkle_manifest(documents(spark, [])).count() == 0
