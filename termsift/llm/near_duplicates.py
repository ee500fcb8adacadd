"""Near-duplicate documents by set sketches, confirmed on their full sets of word shingles.

A document's set holds its distinct five-word shingles.  Its sketch has, for
each of ``REGISTERS`` hash functions, the least hash of the set, read as an
exponential variable and truncated to an exponentially spaced level.  Levels of
a union are the larger levels of its parts, and two sets agree on a level about
as often as their similarity.  Documents that agree on a whole band of levels are
candidates; the sketches' joint likelihood drops clearly different ones; and
the rest are compared on their full sets.

Groups of copies stay linear.  Documents with equal sets are one class from the
start.  Bands that more than ``CROWD`` classes share are not expanded into
pairs: their documents are compared with a central one of their group, and what
that leaves open is settled by their rarest shingles.  Two sets of the wanted
similarity must share one of those, so no link is lost.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.encoder import slices
from termsift.llm.store import ship_package, stored

WIDTH = 5
BAND, BANDS = 5, 25
REGISTERS = BAND * BANDS
# Levels are spaced by this factor: 16 bits then span sets of one to billions of shingles.
BASE = float(np.exp(24 / 65535))
CROWD = 32
SKETCH_MARGIN = 0.2  # six standard errors of the estimate
DIFFERS = np.random.default_rng(7)
BYTE_VALUE = DIFFERS.integers(1, 1 << 63, 256, dtype=np.uint64)
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
HASH_FACTOR = DIFFERS.integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
HASH_SHIFT = DIFFERS.integers(0, 1 << 32, REGISTERS, dtype=np.uint32)
POWERS: dict[int, np.ndarray] = {}


def powers(base: np.uint64, n: int) -> np.ndarray:
    """``base`` to the power of 0 .. n - 1, modulo 2**64."""
    known = POWERS.get(int(base))
    if known is None or len(known) < n:
        known = np.full(max(n, 1 << 16), base, np.uint64)
        known[0] = 1
        POWERS[int(base)] = known = np.multiply.accumulate(known)
    return known[:n]


def shingles(text: bytes) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's shingles.

    A shingle is ``WIDTH`` words in a row, ASCII letters lowered; a shorter text
    is one shingle; a text without words has none.  Each hash is a difference
    of running sums over the text's bytes, so its cost doesn't grow with WIDTH.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    data = np.frombuffer(b" ".join(words), np.uint8)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUE[data] * powers(FACTOR, len(data)), dtype=np.uint64)])
    gaps = np.flatnonzero(data == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(data))
    width = min(WIDTH, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    found = (sums[ends] - sums[starts]) * powers(INVERSE, len(data))[starts]
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    return np.unique(found)


def sketch(found: np.ndarray) -> np.ndarray:
    """The levels of a set of hashes, one for each hash function."""
    least = np.full(REGISTERS, np.uint32(0xFFFFFFFF))
    short = found.astype(np.uint32)
    for i in range(0, len(short), 4096):
        np.minimum(least, (short[i : i + 4096, None] * HASH_FACTOR + HASH_SHIFT).min(axis=0), out=least)
    wait = -np.log1p(-(least.astype(np.float64) + 0.5) / 2**32)
    return np.clip(np.floor(1 - np.log(wait / 24) / np.log(BASE)), 0, 65535).astype("<u2")


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """The most likely similarity of pairs of sets, given their sketches (rows) and sizes."""
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    u = (n_a / (n_a + n_b))[:, None]
    j = np.linspace(0, 1, 101)[None, :]

    def chance(x):
        return -np.log1p(-np.clip(x, 1e-9, 1) * (BASE - 1) / BASE) / np.log(BASE)

    above, below = chance(u - (1 - u) * j), chance(1 - u - u * j)
    same = np.maximum(1 - above - below, 1e-9)
    fit = more * np.log(above) + less * np.log(below) + (REGISTERS - more - less) * np.log(same)
    return j[0, fit.argmax(axis=1)]


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id, text_key, n_shingles, class, levels``: equal sets have equal ``class``, null for an empty set."""

    def run(batches):
        for batch, texts in slices(batches):
            sets = [shingles(t) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.md5(s).digest() if len(s) else None for s in sets], pa.binary()),
                    pa.array([sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                ["doc_id", "text_key", "n_shingles", "class", "levels"],
            )

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id bigint, text_key bigint, n_shingles bigint, class binary, levels binary")


def bands(classes: DataFrame) -> DataFrame:
    """``band, doc_id``: a hash for each band of each document's levels."""
    one = [
        F.xxhash64(F.lit(i), F.expr(f"substring(levels, {1 + 2 * BAND * i}, {2 * BAND})")) for i in range(BANDS)
    ]
    return classes.select("doc_id", F.explode(F.array(*one)).alias("band"))


def confirm(pairs: DataFrame, classes: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a, b``) whose full sets have at least ``percent`` hundredths of their union in common."""

    def likely(batches):
        for batch in batches:
            levels = [
                np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS) for c in ("la", "lb")
            ]
            sizes = [batch.column(c).to_numpy().astype(float) for c in ("na", "nb")]
            keep = estimate(*levels, *sizes) >= percent / 100 - SKETCH_MARGIN if batch.num_rows else np.zeros(0, bool)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    def equal(batches):
        last: tuple[bytes, np.ndarray] = (b"", shingles(b""))
        for batch in batches:
            found = []
            for x, y in zip(*(batch.column(c).cast(pa.binary()).to_pylist() for c in ("ta", "tb")), strict=True):
                if x != last[0]:
                    last = x, shingles(x)
                other = shingles(y)
                both = len(np.intersect1d(last[1], other, assume_unique=True))
                found.append(100 * both >= percent * (len(last[1]) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(found, pa.bool_()))

    def side(table: DataFrame, key: str, **columns: str) -> DataFrame:
        return table.select(F.col("doc_id").alias(key), *[F.col(c).alias(name) for name, c in columns.items()])

    # Sizes alone rule out pairs that differ in length.
    near = (
        pairs.join(side(classes, "a", na="n_shingles", la="levels"), "a")
        .join(side(classes, "b", nb="n_shingles", lb="levels"), "b")
        .where(f"100 * least(na, nb) >= {percent} * greatest(na, nb)")
        .select("a", "b", "na", "nb", "la", "lb")
        .mapInArrow(likely, "a bigint, b bigint")
    )
    with_texts = near.join(side(texts, "b", tb="text"), "b").join(side(texts, "a", ta="text"), "a")
    return with_texts.select("a", "b", "ta", "tb").mapInArrow(equal, "a bigint, b bigint")


def rarest_shingles(texts: DataFrame, percent: int) -> DataFrame:
    """``doc_id, n, place, shingle, alone`` for the rarest shingles of each set, rarest first.

    So many that two sets of the wanted similarity have one of them in common.
    ``alone`` counts the set's shingles that no other set of ``texts`` has.
    """

    def run(batches):
        for batch, some in slices(batches):
            for i, text in enumerate(some):
                found = shingles(text)
                ids = pa.array(np.full(len(found), batch.column("doc_id")[i].as_py(), np.int64))
                yield pa.RecordBatch.from_arrays([ids, pa.array(found.view(np.int64))], ["doc_id", "shingle"])

    rows = stored(texts.select("doc_id", "text").mapInArrow(run, "doc_id bigint, shingle bigint"), "shingles")
    often = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("sets"))
    lists = (
        rows.join(often, "shingle")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("sets", "shingle"))).alias("all"))
        .select(
            "doc_id",
            F.size("all").alias("n"),
            F.size(F.filter("all", lambda s: s["sets"] == 1)).alias("alone"),
            F.expr(f"slice(all, 1, size(all) - cast(ceil({percent} * size(all) / 100) as int) + 1)").alias("first"),
        )
    )
    return lists.select("doc_id", "n", "alone", F.posexplode("first").alias("place", "s")).select(
        "doc_id", "n", "alone", "place", "s.shingle"
    )


def crowded_links(texts: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Links (``a, b``) that connect all similar documents of ``texts``, without expanding groups into pairs."""
    rare = stored(rarest_shingles(texts, percent), "rare-shingles")
    # The set with the fewest shingles of its own is closest to what its group has in common.
    centres = (
        rare.groupBy("shingle")
        .agg(F.min(F.struct("alone", "doc_id"))["doc_id"].alias("b"), F.count(F.lit(1)).alias("sets"))
        .where("sets > 1")
    )
    to_centre = rare.join(centres, "shingle").where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct()
    links = stored(confirm(to_centre, classes, texts, percent), "links-to-centres")
    joined = links.select("a", "b").union(links.select("b", "b")).groupBy("a").agg(F.min("b").alias("to"))
    labelled = rare.join(joined.withColumnRenamed("a", "doc_id"), "doc_id", "left").withColumn(
        "to", F.coalesce("to", "doc_id")
    )
    # Documents linked to one centre are connected already; pairs are needed only beyond a shingle's main centre.
    main = (
        labelled.groupBy("shingle")
        .agg(F.mode("to", True).alias("main"), F.min("to").alias("lo"), F.max("to").alias("hi"))
        .where("lo <> hi")
        .select("shingle", "main")
    )
    open_rows = stored(labelled.join(main, "shingle"), "open-shingles")
    x, y = open_rows.where("to <> main").alias("x"), open_rows.alias("y")
    reach = (
        f"{100 + percent} * least(x.n - x.place, y.n - y.place) >= {percent} * (x.n + y.n)"
        f" AND 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"
    )
    rest = (
        x.join(y, (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.to") != F.col("y.to")) & F.expr(reach))
        .select(F.expr("least(x.doc_id, y.doc_id)").alias("b"), F.expr("greatest(x.doc_id, y.doc_id)").alias("a"))
        .distinct()
    )
    return links.select("a", "b").union(confirm(rest, classes, texts, percent).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """``doc_id, component_id`` of all linked documents: the least id that links lead to.

    Each round points every document's neighbours at the least of them, first
    the larger, then the smaller ones; few rounds leave only stars.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stored(large, "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        pointed = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(pointed.union(least.select("u", F.col("m").alias("v"))).distinct(), "small-star")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("doc_id"), F.col("v").alias("component_id")).union(
                edges.select("v", "v").distinct()
            )
        before = now


def group_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of ``docs`` (``doc_id bigint, text``).

    Documents are linked if their sets have at least ``percent`` hundredths of
    their union in common; ``component_id`` is the least id that links lead to
    and ``kept`` marks the document that bears it.  Documents without words have
    an empty set and stand alone.  Rows that repeat an id are each returned; of
    several texts under one id that no other id has, one is compared.  A row without id is compared
    with none and kept, with a null ``component_id``.  Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    sketched = stored(sketches(docs), "sketches")
    # The first document of each class stands for it; of several texts under one id, one is compared.
    columns = ["text_key", "class", "n_shingles", "levels"]
    first = (
        sketched.where("class IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("class")
        .agg(F.min(F.struct("doc_id", *columns)).alias("d"))
        .groupBy("d.doc_id")
        .agg(F.min(F.struct(*[f"d.{c}" for c in columns])).alias("d"))
    )
    classes = stored(first.select("doc_id", "d.*"), "classes")
    banded = stored(bands(classes), "bands")
    shared = banded.groupBy("band").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    members = stored(banded.join(shared, "band"), "shared-bands")
    candidates = members.groupBy("doc_id").agg((F.max("sets") > CROWD).alias("crowded"))
    candidates = candidates.join(classes.select("doc_id", "text_key"), "doc_id")
    # Texts are fetched once, and only those of candidates.
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    texts = stored(keyed.join(candidates, ["doc_id", "text_key"]).dropDuplicates(["doc_id"]), "candidate-texts")
    few = members.where(f"sets <= {CROWD}").groupBy("band").agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
    pairs = (
        few.select("ids", F.posexplode("ids").alias("i", "b"))
        .select("b", F.explode(F.expr("slice(ids, i + 2, size(ids))")).alias("a"))
        .distinct()
    )
    found = confirm(pairs, classes, texts, percent).select("a", "b")
    crowd = texts.where("crowded")
    links = stored(found.union(crowded_links(crowd, classes, percent)), "links")
    groups = components(links)
    class_of = classes.select("class", F.col("doc_id").alias("first_id"))
    named = class_of.join(groups.withColumnRenamed("doc_id", "first_id"), "first_id", "left").select(
        "class", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return sketched.join(named, "class", "left").select(
        "doc_id",
        "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component_id", "doc_id"), F.lit(True)).alias("kept"),
    )
