"""A Merkle manifest: one digest for a whole dataset, and a proof for every row.

The rows of each group are the leaves of a tree, in ascending order of id; the
roots of all groups are the leaves of one more tree.  A leaf's place is found
without sorting the leaves: each group's ids are marked in a bitmap of 64-bit words,
of which only those in use are kept, and a directory counts the ids before each
word.  A leaf's place is its word's count plus the marks before it in the word.

Places cut the leaves into runs of ``2 ** LEVELS`` neighbours.  One task reduces a
run through all its levels at once, so a tree of billions of leaves takes three
rounds.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.store import ship_package, stored
from termsift.operators.ranking import running_sums_within, with_position

LEVELS = 12
WORDS_A_BLOCK = 9  # as a power of two
MARK = "shiftleft(1L, cast(doc_id & 63 AS int))"
MARKS_BEFORE = "~shiftleft(-1L, cast(doc_id & 63 AS int))"
NODES = "tree string, slot bigint, node string"


def leaf_digest(*values: Column) -> Column:
    """The SHA-256 of a row's values: ``-`` for null, else the value after its length in bytes and a colon."""
    texts = [v.cast("string") for v in values]
    shown = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*shown), 256)


def with_slots(leaves: DataFrame) -> DataFrame:
    """``leaves`` (``tree, doc_id``, others) with ``slot``, the number of smaller ids in the tree."""
    placed = leaves.withColumn("_word", F.shiftright("doc_id", 6))
    words = stored(
        placed.groupBy("tree", "_word").agg(F.bit_or(F.expr(MARK)).alias("_bits"))
        .withColumn("_block", F.shiftright("_word", WORDS_A_BLOCK)),
        "id-bitmap",
    )
    n = F.bit_count("_bits").cast("bigint")
    blocks = words.groupBy("tree", "_block").agg(F.sum(n).alias("_n"))
    through = running_sums_within(blocks, ["tree"], [F.col("_block")], {"_through": F.col("_n")})
    before = Window.partitionBy("tree", "_block").orderBy("_word").rowsBetween(Window.unboundedPreceding, -1)
    directory = words.withColumn("_inside", F.coalesce(F.sum(n).over(before), F.lit(0))).join(through, ["tree", "_block"])
    counted = directory.select(
        "tree", "_word", "_bits", (F.col("_through").cast("bigint") - F.col("_n") + F.col("_inside")).alias("_before")
    )
    slot = F.col("_before") + F.expr(f"bit_count(_bits & {MARKS_BEFORE})")
    return placed.join(counted, ["tree", "_word"]).select(*leaves.columns, slot.alias("slot"))


def run_levels(nodes: list[str], is_first: bool, height: int) -> list[list[str]]:
    """The digests of each level above a run of neighbours, their own included.

    Where a tree has more runs, all are reduced by ``height`` levels; a lone first run up to its root.
    """
    levels = [nodes]
    for _ in range((len(nodes) - 1).bit_length() if is_first else height):
        below = levels[-1]
        pairs = ("".join(below[i : i + 2]) for i in range(0, len(below), 2))
        levels.append([hashlib.sha256(p.encode()).hexdigest() for p in pairs])
    return levels


def slot_array(table: pa.Table, height: int) -> tuple[list[str], list[int]]:
    """A run's nodes by place, and the place of each row; of rows with one place the least node counts."""
    places = [s & (1 << height) - 1 for s in table.column("slot").to_pylist()]
    nodes: dict[int, str] = {}
    for place, node in zip(places, table.column("node").to_pylist(), strict=True):
        nodes[place] = min(node, nodes.get(place, node))
    return [nodes[i] for i in range(len(nodes))], places


def runs_of(nodes: DataFrame, height: int) -> DataFrame:
    return nodes.withColumn("run", F.shiftright("slot", height))


def climb(nodes: DataFrame, height: int) -> list[DataFrame]:
    """``nodes`` (``tree, slot, node``), the roots of their runs, the roots of those, and so on to one row per tree."""

    def reduce(key, table):
        tree, run = (k.as_py() for k in key)
        root = run_levels(slot_array(table, height)[0], run == 0, height)[-1][0]
        return pa.table({"tree": pa.array([tree], pa.string()), "slot": pa.array([run], pa.int64()), "node": [root]})

    floors = [nodes]
    while True:
        runs = runs_of(floors[-1].select("tree", "slot", "node"), height).groupBy("tree", "run")
        floors.append(stored(runs.applyInArrow(reduce, NODES), "run-roots"))
        if not floors[-1].agg(F.max("slot")).first()[0]:
            return floors


def descend(nodes: DataFrame, above: DataFrame, height: int) -> DataFrame:
    """``nodes`` with ``path`` and ``subroot``, given those of their runs' roots (``tree, slot, path, subroot``)."""
    names = [c for c in nodes.columns if c != "tree"]

    def extend(key, table, root):
        found, places = slot_array(table, height)
        levels = run_levels(found, key[1].as_py() == 0, height)
        paths = [root.column("path")[0].as_py()]
        for level in reversed(levels[:-1]):
            steps = []
            for i in range(len(level)):
                mate = i ^ 1
                step = "=" if mate >= len(level) else (">" if mate > i else "<") + level[mate]
                steps.append(f"{step} {paths[i >> 1]}" if paths[i >> 1] else step)
            paths = steps
        subroot = root.column("subroot")[0].as_py()
        columns = [table.column(c) for c in ("tree", *names)]
        return pa.Table.from_arrays(
            [*columns, pa.array([paths[p] for p in places], pa.string()), pa.array([subroot] * len(places), pa.string())],
            ["tree", *names, "path", "subroot"],
        )

    kinds = ", ".join(f"`{c}` {nodes.schema[c].dataType.simpleString()}" for c in names)
    roots = above.select("tree", F.col("slot").alias("run"), "path", "subroot").groupBy("tree", "run")
    return runs_of(nodes, height).groupBy("tree", "run").cogroup(roots).applyInArrow(
        extend, f"tree string, {kinds}, path string, subroot string"
    )


def merkle_manifest(leaves: DataFrame, height: int = LEVELS) -> DataFrame:
    """``leaves`` (``doc_id bigint, lang, leaf``, others) with ``subroot``, ``root`` and ``path``.

    Each ``lang`` has a tree over its leaves by ascending ``doc_id``; ``subroot`` is its root.  The
    subroots, null first and then by their bytes, are the leaves of the tree of ``root``.
    Every two neighbours are hashed to one node, a last one without neighbour alone.

    ``path`` proves a leaf: from the leaf to the root, the other digest of each step after ``<`` (it
    stands before) or ``>`` (after), or ``=`` where there is none; see ``folded_root``.

    Rows that repeat an id of a language share a place, and so a path; if their leaves differ, only
    the least is in the manifest and proves right.  Rows without id are in no tree: they are returned
    with null ``subroot`` and ``path``.

    ``height`` is the number of levels that a task reduces at once.
    """
    ship_package(leaves.sparkSession)
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit(""))
    keyed = stored(leaves.withColumn("tree", tree).withColumnRenamed("leaf", "node"), "leaves")
    floors = climb(stored(with_slots(keyed.where("doc_id IS NOT NULL")), "placed-leaves"), height)
    subroots = with_position(floors[-1].select(F.col("tree").alias("of"), "node"), [F.col("of")])
    tops = climb(stored(subroots.select(F.lit("").alias("tree"), (F.col("position") - 1).alias("slot"), "node", "of"), "subroots"), height)
    last = tops[-1].first()
    above = tops[-1].withColumns({"path": F.lit(""), "subroot": F.lit("")})
    for nodes in reversed(tops[:-1]):
        above = descend(nodes, above, height)
    above = above.select(F.col("of").alias("tree"), F.lit(0).cast("bigint").alias("slot"), "path", F.col("node").alias("subroot"))
    for nodes in reversed(floors[:-1]):
        above = descend(nodes, above, height)
    proved = above.drop("slot").unionByName(keyed.where("doc_id IS NULL"), allowMissingColumns=True)
    others = [c for c in leaves.columns if c != "leaf"]
    root = F.lit(last["node"] if last else None).cast("string")
    return proved.select(*others, F.col("node").alias("leaf"), "subroot", root.alias("root"), "path")


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a path."""

    def step(node: Column, mate: Column) -> Column:
        other = F.substring(mate, 2, 64)
        return (
            F.when(mate.startswith("<"), F.sha2(F.concat(other, node), 256))
            .when(mate.startswith(">"), F.sha2(F.concat(node, other), 256))
            .when(mate == "=", F.sha2(node, 256))
            .otherwise(node)
        )

    return F.aggregate(F.split(path, " "), leaf, step)


def siblings_digest(path: Column) -> Column:
    """The SHA-256 of all digests of a path, in order."""
    return F.sha2(F.translate(path, "<>= ", ""), 256)
