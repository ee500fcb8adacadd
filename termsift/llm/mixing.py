"""Mixing overlapping sources to target weights as a min-cost flow.

Documents that belong to the same sources are interchangeable, so they are
summed by membership pattern.  Flow runs from each pattern, which offers its
words up to ``MOST_REPEATS`` times at a cost that rises with each repeat, to the
sources' quotas.  The cheapest full flow says how many words to take from each
pattern; whole documents are then chosen in a seeded order until that is
reached.  Only patterns and sources are handled outside Spark's tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.store import stored

MOST_REPEATS = 3
MOST_PATTERNS = 10_000
DRAWERS = 4096
BROADCAST_ROWS = 10_000


def source_targets(sources: DataFrame, total: int, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """``sources`` (``size``, ``weight``, others) with ``target``: ``total`` shared by weight, none above ``most_repeats`` times its size.

    What a source can't take is shared among the others by weight, again and
    again until none is above its bound.  The share of one unit of weight only
    grows on the way, so it is all that passes from round to round.
    """
    most, unit = F.col("size") * most_repeats, 0.0
    while True:
        full = most < F.col("weight") * unit
        taken, weight = sources.agg(F.sum(F.when(full, most)), F.sum(F.when(~full, F.col("weight")))).first()
        new = (total - (taken or 0)) / weight if weight else unit
        if new <= unit * (1 + 1e-12):
            return sources.withColumn("target", F.least(most.cast("double"), F.col("weight") * unit))
        unit = new


@dataclass
class Edge:
    to: int
    room: int
    cost: int
    back: int


def cheapest_flow(patterns: list[tuple], sizes: list[int], quotas: dict, most_repeats: int = MOST_REPEATS) -> list[int]:
    """The words to take from each pattern (a tuple of sources) so that quotas are filled at the least cost.

    The ``r``-th use of a word costs ``r - 1``, so words are repeated only when
    new ones run out.  Flow is added along cheapest paths until none is left.
    """
    sources = {s: len(patterns) + 1 + i for i, s in enumerate(quotas)}
    start, end = 0, len(patterns) + len(sources) + 1
    edges: list[list[Edge]] = [[] for _ in range(end + 1)]

    def connect(a: int, b: int, room: int, cost: int) -> None:
        edges[a].append(Edge(b, room, cost, len(edges[b])))
        edges[b].append(Edge(a, 0, -cost, len(edges[a]) - 1))

    for i, (pattern, size) in enumerate(zip(patterns, sizes, strict=True), 1):
        for repeat in range(most_repeats):
            connect(start, i, size, repeat)
        for s in pattern:
            connect(i, sources[s], most_repeats * size, 0)
    for s, quota in quotas.items():
        connect(sources[s], end, round(quota), 0)
    while True:
        cost, came, queue = {start: 0}, {}, [start]
        for node in queue:  # grows while nodes get cheaper
            for k, e in enumerate(edges[node]):
                if e.room and cost[node] + e.cost < cost.get(e.to, float("inf")):
                    cost[e.to], came[e.to] = cost[node] + e.cost, (node, k)
                    queue.append(e.to)
        if end not in came:
            return [sum(edges[e.to][e.back].room for e in edges[start] if e.to == i) for i in range(1, len(patterns) + 1)]
        path, node = [], end
        while node != start:
            node, k = came[node]
            path.append(edges[node][k])
        amount = min(e.room for e in path)
        for e in path:
            e.room -= amount
            edges[e.to][e.back].room += amount


def joined(big: DataFrame, small: DataFrame, on) -> DataFrame:
    """``big`` with the columns of ``small``, sent to all tasks if its rows are few."""
    few = small.count() <= BROADCAST_ROWS
    return big.join(F.broadcast(small) if few else small, on, "left")


def amounts(patterns: DataFrame, targets: DataFrame, most_repeats: int) -> DataFrame:
    """``sources, full, more``: everything of a pattern is taken ``full`` times, and ``more`` words once again.

    A source whose documents belong to no other fills its own quota.  Only patterns that overlap need
    the flow; more than ``MOST_PATTERNS`` of those raise ``ValueError``.
    """
    members = patterns.select("sources", F.col("size").alias("n"), F.explode("sources").alias("member"))
    of = members.join(targets, F.col("member").eqNullSafe(F.col("source")))
    alone = of.where("sets = 1 AND widest = 1").select("sources", "n", F.round("target").cast("bigint").alias("flow"))
    rows = of.where("sets > 1 OR widest > 1").groupBy("sources", "n").agg(F.collect_list(F.struct("source", "target")).alias("t"))
    rows = rows.orderBy("sources").limit(MOST_PATTERNS + 1).collect()
    if len(rows) > MOST_PATTERNS:
        raise ValueError(f"more than {MOST_PATTERNS} overlapping sets of sources")
    quotas = {t["source"]: t["target"] for r in rows for t in r["t"]}
    flows = cheapest_flow([tuple(r["sources"]) for r in rows], [r["n"] for r in rows], quotas, most_repeats) if rows else []
    shared = [(r["sources"], r["n"], flow) for r, flow in zip(rows, flows, strict=True)]
    shared = patterns.sparkSession.createDataFrame(shared, "sources array<string>, n bigint, flow bigint")
    n = F.nullif("n", F.lit(0))
    full, more = F.floor(F.col("flow") / n), F.col("flow") % n
    return alone.union(shared).select("sources", F.coalesce(full, F.lit(0)).alias("full"), F.coalesce(more, F.lit(0)).alias("more"))


def mix_sources(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, most_repeats: int = MOST_REPEATS, seed: int = 17
) -> tuple[DataFrame, DataFrame]:
    """Choose from ``docs`` (``doc_id, sources array<string>, size bigint``) so that sources get words by ``weights``.

    ``weights`` has ``source`` and ``weight``; ``share`` is the mix's size as a part of all words.
    Returns the documents with ``taken``, the words the mix takes of each (its size times its repeats,
    0 if left out), and ``source, size, target`` of each source.  The same input and
    seed give the same mix.

    Each document counts in full for each of its sources' sizes, and each use of
    it for one quota.  Null is a source like others; a null size counts as 0; a
    document without sources is never taken.  Other columns are passed on; they also tell documents
    without id apart in the seeded order.  Rows that repeat an id and a size are taken together.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "sources", "size")]
    # A null leaves the hash as it is, so only rows without id depend on other columns.
    unnamed = [F.when(F.col("doc_id").isNull(), F.xxhash64(*others))] if others else []
    order = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "size", *unnamed)
    ordered = docs.withColumns({"sources": F.array_sort(F.array_distinct("sources")), "size": F.coalesce("size", F.lit(0))}).withColumn(
        "_at", F.struct(order.alias("order"), "doc_id")
    )
    drawer = F.pmod(F.shiftrightunsigned("_at.order", 40), F.lit(DRAWERS))
    # Decisions need no more than these columns; the others are read once, at the end.
    keyed = stored(ordered.select("doc_id", "sources", "size", "_at", drawer.alias("_drawer")), "sized")
    drawers = stored(keyed.groupBy("sources", "_drawer").agg(F.sum("size").alias("size")), "drawers")
    patterns = drawers.groupBy("sources").agg(F.sum("size").alias("size"))
    members = patterns.select(F.explode("sources").alias("of"), F.size("sources").alias("width"), "size")
    sizes = members.groupBy("of").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("sets"), F.max("width").alias("widest"))
    sizes = stored(sizes.join(weights, F.col("of").eqNullSafe(F.col("source"))).drop("of"), "source-sizes")
    total = drawers.agg(F.sum("size")).first()[0] or 0
    targets = source_targets(sizes, round(share * total), most_repeats)

    # One drawer per pattern holds the document that reaches the amount; only it needs an order.
    before = Window.partitionBy("sources").orderBy("_drawer").rowsBetween(Window.unboundedPreceding, -1)
    plan = (
        drawers.withColumn("_below", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(amounts(patterns, targets, most_repeats), "sources")
        .withColumn("_wanted", F.col("more") - F.col("_below"))
        .where("_wanted >= 0 AND _wanted < size")
        .select("sources", F.col("full").alias("_full"), F.col("_drawer").alias("_last"), "_wanted")
    )
    plan = stored(plan, "amounts")
    ahead = Window.partitionBy("sources").orderBy("_at").rowsBetween(Window.unboundedPreceding, 0)
    last = joined(keyed, plan, "sources").where("_drawer = _last").withColumn("_reached", F.sum("size").over(ahead))
    cuts = last.where("_reached <= _wanted").groupBy("sources").agg(F.max("_at").alias("_cut"), F.max("_reached").alias("_reached"))
    plan = plan.join(cuts, "sources", "left").withColumn("_gap", F.col("_wanted") - F.coalesce("_reached", F.lit(0)))
    plan = stored(plan.drop("_wanted", "_reached"), "cuts")
    again = (drawer < F.col("_last")) | ((drawer == F.col("_last")) & F.coalesce(F.col("_at") <= F.col("_cut"), F.lit(False)))
    # What whole documents leave open is closed by the one that fits it best.
    miss = F.struct(F.abs(F.col("size") - F.col("_gap")).alias("by"), "_at")
    closing = joined(keyed, plan, "sources").where(~again & (F.col("size") > 0)).groupBy("sources").agg(F.min(miss).alias("best"))
    plan = plan.join(closing, "sources", "left").withColumn("_closing", F.when(F.col("best.by") < F.col("_gap"), F.col("best._at")))
    plan = stored(plan.drop("best", "_gap"), "plan")
    chosen = again | F.coalesce(F.col("_at").eqNullSafe(F.col("_closing")) & F.col("_closing").isNotNull(), F.lit(False))
    taken = F.coalesce(F.col("size") * (F.col("_full") + chosen.cast("bigint")), F.lit(0))
    mixed = joined(ordered if others else keyed, plan, "sources")
    return mixed.select("doc_id", "sources", "size", taken.alias("taken"), *others), targets.select("source", "size", "target")
