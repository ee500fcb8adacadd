"""Distributed numbering equals a plain sort, also when one group holds most rows."""

from pyspark.sql import functions as F

from termsift.operators.index import salted_join, salted_self_join
from termsift.operators.ranking import running_sums_within, score_order, top_k, with_position, with_position_within


def _rows(spark):
    # Made-up scores for the test: group 7 holds most rows, with ties and NaN.
    df = spark.range(3000).select(
        F.when(F.col("id") % 10 < 8, F.lit(7)).otherwise(F.col("id") % 5).cast("long").alias("g"),
        F.concat(F.lit("d"), (F.col("id") % 997).cast("string")).alias("doc_id"),
        F.when(F.col("id") == 5, F.lit(float("nan"))).otherwise((F.col("id") % 13) / 3.0).alias("score"),
    )
    return df.repartition(6)


def _key(r):
    nan = r["score"] != r["score"]
    return (0 if nan else 1, 0 if nan else -r["score"], r["doc_id"])


def test_positions_within_groups(spark):
    df = _rows(spark)
    got = with_position_within(df, ["g"], score_order()).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append(r)
    for g, rows in by_group.items():
        ordered = sorted(rows, key=lambda r: r.position)
        assert [r.position for r in ordered] == list(range(1, len(rows) + 1))
        keys = [_key(r.asDict()) for r in ordered]
        assert keys == sorted(keys)
    assert sum(len(v) for v in by_group.values()) == 3000


def test_global_positions_and_top_k(spark):
    df = _rows(spark)
    got = sorted(with_position(df, score_order()).collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(1, 3001))
    keys = [_key(r.asDict()) for r in got]
    assert keys == sorted(keys)
    best = top_k(df, score_order(), 25).orderBy("position").collect()
    assert [_key(r.asDict()) for r in best] == keys[:25]


def test_running_sums_within_groups(spark):
    df = _rows(spark).where(~F.isnan("score"))
    order = [F.col("score").desc(), F.col("doc_id").asc()]
    got = running_sums_within(df, ["g"], order, {"s": F.col("score")}).collect()
    by_group = {}
    for r in got:
        by_group.setdefault(r.g, []).append(r)
    for rows in by_group.values():
        total = 0.0
        for r in sorted(rows, key=lambda r: (-r.score, r.doc_id)):
            total += r.score
            assert abs(r.s - total) < 1e-6


def test_salted_joins_equal_plain_joins(spark):
    # Made-up postings for the test: term "hot" holds most rows.
    big = spark.range(2000).select(
        F.when(F.col("id") % 4 != 0, F.lit("hot")).otherwise(F.concat(F.lit("t"), (F.col("id") % 37).cast("string"))).alias("term"),
        F.concat(F.lit("d"), F.col("id").cast("string")).alias("doc_id"),
    )
    small = spark.createDataFrame([("hot", 1), ("hot", 2), ("t0", 3), ("t5", 4), ("none", 5)], "term string, q int")
    got = sorted(tuple(r) for r in salted_join(big, small, ["term"], "doc_id", hot_keys=2).select("term", "doc_id", "q").collect())
    want = sorted(tuple(r) for r in big.join(small, "term").select("term", "doc_id", "q").collect())
    assert got == want
    rows = big.where(F.col("doc_id") < "d3")
    left, right = salted_self_join(rows, "term", "doc_id", hot_keys=1)
    a = left.select("term", "salt", F.col("doc_id").alias("a"))
    b = right.select("term", "salt", F.col("doc_id").alias("b"))
    got_pairs = sorted(tuple(r) for r in a.join(b, ["term", "salt"]).where("a < b").select("term", "a", "b").collect())
    x = rows.select("term", F.col("doc_id").alias("a"))
    y = rows.select("term", F.col("doc_id").alias("b"))
    want_pairs = sorted(tuple(r) for r in x.join(y, "term").where("a < b").select("term", "a", "b").collect())
    assert got_pairs == want_pairs


def test_numbering_keeps_rows_with_other_columns(spark):
    # More rows than a range sort samples, and a column that numbering doesn't need.
    df = spark.range(200_000).select(
        (F.col("id") % 3).alias("g"),
        F.concat(F.lit("d"), F.hash("id").cast("string")).alias("doc_id"),
        (F.pmod(F.xxhash64("id"), F.lit(1009)) / 7.0).alias("score"),
        F.sha2(F.col("id").cast("string"), 256).alias("other"),
    )
    order = score_order()
    counts = {
        "global": (with_position(df, order), []),
        "grouped": (with_position_within(df, ["g"], order), ["g"]),
    }
    for numbered, group in counts.values():
        by_group = numbered.groupBy(*group).agg(
            F.count(F.lit(1)).alias("n"), F.count_distinct("position").alias("distinct"), F.max("position").alias("last")
        )
        rows = by_group.collect()
        assert sum(r.n for r in rows) == 200_000
        assert all(r.n == r["distinct"] == r["last"] for r in rows)
    sums = running_sums_within(df, ["g"], order, {"one": F.lit(1.0)})
    assert sums.count() == 200_000


def test_a_replicated_side_is_never_broadcast(spark):
    """Estimated from small files, the copies of a hot key's rows would seem to fit the driver."""
    big = spark.createDataFrame([("a", f"d{i}") for i in range(50)], "term string, doc_id string")
    small = spark.createDataFrame([("a", i) for i in range(3)], "term string, q int")
    joined = salted_join(big, small, ["term"], "doc_id")
    plan = joined._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [term" in plan and joined.count() == 150


def test_a_hot_key_is_replicated_only_as_often_as_its_pairs_need(spark, monkeypatch):
    monkeypatch.setattr("termsift.operators.index.PAIRS_PER_TASK", 100)
    rows = spark.createDataFrame([("hot", i) for i in range(15)] + [("cold", i) for i in range(5)], "term string, doc_id int")
    left, right = salted_self_join(rows, "term", "doc_id")
    copies = {r["term"]: r["count"] for r in right.groupBy("term").count().collect()}
    assert copies == {"hot": 15 * 3, "cold": 5}
    pairs = left.join(right.withColumnRenamed("doc_id", "other"), ["term", "salt"])
    assert pairs.count() == pairs.distinct().count() == 15 * 15 + 5 * 5
