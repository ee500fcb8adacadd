"""Ordering results and numbering them 1, 2, ... without one-task windows.

A window without a partition key would pull every row into one task.  Here a
range-partitioned sort spreads the rows; each partition's size is counted
(one small row per partition) and turned into a starting offset, which is
broadcast back.  The partition table's size is bounded by the number of
partitions, not by the data.

A range sort samples its input, so two evaluations of one plan may cut it at
different places.  The sorted rows, with their partition and row numbers, are
therefore stored before they are both counted and numbered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.session import cut_lineage


def score_order(score: str = "score", tie: str = "doc_id", tie_places: int | None = None) -> list[Column]:
    """Score descending (NaN first, as the greatest value), ties by ``tie`` ascending.

    Sums of the same weights added in a different order can differ in the last
    bit.  With ``tie_places`` scores equal to that many decimals are ties, so
    such documents are ordered by ``tie`` rather than by rounding noise.
    """
    key = F.col(score) if tie_places is None else F.round(F.col(score), tie_places)
    return [key.desc_nulls_last(), F.col(tie).asc_nulls_last()]


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """``df`` sorted by ``order`` with a 1-based ``position`` column."""
    ordered = df.orderBy(*order)
    tagged = cut_lineage(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_rid", F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    starts = sizes.select(
        "_pid",
        "_first",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias(
            "_start"
        ),
    )
    numbered = tagged.join(F.broadcast(starts), "_pid").withColumn(
        name,
        (F.coalesce(F.col("_start"), F.lit(0)) + F.col("_rid") - F.col("_first") + 1).cast("bigint"),
    )
    # The broadcast join keeps the sorted side's partitions and row order.
    return numbered.drop("_pid", "_rid", "_first", "_start")


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with positions; ``k`` bounds every step.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge of at
    most ``k`` rows per partition, never a full sort.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def position_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Per-group positions 1, 2, ... by ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def top_k_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, name: str = "position"
) -> DataFrame:
    """The first ``k`` rows of each group.  The filter on the row number lets
    Spark keep only ``k`` rows per group and partition before the shuffle."""
    return position_within(df, group, order, name).where(F.col(name) <= k)


def with_position_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "position"
) -> DataFrame:
    """Per-group positions 1, 2, ... by ``order``, without one task per group.

    A range-partitioned sort on the group and the order spreads even a group
    holding most of the rows over many partitions.  Each (partition, group)
    part is counted, a running sum over those counts (one small row per part,
    windowed per group) gives each part's first position, and the rows are
    numbered from it.
    """
    keys = [F.col(g).asc_nulls_last() for g in group] + list(order)
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    tagged = cut_lineage(
        ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_rid", F.monotonically_increasing_id())
    )
    parts = tagged.groupBy("_pid", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_pid", *group, "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    numbered = tagged.join(starts, ["_pid", *group]).withColumn(
        name, (F.col("_start") + F.col("_rid") - F.col("_first") + 1).cast("bigint")
    )
    return numbered.drop("_pid", "_rid", "_first", "_start")


def with_previous_within(
    df: DataFrame, group: Sequence[str], order: Sequence[str], name: str = "previous"
) -> DataFrame:
    """``df`` with the row before each in its group, as a struct; null for the first.

    ``group`` columns must not be null and ``order`` columns ascend.  Like
    positions, a group is cut into parts by range; each part's first row takes
    the last row of the part before.
    """
    row, keys = F.struct(*df.columns), [F.col(c) for c in (*group, *order)]
    tagged = cut_lineage(df.repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id()))
    lasts = tagged.groupBy("_pid", *group).agg(F.max_by(row, F.struct(*order)).alias("_last"))
    before = F.lag("_last").over(Window.partitionBy(*group).orderBy("_pid"))
    ends = lasts.select("_pid", *group, before.alias("_before"))
    part = Window.partitionBy("_pid", *group).orderBy(*order)
    return tagged.join(ends, ["_pid", *group]).select(*df.columns, F.coalesce(F.lag(row).over(part), "_before").alias(name))


def running_sums_within(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], values: dict[str, Column]
) -> DataFrame:
    """``df`` with, per group, running sums of ``values`` in ``order`` (current row included).

    The rows are range-partitioned on the group and the order, so a group
    with most of the rows spans many partitions; each (partition, group) part
    is summed by a window over that part alone, and the totals of the group's
    earlier parts (a small table, one row per part) are added.
    """
    keys = [F.col(g).asc_nulls_last() for g in group] + list(order)
    tagged = cut_lineage(df.repartitionByRange(*keys).withColumn("_pid", F.spark_partition_id()))
    part = Window.partitionBy("_pid", *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.select("*", *[F.sum(v).over(part).alias(f"_run_{k}") for k, v in values.items()])
    totals = tagged.groupBy("_pid", *group).agg(*[F.sum(v).alias(f"_tot_{k}") for k, v in values.items()])
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_pid", *group, *[F.coalesce(F.sum(f"_tot_{k}").over(before), F.lit(0.0)).alias(f"_off_{k}") for k in values]
    )
    out = local.join(offsets, ["_pid", *group])
    for k in values:
        out = out.withColumn(k, F.col(f"_run_{k}") + F.col(f"_off_{k}"))
    return out.drop("_pid", *[f"_{p}_{k}" for k in values for p in ("run", "off")])
