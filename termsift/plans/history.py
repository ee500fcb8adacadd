"""The corpus over time: searches as they stood at past times, and what changed between versions of a file."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.functions.text import fold_case, idf, log10_tf
from termsift.operators.ranking import score_order, with_position_within
from termsift.operators.search import query_frame
from termsift.plans.incremental import file_counts
from termsift.sources.corpus import is_hidden, split_pieces

DAY_MICROS = 86_400_000_000


def version_order(source_files: DataFrame):
    """A path's versions from the oldest to the current one."""
    return Window.partitionBy("path").orderBy(F.col("modified_at").asc_nulls_first(), "file_id")


def day_ends(source_files: DataFrame) -> list[dt.datetime]:
    """Every midnight (UTC) that ends a day on which files arrived."""
    day = F.floor(F.unix_micros("arrived_at") / DAY_MICROS) + 1
    days = source_files.where(F.col("arrived_at").isNotNull()).select(day.alias("day")).distinct().orderBy("day").collect()
    return [dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=r.day) for r in days]


def valid_versions(source_files: DataFrame, times: Sequence[dt.datetime]) -> DataFrame:
    """``as_of, file_id, doc_id``: the visible files that were current at each time.

    A version is current from its arrival until a newer version of its path arrives, so the
    listing is read once, whatever the number of times.
    """
    newer = version_order(source_files).rowsBetween(1, Window.unboundedFollowing)
    spans = source_files.withColumn("until", F.min("arrived_at").over(newer)).where(~is_hidden(F.col("base_name")))

    def covers(t: Column) -> Column:
        return (F.unix_micros("arrived_at") <= t) & F.coalesce(F.unix_micros("until") > t, F.lit(True))

    start = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    aware = {t if t.tzinfo else t.replace(tzinfo=dt.timezone.utc) for t in times}
    micros = F.array(*[F.lit((t - start) // dt.timedelta(microseconds=1)).cast("bigint") for t in sorted(aware)])
    each = spans.select("file_id", F.col("base_name").alias("doc_id"), F.explode(F.filter(micros, covers)).alias("t"))
    return each.select(F.timestamp_micros("t").alias("as_of"), "file_id", "doc_id")


def search_as_of(source_files: DataFrame, file_lines: DataFrame, terms: Sequence[str], times: Sequence[dt.datetime]) -> DataFrame:
    """``as_of, position, doc_id, score``: the ranked results of a search as they stood at each of ``times``.

    Only postings of the searched terms are kept, once for each file version, and then counted for each
    time at which that version was current.
    """
    pieces = Counter(r.term for r in query_frame(source_files.sparkSession, terms).collect())
    valid = valid_versions(source_files, times)
    n_files = valid.groupBy("as_of").agg(F.count(F.lit(1)).alias("n_docs"))
    counts = file_counts(file_lines, source_files.select("file_id").distinct(), sorted(pieces))
    held = counts.join(valid, "file_id").groupBy("as_of", "term", "doc_id").agg(F.sum("n").alias("n"))
    dfreq = held.groupBy("as_of", "term").agg(F.count(F.lit(1)).alias("df"))
    # One row for each time and term of the search.
    weighed = held.join(F.broadcast(dfreq.join(n_files, "as_of")), ["as_of", "term"])
    repeats = F.element_at(F.create_map(*[F.lit(x) for pair in pieces.items() for x in pair]), F.col("term"))
    weight = log10_tf("n") * idf("n_docs", "df") * repeats
    scores = weighed.groupBy("as_of", "doc_id").agg(F.sum(weight).alias("score"))
    ranked = with_position_within(scores, ["as_of"], score_order(tie_places=9))
    return ranked.select("as_of", "position", "doc_id", "score")


def search_as_of_job(
    source_files: DataFrame, file_lines: DataFrame, terms: Sequence[str], times: Sequence[dt.datetime], output: str
) -> str:
    """Store the results of ``search_as_of``; fails if ``output`` exists."""
    search_as_of(source_files, file_lines, terms, times).write.mode("errorifexists").parquet(output)
    return output


def version_changes(source_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """``path, file_id, previous_file_id, n_same, n_added, n_removed`` for each version of a file but the first.

    Lines are compared as a bag: each counts for its own version and against the next one, and both
    sides meet under the line's text, so even a very long file is compared by many tasks.
    """
    versions = source_files.where(~is_hidden(F.col("base_name"))).select(
        "path", "file_id", F.lag("file_id").over(version_order(source_files)).alias("previous_file_id")
    )
    later = versions.where("previous_file_id IS NOT NULL")
    sides = later.select(F.col("file_id").alias("of"), F.inline(F.expr("array(struct(file_id, 1 AS new), struct(previous_file_id AS file_id, 0 AS new))")))
    once = file_lines.where(F.col("line").isNotNull()).select("file_id", "byte_offset", "line").dropDuplicates(["file_id", "byte_offset"])
    lines = split_pieces(once).groupBy("file_id", "text").agg(F.count(F.lit(1)).alias("n"))
    both = lines.join(sides, "file_id").groupBy("of", "text").agg(
        F.sum(F.col("n") * F.col("new")).alias("a"), F.sum(F.col("n") * (1 - F.col("new"))).alias("b")
    )
    changes = both.groupBy("of").agg(
        F.sum(F.least("a", "b")).alias("n_same"), F.sum(F.greatest(F.col("a") - F.col("b"), F.lit(0))).alias("n_added"),
        F.sum(F.greatest(F.col("b") - F.col("a"), F.lit(0))).alias("n_removed"),
    )
    zero = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_same", "n_added", "n_removed")]
    return later.join(changes, F.col("file_id") == F.col("of"), "left").select("path", "file_id", "previous_file_id", *zero)


def version_changes_job(source_files: DataFrame, file_lines: DataFrame, output: str) -> str:
    """Store the report of ``version_changes``; fails if ``output`` exists."""
    version_changes(source_files, file_lines).write.mode("errorifexists").parquet(output)
    return output
