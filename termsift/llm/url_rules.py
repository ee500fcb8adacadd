"""Allow and block rules on hosts and paths, matched by one sorted sweep.

A host's labels in reverse (``net.example.``) make each rule's host a prefix of
its subdomains, and so an interval in sort order; intervals nest or are disjoint.
Sorted together with the URLs' hosts, each boundary of an interval carries the
stack of rules active from there on, and a URL takes the last stack before it.
URLs are dealt at random to many sweeps, each with all boundaries, so a host with
a third of all pages is as even as any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SWEEPS_PER_PARTITION = 8


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?`` or ``#``, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def sort_key(host: Column) -> Column:
    """The labels of a host in reverse, each followed by a dot."""
    return F.concat(F.array_join(F.reverse(F.split(host, "[.]")), "."), F.lit("."))


def boundaries(rules: DataFrame) -> DataFrame:
    """``key, stack``: the rules active from each boundary of a rule's interval on."""
    parsed = rules.select(
        sort_key(F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER)).alias("host"),
        F.struct(
            F.length("rule").alias("size"),
            "rule",
            F.expr("substring(rule, instr(rule, '/'))").alias("path"),
            "verdict",
        ).alias("r"),
    )
    at_host = parsed.groupBy("host").agg(F.collect_set("r").alias("own"))
    labels = F.split(F.expr("substring(host, 1, length(host) - 1)"), "[.]")
    # A host lies below each prefix of its own key, itself included.
    prefixes = "transform(sequence(1, size(labels)), n -> concat(array_join(slice(labels, 1, n), '.'), '.'))"
    above = at_host.withColumn("labels", labels).select(
        F.col("host").alias("key"), F.explode(F.expr(prefixes)).alias("host")
    )
    active = above.join(at_host, "host")
    opens = active.groupBy("key").agg(F.flatten(F.collect_list("own")).alias("stack"))
    outer = F.flatten(F.collect_list(F.when(F.col("host") != F.col("key"), F.col("own"))))
    # '/' follows '.' in sort order, so it closes the interval of all keys that begin with the host's.
    closes = active.groupBy("key").agg(outer.alias("stack")).withColumn(
        "key", F.expr("concat(substring(key, 1, length(key) - 1), '/')")
    )
    return opens.union(closes)


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """``page_id, host, path, rule, verdict`` for each row of ``pages`` (``page_id, url``).

    ``rules`` has ``rule`` (a host, a slash and the start of a path) and
    ``verdict``.  A rule fits its host and all subdomains if the URL's path
    starts with the rule's; the longest fitting rule decides (of equally long
    ones the last in sort order), without one ``rule`` is null and ``verdict``
    is ``otherwise``.

    A null URL, or one without ``://``, has an empty host and path, which no rule
    fits.  Repeated rows are each judged; other columns are ignored.
    """
    sweeps = SWEEPS_PER_PARTITION * int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path")).select(
        F.pmod(F.xxhash64("page_id", "host", "path"), F.lit(sweeps)).alias("sweep"),
        sort_key(F.col("host")).alias("key"),
        F.lit(True).alias("is_page"),
        "page_id",
        "host",
        "path",
    )
    every = boundaries(rules).withColumn("sweep", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(sweeps - 1))))
    events = urls.unionByName(every.withColumn("is_page", F.lit(False)), allowMissingColumns=True)
    so_far = Window.partitionBy("sweep").orderBy("key", "is_page").rowsBetween(Window.unboundedPreceding, 0)
    swept = events.withColumn("active", F.last("stack", ignorenulls=True).over(so_far)).where("is_page")
    fitting = F.filter("active", lambda r: F.startswith(F.col("path"), r["path"]))
    return swept.withColumn("best", F.array_max(fitting)).select(
        "page_id",
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )
