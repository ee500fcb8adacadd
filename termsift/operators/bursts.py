"""Hours in which a search term is suddenly popular."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.operators.requests import distinct_requests, hour_of, request_pieces


def bursty_terms(requests: DataFrame, factor: float = 5.0, entry: float = 3.0) -> DataFrame:
    """``term, started, ended, n_requests, weight`` of every burst of a search term.

    An hour is calm, with the term in its usual share of requests, or bursty, with ``factor`` times
    that; entering a burst costs ``entry``.  The cheapest course is found for each term over the hours
    that use it: a burst never begins or ends in another, and what it costs to stay in one across
    others follows from the requests in between.  Hours are numbered by the calendar, so each
    task knows them all.
    """
    reqs = distinct_requests(requests).select("request_id", hour_of("sent_at").alias("hour"))
    hours = reqs.groupBy("hour").agg(F.count(F.lit(1)).alias("d")).orderBy("hour").toPandas()
    sizes, total = hours["d"].tolist(), int(hours["d"].sum())
    before = [0, *hours["d"].cumsum().tolist()]
    number = {h: i for i, h in enumerate(hours["hour"])}
    stamps = hours["hour"].tolist()

    def course(table: pd.DataFrame) -> pd.DataFrame:
        table = table.sort_values("hour")
        share, found = table["r"].sum() / total, []
        if factor * share < 1:
            up, down = math.log(factor), math.log((1 - share) / (1 - factor * share))
            at, used = [number[h] for h in table["hour"]], table["r"].tolist()
            # Best (gain, minus bursty hours) after each hour, in a burst and overall, and where that burst began.
            calm, burst, last, ends = (0.0, 0), None, None, [((0.0, 0), None)]
            for i, (hour, r) in enumerate(zip(at, used, strict=True)):
                gain = r * up - (sizes[hour] - r) * down
                begin = (calm[0] - entry + gain, calm[1] - 1), i
                if burst:
                    stay = (burst[0][0] - (before[hour] - before[last + 1]) * down + gain, burst[0][1] - (hour - last)), burst[1]
                    begin = max(begin, stay, key=lambda b: b[0])
                burst, last = begin, hour
                ends.append((burst[0], burst[1]) if burst[0] > calm else (calm, None))
                calm = ends[-1][0]
            i = len(at)
            while i:
                first = ends[i][1]
                if first is None:
                    i -= 1
                    continue
                a, b, n = at[first], at[i - 1], sum(used[first:i])
                weight = n * up - (before[b + 1] - before[a] - n) * down
                found.append((table["term"].iloc[0], stamps[a], stamps[b], n, weight))
                i = first
        return pd.DataFrame(found, columns=["term", "started", "ended", "n_requests", "weight"])

    uses = request_pieces(distinct_requests(requests)).select("request_id", "term").distinct().join(reqs, "request_id")
    counted = uses.groupBy("term", "hour").agg(F.count(F.lit(1)).alias("r"))
    return counted.groupBy("term").applyInPandas(course, "term string, started timestamp, ended timestamp, n_requests bigint, weight double")
