"""Typed readers for text records stored by earlier counting, indexing and search runs.

Stored lines have fixed layouts, parsed from the right so that odd terms and
document names survive:

* counts, tf, index: ``term#####doc<whitespace>value``
* staged_tf: ``term#####doc#####N<TAB>tf``
* scores, ranking: ``doc<whitespace>score``

The value is the last run without whitespace; the document name is the text
between the last ``#####`` before it and the whitespace, so it may hold
spaces; the term is everything before and may be empty, hold spaces or start
with ``#``.  A line that appears twice (a re-written part file) counts once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.functions.numbers import WHOLE_PATTERN, is_finite, is_number

# Whitespace as Java's \s sees it, spelled out so every regex engine agrees.
WS = r"[ \t\n\x0B\f\r]"
NON_WS = r"[^ \t\n\x0B\f\r]"
# key <whitespace> value, the value being the last run without whitespace.
KEY_VALUE = r"(?s)^(.*" + NON_WS + ")" + WS + "+(" + NON_WS + r"+)\z"
# key, then the last "#####", then the rest.
LAST_SEPARATOR = r"(?s)^(.*)#####(.*)\z"
# staged key: text, the last "#####", then decimal digits.
STAGED_KEY = r"(?s)^(.*)#####([0-9]+)\z"
# staged line: key <TAB> tf, the tf holding no whitespace.
STAGED_LINE = r"(?s)^(.*)\t(" + NON_WS + r"+)\z"

POSTING_KINDS = ("counts", "tf", "index")
STAGED_KINDS = ("staged_tf",)
SCORE_KINDS = ("scores", "ranking")


def distinct_lines(records: DataFrame, kinds=None) -> DataFrame:
    """One row per (path, line_no), optionally only of some kinds."""
    if kinds is not None:
        records = records.where(F.col("kind").isin(list(kinds)))
    return records.dropDuplicates(["path", "line_no"])


def parse_posting(lines: DataFrame) -> DataFrame:
    """Adds ``term, doc_id, raw`` to ``lines``; ``doc_id`` is "" when the layout doesn't fit.

    Each regex group is extracted once, in its own projection; a pattern that
    doesn't match yields "", and a fitting line always has a non-empty key,
    value and document name.
    """
    line = F.col("line")
    split = lines.withColumn("_key", F.regexp_extract(line, KEY_VALUE, 1)).withColumn(
        "raw", F.regexp_extract(line, KEY_VALUE, 2)
    )
    return (
        split.withColumn("term", F.regexp_extract("_key", LAST_SEPARATOR, 1))
        .withColumn("doc_id", F.regexp_extract("_key", LAST_SEPARATOR, 2))
        .drop("_key")
    )


def parse_staged(lines: DataFrame) -> DataFrame:
    """Adds ``term, doc_id, n_docs, raw``; ``doc_id`` is "" when the layout doesn't fit."""
    line = F.col("line")
    split = lines.withColumn("_key", F.regexp_extract(line, STAGED_LINE, 1)).withColumn(
        "raw", F.regexp_extract(line, STAGED_LINE, 2)
    )
    keyed = split.withColumn("_rest", F.regexp_extract("_key", STAGED_KEY, 1)).withColumn(
        "n_docs", F.regexp_extract("_key", STAGED_KEY, 2).try_cast("bigint")
    )
    parsed = keyed.withColumn("term", F.regexp_extract("_rest", LAST_SEPARATOR, 1)).withColumn(
        "doc_id", F.regexp_extract("_rest", LAST_SEPARATOR, 2)
    )
    fits = (F.col("doc_id") != "") & F.col("n_docs").isNotNull()
    return parsed.withColumn("doc_id", F.when(fits, F.col("doc_id")).otherwise(F.lit(""))).drop("_key", "_rest")


def parse_score(lines: DataFrame) -> DataFrame:
    """Adds ``doc_id, raw``; ``doc_id`` is "" when the layout doesn't fit."""
    line = F.col("line")
    return lines.withColumn("doc_id", F.regexp_extract(line, KEY_VALUE, 1)).withColumn(
        "raw", F.regexp_extract(line, KEY_VALUE, 2)
    )


def read_postings(records: DataFrame, kinds=POSTING_KINDS) -> DataFrame:
    """``run_id, kind, path, line_no, term, doc_id, value`` of well-formed posting lines.

    Lines that don't fit the layout or whose value is not a number give no row.
    """
    parsed = parse_posting(distinct_lines(records, kinds).select("run_id", "kind", "path", "line_no", "line"))
    return parsed.where((F.col("doc_id") != "") & is_number(F.col("raw"))).select(
        "run_id", "kind", "path", "line_no", "term", "doc_id", F.col("raw").try_cast("double").alias("value")
    )


def read_staged_tf(records: DataFrame) -> DataFrame:
    """``run_id, path, line_no, term, doc_id, n_docs, tf`` of well-formed staged lines."""
    parsed = parse_staged(distinct_lines(records, STAGED_KINDS).select("run_id", "path", "line_no", "line"))
    return parsed.where((F.col("doc_id") != "") & is_number(F.col("raw"))).select(
        "run_id", "path", "line_no", "term", "doc_id", "n_docs", F.col("raw").try_cast("double").alias("tf")
    )


def read_scores(records: DataFrame, kinds=SCORE_KINDS) -> DataFrame:
    """``run_id, kind, path, line_no, doc_id, score, ok``: one row per distinct line.

    ``ok`` is true when the line fits and its score is a number; otherwise
    ``doc_id`` and ``score`` are null.
    """
    parsed = parse_score(distinct_lines(records, kinds).select("run_id", "kind", "path", "line_no", "line"))
    ok = (F.col("doc_id") != "") & is_number(F.col("raw"))
    return parsed.select(
        "run_id",
        "kind",
        "path",
        "line_no",
        F.when(ok, F.col("doc_id")).alias("doc_id"),
        F.when(ok, F.col("raw").try_cast("double")).alias("score"),
        ok.alias("ok"),
    )


def is_digits(raw: Column) -> Column:
    """True when a stored count is decimal digits only."""
    return F.coalesce(raw.rlike(WHOLE_PATTERN), F.lit(False))


def _reason(numeric) -> F.Column:
    raw = F.col("raw")
    return (
        F.when(F.col("line").rlike("^" + WS + r"*\z"), "blank")
        .when(F.col("doc_id") == "", "layout")
        .when(~numeric(raw), "number")
        .when(~is_finite(raw.try_cast("double")), "nonfinite")
    )


def validate_stored_records(records: DataFrame) -> DataFrame:
    """Lines that fail the layout of their kind, with a reason.

    ``blank``: empty or whitespace only; ``layout``: doesn't fit; ``number``:
    the value is not a number (counts: not digits only); ``nonfinite``: NaN or
    infinite.  Lines passing every check give no row.  Repeats of a line are copies,
    so they are looked for among the failing lines only and the others stay where they are.
    """
    lines = records.select("run_id", "kind", "path", "line_no", "line")
    kind = F.col("kind")
    post = parse_posting(lines.where(kind.isin(*POSTING_KINDS)))
    post = post.withColumn("reason", F.when(kind == "counts", _reason(is_digits)).otherwise(_reason(is_number)))
    staged = parse_staged(lines.where(kind.isin(*STAGED_KINDS))).withColumn("reason", _reason(is_number))
    scores = parse_score(lines.where(kind.isin(*SCORE_KINDS))).withColumn("reason", _reason(is_number))
    other = lines.where(~kind.isin(*POSTING_KINDS, *STAGED_KINDS, *SCORE_KINDS)).withColumn("reason", F.lit("layout"))
    cols = ["run_id", "kind", "path", "line_no", "line", "reason"]
    checked = post.select(cols).unionByName(staged.select(cols)).unionByName(scores.select(cols)).unionByName(
        other.select(cols)
    )
    return distinct_lines(checked.where(F.col("reason").isNotNull()))
