"""Quality rules that stop at the first rejection, most effective rule first.

Each rule is an expression over a document's text and statistics.  On a sample,
every rule is timed and the share it rejects is counted; the rules are then
tried in order of rejections per second.  A document's verdict doesn't depend on
that order, only the work does.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.llm.store import stored
from termsift.llm.words import WORD, word_array

WINDOW = 5
SAMPLE_ROWS = 2000
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """A reason to reject a document: SQL over ``text``, ``words`` and the columns of ``with_statistics``."""

    name: str
    rejects: str


#: What any document must pass.
BASE_RULES = [
    Rule("few words", "n_words < 10"),
    Rule("repeated passages", "100 * n_repeat_words > 20 * n_words"),
]
#: Signs of broken extraction, tables, lists and generated filler.
RULES = [
    Rule("symbols", "n_symbols > 0.1 * n_words"),
    Rule("repeated lines", f"n_dup_lines > 3 AND n_dup_lines > 0.3 * size(filter(split(text, '\\n'), l -> l rlike '{WORD}'))"),
    Rule("word length", "word_chars NOT BETWEEN 2 * n_words AND 20 * n_words"),
    Rule("few letters", r"length(regexp_replace(text, '\\P{L}+', '')) < 0.6 * word_chars"),
    Rule("repeated words", "size(filter(words, (w, i) -> i > 0 AND w = get(words, i - 1))) > 0.1 * n_words"),
]


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``words`` and ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of the whole ``text``.

    ``n_repeat_words`` counts the words inside five-word windows that occur more
    than once in the text.  Windows are compared by hash: sorted by it, repeats
    are next to each other, and their positions tell which words they cover.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    symbols = F.length(text) - F.length(F.translate(text, SYMBOLS, ""))
    steps = docs.withColumn("words", word_array(F.col("text"))).withColumns(
        {
            "n_words": F.size("words").cast("bigint"),
            "word_chars": F.length(F.array_join("words", "")).cast("bigint"),
            "n_symbols": symbols.cast("bigint"),
            "_lines": lines,
            "_hashes": F.transform("words", lambda w: F.xxhash64(w)),
        }
    )
    window = F.transform(
        F.sequence(F.lit(0), F.size("_hashes") - WINDOW),
        lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]),
    )
    steps = steps.withColumns(
        {
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
            "_windows": F.when(F.col("n_words") > WINDOW, window).otherwise(F.array().cast("array<bigint>")),
        }
    )
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    steps = steps.withColumn("_sorted", F.when(some, placed))
    repeated = F.transform(
        "_sorted",
        lambda x, k: F.when(
            (x["h"] == F.get("_sorted", k - 1)["h"]) | (x["h"] == F.get("_sorted", k + 1)["h"]), x["i"]
        ),
    )
    steps = steps.withColumn("_at", F.sort_array(F.array_compact(repeated)))
    covered = F.transform("_at", lambda i, k: F.least(F.lit(WINDOW), F.get("_at", k + 1) - i))
    total = F.aggregate(covered, F.lit(0), lambda a, n: a + n)
    return steps.withColumn("n_repeat_words", F.coalesce(total, F.lit(0)).cast("bigint")).drop(
        "_lines", "_hashes", "_windows", "_sorted", "_at"
    )


def order_rules(docs: DataFrame, rules: list[Rule], rows: int = SAMPLE_ROWS) -> list[Rule]:
    """``rules`` by rejections per second on a sample of about ``rows`` of ``docs``, the most first."""
    n = docs.count()
    if n == 0:
        return rules
    part = docs.sample(min(1.0, rows / n), seed=7).select("text")
    sample = stored(with_statistics(part), "rule-sample").coalesce(1)

    def run(rejects: str) -> tuple[float, int]:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(F.expr(rejects))).first()[0]
        return time.perf_counter() - began, rejected

    run("n_words < 0")  # the first run also compiles what all share
    idle, _ = run("n_words < 1")
    rated = [(rejected / max(seconds - idle, 0.001), rule) for rule in rules for seconds, rejected in [run(rule.rejects)]]
    return [rule for _, rule in sorted(rated, key=lambda x: -x[0])]


def first_rejection(rules: list[Rule]) -> Column:
    """The name of the first rule that rejects a row, else null; later rules aren't evaluated."""
    cases = F.lit(None).cast("string")
    for rule in reversed(rules):
        cases = F.when(F.expr(rule.rejects), F.lit(rule.name)).otherwise(cases)
    return cases


def judge_documents(docs: DataFrame, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` (with ``text``) with its statistics, ``base_failed`` and ``kept``.

    ``base_failed`` tells whether a rule of ``BASE_RULES`` rejects the document;
    ``kept`` whether none of them nor of ``rules`` does.  A null text has no
    words and fails.  Columns that bear the name of a statistic are replaced;
    rows are neither dropped nor merged.
    """
    ordered = order_rules(docs, rules)
    judged = with_statistics(docs).withColumn("base_failed", F.expr(" OR ".join(f"({r.rejects})" for r in BASE_RULES)))
    kept = F.when(F.col("base_failed"), False).otherwise(first_rejection(ordered).isNull())
    return judged.withColumn("kept", kept).drop("words")
