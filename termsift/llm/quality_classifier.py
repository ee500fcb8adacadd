"""A quality classifier made of readable rules.

Shallow trees are fitted to statistics of labelled texts.  Every path from a
root is a conjunction of bounds on statistics; a logistic regression with an L1
penalty weights them and drops most.  What remains is compiled into one column
expression, so scoring a corpus runs no model code.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsift.llm.store import stored
from termsift.llm.words import word_array

LABELLED_ROWS = 20_000
TREES, DEPTH = 16, 3
PENALTY = 0.002


@dataclass(frozen=True)
class Bound:
    """``statistic <= limit``, or ``> limit`` if ``above``."""

    statistic: str
    above: bool
    limit: float

    def holds(self) -> Column:
        return F.col(self.statistic) > self.limit if self.above else F.col(self.statistic) <= self.limit


Path = tuple[Bound, ...]


@dataclass(frozen=True)
class RuleModel:
    """Weighted conjunctions of bounds and an intercept, on the logistic scale."""

    intercept: float
    rules: tuple[tuple[Path, float], ...]

    def score(self) -> Column:
        """The probability of a good document, from the columns of ``with_text_statistics``."""
        total = F.lit(self.intercept)
        for path, weight in self.rules:
            total = total + F.when(all_hold(path), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def all_hold(path: Path) -> Column:
    holds = path[0].holds()
    for bound in path[1:]:
        holds = holds & bound.holds()
    return holds


def share(part: Column, whole: Column) -> Column:
    return F.coalesce(part / F.nullif(whole, F.lit(0)), F.lit(0.0))


def count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def statistics(text: Column) -> dict[str, Column]:
    """What the rules may use, all 0 for an empty text.  ``_words`` and ``_lines`` hold the text's parts."""
    n_words, n_chars = F.size("_words"), F.length(text)
    repeats = F.filter("_words", lambda w, i: (i > 0) & (w == F.get("_words", i - 1)))
    return {
        "s_words": F.log1p(n_words.cast("double")),
        "s_word_length": share(n_chars, n_words),
        "s_distinct_words": share(F.size(F.array_distinct("_words")), n_words),
        "s_repeated_words": share(F.size(repeats), n_words),
        "s_symbols": share(count_of(text, "#*$%&<>{}=+~^@_"), n_words),
        "s_bars": share(count_of(text, "|"), n_words),
        "s_stops": share(count_of(text, ".,"), n_words),
        "s_digits": share(count_of(text, "0123456789"), n_chars),
        "s_capitals": share(count_of(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), n_words),
        "s_repeated_lines": share(F.size("_lines") - F.size(F.array_distinct("_lines")), F.size("_lines")),
    }


STATISTICS = [
    "s_words", "s_word_length", "s_distinct_words", "s_repeated_words", "s_symbols",
    "s_bars", "s_stops", "s_digits", "s_capitals", "s_repeated_lines",
]


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with the columns of ``STATISTICS``, computed from the whole ``text`` (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumns({"_words": word_array(text), "_lines": F.split(text, "\n")})
    return split.withColumns(statistics(text)).drop("_words", "_lines")


def paths(node, features: list[str], above: Path = ()) -> set[Path]:
    """All conjunctions on the way from a tree's root to each other node."""
    if node.getClass().getSimpleName() == "LeafNode":
        return set()
    split, found = node.split(), set()
    for child, is_above in ((node.leftChild(), False), (node.rightChild(), True)):
        path = (*above, Bound(features[split.featureIndex()], is_above, split.threshold()))
        found |= {path} | paths(child, features, path)
    return found


def draw_labels(labels: DataFrame, rows: int = LABELLED_ROWS, seed: int = 11) -> DataFrame:
    """About ``rows`` rows of ``labels`` (``doc_id, label``) that have a label, chosen by a hash of their id; all if there are fewer."""
    labels = labels.where("label IS NOT NULL")
    n = labels.count()
    return labels.where(F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(n)) < rows) if n > rows else labels


def fit_rules(labelled: DataFrame, rows: int = LABELLED_ROWS, seed: int = 11) -> RuleModel:
    """Fit a model to ``labelled`` (``text``, ``label`` 0 or 1), of which about ``rows`` rows are used at most.

    The sample is drawn at random with a seed.  Rows without a label are ignored.  With labels
    of one kind only, or none, every text gets the same score.
    """
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    labelled = labelled.where("label IS NOT NULL").select("text", F.col("label").cast("double").alias("label"))
    n = labelled.count()
    part = labelled.sample(min(1.0, rows / n), seed=seed) if n else labelled
    sample = stored(with_text_statistics(part).drop("text"), "labelled-statistics").coalesce(4).cache()
    total, good = sample.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, total):
        return RuleModel(math.log((good + 0.5) / (total - good + 0.5)), ())
    features = VectorAssembler(inputCols=STATISTICS, outputCol="features")
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, seed=seed)
    trees = forest.fit(features.transform(sample)).trees
    found = sorted(set().union(*(paths(t._call_java("rootNode"), STATISTICS) for t in trees)), key=repr)
    if not found:
        return RuleModel(math.log(good / (total - good)), ())
    held = sample.select("label", F.array(*[all_hold(p).cast("double") for p in found]).alias("held"))
    from pyspark.ml.functions import array_to_vector

    lasso = LogisticRegression(elasticNetParam=1.0, regParam=PENALTY, standardization=False, maxIter=60)
    model = lasso.fit(held.select("label", array_to_vector("held").alias("features")))
    sample.unpersist()
    weighted = zip(found, model.coefficients.toArray().tolist(), strict=True)
    return RuleModel(model.intercept, tuple((p, w) for p, w in weighted if w))


def score_documents(docs: DataFrame, model: RuleModel) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, for the whole ``text`` of each row.

    Null and empty texts get the score of a text whose statistics are all 0.
    Rows are neither dropped nor merged; a column named ``score`` is replaced.
    """
    return with_text_statistics(docs).withColumn("score", model.score()).drop(*STATISTICS)
