"""From raw documents to token ids: quality, rules, near duplicates, mixing, encoding.

Each stage takes the session, the documents its predecessor kept and the folder
of tables, and returns the documents it keeps with their columns; the last
returns token ids.  Between stages the documents are written and read back, so a
stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm import bpe, near_duplicates, quality_classifier, quality_rules, queries
from termsift.llm.store import stored
from termsift.plans.tables import table


def chosen(docs: DataFrame, verdict: Column) -> DataFrame:
    """The rows of ``docs`` whose ``verdict`` holds.

    The optimizer would move a filter below the columns it reads and so repeat the whole tree of
    expressions behind a verdict many times.  It leaves a list alone that holds one item or none,
    and is random to its eyes.
    """
    items = F.when(verdict & (F.rand() >= 0), F.array(F.lit(True)))
    return docs.select("*", F.explode(items).alias("_keep"))


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the folder's labels."""
    scored = quality_classifier.score_documents(docs, queries.learn_quality(spark, folder))
    return chosen(scored, F.col("score") >= queries.GOOD_SCORE).select(docs.columns)


def keep_well_formed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return chosen(quality_rules.judge_documents(docs), F.col("kept")).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, linked at a similarity of 0.8 or more."""
    groups = near_duplicates.group_near_duplicates(docs)
    dropped = groups.where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of the training mix, with or without id, each as often as the mix repeats it."""
    whole = docs.withColumn("document", F.struct(*docs.columns))
    mixed = queries.mix_by_source(whole, "document").where("taken > 0")
    repeats = F.sequence(F.lit(1), (F.col("taken") / F.col("size")).cast("int"))
    return mixed.select("document", F.explode(repeats)).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """``doc_id, ids``: the token ids of each document."""
    return bpe.encode_documents(docs, queries.tokenizer_path())


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_well_formed),
    ("near duplicates", keep_one_of_each),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, applied to the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
