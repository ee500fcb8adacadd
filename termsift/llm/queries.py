"""Each operator applied to a folder of tables, with the parameters used in production.

Functions take a session and the folder that holds ``documents.parquet``,
``labels.parquet`` and ``pages.parquet``.  The tokenizer comes from the folder
named by ``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsift.llm import bpe, fingerprints, language, mixing, near_duplicates, quality_classifier, quality_rules
from termsift.llm import token_counts, token_files, url_rules, vector_search
from termsift.llm.words import word_count
from termsift.operators.ranking import with_position
from termsift.plans.tables import table
from termsift.session import checkpoint_root, new_output_dir

END_OF_DOCUMENT = 2
GOOD_SCORE = 0.3
TOKENIZER = "word_bpe_49k.json"
URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def tokenizer_path(name: str = TOKENIZER) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def fold(doc_id: Column, folds: int) -> Column:
    """A fixed split of documents for held-out tests."""
    return F.crc32(doc_id.cast("string")) % folds


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and which documents exceed a context of 2048.

    Counts are kept in one folder below the checkpoint folder, so later calls encode only new texts.
    """
    cache = os.path.join(checkpoint_root(spark), "token-counts")
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_path(), cache)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(fold(F.col("doc_id"), 4) == 2, F.lit(False))
    learned = language.learn_languages(docs.where(~held_out))
    found = language.identify_languages(docs, *learned)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, and how they react to an edit of half its text."""
    return fingerprints.compare_with_edits(table(spark, folder, "documents"))


def mix_by_source(docs: DataFrame, *carried: str) -> DataFrame:
    """``doc_id, size, source_size, target, taken``: sources in order weigh 5, 2 and 1, repeating; the mix is as large as ``docs``.

    Columns named in ``carried`` follow.
    """
    sized = docs.select("doc_id", F.array("source").alias("sources"), word_count(F.col("text")).alias("size"), *carried)
    numbered = with_position(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    weights = numbered.select("source", F.element_at(F.array(*map(F.lit, (5, 2, 1))), ((F.col("position") - 1) % 3 + 1).cast("int")).alias("weight"))
    mixed, targets = mixing.mix_sources(sized, weights)
    totals = targets.select(F.array("source").alias("sources"), F.col("size").alias("source_size"), "target")
    return mixing.joined(mixed, totals, "sources").select("doc_id", "size", "source_size", "target", "taken", *carried)


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The words a training mix takes of every document."""
    return mix_by_source(table(spark, folder, "documents"))


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    judged = quality_rules.judge_documents(table(spark, folder, "documents").select("doc_id", "text"))
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select("doc_id", *columns)


def document_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    encoded = bpe.encode_documents(table(spark, folder, "documents"), tokenizer_path())
    shown = F.array_join(F.col("ids").cast("array<string>"), " ")
    digests = encoded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(shown, 256).alias("ids_sha256"), "ids")
    decoded = bpe.decode_documents(digests, tokenizer_path())
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document at a similarity of 0.85, and the one document to keep of each."""
    return near_duplicates.group_near_duplicates(table(spark, folder, "documents"), percent=85)


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the URL rules allow each page."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(table(spark, folder, "pages"), rules)


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to files and list what the files hold."""
    out = new_output_dir(spark, "token-files")
    token_files.write_token_files(table(spark, folder, "documents"), tokenizer_path(), out, END_OF_DOCUMENT)
    return token_files.with_checksums(token_files.read_token_files(spark, out))


def learn_quality(spark: SparkSession, folder: str) -> quality_classifier.RuleModel:
    """A quality model from the labelled documents that aren't held out.

    Labels are drawn before they meet the documents, so no text but theirs is moved.
    """
    labels = table(spark, folder, "labels").where(fold(F.col("doc_id"), 5) != 0).select("doc_id", F.col("quality").alias("label"))
    drawn = quality_classifier.draw_labels(labels)
    return quality_classifier.fit_rules(table(spark, folder, "documents").join(F.broadcast(drawn), "doc_id").select("text", "label"))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learned from four fifths of the labels."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = quality_classifier.score_documents(docs, learn_quality(spark, folder))
    held_out = F.coalesce(fold(F.col("doc_id"), 5) == 0, F.lit(False))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    vectors = table(spark, folder, "embeddings")
    return vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"))
