"""Fingerprints of documents from the terms that tell them apart.

Very common and very rare terms say little about whether two documents are
copies.  The lexicon keeps terms within a band of inverse document frequency and
is dealt at random into ``BAGS`` subsets.  A document's fingerprint has, for each
subset that holds some of its terms, a hash of these, distinct and sorted.  An
edit changes only the subsets that hold a changed term, so the share of equal
parts tells how alike two documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termsift.llm.store import stored
from termsift.llm.words import word_array

BAGS = 128
SLOTS = 1 << 18
RAREST, COMMONEST = 0.002, 0.02


def term_hashes(text: Column) -> Column:
    """Hashes of the lower-cased words of ``text``, in order, with repeats."""
    return F.transform(word_array(F.lower(text)), lambda w: F.xxhash64(w))


def build_lexicon(docs: DataFrame, rarest: float = RAREST, commonest: float = COMMONEST) -> DataFrame:
    """One row with ``slots``: the hashes of terms that between ``rarest`` and ``commonest`` of ``docs`` (``text``) hold.

    Terms in at least a share ``s`` of documents number at most the mean count
    of distinct terms in a document divided by ``s``, whatever the corpus size.
    They are laid out by hash in ``SLOTS`` slots, each a list of its few terms.
    """
    n = F.lit(docs.count())
    held = docs.select(F.explode(F.array_distinct(term_hashes(F.col("text")))).alias("term")).groupBy("term")
    band = held.agg(F.count(F.lit(1)).alias("df")).where(
        (F.col("df") >= rarest * n) & (F.col("df") <= F.greatest(commonest * n, F.lit(1)))
    )
    slots = band.groupBy(slot(F.col("term")).alias("id")).agg(F.sort_array(F.collect_list("term")).alias("terms"))
    return (
        docs.sparkSession.range(SLOTS)
        .join(slots, "id", "left")
        .agg(F.sort_array(F.collect_list(F.struct("id", "terms"))).alias("all"))
        .select(F.col("all.terms").alias("slots"))
    )


def slot(term: Column) -> Column:
    return F.shiftrightunsigned(term, 46).cast("int")


def bag(term: Column) -> Column:
    """The subset of a term: its leading bits, so that a sorted list has each subset's terms in a row."""
    return F.shiftrightunsigned(term, 57)


def likeness(a: Column, b: Column) -> Column:
    """The share of subsets with equal parts, from 0 to 1, among those for which either fingerprint has one."""
    either = F.size(F.array_union(F.transform(a, bag), F.transform(b, bag)))
    return F.coalesce(F.size(F.array_intersect(a, b)) / F.nullif(either, F.lit(0)), F.lit(0.0))


def as_text(parts: Column) -> Column:
    """A fingerprint as a string: for each part the subset and 28 bits of the hash, in hexadecimal digits."""
    return F.array_join(F.transform(parts, lambda p: F.lower(F.left(F.lpad(F.hex(p), 16, "0"), F.lit(9)))), " ")


def add_fingerprints(rows: DataFrame, lexicon: DataFrame, **texts: str) -> DataFrame:
    """``rows`` with a fingerprint column for each ``name=text column`` given.

    A part is a 64-bit number: the subset in its leading bits, then the hash.  A
    text without terms of the lexicon has one part, a hash of all its words, so
    only equal texts match it.
    """
    slots = lexicon.scalar()
    for name, text in texts.items():
        rows = rows.withColumn("_terms", term_hashes(F.col(text))).withColumn("_slots", slots)
        known = F.filter("_terms", lambda t: F.array_contains(F.get(F.col("_slots"), slot(t)), t))
        rows = rows.withColumn("_chosen", F.array_sort(F.array_distinct(known)))
        first = F.filter(
            F.sequence(F.lit(1), F.size("_chosen")),
            lambda i: ~F.coalesce(bag(F.get("_chosen", i - 1)) == bag(F.get("_chosen", i - 2)), F.lit(False)),
        )
        rows = rows.withColumn("_first", F.when(F.size("_chosen") > 0, first))
        part = F.transform(
            "_first",
            lambda i, k: joined_bits(
                F.get("_chosen", i - 1),
                F.xxhash64(F.slice("_chosen", i, F.coalesce(F.get("_first", k + 1), F.size("_chosen") + 1) - i)),
            ),
        )
        rows = rows.withColumn(name, F.coalesce(part, F.array(F.xxhash64("_terms"))))
    return rows.drop("_terms", "_slots", "_chosen", "_first")


def joined_bits(term: Column, hashed: Column) -> Column:
    """The subset of ``term`` in the leading 7 bits, 57 bits of ``hashed`` in the others."""
    return F.shiftleft(bag(term), 57).bitwiseOR(F.shiftrightunsigned(hashed, 7))


def neighbours(docs: DataFrame) -> DataFrame:
    """``doc_id, next_id, previous_id, previous_chars`` for each distinct id; the last is followed by the first."""
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ids = docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.length("text")).alias("n_chars"))
    ranged = stored(ids.repartitionByRange(parts, "doc_id").withColumn("part", F.spark_partition_id()), "ordered-ids")
    row = F.struct("doc_id", "n_chars")
    ends = ranged.groupBy("part").agg(F.min(row).alias("low"), F.max(row).alias("high"))
    # One row per part, however many documents there are.
    order, all_parts = Window.orderBy("part"), Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    outer = ends.select(
        "part",
        F.coalesce(F.lead("low").over(order), F.first("low").over(all_parts)).alias("after"),
        F.coalesce(F.lag("high").over(order), F.last("high").over(all_parts)).alias("before"),
    )
    within = Window.partitionBy("part").orderBy("doc_id")
    linked = ranged.join(F.broadcast(outer), "part").select(
        "doc_id",
        F.coalesce(F.lead(row).over(within), "after")["doc_id"].alias("next_id"),
        F.coalesce(F.lag(row).over(within), "before").alias("previous"),
    )
    return linked.select(
        "doc_id", "next_id", F.col("previous.doc_id").alias("previous_id"), F.col("previous.n_chars").alias("previous_chars")
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How fingerprints of ``docs`` (``doc_id, text``) react when the second half of each text is replaced.

    Each text's last ``n_chars // 2`` code points are replaced by as many of the
    next document's first ones (or all it has).  The next document is that of the
    next larger ``doc_id``, after the largest the smallest.  Returns ``doc_id,
    n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``.

    A null text counts as empty.  Rows that repeat an id are each returned; a
    neighbour with several texts gives the least.  A row without id has no next
    document: nothing is put in place of its second half and ``near_next`` is 0.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    lexicon = stored(build_lexicon(docs), "lexicon")
    order = stored(neighbours(docs), "neighbours")
    added = (
        docs.join(order, "doc_id")
        .select(F.col("previous_id").alias("doc_id"), F.expr("left(text, previous_chars div 2)").alias("added"))
        .groupBy("doc_id")
        .agg(F.min("added").alias("added"))
    )
    # Every id has a next one.  Both joins take the same rows of `docs`, so these are shuffled once.
    with_added = docs.join(added, "doc_id").unionByName(
        docs.where("doc_id IS NULL").withColumn("added", F.lit(""))
    )
    edited = with_added.select(
        "doc_id",
        F.length("text").cast("bigint").alias("n_chars"),
        "text",
        F.expr("concat(left(text, length(text) - length(text) div 2), left(added, length(text) div 2))").alias("edited"),
    )
    marked = stored(
        add_fingerprints(edited, lexicon, parts="text", edited_parts="edited").select(
            "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "parts", "edited_parts"
        ),
        "fingerprints",
    )
    following = marked.groupBy("doc_id").agg(F.min("parts").alias("next_parts"))
    following = order.select("doc_id", "next_id").join(following.withColumnRenamed("doc_id", "next_id"), "next_id")
    return marked.join(following, "doc_id", "left").select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("parts")).alias("fingerprint"),
        as_text(F.col("edited_parts")).alias("edited_fingerprint"),
        likeness(F.col("parts"), F.col("edited_parts")).alias("near_edited"),
        F.coalesce(likeness(F.col("parts"), F.col("next_parts")), F.lit(0.0)).alias("near_next"),
    )
