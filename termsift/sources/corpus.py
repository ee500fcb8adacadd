"""The input corpus: which files are current, and their lines as documents.

A corpus arrives either as real text files (``read_text_files``) or as two
tables describing them: a listing of file versions (``source_files``) and the
lines a line reader delivered (``file_lines``).  Either way a document is
named by its file's base name, and files sharing a base name form one document.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A file is read in shares of about 2 ** SHARE_BITS bytes, so a huge file spans several tasks
# and the lines of any other stay together.
SHARE_BITS = 22
BOM = "﻿"


def is_hidden(base_name: Column) -> Column:
    """Hidden files have names starting with '_' or '.' and are never read."""
    return base_name.startswith("_") | base_name.startswith(".")


def resolve_file_versions(source_files: DataFrame) -> DataFrame:
    """One row per listed path: its current version and how many versions exist.

    The current version has the greatest ``modified_at`` (null lowest), ties to
    the greatest ``file_id``.  Paths compare exactly.  Hidden paths are kept and
    flagged.  A path has few versions, so one aggregation with a partial
    (map-side) step does the work.
    """
    newest = F.max(
        F.struct(
            F.col("modified_at").isNotNull().alias("has_time"),
            F.col("modified_at"),
            F.col("file_id"),
            F.col("base_name"),
        )
    )
    return (
        source_files.groupBy("path")
        .agg(newest.alias("v"), F.count(F.lit(1)).alias("n_versions"))
        .select(
            "path",
            F.col("v.file_id").alias("file_id"),
            F.col("v.base_name").alias("base_name"),
            F.col("v.modified_at").alias("modified_at"),
            "n_versions",
            is_hidden(F.col("v.base_name")).alias("hidden"),
        )
    )


def current_files(source_files: DataFrame, include_hidden: bool = False) -> DataFrame:
    """Current version of every path: ``file_id, path, base_name``."""
    files = resolve_file_versions(source_files)
    if not include_hidden:
        files = files.where(~F.col("hidden"))
    return files.select("file_id", "path", "base_name")


def files_as_of(source_files: DataFrame, cutoff) -> DataFrame:
    """The listing as it stood at ``cutoff``: only versions that had arrived."""
    return source_files.where(F.col("arrived_at") <= F.lit(cutoff).cast("timestamp"))


def corpus_size(source_files: DataFrame) -> DataFrame:
    """One row: ``n_files`` current visible files (the N of the weights) and
    ``n_docs`` distinct base names among them.  Lines play no part."""
    files = current_files(source_files)
    return files.agg(
        F.count(F.lit(1)).alias("n_files"),
        F.count_distinct("base_name").alias("n_docs"),
    )


def n_files_of(source_files: DataFrame) -> int:
    """The corpus size N as a number, for use as a literal in the weights."""
    return int(current_files(source_files).count())


def split_pieces(lines: DataFrame) -> DataFrame:
    """Cut each line at carriage returns into 0-based pieces.

    An empty piece after a final carriage return is dropped; other empty pieces
    stay.  One byte-order mark at the very start of a file is removed first.
    """
    line = F.col("line")
    no_bom = F.when(
        (F.col("byte_offset") == 0) & line.startswith(BOM), F.expr("substring(line, 2)")
    ).otherwise(line)
    parts = F.split(no_bom, "\r", -1)
    keep = F.size(parts) - F.when(F.element_at(parts, -1) == "", 1).otherwise(0)
    kept = F.when(F.size(parts) > 1, F.slice(parts, 1, keep)).otherwise(parts)
    return lines.select(
        "*", F.posexplode(kept).alias("piece", "text")
    ).drop("line")


def share_of(byte_offset: str = "byte_offset") -> Column:
    """The share of its file that a line belongs to."""
    return F.shiftright(byte_offset, SHARE_BITS)


def line_shares(source_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """``file_id, share, path, doc_id``: the shares with lines of the current, visible files."""
    held = file_lines.where(F.col("line").isNotNull()).select("file_id", share_of().alias("share")).distinct()
    files = current_files(source_files).withColumnRenamed("base_name", "doc_id")
    return files.join(held, "file_id").select("file_id", "share", "path", "doc_id")


def lines_of_shares(shares: DataFrame, file_lines: DataFrame) -> DataFrame:
    """The lines of ``shares``: ``file_id, share, doc_id, path, byte_offset, piece, text``.

    All lines of a share are in one partition, and Spark knows it: grouping them by
    ``file_id``, ``share`` and more needs no shuffle.  Lines meet the listing first, so the
    text of hidden and replaced files isn't shuffled to find its repeats.
    """
    lines = file_lines.where(F.col("line").isNotNull()).select("file_id", "byte_offset", "line", share_of().alias("share"))
    together = lines.join(shares, ["file_id", "share"]).repartition("file_id", "share")
    once = together.dropDuplicates(["file_id", "share", "path", "doc_id", "byte_offset"])
    return split_pieces(once.select("file_id", "share", "doc_id", "path", "byte_offset", "line"))


def read_corpus(source_files: DataFrame, file_lines: DataFrame) -> DataFrame:
    """Lines of the current, visible files: ``doc_id, path, byte_offset, piece, text``.

    Repeated deliveries of a line (same ``file_id`` and ``byte_offset``) count
    once; lines of files that are not current are ignored; null lines give no
    rows.  Text is neither trimmed nor folded.
    """
    return lines_of_shares(line_shares(source_files, file_lines), file_lines).select(
        "doc_id", "path", "byte_offset", F.col("piece").cast("int"), "text"
    )


def read_text_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Lines of real text files: ``doc_id, path, text``.

    ``paths`` are files, folders or globs; a comma-separated string is split
    into several.  Lines end at ``\\n``, ``\\r\\n`` or ``\\r``; ``.gz`` files are
    decompressed; hidden files are skipped.  ``doc_id`` is the file's base name,
    so files sharing a base name form one document.  A byte-order mark at the
    start of a file is dropped by the reader.  Empty files give no rows; count them with
    ``count_input_files``.
    """
    if isinstance(paths, str):
        paths = [p for p in _split_outside_braces(paths) if p]
    lines = spark.read.text(list(paths))
    return lines.select(
        F.url_decode(F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))).alias("doc_id"),
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("text"),
    )


def count_input_files(spark: SparkSession, paths: Sequence[str] | str) -> int:
    """Number of visible input files, empty ones included: N for a file corpus."""
    if isinstance(paths, str):
        paths = [p for p in _split_outside_braces(paths) if p]
    return len(spark.read.format("binaryFile").load(list(paths)).select("path").inputFiles())


def _split_outside_braces(paths: str) -> list[str]:
    """Split a comma-separated path list, leaving commas inside ``{a,b}`` globs."""
    out, depth, start = [], 0, 0
    for i, ch in enumerate(paths):
        if ch == "{":
            depth += 1
        elif ch == "}":
            depth = max(depth - 1, 0)
        elif ch == "," and depth == 0:
            out.append(paths[start:i])
            start = i + 1
    out.append(paths[start:])
    return out
