"""Token ids in Parquet files that allow selective reads.

Each row holds one document's ids as a list.  The files are sorted by document
id, so row-group statistics and page indexes let a reader skip to a range of
documents, and a query that needs only lengths reads only their column.  Ids are
dictionary encoded: a vocabulary fits one dictionary page, which packs each id
into as many bits as the ids in use need.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termsift.llm.encoder import encoder, read_spec, slices
from termsift.llm.store import ship_package

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10


def write_token_files(
    docs: DataFrame, tokenizer: str, folder: str, end_id: int | None = None, row_group_bytes: int = ROW_GROUP_BYTES
) -> None:
    """Encode ``docs`` (``doc_id, text``) into Parquet files below the new ``folder``, in ascending ``doc_id`` order.

    Columns: ``doc_id``; ``file``, the number of the file in that order;
    ``file_start``, the ids before the document's in its file; ``n_tokens``;
    ``ids``.  ``end_id`` is appended to each document.  Null ids come first;
    rows that share an id are ordered by text; a null text is an empty one.
    """
    ship_package(docs.sparkSession)
    spec = read_spec(tokenizer)
    end = b"" if end_id is None else np.uint32(end_id).astype("<u4").tobytes()

    def encode(batches):
        file, start = TaskContext.get().partitionId(), 0
        for batch, texts in slices(batches):
            packed = [ids + end for ids in encoder(spec).encode(texts)]
            n = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
            offsets = np.concatenate([[0], np.cumsum(n)])
            ids = pa.array(np.frombuffer(b"".join(packed), "<i4"))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.full(len(n), file, np.int32)),
                    pa.array(start + offsets[:-1]),
                    pa.array(n),
                    pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), ids),
                ],
                ["doc_id", "file", "file_start", "n_tokens", "ids"],
            )
            start += int(offsets[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    (
        ordered.mapInArrow(encode, f"doc_id {kind}, file int, file_start bigint, n_tokens bigint, ids array<int>")
        .write.option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", PAGE_BYTES)
        .option("parquet.dictionary.page.size", 1 << 20)
        .option("parquet.enable.dictionary", "true")
        .parquet(folder)
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of a written folder; ``start`` counts the ids of all documents before."""
    stored = spark.read.parquet(folder)
    # One row per file, however many documents there are.
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = (
        stored.groupBy("file")
        .agg(F.sum("n_tokens").alias("n"))
        .select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    )
    return stored.join(F.broadcast(files), "file").select(
        "doc_id", (F.col("_before") + F.col("file_start")).alias("start"), "n_tokens", "ids"
    )


def with_checksums(tokens: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens`` and ``ids_crc32``, the checksum of the ids as little-endian 32-bit integers."""

    ship_package(tokens.sparkSession)

    def check(batches):
        for batch in batches:
            lists = batch.column("ids")
            at = lists.offsets.to_numpy()
            data = memoryview(np.ascontiguousarray(lists.values.to_numpy(zero_copy_only=False), "<i4")).cast("B")
            sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at[:-1].tolist(), at[1:].tolist(), strict=True)]
            columns = [batch.column(c) for c in ("doc_id", "start", "n_tokens")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
            )

    kind = tokens.schema["doc_id"].dataType.simpleString()
    return tokens.mapInArrow(check, f"doc_id {kind}, start bigint, n_tokens bigint, ids_crc32 bigint")
