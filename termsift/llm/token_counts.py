"""Token counts that are computed once per distinct text and tokenizer version.

Counts are stored under the digest of the text and the digest of the tokenizer
file.  A run joins its texts' digests to the stored counts, encodes each
missing text once, appends the new counts and joins again, so a later run over
an overlapping corpus encodes only what is new.
"""

from __future__ import annotations

import hashlib
import os

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.encoder import encoder, read_spec, slices
from termsift.llm.store import ship_package, stored
from termsift.operators.index import salted_join

COUNTS = "digest binary, n_tokens bigint"


def counter(spec: bytes, pieces: bool):
    """A function from batches with ``digest`` and ``text`` to their token counts."""

    def count(batches):
        if pieces:
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_proto=spec)
        for batch, texts in slices(batches):
            if pieces:
                n = [len(ids) for ids in model.encode([t.decode() for t in texts], num_threads=1)]
            else:
                n = [len(ids) // 4 for ids in encoder(spec).encode(texts)]
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(n, pa.int64())], ["digest", "n_tokens"])

    return count


def stored_counts(docs: DataFrame, folder: str) -> DataFrame:
    """The counts stored in ``folder``, one per digest; none if nothing was stored yet."""
    spark = docs.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], COUNTS)
    return spark.read.schema(COUNTS).parquet(folder).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for each row of ``docs`` (``doc_id, text``).

    ``tokenizer`` is a ``.json`` file of the tokenizers library or a ``.model``
    file of sentencepiece; special tokens are not added, and texts are neither
    cut nor padded.  ``cache`` is a folder that all executors share; counts are
    only ever appended to it, each valid by itself, so a stopped or concurrent
    run does no harm.  ``over_limit`` tells whether a text has more than
    ``limit`` tokens.

    A null text counts as empty (0 bytes; the tokens of an empty text).
    Repeated rows are each returned; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    spec = read_spec(tokenizer)
    folder = os.path.join(cache, f"tokenizer={hashlib.sha256(spec).hexdigest()}")
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.unhex(F.sha2(text, 256))
    texts = docs.select(digest.alias("digest"), text.alias("text"))
    known = stored_counts(docs, folder)
    # Repeats go first: each task drops its own before texts are shuffled.
    missing = texts.dropDuplicates(["digest"]).join(known.select("digest"), "digest", "left_anti")
    missing.mapInArrow(counter(spec, tokenizer.endswith(".model")), COUNTS).write.mode("append").parquet(folder)
    sized = docs.select("doc_id", F.octet_length(text).cast("bigint").alias("n_bytes"), digest.alias("digest"))
    # One text may be that of many documents, so its digest is spread over several tasks.
    return salted_join(stored(sized, "digests"), stored_counts(docs, folder), ["digest"], "doc_id").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
