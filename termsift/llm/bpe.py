"""Encoding and decoding a corpus through a table of its distinct words.

Documents are dealt into blocks of a few megabytes.  Each block lists its
distinct words; words are gathered by hash, so each distinct word is encoded
once for every ``SPAN`` blocks (all of a smaller corpus), in one place; and the
ids return to the blocks, where every
position of a document looks up its word.  What is shuffled is the texts,
compressed, and one entry per word and block, not one per position, so frequent
words cost no more than others.  Decoding joins ids to the pieces of the
vocabulary.
"""

from __future__ import annotations

import json
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.encoder import encoder, read_spec, slices, split_words
from termsift.llm.store import ship_package

BLOCK_BYTES = 16 << 20
# Blocks that gather their words together: it bounds the rows of a common word and the parts of a block's list.
SPAN = 1024
ENCODE_AT_ONCE = 20_000
CODED = "block int, words binary, lengths binary, ids binary"
IDS_AT_ONCE = 2_000_000


def encode_documents(docs: DataFrame, tokenizer: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, ids`` for each row of ``docs`` (``doc_id, text``), without added special tokens.

    The tokenizer must drop white space before it merges, so that a text's ids
    are its words' ids in order; others raise ``ValueError``.  A null or blank
    text has no ids.  Repeated rows are each returned; other columns are ignored.
    """
    spec = read_spec(tokenizer)
    if not encoder(spec).by_word:
        raise ValueError(f"{tokenizer} keeps white space, so its words can't be encoded one by one")
    spark = docs.sparkSession
    ship_package(spark)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(size // block_bytes + 1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    block = F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(blocks)).cast("int")
    special = encoder(spec).special  # splitting needs no more of the tokenizer
    ids_type = np.uint16 if encoder(spec).tokenizer.get_vocab_size() <= 1 << 16 else np.uint32

    def pack(batches):
        for batch in batches:
            order = batch.sort_by("block")
            keys = order.column("block").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1).tolist(), len(keys)]
            parts = [order.slice(a, b - a) for a, b in zip(cuts, cuts[1:], strict=False) if b > a]
            packed = pa.array([compressed(p.select(["doc_id", "text"])) for p in parts], pa.binary())
            blocks_of = pa.array([p.column("block")[0].as_py() for p in parts], pa.int32())
            yield pa.RecordBatch.from_arrays([blocks_of, packed], ["block", "docs"])

    dealt = docs.select(block.alias("block"), "doc_id", "text").mapInArrow(pack, "block int, docs binary").repartition("block")

    def distinct_words(batches):
        block, words = -1, set()
        for batch in batches:
            for b, docs in zip(batch.column("block").to_pylist(), batch.column("docs"), strict=True):
                if b != block:
                    yield shares_of(block, words)
                    block, words = b, set()
                for _, texts in slices(unpacked(docs)):
                    words.update(*(split_words(t, special) for t in texts))
        yield shares_of(block, words)

    def shares_of(block: int, words: set[bytes]) -> pa.RecordBatch:
        first, shares = block // SPAN * SPAN, defaultdict(list)
        for word in words:
            shares[first + zlib.crc32(word) % min(blocks, SPAN)].append(word)
        return pa.RecordBatch.from_arrays(
            [
                pa.array([block] * len(shares), pa.int32()),
                pa.array(shares, pa.int32()),
                pa.array([packed_bytes(b" ".join(w)) for w in shares.values()], pa.binary()),
            ],
            ["block", "share", "words"],
        )

    def encode_once(group: pa.Table) -> pa.Table:
        lists = [unpacked_bytes(w).split() for w in group.column("words").to_pylist()]
        distinct = list(set().union(*lists))
        ids: dict[bytes, bytes] = {}
        for i in range(0, len(distinct), ENCODE_AT_ONCE):
            some = distinct[i : i + ENCODE_AT_ONCE]
            ids.update(zip(some, encoder(spec).encode_words(some), strict=True))
            encoder(spec).known.clear()  # no other group has these words
        coded = [[ids[w] for w in words] for words in lists]
        return pa.table(
            {
                "block": group.column("block"),
                "words": group.column("words"),
                "lengths": pa.array([smallest([len(c) // 4 for c in cs]) for cs in coded], pa.binary()),
                "ids": pa.array([packed_bytes(np.frombuffer(b"".join(cs), "<u4").astype(ids_type).tobytes()) for cs in coded], pa.binary()),
            }
        )

    def look_up(texts: pa.Table, coded: pa.Table) -> pa.Table:
        ids: dict[bytes, bytes] = {}
        for joined, lengths, packed in zip(*(coded.column(c).to_pylist() for c in ("words", "lengths", "ids")), strict=True):
            words = unpacked_bytes(joined).split()
            n = np.frombuffer(lengths, f"<u{len(lengths) // len(words)}")
            at = (4 * np.concatenate([[0], np.cumsum(n, dtype=np.int64)])).tolist()
            wide = np.frombuffer(unpacked_bytes(packed), ids_type).astype("<u4").tobytes()
            ids.update((w, wide[at[i] : at[i + 1]]) for i, w in enumerate(words))
        parts = []
        for batch, some in slices(b for docs in texts.column("docs") for b in unpacked(docs)):
            found = [b"".join(map(ids.__getitem__, split_words(t, special))) for t in some]
            offsets = np.concatenate([[0], np.cumsum([len(f) // 4 for f in found])]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), "<i4")))
            parts.append(pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], out_names))
        return pa.Table.from_batches(parts)

    out_names = ["doc_id", "ids"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    coded = (
        dealt.sortWithinPartitions("block")  # so that a task holds the words of one block at a time
        .mapInArrow(distinct_words, "block int, share int, words binary")
        .groupBy("share")
        .applyInArrow(encode_once, CODED)
    )
    return dealt.groupBy("block").cogroup(coded.groupBy("block")).applyInArrow(look_up, f"doc_id {kind}, ids array<int>")


def compressed(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
        out.write_batch(batch)
    return sink.getvalue().to_pybytes()


def unpacked(docs: pa.BinaryScalar) -> pa.ipc.RecordBatchStreamReader:
    """The record batches that ``compressed`` packed."""
    return pa.ipc.open_stream(docs.as_buffer())


def packed_bytes(data: bytes) -> bytes:
    """``data`` compressed, after its length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpacked_bytes(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def smallest(numbers: list[int]) -> bytes:
    """Numbers in as few bytes each as the largest needs."""
    return np.array(numbers).astype(np.min_scalar_type(max(numbers))).tobytes()


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with its ``ids`` (array of int) replaced by the ``text`` they decode to, special tokens kept.

    Every id is joined to its piece in the vocabulary, a table whose size is the
    tokenizer's; pieces are separated by a space, which is what a tokenizer
    without a decoder does.  Other tokenizers raise ``ValueError``.  Null or
    empty ``ids`` give an empty text.
    """
    spec = read_spec(tokenizer)
    if json.loads(spec).get("decoder"):
        raise ValueError(f"{tokenizer} has a decoder of its own")
    ship_package(encoded.sparkSession)
    pieces = vocabulary(spec)
    others = [c for c in encoded.columns if c != "ids"]

    def pieces_of(batches):
        for batch in batches:
            lists, start = batch.column("ids").fill_null([]), 0
            ends = np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            while start < len(lists):
                done = int(ends[start - 1]) if start else 0
                stop = max(start + 1, int(np.searchsorted(ends, done + IDS_AT_ONCE, "right")))
                some = lists.slice(start, stop - start)
                at = np.concatenate([[0], ends[start:stop] - done]).astype(np.int32)
                joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(at), pieces.take(some.flatten())), " ")
                part = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in others), joined], [*others, "text"])
                start = stop

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema if f.name != "ids")
    return encoded.mapInArrow(pieces_of, f"{kinds}, text string")


def vocabulary(spec: bytes) -> pa.Array:
    """The piece of each id, by position."""
    ids = encoder(spec).tokenizer.get_vocab(with_added_tokens=True)
    pieces: list[str | None] = [None] * (max(ids.values()) + 1)
    for piece, i in ids.items():
        pieces[i] = piece
    return pa.array(pieces, pa.string())
