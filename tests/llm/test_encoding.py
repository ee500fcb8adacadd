"""Token counts, ids, files and decoding agree with the tokenizers library."""

import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from termsift.llm import bpe, encoder, queries, token_counts, token_files
from termsift.llm.encoder import TextEncoder, read_spec
from termsift.session import checkpoint_root
from tests.llm.made_up import ODD, documents, empty, prose

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [*ODD, *(prose(i, 40 * i) for i in range(12)), "a..b $.5 x!y 's'tart", "CAPS.CAPS, <|ENDOFTEXT|>"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def ids(library):
    return [library.encode(t or "", add_special_tokens=False).ids for t in TEXTS]


def new_folder():
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")


def test_words_encode_as_whole_texts(ids):
    found = TextEncoder(read_spec(PATH)).encode([(t or "").encode() for t in TEXTS])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == ids


def test_letters_and_marks_encode_as_in_the_library(library, monkeypatch):
    monkeypatch.setattr(encoder, "WORDS_KEPT", 3)  # words are forgotten and encoded again
    words = ["É", "İstanbul", "ǅungla", "straße", "ŉa.", "ſ", "K", "a\u0301b", "x's", "IT'S.", "a<|endoftext|>b.", "ªº", "ʰa", "ΑΣ", "½a", "É"]
    found = TextEncoder(read_spec(PATH)).encode([w.encode() for w in [*words, " ".join(words)]])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [
        library.encode(w, add_special_tokens=False).ids for w in [*words, " ".join(words)]
    ]


def test_counts_are_stored_and_reused(spark, ids):
    docs, cache = documents(spark, TEXTS), new_folder()
    first = token_counts.count_tokens(docs, PATH, cache).collect()
    assert len(first) == len(TEXTS) + 1
    assert all((r.n_tokens, r.n_bytes) == (len(ids[r.doc_id]), len((TEXTS[r.doc_id] or "").encode())) for r in first)
    more = documents(spark, [*TEXTS, "a text that is new"])
    assert token_counts.count_tokens(more, PATH, cache, limit=5).where("over_limit").count() > 0
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for t in TEXTS}) + 1
    assert token_counts.count_tokens(empty(spark), PATH, new_folder()).count() == 0


def test_later_calls_count_no_text_again(spark, ids):
    tables = new_folder()
    documents(spark, [*TEXTS, "x " * 2049]).write.parquet(os.path.join(tables, "documents.parquet"))
    first = queries.document_token_counts(spark, tables).collect()
    stored = spark.read.parquet(os.path.join(checkpoint_root(spark), "token-counts")).count()
    assert sorted(queries.document_token_counts(spark, tables).collect()) == sorted(first)
    assert spark.read.parquet(os.path.join(checkpoint_root(spark), "token-counts")).count() == stored
    assert {r.doc_id for r in first if r.over_limit} == {len(TEXTS)} | {i for i, x in enumerate(ids) if len(x) > 2048}


def test_encoding_in_small_blocks_and_spans(spark, ids, monkeypatch):
    monkeypatch.setattr(bpe, "SPAN", 3)
    rows = bpe.encode_documents(documents(spark, TEXTS), PATH, block_bytes=1000).collect()
    assert sorted((r.doc_id, list(r.ids)) for r in rows) == sorted([*enumerate(ids), (len(ids) - 1, ids[-1])])


def test_a_very_long_text(spark, library):
    text = prose(77, 300_000)
    [row] = bpe.encode_documents(spark.createDataFrame([(1, text)], "doc_id bigint, text string"), PATH).collect()
    assert list(row.ids) == library.encode(text, add_special_tokens=False).ids


def test_encode_and_decode(spark, library, ids):
    docs = documents(spark, TEXTS)
    encoded = bpe.encode_documents(docs, PATH)
    rows = encoded.collect()
    assert len(rows) == len(TEXTS) + 1
    assert all(list(r.ids) == ids[r.doc_id] for r in rows)
    decoded = bpe.decode_documents(encoded, PATH).collect()
    assert {r.doc_id: r.text for r in decoded} == {i: library.decode(x, skip_special_tokens=False) for i, x in enumerate(ids)}
    assert bpe.encode_documents(empty(spark), PATH).count() == 0


def test_files_hold_ids_in_order(spark, ids):
    out = new_folder()
    token_files.write_token_files(documents(spark, TEXTS), PATH, out, end_id=2)
    rows = token_files.with_checksums(token_files.read_token_files(spark, out)).orderBy("start").collect()
    start = 0
    for r, i in zip(rows, [*range(len(TEXTS)), len(TEXTS) - 1], strict=True):
        expected = np.array([*ids[i], 2], "<u4")
        assert (r.doc_id, r.start, r.n_tokens, r.ids_crc32) == (i, start, len(expected), zlib.crc32(expected.tobytes()))
        start += len(expected)
    nothing = new_folder()
    token_files.write_token_files(empty(spark), PATH, nothing)
    assert token_files.read_token_files(spark, nothing).count() == 0
