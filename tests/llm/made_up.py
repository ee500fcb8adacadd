"""Texts invented for the tests: prose-like rows and the odd ones that a crawl holds."""

import random

ODD = [None, "", "  \n\t ", "one", "Ünï çödé ＡＢＣ 東京 🎉 don't", "x" * 3000, "<|endoftext|> inside a text", "é é H̱ İ"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, size string, label string"


def prose(seed: int, words: int) -> str:
    """Random words of a small invented vocabulary, in sentences."""
    draw = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "vas", "shi", "por", "del", "ana"]
    out = ["".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(words)]
    return " ".join(w + draw.choice(["", "", "", ".", ","]) for w in out)


def documents(spark, texts):
    """Rows with columns whose names clash with what operators compute; the last row is repeated."""
    rows = [(i, t, "aa" if i % 2 else None, f"s{i % 3}" if i % 4 else None, -1, "big", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-1:], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
