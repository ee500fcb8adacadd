"""Encoding texts with a stored tokenizer inside Spark tasks.

Encoding whole texts repeats the same work for every common word.  Where the
tokenizer drops white space before it merges (its configuration says so), the
ids of a text are the ids of its words in order, so each process encodes a
word once and looks it up from then on.  All ids come from the library itself;
tokenizers that keep white space encode whole texts.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np
import pyarrow as pa

if TYPE_CHECKING:
    from tokenizers import Tokenizer

# ASCII punctuation that may end a word, without the apostrophe of contractions.
PUNCTUATION = b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~'
# The first character after the blocks of Latin letters that hold no combining marks.
LATIN_END = 0x250
WORDS_KEPT = 500_000
SLICE_BYTES = 2_000_000


class KnownWords(dict[bytes, bytes]):
    """The packed ids of words, found by ``encode`` when first asked for.  Beyond ``WORDS_KEPT`` words it starts anew."""

    def __init__(self, encode: Callable[[bytes], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: bytes) -> bytes:
        ids = self.encode(word)
        if len(self) >= WORDS_KEPT:
            self.clear()
        self[word] = ids
        return ids


class TextEncoder:
    """Packed little-endian 32-bit ids of texts given as UTF-8 bytes, without added special tokens."""

    def __init__(self, spec: bytes):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_buffer(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model = self.tokenizer.model
        self.known = KnownWords(self.encode_word)
        config = json.loads(spec)
        self.special = [t["content"].encode() for t in config.get("added_tokens") or []]
        self.by_word = drops_white_space(config)
        self.spelling = letter_spelling(self.tokenizer) if self.by_word and not any(map(bytes.isalpha, self.special)) else {}
        self.letters = set(map(chr, self.spelling))
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.packed = [i.to_bytes(4, "little") for i in range(max(vocabulary.values(), default=0) + 1)]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The packed ids of each text."""
        if not self.by_word:
            return self._encode_whole(texts)
        ids = self.known.__getitem__
        return [b"".join(map(ids, split_words(t, self.special))) for t in texts]

    def encode_words(self, words: list[bytes]) -> list[bytes]:
        """The packed ids of single words, as ``split_words`` gives them."""
        return [self.known[w] for w in words]

    def encode_word(self, word: bytes) -> bytes:
        """The packed ids of a word not yet known."""
        stem = word.rstrip(PUNCTUATION)
        # Letters followed by punctuation always end a piece, unless inside a special token.
        if stem and b"<" not in word and self.letters.issuperset(text := stem.decode()):
            if len(stem) < len(word):
                return self.known[stem] + self.known[word[len(stem) :]]
            # The spelling of letters is known, so only the library's model is needed.
            return b"".join([self.packed[p.id] for p in self.model.tokenize(text.translate(self.spelling))])
        return self._encode_whole([word])[0]

    def _encode_whole(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]


def letter_spelling(tokenizer: Tokenizer) -> dict[int, str]:
    """How each letter of the Latin alphabets reaches the tokenizer's model; none unless it keeps letters together."""

    def pieces(text: str) -> list[str]:
        normal = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        return [piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    spelled = {ord(c): pieces(c) for c in map(chr, range(LATIN_END)) if c.isalpha()}
    single = {c: found[0] for c, found in spelled.items() if len(found) == 1}
    together = pieces("".join(map(chr, single))) == ["".join(single.values())]
    return single if together else {}


def split_words(text: bytes, special: list[bytes]) -> list[bytes]:
    """The words of a text, ASCII letters lowered where that can't change its ids.

    Lowering first would differ where it makes the string of a ``special`` token,
    or where a combining mark (UTF-8 0xCC, 0xCD) composes with one case only.
    """
    lowered = text.lower()
    if b"\xcc" in text or b"\xcd" in text or any(s in lowered for s in special):
        return text.split()
    return lowered.split()


def drops_white_space(config: dict) -> bool:
    """Whether a tokenizer keeps only matches of a pattern that never match white space, and merges within them."""
    steps = config.get("pre_tokenizer") or {}
    first = (steps.get("pretokenizers") or [steps])[0]
    pattern = (first.get("pattern") or {}).get("Regex", "")
    return (
        first.get("type") == "Split"
        and first.get("behavior") == "Removed"
        and bool(first.get("invert"))
        and r"[^\s" in pattern
        and " " not in pattern
        and r"\s+" not in pattern
        and any(n.get("type") == "Lowercase" for n in (config.get("normalizer") or {}).get("normalizers", []))
    )


@lru_cache(maxsize=2)
def encoder(spec: bytes) -> TextEncoder:
    """The process's encoder for a tokenizer file's content; Python workers serve many tasks and keep it."""
    return TextEncoder(spec)


def read_spec(path: str) -> bytes:
    """A tokenizer file's content, to be sent to the tasks: its size is that of a vocabulary."""
    with open(path, "rb") as f:
        return f.read()


def text_bytes(column: pa.Array) -> list[bytes]:
    """A string column as UTF-8 bytes, null as an empty text."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(batches: Iterable[pa.RecordBatch], text: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Batches cut so that a slice holds about ``SLICE_BYTES`` of text (or one longer text)."""
    for batch in batches:
        texts, start, size = text_bytes(batch.column(text)), 0, 0
        for i, t in enumerate(texts):
            if i > start and size + len(t) > SLICE_BYTES:
                yield batch.slice(start, i - start), texts[start:i]
                start, size = i, 0
            size += len(t)
        if start < len(texts):
            yield batch.slice(start), texts[start:]
