"""Language identification of texts that may mix languages.

A text is modelled as drawn from a mixture of languages: each n-gram comes from
language ``l`` with the text's own proportion ``p_l``.  Expectation-maximisation
estimates the proportions from the n-gram likelihoods of all languages learned.
Languages are then tried in order of proportion, and each joins the text's set if
the likelihood, less a penalty per language, improves.

N-grams are four bytes of the lower-cased letters, hashed into a table of fixed
size, so the model's size is the number of languages times ``BINS``.
"""

from __future__ import annotations


import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termsift.llm.encoder import slices
from termsift.llm.store import ship_package

BINS = 1 << 16
ROUNDS = 8
ROUNDING = 1e-6
# Bytes of letters keep their value (ASCII ones lowered); all others become a space.
FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in bytes(range(256)).lower())
UNKNOWN = "und"


def gram_counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The bins of a text's n-grams, each once, and how often each occurs."""
    words = text.decode().lower().encode().translate(FOLD).split()
    if not words:
        return np.zeros(0, np.int64), np.zeros(0)
    # A single letter has an n-gram too.
    data = np.frombuffer((b" " + b" ".join(words) + b" ").ljust(4), np.uint8)
    wide = data.astype(np.uint32)
    code = wide[:-3] | wide[1:-2] << 8 | wide[2:-1] << 16 | wide[3:] << 24
    bins = (code * np.uint32(2654435761)) >> np.uint32(16)
    counts = np.bincount(bins, minlength=0)
    used = np.flatnonzero(counts)
    return used, counts[used].astype(np.float64)


def learn_languages(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (``text, lang``) and the log-probability of each bin in each, ``BINS`` x languages.

    All rows with a text and a language count.  Each task sums its rows, so
    what is shuffled is at most a table per task and language.
    """

    ship_package(labelled.sparkSession)

    def count(batches):
        sums: dict[str, np.ndarray] = {}
        for batch, texts in slices(batches):
            for lang, text in zip(batch.column("lang").to_pylist(), texts, strict=True):
                bins, n = gram_counts(text)
                sums.setdefault(lang, np.zeros(BINS))[bins] += n
        for lang, n in sums.items():
            used = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(n[used].astype(np.int64))],
                ["lang", "bin", "n"],
            )

    rows = (
        labelled.where("text IS NOT NULL AND lang IS NOT NULL")
        .select("lang", "text")
        .mapInArrow(count, "lang string, bin bigint, n bigint")
        .groupBy("lang", "bin")
        .agg(F.sum("n").alias("n"))
        .toArrow()  # at most BINS rows per language
    )
    languages = sorted(set(rows.column("lang").to_pylist()))
    place = {lang: i for i, lang in enumerate(languages)}
    counts = np.full((BINS, len(languages)), 0.5)
    at = np.array([place[x] for x in rows.column("lang").to_pylist()], np.int64)
    counts[rows.column("bin").to_numpy(), at] += rows.column("n").to_numpy()
    return languages, np.log(counts / counts.sum(axis=0))


def proportions(likelihood: np.ndarray, n: np.ndarray, first: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Proportions and log-likelihood of several texts by expectation-maximisation, and a bound on the likelihood.

    ``likelihood`` has a row per n-gram type of each text, scaled so that its
    largest entry is 1; ``n`` how often it occurs; ``first`` where each text's
    rows start; ``start`` the proportions to start from, zero for languages that
    a text may not use.  No proportions of the languages allowed have a larger
    log-likelihood than the bound.
    """
    size = np.diff(np.append(first, len(n)))
    total = np.add.reduceat(n, first)
    share = start / start.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        before = share
        mixed = likelihood * np.repeat(share, size, axis=0)
        weight = n / np.maximum(mixed.sum(axis=1), 1e-300)
        share = np.add.reduceat(mixed * weight[:, None], first, axis=0) / total[:, None]
    mixed = np.einsum("ij,ij->i", likelihood, np.repeat(share, size, axis=0))
    fit = np.add.reduceat(n * np.log(np.maximum(mixed, 1e-300)), first)
    # The log-likelihood is concave, so its slope, which is how much a share grew, limits what is left to gain.
    growth = np.divide(share, before, out=np.zeros_like(share), where=before > 0).max(axis=1)
    return share, fit, fit + total * np.maximum(growth - 1, 0)


def mixture(log_p: np.ndarray, texts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """Each text's language proportions, zero outside its chosen set."""
    bins, n = np.concatenate([t[0] for t in texts]), np.concatenate([t[1] for t in texts])
    first = np.concatenate([[0], np.cumsum([len(t[0]) for t in texts])[:-1]]).astype(np.int64)
    rows = log_p[bins]
    likelihood = np.exp(rows - rows.max(axis=1, keepdims=True))
    k, penalty = log_p.shape[1], np.log(np.add.reduceat(n, first))
    free, _, bound = proportions(likelihood, n, first, np.ones((len(texts), k)))
    order = np.argsort(-free, axis=1, kind="stable")
    best = np.zeros_like(free)
    best[np.arange(len(texts)), order[:, 0]] = 1
    size = np.diff(np.append(first, len(n)))
    alone = np.einsum("ij,ij->i", likelihood, np.repeat(best, size, axis=0))
    score = np.add.reduceat(n * np.log(np.maximum(alone, 1e-300)), first)
    chosen = best > 0
    for i in range(1, k):
        # Another language is tried unless even the likeliest mixture of all couldn't pay for its penalty.
        cost = penalty * chosen.sum(axis=1)
        active = np.flatnonzero(bound - cost > score + ROUNDING)
        if not len(active):
            break
        allowed = chosen[active]
        allowed[np.arange(len(active)), order[active, i]] = True
        keep = np.repeat(np.isin(np.arange(len(texts)), active), size)
        starts = np.concatenate([[0], np.cumsum(size[active])[:-1]]).astype(np.int64)
        share, fit, _ = proportions(likelihood[keep], n[keep], starts, free[active] * allowed)
        better = fit - cost[active] > score[active] + ROUNDING
        at = active[better]
        chosen[at], best[at], score[at] = allowed[better], share[better], (fit - cost[active])[better]
    return best


def identify_languages(docs: DataFrame, languages: list[str], log_p: np.ndarray) -> DataFrame:
    """``doc_id, lang_pred, score, languages`` for each row of ``docs`` (``doc_id, text``).

    ``lang_pred`` is the language with the largest proportion and ``score`` that
    proportion; ``languages`` maps each language of the text's set to its
    proportion.  A text that is null or has no letters is ``und`` with score 0,
    and so is every text if no language was learned.  Other columns are ignored.
    """

    ship_package(docs.sparkSession)

    def identify(batches):
        for batch, texts in slices(batches):
            lettered = [i for i, t in enumerate(texts) if languages and any(map(str.isalpha, t.decode()))]
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            sets: list[list[tuple[str, float]]] = [[] for _ in texts]
            if lettered:
                shares = mixture(log_p, [gram_counts(texts[i]) for i in lettered])
                for i, share in zip(lettered, shares, strict=True):
                    top = int(share.argmax())
                    names[i], scores[i] = languages[top], min(1.0, float(share[top]))
                    sets[i] = [(languages[j], float(share[j])) for j in np.flatnonzero(share)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(names, pa.string()),
                    pa.array(scores, pa.float64()),
                    pa.array(sets, pa.map_(pa.string(), pa.float64())),
                ],
                ["doc_id", "lang_pred", "score", "languages"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, lang_pred string, score double, languages map<string, double>"
    return docs.select("doc_id", "text").mapInArrow(identify, schema)
