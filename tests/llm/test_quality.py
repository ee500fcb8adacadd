"""Quality rules, the classifier and language identification on small labelled texts."""

import re
from collections import Counter

import numpy as np

from termsift.llm import language, quality_classifier, quality_rules
from tests.llm.made_up import ODD, documents, empty, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    words, seen, repeated_lines = WORD.findall(text or ""), set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeated_lines += line in seen
            seen.add(line)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated_lines, len(covered)


def test_rules(spark):
    line = prose(5, 12)
    texts = [*ODD, prose(1, 200), "\n".join([line] * 5 + [prose(6, 90)]), "a b c d e a b c d e f", "w " * 30, prose(2, 50).replace(" ", " ## ")]
    found = quality_rules.judge_documents(documents(spark, texts)).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        n, chars, symbols, lines, repeats = statistics(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (n, chars, symbols, lines, repeats)
        assert r.base_failed == (n < 10 or 100 * repeats > 20 * n)
        assert not (r.base_failed and r.kept)
    kept = {r.doc_id for r in found if r.kept}
    assert len(ODD) in kept and len(texts) - 1 not in kept
    assert quality_rules.judge_documents(empty(spark)).count() == 0


def test_order_of_rules_does_not_change_verdicts(spark):
    docs = documents(spark, [*ODD, *(prose(i, 30) + " #" * i for i in range(12))])
    rules = quality_rules.RULES
    assert sorted(quality_rules.order_rules(docs, rules), key=repr) == sorted(rules, key=repr)
    rows = quality_rules.with_statistics(docs)
    verdicts = [rows.select(quality_rules.first_rejection(r).isNull()).collect() for r in (rules, rules[::-1])]
    assert verdicts[0] == verdicts[1]


def test_classifier_on_held_out_texts(spark):
    good = [prose(i, 60 + i) for i in range(120)]
    bad = [" ".join(w + "$$" for w in prose(i, 40).split()) for i in range(60)] + ["spam " * (20 + i) for i in range(60)]
    rows = [(t, int(i < 120)) for i, t in enumerate(good + bad)]
    model = quality_classifier.fit_rules(spark.createDataFrame(rows[::2], "text string, label int"))
    assert model.rules
    held_out = quality_classifier.score_documents(spark.createDataFrame(rows[1::2], "text string, label int"), model).collect()
    assert sum((r.score >= 0.5) == bool(r.label) for r in held_out) >= 0.95 * len(held_out)
    odd = quality_classifier.score_documents(documents(spark, ODD), model).collect()
    assert len(odd) == len(ODD) + 1 and all(0 <= r.score <= 1 for r in odd)
    nothing = quality_classifier.fit_rules(spark.createDataFrame([], "text string, label int"))
    assert nothing.rules == () and quality_classifier.score_documents(empty(spark), nothing).count() == 0


def test_languages(spark):
    sides = {"aa": "kalo mire tuna vasi", "bb": "зима снег ветер лес", "cc": "çürük öğle ğışı şuö"}
    rows = [(" ".join([text] * (i + 2)), lang) for i in range(6) for lang, text in sides.items()]
    learned = language.learn_languages(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    assert learned[0] == ["aa", "bb", "cc"]
    texts = [None, "", "12 ½ ² !?", *sides.values(), f"{sides['aa']} {sides['aa']} {sides['bb']}"]
    found = {r.doc_id: r for r in language.identify_languages(documents(spark, texts), *learned).collect()}
    assert [found[i].lang_pred for i in range(7)] == ["und", "und", "und", "aa", "bb", "cc", "aa"]
    assert set(found[6].languages) == {"aa", "bb"} and 0.5 < found[6].score < 0.8
    none = language.learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in language.identify_languages(documents(spark, texts), *none).collect()} == {"und"}


def test_language_of_a_single_letter_does_not_depend_on_its_neighbours(spark):
    rows = [("a kalo a mire a", "aa"), ("зима снег ветер", "bb"), ("A.", "aa")]
    learned = language.learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    for texts in (["A."], ["зима снег", "A."], ["зима снег", "A.", "ветер снег"], ["A.", "A."]):
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").coalesce(1)
        found = {r.doc_id: r for r in language.identify_languages(docs, *learned).collect()}
        for i, text in enumerate(texts):
            expected = "aa" if text == "A." else "bb"
            assert (found[i].lang_pred, found[i].score, found[i].languages) == (expected, 1.0, {expected: 1.0})


def test_short_passages_of_long_texts_are_found():
    draw = np.random.default_rng(5)
    # Four made-up languages; the last two are much alike.
    common = draw.dirichlet(np.full(500, 0.3), 4)
    common[3] = 0.9 * common[2] + 0.1 * common[3]
    log_p = np.log(common.T + 1e-6)

    def text(*words):
        counts = sum(draw.multinomial(n, common[i]) for i, n in enumerate(words))
        used = np.flatnonzero(counts)
        return used, counts[used].astype(float)

    found = language.mixture(log_p, [text(0, 0, 100_000, 0), text(500, 0, 100_000, 0), text(500, 300, 100_000, 0), text(0, 0, 40, 0)])
    assert [set(np.flatnonzero(f)) for f in found] == [{2}, {0, 2}, {0, 1, 2}, {2}]
    assert abs(found[1][0] - 0.005) < 0.001


def test_labels_are_drawn_by_id(spark):
    labels = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, null, 1) AS label")
    drawn = {r.doc_id for r in quality_classifier.draw_labels(labels, 500).collect()}
    assert 400 < len(drawn) < 600 and not any(i % 3 == 0 for i in drawn)
    assert drawn == {r.doc_id for r in quality_classifier.draw_labels(labels.repartition(7), 500).collect()}
    assert quality_classifier.draw_labels(labels, 5000).count() == 2000
