"""Line labelling against brute force; the fitted field on documents it has not seen."""

import itertools
import random
import re

import numpy as np

from tessera.llm.line_labels import (FEATURES, NOTES, LineModel, keep_content, line_features, line_quality,
                                     repeated_words, train_line_model, viterbi)
from tessera.sources.tables import read_table


def test_repeated_words_equal_brute_force():
    draw = random.Random(1)
    for n in list(range(0, 40)) + [300, 900]:
        words = [draw.choice([b"a", b"b", b"cc"]) for _ in range(n)]
        if n > 200:
            words = [str(i).encode() for i in range(n)]
            words[50:70] = words[150:170]
        windows = [tuple(words[i:i + 8]) for i in range(n - 7)]
        covered = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 8)}
        assert repeated_words(words) == len(covered)


def test_viterbi_equals_brute_force():
    draw = np.random.default_rng(2)
    for n in range(1, 9):
        model = LineModel(draw.normal(size=len(FEATURES)).astype(np.float32), draw.normal(size=2),
                          draw.normal(size=(2, 2)))
        x = draw.integers(0, 2, (n, len(FEATURES))).astype(np.float32)
        score = (x @ model.weights).tolist()

        def total(y):
            return (model.start[y[0]] + sum(s for s, k in zip(score, y) if k)
                    + sum(model.change[a][b] for a, b in zip(y, y[1:])))

        assert abs(total(viterbi(model, x)) - max(map(total, itertools.product((0, 1), repeat=n)))) < 1e-5


def test_counts_and_odd_rows(spark):
    texts = [None, "", "\n\n", "Über uns x\n\nÜber uns x\n \n ", "a#b $%\n" * 30, "ein Wort " * 5000]
    docs = spark.createDataFrame([(t, i, True) for i, t in enumerate(texts)] + [("same", None, True)] * 2,
                                 "text string, doc_id long, kept boolean")
    model = train_line_model(docs, spark.createDataFrame([], "doc_id long, quality int"))
    got = {r.doc_id: r for r in line_quality(docs, model).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words, lines = re.findall(r"[^\x20\x09-\x0D]+", text), text.split("\n")
        repeats = sum(bool(re.search(r"[^\x20\x09-\x0D]", s)) and s in lines[:k] for k, s in enumerate(lines[:200]))
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats)
    assert not got[0].kept and got[5].base_failed and got[5].n_repeat_words == 10000
    assert keep_content(docs, model).columns == docs.columns
    assert line_quality(docs.limit(0), model).count() == 0
    assert line_features([])[0].shape == (0, len(FEATURES))


def test_ends_of_long_documents_teach_the_field(spark):
    text = "\n".join([f"Line {i} tells a story." for i in range(70)] + [f"Copyright {i} by us." for i in range(70)])
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    model = train_line_model(docs, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert model.weights[NOTES] < -0.5


def test_agrees_with_quality_labels(spark, sf_dir):
    docs, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = train_line_model(docs, labels.where("doc_id % 2 = 0"))
    rows = line_quality(docs, model).join(labels.where("doc_id % 2 = 1"), "doc_id").where("not base_failed").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert np.mean(good) > 0.98 and np.mean(bad) < 0.2
