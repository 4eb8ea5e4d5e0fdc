"""Runs and common extensions against direct comparison of all stretches. The texts are made up for the tests."""

import random

import numpy as np

from tessera.llm.periodic_runs import find_runs, periodic_runs
from tessera.llm.recompression import common_extension, recompress


def plain_runs(words, min_exponent=4, min_words=6):
    found = {}
    for q in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + q < len(words):
            end = start
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - start >= max(min_words, min_exponent * q):
                found.setdefault((start, end + q - start), q)
            start = end + 1
    return sorted((s, n, q) for (s, n), q in found.items())


def repetitive(draw):
    words = []
    for _ in range(draw.randrange(6)):
        piece = [draw.randrange(4) for _ in range(draw.choice([1, 1, 2, 3, 5, 9]))]
        words += piece * draw.choice([1, 2, 4, 5, 12, 40]) + piece[:draw.randrange(3)]
    return words


def test_common_extension_equals_direct_comparison():
    draw = random.Random(1)
    for _ in range(200):
        words = [0, *[w + 2 for w in repetitive(draw)], 1]
        grammar, n = recompress(np.array(words)), len(words)
        pairs = [(a, b) for a in range(n) for b in range(n) if a != b]
        pairs = np.array(draw.sample(pairs, min(len(pairs), 300)))
        for g, w in ((grammar, words), (grammar.mirrored(), words[::-1])):
            for (a, b), got in zip(pairs, common_extension(g, pairs[:, 0], pairs[:, 1])):
                want = 0
                while max(a, b) + want < n and w[a + want] == w[b + want]:
                    want += 1
                assert got == want


def test_runs_equal_direct_search():
    draw = random.Random(2)
    for _ in range(60):
        texts = [repetitive(draw) for _ in range(draw.randrange(1, 9))]
        want = [(i, *r) for i, t in enumerate(texts) for r in plain_runs(t)]
        assert [tuple(r) for r in find_runs([np.array(t, np.int64) for t in texts]).tolist()] == want
    assert len(find_runs([])) == 0


def test_texts_of_every_kind(spark):
    long = " ".join(str(i) for i in range(30000))
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "a a a a a"), (5, "a  a a\na a a b"), (None, "é ö é ö é ö é ö é"),
            (6, f"{long} x y x y x y x y z"), (7, "a a a a a a a a"), (7, "a a a a a a a a"), (8, "a " * 50000)]
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, runs int")
    got = sorted((r.doc_id or 0, r.collapsed, [tuple(x) for x in r.runs]) for r in periodic_runs(docs).collect())
    assert got == [(0, "é ö", [(0, 9, 2)]), (1, "", []), (2, "", []), (3, "", []), (4, "a a a a a", []),
                   (5, "a b", [(0, 6, 1)]), (6, f"{long} x y z", [(30000, 8, 2)]), (7, "a", [(0, 8, 1)]),
                   (7, "a", [(0, 8, 1)]), (8, "a", [(0, 50000, 1)])]
    assert periodic_runs(docs.limit(0)).count() == 0
