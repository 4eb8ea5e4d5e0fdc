"""Source targets against a plain sharing loop, and the words taken against the targets."""

import random
from collections import Counter, defaultdict

from tessera.llm.mixing import mix_documents, mixed_sizes
from tessera.sources.tables import read_table


def plain_targets(sizes, weights=(5, 2, 1), limit=3):
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(limit * sizes[s] for s in full)
        total = sum(weight[s] for s in names if s not in full)
        target = {s: limit * sizes[s] if s in full else left * weight[s] / total for s in names}
        more = {s for s in names if s not in full and target[s] > limit * sizes[s]}
        if not more:
            return target
        full |= more


def check(docs, rows, slack):
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len((text or "").encode().split())
    want, source_of, taken = plain_targets(sizes), {d: s for d, s, _ in rows}, defaultdict(int)
    got = mixed_sizes(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        source = source_of[r.doc_id]
        assert r.source_size == sizes[source] and abs(r.target - want[source]) < 1e-6 * (1 + r.target)
        assert r.taken % max(r.size, 1) == 0 and r.taken <= 3 * r.size
        taken[source] += r.taken
    for source, total in taken.items():
        assert abs(total - want[source]) <= slack * sizes[source] + 1, (source, total, want[source])
    again = {(r.doc_id, r.taken) for r in mixed_sizes(docs).collect()}
    assert again == {(r.doc_id, r.taken) for r in got}
    return {r.doc_id: r.taken // r.size for r in got if r.size}


def test_targets_and_words_taken(spark):
    draw = random.Random(5)
    rows = [(i, draw.choices(["a", "B", "ä", "c", "", None], [60, 2, 10, 10, 5, 13])[0],
             " ".join("w" * draw.randint(1, 60)) if i % 50 else draw.choice([None, "", "\t"]))
            for i in range(1500)]
    docs = spark.createDataFrame([(s, 7, d, t) for d, s, t in rows],
                                 "source string, size int, doc_id long, text string")
    times = check(docs, rows, 0.03)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    copies = Counter(r.doc_id for r in mixed.collect() if r.text and r.text.strip())
    assert copies == Counter({d: n for d, n in times.items() if n})


def test_given_documents(spark, sf_dir):
    docs = read_table(spark, sf_dir, "documents")
    check(docs, [tuple(r) for r in docs.select("doc_id", "source", "text").collect()], 0.15)


def test_empty_table_and_texts(spark):
    docs = spark.createDataFrame([(1, "a", None), (2, None, "")], "doc_id long, source string, text string")
    assert [(r.size, r.taken) for r in mixed_sizes(docs).collect()] == [(0, 0), (0, 0)]
    assert mixed_sizes(docs.limit(0)).count() == 0
