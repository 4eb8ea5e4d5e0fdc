"""Order MinHash: equal texts, edits, and moved text."""

import random

from pyspark.sql import functions as F

from tessera.llm.fingerprints import as_text, likeness, with_fingerprint


def prints(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    return with_fingerprint(docs, "text", "print").select("doc_id", "print", as_text(F.col("print")).alias("hex"))


def test_likeness_follows_edits_and_order(spark):
    draw = random.Random(7)
    words = [str(draw.randrange(10 ** 9)) for _ in range(4000)]
    few = words[:]
    for i in draw.sample(range(4000), 80):
        few[i] = "edit"
    blocks = [words[i:i + 40] for i in range(0, 4000, 40)]
    draw.shuffle(blocks)
    rows = [("text", " ".join(words)), ("same", "\n".join(words)), ("few", " ".join(few)),
            ("moved", " ".join(w for b in blocks for w in b)), ("half", " ".join(words[:2000] + few[::2])),
            ("other", " ".join(str(draw.randrange(10 ** 9)) for _ in range(4000)))]
    found = prints(spark, rows)
    pairs = found.crossJoin(found.where("doc_id = 'text'").select(F.col("print").alias("p")))
    near = {r.doc_id: r.n for r in pairs.select("doc_id", likeness(F.col("print"), F.col("p")).alias("n")).collect()}
    assert near["text"] == near["same"] == 1 and near["other"] == 0
    assert near["few"] > 0.7 and near["few"] > near["half"] and 0.2 < near["moved"] < 0.8


def test_odd_texts(spark):
    rows = [("null", None), ("empty", ""), ("blank", " \n"), ("one", "a"), ("one", "a"), ("repeat", "a " * 3),
            ("more", "a " * 70_000), (None, "a b")]
    got = [(r.doc_id, r.print, r.hex) for r in prints(spark, rows).collect()]
    by = {k: (p, h) for k, p, h in got}
    assert by["null"] == by["empty"] == by["blank"] == ([], "")
    assert len(got) == 8 and len({h for k, _, h in got if k == "one"}) == 1
    assert by["repeat"] != by["more"] and len(by["more"][0]) == 32 and len(by["more"][1]) == 320
    for fingerprint, _ in by.values():
        bins = [x >> 32 for x in fingerprint]
        assert len(set(bins)) == len(bins) and all(0 <= b < 32 for b in bins)
    a = F.array().cast("array<bigint>")
    assert spark.range(1).select(likeness(a, a)).first()[0] == 1
