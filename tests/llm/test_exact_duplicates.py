"""Exact duplicates against grouping in memory, with a frequent text and odd rows."""

import hashlib
import os

from tests.compare import assert_same
from tests.conftest import data_root

from tessera.llm.exact_duplicates import DOCUMENT_COPIES_SQL, copies, document_copies, frequent_winners


def test_documents_equal_reference_sql(spark):
    folder = os.path.join(data_root(), "sf0.01")
    assert_same(document_copies(spark, folder), folder, DOCUMENT_COPIES_SQL)


def test_copies_of_every_kind(spark):
    rows = [(i, "common") for i in range(40)] + [(100 + i, f"text {i % 17}") for i in range(60)]
    rows += [(1, None), (2, ""), (None, "common"), (None, "alone"), (None, "alone"), (7, "twice"), (7, "twice"),
             (8, "Common"), (9, "common "), (10, "x" * 300000)]
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, row int").repartition(7)
    groups = {}
    for i, t in rows:
        groups.setdefault(t or "", []).append(i)
    want = []
    for t, ids in groups.items():
        known = [i for i in ids if i is not None]
        keep = max(known, default=None)
        want += [(i, keep, len(ids), hashlib.sha256(t.encode()).hexdigest()) for i in ids]
    for share in (0.0005, 0.02, 0.2, 1.0):
        got = copies(docs, share).collect()
        key = lambda r: tuple(str(v) for v in r)
        assert sorted([(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got], key=key) == sorted(want, key=key)
        kept = [r for r in got if r.kept]
        assert all(r.doc_id == r.keep_id for r in kept)
        assert len(kept) == len({r.text_sha256 for r in kept}) == len(groups)
    assert copies(docs.limit(0)).count() == 0


def test_every_frequent_text_is_found(spark):
    rows = [("often", i, i) for i in range(50)] + [(str(i), i, i) for i in range(150)] + [("half", 1, i) for i in range(20)]
    table = spark.createDataFrame(rows, "text_sha256 string, doc_id long, row long").repartition(9)
    assert [(r.text_sha256, r.group_size) for r in frequent_winners(table, 0.2).collect()] == [("often", 50)]
