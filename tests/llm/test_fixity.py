"""The audit finds exactly the damage done. Pages and damage are made up for the tests."""

import random

from pyspark.sql import functions as F

from tessera.llm.fixity import audit_replica, merkle_tree, warc_records


def pages(spark, n):
    draw = random.Random(n)
    rows = [(i, f"http://a.example/{i}", "<p>é</p>" * draw.choice([0, 1, 50, 4000])) for i in range(n)]
    rows += [(None, None, None), (3, "http://a.example/3", "x"), (3, "http://a.example/3", "x"), (5, None, "")]
    return spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("offset", F.lit("clash"))


def test_records_fill_their_files(spark):
    rows = warc_records(pages(spark, 60), pages_per_file=20).collect()
    assert len(rows) == 64 and len({r.file for r in rows}) > 1
    for file in {r.file for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.file == file), key=lambda r: r.offset):
            head, body = r.record.encode().split(b"\r\n\r\n", 1)
            size = int(head.rsplit(b"Content-Length: ", 1)[1])
            assert r.offset == end and body[size:] == b"\r\n\r\n"
            end += len(r.record.encode())


def test_audit_equals_direct_comparison(spark):
    records = warc_records(pages(spark, 400), pages_per_file=150)
    rows = [(r.file, r.offset, r.record) for r in records.collect()]
    draw, replica, want = random.Random(9), [], set()
    for file, offset, record in rows:
        fate = draw.randrange(40)
        if fate == 0:
            want.add((file, offset, "missing"))
            continue
        if fate == 1:
            record += "!"
            want.add((file, offset, "damaged"))
        if fate == 2:
            replica.append((file, offset + 10 ** 9, "new"))
            want.add((file, offset + 10 ** 9, "surplus"))
        replica.append((file, offset, record))
    schema = "file long, offset long, record string"
    a, b = spark.createDataFrame(rows, schema), spark.createDataFrame(replica, schema)
    assert {tuple(r) for r in audit_replica(a, b).collect()} == want and want
    assert audit_replica(a, a.repartition(3)).count() == 0
    assert audit_replica(a, a.limit(0)).count() == len(rows)
    assert merkle_tree(a.limit(0)).count() == 0


def test_whole_files_are_compared_in_trees_of_different_height(spark):
    schema = "file long, offset long, record string"
    low = spark.createDataFrame([(1, 0, "a"), (2, 0, "b")], schema)
    high = spark.createDataFrame([(2, 0, "b"), (2, 20 << 20, "c"), (3, 5, "d")], schema)
    assert {tuple(r) for r in audit_replica(low, high).collect()} == {
        (1, 0, "missing"), (2, 20 << 20, "surplus"), (3, 5, "surplus")}
    assert {tuple(r) for r in audit_replica(high, low).collect()} == {
        (1, 0, "surplus"), (2, 20 << 20, "missing"), (3, 5, "missing")}
