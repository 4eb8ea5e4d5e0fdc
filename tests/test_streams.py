"""Streaming jobs across several batches and a restart equal their batch versions."""

import os
import tempfile

import pyarrow.parquet as pq

from tessera.plans.music import monthly_listens
from tessera.plans.shop_etl import ShopLoad
from tessera.streaming.events import current_clean_events, current_event_quarantine, start_event_validation
from tessera.streaming.listens import current_monthly_listens, start_monthly_listens, table_stream


def split_into_files(table, folder: str, name: str, parts: int, start: int = 0) -> None:
    """Write consecutive slices of an Arrow table as separate files (types kept)."""
    size = -(-table.num_rows // parts)
    for i in range(parts):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"{name}-{start + i:03d}.parquet"))


def test_listens_stream_with_restart(spark, odd_dir):
    pdf = pq.read_table(os.path.join(odd_dir, "listens.parquet"))
    src, root = tempfile.mkdtemp(prefix="tessera-src-"), tempfile.mkdtemp(prefix="tessera-run-")
    half = pdf.num_rows // 2
    first, rest = pdf.slice(0, half), pdf.slice(half)
    split_into_files(first, src, "listens", 3)
    schema = spark.read.parquet(os.path.join(odd_dir, "listens.parquet")).schema
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    start_monthly_listens(table_stream(spark, src, schema, max_files_per_trigger=1), sink, ckpt).awaitTermination()
    split_into_files(rest, src, "listens", 2, start=3)
    # Restart from the same checkpoint: only the new files are read.
    start_monthly_listens(table_stream(spark, src, schema, max_files_per_trigger=1), sink, ckpt).awaitTermination()
    got = sorted((tuple(r) for r in current_monthly_listens(spark, sink).collect()), key=repr)
    want = sorted((tuple(r) for r in monthly_listens(spark.read.parquet(os.path.join(odd_dir, "listens.parquet"))).collect()), key=repr)
    assert got == want


def test_event_stream_equals_batch_ingest(spark, odd_dir):
    pdf = pq.read_table(os.path.join(odd_dir, "shop_events.parquet"))
    src, root = tempfile.mkdtemp(prefix="tessera-src-"), tempfile.mkdtemp(prefix="tessera-run-")
    half = pdf.num_rows // 2
    split_into_files(pdf.slice(0, half), src, "events", 2)
    schema = spark.read.parquet(os.path.join(odd_dir, "shop_events.parquet")).schema
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    start_event_validation(table_stream(spark, src, schema, max_files_per_trigger=1), sink, ckpt).awaitTermination()
    split_into_files(pdf.slice(half), src, "events", 2, start=2)
    start_event_validation(table_stream(spark, src, schema, max_files_per_trigger=1), sink, ckpt).awaitTermination()
    batch = ShopLoad({"events": spark.read.parquet(os.path.join(odd_dir, "shop_events.parquet"))}, cache=False)
    got = sorted((tuple(r) for r in current_clean_events(spark, sink).collect()), key=repr)
    want = sorted((tuple(r) for r in batch.clean("events").collect()), key=repr)
    assert got == want
    q = sorted(((tuple(r[:5]), tuple(r[5])) for r in current_event_quarantine(spark, sink).collect()), key=repr)
    wq = sorted(((tuple(r[:5]), tuple(r[5])) for r in batch.validated("events").where("NOT valid").drop("valid").collect()), key=repr)
    assert q == wq


def test_replayed_batch_does_not_double_rows(spark):
    from tessera.streaming.events import _verdict_writer, current_verdicts
    from tessera.streaming.listens import _snapshot_writer, current_snapshot

    root = tempfile.mkdtemp(prefix="tessera-run-")
    # Made-up events; the second id comes again with another customer in a later batch.
    rows = [("1", "5", "view", "2024-07-01 00:00:00", "3"),
            ("2", "5", "view", "2024-07-01 00:00:00", None),
            ("2", "6", "view", "2024-07-01 00:00:00", None)]
    batch = spark.createDataFrame(rows, "event_id string, customer_id string, event_type string, "
                                        "event_timestamp string, product_id string")
    write = _verdict_writer(os.path.join(root, "events"), "2025-07-01 00:00:00")
    write(batch.where("customer_id = 5"), 0)
    write(batch.where("customer_id = 5"), 0)  # the same batch again, as after a crash before its commit
    assert current_verdicts(spark, os.path.join(root, "events")).where("valid").count() == 2
    write(batch.where("customer_id = 6"), 1)
    verdicts = current_verdicts(spark, os.path.join(root, "events")).collect()
    assert len(verdicts) == 3
    assert sorted((r["event_id"], r["valid"]) for r in verdicts) == [("1", True), ("2", False), ("2", False)]

    counts = spark.createDataFrame([("2024-07", 3), ("2024-08", 1)], "year_month string, total_listens long")
    snap = _snapshot_writer(os.path.join(root, "months"))
    snap(counts, 4)
    snap(counts, 4)
    assert sorted(tuple(r) for r in current_snapshot(spark, os.path.join(root, "months")).collect()) == \
        [("2024-07", 3), ("2024-08", 1)]


def test_events_are_judged_by_the_time_they_arrive(spark, monkeypatch):
    from tessera.plans import shop_contracts
    from tessera.streaming.events import _verdict_writer

    # A made-up event of 10 May, which arrives on that day in a stream started on 1 May.
    event = spark.createDataFrame([("1", "1", "login", "2025-05-10 12:00:00", None)],
                                  "event_id string, customer_id string, event_type string, event_timestamp string, "
                                  "product_id string")
    sink, now = os.path.join(tempfile.mkdtemp(prefix="tessera-run-"), "sink"), ["2025-05-01 00:00:00"]
    monkeypatch.setattr(shop_contracts, "clock", lambda as_of=None: as_of or now[0])
    write = _verdict_writer(sink, None)
    now[0] = "2025-05-10 12:00:00"
    write(event, 0)
    assert current_clean_events(spark, sink).count() == 1
