"""Shop events validated as they arrive, with a current clean table and quarantine.

Structured Streaming drops exact re-deliveries, however far apart they arrive. Each
batch is checked row by row under the contract of the batch load and appended with
its verdicts. One rule needs other rows: an event accepted now must leave the clean
table when its id comes again with other content. That rule is applied where the
table is read, over all versions of an id that have arrived by then.

The deduplication state holds every distinct event, as exact results need it to; on
a cluster keep it in the RocksDB state store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.operators.validation import TYPED, fail_repeated, typed_clean, validate
from tessera.plans.shop_contracts import events_contract
from tessera.sources.tables import SHOP_COLUMNS

COLUMNS = SHOP_COLUMNS["events"]


def _verdict_writer(sink: str, as_of: str | None):
    def write(batch: DataFrame, epoch: int) -> None:
        contract = events_contract(as_of)  # a batch is judged by the time at which it arrives
        (validate(batch, contract, unique=False)
         .select(*COLUMNS, "failed", *[TYPED + f.name for f in contract.fields])
         .write.mode("errorifexists").parquet(f"{sink}/epoch={epoch:012d}_{uuid.uuid4().hex}"))
    return write


def start_event_validation(stream: DataFrame, sink: str, checkpoint: str, as_of: str | None = None,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream that appends each new event with its verdict under ``sink``."""
    events = stream.select(*COLUMNS).dropDuplicates()
    writer = (events.writeStream.outputMode("append").foreachBatch(_verdict_writer(sink, as_of))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def current_verdicts(spark: SparkSession, sink: str) -> DataFrame:
    """Every distinct event that has arrived, with its verdict as of now."""
    # A batch replayed after a crash may have been written twice.
    arrived = spark.read.parquet(sink).drop("epoch").dropDuplicates(COLUMNS)
    return fail_repeated(arrived, events_contract())


def current_clean_events(spark: SparkSession, sink: str, as_of: str | None = None) -> DataFrame:
    return typed_clean(current_verdicts(spark, sink), events_contract(as_of))


def current_event_quarantine(spark: SparkSession, sink: str) -> DataFrame:
    return current_verdicts(spark, sink).where(~F.col("valid")).select(*COLUMNS, "failed")
