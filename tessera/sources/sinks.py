"""All-or-nothing publication of a load's outputs.

A load writes every output under a folder of its own run id, then records the
run in a commit log. Readers resolve the latest committed run, so a load that
stopped half-way is never visible: its partial folders belong to no committed
run. Nothing is deleted or overwritten; a rerun writes a new run. Old runs can
be expired by the storage's own lifecycle rules.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "_commits"


def new_run_id() -> str:
    """Sortable by start time, unique across concurrent writers."""
    return datetime.now(timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def output_path(root: str, name: str, run_id: str) -> str:
    return f"{root.rstrip('/')}/{name}/run={run_id}"


def write_output(df: DataFrame, root: str, name: str, run_id: str) -> str:
    """Write one output of a run as Parquet; the folder is new, so nothing is replaced."""
    path = output_path(root, name, run_id)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return path


COMMIT_SCHEMA = "run_id string, output string, state string"


def commit_run(spark: SparkSession, root: str, run_id: str, names: list[str], state: str | None = None) -> None:
    """Record that every output of ``run_id`` is complete; ``state`` says what it was made from."""
    marker = spark.createDataFrame([(run_id, name, state) for name in names], COMMIT_SCHEMA)
    marker.coalesce(1).write.mode("errorifexists").parquet(f"{root.rstrip('/')}/{COMMITS}/run={run_id}")


def committed_runs(spark: SparkSession, root: str) -> DataFrame:
    """run_id, output, state of every committed run (empty when none)."""
    try:
        return (spark.read.schema(COMMIT_SCHEMA).parquet(f"{root.rstrip('/')}/{COMMITS}")
                .select("run_id", "output", "state"))
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise


def latest_run(spark: SparkSession, root: str, name: str | None = None, state: str | None = None) -> str | None:
    """The newest committed run id, or None; with ``name`` or ``state``, of the runs that have them."""
    runs = committed_runs(spark, root)
    if name is not None:
        runs = runs.where(F.col("output") == name)
    if state is not None:
        runs = runs.where(F.col("state") == state)
    return runs.agg(F.max("run_id")).first()[0]


def every_run(spark: SparkSession, root: str, name: str) -> DataFrame:
    """An output as every run wrote it, with the run's id as ``run``; stopped runs are included."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def read_output(spark: SparkSession, root: str, name: str, run_id: str | None = None) -> DataFrame:
    """An output of the given run (default: the latest committed one that wrote it)."""
    run_id = run_id or latest_run(spark, root, name)
    if run_id is None:
        raise FileNotFoundError(f"no committed run with {name} under {root}")
    return spark.read.parquet(output_path(root, name, run_id))


def write_quarantine_csv(quarantine: DataFrame, path: str) -> None:
    """A quarantine as CSV for people who triage it in a spreadsheet.

    ``failed`` becomes JSON text; every other column is written as stored,
    surrounding white space included (Spark's CSV writer trims it by default).
    The folder must be new: nothing is replaced.
    """
    out = quarantine.withColumn("failed", F.to_json("failed"))
    (out.write.mode("errorifexists").option("header", True).option("quoteAll", True)
     .option("escape", '"').option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
