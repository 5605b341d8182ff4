"""OCR job status: settle each receipt's first terminal status, or failure by timeout.

Per receipt: ``started_at`` is the earliest ``uploaded`` event (else the
earliest event). The first terminal event by time (ties: smallest event id)
no later than ``started_at + 60 s`` decides: ``done`` completes, ``failed`` /
``error`` fail with ``Processing failed: <message>``. Without one the receipt
fails by timeout at ``started_at + 60 s``. Statuses compare trimmed and
lower-cased.

All of that follows from three minimums, which merge in any order and take no
notice of repeated events. The stream reduces each micro-batch to them and
merges them with those of receipts that are still open. A receipt is settled
once the watermark, two hours behind the latest event, has passed its time: it
moves to the settled rows, for good, and later events of it are ignored. Open
and settled receipts are committed together, so a replayed batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.session import materialize
from tillroll.sources.runs import committed_runs, read_runs, write_run

TIMEOUT_SECONDS = 60
LATENESS_HOURS = 2
MSG_TIMEOUT = "Processing timeout - results not available after polling"
MSG_PREFIX = "Processing failed: "
MSG_UNKNOWN = "Unknown error"

EVENT_SCHEMA = "event_id long, receipt_id string, ts timestamp, status string, message string"
PARTS = ["uploaded", "seen", "ended"]
#: Runs after which all settled receipts are written as one.
COMPACT_AFTER = 50


def first_events(events: DataFrame) -> DataFrame:
    """Per receipt the earliest upload, the earliest event of any kind and the earliest terminal event."""
    status = F.lower(F.trim("status"))
    ended = F.when(status.isin("done", "failed", "error"), F.struct("ts", "event_id", status.alias("status"), "message"))
    return events.select("receipt_id", F.when(status == "uploaded", F.col("ts")).alias("uploaded"), F.col("ts").alias("seen"), ended.alias("ended")).groupBy("receipt_id").agg(
        *(F.min(c).alias(c) for c in PARTS)
    )


def _started() -> F.Column:
    return F.coalesce("uploaded", "seen")


def decide(firsts: DataFrame) -> DataFrame:
    """The final status of receipts, from their first events."""
    deadline = F.timestamp_add("SECOND", F.lit(TIMEOUT_SECONDS), _started())
    ended = F.when(F.col("ended.ts") <= deadline, F.col("ended"))
    failure = F.concat(F.lit(MSG_PREFIX), F.coalesce(F.nullif("message", F.lit("")), F.lit(MSG_UNKNOWN)))
    return firsts.select("receipt_id", _started().alias("started_at"), deadline.alias("deadline"), ended["ts"].alias("ts"), ended["status"].alias("status"), ended["message"].alias("message")).select(
        "receipt_id",
        "started_at",
        F.when(F.col("status") == "done", "completed").otherwise("failed").alias("final_status"),
        F.coalesce("ts", "deadline").alias("decided_at"),
        F.when(F.col("status").isNull(), MSG_TIMEOUT).when(F.col("status") != "done", failure).alias("message"),
    )


def settle_job_status(events: DataFrame) -> DataFrame:
    """Batch twin: the settled status of every receipt in an event table."""
    return decide(first_events(events))


def take_events(spark: SparkSession, batch: DataFrame, root: str, compact_after: int = COMPACT_AFTER) -> None:
    """Merge a batch of events into the open receipts under ``root`` and settle those whose time is over."""
    firsts, latest = first_events(batch), batch.select(F.max("ts").alias("latest"))
    runs = committed_runs(spark, root)
    if runs:
        last = F.col("run") == runs[-1]
        firsts = firsts.join(read_runs(spark, root, "settled").select("receipt_id"), "receipt_id", "left_anti")
        firsts = firsts.unionByName(read_runs(spark, root, "open").where(last).drop("run")).groupBy("receipt_id").agg(*(F.min(c).alias(c) for c in PARTS))
        latest = latest.unionByName(read_runs(spark, root, "clock").where(last).drop("run")).select(F.max("latest").alias("latest"))
    firsts, latest = materialize(firsts), latest.first()[0]
    watermark = F.lit(latest).cast("timestamp") - F.make_dt_interval(hours=F.lit(LATENESS_HOURS))
    over = F.coalesce(F.timestamp_add("SECOND", F.lit(TIMEOUT_SECONDS), _started()) < watermark, F.lit(False))
    settled = decide(firsts.where(over))
    if whole := len(runs) >= compact_after:
        settled = settled.unionByName(read_runs(spark, root, "settled").drop("run"))
    clock = spark.createDataFrame([(latest,)], "latest timestamp")
    write_run(spark, root, {"settled": settled, "open": firsts.where(~over), "clock": clock}, full=whole)


def start_job_status_stream(spark: SparkSession, events_path: str, root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, glob: str | None = None) -> StreamingQuery:
    """Settle receipts from a folder (or file glob) of event files; settled ones are in the table ``settled`` under ``root``."""
    reader = spark.readStream.schema(EVENT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return (
        reader.parquet(events_path)
        .writeStream.foreachBatch(lambda batch, _: take_events(batch.sparkSession, batch, root))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def job_status_view(spark: SparkSession, root: str) -> DataFrame:
    """Settled receipts, and open ones as they would be settled if no more events came."""
    still_open = read_runs(spark, root, "open").where(F.col("run") == committed_runs(spark, root)[-1])
    return read_runs(spark, root, "settled").drop("run").unionByName(decide(still_open))


def run_job_status(spark: SparkSession, events_path: str, root: str, glob: str | None = None) -> DataFrame:
    """Process all available events and return every receipt's final status."""
    start_job_status_stream(spark, events_path, root, os.path.join(root, "_checkpoint"), glob=glob).awaitTermination()
    return job_status_view(spark, root)
