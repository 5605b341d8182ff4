"""Continuous receipt ingest: landed replies read as a stream into the published core layer.

Each micro-batch is one run of :func:`tillroll.plans.core_layer.publish_core`:
headers, lines, rejects and new stores of the receipts that it changes are
there, together, when the batch ends, and nothing else is read or written
again. A reply counts only if it is newer than what is stored, so a batch that
is replayed after a failure changes nothing: with the stream's checkpoint that
gives exactly-once results.

Only store links depend on what lands later: a shop's earlier receipt may come
in a later batch. :func:`stream_view` therefore links the stored merchants in
the order of their receipts, as batch ingest does.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillroll.operators.stores import resolve_stores
from tillroll.plans.core_layer import compact_core, publish_core, read_core
from tillroll.plans.ingest import HEADER_COLUMNS
from tillroll.sources.runs import committed_runs

LANDING_SCHEMA = "receipt_id string, user_id string, created_at timestamp, source_file string, payload string"

STREAM_COLUMNS = [
    "receipt_id", "user_id", "status", "merchant", "receipt_date", "subtotal_amount", "tax_amount",
    "total_amount", "item_count", "store_id", "created_at",
]


def start_ingest_stream(spark: SparkSession, landing_path: str, registry: DataFrame, root: str, checkpoint: str,
                        max_files_per_trigger: int | None = None, glob: str | None = None, available_now: bool = True,
                        compact_after: int = 50) -> StreamingQuery:
    """Start the ingest stream from a folder (or file glob) of landing Parquet files.

    After ``compact_after`` runs the layer is rewritten as one, so readers never face more.
    """
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        publish_core(session, batch, registry, root)
        if len(committed_runs(session, root)) > compact_after:
            compact_core(session, root)

    writer = reader.parquet(landing_path).writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def stream_view(spark: SparkSession, root: str, registry: DataFrame) -> DataFrame:
    """Headers of everything that has landed, linked to stores as if it had landed in order."""
    headers = read_core(spark, root).headers.drop("store_id")
    links, _ = resolve_stores(headers, registry)
    return headers.join(links.select("receipt_id", "store_id"), "receipt_id", "left").select(*HEADER_COLUMNS)


def run_stream_ingest(spark: SparkSession, landing_path: str, registry: DataFrame, root: str,
                      glob: str | None = None) -> DataFrame:
    """Process all available landing files and return the ingested headers."""
    start_ingest_stream(spark, landing_path, registry, root, os.path.join(root, "_checkpoint"), glob=glob).awaitTermination()
    return stream_view(spark, root, registry).select(*STREAM_COLUMNS)
