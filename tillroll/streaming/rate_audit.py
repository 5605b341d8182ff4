"""Request-rate audit: clients over 100 requests per clock-aligned 15 minutes, or 5 on auth routes.

Each micro-batch writes its own counts per ``(client, 15-minute window)`` to
``<root>/counts/batch_id=<id>`` (overwriting that folder, so a replayed batch
changes nothing). The report adds up the counts of all batches. A request thus
counts in its own window however late it arrives, and the stream keeps no state.
Nothing is blocked: this is a report.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

WINDOW = "15 minutes"
LIMIT_ALL = 100
LIMIT_AUTH = 5
AUTH_ROUTES = ["/auth/register", "/auth/login"]

REQUEST_SCHEMA = "request_id long, ts timestamp, client string, method string, route string, status_code int, user_id string"


def window_counts(requests: DataFrame) -> DataFrame:
    """Requests and auth-route requests per client and clock-aligned window."""
    return requests.groupBy("client", F.window("ts", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("all_count"),
        F.count(F.when(F.col("route").isin(*AUTH_ROUTES), F.lit(1))).alias("auth_count"),
    ).select("client", F.col("w.start").alias("window_start"), "all_count", "auth_count")


def over_limits(counts: DataFrame) -> DataFrame:
    """One row per (client, window, limit kind) whose count exceeds the limit."""
    kinds = F.array(
        F.struct(F.lit("all").alias("limit_kind"), F.col("all_count").alias("request_count"), F.lit(LIMIT_ALL).alias("limit_value")),
        F.struct(F.lit("auth").alias("limit_kind"), F.col("auth_count").alias("request_count"), F.lit(LIMIT_AUTH).alias("limit_value")),
    )
    return (
        counts.select("client", "window_start", F.explode(kinds).alias("k"))
        .select("client", "window_start", "k.*")
        .filter(F.col("request_count") > F.col("limit_value"))
        .select("client", "window_start", "limit_kind", F.col("request_count").cast("bigint"), F.col("limit_value").cast("int"))
    )


def request_rate_audit(requests: DataFrame) -> DataFrame:
    """Batch twin of the streaming audit."""
    return over_limits(window_counts(requests))


def start_rate_audit_stream(spark: SparkSession, requests_path: str, root: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, glob: str | None = None) -> StreamingQuery:
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    out = os.path.join(root, "counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        window_counts(batch).write.mode("overwrite").parquet(os.path.join(out, f"batch_id={batch_id}"))

    return (
        reader.parquet(requests_path).writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )


def audit_view(spark: SparkSession, root: str) -> DataFrame:
    """Clients over the limits, by the counts of all batches together."""
    parts = spark.read.parquet(os.path.join(root, "counts")).groupBy("client", "window_start")
    return over_limits(parts.agg(F.sum("all_count").alias("all_count"), F.sum("auth_count").alias("auth_count")))


def run_rate_audit(spark: SparkSession, requests_path: str, root: str, glob: str | None = None) -> DataFrame:
    q = start_rate_audit_stream(spark, requests_path, root, os.path.join(root, "_checkpoint"), glob=glob)
    q.awaitTermination()
    return audit_view(spark, root)
