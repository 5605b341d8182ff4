"""What became of every uploaded file, from its admission to the OCR reply."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.ingest import normalize_replies
from tillroll.sources.uploads import upload_manifest
from tillroll.streaming.job_status import MSG_TIMEOUT, TIMEOUT_SECONDS, settle_job_status

DEFAULT_AS_OF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def settle_upload_status(files: DataFrame, registrations: DataFrame, landing: DataFrame, events: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """One row per file: ``rejected``, ``completed``, ``failed`` or ``processing``, with the reason for a refusal or failure.

    A failure in the job feed outweighs a reply, which then came too late. A file
    without either has failed once the polling time is over at ``as_of``, counted from
    its registration, or from its upload if it has none. ``registrations`` names the
    receipt of a path; of several the first counts.
    """
    first = registrations.groupBy("path").agg(F.min_by(F.struct("receipt_id", "created_at"), F.struct("created_at", "receipt_id")).alias("r"))
    failed_jobs = settle_job_status(events).where("final_status = 'failed'").select("receipt_id", F.col("message").alias("job_failure"))
    replies = normalize_replies(landing).select("receipt_id", F.col("status").alias("reply"), F.array_join("processing_errors", "; ").alias("reply_errors"))
    listed = upload_manifest(files).join(first, "path", "left").select("path", "user_id", "reject_reason", "uploaded_at", "r.receipt_id", F.col("r.created_at").alias("registered_at"))
    known = listed.join(failed_jobs, "receipt_id", "left").join(replies, "receipt_id", "left")
    waited = F.coalesce("registered_at", "uploaded_at") <= F.lit(as_of - dt.timedelta(seconds=TIMEOUT_SECONDS))
    outcome = lambda status, reason=F.lit(None): F.struct(F.lit(status).alias("status"), reason.cast("string").alias("reason"))
    settled = (
        F.when(F.col("reject_reason").isNotNull(), outcome("rejected", F.col("reject_reason")))
        .when(F.col("job_failure").isNotNull(), outcome("failed", F.col("job_failure")))
        .when(F.col("reply") == "completed", outcome("completed"))
        .when(F.col("reply") == "failed", outcome("failed", F.col("reply_errors")))
        .when(waited, outcome("failed", F.lit(MSG_TIMEOUT)))
        .otherwise(outcome("processing"))
    )
    return known.withColumn("s", settled).select("path", "user_id", F.when(F.col("reject_reason").isNull(), F.col("receipt_id")).alias("receipt_id"), "s.status", "s.reason")
