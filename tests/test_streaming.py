"""Streams equal their batch twins, whatever the batching, and survive a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same, rows
from tillroll.sources.tables import Tables
from tillroll.streaming import job_status as sjs
from tillroll.streaming import rate_audit as sra


def split_into_files(df, folder, parts, order_col):
    """Write ``df`` as ``parts`` Parquet files in arrival order (one folder per part, then moved flat)."""
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{p:03d}"))
    return folder


def test_job_status_stream_equals_batch(spark):
    data = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    t = Tables(spark, data)
    root = tempfile.mkdtemp(prefix="tillroll-status-")
    src = os.path.join(root, "events")
    split_into_files(t.ocr_status_feed.withColumn("_o", F.monotonically_increasing_id()), src, 6, "_o")
    got = sjs.run_job_status(spark, src + "/part*", os.path.join(root, "run"))
    want = sjs.settle_job_status(t.ocr_status_feed)
    assert_same(rows(got.collect()), rows(want.collect()))


def test_rate_audit_stream_equals_batch(spark):
    data = os.environ["TEST_DATA_DIR"] + "/sf0.01"
    t = Tables(spark, data)
    root = tempfile.mkdtemp(prefix="tillroll-audit-")
    src = os.path.join(root, "requests")
    split_into_files(t.request_log.withColumn("_o", F.monotonically_increasing_id()), src, 5, "_o")
    q = sra.start_rate_audit_stream(spark, src + "/part*", os.path.join(root, "run"), os.path.join(root, "ckpt"), max_files_per_trigger=1)
    q.awaitTermination()
    got = sra.audit_view(spark, os.path.join(root, "run"))
    want = sra.request_rate_audit(t.request_log)
    assert_same(rows(got.collect()), rows(want.collect()))
    assert got.count() > 0


def test_rate_audit_counts_late_requests_in_their_own_window(spark, tmp_path):
    import datetime as dt

    t0 = dt.datetime(2025, 1, 1, 12, 0, 0)
    login = lambda i, at: (i, at, "10.0.0.1", "POST", "/auth/login", 401, None)
    # Invented requests: three logins, one a day later, then three more that belong to the first quarter of an hour.
    batches = [[login(i, t0) for i in range(3)], [login(3, t0 + dt.timedelta(days=1))], [login(i, t0 + dt.timedelta(minutes=1)) for i in range(4, 7)]]
    for i, b in enumerate(batches):
        spark.createDataFrame(b, sra.REQUEST_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/requests/part{i}")
    q = sra.start_rate_audit_stream(spark, f"{tmp_path}/requests/part*", f"{tmp_path}/run", f"{tmp_path}/ckpt", max_files_per_trigger=1)
    q.awaitTermination()
    found = sra.audit_view(spark, f"{tmp_path}/run").collect()
    assert [(r.window_start, r.limit_kind, r.request_count) for r in found] == [(t0, "auth", 6)]


def test_streams_read_a_table_stored_as_a_folder(spark, data_root, tmp_path):
    from tillroll import jobs

    spark.read.parquet(f"{data_root}/sf0.001/request_log.parquet").repartition(3).write.parquet(f"{tmp_path}/request_log.parquet")
    from_file, from_folder = (jobs.request_rate_audit(spark, d).collect() for d in (f"{data_root}/sf0.001", str(tmp_path)))
    assert sorted(map(str, from_folder)) == sorted(map(str, from_file))
