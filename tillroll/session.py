"""Spark session defaults for the receipt jobs.

The jobs are plain DataFrame code and run under any session. These defaults
are what they are tuned for: adaptive query execution (runtime partition
coalescing and skew-join splitting), UTC as the session zone (stored
timestamps are UTC instants), and no web UI.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Remove checkpointed frames once nothing references them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

LOCAL_ONLY = {
    "spark.driver.memory": "8g",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tillroll") -> SparkSession:
    """Create (or reuse) a session with the defaults above."""
    builder = SparkSession.builder.master(master).appName(app)
    for k, v in DEFAULTS.items():
        builder = builder.config(k, v)
    if master.startswith("local"):
        for k, v in LOCAL_ONLY.items():
            builder = builder.config(k, v)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster that setting names shared storage every executor can reach,
    and it is only read here. A local session without one (tests) gets a fresh
    folder of this process; on a cluster executors could not see that, so a
    missing setting is an error there.
    """
    sc = spark.sparkContext
    current = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not current:
        existing = sc.getCheckpointDir()
        if not existing and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        current = existing or tempfile.mkdtemp(prefix="tillroll-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A sub-folder of the shared checkpoint folder for intermediate tables."""
    return os.path.join(checkpoint_dir(spark), name)


def materialize(df, eager: bool = True):
    """Persist ``df`` to the shared checkpoint folder and cut its lineage.

    Used where one expensive frame (parsed JSON) feeds several joins: it is
    computed once, survives executor loss (unlike a local checkpoint), and
    keeps the downstream plans small.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=eager)

