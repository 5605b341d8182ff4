"""Named Parquet tables under one base folder.

Every job reads its inputs by table name from a base path given by the caller
(``<base>/<name>.parquet``). Reading is lazy: Catalyst prunes columns and
pushes filters into each Parquet scan, so a job that needs two columns of a
wide table reads two columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


class Tables:
    """Lazy accessor for the Parquet tables of one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return os.path.join(self.base_dir, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(self.path(name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self[name]
