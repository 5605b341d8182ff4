"""Publishing jobs: write each layer's tables as one committed version.

Every publish writes all tables of a run under ``<root>/v=<n>/<table>`` and
commits the version with a marker written last (see
:mod:`tillroll.sources.sinks`). Readers only see committed versions, so
headers and lines (or the five enhanced tables) appear together or not at
all, a failed run leaves the previous version readable, and no table is
overwritten while it is read. Merges read the previous version and write the
next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.text import uuid_from
from tillroll.operators import dimensions
from tillroll.sources import sinks


def _write_version(spark: SparkSession, root: str, tables: dict[str, DataFrame], partition_by: dict[str, list[str]] | None = None) -> int:
    versions = sinks.committed_versions(spark, root)
    v = (versions[-1] + 1) if versions else 1
    base = f"{root.rstrip('/')}/v={v}"
    for name, df in tables.items():
        w = df.write.mode("overwrite")
        if partition_by and name in partition_by:
            w = w.partitionBy(*partition_by[name])
        w.parquet(f"{base}/{name}")
    fs, p, jvm = sinks._fs(spark, base)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, sinks.COMMIT_MARKER), True).close()
    return v


def read_version(spark: SparkSession, root: str, table: str, version: int | None = None) -> DataFrame | None:
    versions = sinks.committed_versions(spark, root)
    if not versions:
        return None
    v = versions[-1] if version is None else version
    return spark.read.parquet(f"{root.rstrip('/')}/v={v}/{table}")


# ------------------------------------------------------------------ dimensions
def publish_users(spark: SparkSession, fresh: DataFrame, root: str) -> int:
    """Merge freshly built users into the stored user table by user_id."""
    prev = read_version(spark, root, "users")
    users = fresh if prev is None else dimensions.merge_users(prev, fresh)
    return _write_version(spark, root, {"users": users})


def publish_catalog(spark: SparkSession, catalog: dimensions.Catalog, root: str) -> int:
    """Write the catalog state, its customer pairs and the public product rows as one version."""
    return _write_version(spark, root, {
        "catalog_state": catalog.state,
        "customer_pairs": catalog.customer_pairs,
        "products": catalog.products,
    })


def merge_catalog(spark: SparkSession, new_lines: DataFrame, root: str) -> int:
    """Fold a batch of catalog lines into the stored catalog (equal to a rebuild from all lines)."""
    state = read_version(spark, root, "catalog_state")
    cat = dimensions.build_catalog(new_lines) if state is None else dimensions.Catalog(
        state, read_version(spark, root, "customer_pairs")
    ).merge(new_lines)
    return publish_catalog(spark, cat, root)


def publish_survivors(spark: SparkSession, survivors: dict[str, DataFrame], root: str) -> int:
    """Write the rows that survive a cascading delete as a new version of each table."""
    return _write_version(spark, root, survivors)


def publish_categories(spark: SparkSession, seeded: DataFrame, root: str) -> int:
    return _write_version(spark, root, {"product_categories": seeded.drop("is_new")})


def publish_quarantine(spark: SparkSession, receipts: DataFrame, items: DataFrame, violations: DataFrame, root: str) -> int:
    """Split stored rows into clean and quarantined ones (with reasons); inputs = clean + quarantined."""
    reasons = violations.groupBy("table_name", "row_id").agg(F.array_sort(F.collect_set("reason")).alias("reasons"))

    def split(df: DataFrame, table: str) -> tuple[DataFrame, DataFrame]:
        r = reasons.filter(F.col("table_name") == table).select(F.col("row_id").alias("id"), "reasons")
        return df.join(r, "id", "left_anti"), df.join(r, "id")

    clean_r, bad_r = split(receipts, "core_receipts")
    clean_i, bad_i = split(items, "core_receipt_items")
    return _write_version(spark, root, {
        "core_receipts": clean_r, "core_receipts_quarantine": bad_r,
        "core_receipt_items": clean_i, "core_receipt_items_quarantine": bad_i,
    })


def publish_uploads(spark: SparkSession, manifest: DataFrame, root: str) -> int:
    """Accepted files become processing receipts; rejected files are kept with their reason."""
    accepted = manifest.filter(F.col("status").isNotNull()).select(
        uuid_from(F.lit("upload"), F.col("path")).alias("id"), "user_id", F.col("file_name").alias("image_filename"),
        F.col("file_size").cast("int").alias("file_size"), "status", F.col("uploaded_at").alias("created_at"),
    )
    rejected = manifest.filter(F.col("reject_reason").isNotNull())
    return _write_version(spark, root, {"receipts": accepted, "rejected_uploads": rejected})
