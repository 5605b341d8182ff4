"""Spending reports over stored core receipts.

Two scopes exist:

* the **dashboard scope**: completed receipts of a user whose receipt date is
  on or after ``as_of`` minus a named period (``7d``, ``30d``, ``90d``,
  ``1y``; any other value means no date filter; there is no upper bound and
  NULL dates fall outside when a filter applies);
* the **all-users scope**: completed receipts with a positive total.

Aggregations run below joins: receipts are first reduced per
``(user, store_id)`` or per ``store_id`` and only then joined to the store
dimension, so the handful of long-lived stores that carry most receipts never
create a skewed join partition. Per-user top-k views use ``row_number() <= k``
so Spark applies the limit per partition before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_AS_OF = dt.date(2025, 12, 31)
DEFAULT_PERIOD = "30d"
PERIOD_DAYS = {"7d": 7, "30d": 30, "90d": 90}

MONEY_SUM = "decimal(20,2)"


def period_start(as_of: dt.date, period: str) -> Column | None:
    """First date inside ``period`` before ``as_of``; None when the period sets no filter."""
    if period in PERIOD_DAYS:
        return F.date_sub(F.lit(as_of), PERIOD_DAYS[period])
    if period == "1y":
        return F.add_months(F.lit(as_of), -12)
    return None


def in_period(date_col: Column, as_of: dt.date, period: str) -> Column:
    """Filter predicate for the period; a plain comparison so that Parquet scans can push it down.

    NULL dates compare to NULL and are filtered out whenever a period applies.
    """
    start = period_start(as_of, period)
    return F.lit(True) if start is None else date_col >= start


def period_filter(receipts: DataFrame, as_of: dt.date = DEFAULT_AS_OF, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Receipts of any status whose receipt date falls in the period."""
    return receipts.filter(in_period(F.col("receipt_date"), as_of, period)).select(
        "id", "user_id", "status", "receipt_date", "total_amount"
    )


def dashboard_scope(receipts: DataFrame, as_of: dt.date, period: str, user_id: str | None = None) -> DataFrame:
    scope = receipts.filter((F.col("status") == "completed") & in_period(F.col("receipt_date"), as_of, period))
    if user_id is not None:
        scope = scope.filter(F.col("user_id") == user_id)
    return scope


def _money_sum(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_SUM)


def spending_summary(receipts: DataFrame, account_changes: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                     period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per known user: total, count and mean of receipt totals in scope; zeros without receipts."""
    users = account_changes.select("user_id").union(receipts.select("user_id")).distinct()
    agg = dashboard_scope(receipts, as_of, period).groupBy("user_id").agg(
        F.sum("total_amount").alias("s"),
        F.count(F.lit(1)).alias("n"),
        F.avg("total_amount").alias("a"),
    )
    return users.join(agg, "user_id", "left").select(
        "user_id",
        F.coalesce(F.col("s"), F.lit(0)).cast(MONEY_SUM).alias("total_spent"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("receipt_count"),
        F.coalesce(F.col("a").cast("double"), F.lit(0.0)).alias("avg_receipt_amount"),
    )


def spending_by_category(receipts: DataFrame, items: DataFrame, categories: DataFrame,
                         as_of: dt.date = DEFAULT_AS_OF, period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per user and category name: line-total spend and line count; unknown categories form NULL."""
    scope = dashboard_scope(receipts, as_of, period).select(F.col("id").alias("receipt_id"), "user_id")
    lines = items.select("receipt_id", "category_id", "line_total").join(scope, "receipt_id")
    per_cat = lines.groupBy("user_id", "category_id").agg(
        F.sum("line_total").alias("s"), F.count(F.lit(1)).alias("n")
    )
    cats = F.broadcast(categories.select(F.col("id").alias("category_id"), F.col("name").alias("category")))
    return (
        per_cat.join(cats, "category_id", "left")
        .groupBy("user_id", "category")
        .agg(_money_sum("s").alias("total_spent"), F.sum("n").cast("bigint").alias("item_count"))
        .orderBy("user_id", F.col("total_spent").desc(), F.col("category").asc_nulls_first())
    )


def spending_by_store(receipts: DataFrame, stores: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                      period: str = DEFAULT_PERIOD) -> DataFrame:
    """Per user, store chain and name: spend and visits; storeless receipts form one NULL group."""
    per_store = dashboard_scope(receipts, as_of, period).groupBy("user_id", "store_id").agg(
        F.sum("total_amount").alias("s"), F.count(F.lit(1)).alias("n")
    )
    dim = stores.select(F.col("id").alias("store_id"), F.col("chain").alias("store_chain"), F.col("name").alias("store_name"))
    return (
        per_store.join(dim, "store_id", "left")
        .groupBy("user_id", "store_chain", "store_name")
        .agg(_money_sum("s").alias("total_spent"), F.sum("n").cast("bigint").alias("visit_count"))
        .orderBy(
            "user_id", F.col("total_spent").desc(), F.col("store_chain").asc_nulls_first(),
            F.col("store_name").asc_nulls_first(),
        )
    )


def monthly_trend(receipts: DataFrame, as_of: dt.date = DEFAULT_AS_OF, period: str = DEFAULT_PERIOD,
                  months: int = 12) -> DataFrame:
    """Per user, the latest ``months`` receipt months with data (NULL month first), spend and count."""
    per_month = (
        dashboard_scope(receipts, as_of, period)
        .withColumn("month", F.trunc("receipt_date", "month"))
        .groupBy("user_id", "month")
        .agg(_money_sum("total_amount").alias("total_spent"), F.count(F.lit(1)).alias("receipt_count"))
    )
    w = Window.partitionBy("user_id").orderBy(F.col("month").desc_nulls_first())
    return (
        per_month.withColumn("_rk", F.row_number().over(w))
        .filter(F.col("_rk") <= months)
        .drop("_rk")
        .orderBy("user_id", F.col("month").desc_nulls_first())
    )


def _store_dim(stores: DataFrame) -> DataFrame:
    return stores.select(
        F.col("id").alias("store_id"), F.col("name").alias("store_name"), F.col("chain").alias("store_chain")
    )


def recent_receipts(receipts: DataFrame, stores: DataFrame, as_of: dt.date = DEFAULT_AS_OF,
                    period: str = DEFAULT_PERIOD, k: int = 10) -> DataFrame:
    """Per user, the ``k`` latest receipts in scope by receipt date (NULL first), upload time, id."""
    w = Window.partitionBy("user_id").orderBy(
        F.col("receipt_date").desc_nulls_first(), F.col("created_at").desc(), F.col("id")
    )
    top = (
        dashboard_scope(receipts, as_of, period)
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
    )
    return top.join(_store_dim(stores), "store_id", "left").select(
        "user_id",
        F.col("rank").cast("int"),
        F.col("id").alias("receipt_id"),
        "receipt_date",
        "total_amount",
        "store_name",
        "store_chain",
    )


@dataclass
class SpendingDashboard:
    """The five dashboard views over one shared scope."""

    summary: DataFrame
    by_category: DataFrame
    by_store: DataFrame
    trend: DataFrame
    recent: DataFrame

    def as_rows(self) -> DataFrame:
        """All five views in one frame: ``user_id, view, position, row`` with each row as JSON."""

        def tag(df: DataFrame, view: str, order: list[Column]) -> DataFrame:
            w = Window.partitionBy("user_id").orderBy(*order)
            cols = [c for c in df.columns if c != "user_id"]
            return df.select(
                "user_id",
                F.lit(view).alias("view"),
                F.row_number().over(w).cast("int").alias("position"),
                F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row"),
            )

        return (
            tag(self.summary, "summary", [F.lit(1)])
            .unionByName(tag(self.by_category, "by_category", [F.col("total_spent").desc(), F.col("category").asc_nulls_first()]))
            .unionByName(tag(self.by_store, "by_store", [F.col("total_spent").desc(), F.col("store_chain").asc_nulls_first(), F.col("store_name").asc_nulls_first()]))
            .unionByName(tag(self.trend, "trend", [F.col("month").desc_nulls_first()]))
            .unionByName(tag(self.recent, "recent", [F.col("rank")]))
        )


def spending_dashboard(receipts: DataFrame, items: DataFrame, stores: DataFrame, categories: DataFrame,
                       account_changes: DataFrame | None = None, as_of: dt.date = DEFAULT_AS_OF,
                       period: str = DEFAULT_PERIOD, user_id: str | None = None) -> SpendingDashboard:
    """Build the five spending views for all users (or one) over one shared scope.

    The scope (completed receipts in the period, only the columns the views
    need) is computed once and persisted to the checkpoint folder; every view
    then reads that small frame instead of re-scanning the receipts.
    """
    from tillroll.session import materialize

    r = receipts if user_id is None else receipts.filter(F.col("user_id") == user_id)
    scope = materialize(
        dashboard_scope(r, as_of, period).select("id", "user_id", "store_id", "receipt_date", "created_at", "total_amount", "status")
    )
    if account_changes is not None and user_id is None:
        users = account_changes.select("user_id").union(r.select("user_id"))
    else:
        users = r.select("user_id")
    everything = "all"  # the scope is already restricted to the period
    return SpendingDashboard(
        summary=spending_summary(scope, users, as_of, everything),
        by_category=spending_by_category(scope, items, categories, as_of, everything),
        by_store=spending_by_store(scope, stores, as_of, everything),
        trend=monthly_trend(scope, as_of, everything),
        recent=recent_receipts(scope, stores, as_of, everything),
    )


# ------------------------------------------------------------- all users
def all_users_scope(receipts: DataFrame) -> DataFrame:
    return receipts.filter((F.col("status") == "completed") & (F.col("total_amount") > 0))


def overall_spending(receipts: DataFrame) -> DataFrame:
    """One row: count, sum and mean of totals with first and last receipt date."""
    return all_users_scope(receipts).agg(
        F.count(F.lit(1)).alias("receipt_count"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_spent"),
        F.avg("total_amount").cast("double").alias("avg_receipt_amount"),
        F.min("receipt_date").alias("first_receipt"),
        F.max("receipt_date").alias("last_receipt"),
    )


def store_spending(receipts: DataFrame, stores: DataFrame) -> DataFrame:
    """Visits, total and mean per registered store; unknown stores drop out."""
    per_store = all_users_scope(receipts).groupBy("store_id").agg(
        F.count(F.lit(1)).alias("visit_count"),
        F.sum("total_amount").cast(MONEY_SUM).alias("total_spent"),
        F.avg("total_amount").cast("double").alias("avg_spending"),
    )
    return (
        per_store.join(_store_dim(stores), "store_id")
        .select("store_id", "store_name", "store_chain", "visit_count", "total_spent", "avg_spending")
        .orderBy(F.col("total_spent").desc(), "store_id")
    )


def monthly_spending(receipts: DataFrame) -> DataFrame:
    """Count, total and mean per receipt month, newest first (NULL month first)."""
    return (
        all_users_scope(receipts)
        .groupBy(F.trunc("receipt_date", "month").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("receipt_count"),
            F.sum("total_amount").cast(MONEY_SUM).alias("monthly_spending"),
            F.avg("total_amount").cast("double").alias("avg_receipt_value"),
        )
        .orderBy(F.col("month").desc_nulls_first())
    )


def repeat_items(receipts: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """Top ``k`` exact item names by spend among names on more than one completed line."""
    completed = receipts.filter(F.col("status") == "completed").select(F.col("id").alias("receipt_id"))
    lines = items.join(completed, "receipt_id", "left_semi")
    return (
        lines.groupBy(F.col("product_name").alias("item_name"))
        .agg(
            F.count(F.lit(1)).alias("purchase_frequency"),
            F.sum("line_total").cast(MONEY_SUM).alias("total_spent_on_item"),
            F.avg("line_total").cast("double").alias("avg_item_cost"),
            F.sum("quantity").cast("decimal(20,3)").alias("total_quantity"),
        )
        .filter(F.col("purchase_frequency") > 1)
        .orderBy(F.col("total_spent_on_item").desc_nulls_first(), "item_name")
        .limit(k)
    )
