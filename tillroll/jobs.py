"""Runnable jobs: each takes a SparkSession and the folder holding the input tables.

Every job reads its tables by name from ``base_dir`` (``<base_dir>/<name>.parquet``)
and returns a lazy DataFrame; nothing is collected. Parameters keep their
documented defaults and can be passed as keyword arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import dimensions as dim
from tillroll.operators import enrich as en
from tillroll.operators import ingest as ingest_ops
from tillroll.operators import labels as lb
from tillroll.operators import products
from tillroll.plans import all_layers, core_layer, enhanced_layer
from tillroll.plans import enhanced_reports as er
from tillroll.plans import exports as ex
from tillroll.plans import flat_reports as fr
from tillroll.plans import ingest as ingest_plan
from tillroll.plans import receipts as rc
from tillroll.plans import spending as sp
from tillroll.plans import uploads
from tillroll.sources import uploads as up
from tillroll.sources.ocr import read_ocr_payloads as _read_ocr_payloads
from tillroll.sources.tables import Tables


def _t(spark: SparkSession, base_dir: str) -> Tables:
    return Tables(spark, base_dir)


# ---------------------------------------------------------------- ingest
def landing_store_spending(spark: SparkSession, base_dir: str, as_of: dt.date = ingest_plan.DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, base_dir)
    return ingest_plan.landing_store_spending(t.receipt_landing, t.store_registry, as_of)


def ingest_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ingest_plan.ingest_receipts(t.receipt_landing, t.store_registry)


def explode_line_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ingest_ops.explode_line_items(ingest_ops.normalize_replies(t.receipt_landing))


def read_ocr_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return _read_ocr_payloads(_t(spark, base_dir).receipt_landing)


def validate_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_ops.validate_receipts(ingest_ops.normalize_replies(_t(spark, base_dir).receipt_landing))


def render_receipt_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_ops.render_receipt_text(ingest_ops.normalize_replies(_t(spark, base_dir).receipt_landing))


def total_discrepancies(spark: SparkSession, base_dir: str) -> DataFrame:
    return ingest_ops.total_discrepancies(ingest_ops.normalize_replies(_t(spark, base_dir).receipt_landing))


def resolve_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ingest_plan.ingest(t.receipt_landing, t.store_registry).links


# ---------------------------------------------------------------- core reports


def period_filter(spark: SparkSession, base_dir: str, as_of: dt.date = sp.DEFAULT_AS_OF, period: str = sp.DEFAULT_PERIOD) -> DataFrame:
    return sp.period_filter(_t(spark, base_dir).core_receipts, as_of, period)


def spending_summary(spark: SparkSession, base_dir: str, as_of: dt.date = sp.DEFAULT_AS_OF, period: str = sp.DEFAULT_PERIOD) -> DataFrame:
    t = _t(spark, base_dir)
    return sp.spending_summary(t.core_receipts, t.account_changes, as_of, period)


def spending_by_category(spark: SparkSession, base_dir: str, as_of: dt.date = sp.DEFAULT_AS_OF, period: str = sp.DEFAULT_PERIOD) -> DataFrame:
    t = _t(spark, base_dir)
    return sp.spending_by_category(t.core_receipts, t.core_receipt_items, t.product_categories, as_of, period)


def spending_by_store(spark: SparkSession, base_dir: str, as_of: dt.date = sp.DEFAULT_AS_OF, period: str = sp.DEFAULT_PERIOD) -> DataFrame:
    t = _t(spark, base_dir)
    return sp.spending_by_store(t.core_receipts, t.store_registry, as_of, period)


def monthly_trend(spark: SparkSession, base_dir: str, as_of: dt.date = sp.DEFAULT_AS_OF, period: str = sp.DEFAULT_PERIOD) -> DataFrame:
    return sp.monthly_trend(_t(spark, base_dir).core_receipts, as_of, period)


def recent_receipts(spark: SparkSession, base_dir: str, as_of: dt.date = sp.DEFAULT_AS_OF, period: str = sp.DEFAULT_PERIOD) -> DataFrame:
    t = _t(spark, base_dir)
    return sp.recent_receipts(t.core_receipts, t.store_registry, as_of, period)


def spending_dashboard(spark: SparkSession, base_dir: str, as_of: dt.date = sp.DEFAULT_AS_OF, period: str = sp.DEFAULT_PERIOD) -> DataFrame:
    t = _t(spark, base_dir)
    return sp.spending_dashboard(
        t.core_receipts, t.core_receipt_items, t.store_registry, t.product_categories, t.account_changes, as_of, period
    ).as_rows()


def overall_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    return sp.overall_spending(_t(spark, base_dir).core_receipts)


def store_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return sp.store_spending(t.core_receipts, t.store_registry)


def monthly_spending(spark: SparkSession, base_dir: str) -> DataFrame:
    return sp.monthly_spending(_t(spark, base_dir).core_receipts)


def repeat_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return sp.repeat_items(t.core_receipts, t.core_receipt_items)


def receipt_analytics(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rc.receipt_analytics(t.core_receipts, t.core_receipt_items, t.store_registry)


def list_receipts(spark: SparkSession, base_dir: str, page: int = 1, limit: int = 20) -> DataFrame:
    t = _t(spark, base_dir)
    return rc.list_receipts(t.core_receipts, t.core_receipt_items, t.store_registry, page, limit)


def receipt_status(spark: SparkSession, base_dir: str, receipt_id: str | None = None) -> DataFrame:
    return rc.receipt_status(_t(spark, base_dir).core_receipts, receipt_id)


def latest_receipt(spark: SparkSession, base_dir: str) -> DataFrame:
    return rc.latest_receipt(_t(spark, base_dir).core_receipts)


def items_over_threshold(spark: SparkSession, base_dir: str, threshold: float = 5.00) -> DataFrame:
    t = _t(spark, base_dir)
    return rc.items_over_threshold(t.core_receipts, t.core_receipt_items, t.store_registry, threshold)


def receipt_details(spark: SparkSession, base_dir: str, user_id: str | None = None, receipt_id: str | None = None) -> DataFrame:
    t = _t(spark, base_dir)
    return rc.receipt_details(t.core_receipts, t.core_receipt_items, t.store_registry, t.product_categories, user_id, receipt_id)


def receipts_with_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rc.receipts_with_items(t.core_receipts, t.core_receipt_items, t.store_registry)


def receipt_full_document(spark: SparkSession, base_dir: str, receipt_id: str | None = None) -> DataFrame:
    t = _t(spark, base_dir)
    return rc.receipt_full_document(t.core_receipts, t.core_receipt_items, t.store_registry, receipt_id)


def nest_raw_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rc.nest_raw_receipts(t.core_receipts, t.core_receipt_items, t.store_registry)


def pending_receipts(spark: SparkSession, base_dir: str, enhanced_ids: DataFrame | None = None) -> DataFrame:
    return rc.pending_receipts(_t(spark, base_dir).core_receipts, enhanced_ids)


def profile_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return rc.profile_payloads(_t(spark, base_dir).core_receipts)


def quarantine_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rc.quarantine_violations(t.core_receipts, t.core_receipt_items, t.store_registry, t.product_categories)


def read_core_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    return rc.read_core_tables(_t(spark, base_dir).core_receipts)


def categorize_items(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return rc.categorize_items(t.core_receipt_items, t.product_categories)


def export_receipt_json(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return ex.export_receipt_json(t.core_receipts, t.core_receipt_items, t.store_registry)


def export_items_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return ex.export_items_csv(_t(spark, base_dir).core_receipt_items)


# ---------------------------------------------------------------- dimensions
def seed_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim.seed_categories(_t(spark, base_dir).product_categories)


def upsert_users(spark: SparkSession, base_dir: str) -> DataFrame:
    return dim.upsert_users(_t(spark, base_dir).account_changes)


def build_product_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return dim.build_product_catalog(t.core_receipt_items, t.core_receipts)


def product_intelligence(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return dim.product_intelligence(t.core_receipt_items, t.core_receipts)


def approx_product_customers(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return dim.approx_product_customers(t.core_receipt_items, t.core_receipts)


def frequent_products(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return er.frequent_products(t.core_receipt_items, t.core_receipts)


def catalog_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return er.catalog_by_category(t.core_receipt_items, t.core_receipts)


def catalog_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return er.catalog_stats(t.core_receipt_items, t.core_receipts, t.label_feed)


def cascade_delete(spark: SparkSession, base_dir: str, user_ids=None, receipt_ids=None, mode: str | None = None) -> DataFrame:
    """Removal report; by default purges the receipts of users that never signed up."""
    t = _t(spark, base_dir)
    if user_ids is None and receipt_ids is None and mode is None:
        signed_up = t.account_changes.filter("change_kind = 'register'").select("user_id")
        user_ids = t.core_receipts.select("user_id").distinct().join(signed_up, "user_id", "left_anti")
    report, _ = dim.cascade_delete(t.core_receipts, t.core_receipt_items, t.store_registry, user_ids, receipt_ids, mode)
    return report


def upload_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return up.upload_manifest(_t(spark, base_dir).upload_files)


def match_product_names(spark: SparkSession, base_dir: str, max_share: float = 0.2) -> DataFrame:
    t = _t(spark, base_dir)
    return products.match_product_names(t.core_receipts, t.core_receipt_items, max_share)


def items_bought_together(spark: SparkSession, base_dir: str, min_receipts: int = 2) -> DataFrame:
    t = _t(spark, base_dir)
    return products.items_bought_together(t.core_receipts, t.core_receipt_items, min_receipts)


def product_price_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _t(spark, base_dir)
    return products.product_price_history(t.core_receipts, t.core_receipt_items)


def settle_upload_status(spark: SparkSession, base_dir: str, as_of: dt.datetime = uploads.DEFAULT_AS_OF) -> DataFrame:
    t = _t(spark, base_dir)
    return uploads.settle_upload_status(t.upload_files, t.upload_receipts, t.receipt_landing, t.ocr_status_feed, as_of)


# ---------------------------------------------------------------- flat layer
def _flat(spark: SparkSession, base_dir: str) -> fr.FlatLayer:
    return fr.flat_layer(_t(spark, base_dir).receipt_landing)


def write_flat_layer(spark: SparkSession, base_dir: str) -> DataFrame:
    return _flat(spark, base_dir).headers


def flat_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return _flat(spark, base_dir).items


def flat_headers(spark: SparkSession, base_dir: str, receipt_id: str | None = None) -> DataFrame:
    return fr.flat_headers(_flat(spark, base_dir), receipt_id)


def export_headers_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.export_headers_rows(_flat(spark, base_dir))


def export_headers_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.export_headers_json_rows(_flat(spark, base_dir))


def export_flat_json(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.export_flat_json(_flat(spark, base_dir))


def flat_receipt_document(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.flat_receipt_document(_flat(spark, base_dir))


def top_items_per_receipt(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.top_items_per_receipt(_flat(spark, base_dir))


def top_items_overall(spark: SparkSession, base_dir: str, n: int | None = 10) -> DataFrame:
    return fr.top_items_overall(_flat(spark, base_dir), n)


def type_code_stats(spark: SparkSession, base_dir: str, per_receipt: bool = False) -> DataFrame:
    return fr.type_code_stats(_flat(spark, base_dir), per_receipt)


def brand_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.brand_stats(_flat(spark, base_dir))


def flat_category_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.flat_category_stats(_flat(spark, base_dir))


def flat_summary_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.flat_summary_stats(_flat(spark, base_dir))


def label_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.label_distribution(_flat(spark, base_dir))


def receipt_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return fr.receipt_summary(_flat(spark, base_dir))


# ---------------------------------------------------------------- enhanced layer
def _enh(spark: SparkSession, base_dir: str, with_labels: bool = True) -> er.EnhancedLayer:
    t = _t(spark, base_dir)
    return er.EnhancedLayer(t.core_receipts, t.store_registry, t.label_feed if with_labels else None)


def unify_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    return en.unify_payloads(en.unified_results(_t(spark, base_dir).core_receipts))


def enhance_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return en.enhance_receipts(_enh(spark, base_dir).enhanced)


def enhanced_items(spark: SparkSession, base_dir: str) -> DataFrame:
    return _enh(spark, base_dir).items


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    return en.quality_scores(_enh(spark, base_dir).enhanced)


def resolve_enhanced_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    return en.resolve_enhanced_stores(_enh(spark, base_dir).enhanced)


def overlay_store_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    layer = _enh(spark, base_dir)
    return lb.overlay_store_labels(layer.enhanced, layer.label_feed)


def overlay_item_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return _enh(spark, base_dir).item_labels


def overlay_insight_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return _enh(spark, base_dir).insights


def enhancement_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return er.enhancement_totals(_enh(spark, base_dir))


def store_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return er.store_type_counts(_enh(spark, base_dir))


def top_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    return er.top_categories(_enh(spark, base_dir))


def health_score_spend(spark: SparkSession, base_dir: str) -> DataFrame:
    return er.health_score_spend(_enh(spark, base_dir))


def dietary_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return er.dietary_trends(_enh(spark, base_dir))


def spend_by_store_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return er.spend_by_store_type(_enh(spark, base_dir))


def shopping_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return er.shopping_patterns(_enh(spark, base_dir))


def receipt_analytics_enhanced(spark: SparkSession, base_dir: str) -> DataFrame:
    return er.receipt_analytics_enhanced(_enh(spark, base_dir))


def raw_vs_enhanced(spark: SparkSession, base_dir: str) -> DataFrame:
    return er.raw_vs_enhanced(_enh(spark, base_dir), _t(spark, base_dir).core_receipt_items)


def search_enhanced(spark: SparkSession, base_dir: str, store_type: str | None = None, category: str | None = None,
                    min_health_score: int | None = None, date_from: dt.date | None = None) -> DataFrame:
    return er.search_enhanced(_enh(spark, base_dir), store_type, category, min_health_score, date_from)


def healthy_trips(spark: SparkSession, base_dir: str, min_score: int = 6) -> DataFrame:
    return er.healthy_trips(_enh(spark, base_dir), min_score)


def recent_insights(spark: SparkSession, base_dir: str) -> DataFrame:
    return er.recent_insights(_enh(spark, base_dir))


def tagged_purchases(spark: SparkSession, base_dir: str, tag: str = "organic") -> DataFrame:
    return er.tagged_purchases(_enh(spark, base_dir), tag)


def system_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return er.system_stats(_enh(spark, base_dir), _t(spark, base_dir).core_receipt_items)


def export_enhanced_json(spark: SparkSession, base_dir: str, n: int | None = 3) -> DataFrame:
    return er.export_enhanced_json(_enh(spark, base_dir), n)


# ---------------------------------------------------------------- streaming
def _stream_root(spark: SparkSession, name: str) -> str:
    import uuid

    from tillroll.session import scratch_path

    return scratch_path(spark, f"{name}-{uuid.uuid4().hex}")


def _table_files(tables, name: str) -> dict[str, str | None]:
    """Where a table's files lie, for a stream: its own folder, or the base folder with the name of its one file."""
    path = tables.spark._jvm.org.apache.hadoop.fs.Path(tables.path(name))
    files = path.getFileSystem(tables.spark._jsparkSession.sessionState().newHadoopConf())
    if files.getFileStatus(path).isDirectory():
        return {"path": tables.path(name), "glob": None}
    return {"path": tables.base_dir, "glob": f"{name}.parquet"}


# ---------------------------------------------------------------- published layers
def write_core_tables(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish landed replies as the core layer under ``root`` (default: a new scratch folder) and read it back."""
    t, root = _t(spark, base_dir), root or _stream_root(spark, "core-layer")
    core_layer.publish_core(spark, t.receipt_landing, t.store_registry, root)
    return core_layer.core_summary(core_layer.read_core(spark, root))


def write_enhanced_layer(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish stored receipts as the enhanced layer under ``root`` (default: a new scratch folder) and read it back."""
    t, root = _t(spark, base_dir), root or _stream_root(spark, "enhanced-layer")
    enhanced_layer.publish_enhanced(spark, t.core_receipts, t.core_receipt_items, t.store_registry, t.label_feed, root)
    layer = enhanced_layer.read_enhanced(spark, root)
    return enhanced_layer.published_outcomes(layer.receipts, layer.rejects)


def refresh_receipt_layers(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Take landed replies through all three layers under ``root`` (default: a new scratch folder) in one run."""
    t, root = _t(spark, base_dir), root or _stream_root(spark, "all-layers")
    all_layers.publish_all_layers(spark, t.receipt_landing, t.store_registry, root)
    return all_layers.layers_side_by_side(spark, root)


# ---------------------------------------------------------------- streams
def stream_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest the landing table read as a stream of arrival batches."""
    from tillroll.streaming.ingest import run_stream_ingest

    t = _t(spark, base_dir)
    source = _table_files(t, "receipt_landing")
    return run_stream_ingest(spark, source["path"], t.store_registry, _stream_root(spark, "stream-ingest"), glob=source["glob"])


def stream_job_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Settle OCR job statuses from the status feed read as a stream."""
    from tillroll.streaming.job_status import run_job_status

    t = _t(spark, base_dir)
    source = _table_files(t, "ocr_status_feed")
    return run_job_status(spark, source["path"], _stream_root(spark, "job-status"), glob=source["glob"])


def request_rate_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients over the request limits, from the request log read as a stream."""
    from tillroll.streaming.rate_audit import run_rate_audit

    t = _t(spark, base_dir)
    source = _table_files(t, "request_log")
    return run_rate_audit(spark, source["path"], _stream_root(spark, "rate-audit"), glob=source["glob"])


# ---------------------------------------------------------------- learned categories
def learn_item_categories(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Train on supplied item labels and predict a category for every distinct stored item name."""
    from tillroll.operators.learn import learn_item_categories as _learn

    t = _t(spark, base_dir)
    path = model_path or _stream_root(spark, "item-category-model")
    return _learn(t.core_receipt_items, t.label_feed, path)


# ---------------------------------------------------------------- raw text and routing
def extract_text_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant, total, tax and date recovered from the raw text of wrapped replies."""
    from tillroll.operators.text_fields import extract_text_fields as _extract

    return _extract(_t(spark, base_dir).receipt_landing)


def route_ocr_responses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ready, failed or pending route of every landed reply."""
    from tillroll.operators.text_fields import route_ocr_responses as _route

    return _route(_t(spark, base_dir).receipt_landing)
