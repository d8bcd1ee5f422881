"""One function per job or report, each taking ``(spark, folder)``.

``folder`` holds the landed tables (``product_feed.parquet``, ``cart_feed.parquet``,
``user_feed.parquet``, ``user_manifests.parquet``, ``ingestion_log.parquet``).
Jobs that need stored tables refresh a store under the session's shared
checkpoint folder once per input folder and session, and again when the feeds' files
have changed, then read from it; the model functions themselves are in ``plans``.
"""

from __future__ import annotations

import os
import threading
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_marts import schemas, session
from retail_marts.operators import checks, flatten
from retail_marts.plans import build, corrections, customers, data_tests, history, ingest, published, reports
from retail_marts.plans.as_sold import sales_as_sold as _sales_as_sold
from retail_marts.plans.cube import sales_cube as _sales_cube
from retail_marts.plans.erasure import forget_customers as _forget_customers
from retail_marts.plans.forecast import demand_forecast as _demand_forecast
from retail_marts.plans.recovery import recover_rejected_loads as _recover
from retail_marts.plans.refresh import REPORT_TABLE, refresh_all as _refresh_all
from retail_marts.plans.refresh import resume_refresh as _resume_refresh
from retail_marts.sources.audit import AuditLog
from retail_marts.sources.feeds import Feeds, read_feed
from retail_marts.sources.warehouse import Warehouse

_lock = threading.Lock()
_refreshed: dict[tuple, Warehouse] = {}


def _key(spark: SparkSession, folder: str) -> tuple:
    """The session, the folder, and the names, sizes and times of its feeds' files, as a digest."""
    feeds = [f"{folder.rstrip('/')}/{name}.parquet" for name in ("product_feed", "cart_feed", "user_feed", "user_manifests")]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(feeds)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    found = files.agg(F.count("path"), F.sum("length"), digest).first()
    return spark.sparkContext.applicationId, os.path.abspath(folder) if "://" not in folder else folder, *found


def refreshed_store(spark: SparkSession, folder: str) -> Warehouse:
    """A store holding one full refresh of ``folder``'s feeds, built once per session and state of their files."""
    key = _key(spark, folder)
    with _lock:
        if key not in _refreshed:
            session.configure(spark)
            wh = Warehouse(spark, session.new_storage_root(spark, "refresh"))
            _refresh_all(wh, Feeds.from_folder(spark, folder), raise_on_failure=False)
            _refreshed[key] = wh
        return _refreshed[key]


def _new_store(spark: SparkSession, label: str) -> Warehouse:
    session.configure(spark)
    return Warehouse(spark, session.new_storage_root(spark, label))


def use_store(spark: SparkSession, folder: str, wh: Warehouse) -> None:
    """Serve jobs on ``folder`` from ``wh``, a store already refreshed from it."""
    with _lock:
        _refreshed[_key(spark, folder)] = wh


def forget_stores() -> None:
    """Drop the per-session memo of refreshed stores (the tables stay on disk)."""
    with _lock:
        _refreshed.clear()


def _raw(spark: SparkSession, folder: str) -> ingest.RawTables:
    return ingest.RawTables.from_warehouse(refreshed_store(spark, folder))


def _models(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    wh = refreshed_store(spark, folder)
    return build.stored_models(wh, ingest.RawTables.from_warehouse(wh))


def _written(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The models as the original SQL builds them, slips included (lazy, not stored)."""
    return build.all_models(_raw(spark, folder), as_written=True)


def _feed(spark: SparkSession, folder: str, name: str) -> DataFrame:
    session.configure(spark)
    return read_feed(spark, folder, name)


# -- landing and loading ---------------------------------------------------------

def flatten_products(spark, folder):
    return flatten.flatten_products(_feed(spark, folder, "product_feed"))


def flatten_carts(spark, folder):
    return flatten.flatten_carts(_feed(spark, folder, "cart_feed"))


def explode_cart_items(spark, folder):
    return flatten.explode_cart_items(_feed(spark, folder, "cart_feed"))


def flatten_users(spark, folder):
    return flatten.flatten_users(_feed(spark, folder, "user_feed"))


def redact_user_documents(spark, folder):
    return flatten.redact_user_documents(_feed(spark, folder, "user_feed"))


def check_constraints(spark, folder):
    return checks.check_constraints(
        _feed(spark, folder, "product_feed"), _feed(spark, folder, "cart_feed"),
        _feed(spark, folder, "user_feed"))


def check_envelope(spark, folder):
    return checks.check_envelope(_feed(spark, folder, "user_feed"), _feed(spark, folder, "user_manifests"))


def feed_duplicates(spark, folder):
    return reports.feed_duplicates(
        _feed(spark, folder, "product_feed"), _feed(spark, folder, "cart_feed"),
        _feed(spark, folder, "user_feed"))


def ingest_products(spark, folder):
    return _raw(spark, folder).products


def ingest_carts(spark, folder):
    return _raw(spark, folder).carts


def ingest_cart_items(spark, folder):
    return _raw(spark, folder).cart_items


def ingest_users(spark, folder):
    return _raw(spark, folder).users


def product_snapshot(spark, folder):
    wh = refreshed_store(spark, folder)
    fields = [f for f in schemas.PRODUCT_FEED.fields if f.name not in ("load_id", "seq", "fetched_at")]
    return wh.read(ingest.PRODUCT_SNAPSHOT, StructType(fields))


def load_audit_log(spark, folder):
    log = AuditLog(refreshed_store(spark, folder)).read()
    return log.select(
        "source_name", "target_table", "load_key", "status", "rows_loaded",
        F.col("error_message").isNotNull().alias("has_error"))


# -- models --------------------------------------------------------------------------

def _model(name):
    def job(spark, folder):
        return _models(spark, folder)[name]
    job.__name__ = name
    job.__doc__ = f"The {name.replace('_', ' ')} model of a full refresh of ``folder``."
    return job


stg_products = _model("stg_products")
stg_users = _model("stg_users")
stg_carts = _model("stg_carts")
stg_cart_items = _model("stg_cart_items")
int_cart_items_enriched = _model("int_cart_items_enriched")
int_product_sales_summary = _model("int_product_sales_summary")
int_user_cart_summary = _model("int_user_cart_summary")
dim_products = _model("dim_products")
dim_users = _model("dim_users")
fct_sales = _model("fct_sales")
mart_product_performance = _model("mart_product_performance")
mart_customer_performance = _model("mart_customer_performance")
mart_category_performance = _model("mart_category_performance")
mart_inventory_risk = _model("mart_inventory_risk")


def _as_written(name):
    def job(spark, folder):
        return _written(spark, folder)[name]
    job.__name__ = f"{name}_as_written"
    job.__doc__ = f"The {name.replace('_', ' ')} model exactly as the original SQL builds it."
    return job


stg_users_as_written = _as_written("stg_users")
dim_users_as_written = _as_written("dim_users")
fct_sales_as_written = _as_written("fct_sales")
int_user_cart_summary_as_written = _as_written("int_user_cart_summary")
mart_customer_performance_as_written = _as_written("mart_customer_performance")
int_product_sales_summary_as_written = _as_written("int_product_sales_summary")
mart_product_performance_as_written = _as_written("mart_product_performance")
mart_inventory_risk_as_written = _as_written("mart_inventory_risk")
mart_category_performance_as_written = _as_written("mart_category_performance")


# -- whole runs ------------------------------------------------------------------------

def build_marts(spark, folder):
    return build.model_row_counts(_models(spark, folder))


def run_data_tests(spark, folder):
    """The 39 data tests on a fresh run over the stored models (lazy)."""
    return data_tests.run_data_tests(_models(spark, folder))


def check_not_null(spark, folder):
    return data_tests.check_not_null(_models(spark, folder))


def check_unique(spark, folder):
    return data_tests.check_unique(_models(spark, folder))


def check_relationship(spark, folder):
    return data_tests.check_relationship(_models(spark, folder))


def refresh_all(spark, folder):
    return refreshed_store(spark, folder).read(REPORT_TABLE)


def layer_row_counts(spark, folder):
    raw = _raw(spark, folder)
    return build.layer_row_counts(raw, _models(spark, folder))


def resume_refresh_in(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Finish whatever refresh of ``folder`` stopped in store ``wh``; return its row counts."""
    session.configure(spark)
    return _resume_refresh(wh, Feeds.from_folder(spark, folder))


def recover_rejected_loads(spark, folder):
    """The sales fact after a refresh and the recovery of all loads that it rejected."""
    wh = _new_store(spark, "recovery")
    feeds = Feeds.from_folder(spark, folder)
    ingest.ingest_all(wh, feeds, AuditLog(wh))
    return _recover(wh, feeds)


def _loaded_store(spark: SparkSession, folder: str, label: str) -> tuple[Warehouse, Feeds]:
    """A store of its own with the feeds of ``folder`` loaded, for jobs that change it."""
    wh = _new_store(spark, label)
    feeds = Feeds.from_folder(spark, folder)
    ingest.ingest_all(wh, feeds, AuditLog(wh))
    return wh, feeds


def remove_stale_lines(spark, folder):
    """The cart lines that outlived a shorter re-sent cart, deleted after a refresh."""
    wh, _ = _loaded_store(spark, folder, "stale-lines")
    return corrections.remove_stale_lines(wh)


def withdraw_load(spark, folder, load_id: int = 6):
    """The sales fact after a refresh and the withdrawal of one load."""
    return corrections.withdraw_load(*_loaded_store(spark, folder, "withdrawal"), load_id)


def forget_customers(spark, folder, user_ids: tuple[int, ...] = (1,)):
    """Rows removed and changed in every stored table when customers are erased after a refresh."""
    wh = _new_store(spark, "erasure")
    _refresh_all(wh, Feeds.from_folder(spark, folder), raise_on_failure=False)
    return _forget_customers(wh, list(user_ids))


def correct_carts_in(spark, folder, correction: DataFrame):
    """What a correction of single carts changes and writes after a refresh of ``folder``."""
    wh, _ = _loaded_store(spark, folder, "correction")
    build.publish_marts(wh, ingest.RawTables.from_warehouse(wh), sales_in_buckets=True)
    corrections.keep_sales_in_buckets(wh)
    return corrections.correct_carts(wh, correction)


def purge_old_versions(spark, folder):
    """Rows of every stored table, and rows left in its files, after a refresh on top of earlier loads and a purge."""
    wh = _new_store(spark, "purge")
    feeds = Feeds.from_folder(spark, folder)
    ingest.ingest_all(wh, feeds, AuditLog(wh))
    build.publish_marts(wh, ingest.ingest_all(wh, feeds, AuditLog(wh)))
    wh.purge()
    return published.storage_counts(wh)


def profile_tables(spark, folder):
    """A profile of all tables, published by one session and read by name in another."""
    wh = refreshed_store(spark, folder)
    published.publish_names(Warehouse(spark.newSession(), wh.root))
    return published.profile_tables(spark)


def load_diff(spark, folder):
    session.configure(spark)
    return history.load_diff(Feeds.from_folder(spark, folder))


def product_price_history(spark, folder):
    return history.product_price_history(_feed(spark, folder, "product_feed"))


# -- reports ---------------------------------------------------------------------------

def top_products(spark, folder, k: int = 10):
    return reports.top_products(_models(spark, folder)["mart_product_performance"], k)


def top_categories(spark, folder, k: int = 10):
    return reports.top_categories(_models(spark, folder)["mart_category_performance"], k)


def top_customers(spark, folder, k: int = 10):
    return reports.top_customers(_models(spark, folder)["mart_customer_performance"], k)


def products_at_risk(spark, folder):
    return reports.products_at_risk(_models(spark, folder)["mart_inventory_risk"])


def processed_volume(spark, folder):
    raw = _raw(spark, folder)
    return reports.processed_volume(raw.carts, raw.cart_items)


def sales_by_location(spark, folder):
    return reports.sales_by_location(_models(spark, folder)["fct_sales"])


def brand_performance(spark, folder):
    return reports.brand_performance(_models(spark, folder)["mart_product_performance"])


def category_revenue_share(spark, folder):
    return reports.category_revenue_share(_models(spark, folder)["mart_category_performance"])


def cart_size_distribution(spark, folder):
    raw = _raw(spark, folder)
    return reports.cart_size_distribution(raw.carts, raw.cart_items)


def repeat_product_lines(spark, folder):
    return reports.repeat_product_lines(_raw(spark, folder).cart_items)


def reconcile_carts(spark, folder):
    raw = _raw(spark, folder)
    return reports.reconcile_carts(raw.carts, raw.cart_items)


def orphan_cart_lines(spark, folder):
    raw = _raw(spark, folder)
    return reports.orphan_cart_lines(raw.products, raw.carts, raw.cart_items, raw.users)


def also_bought(spark, folder, k: int = 5):
    return reports.also_bought(_raw(spark, folder).cart_items, k)


def customer_segments(spark, folder):
    return customers.customer_segments(refreshed_store(spark, folder))


def customer_cohorts(spark, folder):
    raw = _raw(spark, folder)
    return customers.customer_cohorts(raw.carts, raw.users)


def demand_forecast(spark, folder, month: date = date(2024, 12, 1)):
    return _demand_forecast(_feed(spark, folder, "cart_feed"), month)


def sales_as_sold(spark, folder):
    return _sales_as_sold(refreshed_store(spark, folder), Feeds.from_folder(spark, folder))


def sales_cube(spark, folder):
    return _sales_cube(_models(spark, folder)["fct_sales"])


def freshness_by_feed(spark, folder):
    return reports.freshness_by_feed(*[_feed(spark, folder, name) for name in ("product_feed", "cart_feed", "user_feed", "user_manifests")])


def load_health(spark, folder):
    return reports.load_health(_feed(spark, folder, "ingestion_log"))


def freshness_check(spark, folder):
    return reports.freshness_check(_feed(spark, folder, "ingestion_log"))


def check_accepted_values(spark, folder):
    return reports.check_accepted_values(_feed(spark, folder, "ingestion_log"))


def inventory_risk_slice(spark, folder):
    """Products with their inventory risk level: the smallest end-to-end refresh."""
    return mart_inventory_risk(spark, folder)



def approx_distinct_buyers_per_product(spark, folder):
    return reports.approx_distinct_buyers_per_product(_models(spark, folder)["fct_sales"])


def approx_category_buyers(spark, folder):
    return reports.approx_category_buyers(_models(spark, folder)["fct_sales"])


def approx_cart_value_quantiles(spark, folder):
    return reports.approx_cart_value_quantiles(_raw(spark, folder).carts)



# -- continuous loads ----------------------------------------------------------------



def stream_product_ingest(spark, folder):
    from retail_marts.streaming import ingest as streaming
    return streaming.stream_products(spark, folder, _new_store(spark, "stream"))


def stream_cart_ingest(spark, folder):
    from retail_marts.streaming import ingest as streaming
    return streaming.stream_carts(spark, folder, _new_store(spark, "stream"))


def stream_user_ingest(spark, folder):
    from retail_marts.streaming import ingest as streaming
    return streaming.stream_users(spark, folder, _new_store(spark, "stream"))


def stream_load_health(spark, folder):
    from retail_marts.streaming.load_health import stream_load_health as run
    return run(spark, folder, _new_store(spark, "stream"))



# -- incremental marts ------------------------------------------------------------------

_incremental: dict[tuple, object] = {}


def incremental_marts(spark: SparkSession, folder: str):
    """The incremental fact and product mart after applying every load of ``folder`` in order."""
    from retail_marts.plans.incremental import apply_loads_in_order

    key = _key(spark, folder)
    with _lock:
        if key not in _incremental:
            session.configure(spark)
            wh = Warehouse(spark, session.new_storage_root(spark, "incremental"))
            feeds = Feeds.from_folder(spark, folder)
            _incremental[key] = apply_loads_in_order(wh, feeds.products, feeds.carts, feeds.users, feeds.manifests)
        return _incremental[key]


def incremental_fct_sales(spark, folder):
    return incremental_marts(spark, folder).fact()


def incremental_product_performance(spark, folder):
    return incremental_marts(spark, folder).product_mart()


__all__ = [name for name in dir() if not name.startswith("_")]
