"""Plan checks: built-in expressions only, pruned scans, no whole-table windows,
atomic table replacement and a refresh that resumes after a stop."""

from pyspark.sql import functions as F

import handmade
from conftest import folder
from retail_marts import jobs
from retail_marts.plans import build, ingest
from retail_marts.plans.refresh import refresh_all
from retail_marts.sources.audit import AuditLog
from retail_marts.sources.feeds import Feeds


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_models_use_no_python_and_no_whole_table_window(spark):
    raw = jobs._raw(spark, folder("sf0.001"))
    for as_written in (False, True):
        for name, df in build.all_models(raw, as_written).items():
            text = plan_text(df)
            assert "EvalPython" not in text and "PythonUDF" not in text, name
            for line in text.splitlines():
                if "Window [" in line:
                    assert "windowspecdefinition(" in line and "specifiedwindowframe" in line, name


def test_models_never_read_the_raw_documents(spark):
    raw = jobs._raw(spark, folder("sf0.001"))
    models = build.all_models(raw)
    for name in ("fct_sales", "mart_product_performance", "mart_category_performance", "mart_inventory_risk"):
        scans = [line for line in plan_text(models[name]).splitlines() if "FileScan" in line]
        assert scans and all("raw_json" not in line for line in scans), name


def test_filters_reach_the_scan(spark):
    at_risk = jobs.products_at_risk(spark, folder("sf0.001"))
    text = plan_text(at_risk)
    assert "PushedFilters: [In(inventory_risk_level" in text or "PushedFilters: [IsNotNull(inventory_risk_level" in text


def test_uncommitted_writes_stay_invisible(spark, store):
    feeds = handmade.feeds(spark)
    ingest.ingest_carts(store, feeds.carts)
    committed = store.path(ingest.CARTS)
    store.stage(ingest.CARTS, feeds.carts.limit(1).select("id"))
    assert store.path(ingest.CARTS) == committed
    assert store.read(ingest.CARTS).count() == 4


def test_resumed_refresh_equals_one_uninterrupted_refresh(spark, store):
    from retail_marts import session
    from retail_marts.sources.warehouse import Warehouse

    feeds = Feeds.from_folder(spark, folder("sf0.001"))
    clean = Warehouse(spark, session.new_storage_root(spark, "clean"))
    refresh_all(clean, feeds, raise_on_failure=False)

    # A refresh stopped after part of the product loads and during the cart write.
    ingest.ingest_products(store, feeds.products.where(F.col("load_id") <= 5), AuditLog(store))
    store.stage(ingest.CARTS, ingest.cart_rows(feeds.carts))
    refresh_all(store, feeds, raise_on_failure=False)

    names = ["raw_products", "raw_carts", "raw_cart_items", "raw_users"] + \
        [build.mart_table(m) for m in build.MARTS]
    for name in names:
        a = sorted(map(repr, clean.read(name).collect()))
        b = sorted(map(repr, store.read(name).collect()))
        assert a == b, name
