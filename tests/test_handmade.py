"""The hand-built shop: every model and check against values worked out by hand."""

import json
from decimal import Decimal

import pytest

import handmade
from retail_marts.plans import build, ingest, reports
from retail_marts.plans.refresh import refresh_all

D = Decimal


@pytest.fixture(scope="module")
def built(spark):
    from retail_marts import session
    from retail_marts.sources.warehouse import Warehouse

    wh = Warehouse(spark, session.new_storage_root(spark, "handmade"))
    result = refresh_all(wh, handmade.feeds(spark), raise_on_failure=False)
    raw = ingest.RawTables.from_warehouse(wh)
    return {"wh": wh, "result": result, "raw": raw, "models": build.stored_models(wh, raw),
            "written": build.all_models(raw, as_written=True)}


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_product_performance_and_risk(built):
    risk = rows_by(built["models"]["mart_inventory_risk"], "product_id")
    perf = rows_by(built["models"]["mart_product_performance"], "product_id")
    expected = {
        1: (2, 5, D("50.00"), D("46.50"), D("7.50"), "high_risk"),
        2: (2, 2, D("8.00"), D("8.00"), D("0.00"), "medium_risk"),
        3: (4, 4, D("6.00"), D("5.25"), D("12.50"), "low_risk"),
        4: (3, None, None, None, None, "medium_risk"),
        5: (None, None, None, None, None, "low_risk"),
    }
    assert set(risk) == set(expected)
    for pid, (stock, sold, gross, disc, avg, level) in expected.items():
        p = perf[pid]
        assert (p["current_stock"], p["total_quantity_sold"], p["gross_revenue"],
                p["discounted_revenue"], p["average_discount_percentage"]) == (stock, sold, gross, disc, avg)
        assert risk[pid]["inventory_risk_level"] == level


def test_category_performance(built):
    cats = rows_by(built["models"]["mart_category_performance"], "category")
    assert set(cats) == {"home", "office", None}
    home, office, unknown = cats["home"], cats["office"], cats[None]
    assert (home["total_quantity_sold"], home["gross_revenue"], home["discounted_revenue"],
            home["average_discount_percentage"], home["number_of_product"], home["number_of_cart_lines"]) == \
        (7, D("58.00"), D("54.50"), D("3.75"), 2, 4)
    assert (office["total_quantity_sold"], office["discounted_revenue"], office["average_discount_percentage"],
            office["number_of_product"], office["number_of_cart_lines"]) == (4, D("5.25"), D("12.50"), 1, 1)
    assert (unknown["total_quantity_sold"], unknown["gross_revenue"], unknown["number_of_product"]) == \
        (1, D("7.00"), 1)
    written = rows_by(built["written"]["mart_category_performance"], "category")
    assert written["home"]["number_of_product"] == 4


def test_customer_performance(built):
    customers = rows_by(built["models"]["mart_customer_performance"], "user_id")
    expected = {
        1: ("Ada Stone", 1, 2, D("11.00"), D("11.00"), D("11.00")),
        2: ("Bo ", 1, 0, D("0.00"), D("0.00"), D("0.00")),
        3: ("Cy Reed", 0, None, None, None, None),
        7: ("Di Park", 2, 10, D("60.00"), D("55.75"), D("27.88")),
    }
    for uid, values in expected.items():
        c = customers[uid]
        assert (c["full_name"], c["number_of_carts"], c["total_quantity"], c["gross_revenue"],
                c["discounted_revenue"], c["average_cart_value"]) == values
    written = built["written"]["mart_customer_performance"].where("user_id = 7").collect()
    assert sorted(r["total_quantity"] for r in written) == [4, 6]
    assert all(r["number_of_carts"] == 1 for r in written)


def test_sales_fact_users(built):
    fact = built["models"]["fct_sales"].orderBy("cart_id", "line_number").collect()
    assert [r["user_id"] for r in fact] == [7, 7, 7, 7, 1, 1]
    assert fact[1]["product_title"] == "Old mug"
    written = built["written"]["fct_sales"].orderBy("cart_id", "line_number").collect()
    assert [r["user_id"] for r in written] == [1, 2, 3, 1, 1, 2]


def test_data_tests(built):
    report = built["result"].report.collect()
    assert len(report) == 39
    failed = {(r["model"], r["column_name"], r["test"]): r["failures"] for r in report if r["status"] == "fail"}
    assert failed == {
        ("stg_cart_items", "product_id", "relationships"): 1,
        ("int_cart_items_enriched", "product_id", "relationships"): 1,
    }
    assert built["result"].failed


def test_cart_headers_reconcile(built):
    raw = built["raw"]
    assert reports.reconcile_carts(raw.carts, raw.cart_items).count() == 0


def test_password_is_never_stored(built):
    users = rows_by(built["raw"].users, "user_id")
    doc = json.loads(users[1]["raw_json"])
    assert "password" not in doc
    assert doc["first_name"] == "Ada" and doc["address"]["city"] == "Oslo"
    assert users[1]["birth_date"].isoformat() == "1996-05-30"
    snapshot = built["wh"].read("snapshots/users", None)
    assert "password" not in snapshot.columns
    assert all("made-up-secret" not in r["value"] for r in
               built["wh"].spark.read.text(built["wh"].path("snapshots/users")).collect())


def test_layer_row_counts(built):
    counts = {r["table_name"]: r["rows"] for r in build.layer_row_counts(built["raw"], built["models"]).collect()}
    assert counts["raw_products"] == 5 and counts["raw_carts"] == 4 and counts["raw_cart_items"] == 6
    assert counts["fct_sales"] == 6 and counts["mart_category_performance"] == 3
    assert len(counts) == 18


def test_failing_tests_mark_the_run_failed_after_publishing(spark, store):
    from retail_marts.plans.refresh import REPORT_TABLE, RefreshFailed

    with pytest.raises(RefreshFailed):
        refresh_all(store, handmade.feeds(spark))
    assert store.read(build.mart_table("fct_sales")).count() == 6
    assert store.read(REPORT_TABLE).where("status = 'fail'").count() == 2
