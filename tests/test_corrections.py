"""Stale lines, withdrawn loads, and bands of a whole table."""

import random

import pytest
from pyspark.sql import functions as F

import handmade
from conftest import folder
from retail_marts import session
from retail_marts.operators.bands import band, band_starts
from retail_marts.plans import build, corrections, data_tests, ingest
from retail_marts.plans.as_sold import sales_as_sold
from retail_marts.plans.cube import sales_cube
from retail_marts.plans.customers import customer_cohorts, customer_segments
from retail_marts.sources.feeds import Feeds
from retail_marts.sources.warehouse import Warehouse


def rows(df):
    return sorted(map(repr, df.collect()))


def raw_rows(wh):
    raw = ingest.RawTables.from_warehouse(wh)
    return [rows(df) for df in (raw.products, raw.carts, raw.cart_items, raw.users)]


def second_loads(spark):
    """Load 2 of the handmade shop: a dearer lamp, a new product, a shorter cart, a new cart and a customer who moved."""
    day = handmade.one_day_later()
    products = [{**handmade.PRODUCTS[0], "price": 12.00}, {"id": 6, "title": "Rug", "category": "home", "price": 30.00, "stock": 1}]
    first = handmade.CARTS[0]
    carts = [{**first, "products": first["products"][:1]}, {**handmade.CARTS[1], "id": 14}]
    users = [{**handmade.USERS[0], "address": {"city": "Bergen", "country": "Norway"}}]
    feeds = handmade.feeds(spark)
    return Feeds(
        products=feeds.products.unionAll(handmade.product_feed(spark, products, 2, day)),
        carts=feeds.carts.unionAll(handmade.cart_feed(spark, carts, 2, day)),
        users=feeds.users.unionAll(handmade.user_feed(spark, users, 2)),
        manifests=feeds.manifests.unionAll(handmade.manifests(spark, [(2, 2, day, 1)])),
    )


def test_stale_lines_go_once(spark, store):
    ingest.ingest_all(store, second_loads(spark))
    before = store.read(ingest.CARTS).count()
    removed = corrections.remove_stale_lines(store)
    assert [(r["cart_id"], r["line_number"], r["quantity"]) for r in removed.orderBy("line_number").collect()] == [(10, 2, 1), (10, 3, 3)]
    left = ingest.RawTables.from_warehouse(store)
    assert {r["cart_id"]: r["count"] for r in left.cart_items.groupBy("cart_id").count().collect()} == {10: 1, 11: 1, 12: 2, 14: 1}
    assert left.carts.count() == before
    assert store.read(build.mart_table("fct_sales")).count() == 5
    assert corrections.remove_stale_lines(store).count() == 0


@pytest.mark.parametrize("load_id", [1, 2, 3])
def test_a_withdrawn_load_leaves_what_the_others_give(spark, store, load_id):
    feeds = second_loads(spark)
    ingest.ingest_all(store, feeds)
    loaded = raw_rows(store)
    kept = F.col("load_id") != load_id
    manifests = feeds.manifests.where(kept)
    others = Feeds(feeds.products.where(kept), feeds.carts.where(kept), feeds.users.join(manifests.select("envelope_id"), "envelope_id", "left_semi").select(*feeds.users.columns), manifests)
    fresh = Warehouse(spark, session.new_storage_root(spark, "others"))
    raw = ingest.ingest_all(fresh, others)
    for _ in range(2 if load_id == 2 else 1):
        sales = corrections.withdraw_load(store, feeds, load_id)
        assert raw_rows(store) == raw_rows(fresh)
        assert rows(sales) == rows(build.all_models(raw)["fct_sales"])
    ingest.ingest_all(store, feeds)
    assert raw_rows(store) == loaded


def test_a_withdrawn_load_on_odd_records(spark, store):
    feeds = Feeds.from_folder(spark, folder("odd"))
    ingest.ingest_all(store, feeds)
    kept = F.col("load_id") != 6
    fresh = Warehouse(spark, session.new_storage_root(spark, "others"))
    ingest.ingest_products(fresh, feeds.products.where(kept))
    ingest.ingest_carts(fresh, feeds.carts.where(kept))
    manifests = feeds.manifests.where(kept)
    users = feeds.users.join(manifests.select("envelope_id"), "envelope_id", "left_semi").select(*feeds.users.columns)
    ingest.ingest_users(fresh, users, manifests)
    corrections.withdraw_load(store, feeds, 6)
    assert raw_rows(store) == raw_rows(fresh)


@pytest.mark.parametrize("values", [
    [], [None], [None, None, 3], [1] * 10, [*range(1000)], [None] * 300 + [5] * 400 + [*range(300)],
    [random.Random(7).randrange(50) for _ in range(777)]])
def test_bands_equal_counting_lower_rows(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v long")
    starts = band_starts(df, F.col("v"), 5)
    low = [float("-inf") if v is None else v for v in values]
    expected = sorted((v, 1 + 5 * sum(x < v for x in low) // len(low)) for v in low)
    found = [(float("-inf") if r[0] is None else r[0], r[1]) for r in df.select("v", band(F.col("v"), starts)).collect()]
    assert sorted(found) == expected


def test_customers_by_hand(spark, store):
    ingest.ingest_all(store, handmade.feeds(spark))
    found = {r["user_id"]: r for r in customer_segments(store).collect()}
    # All carts came at once; customer 7 has two of the four.
    assert {u: (r["carts"], r["recency_score"], r["frequency_score"], r["value_score"]) for u, r in found.items()} == {1: (1, 1, 1, 2), 2: (1, 1, 1, 1), 7: (2, 1, 4, 4)}
    raw = ingest.RawTables.from_warehouse(store)
    [cohort] = customer_cohorts(raw.carts, raw.users).collect()
    assert (str(cohort["cohort_month"]), str(cohort["spend_month"]), cohort["cohort_customers"], cohort["active_customers"], cohort["carts"]) == ("2024-01-01", "2024-01-01", 3, 3, 4)
    assert str(cohort["discounted_revenue"]) == "66.75"


def test_cube_by_hand(spark, store):
    sales = build.all_models(ingest.ingest_all(store, handmade.feeds(spark)))["fct_sales"]
    cube = sales_cube(sales).collect()
    [total] = [r for r in cube if not (r["by_month"] or r["by_category"] or r["by_country"])]
    assert (total["lines"], total["carts"], total["customers"], total["products"], total["total_quantity"]) == (6, 3, 2, 4, 12)
    by_category = {r["category"]: (r["lines"], r["carts"]) for r in cube if (r["by_month"], r["by_category"], r["by_country"]) == (False, True, False)}
    assert by_category == {"home": (4, 2), "office": (1, 1), None: (1, 1)}
    assert sales_cube(sales.limit(0)).count() == 0


def test_every_model_is_read_once_by_the_data_tests(spark, store):
    raw = ingest.ingest_all(store, handmade.feeds(spark))
    models = build.publish_marts(store, raw)
    plan = data_tests.run_data_tests(models)._jdf.queryExecution().optimizedPlan().toString()
    enriched = models["int_cart_items_enriched"]._jdf.queryExecution().optimizedPlan().toString()
    # The joins of the summaries add no tested value, so Spark drops them.
    assert plan.count("Join ") == enriched.count("Join ")


def test_sales_keep_what_held_when_they_were_loaded(spark, store):
    feeds = second_loads(spark)
    ingest.ingest_all(store, feeds)
    found = {(r["cart_id"], r["line_number"]): r for r in sales_as_sold(store, feeds).collect()}
    # The lamp was dearer in load 2, which sent line 1 of cart 10 again but not line 3.
    assert [(found[10, n]["load_id"], str(found[10, n]["list_price"])) for n in (1, 3)] == [(2, "12.00"), (1, "10.00")]
    # Customer 1 moved after their cart was loaded; product 99 never arrived.
    assert (found[12, 1]["user_city"], found[12, 2]["user_city"], found[12, 2]["list_price"]) == ("Oslo", "Oslo", None)
    assert len(found) == 7
