"""Loads over time, recovered loads and reports, by values worked out by hand."""

from decimal import Decimal

from pyspark.sql import functions as F

import handmade
from retail_marts.operators import checks
from retail_marts.plans import history, reports
from retail_marts.sources.feeds import Feeds

LAMP, MUG, PEN = handmade.PRODUCTS[:3]


def product_loads(spark, *loads):
    feeds = [handmade.product_feed(spark, records, load_id=n, fetched_at=handmade.one_day_later(n)) for n, records in enumerate(loads, 1)]
    return checks.union_all(feeds)


def test_a_returning_price_starts_a_new_row(spark):
    cheap, broken = {**LAMP, "price": 8.0}, {**LAMP, "price": 7.0, "rating": 10.5}
    feed = product_loads(spark, [LAMP, PEN], [cheap, LAMP], [MUG], [cheap], [broken], [cheap], [LAMP])
    rows = sorted(tuple(r) for r in history.product_price_history(feed.where("id = 1")).select("from_load", "price", "to_load").collect())
    # In load 2 the later record wins, so the price stays until load 4; load 5 is rejected.
    assert rows == [(1, Decimal("10.00"), 4), (4, Decimal("8.00"), 7), (7, Decimal("10.00"), None)]
    assert history.product_price_history(feed).where("to_load IS NULL").count() == 3


def test_load_diff_adds_up_to_the_table(spark):
    products = product_loads(spark, [LAMP, MUG], [{**LAMP, "stock": None}, MUG, PEN], [{**PEN, "rating": 10.5}], [PEN])
    shorter = {**handmade.CARTS[0], "products": [{**handmade.CARTS[0]["products"][0], "quantity": 9}]}
    carts = handmade.cart_feed(spark, handmade.CARTS).unionAll(handmade.cart_feed(spark, [shorter], load_id=2))
    users = handmade.user_feed(spark, handmade.USERS[:2], 1).unionAll(handmade.user_feed(spark, [{**handmade.USERS[0], "email": "new@example.com"}], 2))
    envelopes = handmade.manifests(spark, [(2, 2, handmade.one_day_later(), 1), (1, 1, handmade.LOAD_TIME, 2)])
    found = sorted(tuple(r) for r in history.load_diff(Feeds(products, carts, users, envelopes)).collect())
    assert found == [
        ("raw.raw_cart_items", 1, 6, 0, 0), ("raw.raw_cart_items", 2, 0, 1, 5),
        ("raw.raw_carts", 1, 4, 0, 0), ("raw.raw_carts", 2, 0, 1, 3),
        ("raw.raw_products", 1, 2, 0, 0), ("raw.raw_products", 2, 1, 1, 1), ("raw.raw_products", 4, 0, 0, 3),
        ("raw.raw_users", 1, 2, 0, 0), ("raw.raw_users", 2, 0, 1, 1),
    ]


def test_products_bought_together(spark):
    lines = [(1, 1), (1, 2), (1, 2), (1, 3), (2, 1), (2, 2), (3, 1), (3, 4), (4, 5)]
    rows = spark.createDataFrame(lines, "cart_id long, product_id long")
    found = sorted(tuple(r)[:4] for r in reports.also_bought(rows, k=2).collect())
    assert found == [(1, 1, 2, 2), (1, 2, 3, 1), (2, 1, 1, 2), (2, 2, 3, 1), (3, 1, 1, 1), (3, 2, 2, 1), (4, 1, 1, 1)]
    assert {r.share for r in reports.also_bought(rows).where("product_id = 1 AND other_product_id = 2").collect()} == {2 / 3}


def test_every_distinct_record_that_breaks_a_rule_is_listed(spark):
    broken = [{**LAMP, "rating": 10.5}, {**LAMP, "rating": 11.5}, {**LAMP, "rating": 11.5}]
    feed = handmade.product_feed(spark, broken).withColumn("seq", F.lit(1).cast("long"))  # all in one place of the load
    assert [r.rule for r in checks.product_violations(feed).collect()] == ["out_of_range"] * 2


def test_model_tests_report_repeats_and_missing_values(spark):
    rows = spark.createDataFrame([(1, "a"), (1, None), (2, None), (2, "b"), (2, "c"), (3, "d"), (None, "e"), (None, "f")], "id long, email string")
    assert [r.failures for r in checks.unique_failures(rows, "m", "id").collect()] == [2]
    assert {r.column_name: r.failures for r in checks.not_null_failures(rows, "m", ["id", "email"]).collect()} == {"id": 2, "email": 2}
