"""Approximate reports against exact counts and ranks."""

from pyspark.sql import functions as F

from conftest import folder
from retail_marts import jobs


def _within(estimate, exact):
    if exact <= 10:
        return estimate == exact
    return abs(estimate - exact) <= 0.05 * exact


def test_distinct_buyers_per_product(spark):
    sales = jobs._models(spark, folder("sf0.01"))["fct_sales"]
    exact = {r[0]: (r[1], r[2]) for r in sales.where("product_id is not null").groupBy("product_id")
             .agg(F.count(F.lit(1)), F.count_distinct("user_id")).collect()}
    got = {r["product_id"]: (r["lines"], r["buyers"])
           for r in jobs.approx_distinct_buyers_per_product(spark, folder("sf0.01")).collect()}
    assert set(got) == set(exact)
    for pid, (lines, buyers) in got.items():
        assert lines == exact[pid][0]
        assert _within(buyers, exact[pid][1]), (pid, buyers, exact[pid][1])


def test_category_buyers(spark):
    sales = jobs._models(spark, folder("sf0.01"))["fct_sales"]
    exact = {r[0]: tuple(r[1:]) for r in sales.groupBy("category").agg(
        F.count(F.lit(1)), F.count_distinct("user_id"), F.count_distinct("cart_id")).collect()}
    got = {r["category"]: (r["lines"], r["buyers"], r["carts"])
           for r in jobs.approx_category_buyers(spark, folder("sf0.01")).collect()}
    assert set(got) == set(exact)
    for cat, (lines, buyers, carts) in got.items():
        assert lines == exact[cat][0]
        assert _within(buyers, exact[cat][1]) and _within(carts, exact[cat][2]), cat


def test_cart_value_quantiles_have_bounded_rank_error(spark):
    carts = jobs._raw(spark, folder("sf0.01")).carts
    values = sorted(r[0] for r in carts.where("discounted_total is not null").select("discounted_total").collect())
    n = len(values)
    rows = jobs.approx_cart_value_quantiles(spark, folder("sf0.01")).collect()
    assert [r["quantile"] for r in rows] == [0.5, 0.9, 0.99]
    for r in rows:
        ranks = [i + 1 for i, v in enumerate(values) if v == r["value"]]
        assert ranks and min(abs(rank / n - r["quantile"]) for rank in ranks) <= 0.01
