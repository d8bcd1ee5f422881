"""Erased customers, corrected carts and the demand forecast, by values worked out by hand."""

import os
from datetime import date, datetime, timezone

import handmade
from retail_marts.plans import build, corrections, ingest
from retail_marts.plans.forecast import FADING, demand_forecast


def rows(df):
    return sorted(map(repr, df.collect()))


def _stored_text(root: str) -> str:
    """Everything readable in the store: JSON files as they are, Parquet files as rows."""
    import pyarrow.parquet as pq

    found = []
    for folder, _, names in os.walk(root.removeprefix("file:")):
        for name in names:
            path = os.path.join(folder, name)
            if name.endswith(".parquet"):
                found.append(str(pq.ParquetFile(path).read().to_pylist()))
            elif name.endswith(".json"):
                found.append(open(path, encoding="utf-8").read())
    return "\n".join(found)


def test_a_corrected_cart_equals_a_full_build_and_leaves_other_buckets(spark, store):
    raw = ingest.ingest_all(store, handmade.feeds(spark))
    build.publish_marts(store, raw)
    corrections.keep_sales_in_buckets(store)
    before = store.tables()
    shorter = {**handmade.CARTS[0], "products": [{**handmade.CARTS[0]["products"][0], "title": "Corrected"}]}
    report = corrections.correct_carts(store, handmade.cart_feed(spark, [shorter], 2, handmade.one_day_later()))
    # The header and the first line differ; lines 2 and 3 outlive the shorter cart.
    assert [tuple(r)[:3] for r in report.collect()] == [("raw_carts", 4, 1), ("raw_cart_items", 6, 1), ("fct_sales", 6, 1)]
    for name in (ingest.CARTS, ingest.CART_ITEMS, build.mart_table("fct_sales")):
        old, new = before[name]["buckets"], store.tables()[name]["buckets"]
        assert sum(old[k] != new[k] for k in old) == 1
    full = build.all_models(ingest.RawTables.from_warehouse(store))["fct_sales"]
    assert rows(store.read(build.mart_table("fct_sales"))) == rows(full)
    broken = handmade.cart_feed(spark, [{**shorter, "total_quantity": 2**40}], 3, handmade.one_day_later(2))
    assert [tuple(r)[2:] for r in corrections.correct_carts(store, broken).collect()] == [(0, 0)] * 3


def test_forecast_counts_first_records_and_skips_months_without_data(spark):
    def load(month, load_id, *carts):
        records = [{"id": cart, "products": [{"id": p, "quantity": q} for p, q in lines]} for cart, lines in carts]
        return handmade.cart_feed(spark, records, load_id, datetime(2024, month, 3, tzinfo=timezone.utc))

    feed = load(1, 1, (1, [(10, 6), (11, None)]), (2, [(10, 4)]))
    feed = feed.unionAll(load(3, 2, (1, [(10, 99)]), (3, [(12, 5)])))  # cart 1 is sent again; February has no data
    feed = feed.unionAll(load(4, 3, (4, [(10, 7), (13, 1)]))).unionAll(load(5, 4, (5, [(10, 50)])))
    found = {r[0]: (r[1], r[2]) for r in demand_forecast(feed, date(2024, 4, 1)).collect()}
    old, new = FADING**3, FADING
    assert found == {10: (round(10 * old / (old + new), 4), 7), 11: (0.0, 0), 12: (round(5 * new / (old + new), 4), 0)}
    assert demand_forecast(feed, date(2024, 1, 1)).count() == demand_forecast(feed.limit(0), date(2024, 4, 1)).count() == 0
