"""Bucketed tables, published names, purges, and refreshes from the API."""

import os

import handmade
from retail_marts.plans import build, ingest, published


def test_a_small_load_writes_only_its_buckets_and_a_purge_frees_the_rest(spark, store):
    raw = ingest.ingest_all(store, handmade.feeds(spark))
    build.publish_marts(store, raw)
    before = {name: dict(store.tables()[name]["buckets"]) for name in (ingest.CARTS, ingest.CART_ITEMS)}
    assert all(len(buckets) > 1 for buckets in before.values())
    ingest.ingest_carts(store, handmade.cart_feed(spark, handmade.CARTS[:1], load_id=2))
    for name, buckets in before.items():
        after = store.tables()[name]["buckets"]
        assert after.keys() == buckets.keys()
        assert sum(after[k] != buckets[k] for k in buckets) == 1
    rows = sorted(map(repr, store.read(ingest.CART_ITEMS).collect()))
    assert store.purge() > 0
    assert store.purge() == 0
    assert not any(os.path.exists(path.removeprefix("file:")) for path in before[ingest.CARTS].values() if path not in store.folders(store.tables()[ingest.CARTS]))
    assert sorted(map(repr, store.read(ingest.CART_ITEMS).collect())) == rows
    counts = published.storage_counts(store).collect()
    assert len(counts) == 11 and all(r["rows"] == r["stored_rows"] for r in counts)


def test_another_session_reads_every_table_by_name(spark, store):
    build.publish_marts(store, ingest.ingest_all(store, handmade.feeds(spark)))
    published.publish_names(store)
    other = spark.newSession()
    assert all(other.table(f"{layer}.{name}").columns for name, layer in published.PUBLISHED.items())
    assert other.table("marts.fct_sales").count() == other.table("intermediate.int_cart_items_enriched").count() == 6
    profile = {(r.table_name, r.column_name): r for r in published.profile_tables(other).collect()}
    stock = profile["raw_products", "stock"]
    assert (stock.layer, stock.data_type, stock.rows, stock.nulls, stock.distinct_values) == ("raw", "int", 5, 1, 3)
    average = other.table("intermediate.int_product_sales_summary").where("product_id = 1").first()
    assert str(average.average_discount_percentage) == "7.50"


def _sent(record: dict) -> dict:
    """A record as the API spells it."""
    camel = {k.split("_")[0] + "".join(w.capitalize() for w in k.split("_")[1:]): v for k, v in record.items()}
    return {k: [_sent(x) for x in v] if isinstance(v, list) else _sent(v) if isinstance(v, dict) else v for k, v in camel.items()}


def shop(listings: dict):
    """A fetcher of made-up listings: url to (resource, records, stated total)."""

    def fetch(url: str, limit: int, skip: int) -> dict:
        resource, records, total = listings[url]
        return {resource: records[skip : skip + limit], **({} if total is None else {"total": total})}

    return fetch
