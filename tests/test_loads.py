"""Load scenarios: reloads, partial reloads, rejected loads and audit rows."""

from datetime import timedelta
from decimal import Decimal

import handmade
from retail_marts.plans import build, ingest, reports
from retail_marts.sources.audit import AuditLog


def naive(moment):
    """Spark returns timestamps as naive UTC datetimes in a UTC session."""
    return moment.replace(tzinfo=None)


def by_key(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def load_products(wh, feed, audit=None):
    ingest.ingest_products(wh, feed, audit or AuditLog(wh))
    return by_key(wh.read(ingest.PRODUCTS), "product_id")


def test_reload_a_day_later_moves_load_time_except_for_products(spark, store):
    feeds = handmade.feeds(spark)
    ingest.ingest_all(store, feeds, AuditLog(store))
    first = ingest.RawTables.from_warehouse(store)
    before = {n: by_key(getattr(first, n), k) for n, k in
              [("products", "product_id"), ("carts", "cart_id"), ("users", "user_id")]}
    later = handmade.one_day_later()
    again = handmade.feeds(spark)
    again = again.__class__(
        products=handmade.product_feed(spark, handmade.PRODUCTS, load_id=2, fetched_at=later),
        carts=handmade.cart_feed(spark, handmade.CARTS, load_id=2, fetched_at=later),
        users=handmade.user_feed(spark, handmade.USERS, envelope_id=2),
        manifests=handmade.manifests(spark, [(2, 2, later, len(handmade.USERS))]),
    )
    ingest.ingest_all(store, again, AuditLog(store))
    second = ingest.RawTables.from_warehouse(store)
    after = {n: by_key(getattr(second, n), k) for n, k in
             [("products", "product_id"), ("carts", "cart_id"), ("users", "user_id")]}
    for name in before:
        assert set(before[name]) == set(after[name])
        for key, row in before[name].items():
            other = after[name][key]
            assert {k: v for k, v in row.items() if k != "ingested_at"} == \
                {k: v for k, v in other.items() if k != "ingested_at"}
            moved = other["ingested_at"] != row["ingested_at"]
            assert moved == (name != "products")
    lines = second.cart_items.collect()
    assert len(lines) == 6 and all(r["ingested_at"] == naive(later) for r in lines)


def test_later_record_in_a_load_wins_even_without_brand(spark, store):
    products = handmade.PRODUCTS + [{**handmade.PRODUCTS[0], "brand": None, "price": 11.0}]
    table = load_products(store, handmade.product_feed(spark, products))
    assert table[1]["brand"] is None and table[1]["price"] == Decimal("11.00")


def test_shorter_reload_keeps_old_tail_lines(spark, store):
    feeds = handmade.feeds(spark)
    ingest.ingest_all(store, feeds, AuditLog(store))
    shorter = {**handmade.CARTS[0], "products": handmade.CARTS[0]["products"][:1], "total_products": 1}
    reload = handmade.cart_feed(spark, [shorter], load_id=2, fetched_at=handmade.one_day_later())
    ingest.ingest_carts(store, reload, AuditLog(store))
    raw = ingest.RawTables.from_warehouse(store)
    lines = raw.cart_items.where("cart_id = 10").orderBy("line_number").collect()
    assert [r["line_number"] for r in lines] == [1, 2, 3]
    assert lines[0]["ingested_at"] == naive(handmade.one_day_later())
    assert lines[2]["ingested_at"] == naive(handmade.LOAD_TIME)
    flagged = reports.reconcile_carts(raw.carts, raw.cart_items).collect()
    assert [r["cart_id"] for r in flagged] == [10]
    written = build.all_models(raw, as_written=True)["int_product_sales_summary"]
    assert written.where("product_id = 1").count() == 2


def test_envelope_count_mismatch_rejects_the_load(spark, store):
    good = handmade.feeds(spark)
    ingest.ingest_users(store, good.users, good.manifests, AuditLog(store))
    before = by_key(store.read(ingest.USERS), "user_id")
    bad_users = handmade.user_feed(spark, [{**u, "email": "changed@example.com"} for u in handmade.USERS], 2)
    later = handmade.one_day_later()
    for declared in (5, None):
        envelopes = handmade.manifests(spark, [(2, 2, later, declared)])
        ingest.ingest_users(store, bad_users, envelopes, AuditLog(store))
        assert by_key(store.read(ingest.USERS), "user_id") == before
    empty = handmade.user_feed(spark, [], 3)
    ingest.ingest_users(store, empty, handmade.manifests(spark, [(3, 3, later, 0)]), AuditLog(store))
    assert by_key(store.read(ingest.USERS), "user_id") == before
    log = AuditLog(store).read().where("load_key in (2, 3)").collect()
    assert len(log) == 3
    assert all(r["status"] == "FAILED" and r["rows_loaded"] == 0 and r["error_message"] for r in log)


def test_rule_violations_reject_the_whole_load(spark, store):
    load_products(store, handmade.product_feed(spark, handmade.PRODUCTS))
    before = by_key(store.read(ingest.PRODUCTS), "product_id")
    cases = [
        [{**handmade.PRODUCTS[0], "rating": 10.0}],
        [{**handmade.PRODUCTS[0], "title": "x" * 256}],
        [{**handmade.PRODUCTS[0], "id": None}],
    ]
    for n, records in enumerate(cases, start=2):
        feed = handmade.product_feed(spark, records + handmade.PRODUCTS[1:], load_id=n)
        assert load_products(store, feed) == before
    log = AuditLog(store).read().where("load_key >= 2").collect()
    assert len(log) == 3 and all(r["status"] == "FAILED" for r in log)

    ingest.ingest_carts(store, handmade.cart_feed(spark, handmade.CARTS), AuditLog(store))
    carts_before = store.read(ingest.CARTS).count(), store.read(ingest.CART_ITEMS).count()
    broken = {**handmade.CARTS[1], "id": 20,
              "products": [{**handmade.CARTS[1]["products"][0], "id": None}]}
    ingest.ingest_carts(store, handmade.cart_feed(spark, [broken, handmade.CARTS[0]], load_id=2), AuditLog(store))
    assert (store.read(ingest.CARTS).count(), store.read(ingest.CART_ITEMS).count()) == carts_before


def test_money_rounds_half_away_from_zero(spark, store):
    products = [{**handmade.PRODUCTS[0], "price": 1.005, "weight": 2.5},
                {**handmade.PRODUCTS[1], "price": 2.675, "weight": -2.5}]
    table = load_products(store, handmade.product_feed(spark, products))
    assert table[1]["price"] == Decimal("1.01") and table[1]["weight"] == 3
    assert table[2]["price"] == Decimal("2.68") and table[2]["weight"] == -3


def test_failing_audit_log_does_not_fail_the_load(spark, store, monkeypatch):
    def broken_append(name, df):
        raise OSError("audit folder is read-only in this test")

    monkeypatch.setattr(store, "append", broken_append)
    table = load_products(store, handmade.product_feed(spark, handmade.PRODUCTS))
    assert len(table) == 5


def test_audit_rows_per_load_and_table(spark, store):
    ingest.ingest_all(store, handmade.feeds(spark), AuditLog(store))
    log = AuditLog(store).read().collect()
    got = sorted((r["target_table"], r["load_key"], r["status"], r["rows_loaded"]) for r in log)
    assert got == [
        ("raw.raw_cart_items", 1, "SUCCESS", 6),
        ("raw.raw_carts", 1, "SUCCESS", 4),
        ("raw.raw_products", 1, "SUCCESS", 5),
        ("raw.raw_users", 1, "SUCCESS", 4),
    ]
    assert len({r["log_id"] for r in log}) == 4
    assert all(r["finished_at"] >= r["started_at"] for r in log)


def test_first_seen_time_survives_reloads_in_any_order(spark, store):
    later = handmade.one_day_later()
    first = handmade.product_feed(spark, handmade.PRODUCTS, load_id=1)
    second = handmade.product_feed(spark, handmade.PRODUCTS, load_id=2, fetched_at=later + timedelta(hours=1))
    load_products(store, second)
    table = load_products(store, first)
    assert all(r["ingested_at"] == naive(handmade.LOAD_TIME) for r in table.values())
