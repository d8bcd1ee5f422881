"""Continuous loads: any arrival order, any batches, stop and restart."""

import random

from pyspark.sql import functions as F

import handmade
from conftest import folder
from retail_marts import session
from retail_marts.plans import ingest, reports
from retail_marts.sources.audit import AuditLog
from retail_marts.sources.feeds import Feeds, read_feed
from retail_marts.sources.warehouse import Warehouse
from retail_marts.streaming import ingest as streaming
from retail_marts.streaming.load_health import stream_load_health


def _rows(df):
    return sorted(map(repr, df.collect()))


def _arrive(df, path, unit, units):
    """Write each unit's rows as its own file, in the given order (file order is arrival order)."""
    for value in units:
        df.where(F.col(unit) == value).coalesce(1).write.mode("append").parquet(path)


def test_streams_equal_batch_loads_in_any_order_with_a_restart(spark, tmp_path):
    source = folder("sf0.001")
    feeds = Feeds.from_folder(spark, source)
    landing = str(tmp_path / "landing")
    loads = sorted(r[0] for r in feeds.products.select("load_id").distinct().collect())
    envelopes = sorted(r[0] for r in feeds.users.select("envelope_id").distinct().collect())
    rng = random.Random(11)
    product_order, cart_order, envelope_order = rng.sample(loads, len(loads)), rng.sample(loads, len(loads)), \
        rng.sample(envelopes, len(envelopes))
    half = len(loads) // 2

    wh = Warehouse(spark, session.new_storage_root(spark, "stream-test"))
    manifests = read_feed(spark, source, "user_manifests")
    # First part of the arrivals, then a stop.
    _arrive(feeds.products, f"{landing}/product_feed.parquet", "load_id", product_order[:half])
    _arrive(feeds.carts, f"{landing}/cart_feed.parquet", "load_id", cart_order[:half])
    _arrive(feeds.users, f"{landing}/user_feed.parquet", "envelope_id", envelope_order[: len(envelopes) // 2])
    _arrive(manifests, f"{landing}/user_manifests.parquet", "envelope_id", envelope_order[len(envelopes) // 3:])
    streaming.stream_products(spark, landing, wh, max_files_per_trigger=2)
    streaming.stream_carts(spark, landing, wh, max_files_per_trigger=2)
    streaming.stream_users(spark, landing, wh, max_files_per_trigger=2)
    # The rest arrives; the same queries restart from their checkpoints.
    _arrive(feeds.products, f"{landing}/product_feed.parquet", "load_id", product_order[half:])
    _arrive(feeds.carts, f"{landing}/cart_feed.parquet", "load_id", cart_order[half:])
    _arrive(feeds.users, f"{landing}/user_feed.parquet", "envelope_id", envelope_order[len(envelopes) // 2:])
    _arrive(manifests, f"{landing}/user_manifests.parquet", "envelope_id", envelope_order[: len(envelopes) // 3])
    streamed = {
        "products": streaming.stream_products(spark, landing, wh, max_files_per_trigger=3),
        "cart_items": streaming.stream_carts(spark, landing, wh, max_files_per_trigger=3),
        "users": streaming.stream_users(spark, landing, wh, max_files_per_trigger=3),
    }
    streamed["carts"] = wh.read(ingest.CARTS).select(*ingest.schemas.RAW_CARTS)

    batch = Warehouse(spark, session.new_storage_root(spark, "batch"))
    raw = ingest.ingest_all(batch, feeds)
    for name, df in streamed.items():
        assert _rows(df) == _rows(getattr(raw, name)), name
    assert all("password" not in f.name for f in wh.spark.read.parquet(f"{wh.root}/landing/users").schema.fields)


def _logged(wh):
    rows = AuditLog(wh).read().orderBy("log_id").collect()
    return [(r.target_table.removeprefix("raw.raw_"), r.load_key, r.status, r.rows_loaded) for r in rows]


def test_each_load_is_logged_once_with_its_full_count(spark, store, tmp_path):
    landing = str(tmp_path / "landing")
    products = handmade.product_feed(spark, handmade.PRODUCTS)
    _arrive(products, f"{landing}/product_feed.parquet", "id", [1, 2, 3, 4, 5])
    _arrive(handmade.cart_feed(spark, handmade.CARTS), f"{landing}/cart_feed.parquet", "id", [10, 11, 12, 13])
    _arrive(handmade.user_feed(spark, handmade.USERS), f"{landing}/user_feed.parquet", "id", [1, 2, 3])
    envelope = handmade.manifests(spark, [(1, 1, handmade.LOAD_TIME, len(handmade.USERS))])
    envelope.coalesce(1).write.parquet(f"{landing}/user_manifests.parquet")
    streaming.stream_products(spark, landing, store, max_files_per_trigger=3)
    streaming.stream_carts(spark, landing, store, max_files_per_trigger=3)
    assert streaming.stream_users(spark, landing, store, max_files_per_trigger=2).count() == 0
    first = [("products", 1, "SUCCESS", 5), ("carts", 1, "SUCCESS", 4), ("cart_items", 1, "SUCCESS", 6), ("users", 1, "FAILED", 0)]
    assert _logged(store) == first
    # A batch that runs again adds nothing; the envelope's last record completes it.
    streaming.apply_product_batch(store, products.where("id > 3"), 1)
    streaming.stream_products(spark, landing, store)
    _arrive(handmade.user_feed(spark, handmade.USERS), f"{landing}/user_feed.parquet", "id", [7])
    assert streaming.stream_users(spark, landing, store).count() == 4
    assert _logged(store) == [*first, ("users", 1, "SUCCESS", 4)]


def test_empty_feeds_give_empty_tables(spark, store, tmp_path):
    landing = str(tmp_path / "landing")
    for name in ("product_feed", "cart_feed", "user_feed", "user_manifests"):
        spark.createDataFrame([], ingest.schemas.FEEDS[name]).write.parquet(f"{landing}/{name}.parquet")
    for stream, columns in ((streaming.stream_products, ingest.schemas.RAW_PRODUCTS), (streaming.stream_carts, ingest.schemas.RAW_CART_ITEMS),
                            (streaming.stream_users, ingest.schemas.RAW_USERS)):
        table = stream(spark, landing, store)
        assert table.columns == columns and table.count() == 0
    assert _logged(store) == []


def test_load_health_stream_counts_late_rows_once(spark, tmp_path):
    log = read_feed(spark, folder("sf0.01"), "ingestion_log")
    landing = str(tmp_path / "landing")
    ids = [r[0] for r in log.select("log_id").collect()]
    random.Random(3).shuffle(ids)
    chunks = [ids[i::4] for i in range(4)]
    wh = Warehouse(spark, session.new_storage_root(spark, "health"))
    for n, chunk in enumerate(chunks):
        log.where(F.col("log_id").isin(chunk)).coalesce(1).write.mode("append").parquet(
            f"{landing}/ingestion_log.parquet")
        if n in (1, 3):
            result = stream_load_health(spark, landing, wh, max_files_per_trigger=1)
    assert _rows(result.select(*reports.load_health(log).columns)) == _rows(reports.load_health(log))


def _unread(*_):
    raise AssertionError("landed records were read again")


def test_batches_leave_the_landed_history_alone_until_a_load_is_revoked(spark, store, monkeypatch):
    lamp, mug, pen = handmade.PRODUCTS[:3]

    def load(records, load_id, first_seq=0):
        return handmade.product_feed(spark, records, load_id, handmade.one_day_later(load_id), first_seq)

    with monkeypatch.context() as patched:
        patched.setattr(streaming, "landed", _unread)
        streaming.apply_product_batch(store, load([lamp, mug], 1), 0)
        streaming.apply_product_batch(store, load([{**lamp, "price": 9.0}, pen], 2), 1)
        before = store.tables()[ingest.PRODUCTS]["buckets"]
        streaming.apply_product_batch(store, load([{**mug, "price": 5.0}], 3), 2)
    after = store.tables()[ingest.PRODUCTS]["buckets"]
    assert sum(before[bucket] != after[bucket] for bucket in before) == 1
    # A late record over the rating's range takes load 2 back: the old price returns and the pen goes.
    streaming.apply_product_batch(store, load([{**mug, "rating": 10.5}], 2, first_seq=2), 3)
    found = store.read(ingest.PRODUCTS).select("product_id", F.col("price").cast("double"), F.dayofmonth("ingested_at"))
    assert sorted(map(tuple, found.collect())) == [(1, 10.0, 2), (2, 5.0, 2)]


def test_a_revoked_cart_load_gives_back_earlier_lines(spark, store):
    first, other = handmade.CARTS[0], handmade.CARTS[1]
    shorter = {**first, "total": 1.0, "products": first["products"][1:2]}
    broken = {**other, "total_quantity": 2**40}
    streaming.apply_cart_batch(store, handmade.cart_feed(spark, [first]), 0)
    streaming.apply_cart_batch(store, handmade.cart_feed(spark, [shorter, other], load_id=2), 1)
    streaming.apply_cart_batch(store, handmade.cart_feed(spark, [broken], load_id=2, first_seq=2), 2)
    once = Warehouse(spark, session.new_storage_root(spark, "once"))
    ingest.ingest_carts(once, handmade.cart_feed(spark, [first]))
    for table in (ingest.CARTS, ingest.CART_ITEMS):
        assert _rows(store.read(table)) == _rows(once.read(table))


def test_an_envelope_with_a_record_too_many_is_taken_back(spark, store):
    ada, bo, cy, di = handmade.USERS
    streaming.apply_manifest_batch(store, handmade.manifests(spark, [(1, 1, handmade.LOAD_TIME, 2), (2, 2, handmade.one_day_later(), 2)]), 0)
    streaming.apply_user_batch(store, handmade.user_feed(spark, [ada, bo], 1), 0)
    streaming.apply_user_batch(store, handmade.user_feed(spark, [{**ada, "email": "new@example.com"}], 2), 1)
    streaming.apply_user_batch(store, handmade.user_feed(spark, [cy], 2), 2)
    emails = lambda: sorted(r["email"] for r in store.read(ingest.USERS).collect())
    assert emails() == ["new@example.com", "u2@example.com", "u3@example.com"]
    streaming.apply_user_batch(store, handmade.user_feed(spark, [di], 2), 3)
    assert emails() == ["u1@example.com", "u2@example.com"]
