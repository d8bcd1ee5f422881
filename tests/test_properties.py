"""Properties: the upsert against a brute-force merge, order and partitioning
independence, idempotence, and sums that must carry through the models."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import folder
from retail_marts.operators.upsert import latest_per_key, upsert
from retail_marts.plans import build, ingest
from retail_marts.sources.audit import AuditLog
from retail_marts.sources.feeds import Feeds

records = st.lists(
    st.tuples(st.integers(0, 5), st.integers(0, 3), st.integers(0, 4), st.text(max_size=2)),
    min_size=0, max_size=30,
)


def brute_force_latest(rows):
    best = {}
    for key, rank, first, value in rows:
        current = best.get(key)
        if current is None or (rank, value) > (current[0], current[2]):
            best[key] = (rank, first, value, current[3] if current else first)
        best[key] = (*best[key][:3], min(best[key][3], first))
    return {k: (v[0], v[2], v[3]) for k, v in best.items()}


@settings(max_examples=15, deadline=None)
@given(records)
def test_latest_per_key_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "k int, r int, f int, v string").select(
        "k", F.struct("r", "v").alias("_rank"), "f", F.col("f").alias("first_f"))
    out = latest_per_key(df, ["k"], keep_first={"first_f": "f"})
    got = {r["k"]: (r["_rank"]["r"], r["_rank"]["v"], r["first_f"]) for r in out.collect()}
    assert got == brute_force_latest(rows)


def test_upsert_is_idempotent_and_order_free(spark):
    rows = [(k, r, f"v{k}{r}") for k in range(20) for r in range(4)]
    random.Random(7).shuffle(rows)
    df = spark.createDataFrame(rows, "k int, r int, v string").withColumn("_rank", F.struct("r", "v"))
    thirds = [df.where(F.col("k") % 3 == i) for i in range(3)]
    all_at_once = latest_per_key(df, ["k"])
    stepwise = None
    for part in reversed(thirds):
        stepwise = upsert(stepwise, part, ["k"])
    again = upsert(all_at_once, df, ["k"])
    expect = sorted(map(tuple, all_at_once.collect()))
    assert sorted(map(tuple, stepwise.collect())) == expect
    assert sorted(map(tuple, again.collect())) == expect


def _snapshot(raw):
    return {name: sorted(map(tuple, getattr(raw, name).drop("ingested_at").collect()), key=repr)
            for name in ("products", "carts", "cart_items", "users")}


def test_loads_one_at_a_time_equal_one_pass(spark, store):
    from retail_marts import session
    from retail_marts.sources.warehouse import Warehouse

    feeds = Feeds.from_folder(spark, folder("sf0.001"))
    ingest.ingest_all(store, feeds, AuditLog(store))
    one_pass = _snapshot(ingest.RawTables.from_warehouse(store))

    stepwise = Warehouse(spark, session.new_storage_root(spark, "stepwise"))
    loads = [r[0] for r in feeds.products.select("load_id").distinct().orderBy("load_id").collect()]
    for load in loads:
        ingest.ingest_products(stepwise, feeds.products.where(F.col("load_id") == load))
        ingest.ingest_carts(stepwise, feeds.carts.where(F.col("load_id") == load))
    ingest.ingest_users(stepwise, feeds.users, feeds.manifests)
    got = _snapshot(ingest.RawTables.from_warehouse(stepwise))
    assert got == one_pass

    # Applying every feed again changes nothing.
    ingest.ingest_all(store, feeds, AuditLog(store))
    assert _snapshot(ingest.RawTables.from_warehouse(store)) == one_pass


def test_results_do_not_depend_on_partitioning(spark, store):
    from retail_marts import session
    from retail_marts.sources.warehouse import Warehouse

    feeds = Feeds.from_folder(spark, folder("sf0.001"))
    ingest.ingest_all(store, feeds, None)
    reshuffled = Feeds(
        products=feeds.products.repartition(5, "seq"), carts=feeds.carts.repartition(3),
        users=feeds.users.repartition(7, "id"), manifests=feeds.manifests.repartition(2),
    )
    other = Warehouse(spark, session.new_storage_root(spark, "reshuffled"))
    ingest.ingest_all(other, reshuffled, None)
    a = ingest.RawTables.from_warehouse(store)
    b = ingest.RawTables.from_warehouse(other)
    assert _snapshot(a) == _snapshot(b)


def test_sales_fact_keeps_every_line_and_every_cent(spark):
    from retail_marts import jobs

    models = jobs._models(spark, folder("sf0.01"))
    raw = jobs._raw(spark, folder("sf0.01"))
    sums = ["quantity", "total", "discounted_total"]
    line_sums = raw.cart_items.agg(F.count(F.lit(1)), *[F.sum(c) for c in sums]).first()
    fact = models["fct_sales"].agg(
        F.count(F.lit(1)), F.sum("quantity"), F.sum("item_total"), F.sum("discounted_total")).first()
    assert tuple(line_sums) == tuple(fact)
    cats = models["mart_category_performance"].agg(
        F.sum("number_of_cart_lines"), F.sum("total_quantity_sold"), F.sum("gross_revenue"),
        F.sum("discounted_revenue")).first()
    assert tuple(cats) == tuple(fact)
    assert build.layer_row_counts(raw, models).where("table_name = 'fct_sales'").first()["rows"] == fact[0]
