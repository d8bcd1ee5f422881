"""What a load moves and sorts, and that its rows don't depend on it."""

import re

import handmade
import pytest

from retail_marts import schemas
from retail_marts.operators import checks
from retail_marts.operators.upsert import RANK, ROWS_PER_TASK, latest_per_key, tasks_for
from retail_marts.plans import build, corrections, ingest, published
from retail_marts.plans.cube import sales_cube


def _rows(df):
    return sorted(map(repr, df.select(*sorted(df.columns)).collect()))


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _carts(spark):
    """Carts sent again with fewer lines, with more, without any, and twice in one load."""
    cart = next(c for c in handmade.CARTS if c.get("products"))
    line = cart["products"][0]
    sent = [(1, 3), (2, 1), (3, 2), (4, 0)]
    feeds = [handmade.cart_feed(spark, [{**cart, "products": [{**line, "quantity": load * 10 + n} for n in range(lines)]}], load_id=load)
             for load, lines in sent]
    first, *others = [*feeds, feeds[1], handmade.feeds(spark).carts.where("id IS NOT NULL")]
    for other in others:
        first = first.unionByName(other)
    return first


@pytest.mark.parametrize("tasks", [1, 4])
def test_newest_rows_are_the_same_from_whole_records(spark, tasks):
    carts = _carts(spark)
    assert _rows(ingest.cart_rows(carts, tasks)) == _rows(latest_per_key(ingest.cart_rows(carts), ["cart_id"]))
    lines = latest_per_key(ingest.cart_line_rows(carts), ["cart_id", "line_number"])
    assert _rows(ingest.cart_line_rows(carts, tasks)) == _rows(lines)


def test_records_are_not_sorted_before_the_shuffle(spark):
    carts = _carts(spark)
    for rows in (ingest.cart_rows(carts, 4), ingest.cart_line_rows(carts, 4)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "Sort" not in plan[plan.index("Exchange"):]


def test_headers_and_lines_come_from_one_shuffle(spark):
    carts = _carts(spark)
    both = ingest.cart_and_line_rows(carts, 4)
    assert _plan(both).count("hashpartitioning(") == 1
    for table, columns, rows in ((ingest.CARTS, schemas.RAW_CARTS, ingest.cart_rows), (ingest.CART_ITEMS, schemas.RAW_CART_ITEMS, ingest.cart_line_rows)):
        assert _rows(both.where(both["table"] == table).select(*columns, RANK)) == _rows(rows(carts, 4))


def test_a_merge_shuffles_records_only_with_the_stored_rows(spark, store, monkeypatch):
    carts, batches, stage = handmade.feeds(spark).carts, [], store.stage_merge
    ingest.ingest_carts(store, carts)
    before = [_rows(store.read(name)) for name in (ingest.CARTS, ingest.CART_ITEMS)]
    monkeypatch.setattr(store, "stage_merge", lambda name, batch, *args, **options: batches.append(batch) or stage(name, batch, *args, **options))
    ingest.ingest_carts(store, carts)
    assert len(batches) == 2 and not any(re.search(r"hashpartitioning\((cart_)?id#", _plan(batch)) for batch in batches)
    assert before == [_rows(store.read(name)) for name in (ingest.CARTS, ingest.CART_ITEMS)]


@pytest.fixture
def raw(spark):
    """Raw tables of made-up records, which Spark doesn't broadcast by itself."""
    feeds = handmade.feeds(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield ingest.RawTables(
        ingest.product_rows(feeds.products), ingest.cart_rows(feeds.carts), ingest.cart_line_rows(feeds.carts),
        ingest.user_rows(feeds.users, feeds.manifests.select("envelope_id", "extracted_at")))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_lines_are_shuffled_by_product_only_for_a_large_catalogue(raw, monkeypatch):
    small = build.views(raw)["int_cart_items_enriched"]
    monkeypatch.setattr(build, "LOOKUP_PRODUCTS", 0)
    large = build.views(raw)["int_cart_items_enriched"]
    assert "hashpartitioning(product_id" not in _plan(small) and "hashpartitioning(product_id" in _plan(large)
    assert _rows(small) == _rows(large)


def test_the_cube_does_not_shuffle_the_rows_it_repeats(raw):
    shuffles = re.findall(r"hashpartitioning\(([^)]*)\)", _plan(sales_cube(build.all_models(raw)["fct_sales"])))
    assert shuffles and not any("by_month" in keys and "kind" in keys for keys in shuffles)


def test_a_feed_is_not_shuffled_by_load(spark):
    carts = _carts(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        accepted = ingest.accepted_only(carts, "load_id", ingest.load_summary(carts, "load_id", checks.cart_rules()))
        assert "SortMergeJoin" not in accepted._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_tasks_grow_with_the_rows_and_fit_the_buckets():
    assert [tasks_for(n * ROWS_PER_TASK, 16) for n in (0, 1, 3, 16, 17, 100)] == [1, 1, 4, 16, 32, 112]


def test_customers_are_not_shuffled_by_envelope(spark):
    feeds = handmade.feeds(spark)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = ingest.user_rows(feeds.users, feeds.manifests.select("envelope_id", "extracted_at"))
        assert "hashpartitioning(envelope_id" not in _plan(rows)
        assert rows.count() == len(handmade.USERS)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.fixture
def large_tables(spark):
    """Tables as Spark joins them when none looks small enough to be sent to every executor."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def _merged_plans(store, monkeypatch):
    """The plans of the batches that later merges of ``store`` get, by table."""
    plans, stage = {}, store.stage_merge
    monkeypatch.setattr(store, "stage_merge", lambda name, batch, *a, **k: plans.update({name: _plan(batch)}) or stage(name, batch, *a, **k))
    return plans


def test_a_withdrawal_does_not_shuffle_the_feeds(spark, store, monkeypatch, large_tables):
    feeds = handmade.feeds(spark)
    ingest.ingest_all(store, feeds)
    plans = _merged_plans(store, monkeypatch)
    corrections.withdraw_load(store, feeds, 1)
    assert not re.search("SortMergeJoin.*LeftSemi", plans[ingest.CARTS] + plans[ingest.PRODUCTS])


def test_a_correction_does_not_shuffle_all_lines(spark, store, monkeypatch, large_tables):
    raw = ingest.ingest_all(store, handmade.feeds(spark))
    build.publish_marts(store, raw, sales_in_buckets=True)
    plans = _merged_plans(store, monkeypatch)
    corrections.keep_sales_in_buckets(store)
    assert not plans
    corrections.correct_carts(store, handmade.cart_feed(spark, [{**handmade.CARTS[0], "total": 1.0}], 2, handmade.one_day_later()))
    assert not re.search("SortMergeJoin.*LeftSemi", plans[build.mart_table("fct_sales")])


def test_published_lines_are_shuffled_by_cart_only(spark, store, large_tables):
    build.publish_marts(store, ingest.ingest_all(store, handmade.feeds(spark)))
    published.publish_names(store)
    assert "hashpartitioning(product_id" not in _plan(spark.table("intermediate.int_cart_items_enriched"))
