"""Passwords, late and failing loads, and restarts of the incremental marts."""

import os
import subprocess
import sys

import pytest

import handmade
from retail_marts.plans import build, ingest
from retail_marts.sources.audit import AuditLog

# A made-up password: the load must leave no trace of it on disk.
SECRET = "made-up-secret-7Q"
USER_LOAD = f"""
import sys
import handmade
from pyspark.sql import SparkSession
from retail_marts import session
from retail_marts.plans import ingest
from retail_marts.sources.warehouse import Warehouse

spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.local.dir", sys.argv[1]).config(
    "spark.checkpoint.dir", sys.argv[1] + "/checkpoints").config("spark.shuffle.compress", "false").config("spark.sql.shuffle.partitions", "2").getOrCreate()
session.configure(spark)
users = [{{**u, "password": "{SECRET}"}} for u in handmade.USERS]
wh = Warehouse(spark, session.new_storage_root(spark, "secrets"))
ingest.ingest_users(wh, handmade.user_feed(spark, users), handmade.manifests(spark, [(1, 1, handmade.LOAD_TIME, len(users))]))
found = []
import os
for folder, _, names in os.walk(sys.argv[1]):
    for name in names:
        with open(os.path.join(folder, name), "rb") as file:
            data = file.read()
        found += [name] if b"{SECRET}" in data else []
print("LOADED", wh.read(ingest.USERS).count(), "LEAKS", found)
"""


def test_user_load_leaves_no_password_on_disk(tmp_path):
    paths = [os.path.dirname(__file__), os.path.dirname(os.path.dirname(ingest.__file__)) + "/..", os.environ.get("PYTHONPATH", "")]
    done = subprocess.run([sys.executable, "-c", USER_LOAD, str(tmp_path)], capture_output=True, text=True, timeout=300, env=os.environ | {"PYTHONPATH": os.pathsep.join(paths)})
    assert f"LOADED {len(handmade.USERS)} LEAKS []" in done.stdout, done.stdout + done.stderr[-2000:]


def test_an_older_load_does_not_replace_a_newer_snapshot(spark, store):
    newer = [{**handmade.PRODUCTS[0], "title": "Newer"}]
    ingest.ingest_products(store, handmade.product_feed(spark, newer, load_id=2))
    ingest.ingest_products(store, handmade.product_feed(spark, handmade.PRODUCTS, load_id=1))
    assert [r["title"] for r in store.read(ingest.PRODUCT_SNAPSHOT).collect()] == ["Newer"]


def test_a_load_that_raises_is_logged_as_failed(spark, store):
    audit = AuditLog(store)
    with pytest.raises(Exception, match="seq"):
        ingest.ingest_carts(store, handmade.feeds(spark).carts.drop("seq"), audit)
    rows = audit.read().collect()
    assert {(r["target_table"], r["status"], r["rows_loaded"]) for r in rows} == {("raw.raw_carts", "FAILED", 0), ("raw.raw_cart_items", "FAILED", 0)}
    assert all(r["error_message"] for r in rows)


def test_a_birth_date_with_a_line_break_is_no_date(spark, store):
    users = [{**handmade.USERS[0], "birth_date": "1996-5-30\n"}]
    audit = AuditLog(store)
    ingest.ingest_users(store, handmade.user_feed(spark, users), handmade.manifests(spark, [(1, 1, handmade.LOAD_TIME, 1)]), audit)
    assert [r["status"] for r in audit.read().collect()] == ["FAILED"]


def test_row_counts_are_those_of_the_models(spark, store):
    raw = ingest.ingest_all(store, handmade.feeds(spark))
    models = build.publish_marts(store, raw)
    stale = {name: models[name].limit(0) if name == "fct_sales" else models[name] for name in models}
    counts = {r["model"]: r["rows"] for r in build.model_row_counts(stale).collect()}
    assert counts["fct_sales"] == 0 < counts["int_cart_items_enriched"]
