"""Erase customers' personal data from a store, while their sales keep counting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.plans import api_refresh, customers, ingest, recovery
from retail_marts.plans.build import MARTS, mart_table, publish_marts
from retail_marts.plans.ingest import CARTS, USERS, RawTables
from retail_marts.plans.published import PUBLISHED, VIEWS, publish_names
from retail_marts.sources.warehouse import Warehouse

# Tables that describe customers lose rows; those that only name them keep all rows.
_DESCRIBING = [USERS, "dim_users", "mart_customer_performance"]
_NAMING = [CARTS, "fct_sales"]


def _read(wh: Warehouse, name: str) -> DataFrame:
    return wh.read(mart_table(name) if name in MARTS else name)


def _holding(wh: Warehouse, name: str, named: Column) -> DataFrame | None:
    """Stored table ``name`` if any of its rows fulfil ``named``."""
    table = wh.read(name)
    return None if table is None or table.where(named).isEmpty() else table


def _erase_snapshots(wh: Warehouse, user_ids: list[int]) -> dict:
    staged = {}
    described, buyer = F.col("id").isin(user_ids), F.col("user_id").isin(user_ids)
    records = _holding(wh, ingest.USER_SNAPSHOT, described)
    if records is not None:
        left = records.where(~F.coalesce(described, F.lit(False)))
        manifest = wh.read(ingest.USER_SNAPSHOT_MANIFEST).withColumn("total_users", F.lit(left.count()))
        staged |= wh.stage(ingest.USER_SNAPSHOT, left, "json") | wh.stage(ingest.USER_SNAPSHOT_MANIFEST, manifest, "json")
    carts = _holding(wh, ingest.CART_SNAPSHOT, buyer)
    if carts is not None:
        staged |= wh.stage(ingest.CART_SNAPSHOT, carts.withColumn("user_id", F.when(~buyer, F.col("user_id"))), "json")
    return staged


def _erase_side_tables(wh: Warehouse, user_ids: list[int]) -> dict:
    """Stage what other jobs keep: measures per customer, records set aside, and fetched pages, which are all dropped."""
    buyer = F.get_json_object("record", "$.user_id").cast("long")
    set_aside = F.when(F.col("feed") == "user_feed", F.col("record_id")).when(F.col("feed") == "cart_feed", buyer)
    staged = {}
    for name, named in ((customers.MEASURES, F.col("user_id").isin(user_ids)), (recovery.SET_ASIDE, set_aside.isin(user_ids)),
                        (api_refresh.PAGES, F.lit(True)), (api_refresh.CART_RECORDS, F.lit(True))):
        table = _holding(wh, name, named)
        if table is not None:
            staged |= wh.stage(name, table.where(~F.coalesce(named, F.lit(False))))
    return staged


def forget_customers(wh: Warehouse, user_ids: list[int]) -> DataFrame:
    """Delete the customers ``user_ids``, clear their ids from their carts, and rebuild all models.

    Returns one row per stored table: its rows, those removed because they described the customers,
    and those kept that no longer name them. Only buckets that hold them are written. Snapshots and
    side tables change in the same commit, and superseded files are deleted afterwards, as far as
    this process wrote them (see ``Warehouse.purge``); files of earlier processes, and the landing
    folders of streamed loads, are for the store's owner to delete. A second run changes nothing.
    Loading feeds that still hold the customers brings them back.
    """
    named = F.col("user_id").isin(user_ids)
    found = {name: _read(wh, name).where(named).count() for name in _DESCRIBING + _NAMING}
    without_id = F.regexp_replace("raw_json", '"user_id":-?[0-9]+', '"user_id":null')  # quotes inside texts are escaped
    cleared = {"raw_json": F.when(named, without_id).otherwise(F.col("raw_json")), "user_id": F.when(~named, F.col("user_id"))}
    wh.commit({
        **wh.stage_merge(USERS, wh.read(USERS).where(named).select("user_id"), ["user_id"], lambda old, _: old.where(~named)),
        **wh.stage_merge(CARTS, wh.read(CARTS).where(named).select("cart_id"), ["cart_id"], lambda old, _: old.withColumns(cleared)),
        **_erase_snapshots(wh, user_ids), **_erase_side_tables(wh, user_ids)}, note="forget customers")
    publish_marts(wh, RawTables.from_warehouse(wh))
    publish_names(wh)
    wh.purge()
    counts = [
        (layer, name, _read(wh, name).count(), found[name] if name in _DESCRIBING else 0, found[name] if name in _NAMING else 0)
        for name, layer in PUBLISHED.items() if name not in VIEWS]
    return wh.spark.createDataFrame(counts, "layer string, table_name string, rows long, removed long, changed long")
