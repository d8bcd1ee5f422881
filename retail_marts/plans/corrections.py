"""Correct what loads did to the raw tables: single carts, stale cart lines, or a whole load.

Every stored row carries the rank of the record it came from, which names the load. So the rows
that a correction concerns are found in the tables themselves, and only the buckets that hold
them are written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts import schemas
from retail_marts.operators import checks
from retail_marts.operators.upsert import FIRST, RANK, latest_per_key
from retail_marts.plans import ingest
from retail_marts.plans.build import publish_marts
from retail_marts.plans.incremental import FACT, fact_rows
from retail_marts.plans.ingest import CART_ITEMS, CARTS, PRODUCTS, USERS, RawTables
from retail_marts.sources.audit import AuditLog
from retail_marts.sources.feeds import Feeds
from retail_marts.sources.warehouse import Warehouse

STALE_LINES = "removed_cart_lines"
LINE_KEY = ["cart_id", "line_number"]
# Up to this many ids, about 200 MB, go to every executor. More are shuffled with the rows looked up by them.
LOOKUP_IDS = 4_000_000


def _looked_up(ids: DataFrame) -> DataFrame:
    """Distinct ``ids`` as they select rows of a much larger table, whose shuffle is spared when they are few enough."""
    ids = ids.distinct()
    return F.broadcast(ids) if ids.count() <= LOOKUP_IDS else ids


def remove_stale_lines(wh: Warehouse) -> DataFrame:
    """Delete the lines that a cart's newest record no longer has, rebuild the models and return these lines.

    Loads never delete, so a cart sent again with fewer lines keeps its old last ones. A line is
    stale when it comes from another record than its cart's header. The lines of the last removal
    stay in a table of their own. Loading the same feeds again brings stale lines back.
    """
    headers = wh.read(CARTS).select("cart_id", F.col(RANK).alias("header_rank"))
    stale = wh.read(CART_ITEMS).join(headers, "cart_id").where(F.col(RANK) != F.col("header_rank"))
    wh.replace(STALE_LINES, stale.select(*LINE_KEY, "product_id", "quantity", "total", "discounted_total", "ingested_at"))
    removed = wh.read(STALE_LINES)
    wh.commit(wh.stage_merge(
        CART_ITEMS, removed.select(*LINE_KEY), ["cart_id"], lambda old, gone: old.join(gone, LINE_KEY, "left_anti")), note="remove stale lines")
    publish_marts(wh, RawTables.from_warehouse(wh))
    return removed


def _without(
    wh: Warehouse, table: str, keys: list[str], lost: Column, feed: DataFrame, rows: Callable[[DataFrame], DataFrame], **kept_first,
) -> dict:
    """Stage ``table`` with its ``lost`` rows made anew by ``rows`` from the records of ``feed``; keys without any are gone."""
    gone = wh.read(table).where(lost).select(*keys)
    again = rows(feed.join(_looked_up(gone.select(F.col(keys[0]).alias("id"))), "id", "left_semi"))
    if len(keys) > 1:
        again = again.join(gone, keys, "left_semi")
    again = latest_per_key(again, keys, **kept_first)
    return wh.stage_merge(
        table, again, keys[:1], lambda old, new: old.where(~F.coalesce(lost, F.lit(False))).unionByName(new), touched=gone)


def withdraw_load(wh: Warehouse, feeds: Feeds, load_id: int) -> DataFrame:
    """Make the raw tables what ``feeds`` give without load ``load_id``, and return the rebuilt sales fact.

    Only keys whose stored row, or first-seen time, came from the load are looked up again among
    the other accepted loads. All four tables change in one commit. Snapshots of the newest load
    stay as they are. Withdrawing again changes nothing; loading the feeds again brings the load back.
    """
    others = F.col("load_id") != load_id
    from_load = F.col(f"{RANK}.unit") == load_id

    def accepted(feed, rules):
        feed = feed.where(others)
        return ingest.accepted_only(feed, "load_id", ingest.load_summary(feed, "load_id", rules))

    products = accepted(feeds.products, checks.product_rules())
    carts = accepted(feeds.carts, checks.cart_rules())
    users = feeds.users.drop("password")
    envelopes = ingest.envelope_decisions(users, feeds.manifests).where(F.col("error_message").isNull())
    envelopes = envelopes.join(feeds.manifests.where(others), "envelope_id", "left_semi").select("envelope_id", "extracted_at")
    # A load has few snapshots.
    withdrawn = [r["envelope_id"] for r in feeds.manifests.where(~others).select("envelope_id").collect()]
    wh.commit({
        **_without(wh, PRODUCTS, ["product_id"], from_load | (F.col(f"{FIRST}.load_id") == load_id),
                   products, ingest.product_rows, keep_first={"ingested_at": FIRST}),
        **_without(wh, CARTS, ["cart_id"], from_load, carts, ingest.cart_rows),
        **_without(wh, CART_ITEMS, LINE_KEY, from_load, carts, ingest.cart_line_rows),
        **_without(wh, USERS, ["user_id"], F.col(f"{RANK}.seq").isin(withdrawn), users, lambda sent: ingest.user_rows(sent, envelopes)),
    }, note=f"withdraw load {load_id}")
    return publish_marts(wh, RawTables.from_warehouse(wh))["fct_sales"]


def keep_sales_in_buckets(wh: Warehouse) -> None:
    """Store the sales fact in buckets by cart, as the raw carts are, so that corrections write little of it.

    A full build stores it as one piece again. Does nothing when it lies in buckets.
    """
    if "buckets" not in wh.tables()[FACT]:
        carts = wh.read(FACT).select("cart_id")
        wh.commit(wh.stage_merge(FACT, carts, ["cart_id"], lambda old, _: old.repartition("cart_id")), note="sales in buckets")


def correct_carts(wh: Warehouse, correction: DataFrame) -> DataFrame:
    """Load ``correction``, cart records of a new load, and update their lines in the sales fact.

    Returns for the raw carts, their lines and the sales fact: their rows, those that now differ, and
    all rows in the files written. Only buckets that hold a corrected cart are written; where the
    fact isn't in buckets (see ``keep_sales_in_buckets``), all of it is. A correction that breaks a
    raw-table rule is logged as failed and changes nothing.
    """
    tables = {CARTS: schemas.RAW_CARTS, CART_ITEMS: schemas.RAW_CART_ITEMS, FACT: wh.read(FACT).columns}
    before = {name: (wh.path(name), wh.read(name)) for name in tables}
    carts = _looked_up(correction.select(F.col("id").alias("cart_id")))
    ingest.ingest_carts(wh, correction, AuditLog(wh))
    if wh.path(CARTS) != before[CARTS][0]:
        raw = RawTables.from_warehouse(wh)
        corrected = RawTables(
            raw.products, raw.carts.join(carts, "cart_id", "left_semi"), raw.cart_items.join(carts, "cart_id", "left_semi"), raw.users)
        wh.commit(wh.stage_merge(
            FACT, fact_rows(corrected), ["cart_id"],
            lambda old, new: old.join(carts, "cart_id", "left_anti").unionByName(new), touched=carts), note="correct carts")
    report = []
    for name, columns in tables.items():
        path, old = before[name]
        changed = written = 0
        if wh.path(name) != path:
            new, old = (df.select(*columns).join(carts, "cart_id", "left_semi") for df in (wh.read(name), old))
            changed, written = new.exceptAll(old).count(), wh.last_written(name).count()
        report.append((name.split("/")[-1], wh.read(name).count(), changed, written))
    return wh.spark.createDataFrame(report, "table_name string, rows long, changed_rows long, rewritten_rows long")
