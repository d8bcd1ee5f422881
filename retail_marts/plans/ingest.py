"""Load landed feeds into the keyed raw tables.

A load (a product or cart ``load_id``, a customer snapshot envelope) is accepted
or rejected whole: one record that breaks a raw-table rule rejects its load, and
a rejected load changes nothing. Records of accepted loads are ranked, and per
key the highest-ranked record is stored (see ``operators.upsert``). Because the
merge only keeps the highest rank, applying loads one at a time in order and
applying all of them in one job give the same table, so a refresh ingests every
pending load in one pass: two scans of the feed (rules, then records) and one
shuffle on the key.

Each job stages the new table versions and its JSON snapshot, commits them in
one step, then appends audit rows. Of a raw table only the buckets that hold keys
of the load are written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retail_marts import schemas
from retail_marts.operators import checks
from retail_marts.operators.flatten import (
    CART_DOC_FIELDS, PRODUCT_DOC_FIELDS, USER_DOC_FIELDS, explode_cart_items, explode_lines,
    record_rank, typed_carts, typed_line, typed_products, typed_users,
)
from retail_marts.operators.upsert import FIRST, RANK, latest_per_key, tasks_for, upsert
from retail_marts.sources.audit import AuditLog, attempts, utc_now
from retail_marts.sources.feeds import Feeds
from retail_marts.sources.snapshots import write_envelope, write_snapshot
from retail_marts.sources.warehouse import BUCKETS, Warehouse

PRODUCTS, CARTS, CART_ITEMS, USERS = "raw_products", "raw_carts", "raw_cart_items", "raw_users"
PRODUCT_SNAPSHOT = "snapshots/products"
CART_SNAPSHOT, CART_LINE_SNAPSHOT = "snapshots/carts", "snapshots/cart_items"
USER_SNAPSHOT, USER_SNAPSHOT_MANIFEST = "snapshots/users", "snapshots/users_manifest"


# -- record shapes -------------------------------------------------------------

# With ``tasks``, these give one row per key, that of the newest record. Records are shuffled as
# they were sent, and their stored documents are made afterwards.

def product_rows(feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw product rows with the rank of their record and of their first sighting."""
    ranked = feed.withColumns({
        RANK: record_rank(F.col("load_id"), F.col("seq"), F.col("fetched_at"), PRODUCT_DOC_FIELDS),
        FIRST: F.struct("load_id", "seq", "fetched_at"), "ingested_at": F.col("fetched_at")})
    if tasks:
        ranked = latest_per_key(ranked, ["id"], keep_first={"ingested_at": FIRST}, tasks=tasks)
    return typed_products(ranked, keep=("ingested_at", RANK, FIRST)).select(*schemas.RAW_PRODUCTS, RANK, FIRST)


def _cart_rank(feed: DataFrame) -> DataFrame:
    return feed.withColumn(
        RANK, record_rank(F.col("load_id"), F.col("seq"), F.col("fetched_at"), CART_DOC_FIELDS))


def cart_rows(feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw cart header rows with the rank of their record."""
    ranked = _cart_rank(feed)
    if tasks:
        ranked = latest_per_key(ranked, ["id"], tasks=tasks)
    t = typed_carts(ranked, keep=(RANK,))
    return t.withColumn("ingested_at", F.col("fetched_at")).select(*schemas.RAW_CARTS, RANK)


def cart_line_rows(feed: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw cart line rows, each with the rank of the cart record it came from.

    The rank is the one ``cart_rows`` gives the record's header, computed from
    the same columns, so headers and lines always come from the same record.
    """
    carts = _cart_rank(feed).select(
        F.col("id").alias("cart_id"), F.col("fetched_at").alias("ingested_at"), RANK, "products")
    if not tasks:
        return explode_lines(carts, ["cart_id", "ingested_at", RANK]).select(*schemas.RAW_CART_ITEMS, RANK)
    # A record gives the lines beyond the end of every newer record of its cart. Typed lines take less room in the shuffle.
    lines = F.transform(F.coalesce("products", F.array()), lambda line: F.struct(*typed_line(line)))
    carts = carts.select("cart_id", "ingested_at", RANK, lines.alias("lines")).repartition(tasks, "cart_id")
    newer = Window.partitionBy("cart_id").orderBy(F.desc(RANK)).rowsBetween(Window.unboundedPreceding, -1)
    carts = carts.withColumn("replaced", F.coalesce(F.max(F.size("lines")).over(newer), F.lit(0)))
    placed = carts.select("*", F.posexplode("lines").alias("place", "line")).where(F.col("place") >= F.col("replaced"))
    return placed.select("cart_id", "ingested_at", RANK, (F.col("place") + 1).cast("int").alias("line_number"), "line.*").select(
        *schemas.RAW_CART_ITEMS, RANK)


def cart_and_line_rows(feed: DataFrame, tasks: int) -> DataFrame:
    """What ``cart_rows`` and ``cart_line_rows`` give, from one shuffle of the records; ``table`` tells them apart."""
    records = _cart_rank(feed).repartition(tasks, "id")
    newest_first = Window.partitionBy("id").orderBy(F.desc(RANK))
    n_lines = F.size(F.coalesce("products", F.array()))
    records = records.withColumns({
        "replaced": F.coalesce(F.max(n_lines).over(newest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
        "position": F.row_number().over(newest_first)})
    typed = typed_carts(records, keep=(RANK, "replaced", "position"))
    lines = F.transform(F.coalesce("products", F.array()), lambda line, place: F.struct(
        F.lit(CART_ITEMS).alias("table"), (place + 1).cast("int").alias("line_number"), *typed_line(line)))
    new_lines = F.filter(lines, lambda line: line["line_number"] > F.col("replaced"))
    line_fields = typed.select(F.element_at(lines, 1).alias("line")).schema["line"].dataType.fields
    header = {"user_id": F.col("user_id"), "total_products": F.col("total_products"), "total_quantity": F.col("total_quantity"), "raw_json": F.col("raw_json")}
    shared = {"table": F.lit(CARTS), "total": F.col("total"), "discounted_total": F.col("discounted_total")}
    no_line = [shared.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in line_fields]
    kinds = typed.select(*header).schema
    as_header = F.array(F.struct(*no_line, *[value.alias(name) for name, value in header.items()]))
    as_lines = F.transform(new_lines, lambda line: F.struct(
        *[line[f.name].alias(f.name) for f in line_fields], *[F.lit(None).cast(kinds[name].dataType).alias(name) for name in header]))
    entries = F.when(F.col("position") == 1, F.concat(as_header, as_lines)).otherwise(as_lines)
    return typed.select("cart_id", F.col("fetched_at").alias("ingested_at"), RANK, F.inline(entries))


def user_rows(feed: DataFrame, envelopes: DataFrame, tasks: int | None = None) -> DataFrame:
    """Raw user rows; ``envelopes`` gives each accepted envelope's ``extracted_at``.

    It has a row per envelope, so the records themselves are not shuffled by envelope, of which few hold most of them.
    """
    joined = feed.join(F.broadcast(envelopes), "envelope_id")
    ranked = joined.withColumn(
        RANK, record_rank(F.col("extracted_at"), F.col("envelope_id"), F.col("seq"), USER_DOC_FIELDS))
    if tasks:
        ranked = latest_per_key(ranked, ["id"], tasks=tasks)
    t = typed_users(ranked, keep=("extracted_at", RANK))
    return t.select(
        *[c for c in schemas.RAW_USERS if c != "ingested_at"],
        F.col("extracted_at").alias("ingested_at"),
        RANK,
    )


# -- load decisions --------------------------------------------------------------

def _rejection_message(violating: Column, rules: Column) -> Column:
    return F.when(violating > 0, F.concat(
        F.lit("rejected: "), violating.cast("string"), F.lit(" records break raw-table rules ("),
        F.array_join(F.array_sort(F.array_distinct(F.flatten(rules))), ", "), F.lit(")")))


def load_summary(feed: DataFrame, unit: str, rules: Column, extra=()) -> DataFrame:
    """Per load unit, in one pass: received rows, extra counts, and the rejection message.

    ``error_message`` is NULL for an accepted unit. The result has one small row
    per unit, so the loaders keep it for their later passes.
    """
    broken = F.size(rules) > 0
    return feed.groupBy(F.col(unit).alias("load_key")).agg(
        F.count(F.lit(1)).alias("rows"),
        *extra,
        _rejection_message(F.count_if(broken), F.collect_set(F.when(broken, rules))).alias("error_message"),
    )


def accepted_only(feed: DataFrame, unit: str, summary: DataFrame) -> DataFrame:
    """The records of accepted loads. ``summary`` has a row per load, so the feed itself is not shuffled."""
    rejected = summary.where(F.col("error_message").isNotNull()).select(F.col("load_key").alias(unit))
    return feed.join(F.broadcast(rejected), unit, "left_anti")


def latest_accepted(summary: DataFrame) -> tuple[int | None, int]:
    """The largest accepted load key, or None, and the records of accepted loads (read from the kept summary)."""
    return tuple(summary.where(F.col("error_message").isNull()).agg(F.max("load_key"), F.coalesce(F.sum("rows"), F.lit(0))).first())


def _merged(
    wh: Warehouse, table: str, feed: DataFrame, rows: Callable[[int | None], DataFrame], records: int, keys: list[str], **options,
) -> dict:
    """Stage ``table`` with the newest row of each key of ``feed`` merged in.

    ``rows`` makes them in so many tasks, or, given None, the rows of all records: a merge with stored
    rows picks the newest of both in one shuffle.
    """
    count = wh.tables().get(table, {}).get("count", BUCKETS)

    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        return new if old is None else upsert(old, new, keys, tasks=writers(old.count() + records, count), **options)

    return wh.stage_merge(table, rows(None if wh.exists(table) else writers(records, count)), keys[:1], merge, touched=feed.select(F.col("id").alias(keys[0])))


def writers(rows: int, buckets: int) -> int:
    """Tasks that write ``rows``: one per bucket at least, which makes no more files than a single task would."""
    return max(tasks_for(rows, buckets), buckets)


class RawTables:
    """The four raw tables as DataFrames with their stored columns only.

    Built from DataFrames, or from a store, in which case each table is opened
    on first use.
    """

    _TABLES = {"products": (PRODUCTS, schemas.RAW_PRODUCTS), "carts": (CARTS, schemas.RAW_CARTS),
               "cart_items": (CART_ITEMS, schemas.RAW_CART_ITEMS), "users": (USERS, schemas.RAW_USERS)}

    def __init__(self, products=None, carts=None, cart_items=None, users=None, warehouse=None):
        self._frames = {"products": products, "carts": carts, "cart_items": cart_items, "users": users}
        self._warehouse = warehouse
        self._ranked = {}

    @classmethod
    def from_warehouse(cls, wh: Warehouse) -> RawTables:
        missing = [name for name, _ in cls._TABLES.values() if not wh.exists(name)]
        if missing:
            raise LookupError(f"raw tables {missing} have not been loaded in {wh.root}")
        return cls(warehouse=wh)

    def _table(self, field: str) -> DataFrame:
        if self._frames[field] is None:
            self._frames[field] = self.ranked(field).select(*self._TABLES[field][1])
        return self._frames[field]

    def ranked(self, field: str) -> DataFrame:
        """A stored table with the rank of each row's record."""
        if field not in self._ranked:
            self._ranked[field] = self._warehouse.read(self._TABLES[field][0])
        return self._ranked[field]

    products = property(lambda self: self._table("products"))
    carts = property(lambda self: self._table("carts"))
    cart_items = property(lambda self: self._table("cart_items"))
    users = property(lambda self: self._table("users"))


# -- jobs --------------------------------------------------------------------------

def together(jobs: list[Callable]) -> list:
    """Run independent Spark jobs at the same time; return their results in order."""
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        return [run.result() for run in [pool.submit(job) for job in jobs]]


def _staged(writes: list[Callable[[], dict]]) -> dict:
    """The entries of tables that don't depend on each other, staged at the same time."""
    return {name: entry for part in together(writes) for name, entry in part.items()}


@contextmanager
def kept(df: DataFrame):
    """Keep a small per-load result (one row per load unit) for the job's several passes."""
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def errors_logged(audit: AuditLog | None, started, source: str, *tables: str):
    """Log a FAILED attempt for each table when the load raises an error, then raise it again."""
    try:
        yield
    except Exception as exc:
        if audit is not None:
            audit.append_error(source, tables, started, exc)
        raise


def _replaces_snapshot(wh: Warehouse, name: str, latest: int) -> bool:
    """Whether load ``latest`` (a load id, or a time in microseconds) is at least as new as that of the snapshot."""
    stored = wh.read(f"{name}_load")
    return stored is None or stored.first()["latest"] <= latest


def _snapshot_load(wh: Warehouse, name: str, latest: int) -> dict:
    return wh.stage(f"{name}_load", wh.spark.range(1).select(F.lit(latest).cast("long").alias("latest")))


def ingest_products(wh: Warehouse, feed: DataFrame, audit: AuditLog | None = None) -> None:
    """Upsert accepted product loads into ``raw_products``; keep first-seen load time."""
    started = utc_now()
    with errors_logged(audit, started, schemas.PRODUCTS_SOURCE, schemas.RAW_PRODUCTS_TABLE), kept(
            load_summary(feed, "load_id", checks.product_rules())) as summary:
        _apply_products(wh, feed, summary, audit, started)


def _apply_products(wh, feed, summary, audit, started) -> None:
    accepted = accepted_only(feed, "load_id", summary)
    latest, records = latest_accepted(summary)
    writes = []
    if latest is not None or not wh.exists(PRODUCTS):
        writes.append(lambda: _merged(
            wh, PRODUCTS, accepted, lambda tasks: product_rows(accepted, tasks), records, ["product_id"], keep_first={"ingested_at": FIRST}))
    if latest is not None and _replaces_snapshot(wh, PRODUCT_SNAPSHOT, latest):
        snapshot = accepted.where(F.col("load_id") == latest).drop("load_id", "seq", "fetched_at")
        writes += [lambda: _snapshot_load(wh, PRODUCT_SNAPSHOT, latest), lambda: write_snapshot(wh, PRODUCT_SNAPSHOT, snapshot)]
    wh.commit(_staged(writes), note="ingest products")
    if audit is not None:
        audit.append(attempts(summary, schemas.PRODUCTS_SOURCE, schemas.RAW_PRODUCTS_TABLE), started)


def ingest_carts(wh: Warehouse, feed: DataFrame, audit: AuditLog | None = None) -> None:
    """Upsert accepted cart loads into ``raw_carts`` and ``raw_cart_items`` together."""
    started = utc_now()
    n_lines = F.coalesce(F.sum(F.size(F.coalesce("products", F.array()))), F.lit(0)).alias("lines")
    tables = schemas.RAW_CARTS_TABLE, schemas.RAW_CART_ITEMS_TABLE
    with errors_logged(audit, started, schemas.CARTS_SOURCE, *tables), kept(
            load_summary(feed, "load_id", checks.cart_rules(), extra=[n_lines])) as summary:
        _apply_carts(wh, feed, summary, audit, started)


def _apply_carts(wh, feed, summary, audit, started) -> None:
    accepted = accepted_only(feed, "load_id", summary)
    latest, records = latest_accepted(summary)
    writes = []
    if not wh.exists(CARTS) and not wh.exists(CART_ITEMS):
        writes.append(lambda: wh.stage_together(cart_and_line_rows(accepted, writers(records, BUCKETS)), "cart_id", {
            CARTS: [*schemas.RAW_CARTS, RANK], CART_ITEMS: [*schemas.RAW_CART_ITEMS, RANK]}))
    elif latest is not None:
        writes += [
            lambda: _merged(wh, CARTS, accepted, lambda tasks: cart_rows(accepted, tasks), records, ["cart_id"]),
            lambda: _merged(  # a cart's lines share a bucket
                wh, CART_ITEMS, accepted, lambda tasks: cart_line_rows(accepted, tasks), records, ["cart_id", "line_number"], dealt_by=["cart_id"])]
    if latest is not None and _replaces_snapshot(wh, CART_SNAPSHOT, latest):
        newest = accepted.where(F.col("load_id") == latest)
        writes += [
            lambda: _snapshot_load(wh, CART_SNAPSHOT, latest),
            lambda: write_snapshot(wh, CART_SNAPSHOT, newest.drop("load_id", "seq", "fetched_at")),
            lambda: write_snapshot(wh, CART_LINE_SNAPSHOT, explode_cart_items(newest).drop("load_id", "seq"))]
    # Headers and lines become visible in the same commit.
    wh.commit(_staged(writes), note="ingest carts")
    if audit is not None:
        audit.append(
            attempts(summary, schemas.CARTS_SOURCE, schemas.RAW_CARTS_TABLE)
            .unionByName(attempts(summary, schemas.CARTS_SOURCE, schemas.RAW_CART_ITEMS_TABLE, "lines")),
            started,
        )


def count_message(declared: Column, held: Column) -> Column:
    """Why an envelope's count check fails: it must hold records, and as many as it declares. NULL when it passes."""
    passed = (held > 0) & F.coalesce(declared == held, F.lit(False))
    return F.when(~passed, F.concat(
        F.lit("rejected: envelope declares "), F.coalesce(declared.cast("string"), F.lit("no count")),
        F.lit(" records and holds "), held.cast("string")))


def envelope_decisions(users: DataFrame, manifests: DataFrame) -> DataFrame:
    """Per envelope: ``extracted_at``, records held and a rejection message, NULL when accepted.

    One pass over the records gives each envelope's count and broken rules; the
    manifests add the declared count and extraction time.
    """
    per_envelope = load_summary(users, "envelope_id", checks.user_rules()).select(
        F.col("load_key").alias("envelope_id"), F.col("rows").alias("held_rows"),
        F.col("error_message").alias("rule_message"))
    declared = manifests.select("envelope_id", F.col("total_users").alias("declared"), "extracted_at")
    envelope = declared.join(per_envelope, "envelope_id", "full_outer").select(
        "envelope_id", "extracted_at", "declared", "rule_message",
        F.coalesce("held_rows", F.lit(0)).cast("long").alias("held"))
    return envelope.select(
        "envelope_id", "extracted_at", "held",
        F.coalesce(count_message(F.col("declared"), F.col("held")), F.col("rule_message")).alias("error_message"),
    )


def ingest_users(wh: Warehouse, users: DataFrame, manifests: DataFrame,
                 audit: AuditLog | None = None) -> None:
    """Load accepted customer envelopes into ``raw_users``; passwords never reach storage."""
    started = utc_now()
    users = users.drop("password")  # before anything else, so no shuffle file holds one either
    with errors_logged(audit, started, schemas.USERS_SOURCE, schemas.RAW_USERS_TABLE), kept(
            envelope_decisions(users, manifests)) as decisions:
        _apply_users(wh, users, decisions, audit, started)


def _apply_users(wh, users, decisions, audit, started) -> None:
    accepted_envelopes = decisions.where(F.col("error_message").isNull()).select("envelope_id", "extracted_at", "held")
    latest = accepted_envelopes.orderBy(F.desc("extracted_at"), F.desc("envelope_id")).limit(1)
    latest = latest.withColumn("micros", F.unix_micros("extracted_at")).collect()
    writes = []
    if latest or not wh.exists(USERS):
        records = accepted_envelopes.agg(F.coalesce(F.sum("held"), F.lit(0))).first()[0]
        envelopes = accepted_envelopes.drop("held")
        writes.append(lambda: _merged(
            wh, USERS, users.join(envelopes, "envelope_id", "left_semi"), lambda tasks: user_rows(users, envelopes, tasks), records, ["user_id"]))
    newest = latest[0] if latest else None
    if newest and _replaces_snapshot(wh, USER_SNAPSHOT, newest["micros"]):
        sent = users.where(F.col("envelope_id") == newest["envelope_id"])
        writes += [
            lambda: _snapshot_load(wh, USER_SNAPSHOT, newest["micros"]),
            lambda: write_envelope(wh, USER_SNAPSHOT, sent, schemas.USERS_SOURCE, newest["extracted_at"])]
    wh.commit(_staged(writes), note="ingest users")
    if audit is not None:
        units = decisions.select(F.col("envelope_id").alias("load_key"), F.col("held").alias("rows"), "error_message")
        audit.append(attempts(units, schemas.USERS_SOURCE, schemas.RAW_USERS_TABLE), started)


def ingest_all(wh: Warehouse, feeds: Feeds, audit: AuditLog | None = None) -> RawTables:
    """Products, then carts with their lines, then customers."""
    ingest_products(wh, feeds.products, audit)
    ingest_carts(wh, feeds.carts, audit)
    ingest_users(wh, feeds.users, feeds.manifests, audit)
    return RawTables.from_warehouse(wh)
