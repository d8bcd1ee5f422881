"""Continuous loads of arriving product, cart and customer records.

Records may arrive in any order and in any batches, and a load can only be
judged once its records are in: a late record that breaks a rule rejects its
whole load, including records already applied. Each micro-batch therefore:

1. lands its records under ``landing/<feed>/epoch=<id>`` (a replayed batch
   overwrites its own folder, so a restart never lands a record twice; the
   password never reaches this folder);
2. adds its counts to the stored state, one row per load or customer envelope, which
   also holds the last batch counted, so that a replayed batch isn't counted twice;
3. merges its accepted records into the raw tables by their rank, reading and
   writing only the buckets that hold their keys; and
4. commits the raw table(s) together with the state in one step.

A batch reads earlier records in two cases only. An envelope that was incomplete is applied
from the batch in which its first record came. When a load that was applied turns out to be
invalid, the keys whose stored row came from it are looked up among all landed records.

The merge keeps the highest rank per key, so the raw tables equal what one batch load over
every record would store, whatever the arrival order. Progress is kept in the query's
checkpoint folder.

Only the end of the input tells that a load is complete, so the audit log gets its rows
then: one per load and table, with the load's full count. A load that grows or changes its
outcome in a later run is logged again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts import schemas
from retail_marts.operators import checks
from retail_marts.operators.upsert import FIRST, RANK, upsert
from retail_marts.plans import ingest
from retail_marts.sources.audit import AuditLog, attempts, utc_now
from retail_marts.sources.warehouse import Warehouse

VIOLATING = "_violating"
PRODUCT_LOADS, CART_LOADS, ENVELOPES = "stream/product_loads", "stream/cart_loads", "stream/user_envelopes"
_BROKEN_RULE = "rejected: a record breaks a raw-table rule"
_ENVELOPE_COUNTS = (
    "envelope_id long, extracted_at timestamp, declared long, rows long, broken boolean, "
    "first_batch long, users_batch long, manifests_batch long, applied boolean")


def feed_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read landed table ``name`` in ``folder`` as a stream of its files (declared schema).

    The file source takes a folder or a glob; the glob selects this table's files only.
    """
    reader = spark.readStream.schema(schemas.FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def _landing_path(wh: Warehouse, feed: str) -> str:
    return f"{wh.root}/landing/{feed}"


def land(wh: Warehouse, feed: str, batch: DataFrame, epoch_id: int) -> DataFrame:
    """Write the batch's records to their own folder and return them as read from there."""
    path = f"{_landing_path(wh, feed)}/epoch={epoch_id}"
    batch.write.mode("overwrite").parquet(path)
    return wh.spark.read.schema(batch.schema).parquet(path)


def landed(wh: Warehouse, feed: str, schema: T.StructType, first_batch: int = 0) -> DataFrame:
    """The records of ``feed`` landed since ``first_batch`` (empty with ``schema`` before the first one)."""
    if not wh.exists_path(_landing_path(wh, feed)):
        return wh.spark.createDataFrame([], schema)
    return wh.spark.read.parquet(_landing_path(wh, feed)).where(F.col("epoch") >= first_batch).drop("epoch")


def _counted(wh: Warehouse, state: str, column: str, epoch_id: int) -> bool:
    """Whether ``state`` already holds the counts of this batch, which then runs again after a restart."""
    table = wh.read(state)
    last = None if table is None else table.agg(F.max(column)).first()[0]
    return last is not None and last >= epoch_id


class _Table(NamedTuple):
    """A raw table: its keys, the rows that feed records give, and where a stored row names its loads."""

    name: str
    keys: list[str]
    rows: Callable[[DataFrame], DataFrame]
    loads: list[str]
    options: dict = {}


def _stage_rows(wh: Warehouse, table: _Table, arrived: DataFrame, revoked: DataFrame, accepted: DataFrame | None) -> dict:
    """Stage ``table`` with the ``arrived`` records merged in.

    ``revoked`` holds loads that were applied and are now rejected. Where there are any, ``accepted``
    has all landed records of accepted loads, and the keys whose row came from a revoked load are
    made anew from them; elsewhere it is None.
    """
    rows, lost, touched = table.rows(arrived), None, None
    if accepted is not None and wh.exists(table.name):
        stored, load = wh.read(table.name), revoked.columns[0]
        lost = reduce(DataFrame.unionByName, [
            stored.withColumn(load, F.col(named)).join(revoked, load, "left_semi").select(*table.keys) for named in table.loads])
        rows = rows.unionByName(table.rows(accepted).join(lost, table.keys, "left_semi"))
        touched = rows.select(*table.keys).unionByName(lost)

    def merge(old: DataFrame | None, new: DataFrame) -> DataFrame:
        left = old if old is None or lost is None else old.join(lost, table.keys, "left_anti")
        return upsert(left, new, table.keys, **table.options)

    return wh.stage_merge(table.name, rows, table.keys[:1], merge, touched=touched)


def log_outcomes(wh: Warehouse, started, loads: str, unit: str, source: str, tables: dict[str, str]) -> None:
    """Append the outcome of every load in state table ``loads`` that the audit log does not hold yet.

    ``tables`` maps each target table to the column that counts its rows.
    """
    state = wh.read(loads)
    if state is None:
        return
    units = state.withColumnRenamed(unit, "load_key")
    audit = AuditLog(wh)
    logged = audit.read().alias("logged")
    for table, count_col in tables.items():
        found = attempts(units, source, table, count_col).alias("found")
        same = [F.col(f"found.{c}").eqNullSafe(F.col(f"logged.{c}")) for c in ("target_table", "load_key", "status", "rows_loaded")]
        audit.append(found.join(logged, reduce(and_, same), "left_anti"), started)


# -- products and carts ----------------------------------------------------------

def _judged_loads(wh: Warehouse, state: str, arrived: DataFrame, epoch_id: int, counts: dict[str, Column]) -> DataFrame:
    """Every load with its counts and outcome after this batch; ``applied`` tells whether it was accepted before."""
    loads = arrived.groupBy("load_id").agg(
        F.max(VIOLATING).alias("rejected"), *[F.sum(count).cast("long").alias(name) for name, count in counts.items()],
        F.lit(epoch_id).cast("long").alias("batch"), F.lit(False).alias("applied"))
    before = wh.read(state)
    if before is not None:
        loads = loads.unionByName(before.drop("error_message").withColumn("applied", ~F.col("rejected")))
    return loads.groupBy("load_id").agg(
        F.max("rejected").alias("rejected"), *[F.sum(name).alias(name) for name in counts],
        F.max("batch").alias("batch"), F.max("applied").alias("applied"),
        F.when(F.max("rejected"), F.lit(_BROKEN_RULE)).alias("error_message"))


def _apply_loads(wh: Warehouse, feed: str, batch: DataFrame, epoch_id: int, state: str, rules: Column,
                 counts: dict[str, Column], tables: list[_Table]) -> None:
    if batch.isEmpty() or _counted(wh, state, "batch", epoch_id):
        return
    arrived = land(wh, feed, batch.withColumn(VIOLATING, F.size(rules) > 0), epoch_id)
    with ingest.kept(_judged_loads(wh, state, arrived, epoch_id, counts)) as loads:
        rejected = loads.where("rejected").select("load_id")
        revoked = loads.where("rejected AND applied").select("load_id")
        accepted = None
        if not revoked.isEmpty():
            accepted = landed(wh, feed, arrived.schema).join(rejected, "load_id", "left_anti")
        staged = wh.stage(state, loads.drop("applied"))
        for table in tables:
            staged.update(_stage_rows(wh, table, arrived.join(rejected, "load_id", "left_anti"), revoked, accepted))
        # All tables of the feed and the state change in one commit.
        wh.commit(staged, note=f"stream {feed} batch {epoch_id}")


def apply_product_batch(wh: Warehouse, batch: DataFrame, epoch_id: int) -> None:
    products = _Table(ingest.PRODUCTS, ["product_id"], ingest.product_rows, [f"{RANK}.unit", f"{FIRST}.load_id"],
                      {"keep_first": {"ingested_at": FIRST}})
    _apply_loads(wh, "products", batch, epoch_id, PRODUCT_LOADS, checks.product_rules(), {"rows": F.lit(1)}, [products])


def apply_cart_batch(wh: Warehouse, batch: DataFrame, epoch_id: int) -> None:
    headers = _Table(ingest.CARTS, ["cart_id"], ingest.cart_rows, [f"{RANK}.unit"])
    lines = _Table(ingest.CART_ITEMS, ["cart_id", "line_number"], ingest.cart_line_rows, [f"{RANK}.unit"], {"dealt_by": ["cart_id"]})
    counts = {"rows": F.lit(1), "lines": F.size(F.coalesce("products", F.array()))}
    _apply_loads(wh, "carts", batch, epoch_id, CART_LOADS, checks.cart_rules(), counts, [headers, lines])


# -- customers ---------------------------------------------------------------------

def _judged_envelopes(wh: Warehouse, arrived: DataFrame) -> DataFrame:
    """Every envelope with its outcome after ``arrived``, rows of the state's columns as far as they are known."""
    before, stored = wh.spark.createDataFrame([], _ENVELOPE_COUNTS), wh.read(ENVELOPES)
    if stored is not None:
        before = stored.withColumn("applied", ~F.col("rejected")).select(*before.columns)
    newest = ("extracted_at", "declared", "users_batch", "manifests_batch")
    envelopes = before.unionByName(arrived, allowMissingColumns=True).groupBy("envelope_id").agg(
        *[F.max(name).alias(name) for name in newest], F.min("first_batch").alias("first_batch"),
        F.coalesce(F.sum("rows"), F.lit(0)).alias("rows"),
        *[F.coalesce(F.max(name), F.lit(False)).alias(name) for name in ("broken", "applied")])
    message = F.coalesce(ingest.count_message(F.col("declared"), F.col("rows")), F.when(F.col("broken"), F.lit(_BROKEN_RULE)))
    return envelopes.withColumn("error_message", message).withColumn("rejected", F.col("error_message").isNotNull())


def _apply_envelopes(wh: Warehouse, arrived: DataFrame, note: str) -> None:
    schema = T.StructType([f for f in schemas.USER_FEED.fields if f.name != "password"])
    with ingest.kept(_judged_envelopes(wh, arrived)) as envelopes:
        accepted = envelopes.where("NOT rejected").select("envelope_id", "extracted_at")
        completed = envelopes.where("NOT rejected AND NOT applied")
        revoked = envelopes.where("rejected AND applied").select("envelope_id")
        first = completed.agg(F.min("first_batch")).first()[0]
        records = landed(wh, "users", schema, first) if first is not None else wh.spark.createDataFrame([], schema)
        users = _Table(ingest.USERS, ["user_id"], lambda feed: ingest.user_rows(feed, accepted), [f"{RANK}.seq"])
        staged = wh.stage(ENVELOPES, envelopes.drop("applied"))
        staged.update(_stage_rows(
            wh, users, records.join(completed.select("envelope_id"), "envelope_id", "left_semi"), revoked,
            None if revoked.isEmpty() else landed(wh, "users", schema)))
        wh.commit(staged, note=note)


def apply_user_batch(wh: Warehouse, batch: DataFrame, epoch_id: int) -> None:
    if batch.isEmpty() or _counted(wh, ENVELOPES, "users_batch", epoch_id):
        return
    epoch = F.lit(epoch_id).cast("long")
    arrived = land(wh, "users", batch.drop("password"), epoch_id).groupBy("envelope_id").agg(
        F.count(F.lit(1)).alias("rows"), F.max(F.size(checks.user_rules()) > 0).alias("broken"),
        epoch.alias("first_batch"), epoch.alias("users_batch"))
    _apply_envelopes(wh, arrived, f"stream users batch {epoch_id}")


def apply_manifest_batch(wh: Warehouse, batch: DataFrame, epoch_id: int) -> None:
    if batch.isEmpty() or _counted(wh, ENVELOPES, "manifests_batch", epoch_id):
        return
    arrived = batch.select("envelope_id", "extracted_at", F.col("total_users").cast("long").alias("declared"),
                           F.lit(epoch_id).cast("long").alias("manifests_batch"))
    _apply_envelopes(wh, arrived, f"stream manifests batch {epoch_id}")


# -- running ------------------------------------------------------------------------

def run_stream(source: DataFrame, handler, wh: Warehouse, checkpoint: str, available_now: bool = True):
    """Start ``source`` with ``handler(wh, batch, epoch_id)`` per micro-batch.

    With ``available_now`` the query processes everything present and stops;
    otherwise the running query is returned.
    """
    writer = (
        source.writeStream.foreachBatch(lambda batch, epoch_id: handler(wh, batch, epoch_id))
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def _stored(wh: Warehouse, name: str, columns: list[str], rows: DataFrame) -> DataFrame:
    """Stored table ``name``, or ``rows`` of an empty feed when nothing has arrived yet."""
    table = wh.read(name)
    return (rows if table is None else table).select(*columns)


def _empty(spark: SparkSession, feed: str) -> DataFrame:
    return spark.createDataFrame([], schemas.FEEDS[feed])


def stream_products(spark: SparkSession, folder: str, wh: Warehouse, **options) -> DataFrame:
    started = utc_now()
    run_stream(feed_stream(spark, folder, "product_feed", **options), apply_product_batch, wh,
               f"{wh.root}/checkpoints/products")
    log_outcomes(wh, started, PRODUCT_LOADS, "load_id", schemas.PRODUCTS_SOURCE, {schemas.RAW_PRODUCTS_TABLE: "rows"})
    return _stored(wh, ingest.PRODUCTS, schemas.RAW_PRODUCTS, ingest.product_rows(_empty(spark, "product_feed")))


def stream_carts(spark: SparkSession, folder: str, wh: Warehouse, **options) -> DataFrame:
    started = utc_now()
    run_stream(feed_stream(spark, folder, "cart_feed", **options), apply_cart_batch, wh,
               f"{wh.root}/checkpoints/carts")
    log_outcomes(wh, started, CART_LOADS, "load_id", schemas.CARTS_SOURCE,
                 {schemas.RAW_CARTS_TABLE: "rows", schemas.RAW_CART_ITEMS_TABLE: "lines"})
    return _stored(wh, ingest.CART_ITEMS, schemas.RAW_CART_ITEMS, ingest.cart_line_rows(_empty(spark, "cart_feed")))


def stream_users(spark: SparkSession, folder: str, wh: Warehouse, **options) -> DataFrame:
    started = utc_now()
    run_stream(feed_stream(spark, folder, "user_manifests", **options), apply_manifest_batch, wh,
               f"{wh.root}/checkpoints/user_manifests")
    run_stream(feed_stream(spark, folder, "user_feed", **options), apply_user_batch, wh,
               f"{wh.root}/checkpoints/users")
    log_outcomes(wh, started, ENVELOPES, "envelope_id", schemas.USERS_SOURCE, {schemas.RAW_USERS_TABLE: "rows"})
    envelopes = _empty(spark, "user_manifests").select("envelope_id", "extracted_at")
    return _stored(wh, ingest.USERS, schemas.RAW_USERS, ingest.user_rows(_empty(spark, "user_feed"), envelopes))
