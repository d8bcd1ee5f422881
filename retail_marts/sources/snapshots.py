"""JSON snapshots of loads and customer snapshot envelopes.

A snapshot is a JSON Lines folder of records, replaced in full through the
versioned store. A customer envelope is one JSON document
``{"source", "extracted_at", "total_users", "users": [...]}``; reading one gives
the same two shapes the loaders take: user records with their position in the
envelope, and one manifest row with the declared count. Records may name their
fields as the shop's API does (``firstName``) or as the feeds do (``first_name``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts import schemas
from retail_marts.sources.warehouse import Warehouse

_USER_RECORD = T.StructType([f for f in schemas.USER_FEED.fields if f.name not in ("envelope_id", "seq")])


def api_name(name: str) -> str:
    first, *others = name.split("_")
    return first + "".join(o.capitalize() for o in others)


def either_spelling(kind: T.DataType) -> T.DataType:
    """A record's type with each field under the feed's name and under that of the API, nested ones too."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(either_spelling(kind.elementType))
    if not isinstance(kind, T.StructType):
        return kind
    return T.StructType([
        T.StructField(name, either_spelling(f.dataType)) for f in kind.fields for name in dict.fromkeys((api_name(f.name), f.name))])


def _renamed(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, T.StructType):
        return F.when(value.isNotNull(), F.struct(*feed_fields(value, kind)))
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        return F.transform(value, lambda x: _renamed(x, kind.elementType))
    return value


def feed_fields(record: Column, wanted: T.StructType) -> list[Column]:
    """The fields of ``record`` under the feed's names, whichever spelling they came in."""
    return [_renamed(F.coalesce(record[api_name(f.name)], record[f.name]), f.dataType).alias(f.name) for f in wanted.fields]


ENVELOPE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("extracted_at", T.TimestampType()),
    T.StructField("total_users", T.LongType()),
    T.StructField("users", T.ArrayType(either_spelling(_USER_RECORD))),
])


def write_snapshot(wh: Warehouse, name: str, records: DataFrame) -> dict:
    """Stage ``records`` as the JSON snapshot ``name``; commit the returned entry to publish it."""
    return wh.stage(name, records, "json")


def read_snapshot(wh: Warehouse, name: str, schema: T.StructType) -> DataFrame | None:
    return wh.read(name, schema)


def read_envelopes(spark: SparkSession, path: str, first_envelope_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """Read envelope documents (one per file) into ``(user_feed, user_manifests)`` rows.

    Each file becomes one envelope; its id is ``first_envelope_id`` plus the
    file's position in path order, and ``load_id`` is left NULL. Records keep
    their position in the envelope as ``seq``.
    """
    docs = (
        spark.read.schema(ENVELOPE_SCHEMA).option("multiLine", True).json(path)
        .withColumn("file", F.input_file_name())
    )
    # Only the file names are numbered in one task; the documents stay where they are read.
    position = F.row_number().over(Window.orderBy("file")) - 1
    numbers = docs.select("file").distinct().select("file", (position + F.lit(first_envelope_id)).cast("long").alias("envelope_id"))
    numbered = docs.join(numbers, "file")
    users = numbered.select("envelope_id", F.posexplode("users").alias("seq", "u")).select(
        "envelope_id", F.col("seq").cast("long").alias("seq"), *feed_fields(F.col("u"), _USER_RECORD))
    manifests = numbered.select(
        "envelope_id", F.lit(None).cast("long").alias("load_id"), "source", "extracted_at", "total_users")
    return users.select(*[f.name for f in schemas.USER_FEED.fields]), manifests


def write_envelope(wh: Warehouse, name: str, users: DataFrame, source: str, extracted_at) -> dict:
    """Stage a redacted envelope: the records (no password) and a manifest with their count."""
    records = users.drop("password", "envelope_id", "seq")
    staged = wh.stage(name, records, "json")
    manifest = records.agg(F.count(F.lit(1)).alias("total_users")).select(
        F.lit(source).alias("source"), F.lit(extracted_at).cast("timestamp").alias("extracted_at"),
        "total_users")
    staged.update(wh.stage(f"{name}_manifest", manifest, "json"))
    return staged
