"""Turn landed records into typed rows of the raw tables' shape.

All narrow transformations: no shuffle, one pass over the feed, built-in
expressions only. Money is rounded half away from zero from the number's
shortest decimal text; a value that does not fit its column becomes NULL (the
constraint check rejects such loads before they are stored).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retail_marts.functions import columns as C

# JSON options for stored documents: NULL fields are written as null, not dropped.
_JSON_OPTIONS = {"ignoreNullFields": "false"}

PRODUCT_DOC_FIELDS = [
    "id", "title", "description", "category", "price", "discount_percentage", "rating",
    "stock", "brand", "sku", "weight", "tags", "dimensions", "availability_status", "thumbnail",
]
CART_DOC_FIELDS = [
    "id", "user_id", "total", "discounted_total", "total_products", "total_quantity", "products",
]
USER_DOC_FIELDS = [
    "id", "first_name", "last_name", "maiden_name", "age", "gender", "email", "phone",
    "username", "birth_date", "image", "address", "company", "role",
]


def record_json(fields: list[str]) -> Column:
    """The record's ``fields`` as one JSON object, nested values kept, non-ASCII unescaped."""
    return F.to_json(F.struct(*fields), _JSON_OPTIONS)


def record_rank(unit: Column, seq: Column, fetched_at: Column, content: list[str]) -> Column:
    """Total order of records: load unit, position, fetch time, then a hash of the content.

    The last two only break ties between records that share unit and position,
    so the chosen record never depends on arrival order or partitioning. Hashing
    skips NULLs, so which columns are NULL is hashed as well.
    """
    return F.struct(
        unit.alias("unit"), seq.alias("seq"), fetched_at.alias("fetched_at"),
        F.xxhash64(*content, *(F.col(c).isNull() for c in content)).alias("doc_hash"),
    )


# -- products ------------------------------------------------------------------

def typed_products(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Product records with raw-table types, plus ``load_id``, ``seq``, ``fetched_at`` and ``keep``."""
    return feed.select(
        *keep, "load_id", "seq", "fetched_at",
        F.col("id").alias("product_id"),
        "title", "description", "category",
        C.money("price", 10).alias("price"),
        C.money("discount_percentage", 5).alias("discount_percentage"),
        C.money("rating", 3).alias("rating"),
        C.checked_int("stock").alias("stock"),
        "brand", "sku",
        C.whole_int("weight").alias("weight"),
        record_json(PRODUCT_DOC_FIELDS).alias("raw_json"),
    )


def flatten_products(feed: DataFrame) -> DataFrame:
    """One typed row per landed product record, repeats kept, nothing validated."""
    return typed_products(feed).drop("fetched_at")


# -- carts -----------------------------------------------------------------------

def typed_carts(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cart headers with raw-table types, plus ``load_id``, ``seq``, ``fetched_at``, ``products``
    and ``keep``."""
    return feed.select(
        *keep, "load_id", "seq", "fetched_at",
        F.col("id").alias("cart_id"),
        "user_id",
        C.money("total", 12).alias("total"),
        C.money("discounted_total", 12).alias("discounted_total"),
        C.checked_int("total_products").alias("total_products"),
        C.checked_int("total_quantity").alias("total_quantity"),
        record_json(CART_DOC_FIELDS).alias("raw_json"),
        "products",
    )


def flatten_carts(feed: DataFrame) -> DataFrame:
    """One header row per landed cart record, with or without lines."""
    return typed_carts(feed).drop("fetched_at", "products")


def explode_lines(carts: DataFrame, keep: list[str]) -> DataFrame:
    """One row per element of ``products``, numbered from 1; an empty or NULL list gives none.

    ``keep`` names columns of ``carts`` carried onto every line.
    """
    exploded = carts.select(*keep, F.posexplode("products").alias("pos", "line"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("line_number"), *typed_line(F.col("line")))


def typed_line(line: Column) -> list[Column]:
    """The fields of one element of ``products`` with raw-table types."""
    return [
        line["id"].alias("product_id"),
        line["title"].alias("title"),
        C.money(line["price"], 12).alias("price"),
        C.checked_int(line["quantity"]).alias("quantity"),
        C.money(line["total"], 12).alias("total"),
        C.money(line["discount_percentage"], 5).alias("discount_percentage"),
        C.money(line["discounted_total"], 12).alias("discounted_total"),
        line["thumbnail"].alias("thumbnail"),
    ]


def explode_cart_items(feed: DataFrame) -> DataFrame:
    """One numbered line row per element of each landed cart's product list."""
    carts = feed.select("load_id", "seq", F.col("id").alias("cart_id"), "products")
    return explode_lines(carts, ["load_id", "seq", "cart_id"])


# -- users -----------------------------------------------------------------------

def typed_users(feed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Customer records with raw-table types; the password is never carried.

    ``keep`` names extra columns of ``feed`` to carry along.
    """
    return feed.select(
        *keep, "envelope_id", "seq",
        F.col("id").alias("user_id"),
        "first_name", "last_name", "maiden_name",
        C.checked_int("age").alias("age"),
        "gender", "email", "phone", "username",
        C.birth_date("birth_date").alias("birth_date"),
        F.col("image").alias("image_url"),
        F.col("address.address").alias("address_line"),
        F.col("address.city").alias("address_city"),
        F.col("address.state").alias("address_state"),
        F.col("address.country").alias("address_country"),
        F.col("company.name").alias("company_name"),
        record_json(USER_DOC_FIELDS).alias("raw_json"),
    )


def flatten_users(feed: DataFrame) -> DataFrame:
    """One typed row per landed customer record, address and company lifted."""
    return typed_users(feed).drop("raw_json")


def redact_user_documents(feed: DataFrame) -> DataFrame:
    """Each customer record as a JSON document without its top-level password."""
    return feed.select(
        "envelope_id", "seq", F.col("id").alias("user_id"),
        record_json(USER_DOC_FIELDS).alias("raw_json"),
    )
