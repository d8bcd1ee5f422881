"""Declared schemas of the landed feeds and the raw tables.

Feeds are always read with these schemas, never inferred, so a changed or
missing field shows up as a read error or a NULL instead of a silent type drift.
"""

from __future__ import annotations

from pyspark.sql import types as T

_long, _str, _dbl, _ts = T.LongType(), T.StringType(), T.DoubleType(), T.TimestampType()


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in pairs])


PRODUCT_FEED = _fields(
    ("load_id", _long), ("seq", _long), ("fetched_at", _ts), ("id", _long),
    ("title", _str), ("description", _str), ("category", _str), ("price", _dbl),
    ("discount_percentage", _dbl), ("rating", _dbl), ("stock", _long), ("brand", _str),
    ("sku", _str), ("weight", _dbl), ("tags", T.ArrayType(_str)),
    ("dimensions", _fields(("width", _dbl), ("height", _dbl), ("depth", _dbl))),
    ("availability_status", _str), ("thumbnail", _str),
)

CART_LINE = _fields(
    ("id", _long), ("title", _str), ("price", _dbl), ("quantity", _long), ("total", _dbl),
    ("discount_percentage", _dbl), ("discounted_total", _dbl), ("thumbnail", _str),
)

CART_FEED = _fields(
    ("load_id", _long), ("seq", _long), ("fetched_at", _ts), ("id", _long),
    ("user_id", _long), ("total", _dbl), ("discounted_total", _dbl),
    ("total_products", _long), ("total_quantity", _long), ("products", T.ArrayType(CART_LINE)),
)

USER_FEED = _fields(
    ("envelope_id", _long), ("seq", _long), ("id", _long), ("first_name", _str),
    ("last_name", _str), ("maiden_name", _str), ("age", _long), ("gender", _str),
    ("email", _str), ("phone", _str), ("username", _str), ("password", _str),
    ("birth_date", _str), ("image", _str),
    ("address", _fields(("address", _str), ("city", _str), ("state", _str),
                        ("state_code", _str), ("postal_code", _str), ("country", _str))),
    ("company", _fields(("name", _str), ("department", _str), ("title", _str))),
    ("role", _str),
)

USER_MANIFESTS = _fields(
    ("envelope_id", _long), ("load_id", _long), ("source", _str), ("extracted_at", _ts),
    ("total_users", _long),
)

INGESTION_LOG = _fields(
    ("log_id", _long), ("source_name", _str), ("target_table", _str), ("status", _str),
    ("rows_loaded", T.IntegerType()), ("started_at", _ts), ("finished_at", _ts),
    ("error_message", _str),
)

FEEDS = {
    "product_feed": PRODUCT_FEED,
    "cart_feed": CART_FEED,
    "user_feed": USER_FEED,
    "user_manifests": USER_MANIFESTS,
    "ingestion_log": INGESTION_LOG,
}

# Columns of the raw tables, in stored order. Stored tables also carry the
# ranking columns of the record each row came from (see operators.upsert).
RAW_PRODUCTS = [
    "product_id", "title", "description", "category", "price", "discount_percentage",
    "rating", "stock", "brand", "sku", "weight", "raw_json", "ingested_at",
]
RAW_CARTS = [
    "cart_id", "user_id", "total", "discounted_total", "total_products", "total_quantity",
    "raw_json", "ingested_at",
]
RAW_CART_ITEMS = [
    "cart_id", "line_number", "product_id", "title", "price", "quantity", "total",
    "discount_percentage", "discounted_total", "thumbnail", "ingested_at",
]
RAW_USERS = [
    "user_id", "first_name", "last_name", "maiden_name", "age", "gender", "email", "phone",
    "username", "birth_date", "image_url", "address_line", "address_city", "address_state",
    "address_country", "company_name", "raw_json", "ingested_at",
]
AUDIT_LOG = [
    "log_id", "source_name", "target_table", "load_key", "status", "rows_loaded",
    "started_at", "finished_at", "error_message",
]

# Text columns with a length limit in the raw tables, in characters.
PRODUCT_LENGTH_LIMITS = {"title": 255, "category": 255, "brand": 255, "sku": 255}
USER_LENGTH_LIMITS = {
    "first_name": 255, "last_name": 255, "maiden_name": 255, "username": 255,
    "address.city": 255, "address.state": 255, "address.country": 255, "gender": 50,
}

# Names used in the audit log.
PRODUCTS_SOURCE, CARTS_SOURCE, USERS_SOURCE = "shop_products_api", "shop_carts_api", "shop_users_api"
RAW_PRODUCTS_TABLE = "raw.raw_products"
RAW_CARTS_TABLE = "raw.raw_carts"
RAW_CART_ITEMS_TABLE = "raw.raw_cart_items"
RAW_USERS_TABLE = "raw.raw_users"
