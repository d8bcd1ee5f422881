"""A small hand-built shop: five products, four customers, four carts.

The records are made up for the tests. They cover a product on two lines of one
cart, a line whose title differs from the catalogue, a line for an unknown
product, an empty cart, a customer without carts and NULL stock.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from retail_marts import schemas
from retail_marts.sources.feeds import Feeds

LOAD_TIME = datetime(2024, 1, 1, 0, 0, tzinfo=timezone.utc)

PRODUCT_FIELDS = [f.name for f in schemas.PRODUCT_FEED.fields]
CART_FIELDS = [f.name for f in schemas.CART_FEED.fields]
USER_FIELDS = [f.name for f in schemas.USER_FEED.fields]

PRODUCTS = [
    {"id": 1, "title": "Lamp", "category": "home", "brand": "Acme", "price": 10.00, "stock": 2},
    {"id": 2, "title": "Café mug", "category": "home", "price": 4.00, "stock": 2},
    {"id": 3, "title": "Pen", "category": "office", "price": 1.50, "stock": 4},
    {"id": 4, "title": "Desk", "category": "furniture", "price": 200.00, "stock": 3},
    {"id": 5, "title": "Clip", "category": "office", "price": 0.10, "stock": None},
]


def _line(pid, title, price, qty, total, disc, dtotal):
    return {"id": pid, "title": title, "price": price, "quantity": qty, "total": total,
            "discount_percentage": disc, "discounted_total": dtotal, "thumbnail": None}


CARTS = [
    {"id": 10, "user_id": 7, "total": 54.00, "discounted_total": 50.50, "total_products": 3,
     "total_quantity": 6, "products": [
         _line(1, "Lamp", 10.00, 2, 20.00, 10.0, 18.00),
         _line(2, "Old mug", 4.00, 1, 4.00, 0.0, 4.00),
         _line(1, "Lamp", 10.00, 3, 30.00, 5.0, 28.50)]},
    {"id": 11, "user_id": 7, "total": 6.00, "discounted_total": 5.25, "total_products": 1,
     "total_quantity": 4, "products": [_line(3, "Pen", 1.50, 4, 6.00, 12.5, 5.25)]},
    {"id": 12, "user_id": 1, "total": 11.00, "discounted_total": 11.00, "total_products": 2,
     "total_quantity": 2, "products": [
         _line(2, "Café mug", 4.00, 1, 4.00, 0.0, 4.00),
         _line(99, "Unknown", 7.00, 1, 7.00, 0.0, 7.00)]},
    {"id": 13, "user_id": 2, "total": 0.0, "discounted_total": 0.0, "total_products": 0,
     "total_quantity": 0, "products": []},
]

USERS = [
    {"id": 1, "first_name": "Ada", "last_name": "Stone", "email": "u1@example.com",
     "birth_date": "1996-5-30", "address": {"city": "Oslo", "country": "Norway"},
     "password": "made-up-secret-1"},
    {"id": 2, "first_name": "Bo", "email": "u2@example.com", "address": None},
    {"id": 3, "first_name": "Cy", "last_name": "Reed", "email": "u3@example.com"},
    {"id": 7, "first_name": "Di", "last_name": "Park", "email": "u7@example.com",
     "address": {"city": "Lima", "country": "Peru"}, "company": {"name": "Acme"}},
]


def _row(record: dict, fields: list[str], nested: dict[str, list[str]]) -> tuple:
    values = []
    for name in fields:
        value = record.get(name)
        if name in nested and isinstance(value, dict):
            value = tuple(value.get(k) for k in nested[name])
        values.append(value)
    return tuple(values)


def product_feed(spark, products, load_id=1, fetched_at=LOAD_TIME, first_seq=0):
    rows = [
        _row({**p, "load_id": load_id, "seq": first_seq + i, "fetched_at": fetched_at}, PRODUCT_FIELDS, {})
        for i, p in enumerate(products)
    ]
    return spark.createDataFrame(rows, schemas.PRODUCT_FEED)


def cart_feed(spark, carts, load_id=1, fetched_at=LOAD_TIME, first_seq=0):
    line_fields = [f.name for f in schemas.CART_LINE.fields]
    rows = []
    for i, c in enumerate(carts):
        lines = None if c.get("products") is None else [tuple(x.get(k) for k in line_fields) for x in c["products"]]
        record = {**c, "products": lines, "load_id": load_id, "seq": first_seq + i, "fetched_at": fetched_at}
        rows.append(tuple(record.get(k) for k in CART_FIELDS))
    return spark.createDataFrame(rows, schemas.CART_FEED)


ADDRESS = ["address", "city", "state", "state_code", "postal_code", "country"]
COMPANY = ["name", "department", "title"]


def user_feed(spark, users, envelope_id=1):
    rows = [
        _row({**u, "envelope_id": envelope_id, "seq": i}, USER_FIELDS, {"address": ADDRESS, "company": COMPANY})
        for i, u in enumerate(users)
    ]
    return spark.createDataFrame(rows, schemas.USER_FEED)


def manifests(spark, envelopes):
    """``envelopes``: (envelope_id, load_id, extracted_at, total_users) tuples."""
    rows = [(e, load, "shop_users_api", at, n) for e, load, at, n in envelopes]
    return spark.createDataFrame(rows, schemas.USER_MANIFESTS)


def feeds(spark) -> Feeds:
    return Feeds(
        products=product_feed(spark, PRODUCTS),
        carts=cart_feed(spark, CARTS),
        users=user_feed(spark, USERS),
        manifests=manifests(spark, [(1, 1, LOAD_TIME, len(USERS))]),
    )


def one_day_later(n: int = 1) -> datetime:
    return LOAD_TIME + timedelta(days=n)
