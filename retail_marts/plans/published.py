"""Give the tables of a store names that any session can read: ``raw.raw_carts``, ``marts.fct_sales``.

Raw tables and marts are views of their current files, replaced one by one after a refresh; the
staging and intermediate models are views of the raw tables. With a lasting catalogue, such as a
Hive metastore, the names outlive the session. A catalogue holds the names of one store at a time.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from retail_marts import schemas
from retail_marts.operators.checks import union_all
from retail_marts.plans.build import LAYERS, LOOKUP_PRODUCTS, MARTS, RAW, mart_table
from retail_marts.plans.reports import approx_distinct
from retail_marts.sources.warehouse import Warehouse

RAW_COLUMNS = dict(zip(RAW, (schemas.RAW_PRODUCTS, schemas.RAW_CARTS, schemas.RAW_CART_ITEMS, schemas.RAW_USERS), strict=True))
PUBLISHED = {**{name: "raw" for name in RAW}, **LAYERS}


def _mean(total: str, count: str) -> str:
    """The mean of money values, exactly, rounded half away from zero to two places."""
    return f"sign({total}) * ((200 * abs({total}) + {count}) div (2 * {count})) / 100"


# The models that are views, as SQL over the published raw tables.
VIEWS = {
    "stg_products": """
        SELECT product_id, title AS product_title, description, category, price, discount_percentage, rating, stock,
               brand, sku, weight, raw_json, ingested_at
        FROM raw.raw_products""",
    "stg_users": """
        SELECT user_id, first_name, concat(coalesce(first_name, ''), ' ', coalesce(last_name, '')) AS full_name, maiden_name,
               age, gender, email, phone, username, birth_date, image_url, address_city, address_state, address_country,
               company_name, raw_json, ingested_at
        FROM raw.raw_users""",
    "stg_carts": "SELECT * FROM raw.raw_carts",
    "stg_cart_items": "SELECT * FROM raw.raw_cart_items",
    "int_cart_items_enriched": """
        SELECT i.cart_id, i.line_number, u.user_id, i.product_id, i.title AS product_title, p.brand, i.price, i.quantity,
               i.total AS item_total, i.discount_percentage, i.discounted_total, u.address_city AS user_city, p.category,
               u.address_city, u.address_country, i.ingested_at
        FROM staging.stg_cart_items i
        LEFT JOIN (SELECT c.cart_id, b.user_id, b.address_city, b.address_country
                   FROM staging.stg_carts c JOIN staging.stg_users b ON c.user_id = b.user_id) u ON i.cart_id = u.cart_id
        LEFT JOIN staging.stg_products p ON i.product_id = p.product_id""",
    "int_product_sales_summary": f"""
        SELECT p.product_id, p.product_title, p.category, p.brand, p.price, p.sku, p.rating, p.stock AS current_stock,
               s.total_quantity_sold, s.gross_revenue, s.discounted_revenue,
               CAST({_mean("s.discounts", "s.n")} AS decimal(5,2)) AS average_discount_percentage, s.ingested_at
        FROM staging.stg_products p
        LEFT JOIN (SELECT product_id, sum(quantity) AS total_quantity_sold, sum(total) AS gross_revenue,
                          sum(discounted_total) AS discounted_revenue, sum(discount_percentage) AS discounts,
                          count(discount_percentage) AS n, to_date(max(ingested_at)) AS ingested_at
                   FROM staging.stg_cart_items GROUP BY product_id) s ON p.product_id = s.product_id""",
    "int_user_cart_summary": f"""
        SELECT u.user_id, u.full_name, u.email, u.address_city, u.address_country, coalesce(c.n, 0L) AS number_of_carts,
               c.total_quantity, c.gross_revenue, c.discounted_revenue,
               CAST({_mean("c.discounted_revenue", "c.n")} AS decimal(22,2)) AS average_cart_value, u.ingested_at
        FROM staging.stg_users u
        LEFT JOIN (SELECT user_id, count(cart_id) AS n, sum(total_quantity) AS total_quantity, sum(total) AS gross_revenue,
                          sum(discounted_total) AS discounted_revenue
                   FROM staging.stg_carts GROUP BY user_id) c ON u.user_id = c.user_id""",
}


def _current_files(wh: Warehouse, table: str, columns: list[str] | None) -> str:
    """A SELECT of the current version of a stored table."""
    entry = wh.tables()[table]
    fields = [f for f in StructType.fromJson(json.loads(entry["schema"])).fields if columns is None or f.name in columns]
    folders = wh.folders(entry)
    if not folders:
        return "SELECT " + ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in fields) + " WHERE false"
    inside = [path.removeprefix(f"{wh.root}/{table}/") for path in folders]
    files = f"{wh.root}/{table}/{{{','.join(inside)}}}" if len(inside) > 1 else folders[0]
    return f"SELECT {', '.join(f'`{f.name}`' for f in fields)} FROM parquet.`{files}`"


def publish_names(wh: Warehouse) -> None:
    """Create the layers' namespaces where absent and point all 18 names at the store's current tables."""
    for layer in dict.fromkeys(PUBLISHED.values()):
        wh.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
    few_products = wh.read("raw_products").count() <= LOOKUP_PRODUCTS
    for name, layer in PUBLISHED.items():
        if name in VIEWS:
            query = VIEWS[name]
            if name == "int_cart_items_enriched" and few_products:  # then lines are shuffled by cart only
                query = query.replace("SELECT", "SELECT /*+ BROADCAST(p) */", 1)
        else:
            query = _current_files(wh, mart_table(name) if name in MARTS else name, RAW_COLUMNS.get(name))
        wh.spark.sql(f"CREATE OR REPLACE VIEW {layer}.{name} AS {query}")


def _profile(table: DataFrame, layer: str, name: str) -> DataFrame:
    measures = [x for n, c in enumerate(table.columns) for x in (F.count(c).alias(f"held_{n}"), approx_distinct(F.col(c).cast("string")).alias(f"values_{n}"))]
    rows = table.agg(F.count(F.lit(1)).alias("rows"), *measures)
    columns = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), "rows",
                 (F.col("rows") - F.col(f"held_{n}")).alias("nulls"), F.col(f"values_{n}").alias("distinct_values"))
        for n, f in enumerate(table.schema.fields)])
    return rows.select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), F.inline(columns))


def profile_tables(spark: SparkSession) -> DataFrame:
    """Each column of the 18 published tables: type, rows, NULLs and an estimate of its distinct values.

    One scan per table; sketches of bounded size estimate the distinct values within about 1%.
    """
    return union_all([_profile(spark.table(f"{layer}.{name}"), layer, name) for name, layer in PUBLISHED.items()])


def storage_counts(wh: Warehouse) -> DataFrame:
    """Rows of each stored table, and rows in all data files that lie in its folder."""
    found = []
    for name, layer in PUBLISHED.items():
        if name not in VIEWS:
            table = mart_table(name) if name in MARTS else name
            rows, files = (df.agg(F.count(F.lit(1)).alias(c)) for df, c in ((wh.read(table), "rows"), (wh.stored_files(table), "stored_rows")))
            found.append(rows.select("rows", files.select("stored_rows").scalar().alias("stored_rows")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows", "stored_rows"))
    return union_all(found)
