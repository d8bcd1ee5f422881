"""Build every model from the raw tables and publish it.

Staging and intermediate models are published as views; the seven marts are
written as tables, each replaced in full through the versioned store. Two marts
read marts stored before them (the category mart reads the sales fact, the risk
mart reads the product mart), so their shared work is computed once.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.operators.checks import union_all
from retail_marts.plans import models as M
from retail_marts.plans.ingest import RawTables
from retail_marts.sources.warehouse import Warehouse

STAGING = ["stg_products", "stg_users", "stg_carts", "stg_cart_items"]
INTERMEDIATE = ["int_cart_items_enriched", "int_product_sales_summary", "int_user_cart_summary"]
MARTS = [
    "dim_products", "dim_users", "fct_sales", "mart_product_performance",
    "mart_customer_performance", "mart_category_performance", "mart_inventory_risk",
]
LAYERS = {**{m: "staging" for m in STAGING}, **{m: "intermediate" for m in INTERMEDIATE},
          **{m: "marts" for m in MARTS}}
# A catalogue of up to this many products goes to every executor as it is looked up for each cart
# line: about 150 MB of ids, brands and categories. Larger ones are shuffled with the lines.
LOOKUP_PRODUCTS = 2_000_000
RAW = ["raw_products", "raw_carts", "raw_cart_items", "raw_users"]


def _looked_up(products: DataFrame) -> DataFrame:
    """The catalogue as it joins cart lines; their shuffle by product is spared when it is small enough."""
    attributes = products.select("product_id", "brand", "category")
    return F.broadcast(attributes) if products.count() <= LOOKUP_PRODUCTS else attributes


def views(raw: RawTables, as_written: bool = False) -> dict[str, DataFrame]:
    """The staging and intermediate models as lazy DataFrames."""
    out = {
        "stg_products": M.stg_products(raw.products),
        "stg_users": M.stg_users(raw.users, as_written),
        "stg_carts": M.stg_carts(raw.carts),
        "stg_cart_items": M.stg_cart_items(raw.cart_items),
    }
    out["int_cart_items_enriched"] = M.int_cart_items_enriched(
        out["stg_cart_items"], _looked_up(out["stg_products"]), out["stg_carts"], out["stg_users"], as_written)
    out["int_product_sales_summary"] = M.int_product_sales_summary(
        out["stg_products"], out["stg_cart_items"], as_written)
    out["int_user_cart_summary"] = M.int_user_cart_summary(
        out["stg_users"], out["stg_carts"], as_written)
    return out


class ModelPlans(Mapping):
    """All 14 models as lazy DataFrames over the raw tables, nothing stored.

    Each model is planned the first time it is asked for, together with the
    models it reads, so asking for one mart does not plan the other thirteen.
    """

    def __init__(self, raw: RawTables, as_written: bool = False):
        self._raw, self._as_written, self._planned = raw, as_written, {}
        w = as_written
        self._builders = {
            "stg_products": lambda: M.stg_products(raw.products),
            "stg_users": lambda: M.stg_users(raw.users, w),
            "stg_carts": lambda: M.stg_carts(raw.carts),
            "stg_cart_items": lambda: M.stg_cart_items(raw.cart_items),
            "int_cart_items_enriched": lambda: M.int_cart_items_enriched(
                self["stg_cart_items"], _looked_up(self["stg_products"]), self["stg_carts"], self["stg_users"], w),
            "int_product_sales_summary": lambda: M.int_product_sales_summary(
                self["stg_products"], self["stg_cart_items"], w),
            "int_user_cart_summary": lambda: M.int_user_cart_summary(self["stg_users"], self["stg_carts"], w),
            "dim_products": lambda: M.dim_products(self["stg_products"]),
            "dim_users": lambda: M.dim_users(self["stg_users"]),
            "fct_sales": lambda: M.fct_sales(self["int_cart_items_enriched"]),
            "mart_product_performance": lambda: M.mart_product_performance(self["int_product_sales_summary"], w),
            "mart_customer_performance": lambda: M.mart_customer_performance(self["int_user_cart_summary"], w),
            "mart_category_performance": lambda: M.mart_category_performance(self["fct_sales"], w),
            "mart_inventory_risk": lambda: M.mart_inventory_risk(self["mart_product_performance"]),
        }

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._planned:
            self._planned[name] = self._builders[name]()
        return self._planned[name]

    def __iter__(self):
        return iter(STAGING + INTERMEDIATE + MARTS)

    def __len__(self) -> int:
        return len(self._builders)


def all_models(raw: RawTables, as_written: bool = False) -> ModelPlans:
    """All 14 models as lazy DataFrames, nothing stored."""
    return ModelPlans(raw, as_written)


def mart_table(name: str) -> str:
    return f"marts/{name}"


def publish_marts(wh: Warehouse, raw: RawTables, sales_in_buckets: bool = False) -> dict[str, DataFrame]:
    """Publish views, write the seven marts in dependency order; return all 14 models.

    Marts in the returned mapping read their stored tables. With ``sales_in_buckets`` the sales fact
    lies in buckets by cart, as the raw carts do, so that later corrections write little of it.
    """
    models = views(raw)
    for name, df in models.items():
        df.createOrReplaceTempView(name)

    def write(name: str, df: DataFrame) -> DataFrame:
        table = mart_table(name)
        by_cart = sales_in_buckets and name == "fct_sales"
        wh.commit(wh.stage_buckets(table, df, ["cart_id"]) if by_cart else wh.stage(table, df), note=f"replace {table}")
        stored = wh.read(mart_table(name))
        stored.createOrReplaceTempView(name)
        models[name] = stored
        return stored

    write("dim_products", M.dim_products(models["stg_products"]))
    write("dim_users", M.dim_users(models["stg_users"]))
    sales = write("fct_sales", M.fct_sales(models["int_cart_items_enriched"]))
    performance = write(
        "mart_product_performance", M.mart_product_performance(models["int_product_sales_summary"]))
    write("mart_customer_performance", M.mart_customer_performance(models["int_user_cart_summary"]))
    write("mart_category_performance", M.mart_category_performance(sales))
    write("mart_inventory_risk", M.mart_inventory_risk(performance))
    return models


class StoredModels(Mapping):
    """The 14 models of an earlier build, opened on first use.

    Marts are read from their stored tables; staging and intermediate models are
    views over the raw tables. A report that needs one mart opens only that one.
    """

    def __init__(self, wh: Warehouse, raw: RawTables):
        self._wh, self._raw, self._open = wh, raw, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in LAYERS:
            raise KeyError(name)
        if name not in self._open:
            if name in MARTS:
                stored = self._wh.read(mart_table(name))
                if stored is None:
                    raise LookupError(f"mart {name} has not been built in {self._wh.root}")
                self._open[name] = stored
            else:
                self._open.update({k: v for k, v in views(self._raw).items() if k not in self._open})
        return self._open[name]

    def __iter__(self):
        return iter(STAGING + INTERMEDIATE + MARTS)

    def __len__(self) -> int:
        return len(LAYERS)


def stored_models(wh: Warehouse, raw: RawTables) -> StoredModels:
    """The 14 models of an earlier build: views over the raw tables, marts as stored."""
    return StoredModels(wh, raw)


def _count(df: DataFrame, layer: str, name: str, name_column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias(name_column), "rows")


def model_row_counts(models: dict[str, DataFrame]) -> DataFrame:
    """14 rows: layer, model, rows, each counted on the model itself."""
    frames = [_count(models[name], LAYERS[name], name, "model") for name in STAGING + INTERMEDIATE + MARTS]
    return union_all(frames)


def layer_row_counts(raw: RawTables, models: dict[str, DataFrame]) -> DataFrame:
    """18 rows: layer, table_name, rows for the four raw tables and 14 models."""
    raw_frames = {
        "raw_products": raw.products, "raw_carts": raw.carts,
        "raw_cart_items": raw.cart_items, "raw_users": raw.users,
    }
    frames = [_count(df, "raw", name, "table_name") for name, df in raw_frames.items()]
    counts = model_row_counts(models).withColumnRenamed("model", "table_name")
    return union_all(frames).unionByName(counts)
