"""Retail marts on Spark.

Loads a shop's landed product, cart and customer records into keyed raw tables,
builds staging views, intermediate views and mart tables from them, and checks
every layer with declarative data tests. Every step is a DataFrame plan, so the
same code runs on a laptop and on a cluster.
"""

__version__ = "0.1.0"
