"""The incremental fact and product mart equal a full build after every load."""

import handmade
from pyspark.sql import functions as F
from retail_marts.operators import checks
from retail_marts.plans import ingest


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_kept_results_of_a_few_rows_lie_in_few_partitions(spark):
    carts = handmade.feeds(spark).carts
    with ingest.kept(ingest.load_summary(carts, "load_id", checks.cart_rules())) as summary:
        assert summary.count() > 0
        assert summary.rdd.getNumPartitions() == 1
