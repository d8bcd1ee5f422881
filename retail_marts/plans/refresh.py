"""The whole refresh: ingest, build, test.

``refresh_all`` loads products, then carts with their lines, then customers,
builds every model, gives all tables their layer's name, runs the 39 data tests after the marts are published,
stores the test report with its pass and fail totals and marks the run failed when a test fails. Loads are
idempotent merges and every table is replaced atomically, so running it again
after a stop at any point resumes it: the result equals one uninterrupted run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retail_marts.plans.build import layer_row_counts, publish_marts, stored_models
from retail_marts.plans.data_tests import run_data_tests
from retail_marts.plans.ingest import RawTables, ingest_all
from retail_marts.plans.published import publish_names
from retail_marts.sources.audit import AuditLog
from retail_marts.sources.feeds import Feeds
from retail_marts.sources.warehouse import Warehouse

REPORT_TABLE = "reports/data_tests"
TOTALS_TABLE = "reports/data_test_totals"


class RefreshFailed(RuntimeError):
    """Raised after publishing when at least one data test fails."""


@dataclass
class RefreshResult:
    report: DataFrame
    failed_tests: int
    passed_tests: int

    @property
    def failed(self) -> bool:
        return self.failed_tests > 0


def refresh_all(wh: Warehouse, feeds: Feeds, raise_on_failure: bool = True) -> RefreshResult:
    """Ingest the feeds into ``wh``, build every model, run and store the data tests."""
    audit = AuditLog(wh)
    raw = ingest_all(wh, feeds, audit)
    models = publish_marts(wh, raw)
    publish_names(wh)
    wh.replace(REPORT_TABLE, run_data_tests(models))
    report = wh.read(REPORT_TABLE)
    passed, failed = report.agg(F.count_if(F.col("status") == "pass"), F.count_if(F.col("status") == "fail")).first()
    wh.replace(TOTALS_TABLE, wh.spark.range(1).select(F.lit(passed).alias("passed"), F.lit(failed).alias("failed")))
    if failed and raise_on_failure:
        raise RefreshFailed(f"{failed} of 39 data tests failed; marts are published")
    return RefreshResult(report=report, failed_tests=failed, passed_tests=passed)


def resume_refresh(wh: Warehouse, feeds: Feeds) -> DataFrame:
    """Finish a refresh that stopped part-way and return the row counts of every table."""
    refresh_all(wh, feeds, raise_on_failure=False)
    raw = RawTables.from_warehouse(wh)
    return layer_row_counts(raw, stored_models(wh, raw))
