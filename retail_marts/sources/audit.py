"""The append-only load audit log."""

from __future__ import annotations

import logging
import threading
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retail_marts.sources.warehouse import Warehouse

LOG_TABLE = "raw_api_ingestion_log"

AUDIT_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("load_key", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_loaded", T.IntegerType()),
    T.StructField("started_at", T.TimestampType()),
    T.StructField("finished_at", T.TimestampType()),
    T.StructField("error_message", T.StringType()),
])

_ATTEMPT = "source_name string, target_table string, load_key long, status string, rows_loaded int, error_message string"

_log = logging.getLogger(__name__)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


class AuditLog:
    """One row per load attempt and target table, appended and never rewritten."""

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse
        self._appending = threading.Lock()

    def read(self) -> DataFrame:
        return self.warehouse.read_appended(LOG_TABLE, AUDIT_SCHEMA)

    def append(self, attempts: DataFrame, started_at: datetime) -> None:
        """Append ``attempts`` (source_name, target_table, load_key, status, rows_loaded,
        error_message). Log ids continue after the largest stored one. A failure to
        write is reported and swallowed: logging never fails a load."""
        with self._appending:
            self._append(attempts, started_at)

    def _append(self, attempts: DataFrame, started_at: datetime) -> None:
        try:
            base = self.read().agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
            order = Window.orderBy("target_table", "load_key")
            rows = attempts.select(
                (F.lit(base) + F.row_number().over(order)).cast("long").alias("log_id"),
                "source_name", "target_table", F.col("load_key").cast("long").alias("load_key"),
                "status", F.col("rows_loaded").cast("int").alias("rows_loaded"),
                F.lit(started_at).cast("timestamp").alias("started_at"),
                F.lit(utc_now()).cast("timestamp").alias("finished_at"),
                "error_message",
            )
            self.warehouse.append(LOG_TABLE, rows)
        except Exception as exc:  # logging must never fail the load it describes
            _log.warning("could not write audit rows: %s", exc)

    def append_error(self, source_name: str, target_tables: tuple[str, ...], started_at: datetime, error: Exception) -> None:
        """Append a FAILED attempt per table for a load that raised ``error``; no load key is known."""
        rows = [(source_name, table, None, "FAILED", 0, f"{type(error).__name__}: {error}"[:1000]) for table in target_tables]
        self.append(self.warehouse.spark.createDataFrame(rows, _ATTEMPT), started_at)


def attempts(
    units: DataFrame, source_name: str, target_table: str, count_col: str = "rows"
) -> DataFrame:
    """Audit rows from a per-unit summary (``load_key``, ``count_col``, ``error_message``)."""
    failed = F.col("error_message").isNotNull()
    return units.select(
        F.lit(source_name).alias("source_name"),
        F.lit(target_table).alias("target_table"),
        "load_key",
        F.when(failed, "FAILED").otherwise("SUCCESS").alias("status"),
        F.when(failed, 0).otherwise(F.col(count_col)).cast("int").alias("rows_loaded"),
        "error_message",
    )
