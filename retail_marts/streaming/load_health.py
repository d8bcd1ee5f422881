"""Load health kept current as audit rows stream in.

A streaming aggregation per source and target table: counts, loaded rows, and
the latest status by ``(started_at, log_id)``. The aggregation state lives in
the query's checkpoint, so a restart neither loses nor double-counts a row, and
a row written late still wins when its ``started_at`` is the latest. Each
trigger replaces the stored report with the complete, small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retail_marts.plans.reports import load_health
from retail_marts.sources.warehouse import Warehouse
from retail_marts.streaming.ingest import feed_stream

REPORT = "reports/load_health"


def stream_load_health(spark: SparkSession, folder: str, wh: Warehouse, available_now: bool = True,
                       **options) -> DataFrame | None:
    """Maintain ``reports/load_health`` in ``wh`` from the audit rows landing in ``folder``."""
    health = load_health(feed_stream(spark, folder, "ingestion_log", **options))
    writer = (
        health.writeStream.outputMode("complete")
        .foreachBatch(lambda batch, epoch_id: wh.replace(REPORT, batch))
        .option("checkpointLocation", f"{wh.root}/checkpoints/load_health")
    )
    if not available_now:
        writer.start()
        return None
    writer.trigger(availableNow=True).start().awaitTermination()
    return wh.read(REPORT)
