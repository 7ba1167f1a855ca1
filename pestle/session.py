"""Spark session configuration tuned for the warehouse jobs.

These settings only affect performance; the library gives the same results on any session.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Beyond 2,000 shuffle partitions Spark averages block sizes, which would hide a skewed partition.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Observed metrics arrive via this listener bus queue, which drops events when it is full.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Each load compiles several hundred codegen stages, most of which the next load can reuse.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# In local mode, tables are small and directory listing is fast.
LOCAL_SETTINGS = {
    "spark.sql.shuffle.partitions": str(os.cpu_count()),
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.buffer.pageSize": "4m",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, it is taken from spark-submit."""
    local_conf = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = SparkSession.builder.appName("pestle").config(
        map={**RECOMMENDED_SETTINGS, **local_conf, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
