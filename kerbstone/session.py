"""SparkSession configuration for the CLI."""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and projections over all register columns reach this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Capturing the Python call site adds several JVM calls per column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Training and routing run the same plans repeatedly. With a shared class loader and a codegen cache large
    # enough for a full iteration, each plan is compiled only once.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Spark regenerates the plan description after every stage, and the verbose format is slow for wide plans.
    "spark.sql.ui.explainMode": "simple",
}
# Unix domain sockets speed up Python task startup. On a cluster, container paths may exceed the socket path limit.
LOCAL_SETTINGS = {
    "spark.python.unix.domain.socket.enabled": str(os.name == "posix").lower()
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, the value passed to ``spark-submit`` applies."""
    local_settings = (
        LOCAL_SETTINGS if master and master.partition("[")[0] == "local" else {}
    )
    builder = SparkSession.builder.appName("kerbstone").config(
        map={**SETTINGS, **local_settings, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
