"""Spark session configuration tuned for these jobs. They also run in any other Spark 4.1 session."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Star schema joins rely on adaptive query execution (AQE) for broadcast joins and skew handling.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Capturing the Python call site of every column operation takes longer than a small job itself.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh overflows the default codegen cache, and a stream needs its generated classes in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and otherwise on the ``spark-submit`` master."""
    builder = SparkSession.builder.appName("voltmart").config(map=SETTINGS)
    if local_cores is not None:
        builder = builder.master(f"local[{local_cores}]").config(
            "spark.sql.shuffle.partitions", local_cores
        )
    return builder.config(map=settings or {}).getOrCreate()
