"""Spark session settings the jobs are tuned for.

The operators themselves never create a session; callers pass one in. These helpers
exist so that scripts, tests and jobs start Spark the same way: adaptive execution on
(runtime partition coalescing and skew-join splitting), UTC session time, no web UI.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

# Settings every job relies on. Adaptive execution re-plans joins and shuffle partition
# counts from runtime statistics; skew-join splitting spreads the rows of very frequent keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "revpulse", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.master(master).appName(app_name)
    merged = dict(RECOMMENDED_CONF)
    merged.update(conf or {})
    for key, value in merged.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep restart state write below this folder, which on a
    cluster must be shared storage visible to every executor. Only a local session
    (tests, a laptop) without the setting gets a folder of its own, which is then
    recorded in the session so later calls agree; a cluster session without the
    setting is an error, because a machine-local folder would not survive the loss of
    that machine.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a shared folder before running revpulse jobs")
        import tempfile

        configured = tempfile.mkdtemp(prefix="revpulse-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the checkpoint folder, for job state and lineage-cutting tables."""
    return os.path.join(checkpoint_dir(spark), *parts)
