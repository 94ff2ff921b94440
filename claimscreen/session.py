"""Spark session defaults and the shared work folder.

``build_session`` only fills in settings that the cluster has not set, so a
job submitted with its own configuration keeps it.  ``work_root`` reads the
shared folder named by ``spark.checkpoint.dir``; jobs write their stage tables
and checkpoints below it, never to a machine-local folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs rely on; applied only where the session leaves them unset.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "claimscreen", master: str | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the job's defaults applied where unset."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Set the runtime SQL defaults on an existing session where they are unset."""
    for key, value in SESSION_DEFAULTS.items():
        if key == "spark.ui.enabled":
            continue
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    # Dates and instants are compared in UTC throughout.
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    # The context's own folder is a new one below the configured folder in every session, so no later session finds it.
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Shared folder for stage tables and checkpoints.

    It is read from the session.  Only a local-mode session, whose one machine
    is the whole cluster, gets a fresh temporary folder when none is set; on a
    real cluster an unset folder is an error.
    """
    root = checkpoint_dir(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set: jobs need a shared folder for their "
                "stage tables and checkpoints"
            )
        root = tempfile.mkdtemp(prefix="claimscreen-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")
