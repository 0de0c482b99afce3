"""Session helpers: a local session for development and tests, and the
shared work folder that jobs write intermediate tables to."""

import os
import uuid

from pyspark.sql import SparkSession


def local_session(cores="*", shuffle_partitions=8, app_name="tillroll"):
    """A local session for development and tests (Spark UI off, UTC)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def checkpoint_root(spark):
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir`` or the
    context's checkpoint directory).  Jobs keep their stored tables and
    streaming progress there, never on a machine-local disk."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "No shared folder configured: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root


def work_folder(spark, name):
    """A new, empty folder under the shared checkpoint folder for one run of
    job ``name``."""
    return os.path.join(checkpoint_root(spark), "tillroll", f"{name}-{uuid.uuid4().hex}")
