"""Session settings every job relies on, and the shared working folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Instants are compared and printed in UTC; casts from bad text must fail
# loudly instead of turning into NULL.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to a session and return it."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only
    when it is unset (a local session, a test) is a fresh local folder made
    and registered, so checkpoints and written tables have a home. On a cluster
    an unset folder is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = tempfile.mkdtemp(prefix="panelstack-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and return it with its lineage cut.

    Used where a derived table is read more than once; the folder survives the
    loss of any executor, unlike cached or local copies.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return f"{work_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
