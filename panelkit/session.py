"""Session settings and the shared folder for intermediate results.

The jobs rely on adaptive query execution: joins against rule tables turn into
broadcast joins only when Spark has measured the shuffled side as small, and
skewed join partitions (a territory repeated in a third of all rows) are split
at run time.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def create_session(
    master: str | None = None,
    app_name: str = "panelkit",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in RECOMMENDED_CONF.items():
        builder = builder.config(k, v)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra_conf or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Intermediate results that must survive the loss of an executor are written
    here.  Only a local-mode session, where driver and executors share one
    machine, gets a fresh temporary folder when the setting is missing; on a
    cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if not found and sc.master.startswith("local"):
            found = tempfile.mkdtemp(prefix="panelkit-checkpoints-")
        if found:
            sc.setCheckpointDir(found)
            found = sc.getCheckpointDir() or found
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor can reach"
        )
    return found.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder path under the checkpoint folder, unique to this call."""
    return f"{checkpoint_dir(spark)}/panelkit-{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage with a reliable checkpoint.

    Used where a result feeds several sinks or many model fits, so the
    expensive plan is not recomputed and a lost executor does not replay it.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
