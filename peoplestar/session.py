"""Session helpers: recommended settings and the shared checkpoint folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job expects. AQE re-plans joins and partition counts from
#: runtime statistics, converts small sides to broadcast joins only after it has
#: measured them, and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "peoplestar",
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The folder must be visible to every executor (a cluster file system), so it
    is never invented here: a session without the setting is a configuration
    error. The SparkContext is pointed at the folder if it is not already.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured and sc.master.startswith("local"):
        # Single-machine session: executors share this machine's disk.
        configured = tempfile.mkdtemp(prefix="peoplestar-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs "
            "that cut lineage (surrogate keys, running averages, change application)")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df):
    """Materialise ``df`` to the shared checkpoint folder and cut its lineage.

    Used where a plan is read twice and must give the same rows both times
    (sampled range boundaries, partition ids) and where lost executors must not
    force a recomputation of a long lineage.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
