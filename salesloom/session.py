"""Session helpers: a tuned local session for command-line use and tests, and
the shared-storage conventions (checkpoint and output folders) every job uses.

Jobs never pick storage locations of their own. They read what the cluster
names in its settings: ``spark.checkpoint.dir`` for lineage cuts and
``spark.sql.warehouse.dir`` for written tables. A location is only set here
when the session leaves it unset (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings the jobs are designed for. AQE re-plans joins from measured
#: shuffle sizes (so a dimension is broadcast only when it proves small) and
#: splits skewed partitions of hot keys such as a wholesale account.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # One BLAS thread per task slot; the slots already use every core.
    "spark.executorEnv.OPENBLAS_NUM_THREADS": "1",
    "spark.executorEnv.OMP_NUM_THREADS": "1",
    "spark.executorEnv.MKL_NUM_THREADS": "1",
}


def local_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "salesloom",
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Build (or return) a local session with the recommended settings.

    When no checkpoint folder is configured, a fresh private one under the
    system temporary folder is used; that is only suitable for a single
    machine, which is what a local session is.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.driver.memory"] = os.environ.get("SALESLOOM_DRIVER_MEMORY", "8g")
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if not spark.conf.get("spark.checkpoint.dir", None):
        local_dir = tempfile.mkdtemp(prefix="salesloom-ckpt-")
        spark.conf.set("spark.checkpoint.dir", local_dir)
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """The folder lineage cuts are written to; returns it.

    It is the session's ``spark.checkpoint.dir``. When that is unset, a
    ``checkpoints`` folder under ``spark.sql.warehouse.dir`` (shared storage
    on a cluster) is used. Sessions without a local context (Spark Connect)
    use the server's own checkpoint setting.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    try:
        context = spark.sparkContext
    except Exception:
        return path
    current = context.getCheckpointDir()
    if current:
        return current
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/salesloom/checkpoints"
    context.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably so later stages do not recompute it.

    The data is checkpointed to the shared checkpoint folder, which survives
    the loss of executors. (Caching is avoided on purpose: a cached plan
    keeps all its shuffle partitions, while a checkpointed one lets adaptive
    execution merge small ones.)
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def output_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's written tables under the warehouse folder.

    Each run gets its own folder, so reruns never overwrite or delete earlier
    output; the catalog entries are switched to the newest run instead.
    """
    base = spark.conf.get("spark.sql.warehouse.dir")
    return f"{base.rstrip('/')}/salesloom/{name}/run-{uuid.uuid4().hex[:12]}"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
