"""Session settings and the shared work folder.

Jobs that write intermediate snapshots or streaming checkpoints put them under
``spark.checkpoint.dir``: on a cluster that setting names shared storage that
survives the loss of any executor. Only when it is unset (a local session, as
in tests) does :func:`work_root` create a private folder and set it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on: adaptive execution re-plans joins from
# runtime sizes (broadcast only when a side is measured below the threshold)
# and splits skewed shuffle partitions; ANSI mode makes bad casts fail loudly.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shuffle partitions are coalesced or split toward this size, so the same
    # jobs fit executor memory from test scale to full scale.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.ansi.enabled": "true",
}


def build_session(app_name: str = "ledgerline", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    quiet = {"spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false"}
    for key, value in {**DEFAULT_CONF, **quiet, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for snapshots and checkpoints.

    Reads ``spark.checkpoint.dir`` from the session. When unset, which only
    happens in local sessions, a private folder is created and recorded both
    in the conf and in the SparkContext so ``DataFrame.checkpoint`` works too.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} must name shared storage on a cluster")
        root = tempfile.mkdtemp(prefix="ledgerline-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{work_root(spark)}/{job}/{uuid.uuid4().hex}"
