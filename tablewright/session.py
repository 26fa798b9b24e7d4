"""Session settings and the shared work folder.

Every job in this package assumes wall-clock timestamps without a zone and a
session time zone of UTC, so that date and hour extraction never shift values.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every session used with this package should carry.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpoint files (range splits used for global numbering) once
    # the frames that read them are gone.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tablewright",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the package's defaults.

    ``master`` is left to the launcher when None (spark-submit sets it).
    The Spark UI is off: jobs here are batch or headless streams.
    """
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if master:
        builder = builder.master(master)
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage; it is never
    invented there. A local session without the setting gets a fresh private
    folder, which is only meaningful because everything runs on one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage so that "
            "checkpoints and work tables survive executor loss"
        )
    root = tempfile.mkdtemp(prefix="tablewright-")
    log.warning("spark.checkpoint.dir unset on a local session; using %s", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A named folder under the shared checkpoint root for work tables."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return f"{root}/{name}"


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A work folder of its own for one run of job ``name``, so that a later run
    never overwrites tables that an earlier result still reads."""
    return work_dir(spark, f"{name}/{uuid.uuid4().hex}")


def work_dir_for(spark: SparkSession, name: str, source: str) -> str:
    """The work folder of job ``name`` over one input folder, for jobs that go
    on where their last run stopped."""
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    return work_dir(spark, f"{name}/{digest}")
