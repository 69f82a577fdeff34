"""Spark session settings and the shared work folder used by jobs that write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins and partition counts at run
# time and splits skewed join partitions (one enrolment may hold a large share of all clicks).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    # Checkpointed intermediate tables go when nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state (one entry per enrolment in the keyed streams and the alert stream) lives
    # in RocksDB on local disk instead of executor memory, with changelog checkpoints so each
    # micro-batch uploads only what changed.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

OUTPUT_DIR_KEY = "cohortscope.output.dir"


def build_session(
    master: str | None = None,
    app_name: str = "cohortscope",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    On a cluster leave ``master`` unset and let the launcher supply it; size
    ``shuffle_partitions`` so one shuffle partition holds about 128 MB of the largest shuffle.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    On a cluster the setting must be present. In local mode (tests, a laptop) a fresh private
    folder is created and registered when the setting is absent.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    registered = spark.sparkContext._jsc.sc().getCheckpointDir()
    if registered.isDefined():
        return (current or registered.get()).rstrip("/")
    if not current:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        current = tempfile.mkdtemp(prefix="cohortscope-")
    spark.sparkContext.setCheckpointDir(current)
    return (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext._jsc.sc().getCheckpointDir().get()).rstrip("/")


def output_dir(spark: SparkSession) -> str:
    """Folder under which report jobs write their tables.

    Taken from the ``cohortscope.output.dir`` setting, else a subfolder of the shared
    checkpoint folder.
    """
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark)}/cohortscope"


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the output folder for one run of one job."""
    return f"{output_dir(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, purpose: str, source: str) -> str:
    """A folder for ``purpose`` that stays the same across runs over the same ``source``.

    Jobs that resume or skip finished work (storing derived tables, merges) use it so a rerun
    finds what an earlier run stored.
    """
    import hashlib

    from cohortscope import __version__

    where = source if "://" in source else os.path.abspath(source)
    digest = hashlib.sha1(f"{__version__}|{where}".encode()).hexdigest()[:16]
    return f"{output_dir(spark)}/{purpose}/{digest}"
