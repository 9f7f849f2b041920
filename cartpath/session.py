"""Session settings and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


ADVISORY_PARTITION_BYTES = 128 * 1024 * 1024
MAX_INITIAL_PARTITIONS = 100_000


def apply_recommended_conf(spark: SparkSession, input_bytes: int | None = None) -> None:
    """Settings the jobs are designed for: adaptive execution and UTC dates.

    With ``input_bytes`` (see ``input_size``), the initial shuffle partition
    count is sized so that a partition of the raw input is about 128 MiB;
    adaptive execution then coalesces the much narrower shuffled rows
    towards the same advisory size, so partitions fit executor memory at any
    scale without hand tuning.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if input_bytes:
        parts = max(spark.sparkContext.defaultParallelism, -(-input_bytes // ADVISORY_PARTITION_BYTES))
        spark.conf.set("spark.sql.adaptive.coalescePartitions.initialPartitionNum", str(min(parts, MAX_INITIAL_PARTITIONS)))
        spark.conf.set("spark.sql.shuffle.partitions", str(min(parts, MAX_INITIAL_PARTITIONS)))
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(ADVISORY_PARTITION_BYTES))


def input_size(spark: SparkSession, *paths: str) -> int:
    """Total bytes below ``paths`` on any Hadoop-compatible file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    total = 0
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        total += p.getFileSystem(conf).getContentSummary(p).getLength()
    return total


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs that cut lineage or keep streaming state write below it. On a cluster
    it must be set on the session, to a reliable file system that all executors
    share. In local mode, where one machine does everything, a fresh temporary
    folder stands in when it isn't set.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            spark.sparkContext.setCheckpointDir(path)
    if not path and spark.sparkContext.master.startswith("local") and "cluster" not in spark.sparkContext.master:
        path = tempfile.mkdtemp(prefix="checkpoints-")
        spark.sparkContext.setCheckpointDir(path)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a shared folder before running this job"
        )
    return path


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the checkpoint folder for one run's outputs."""
    return f"{checkpoint_dir(spark).rstrip('/')}/cartpath/{label}-{uuid.uuid4().hex}"
