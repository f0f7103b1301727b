"""Session settings the jobs are designed for.

On a cluster the platform creates the session; ``recommended_conf`` lists the
settings worth setting there too. ``local_session`` builds a local session for
tests and small runs.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def recommended_conf(shuffle_partitions: int | None) -> dict[str, str]:
    """Settings the jobs are designed for; ``shuffle_partitions`` None leaves the cluster's own."""
    conf = {
        # Times are zoneless and hold UTC; keep the session in UTC too.
        "spark.sql.session.timeZone": "UTC",
        # Runtime re-planning: coalesce small shuffle partitions, split skewed
        # join partitions, and turn joins whose measured side is small into
        # broadcast joins. Only sides under the threshold are ever broadcast.
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Target size of a shuffle partition after coalescing; skewed join
        # partitions above five times the median are split.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(256 * 1024 * 1024),
        "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
        "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Delivery has side effects; a speculative copy of a task would repeat them.
        "spark.speculation": "false",
        "spark.ui.enabled": "false",
    }
    if shuffle_partitions is not None:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    return conf


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 1024 * 1024 * 1024) -> int:
    """A starting ``spark.sql.shuffle.partitions`` for a given input size.

    One partition per ``partition_bytes`` of input (at least 8): shuffles
    carry a pruned projection, a fraction of the input, so this lands near
    the advisory size, and adaptive execution coalesces partitions that turn
    out small. The range partitioning behind exact ranks uses this count too.
    """
    return max(8, -(-input_bytes // partition_bytes))


def local_session(cores: int = 8, checkpoint_dir: str | None = None) -> SparkSession:
    builder = SparkSession.builder.master(f"local[{cores}]").appName("herald")
    for key, value in recommended_conf(cores).items():
        builder = builder.config(key, value)
    builder = builder.config("spark.driver.memory", os.environ.get("HERALD_DRIVER_MEMORY", "8g"))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_shared_folder(spark, checkpoint_dir)
    return spark


def ensure_shared_folder(spark: SparkSession, folder: str | None = None) -> None:
    """Make sure that ``spark.checkpoint.dir`` names a folder for intermediate results.

    A local session without one gets ``folder`` or a new temporary folder. On a
    cluster the folder must be one that all executors share, so a missing
    setting is an error there.
    """
    if not spark.conf.get("spark.checkpoint.dir", None):
        master = spark.sparkContext.master
        if folder is None and not (master == "local" or master.startswith("local[")):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        spark.conf.set("spark.checkpoint.dir", folder or tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.checkpoint.dir"))
