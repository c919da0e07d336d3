"""Session settings the jobs rely on, and the shared folder they write into."""

from __future__ import annotations

import math
import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job assumes: UTC dates, adaptive execution (runtime broadcast choice,
# partition coalescing and skew-join splitting), ANSI arithmetic, and a RocksDB state
# store for streams, whose exact, watermark-free state can outgrow executor memory.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}

PARTITION_BYTES = 256 * 1024 * 1024


def sizing_conf(input_bytes: int, total_cores: int, partition_bytes: int = PARTITION_BYTES) -> dict[str, str]:
    """Scan and shuffle sizing for a cluster reading ``input_bytes`` with ``total_cores`` task slots.

    Scans split files into ``partition_bytes`` pieces.  Shuffles start with one partition
    per GiB of input (at least two waves of tasks, at most 100k) and adaptive execution
    coalesces them towards ``partition_bytes``, so a partition fits in executor memory
    whatever the filters and aggregations leave of the input.
    """
    initial = min(100_000, max(2 * total_cores, math.ceil(input_bytes / (1024**3))))
    return {
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(initial),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * partition_bytes),
    }


def build_session(master: str | None = None, app_name: str = "riskfeatures", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that save tables or checkpoints put them under this folder so that every
    executor sees them and a lost executor loses nothing.  On a cluster the setting is
    required.  Only a local-mode session (one machine, so any folder is shared) without
    the setting gets a fresh temporary folder of its own.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        value = tempfile.mkdtemp(prefix="riskfeatures-local-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")
