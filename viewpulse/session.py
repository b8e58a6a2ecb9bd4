"""Where jobs keep their working state: under the cluster's shared checkpoint folder.

Stateful jobs (streams, the versioned running totals, exports) and
``DataFrame.checkpoint`` write below the folder the session names in
``spark.checkpoint.dir``, which on a cluster is shared storage visible to
every executor.  Each run takes a fresh sub-folder, so runs never collide and
nothing has to be cleared.

A session without that setting is refused on a cluster.  In local mode
(``local[...]`` master, one machine) a fresh temporary folder is used
instead, which is what tests and single-machine runs need.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def _configured(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    return sc.getCheckpointDir() or sc.getConf().get(CHECKPOINT_KEY, None) or spark.conf.get(CHECKPOINT_KEY, None)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The checkpoint folder of the session, set to a temporary one only in local mode."""
    root = _configured(spark)
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_KEY} is not set: name a shared folder for job state")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="viewpulse-local-checkpoint-"))
    return sc.getCheckpointDir().rstrip("/")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session."""
    return ensure_checkpoint_dir(spark)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/viewpulse/{job}/{uuid.uuid4().hex}"


def cluster_settings(input_bytes: int, target_partition_bytes: int = 256 << 20) -> dict[str, str]:
    """Session settings for a run over ``input_bytes`` of event data.

    Scans split files into ``target_partition_bytes`` pieces; shuffles start
    with enough partitions for the largest exchange (the keyed export and the
    payload packer move every event once) and adaptive execution coalesces
    them at run time and splits skewed partitions of joins.
    """
    shuffle_partitions = max(200, input_bytes // target_partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(int(shuffle_partitions)),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
