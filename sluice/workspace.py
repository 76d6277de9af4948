"""Shared working folders for jobs that write and read back.

Every executor must see these folders, so they live under the folder the
cluster names in ``spark.checkpoint.dir``.  The setting is read from the
session.  Only a local-mode session without the setting (a test or a laptop)
gets a fresh temporary folder of its own; a cluster session without it is an
error, because a machine-local folder would be invisible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, set up if missing in local mode."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        sc.setCheckpointDir(conf)
        return conf.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write working data need a folder "
            "shared by all executors (set spark.checkpoint.dir to an HDFS/S3/ABFS path)"
        )
    local = tempfile.mkdtemp(prefix="sluice-checkpoint-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir().rstrip("/")


def new_workdir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder path under the shared root for one run of one job.

    The folder is not created; Spark writers create it on first write.
    """
    return f"{checkpoint_root(spark)}/sluice/{purpose}-{uuid.uuid4().hex[:12]}"


def rename_folder(spark: SparkSession, path: str, to: str) -> None:
    """Rename a finished folder; on HDFS and local disks this happens at once or not at all."""
    jvm = spark.sparkContext._jvm
    source = jvm.org.apache.hadoop.fs.Path(path)
    fs = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(source, jvm.org.apache.hadoop.fs.Path(to)):
        raise OSError(f"cannot rename {path} to {to}")


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all it holds; only for folders that the caller made itself in this run."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def scale_settings(total_cores: int, input_bytes: int, target_partition_bytes: int = 256 << 20,
                   large_stream_state: bool = False) -> dict[str, str]:
    """Spark settings for a run over ``input_bytes`` on ``total_cores`` cores.

    Shuffles start with enough partitions that each holds about
    ``target_partition_bytes`` (at least two per core) and AQE coalesces the
    small ones and splits skewed ones at run time; file scans are split at
    the same size, so a task's input and its shuffle share fit in executor
    memory without spilling much.  With ``large_stream_state`` streaming
    state (the dedupe keys) lives in RocksDB on local disk instead of the
    JVM heap; it is slower for small state and set before a stream's first
    start, since a checkpoint keeps its state store kind.
    """
    shuffle = max(2 * total_cores, -(-input_bytes // target_partition_bytes))
    size = str(target_partition_bytes)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": size,
        "spark.sql.shuffle.partitions": str(shuffle),
        "spark.sql.files.maxPartitionBytes": size,
        **({"spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"} if large_stream_state else {}),
    }


def path_is_dir(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder (a table stored as many files)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()
