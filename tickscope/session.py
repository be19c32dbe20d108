"""Session helpers: a tuned session for command-line runs and the shared work
folder that jobs write tables, checkpoints and stream sinks into."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "tickscope", shuffle_partitions: int | None = None) -> SparkSession:
    """Session with the settings these jobs assume: UTC, adaptive execution
    with skew handling, RocksDB streaming state (state lives off the JVM
    heap, so many symbols do not pressure executors), and no web UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to shared storage. In local mode, when it is
    unset, a fresh local folder is created and registered, so that tests and
    single-machine runs work without configuration.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        existing = sc.getCheckpointDir()
        if existing:
            return existing
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running tickscope jobs on a cluster")
        root = tempfile.mkdtemp(prefix="tickscope-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared work folder for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


# Marker file written last into a result folder to publish it as complete.
COMPLETE_MARKER = "_COMPLETE"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on any file system Spark can reach."""
    fs, p = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that came from ``run_folder`` in this run."""
    fs, p = _hadoop_path(spark, path)
    fs.delete(p, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    fs, p = _hadoop_path(spark, path)
    fs.create(p, True).close()


def child_folders(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Sorted paths of what matches ``pattern`` in ``folder``; none if it does not exist."""
    fs, p = _hadoop_path(spark, f"{folder.rstrip('/')}/{pattern}")
    return sorted(f"{folder.rstrip('/')}/{status.getPath().getName()}" for status in fs.globStatus(p) or [])
