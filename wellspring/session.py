"""Session helpers: where stored tables live, and a ready-made session."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

from wellspring import __version__


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored tables and lineage cuts go there, since it is visible to every
    executor.  The setting itself is used, not the per-context folder Spark
    creates inside it, so a restarted job finds its stored tables again.
    Only a local session with no such setting gets a fresh folder of its own;
    a cluster session without one is an error.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="wellspring-")
    sc.setCheckpointDir(root)
    return root


NAMESPACE_KEY = "spark.wellspring.namespace"


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the checkpoint folder for a named stored table.

    ``spark.wellspring.namespace`` separates the stored tables of independent
    runs, e.g. a fresh rebuild beside a running one.  It defaults to the
    library version, so stores written by one version are not resumed by
    another.
    """
    namespace = spark.conf.get(NAMESPACE_KEY, f"v{__version__}")
    return "/".join([checkpoint_root(spark), "wellspring", namespace, *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path under the checkpoint folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex)


def build_session(app: str = "wellspring", master: str | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    AQE re-plans joins and coalesces partitions at run time, skew-join handling
    splits a hot water system's partitions, the time zone is UTC so that
    dates of timestamps are UTC dates, and streams keep their state on disk
    instead of in executor memory.
    """
    b = (
        SparkSession.builder.appName(app)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    if master or "SPARK_MASTER" in os.environ:
        b = b.master(master or os.environ["SPARK_MASTER"])
    return b.getOrCreate()


#: Bytes of stored columns that one scan task reads; lab results take 20 to 30 times that as rows.
SCAN_BYTES = 16 << 20
#: Bytes of a stored table for each task after a shuffle, if all of its columns are shuffled.
TABLE_BYTES_PER_TASK = 4 << 20
#: Compressed bytes of a shuffle up to which small tasks are joined into one; as rows, system tables take 25 times that.
SHUFFLE_BYTES = 4 << 20

SIZE_LIMITS = {
    "spark.sql.files.maxPartitionBytes": SCAN_BYTES,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": SHUFFLE_BYTES,
}
SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
INITIAL_SHUFFLE_TASKS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def bound_tasks(spark: SparkSession, path: str) -> None:
    """Let no task of the session hold more rows when the table at ``path`` is larger.

    A task's first sort or hash table keeps all of its rows in memory.  Scan
    tasks read ``SCAN_BYTES`` at most, as repetitive tables are stored so tightly
    that Spark's usual 128 MB hold millions of rows.  Shuffles deal rows to a
    fixed number of tasks, so that number is raised to suit the stored size.
    Smaller sizes and larger numbers that are set already stay.  Spark's own
    default number is raised as well.  Spark has these settings per session
    only, not per read.
    """
    as_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for key, most in SIZE_LIMITS.items():
        if as_bytes(spark.conf.get(key)) > most:
            spark.conf.set(key, str(most))
    needed = -(-stored_bytes(spark, path) // TABLE_BYTES_PER_TASK)
    # a default passed to get() would hide Spark's own default
    given = {SHUFFLE_TASKS: spark.conf.get(SHUFFLE_TASKS), INITIAL_SHUFFLE_TASKS: spark.conf.get(INITIAL_SHUFFLE_TASKS, None)}
    for key, tasks in given.items():
        if tasks and int(tasks) < needed:
            spark.conf.set(key, str(needed))


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of the files at ``path``, which may be a pattern; 0 if there are none."""
    p, fs = _hadoop_path(spark, path)
    return sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(p) or ())


def remove_stage(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that this run created with ``fresh_path``."""
    p, fs = _hadoop_path(spark, path)
    fs.delete(p, True)


def stage(spark: SparkSession, df, name: str):
    """Write ``df`` once as parquet to a fresh folder and return (table read back, folder).

    This cuts the lineage: later branches read the stored columns they need
    instead of recomputing the plan, and a lost executor rereads storage.
    """
    path = fresh_path(spark, "stages", name)
    df.write.parquet(path)
    return spark.read.parquet(path), path
