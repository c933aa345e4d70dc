"""Session settings and the shared work folder.

Jobs that write (loads, exports, models, quarantine tables, streaming
checkpoints) put their output under the folder named by the session's
``spark.checkpoint.dir`` setting, which on a cluster is shared storage every
executor can reach. Only in a local session without that setting does
:func:`work_root` create a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(
    master: str = "local[*]", shuffle_partitions: int | None = None, app: str = "aerolag", driver_memory: str = "8g"
) -> SparkSession:
    """A session with the settings the jobs assume: adaptive execution (runtime
    broadcast, partition coalescing, skew-join splitting), UTC session zone for
    TIMESTAMP values, and no web UI. ``shuffle_partitions`` is left to Spark
    unless given. ``driver_memory`` applies when this call
    starts the JVM (in local mode it is the executors' memory too)."""
    builder = SparkSession.builder.master(master).appName(app)
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder.config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for job output, the same on every call.

    It is the session's ``spark.checkpoint.dir``, or else the checkpoint folder
    the application has set. A local session that has neither gets a private
    folder; on a cluster a missing setting is an error, because executors could
    not see each other's files in a local one."""
    root = spark.conf.get(_CHECKPOINT_KEY, None)
    context = spark.sparkContext
    if not root:
        if context.getCheckpointDir() is None:
            if not context.master.startswith("local[") and context.master != "local":
                raise ValueError(f"set {_CHECKPOINT_KEY} to a folder that all executors share")
            context.setCheckpointDir(tempfile.mkdtemp(prefix="aerolag-"))
        root = context.getCheckpointDir()
    elif context.getCheckpointDir() is None:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job`` under the work root."""
    return f"{work_root(spark)}/aerolag/{job}/{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def rename_path(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder into place in one file-system rename (atomic on HDFS and
    local disks); fails if the target exists."""
    jvm = spark.sparkContext._jvm
    s = jvm.org.apache.hadoop.fs.Path(src)
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs = s.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(d):
        raise FileExistsError(dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty if it is missing)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]
