"""Session helpers: the shared working folder and the reliable checkpoint location.

Jobs that write intermediate or result tables put them under the folder that the cluster
names in ``spark.checkpoint.dir``; that folder is shared by all executors, so a lost executor
never takes a written table with it. Local runs and tests set the option themselves.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    This is ``spark.checkpoint.dir`` when the cluster sets it. Otherwise the SparkContext's
    own checkpoint folder, if one was set; failing that, a fresh folder under /tmp for a
    local master (one machine, so local disk is shared by all tasks). On a cluster without
    either setting this is an error.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        import tempfile

        fallback = tempfile.mkdtemp(prefix="cadence-checkpoints-", dir="/tmp")
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir().rstrip("/")


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared checkpoint location for one job run."""
    return f"{checkpoint_root(spark)}/cadence-{purpose}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem object and Path for ``path`` (works for any cluster storage)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_fs(spark, path)
    return bool(fs.exists(hpath))


def folders_matching(spark: SparkSession, pattern: str) -> list[str]:
    """The folders that a glob matches, in order."""
    fs, hpath = hadoop_fs(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(hpath) or () if s.isDirectory())


def has_success_mark(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` was completed."""
    return path_exists(spark, f"{folder}/_SUCCESS")


def has_data_file(spark: SparkSession, folder: str) -> bool:
    """Whether a data file lies directly in ``folder``; hidden and marker files are none."""
    return first_data_file(spark, folder) is not None


def first_data_file(spark: SparkSession, folder: str) -> str | None:
    """The name of a data file in ``folder``; the listing stops there, however many there are."""
    fs, hpath = hadoop_fs(spark, folder)
    entries = fs.listStatusIterator(hpath)
    while entries.hasNext():
        status = entries.next()
        if status.isFile() and not status.getPath().getName().startswith(("_", ".")):
            return status.getPath().getName()
    return None


def move_partition_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files of a table partitioned by one column into the same partitions of
    ``target``, on the same storage. Files that were moved before are no longer there."""
    fs, root = hadoop_fs(spark, source)
    new_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for partition in fs.listStatus(root):
        if not partition.isDirectory() or "=" not in partition.getPath().getName():
            continue
        folder = new_path(f"{target}/{partition.getPath().getName()}")
        fs.mkdirs(folder)
        for file in fs.listStatus(partition.getPath()):
            if not fs.rename(file.getPath(), new_path(folder, file.getPath().getName())):
                raise OSError(f"could not move {file.getPath()} to {folder}")
