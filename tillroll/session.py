"""Session settings and shared folders used by the jobs."""

from __future__ import annotations

import tempfile
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Event times carry no zone and mean UTC; pin the session zone to it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Jobs write checkpoints, stream outputs and lineage cuts below it.  When
    the setting is absent on a local master (tests, laptops) a private
    temporary folder is named instead; on a cluster an absent setting is an
    error, since a machine-local folder would not survive a lost executor.
    """
    found = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if found:
        return found.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tillroll-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared folder.

    Stream outputs and their checkpoints belong together; a new run always
    gets new ones so committed batch ids of an old run are never reused.
    """
    return f"{shared_dir(spark)}/tillroll/{name}/{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def make_folder(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this library created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


@contextmanager
def files_on_all_cores(spark: SparkSession) -> Iterator[None]:
    """Let scans divide even a few megabytes among all cores, as far as their files have row groups.

    File streams look up this setting with each micro-batch, so they must end
    within the block.
    """
    key = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, str(64 << 10))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def date_in_name_order(spark: SparkSession, folder: str) -> None:
    """Give the data files of a folder modification times a second apart, in order of their names.

    File streams take files by that time.  HDFS and local disks can set it;
    object stores may not.
    """
    fs, _ = _fs_path(spark, folder)
    files = sorted(matches(spark, f"{folder}/part-*"))
    latest = int(time.time())
    for age, path in enumerate(reversed(files)):
        fs.setTimes(_fs_path(spark, path)[1], (latest - age) * 1000, -1)


def matches(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob pattern, on any Hadoop-compatible file system."""
    fs, p = _fs_path(spark, pattern)
    return sorted(str(f.getPath()) for f in fs.globStatus(p) or ())


def has_match(spark: SparkSession, pattern: str) -> bool:
    return bool(matches(spark, pattern))
