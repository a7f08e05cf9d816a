"""Utilities for Hadoop-compatible file systems, checkpointing and shared scratch storage."""

from __future__ import annotations

import atexit
import posixpath
import shutil
import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if


def _get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def file_size(spark: SparkSession, path: str) -> int:
    """Return the file size in bytes, or 0 if the path is a folder or does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).getLen() if fs.isFile(hadoop_path) else 0


def folder_size(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes = b"") -> None:
    """Create a small file via a staging path, so readers never see a partial write."""
    staging_path = f"{posixpath.dirname(path)}/_staging-{unique_name()}"
    fs, hadoop_path = _get_fs_and_path(spark, staging_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    move(spark, staging_path, path)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted names of files and folders in ``folder`` that match a glob pattern."""
    fs, glob_path = _get_fs_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(glob_path) or ()
    )


def list_subfolders(spark: SparkSession, path: str, depth: int = 1) -> list[str]:
    """Return the sorted relative paths of subfolders at ``depth``, skipping hidden ones as Spark does."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName()
        for status in fs.listStatus(hadoop_path)
        if status.isDirectory()
    )
    visible_names = sorted(name for name in names if not name.startswith(("_", ".")))
    if depth == 1:
        return visible_names
    return [
        f"{name}/{subpath}"
        for name in visible_names
        for subpath in list_subfolders(spark, f"{path}/{name}", depth - 1)
    ]


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    make_folder(spark, posixpath.dirname(target))
    if not fs.rename(_get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the contents of ``source`` into ``target``, which may already contain files."""
    if not exists(spark, target):
        move(spark, source, target)
        return
    fs, source_path = _get_fs_and_path(spark, source)
    for name in [status.getPath().getName() for status in fs.listStatus(source_path)]:
        move(spark, f"{source}/{name}", f"{target}/{name}")


def write_once(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> bool:
    """Write ``rows`` as Parquet unless ``path`` exists, and return whether they were written.

    Output is written to a staging folder and renamed on completion. An interrupted job exposes
    no partial data to readers and is safe to retry.
    """
    spark = rows.sparkSession
    if exists(spark, path):
        return False
    staging_path = f"{posixpath.dirname(path)}/_staging-{unique_name()}"
    rows.write.partitionBy(*partition_by).parquet(staging_path)
    move(spark, staging_path, path)
    return True


def unique_name() -> str:
    """Generate a random name that is valid for folders, tables and databases."""
    return uuid.uuid4().hex[:16]


def shared_folder(spark: SparkSession) -> str:
    """This application's part of ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out. It gets a temporary folder that
    lasts as long as the process.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="vidlake-")
            atexit.register(shutil.rmtree, folder, ignore_errors=True)
        sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{shared_folder(spark)}/work-{unique_name()}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_count(
    rows: DataFrame, *conditions: Column
) -> tuple[DataFrame, *tuple[int, ...]]:
    """Checkpoint a DataFrame, counting total rows and matches for each condition in the same pass."""
    count_exprs = [count("*"), *map(count_if, conditions)]
    observed_df = rows.observe("counts", *count_exprs)
    checkpointed_df = checkpoint(observed_df)
    # Read from the executed plan: Observation blocks on a listener event that a busy session may drop.
    metrics = observed_df._jdf.queryExecution().observedMetrics().apply("counts")
    return checkpointed_df, *map(metrics.getLong, range(len(count_exprs)))


def checkpoint_and_release(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame and immediately trigger cleanup of its shuffle files.

    Otherwise, files from large shuffles fill the executors' disks until garbage collection runs.
    """
    checkpointed_df = checkpoint(rows)
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df
