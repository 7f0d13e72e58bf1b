"""Where jobs keep their checkpoints and written tables.

Jobs never pick a machine-local folder.  They work under the shared folder the
cluster names in ``spark.checkpoint.dir`` (read from the session), so a lost
executor or a restarted driver finds every checkpoint and table again.
"""

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured for the session."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return d.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared folder."""
    return f"{shared_dir(spark)}/tradewire/{job}/{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.exists(p)


def local_path(spark: SparkSession, path: str) -> str | None:
    """The path as the operating system knows it, or None if it is on another file system."""
    p, fs = _fs_path(spark, path)
    return fs.makeQualified(p).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def stream_path(spark: SparkSession, path: str) -> str:
    """File streams watch a folder.  A single landed file is watched through a
    glob that matches exactly that file."""
    if is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path
