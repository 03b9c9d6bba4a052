"""Where jobs store intermediate and output tables.

Everything is written below ``spark.checkpoint.dir``, which on a cluster must
be shared storage so that stored tables survive lost executors.  Named tables
and stream progress keep the same path in every session that names the same
folder, so a later session finds what an earlier one stored.  Only a local
session without the setting gets a fresh temporary folder of its own.
"""

from __future__ import annotations

import gc
import hashlib
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_ROOT = "spark.checkpoint.dir"
_intermediates: list[str] = []


def storage_root(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``; a local session without one gets its own."""
    configured = spark.conf.get(_ROOT, None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder) before running jobs"
            )
        configured = tempfile.mkdtemp(prefix="tabclass-")
        spark.conf.set(_ROOT, configured)
    return configured.rstrip("/")


def work_path(spark: SparkSession, name: str, unique: bool = False, source: str | None = None) -> str:
    """A folder for table ``name`` under the storage root.

    With ``unique`` the folder name carries a random suffix, so every call
    gets a fresh folder and nothing has to be removed first.  With
    ``source`` (an input folder) the name carries a tag of that folder, so
    results derived from different inputs never share a folder.
    """
    if source is not None:
        name = f"{name}-{hashlib.sha1(source.rstrip('/').encode('utf-8')).hexdigest()[:12]}"
    suffix = f"-{uuid.uuid4().hex[:12]}" if unique else ""
    return f"{storage_root(spark)}/tables/{name}{suffix}"


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system Spark reads names a folder."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(where).isDirectory()


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at a path of any file system Spark reads."""
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(where)


def completed(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` ended well; a stopped one leaves no success marker."""
    return path_exists(spark, f"{path}/_SUCCESS")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a Parquet folder of its own and return it as stored.

    Used for results that several later steps read: the work behind them runs
    once, survives lost executors, and each reader fetches only the columns
    it needs.  ``release`` removes the folders.
    """
    path = work_path(df.sparkSession, "intermediate", unique=True)
    df.write.parquet(path)
    _intermediates.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished steps before a large next one.

    It does so once the driver's garbage collection finds them unused, which
    may otherwise take longer than the disks last.
    """
    for _ in range(2):
        # The first collection lets go of the finished plans, the second of the shuffles behind them.
        gc.collect()
        spark.sparkContext._jvm.System.gc()
        time.sleep(1)


def release(spark: SparkSession) -> None:
    """Remove the folders ``materialize`` wrote in this process; their tables can't be read afterwards."""
    jvm = spark.sparkContext._jvm
    while _intermediates:
        path = jvm.org.apache.hadoop.fs.Path(_intermediates.pop())
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
