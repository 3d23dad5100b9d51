"""Session settings and the shared folder for materialised intermediate results.

Jobs that write outputs or cut lineage use the folder named by the
session's ``spark.checkpoint.dir``, which on a cluster is shared storage
every executor can reach. Only a local session may leave it unset; a local
folder is then chosen and set.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, choosing a local one only if none is named."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise ValueError(f"spark.checkpoint.dir must name shared storage when the master is {master}")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="pitchlens-checkpoints-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


#: Folders that materialised() made, one list for each open last_result_kept().
_made: list[list[str]] = []


@contextmanager
def last_result_kept(spark: SparkSession) -> Iterator[None]:
    """Deletes what materialised() writes inside, once all is done, except the last result.

    If the work fails, everything stays.
    """
    own: list[str] = []
    _made.append(own)
    try:
        yield
    finally:
        _made.remove(own)
    for folder in own[:-1]:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
    if _made:
        _made[-1].extend(own[-1:])


def materialised(df: DataFrame, purpose: str) -> DataFrame:
    """The rows of df, written once to the shared folder and read back.

    Later uses read the files instead of computing df again, and a lost
    executor costs no more than rereading them.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    if _made:
        _made[-1].append(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def build_session(master: str | None = None, app_name: str = "pitchlens",
                  shuffle_partitions: int | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for.

    Adaptive execution re-plans at run time: it coalesces the many small
    post-aggregation partitions, splits skewed join partitions, and turns
    joins with a small side into broadcasts. On a large cluster set
    `shuffle_partitions` high (for example data size / 128 MB) and let
    adaptive execution coalesce towards the advisory partition size.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        b = b.config(key, value)
    return b.getOrCreate()
