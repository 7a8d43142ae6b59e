"""Session settings and shared folders.

All time logic in the library is defined in UTC, so jobs pin the session time
zone.  Jobs that write intermediate tables put them in a fresh folder under the
cluster's shared checkpoint folder (``spark.checkpoint.dir``); a temporary folder
is only created when the setting is absent and the session runs on one machine.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "hitlens") -> SparkSession:
    """A session configured the way the library expects (UTC, AQE on, UI off)."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Dates, months and folders are UTC throughout; make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, registered for checkpoints.

    The cluster names it in ``spark.checkpoint.dir`` (or the context already has
    a checkpoint folder).  A session on a single machine without the setting gets
    a temporary folder; on a cluster that would be invisible to other machines,
    so there the setting is required.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or context.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[[^,\]]*(,[^\]]*)?\])?", context.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all machines of {context.master} share")
        root = tempfile.mkdtemp(prefix="hitlens-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path under the shared root for one run of a job."""
    root = shared_root(spark)
    return os.path.join(root, f"{label}-{uuid.uuid4().hex[:12]}")


def checkpoint(df: DataFrame) -> DataFrame:
    """A reliable checkpoint of ``df`` in the shared folder (cuts lineage, survives lost executors)."""
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Gives a function that stores a DataFrame as a compressed table in the shared folder and reads it back.

    The tables last until the block ends, so what is returned from it must not depend on them.
    """
    folder, count = fresh_dir(spark, label), 0

    def store(df: DataFrame) -> DataFrame:
        nonlocal count
        count += 1
        path = os.path.join(folder, str(count))
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield store
    finally:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
