"""Day-partitioned snapshots of a table with a save time, and their expiry."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_echoframe_snapshot"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath, jvm


def write_snapshot(df: DataFrame, root: str, ts_col: str, saved_at: dt.datetime | None = None) -> str:
    """Write ``df`` plus ``saved_at`` under ``root/saved=<epoch micros>/``, partitioned by UTC date.

    Returns the snapshot folder.  A marker file identifies folders written
    here, so expiry never touches anything else below ``root``.
    """
    spark = df.sparkSession
    when = saved_at or dt.datetime.now(dt.timezone.utc)
    micros = int(when.timestamp() * 1_000_000)
    folder = f"{root.rstrip('/')}/saved={micros}"
    (df.withColumn("saved_at", F.timestamp_micros(F.lit(micros)))
     .withColumn("date", F.to_date(ts_col)).sortWithinPartitions("date")
     .write.mode("overwrite").partitionBy("date").parquet(folder))
    fs, _, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{MARKER}"), True).close()
    return folder


def _snapshot_folders(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    fs, hroot, jvm = _fs(spark, root)
    if not fs.exists(hroot):
        return []
    found = []
    for status in fs.listStatus(hroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("saved="):
            marker = jvm.org.apache.hadoop.fs.Path(f"{status.getPath().toString()}/{MARKER}")
            if fs.exists(marker):
                found.append((int(name.split("=", 1)[1]), status.getPath().toString()))
    return sorted(found)


def read_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The most recent complete snapshot below ``root`` (without the partition column)."""
    folders = _snapshot_folders(spark, root)
    if not folders:
        raise FileNotFoundError(f"no snapshot below {root}")
    return spark.read.parquet(folders[-1][1]).drop("date")


def expire_snapshots(spark: SparkSession, root: str, older_than: dt.timedelta,
                     now: dt.datetime | None = None) -> list[str]:
    """Delete snapshot folders (marked as written by :func:`write_snapshot`) saved before now − age."""
    cutoff = int(((now or dt.datetime.now(dt.timezone.utc)) - older_than).timestamp() * 1_000_000)
    removed = []
    for micros, path in _snapshot_folders(spark, root):
        if micros < cutoff:
            fs, hpath, _ = _fs(spark, path)
            fs.delete(hpath, True)
            removed.append(path)
    return removed
