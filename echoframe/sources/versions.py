"""Tables that are replaced as a whole, without a moment in which they are gone.

Every write makes a new folder below the table's path and marks it when it is complete.
Readers take the newest marked folder.  So a table can be rebuilt from itself, a write that
fails leaves the old version in place, and a DataFrame read earlier stays readable.
Older versions are not removed here: whoever runs the storage decides how long they stay.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.sources.snapshot import _fs

COMPLETE = "_complete"


def replace_table(df: DataFrame, path: str, date_of: str | None = None) -> DataFrame:
    """Write ``df`` as the newest version of the table at ``path`` and read it back.

    With ``date_of`` the files are partitioned by the UTC date of that column; rows of one date
    share a few files, however many tasks write.
    """
    spark, columns = df.sparkSession, df.columns
    folder = f"{path.rstrip('/')}/version-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    if date_of:
        df.withColumn("date", F.to_date(date_of)).hint("rebalance", F.col("date")).write.partitionBy("date").parquet(folder)
    else:
        df.write.parquet(folder)
    fs, _, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{folder}/{COMPLETE}"), False).close()
    return spark.read.parquet(folder).select(*columns)


def read_table_version(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``."""
    fs, root, jvm = _fs(spark, path)
    found = [s.getPath().toString() for s in fs.listStatus(root) if s.getPath().getName().startswith("version-")] if fs.exists(root) else []
    complete = [f for f in found if fs.exists(jvm.org.apache.hadoop.fs.Path(f"{f}/{COMPLETE}"))]
    if not complete:
        raise FileNotFoundError(f"no complete version below {path}")
    return spark.read.parquet(max(complete))
