"""Streaming 5-minute bin means per platform that follow late and corrected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.functions.timebins import bin_start
from echoframe.plans.storage import compare_versions, upsert_into, with_bucket
from echoframe.sources.tables import nan_to_null
from echoframe.streaming.common import path_exists, read_files_stream, remember, run_available

BIN_WIDTH = "5min"


def bin_table(current: DataFrame) -> DataFrame:
    """Per platform and 5-minute bin: pings, mean depth, mean nasc0 (NaN counts as NULL)."""
    rows = nan_to_null(current.where(F.col("ts").isNotNull()))
    return (rows.withColumn("timestamp", bin_start(F.col("ts"), BIN_WIDTH))
            .groupBy("platform", "timestamp")
            .agg(F.count(F.lit(1)).alias("n_pings"), F.avg("depth").alias("depth_mean"),
                 F.avg("nasc0").alias("nasc0_mean"))
            .withColumn("day", F.to_date("timestamp")))


def stream_bins(spark: SparkSession, landing: str, ping_schema, state: str, bins: str,
                checkpoint: str, max_files_per_trigger: int = 1) -> None:
    """Maintain the bin table from a stream of ping loads.

    Per micro-batch, one comparison with the keyed state table of current pings
    (latest ``loaded_at`` per ping_id, bucket-partitioned) finds the buckets that
    change and the UTC days that are touched: those of the new versions and of the
    versions they replace.  Both are noted under the batch's number.  Then the
    batch is upserted into the state, and the noted days are recomputed from it
    and written over the bin table's day partitions (dynamic partition
    overwrite).  A batch repeated after a failure finds its notes again, so
    replays and restarts neither lose nor double-count rows.  Each day is written
    once, in a few files, with a mark that :func:`read_bins` leaves out.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.checkpoint(eager=True)

        def find_touched() -> DataFrame:
            rows = batch.select(F.to_date("ts").alias("day"), F.lit(None).cast("int").alias("_bucket"))
            if path_exists(spark, state):
                old = spark.read.parquet(state).withColumn("day", F.to_date("ts"))
                compared = compare_versions(old, with_bucket(batch), columns=("day",)).where("_in_batch")
                # A row without an id leaves the day of an earlier one as it is.
                rows = rows.unionByName(compared.select(F.when(F.col("ping_id").isNotNull(), F.col("day")).alias("day"),
                                                        F.when(F.col("_changed"), F.col("_bucket")).alias("_bucket")))
            return rows.distinct()

        touched = remember(spark, f"{checkpoint}/touched/{batch_id}", find_touched)
        days = touched.where("day IS NOT NULL").select("day").distinct()
        upsert_into(spark, state, batch, changed=touched.where("_bucket IS NOT NULL").select("_bucket").distinct())
        current = spark.read.parquet(state).drop("_bucket")
        pings = current.withColumn("day", F.to_date("ts")).join(days, "day", "left_semi").drop("day")
        # The mark has the day's partition replaced even if no ping is left.
        marks = days.withColumn("n_pings", F.lit(0).cast("long"))
        (bin_table(pings).unionByName(marks, allowMissingColumns=True).hint("rebalance", F.col("day"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(bins))

    run_available(read_files_stream(spark, landing, ping_schema, max_files_per_trigger), handle, checkpoint)


def read_bins(spark: SparkSession, bins: str) -> DataFrame:
    """The bins of all days: ``platform``, ``timestamp``, ``n_pings``, ``depth_mean``, ``nasc0_mean``."""
    return spark.read.parquet(bins).where("n_pings > 0").drop("day")
