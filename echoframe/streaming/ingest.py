"""Incremental, exactly-once ingest of raw logger files arriving whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.sources.raw_files import load_measurements
from echoframe.streaming.common import path_exists, read_files_stream, run_available


def ingest_files(spark: SparkSession, landing: str, line_schema, table: str, ledger: str,
                 checkpoint: str, max_files_per_trigger: int = 1) -> None:
    """Parse newly arrived raw files into the typed measurement table.

    ``landing`` receives Parquet files of ``(file_name, line_no, line)`` rows,
    each holding whole raw files.  Per micro-batch, files whose name is
    already in the ledger are skipped, the rest are parsed exactly as a
    batch load parses them and appended to ``table``; their names go to
    the ledger.  Both writes land in ``batch=<id>`` folders written with
    overwrite, so a replayed batch rewrites the same rows, and the ledger
    check only looks at earlier batches.  The stream checkpoint records
    which files were consumed, so a restart resumes where it stopped.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.dropDuplicates(["file_name", "line_no"])
        if path_exists(spark, ledger):
            seen = spark.read.parquet(ledger).where(F.col("batch") < batch_id).select("file_name")
            lines = lines.join(seen, "file_name", "left_anti")
        lines = lines.checkpoint(eager=True)
        names = lines.select("file_name").distinct()
        load_measurements(lines).write.mode("overwrite").parquet(f"{table}/batch={batch_id}")
        names.write.mode("overwrite").parquet(f"{ledger}/batch={batch_id}")

    run_available(read_files_stream(spark, landing, line_schema, max_files_per_trigger), handle, checkpoint)
