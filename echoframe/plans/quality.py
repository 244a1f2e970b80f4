"""Data-quality checks on the raw ping and fix tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.sources.tables import read_table

REQUIRED_PING_COLUMNS = ["ping_id", "platform", "ts", "depth"]

QUALITY_REPORT_SQL = """
WITH p AS (SELECT count(*) AS n, count(*) FILTER (WHERE ts IS NULL) AS ts_null,
                  count(*) - count(DISTINCT ping_id) AS repeated FROM pings),
f AS (SELECT count(*) AS n, count(*) FILTER (WHERE ts IS NULL) AS ts_null,
             count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS coord_null,
             count(*) FILTER (WHERE lat IS NOT NULL AND (lat < -90 OR lat > 90)) AS lat_bad,
             count(*) FILTER (WHERE lon IS NOT NULL AND (lon < -180 OR lon > 180)) AS lon_bad,
             count(ts) - count(DISTINCT (platform, ts)) FILTER (WHERE ts IS NOT NULL) AS rep_time FROM fixes),
c AS (SELECT 'pings_required_columns' AS "check", 1 AS n_rows, 0 AS n_bad
      UNION ALL SELECT 'pings_ts_null', n, ts_null FROM p
      UNION ALL SELECT 'pings_repeated', n, repeated FROM p
      UNION ALL SELECT 'fixes_ts_null', n, ts_null FROM f
      UNION ALL SELECT 'fixes_coord_null', n, coord_null FROM f
      UNION ALL SELECT 'fixes_lat_range', n, lat_bad FROM f
      UNION ALL SELECT 'fixes_lon_range', n, lon_bad FROM f
      UNION ALL SELECT 'fixes_repeated_time', n, rep_time FROM f)
SELECT "check", CAST(n_rows AS BIGINT) AS n_rows, CAST(n_bad AS BIGINT) AS n_bad, n_bad = 0 AS ok FROM c
"""


def check_rows(pings: DataFrame, fixes: DataFrame) -> DataFrame:
    """One row per check: check name, rows checked, rows failing, ok.

    All counts are single aggregates per table (distinct counts via Spark's
    distinct aggregation, which pre-aggregates before shuffling).  Checks of an
    absent ping column give no row.
    """
    spark = pings.sparkSession
    missing = [c for c in REQUIRED_PING_COLUMNS if c not in pings.columns]
    counts = {"ts": ("ts_null", F.count_if(F.col("ts").isNull()) if "ts" not in missing else None),
              "ping_id": ("repeated", F.count(F.lit(1)) - F.count_distinct("ping_id") if "ping_id" not in missing else None)}
    p = pings.agg(F.count(F.lit(1)).alias("n"), *[c.alias(name) for name, c in counts.values() if c is not None])
    lat, lon = F.col("lat"), F.col("lon")
    f = fixes.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("ts").isNull()).alias("ts_null"),
                  F.count_if(lat.isNull() | lon.isNull()).alias("coord_null"),
                  F.count_if(lat.isNotNull() & ~lat.between(-90.0, 90.0)).alias("lat_bad"),
                  F.count_if(lon.isNotNull() & ~lon.between(-180.0, 180.0)).alias("lon_bad"),
                  (F.count("ts") - F.count_distinct("platform", "ts")).alias("rep_time"))
    required = spark.range(1).select(F.lit("pings_required_columns").alias("check"), F.lit(1).cast("bigint").alias("n_rows"),
                                     F.lit(len(missing)).cast("bigint").alias("n_bad"))
    checks = [("pings_ts_null", p, "ts_null"), ("pings_repeated", p, "repeated"),
              ("fixes_ts_null", f, "ts_null"), ("fixes_coord_null", f, "coord_null"),
              ("fixes_lat_range", f, "lat_bad"), ("fixes_lon_range", f, "lon_bad"),
              ("fixes_repeated_time", f, "rep_time")]
    out = required
    for name, table, col in checks:
        if col not in table.columns:  # the column that it checks is absent, which the first check reports
            continue
        out = out.unionByName(table.select(F.lit(name).alias("check"), F.col("n").cast("bigint").alias("n_rows"),
                                           F.col(col).cast("bigint").alias("n_bad")))
    return out.withColumn("ok", F.col("n_bad") == 0)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Required columns, missing times, repeats and coordinate validity of the raw tables."""
    return check_rows(read_table(spark, tables_dir, "pings"), read_table(spark, tables_dir, "fixes"))
