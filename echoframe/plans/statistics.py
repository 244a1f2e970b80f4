"""Descriptive statistics jobs: whole table, per platform, per time bin, and reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.operators.filters import null_outliers
from echoframe.operators.quantiles import STAT_COLUMNS, describe
from echoframe.operators.resample import BIN, bin_rows
from echoframe.plans.common import with_current
from echoframe.schema import MEASURES
from echoframe.session import use_utc, work_dir
from echoframe.sources.tables import load_current_pings

# Statistics of every measurement over all current pings, for checking against DuckDB.
STATS_REPORT_SQL = """
WITH cur AS (
  SELECT * FROM pings QUALIFY row_number() OVER (PARTITION BY ping_id ORDER BY loaded_at DESC) = 1
), wide AS (
  SELECT ping_id, {measures_nan} FROM cur
), long AS (
  SELECT ping_id, variable, value FROM wide
  UNPIVOT INCLUDE NULLS (value FOR variable IN ({measures}))
)
SELECT variable, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS median,
       quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95, max(value) AS max,
       count(*) - count(value) AS missing
FROM long GROUP BY variable HAVING count(value) > 0
""".format(measures=", ".join(MEASURES),
           measures_nan=", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in MEASURES))


def _stats_select(group: str) -> str:
    return f"""SELECT {group}variable, count(value) AS count, avg(value) AS mean, stddev_samp(value) AS std,
       min(value) AS min, quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.25) AS p25,
       quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95,
       max(value) AS max, count(*) - count(value) AS missing"""


# Per-platform statistics of every measurement, for checking against DuckDB.
DESCRIPTIVE_STATS_BY_PLATFORM_SQL = with_current("""
, wide AS (SELECT ping_id, platform, {measures} FROM cur)
, long AS (SELECT ping_id, platform, variable, value FROM wide
           UNPIVOT INCLUDE NULLS (value FOR variable IN ({measures})))
{select} FROM long GROUP BY platform, variable HAVING count(value) > 0
""".format(measures=", ".join(MEASURES), select=_stats_select("platform, ")))

# Ten-minute pooled depth statistics with z-score outliers nulled.
STATS_BY_TIME_ZSCORE_SQL = with_current("""
, d AS (SELECT ts, depth FROM cur WHERE ts IS NOT NULL)
, m AS (SELECT avg(depth) AS mu, stddev_pop(depth) AS sd FROM d)
, z AS (SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS timestamp,
               CASE WHEN sd > 0 AND abs((depth - mu) / sd) > 3 THEN NULL ELSE depth END AS value FROM d, m)
{select} FROM (SELECT timestamp, 'depth' AS variable, value FROM z)
GROUP BY timestamp, variable HAVING count(value) > 0
""".format(select=_stats_select("timestamp, ")))

# Hourly per-platform statistics of depth and nasc0 with z-score outliers nulled per column.
STATS_BY_TIME_REPORT_SQL = with_current("""
, d AS (SELECT platform, ts, depth, nasc0 FROM cur WHERE ts IS NOT NULL)
, m AS (SELECT avg(depth) AS mu_d, stddev_pop(depth) AS sd_d, avg(nasc0) AS mu_n, stddev_pop(nasc0) AS sd_n FROM d)
, z AS (SELECT platform, time_bucket(INTERVAL 1 HOUR, ts) AS timestamp,
               CASE WHEN sd_d > 0 AND abs((depth - mu_d) / sd_d) > 3 THEN NULL ELSE depth END AS depth,
               CASE WHEN sd_n > 0 AND abs((nasc0 - mu_n) / sd_n) > 3 THEN NULL ELSE nasc0 END AS nasc0 FROM d, m)
, long AS (SELECT platform, timestamp, variable, value FROM z
           UNPIVOT INCLUDE NULLS (value FOR variable IN (depth, nasc0)))
{select} FROM long GROUP BY platform, timestamp, variable HAVING count(value) > 0
""".format(select=_stats_select("platform, timestamp, ")))


# Ten-minute statistics of depth and nasc0 after each outlier rule.
STATS_BY_TIME_OUTLIER_METHOD_SQL = with_current("""
, d AS (SELECT ts, depth, nasc0 FROM cur WHERE ts IS NOT NULL)
, rows AS (SELECT ts, variable, value FROM d UNPIVOT INCLUDE NULLS (value FOR variable IN (depth, nasc0)))
, s AS (SELECT variable, avg(value) AS mu, stddev_pop(value) AS sd, quantile_cont(value, 0.25) AS q1,
               quantile_cont(value, 0.5) AS med, quantile_cont(value, 0.75) AS q3 FROM rows GROUP BY variable)
, m AS (SELECT variable, quantile_cont(abs(value - med), 0.5) AS mad FROM rows JOIN s USING (variable) GROUP BY variable)
, long AS (SELECT method, time_bucket(INTERVAL 10 MINUTE, ts) AS timestamp, variable,
                  CASE WHEN method = 'zscore' AND sd > 0 AND abs((value - mu) / sd) > 3 THEN NULL
                       WHEN method = 'modified_zscore' AND mad > 0 AND abs(0.6745 * (value - med) / mad) > 3 THEN NULL
                       WHEN method = 'iqr' AND (value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) THEN NULL
                       ELSE value END AS value
           FROM rows JOIN s USING (variable) JOIN m USING (variable),
                (VALUES ('zscore'), ('modified_zscore'), ('iqr')) AS rules(method))
{select} FROM long GROUP BY method, timestamp, variable HAVING count(value) > 0
""".format(select=_stats_select("method, timestamp, ")))


def stats_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every measurement column over all current pings.

    Also writes the text report (one block per variable, 3 decimals) to a
    new folder below the shared checkpoint folder.
    """
    use_utc(spark)
    pings = load_current_pings(spark, tables_dir, ["ping_id"] + MEASURES, materialize=True)
    out = work_dir(spark, "stats_report")
    describe(pings, [], MEASURES).write.mode("overwrite").parquet(f"{out}/table")
    stats = spark.read.parquet(f"{out}/table")
    write_stats_text(stats, f"{out}/stats.txt", [])
    return stats


def descriptive_stats_by_platform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics of every measurement column per platform."""
    use_utc(spark)
    pings = load_current_pings(spark, tables_dir, ["ping_id", "platform"] + MEASURES, materialize=True)
    return describe(pings, ["platform"], MEASURES)


def descriptive_stats_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole-table statistics with sketch percentiles (rank error below count/10000)."""
    use_utc(spark)
    pings = load_current_pings(spark, tables_dir, ["ping_id"] + MEASURES)
    return describe(pings, [], MEASURES, approx=True, accuracy=10000)


def stats_by_time(df: DataFrame, keys: list[str], variables: list[str], width: str,
                  approx: bool = False) -> DataFrame:
    """Statistics per (keys..., bin start, variable); bins midnight-aligned, rows without time dropped."""
    binned = bin_rows(df, "ts", width).withColumn("timestamp", F.timestamp_micros(F.col(BIN))).drop(BIN)
    return describe(binned, keys + ["timestamp"], variables, approx=approx)


def stats_by_time_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten-minute statistics of depth over all platforms, z-score outliers (> 3) nulled first."""
    use_utc(spark)
    pings = load_current_pings(spark, tables_dir, ["ping_id", "ts", "depth"], materialize=True)
    pings = pings.where(F.col("ts").isNotNull())
    pings = null_outliers(pings, "depth", "zscore", 3.0)
    return stats_by_time(pings, [], ["depth"], "10min")


def stats_by_time_outlier_method(spark: SparkSession, tables_dir: str, width: str = "10min",
                                 limits: dict[str, float] | None = None) -> DataFrame:
    """Statistics of depth and nasc0 per bin after each outlier rule, to see how far a result depends on the rule.

    ``limits`` names the rules with their thresholds: by default z-score 3,
    modified z-score 3 and 1.5 interquartile ranges.
    """
    use_utc(spark)
    pings = load_current_pings(spark, tables_dir, ["ping_id", "ts", "depth", "nasc0"], materialize=True)
    pings = pings.where(F.col("ts").isNotNull())
    ruled = []
    for method, limit in (limits or {"zscore": 3.0, "modified_zscore": 3.0, "iqr": 1.5}).items():
        rows = pings
        for col in ["depth", "nasc0"]:
            rows = null_outliers(rows, col, method, limit)
        ruled.append(rows.withColumn("method", F.lit(method)))
    together = reduce(DataFrame.unionByName, ruled).checkpoint(eager=True)
    return stats_by_time(together, ["method"], ["depth", "nasc0"], width)


def stats_by_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics of depth and nasc0 per platform with z-score outliers nulled.

    Writes the table as Parquet (reusable), as CSV ordered by platform,
    timestamp, variable, and as a text report grouped by bin; returns the
    table read back from its Parquet copy.
    """
    use_utc(spark)
    out_dir = work_dir(spark, "stats_by_time_report")
    pings = load_current_pings(spark, tables_dir, ["ping_id", "platform", "ts", "depth", "nasc0"],
                               materialize=True)
    pings = pings.where(F.col("ts").isNotNull())
    for col in ["depth", "nasc0"]:
        pings = null_outliers(pings, col, "zscore", 3.0)
    stats = stats_by_time(pings, ["platform"], ["depth", "nasc0"], "1h")
    stats.write.mode("overwrite").parquet(f"{out_dir}/table")
    kept = spark.read.parquet(f"{out_dir}/table")
    write_stats_csv(kept, f"{out_dir}/csv", ["platform", "timestamp", "variable"])
    write_stats_text(kept, f"{out_dir}/text", ["timestamp", "platform"])
    return kept


def stats_by_time_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly statistics of depth and nasc0 per platform with sketch percentiles."""
    use_utc(spark)
    pings = load_current_pings(spark, tables_dir, ["ping_id", "platform", "ts", "depth", "nasc0"])
    return stats_by_time(pings, ["platform"], ["depth", "nasc0"], "1h", approx=True)


def write_stats_csv(stats: DataFrame, path: str, order: list[str]) -> None:
    """CSV with header, rows in ``order`` (a global sort: range partitioned, not one task)."""
    stats.orderBy(*order).write.mode("overwrite").option("header", True).csv(path)


def write_stats_text(stats: DataFrame, path: str, group_cols: list[str]) -> None:
    """Plain-text report: one block per statistics row, values to 3 decimals.

    Blocks are formatted by Spark expressions and written in sorted order.
    """
    lines = [F.format_string("%s: %s", F.lit(c), F.coalesce(F.col(c).cast("string"), F.lit("-")))
             for c in group_cols]
    lines.append(F.format_string("variable: %s", F.col("variable")))
    for c in STAT_COLUMNS:
        if c in ("count", "missing"):
            lines.append(F.format_string(f"  {c}: %d", F.col(c)))
        else:
            lines.append(F.concat(F.lit(f"  {c}: "),
                                  F.coalesce(F.format_string("%.3f", F.col(c)), F.lit("nan"))))
    block = F.concat_ws("\n", *lines)
    (stats.orderBy(*group_cols, "variable").select(block.alias("value"))
     .write.mode("overwrite").text(path))
