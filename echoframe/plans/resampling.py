"""Resampling jobs: gap-filled bins, first/last values, named aggregates, gaps, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.functions.timebins import DAY_US, MINUTE_US, floor_bin_us, interval_us, micros
from echoframe.operators.ordered import scan_neighbours
from echoframe.operators.quantiles import exact_quantiles
from echoframe.operators.resample import BIN, bin_rows, fill_bins, first_valid, last_valid, resample
from echoframe.plans.common import with_current
from echoframe.session import result_dir, use_utc
from echoframe.sources.tables import load_current_pings
from echoframe.sources.versions import replace_table

RESAMPLE_MEAN_FILLED_SQL = with_current("""
, b AS (SELECT platform, time_bucket(INTERVAL 30 MINUTE, ts) AS bin, depth, nasc0, backscatter FROM cur WHERE ts IS NOT NULL)
, agg AS (SELECT platform, bin, avg(depth) AS depth, avg(nasc0) AS nasc0, avg(backscatter) AS backscatter, count(*) AS n
          FROM b GROUP BY ALL)
, cal AS (SELECT platform, unnest(generate_series(min(bin), max(bin), INTERVAL 30 MINUTE)) AS bin FROM agg GROUP BY platform)
SELECT cal.platform, cal.bin AS timestamp, depth, nasc0, backscatter, coalesce(n, 0) AS n
FROM cal LEFT JOIN agg USING (platform, bin)
""")

RESAMPLE_FIRST_SQL = with_current("""
, b AS (SELECT platform, time_bucket(INTERVAL 30 MINUTE, ts) AS bin, ts, ping_id, depth FROM cur WHERE ts IS NOT NULL)
, agg AS (SELECT platform, bin, arg_min(depth, (ts, ping_id)) FILTER (WHERE depth IS NOT NULL) AS depth FROM b GROUP BY ALL)
, cal AS (SELECT platform, unnest(generate_series(min(bin), max(bin), INTERVAL 30 MINUTE)) AS bin FROM agg GROUP BY platform)
SELECT cal.platform, cal.bin AS timestamp, depth FROM cal LEFT JOIN agg USING (platform, bin)
""")

AGGREGATE_WORKING_TABLE_SQL = with_current("""
, b AS (SELECT platform, time_bucket(INTERVAL 5 MINUTE, ts) AS bin, depth FROM cur WHERE ts IS NOT NULL)
, agg AS (SELECT platform, bin, avg(depth) AS depth FROM b GROUP BY ALL)
, cal AS (SELECT platform, unnest(generate_series(min(bin), max(bin), INTERVAL 5 MINUTE)) AS bin FROM agg GROUP BY platform)
SELECT cal.platform, cal.bin AS timestamp, depth FROM cal LEFT JOIN agg USING (platform, bin)
""")

RESAMPLE_MULTI_AGG_SQL = with_current("""
, b AS (SELECT platform, time_bucket(INTERVAL 1 HOUR, ts) AS bin, ts, ping_id, nasc0 FROM cur WHERE ts IS NOT NULL)
, agg AS (SELECT platform, bin, quantile_cont(nasc0, 0.5) AS median, stddev_samp(nasc0) AS std, var_samp(nasc0) AS var,
                 min(nasc0) AS min, max(nasc0) AS max, coalesce(sum(nasc0), 0) AS sum,
                 arg_max(nasc0, (ts, ping_id)) FILTER (WHERE nasc0 IS NOT NULL) AS last,
                 count(DISTINCT nasc0) AS nunique
          FROM b GROUP BY ALL)
, cal AS (SELECT platform, unnest(generate_series(min(bin), max(bin), INTERVAL 1 HOUR)) AS bin FROM agg GROUP BY platform)
SELECT cal.platform, cal.bin AS timestamp, median, std, var, min, max, coalesce(sum, 0) AS sum, last,
       coalesce(nunique, 0) AS nunique
FROM cal LEFT JOIN agg USING (platform, bin)
""")

RESAMPLE_7MIN_ANCHOR_SQL = with_current("""
, t0 AS (SELECT platform, date_trunc('day', min(ts)) AS origin FROM cur WHERE ts IS NOT NULL GROUP BY platform)
, b AS (SELECT platform, time_bucket(INTERVAL 7 MINUTE, ts, origin) AS bin, depth
        FROM cur JOIN t0 USING (platform) WHERE ts IS NOT NULL)
, agg AS (SELECT platform, bin, count(*) AS n, avg(depth) AS depth FROM b GROUP BY ALL)
, cal AS (SELECT platform, unnest(generate_series(min(bin), max(bin), INTERVAL 7 MINUTE)) AS bin FROM agg GROUP BY platform)
SELECT cal.platform, cal.bin AS timestamp, coalesce(n, 0) AS n, depth FROM cal LEFT JOIN agg USING (platform, bin)
""")

GAP_REPORT_SQL = with_current("""
, m AS (SELECT DISTINCT platform, time_bucket(INTERVAL 1 MINUTE, ts) AS bin FROM cur WHERE ts IS NOT NULL)
, s AS (SELECT platform, bin, lag(bin) OVER (PARTITION BY platform ORDER BY bin) AS prev FROM m)
SELECT platform, prev + INTERVAL 1 MINUTE AS gap_start, bin AS gap_end,
       CAST(epoch(bin - prev) / 60 AS BIGINT) - 1 AS n_missing
FROM s WHERE prev IS NOT NULL AND bin - prev > INTERVAL 1 MINUTE
""")

DAILY_COVERAGE_SQL = with_current("""
SELECT platform, CAST(ts AS DATE) AS day, count(*) AS n_pings, min(ts) AS first_ts, max(ts) AS last_ts,
       count(DISTINCT time_bucket(INTERVAL 1 MINUTE, ts)) AS active_minutes, count(DISTINCT source_file) AS n_files,
       avg(depth) AS depth_mean
FROM cur WHERE ts IS NOT NULL GROUP BY ALL
""")


def _pings(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    use_utc(spark)
    return load_current_pings(spark, tables_dir, cols)


def resample_mean_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-minute means of depth, nasc0 and backscatter per platform with a row count, gap-filled."""
    pings = _pings(spark, tables_dir, ["ping_id", "platform", "ts", "depth", "nasc0", "backscatter"])
    return resample(pings, ["platform"], "ts", "30min",
                    {"depth": F.avg("depth"), "nasc0": F.avg("nasc0"), "backscatter": F.avg("backscatter"),
                     "n": F.count(F.lit(1))}, zero_fill=["n"])


def resample_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """30-minute bins per platform keeping the first non-null depth in (ts, ping_id) order."""
    pings = _pings(spark, tables_dir, ["ping_id", "platform", "ts", "depth"])
    return resample(pings, ["platform"], "ts", "30min", {"depth": first_valid("depth", ["ts", "ping_id"])})


def resample_multi_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly named aggregates of nasc0 per platform, gap-filled.

    median is exact (by rank, so a crowded bin is never gathered into one
    task); std and var are sample statistics; last is the value of the
    latest ping (ties: largest ping_id); sum and nunique are 0 without values.
    """
    pings = _pings(spark, tables_dir, ["ping_id", "platform", "ts", "nasc0"])
    binned = bin_rows(pings, "ts", "1h")
    v = F.col("nasc0")
    agg = binned.groupBy("platform", BIN).agg(
        F.stddev_samp(v).alias("std"), F.var_samp(v).alias("var"), F.min(v).alias("min"),
        F.max(v).alias("max"), F.sum(v).alias("sum"), last_valid("nasc0", ["ts", "ping_id"]).alias("last"),
        F.count_distinct(v).alias("nunique"))
    med = exact_quantiles(binned, ["platform", BIN], "nasc0", [("median", 0.5)], count_name="_n").drop("_n")
    joined = agg.join(med, ["platform", BIN], "left")
    filled = fill_bins(joined, ["platform"], "1h", zero_fill=["sum", "nunique"])
    return filled.select("platform", "timestamp", "median", "std", "var", "min", "max", "sum", "last", "nunique")


def resample_7min_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """7-minute bins anchored at midnight of each platform's first day, gap-filled.

    7 minutes does not divide a day, so bins depend on the platform's
    origin.  Every 7-minute edge from a midnight lies on a whole minute, so
    rows are first reduced to per-minute partial sums (no per-row join with
    the origin table), and minutes are then folded into 7-minute bins.
    """
    pings = _pings(spark, tables_dir, ["ping_id", "platform", "ts", "depth"])
    width = interval_us("7min")
    minutes = (bin_rows(pings, "ts", "1min")
               .groupBy("platform", BIN)
               .agg(F.count(F.lit(1)).alias("_rows"), F.sum("depth").alias("_sum"),
                    F.count("depth").alias("_cnt")))
    origin = minutes.groupBy("platform").agg((F.min(BIN) - F.pmod(F.min(BIN), F.lit(DAY_US))).alias("_origin"))
    folded = (minutes.join(origin, "platform")
              .withColumn(BIN, floor_bin_us(F.col(BIN), width, F.col("_origin")))
              .groupBy("platform", BIN)
              .agg(F.sum("_rows").alias("n"), F.try_divide(F.sum("_sum"), F.sum("_cnt")).alias("depth")))
    return fill_bins(folded, ["platform"], width, zero_fill=["n"]).select("platform", "timestamp", "n", "depth")


def aggregate_working_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5-minute mean depth per platform, gap-filled, stored as the new working table.

    The table becomes the newest version at its location and the job returns
    it read back, which also cuts lineage.
    """
    pings = _pings(spark, tables_dir, ["ping_id", "platform", "ts", "depth"])
    table = resample(pings, ["platform"], "ts", "5min", {"depth": F.avg("depth")})
    return replace_table(table, result_dir(spark, "working_table", tables_dir))


def gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of empty one-minute bins between each platform's first and last ping.

    Only occupied minutes are materialised; each run is found from the
    previous occupied minute (a distributed ordered scan), so months of
    silence cost one row, not one row per empty minute.
    """
    pings = _pings(spark, tables_dir, ["ping_id", "platform", "ts"])
    occupied = bin_rows(pings, "ts", "1min").select("platform", BIN).distinct()
    with_prev = previous_in_order(occupied, ["platform"], BIN)
    gaps = with_prev.where(F.col("_prev").isNotNull() & (F.col(BIN) - F.col("_prev") > MINUTE_US))
    return gaps.select(
        "platform",
        F.timestamp_micros(F.col("_prev") + F.lit(MINUTE_US)).alias("gap_start"),
        F.timestamp_micros(F.col(BIN)).alias("gap_end"),
        ((F.col(BIN) - F.col("_prev")) / F.lit(MINUTE_US) - 1).cast("bigint").alias("n_missing"))


def gap_report_bins(spark: SparkSession, tables_dir: str, widths: tuple[int, ...] = (10, 420, 3600)) -> DataFrame:
    """Runs of empty bins per platform for each expected bin width in seconds.

    Bins are counted from midnight (UTC) of the platform's first day, without a new start at later midnights.
    """
    pings = _pings(spark, tables_dir, ["ping_id", "platform", "ts"]).where(F.col("ts").isNotNull()).select("platform", "ts")
    first = pings.groupBy("platform").agg(F.unix_micros(F.date_trunc("day", F.min("ts"))).alias("_anchor"))
    width = F.col("bin_seconds") * F.lit(1_000_000)
    occupied = (pings.join(first, "platform")
                .withColumn("bin_seconds", F.explode(F.array(*[F.lit(w).cast("bigint") for w in widths])))
                .withColumn(BIN, F.col("_anchor") + F.floor((F.unix_micros("ts") - F.col("_anchor")) / width) * width)
                .select("bin_seconds", "platform", BIN).distinct())
    with_prev = previous_in_order(occupied, ["bin_seconds", "platform"], BIN).where(F.col(BIN) - F.col("_prev") > width)
    return with_prev.select(
        "bin_seconds", "platform", F.timestamp_micros(F.col("_prev") + width).alias("gap_start"), F.timestamp_micros(F.col(BIN)).alias("gap_end"),
        ((F.col(BIN) - F.col("_prev")) / width - 1).cast("bigint").alias("n_missing"))


def previous_in_order(df: DataFrame, keys: list[str], col: str) -> DataFrame:
    """Add ``_prev``: the greatest value of ``col`` strictly below this row's, per key.

    ``col`` must be unique per key.  Each row is paired with a probe
    ordered just before it; the probe's running maximum over value rows
    therefore stops strictly before the row itself.
    """
    values = df.select(*keys, col).withColumn("_side", F.lit(1))
    probes = df.withColumn("_side", F.lit(0))
    both = values.unionByName(probes, allowMissingColumns=True)
    scanned = scan_neighbours(both, keys, [col, "_side"],
                              before={"_prev": F.when(F.col("_side") == 1, F.col(col))})
    return scanned.where(F.col("_side") == 0).drop("_side")


def daily_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform and UTC day: pings, first and last ping, active minutes, files and mean depth."""
    pings = _pings(spark, tables_dir, ["ping_id", "platform", "source_file", "ts", "depth"])
    rows = pings.where(F.col("ts").isNotNull())
    return rows.groupBy("platform", F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_pings"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count_distinct(floor_bin_us(micros(F.col("ts")), MINUTE_US)).alias("active_minutes"),
        F.count_distinct("source_file").alias("n_files"), F.avg("depth").alias("depth_mean"))
