"""Distribution jobs: equal-width and quantile bins, box-plot summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.operators.boxplot import (BOX_COLUMNS, all_equal_width_bins, box_stats, equal_width_bins,
                                         quantile_bins)
from echoframe.operators.filters import drop_outliers
from echoframe.operators.resample import BIN, bin_rows
from echoframe.plans.common import with_current
from echoframe.plans.statistics import STATS_BY_TIME_REPORT_SQL, stats_by_time_report
from echoframe.session import use_utc
from echoframe.sources.tables import load_current_pings

EQUAL_WIDTH_BINS_SQL = with_current("""
, x AS (SELECT depth AS x FROM cur WHERE depth IS NOT NULL)
, s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 7 AS w FROM x)
, b AS (SELECT CASE WHEN w > 0 THEN least(7, greatest(1, CAST(ceil((x - lo) / w) AS INTEGER))) ELSE 1 END AS bin_index
        FROM x, s)
, idx AS (SELECT unnest(range(1, 8)) AS bin_index)
SELECT idx.bin_index,
       CASE WHEN idx.bin_index = 1 THEN lo - 0.001 * (hi - lo) ELSE lo + (idx.bin_index - 1) * w END AS bin_lo,
       lo + idx.bin_index * w AS bin_hi,
       (SELECT count(*) FROM b WHERE b.bin_index = idx.bin_index) AS n
FROM idx, s
""")

QUANTILE_BINS_SQL = with_current("""
, x AS (SELECT nasc0 AS x FROM cur WHERE nasc0 IS NOT NULL)
, e AS (SELECT list_sort(list_distinct([quantile_cont(x, 0), quantile_cont(x, 0.2), quantile_cont(x, 0.4),
                                        quantile_cont(x, 0.6), quantile_cont(x, 0.8), quantile_cont(x, 1)])) AS edges FROM x)
, b AS (SELECT greatest(1, len(list_filter(edges, lambda v: v < x))) AS bin_index FROM x, e)
, idx AS (SELECT unnest(range(1, len(edges))) AS bin_index, edges FROM e)
SELECT CAST(bin_index AS INTEGER) AS bin_index, edges[bin_index] AS bin_lo, edges[bin_index + 1] AS bin_hi,
       (SELECT count(*) FROM b WHERE b.bin_index = idx.bin_index) AS n
FROM idx
""")

BOXPLOT_SUMMARY_SQL = with_current("""
, q AS (SELECT platform, count(nasc0) AS n, quantile_cont(nasc0, 0.25) AS q1, quantile_cont(nasc0, 0.5) AS median,
               quantile_cont(nasc0, 0.75) AS q3 FROM cur WHERE nasc0 IS NOT NULL GROUP BY platform)
SELECT q.platform, n, q1, median, q3,
       min(nasc0) FILTER (WHERE nasc0 >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(nasc0) FILTER (WHERE nasc0 <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE nasc0 < q1 - 1.5 * (q3 - q1) OR nasc0 > q3 + 1.5 * (q3 - q1)) AS n_fliers
FROM cur JOIN q USING (platform) WHERE nasc0 IS NOT NULL
GROUP BY q.platform, n, q1, median, q3
""")


def _box_sql(source: str, group: str) -> str:
    return f"""
, q AS (SELECT {group}, count(y) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median,
               quantile_cont(y, 0.75) AS q3 FROM {source} GROUP BY {group})
SELECT q.*, min(y) FILTER (WHERE y >= q1 - 1.5 * (q3 - q1)) AS whisker_lo,
       max(y) FILTER (WHERE y <= q3 + 1.5 * (q3 - q1)) AS whisker_hi,
       count(*) FILTER (WHERE y < q1 - 1.5 * (q3 - q1) OR y > q3 + 1.5 * (q3 - q1)) AS n_fliers
FROM {source} JOIN q USING ({group}) GROUP BY ALL
"""


# Per-platform box plot of 30-minute mean depth after the z-score filter on bin means.
BOXPLOT_30MIN_SQL = with_current("""
, b AS (SELECT platform, time_bucket(INTERVAL 30 MINUTE, ts) AS bin, avg(depth) AS y
        FROM cur WHERE ts IS NOT NULL GROUP BY ALL HAVING avg(depth) IS NOT NULL)
, m AS (SELECT avg(y) AS mu, stddev_pop(y) AS sd FROM b)
, kept AS (SELECT platform, y FROM b, m WHERE sd IS NULL OR sd = 0 OR abs((y - mu) / sd) <= 3)
""" + _box_sql("kept", "platform"))

# Box plots of 30-minute mean nasc0 in five equal-width bins of 30-minute mean depth.
BOXPLOT_VIEW_SQL = with_current("""
, b AS (SELECT platform, time_bucket(INTERVAL 30 MINUTE, ts) AS bin, avg(nasc0) AS y, avg(depth) AS x
        FROM cur WHERE ts IS NOT NULL GROUP BY ALL)
, v AS (SELECT * FROM b WHERE x IS NOT NULL AND y IS NOT NULL)
, s AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 5 AS w FROM v)
, binned AS (SELECT CASE WHEN w > 0 THEN CAST(least(5, greatest(1, ceil((x - lo) / w))) AS INTEGER) ELSE 1 END
                    AS bin_index, y, lo, hi, w FROM v, s)
, e AS (SELECT bin_index, y,
               CASE WHEN bin_index = 1 THEN lo - 0.001 * (hi - lo) ELSE lo + (bin_index - 1) * w END AS bin_lo,
               lo + bin_index * w AS bin_hi FROM binned)
""" + _box_sql("e", "bin_index, bin_lo, bin_hi"))


def _pings(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    """Current pings, checkpointed: every distribution job reads them more than once."""
    use_utc(spark)
    return load_current_pings(spark, tables_dir, cols, materialize=True)


def equal_width_bins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of current-ping depth (sentinel included) in seven equal-width bins; empty bins kept."""
    pings = _pings(spark, tables_dir, ["ping_id", "depth"])
    binned = equal_width_bins(pings, "depth", 7)
    counts = binned.groupBy("bin_index").agg(F.count(F.lit(1)).alias("n"))
    x = F.col("depth")
    span = pings.where(x.isNotNull()).agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    frame = all_equal_width_bins(span, 7)
    return frame.join(counts, "bin_index", "left").fillna(0, subset=["n"]).select(
        "bin_index", "bin_lo", "bin_hi", "n")


def quantile_bins_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of current-ping nasc0 in five exact quantile bins, coinciding edges merged."""
    pings = _pings(spark, tables_dir, ["ping_id", "nasc0"])
    return quantile_bins(pings, "nasc0", 5)


def quantile_bins_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five quantile bins of nasc0 from sketch edges (exact min and max), exact counts."""
    pings = _pings(spark, tables_dir, ["ping_id", "nasc0"])
    return quantile_bins(pings, "nasc0", 5, approx=True)


def boxplot_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot statistics of raw nasc0 per platform (fliers: :func:`boxplot_fliers`)."""
    return boxplot_summary_with_fliers(spark, tables_dir)[0]


def boxplot_fliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flier rows (ping_id, platform, nasc0) of the per-platform nasc0 box plot."""
    return boxplot_summary_with_fliers(spark, tables_dir)[1]


def boxplot_summary_with_fliers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    pings = _pings(spark, tables_dir, ["ping_id", "platform", "nasc0"])
    stats, fliers = box_stats(pings, ["platform"], "nasc0")
    return stats, fliers.select("ping_id", "platform", "nasc0")


def bin_means(df: DataFrame, width: str, aggs: dict) -> DataFrame:
    """Occupied midnight-aligned bins per platform with the given aggregates (no gap fill)."""
    return (bin_rows(df, "ts", width).groupBy("platform", BIN)
            .agg(*[v.alias(k) for k, v in aggs.items()])
            .withColumn("timestamp", F.timestamp_micros(F.col(BIN))))


def boxplot_30min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box plot per platform of 30-minute mean depth after a z-score filter on the bin means.

    Aggregation comes first: bins are averaged, empty means drop, then
    bins with |z| > 3 over all platforms' bins are removed.
    """
    pings = _pings(spark, tables_dir, ["ping_id", "platform", "ts", "depth"])
    bins = bin_means(pings, "30min", {"y": F.avg("depth")}).where(F.col("y").isNotNull())
    kept = drop_outliers(bins, "y", "zscore", 3.0)
    stats, _ = box_stats(kept, ["platform"], "y")
    return stats


def boxplot_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box plots of 30-minute mean nasc0 grouped into five equal-width bins of 30-minute mean depth."""
    pings = _pings(spark, tables_dir, ["ping_id", "platform", "ts", "depth", "nasc0"])
    bins = bin_means(pings, "30min", {"y": F.avg("nasc0"), "x": F.avg("depth")}).where(
        F.col("x").isNotNull() & F.col("y").isNotNull())
    binned = equal_width_bins(bins, "x", 5)
    stats, _ = box_stats(binned, ["bin_index", "bin_lo", "bin_hi"], "y")
    return stats.select("bin_index", "bin_lo", "bin_hi", *BOX_COLUMNS)


# Box-plot numbers of the hourly medians per variable and month.
STATS_DATASET_MONTHLY_SQL = f"""
WITH o AS (SELECT variable, CAST(date_trunc('month', timestamp) AS DATE) AS month, median AS v FROM ({STATS_BY_TIME_REPORT_SQL}))
, q AS (SELECT variable, month, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
               quantile_cont(v, 0.75) AS q3 FROM o GROUP BY variable, month)
, t AS (SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside FROM o JOIN q USING (variable, month))
SELECT variable, month, n, q1, median, q3, min(v) FILTER (inside) AS whisker_lo, max(v) FILTER (inside) AS whisker_hi,
       count(*) FILTER (NOT inside) AS n_fliers
FROM t GROUP BY ALL"""


def stats_dataset_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the hourly medians of each variable spread in each month: a kept statistics table used as a data set."""
    hourly = stats_by_time_report(spark, tables_dir)
    observed = hourly.select("variable", F.trunc(F.to_date("timestamp"), "month").alias("month"), F.col("median").alias("v"))
    return box_stats(observed, ["variable", "month"], "v")[0]
