"""Row filters, outlier rules, derived columns and filter accounting on current pings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.functions.calendar import CALENDAR_FIELDS, calendar_columns
from echoframe.operators.filters import date_range, drop_outliers, iqr_outlier, thresholds
from echoframe.operators.transforms import TransformSpec, natural_log, negate, transform_series
from echoframe.plans.common import with_current
from echoframe.schema import PING_COLUMNS
from echoframe.session import use_utc
from echoframe.sources.tables import load_current_pings, read_table

_ALL = ", ".join(PING_COLUMNS)

DATE_RANGE_FILTER_SQL = with_current(f"""
SELECT {_ALL} FROM cur
WHERE ts >= TIMESTAMP '2024-06-01 00:00:00' AND ts <= TIMESTAMP '2024-06-30 23:59:59'
""")

THRESHOLD_FILTER_SQL = with_current(f"SELECT {_ALL} FROM cur WHERE nasc0 >= 1 AND nasc0 <= 5000")

OUTLIER_DROP_ZSCORE_SQL = with_current(f"""
, m AS (SELECT avg(depth) AS mu, stddev_pop(depth) AS sd FROM cur)
SELECT {_ALL} FROM cur, m
WHERE depth IS NULL OR sd IS NULL OR sd = 0 OR abs((depth - mu) / sd) <= 3
""")

OUTLIER_DROP_MODIFIED_ZSCORE_SQL = with_current(f"""
, med AS (SELECT median(nasc0) AS md FROM cur)
, mad AS (SELECT median(abs(nasc0 - md)) AS mad FROM cur, med)
SELECT {_ALL} FROM cur, med, mad
WHERE nasc0 IS NULL OR mad IS NULL OR mad = 0 OR abs(0.6745 * (nasc0 - md) / mad) <= 3
""")

OUTLIER_FLAG_IQR_SQL = with_current("""
, q AS (SELECT quantile_cont(depth, 0.25) AS q1, quantile_cont(depth, 0.75) AS q3 FROM cur)
SELECT ping_id, depth,
       coalesce(depth < q1 - 1.5 * (q3 - q1) OR depth > q3 + 1.5 * (q3 - q1), false) AS is_outlier
FROM cur, q
""")

TRANSFORM_CHAIN_SQL = with_current("""
, d AS (SELECT * FROM cur WHERE ts >= TIMESTAMP '2024-06-01 00:00:00' AND ts <= TIMESTAMP '2024-08-31 23:59:59')
, m AS (SELECT avg(nasc0) AS mu, stddev_pop(nasc0) AS sd FROM d)
, o AS (SELECT d.* FROM d, m WHERE nasc0 IS NULL OR sd IS NULL OR sd = 0 OR abs((nasc0 - mu) / sd) <= 3)
SELECT ping_id, platform, ts, nasc0, ln(nasc0) AS nasc0_log FROM o WHERE nasc0 >= 0.1 AND nasc0 <= 10000
""")

NEG_LOG_TRANSFORM_SQL = with_current("""
SELECT ping_id, depth, nasc0, -depth AS depth_neg,
       CASE WHEN nasc0 > 0 THEN ln(nasc0) END AS nasc0_log,
       CASE WHEN -depth > 0 THEN ln(-depth) END AS depth_neg_log
FROM cur
""")

TEMPORAL_FEATURES_SQL = with_current("""
SELECT ping_id, ts AS timestamp, hour(ts) AS hour, day(ts) AS day, month(ts) AS month, year(ts) AS year,
       isodow(ts) - 1 AS dayofweek, isodow(ts) - 1 AS weekday, dayofyear(ts) AS dayofyear,
       weekofyear(ts) AS week, quarter(ts) AS quarter, CAST(ts AS DATE) AS date
FROM cur
""")

FILTER_STEP_ACCOUNTING_SQL = with_current("""
, d AS (SELECT * FROM cur WHERE ts >= TIMESTAMP '2024-06-01 00:00:00' AND ts <= TIMESTAMP '2024-08-31 23:59:59')
, m AS (SELECT avg(depth) AS mu, stddev_pop(depth) AS sd FROM d)
, o AS (SELECT d.* FROM d, m WHERE depth IS NULL OR sd IS NULL OR sd = 0 OR abs((depth - mu) / sd) <= 3)
, lo AS (SELECT * FROM o WHERE depth >= 5)
, hi AS (SELECT * FROM lo WHERE depth <= 200)
SELECT 1 AS step, 'current' AS name, (SELECT count(*) FROM pings) AS rows_in, (SELECT count(*) FROM cur) AS rows_out
UNION ALL SELECT 2, 'date', (SELECT count(*) FROM cur), (SELECT count(*) FROM d)
UNION ALL SELECT 3, 'outlier', (SELECT count(*) FROM d), (SELECT count(*) FROM o)
UNION ALL SELECT 4, 'min', (SELECT count(*) FROM o), (SELECT count(*) FROM lo)
UNION ALL SELECT 5, 'max', (SELECT count(*) FROM lo), (SELECT count(*) FROM hi)
""")


def _current(spark: SparkSession, tables_dir: str, cols: list[str] | None = None,
             materialize: bool = False) -> DataFrame:
    use_utc(spark)
    return load_current_pings(spark, tables_dir, cols, materialize=materialize)


def date_range_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pings from 2024-06-01 00:00:00 through 2024-06-30 23:59:59 UTC."""
    return date_range(_current(spark, tables_dir), "ts", "2024-06-01", "2024-06-30")


def threshold_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pings with 1 <= nasc0 <= 5000."""
    return thresholds(_current(spark, tables_dir), "nasc0", 1.0, 5000.0)


def outlier_drop_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pings without depth z-score outliers (|z| > 3, population sd); NULL depth stays."""
    return drop_outliers(_current(spark, tables_dir), "depth", "zscore", 3.0)


def outlier_drop_modified_zscore(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current pings without nasc0 modified z-score outliers (> 3); NULL nasc0 stays."""
    return drop_outliers(_current(spark, tables_dir, materialize=True), "nasc0", "modified_zscore", 3.0)


def outlier_flag_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current ping with a flag for depth outside the 1.5·IQR fences."""
    pings = _current(spark, tables_dir, ["ping_id", "depth"], materialize=True)
    return iqr_outlier(pings, "depth", 1.5, "is_outlier").select(
        "ping_id", "depth", "is_outlier")


def transform_chain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """nasc0 through the chain: summer date range, z-score drop, 0.1 <= nasc0 <= 10000, then ln."""
    pings = _current(spark, tables_dir, ["ping_id", "platform", "ts", "nasc0"])
    spec = TransformSpec(start="2024-06-01", end="2024-08-31", outlier_method="zscore",
                         outlier_threshold=3.0, minimum=0.1, maximum=10000.0, log=True)
    out, name = transform_series(pings, "nasc0", spec)
    return out.select("ping_id", "platform", "ts", "nasc0", F.col(name).alias("nasc0_log"))


def neg_log_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Negated depth, ln(nasc0) and ln(−depth) as new columns; no row is dropped."""
    pings = _current(spark, tables_dir, ["ping_id", "depth", "nasc0"])
    pings, neg = negate(pings, "depth")
    pings, _ = natural_log(pings, "nasc0")
    pings, _ = natural_log(pings, neg)
    return pings.select("ping_id", "depth", "nasc0", "depth_neg", "nasc0_log", "depth_neg_log")


def temporal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Calendar fields of each current ping's UTC time (NULL when the time is NULL)."""
    pings = _current(spark, tables_dir, ["ping_id", "ts"])
    return pings.select("ping_id", F.col("ts").alias("timestamp"),
                        *[c.alias(n) for n, c in calendar_columns(F.col("ts"), CALENDAR_FIELDS).items()])


def filter_step_accounting(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows in and out of each step of the depth filter chain.

    Steps: current versions, summer date range, z-score outliers, depth >= 5,
    depth <= 200.  Every count is a Spark aggregate; the steps share their
    scans through exchange reuse.
    """
    use_utc(spark)
    raw = read_table(spark, tables_dir, "pings")
    cur = load_current_pings(spark, tables_dir, ["ping_id", "ts", "depth"], materialize=True)
    dated = date_range(cur, "ts", "2024-06-01", "2024-08-31")
    kept = drop_outliers(dated, "depth", "zscore", 3.0)
    low = thresholds(kept, "depth", minimum=5.0)
    high = thresholds(low, "depth", maximum=200.0)
    return step_counts([("current", raw, cur), ("date", cur, dated), ("outlier", dated, kept),
                        ("min", kept, low), ("max", low, high)])


def step_counts(steps: list[tuple[str, DataFrame, DataFrame]]) -> DataFrame:
    """One row per step: step number, name, rows in and rows out."""
    rows = []
    for i, (name, before, after) in enumerate(steps, start=1):
        n_in = before.agg(F.count(F.lit(1)).alias("rows_in"))
        n_out = after.agg(F.count(F.lit(1)).alias("rows_out"))
        rows.append(n_in.join(n_out, how="inner").select(
            F.lit(i).alias("step"), F.lit(name).alias("name"), "rows_in", "rows_out"))
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
