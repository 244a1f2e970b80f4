"""Row filters and outlier rules: date range, thresholds, z-score, modified z-score, IQR."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoframe.operators.quantiles import exact_quantiles


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row table to every row (a broadcast join whose one side is a single row)."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")
            .drop("_one"))


def _parse_bound(text: str | dt.datetime | dt.date, end: bool) -> dt.datetime:
    if isinstance(text, dt.datetime):
        return text
    if isinstance(text, dt.date):
        text = text.isoformat()
    text = text.strip()
    if re.fullmatch(r"\d{4}-\d{2}-\d{2}", text):
        day = dt.datetime.fromisoformat(text)
        # A bare end date means the last whole second of that day.
        return day + dt.timedelta(days=1, seconds=-1) if end else day
    return dt.datetime.fromisoformat(text.replace("T", " "))


def _ts_literal(value: dt.datetime) -> Column:
    """Timestamp literal read in the session time zone (UTC), folded at planning."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def date_range(df: DataFrame, ts_col: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Keep rows with start <= ts <= end (both inclusive, UTC); NULL times drop.

    A bare end date ``YYYY-MM-DD`` means ``YYYY-MM-DD 23:59:59``, so rows
    later within that final second are excluded.  The bounds are literals,
    so the predicate reaches the Parquet scan.
    """
    cond = F.col(ts_col).isNotNull()
    if start is not None:
        s = _parse_bound(start, end=False)
        cond &= F.col(ts_col) >= _ts_literal(s)
    if end is not None:
        e = _parse_bound(end, end=True)
        cond &= F.col(ts_col) <= _ts_literal(e)
    if start is not None and end is not None and _parse_bound(start, False) > _parse_bound(end, True):
        raise ValueError("start of the date range lies after its end")
    return df.where(cond)


def thresholds(df: DataFrame, col: str, minimum: float | None = None,
               maximum: float | None = None) -> DataFrame:
    """Keep minimum <= col <= maximum; a NULL value drops as soon as a bound is set."""
    if minimum is not None:
        df = df.where(F.col(col) >= F.lit(float(minimum)))
    if maximum is not None:
        df = df.where(F.col(col) <= F.lit(float(maximum)))
    return df


def zscore_outlier(df: DataFrame, col: str, z: float = 3.0, name: str = "is_outlier") -> DataFrame:
    """Flag |(v − mean)/sd| > z with population sd over all non-null values.

    NULL values and a zero or undefined sd flag nothing.
    """
    moments = df.agg(F.avg(col).alias("_mean"), F.stddev_pop(col).alias("_sd"))
    score = F.try_divide(F.col(col) - F.col("_mean"), F.col("_sd"))
    flag = F.coalesce((F.col("_sd") > 0) & (F.abs(score) > F.lit(float(z))), F.lit(False))
    return attach_scalars(df, moments).withColumn(name, flag).drop("_mean", "_sd")


def median_and_mad(df: DataFrame, col: str) -> DataFrame:
    """One row: exact median and median absolute deviation of non-null ``col``."""
    med = exact_quantiles(df, [], col, [("_median", 0.5)], count_name="_n1").drop("_n1")
    dev = attach_scalars(df.select(col), med).withColumn("_absdev", F.abs(F.col(col) - F.col("_median")))
    mad = exact_quantiles(dev, [], "_absdev", [("_mad", 0.5)], count_name="_n2").drop("_n2")
    return attach_scalars(med, mad)


def modified_zscore_outlier(df: DataFrame, col: str, z: float = 3.5, name: str = "is_outlier") -> DataFrame:
    """Flag |0.6745·(v − median)/MAD| > z; NULL values and MAD 0 or NULL flag nothing."""
    stats = median_and_mad(df, col)
    score = F.try_divide(F.lit(0.6745) * (F.col(col) - F.col("_median")), F.col("_mad"))
    flag = F.coalesce((F.col("_mad") > 0) & (F.abs(score) > F.lit(float(z))), F.lit(False))
    return attach_scalars(df, stats).withColumn(name, flag).drop("_median", "_mad")


def iqr_outlier(df: DataFrame, col: str, k: float = 1.5, name: str = "is_outlier") -> DataFrame:
    """Flag values outside [q1 − k·iqr, q3 + k·iqr]; NULL values flag nothing."""
    q = exact_quantiles(df, [], col, [("_q1", 0.25), ("_q3", 0.75)], count_name="_nq").drop("_nq")
    iqr = F.col("_q3") - F.col("_q1")
    flag = F.coalesce((F.col(col) < F.col("_q1") - k * iqr) | (F.col(col) > F.col("_q3") + k * iqr),
                      F.lit(False))
    return attach_scalars(df, q).withColumn(name, flag).drop("_q1", "_q3")


OUTLIER_METHODS = {"zscore": "zscore", "modified_zscore": "modified_zscore",
                   "modified-zscore": "modified_zscore", "mzscore": "modified_zscore", "iqr": "iqr"}


def flag_outliers(df: DataFrame, col: str, method: str, threshold: float | None = None, name: str = "is_outlier") -> DataFrame:
    kind = OUTLIER_METHODS.get(method)
    if kind == "zscore":
        return zscore_outlier(df, col, 3.0 if threshold is None else threshold, name)
    if kind == "modified_zscore":
        return modified_zscore_outlier(df, col, 3.5 if threshold is None else threshold, name)
    if kind == "iqr":
        return iqr_outlier(df, col, 1.5 if threshold is None else threshold, name)
    raise ValueError(f"unknown outlier method {method!r}")


def drop_outliers(df: DataFrame, col: str, method: str, threshold: float | None = None) -> DataFrame:
    """Remove flagged rows; rows with a NULL value stay."""
    return (flag_outliers(df, col, method, threshold, "_outlier")
            .where(~F.col("_outlier")).drop("_outlier"))


def null_outliers(df: DataFrame, col: str, method: str, threshold: float | None = None) -> DataFrame:
    """Replace flagged values by NULL, keeping the rows (they then count as missing)."""
    return (flag_outliers(df, col, method, threshold, "_outlier")
            .withColumn(col, F.when(~F.col("_outlier"), F.col(col))).drop("_outlier"))
