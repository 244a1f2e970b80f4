"""Gap-filled resampling into fixed time bins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoframe.functions.timebins import floor_bin_us, interval_us, micros

BIN = "_bin"


def bin_calendar(spans: DataFrame, keys: list[str], first_col: str, last_col: str,
                 width_us: int, chunk_bins: int = 1024) -> DataFrame:
    """Every bin start from first to last (inclusive) per key, as ``_bin`` micros.

    Generation is two-level: chunks of ``chunk_bins`` bins are exploded and
    spread over the cluster first, then each chunk expands to its bins, so
    a key spanning years of minute bins is not generated by one task.
    """
    step = width_us * chunk_bins
    chunks = (spans.select(*keys, F.col(last_col).alias("_last"),
                           F.explode(F.sequence(F.col(first_col), F.col(last_col), F.lit(step))).alias("_c"))
              .repartition(*[F.col(k) for k in keys], F.col("_c")))
    return chunks.select(
        *keys,
        F.explode(F.sequence(F.col("_c"),
                             F.least(F.col("_c") + F.lit(width_us * (chunk_bins - 1)), F.col("_last")),
                             F.lit(width_us))).alias(BIN))


def bin_rows(df: DataFrame, ts_col: str, width: str | int, origin_us: Column | int = 0) -> DataFrame:
    """Drop rows without time and add ``_bin`` (bin start in microseconds)."""
    w = interval_us(width)
    return (df.where(F.col(ts_col).isNotNull())
            .withColumn(BIN, floor_bin_us(micros(F.col(ts_col)), w, origin_us)))


def fill_bins(binned: DataFrame, keys: list[str], width: str | int,
              zero_fill: list[str] | None = None, out_col: str = "timestamp") -> DataFrame:
    """Add empty bins between each key's first and last occupied bin.

    ``binned`` holds one row per occupied (keys, ``_bin``).  Columns in
    ``zero_fill`` (counts, sums) become 0 in empty bins; all others NULL.
    """
    w = interval_us(width)
    spans = binned.groupBy(*keys).agg(F.min(BIN).alias("_first"), F.max(BIN).alias("_last"))
    calendar = bin_calendar(spans, keys, "_first", "_last", w)
    full = calendar.join(binned, [*keys, BIN], "left")
    if zero_fill:
        full = full.fillna(0, subset=zero_fill)
    rest = [c for c in binned.columns if c not in keys and c != BIN]
    return full.select(*keys, F.timestamp_micros(F.col(BIN)).alias(out_col), *rest)


def resample(df: DataFrame, keys: list[str], ts_col: str, width: str | int,
             aggs: dict[str, Column], zero_fill: list[str] | None = None,
             fill: bool = True) -> DataFrame:
    """Aggregate rows into midnight-aligned bins per key; optionally gap-fill."""
    binned = bin_rows(df, ts_col, width).groupBy(*keys, BIN).agg(
        *[v.alias(k) for k, v in aggs.items()])
    if fill:
        return fill_bins(binned, keys, width, zero_fill)
    return binned.select(*keys, F.timestamp_micros(F.col(BIN)).alias("timestamp"),
                         *[k for k in aggs])


def first_valid(value: str, order: list[str]) -> Column:
    """Value of the earliest row (by ``order``) whose value is non-null."""
    return F.min(F.when(F.col(value).isNotNull(),
                        F.struct(*[F.col(c) for c in order], F.col(value).alias("_x"))))["_x"]


def last_valid(value: str, order: list[str]) -> Column:
    """Value of the latest row (by ``order``) whose value is non-null."""
    return F.max(F.when(F.col(value).isNotNull(),
                        F.struct(*[F.col(c) for c in order], F.col(value).alias("_x"))))["_x"]


def named_aggregate(name: str, col: str, order: list[str] | None = None):
    """Aggregate expression for a function name used in resampling and cell grouping.

    ``first``/``last`` take the earliest/latest non-null value by ``order``
    (a deterministic replacement for arbitrary first/last); ``median`` is
    Spark's exact median, meant for bounded groups such as time bins or
    cells; ``std``/``var`` are sample statistics.
    """
    c = F.col(col)
    order = order or ["ts"]
    table = {
        "mean": lambda: F.avg(c), "avg": lambda: F.avg(c), "count": lambda: F.count(c),
        "sum": lambda: F.sum(c), "min": lambda: F.min(c), "max": lambda: F.max(c),
        "median": lambda: F.median(c), "std": lambda: F.stddev_samp(c), "var": lambda: F.var_samp(c),
        "nunique": lambda: F.count_distinct(c), "size": lambda: F.count(F.lit(1)),
        "first": lambda: first_valid(col, order), "last": lambda: last_valid(col, order),
    }
    if name not in table:
        raise ValueError(f"unknown aggregate {name!r}; choose from {sorted(table)}")
    return table[name]()


def aggregate_by_time(df: DataFrame, keys: list[str], ts_col: str, width: str | int,
                      functions: dict[str, str], fill: bool = True) -> DataFrame:
    """Resample with ``{column: function name}``; only the named columns survive."""
    aggs = {col: named_aggregate(fn, col, [ts_col]) for col, fn in functions.items()}
    zero = [c for c, fn in functions.items() if fn in ("count", "size", "sum", "nunique")]
    return resample(df, keys, ts_col, width, aggs, zero_fill=zero, fill=fill)
