"""Box-plot statistics and equal-width / quantile binning as data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoframe.operators.filters import attach_scalars
from echoframe.operators.quantiles import exact_quantiles

BOX_COLUMNS = ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_fliers"]


def box_stats(df: DataFrame, keys: list[str], value: str, whis: float = 1.5) -> tuple[DataFrame, DataFrame]:
    """Box-plot numbers per group and the flier rows.

    Quartiles are exact (linear interpolation); whiskers are the most
    extreme values inside [q1 − whis·iqr, q3 + whis·iqr]; fliers lie
    outside.  Returns ``(stats, fliers)``; ``fliers`` keeps the input columns.
    """
    q = exact_quantiles(df, keys, value, [("q1", 0.25), ("median", 0.5), ("q3", 0.75)])
    iqr = F.col("q3") - F.col("q1")
    fences = q.withColumns({"_lo": F.col("q1") - whis * iqr, "_hi": F.col("q3") + whis * iqr})
    v = F.col(value)
    rows = df.where(v.isNotNull())
    tagged = rows.join(fences.select(*keys, "_lo", "_hi"), keys) if keys else attach_scalars(
        rows, fences.select("_lo", "_hi"))
    inside = (v >= F.col("_lo")) & (v <= F.col("_hi"))
    whiskers = tagged.groupBy(*keys).agg(
        F.min(F.when(inside, v)).alias("whisker_lo"), F.max(F.when(inside, v)).alias("whisker_hi"),
        F.count_if(~inside).alias("n_fliers"))
    stats = (fences.join(whiskers, keys) if keys else attach_scalars(fences, whiskers))
    stats = stats.select(*keys, *BOX_COLUMNS)
    fliers = tagged.where(~inside).drop("_lo", "_hi")
    return stats, fliers


def equal_width_bins(df: DataFrame, value: str, bins: int, keep: list[str] | None = None) -> DataFrame:
    """Assign non-null values to ``bins`` equal-width right-closed bins over [min, max].

    bin_index = ceil((x − lo)/w) clamped to 1..bins (lo joins bin 1; w = 0
    puts every value in bin 1).  Adds bin_index, bin_lo, bin_hi; the first
    lower edge is lowered by 0.1 % of the range as in pandas' cut.
    """
    x = F.col(value)
    rows = df.where(x.isNotNull())
    span = rows.agg(F.min(x).alias("_lo"), F.max(x).alias("_hi"))
    with_span = attach_scalars(rows, span)
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    idx = F.when(w > 0, F.least(F.lit(bins), F.greatest(F.lit(1), F.ceil((x - F.col("_lo")) / w)))).otherwise(1)
    return bin_edges(with_span.withColumn("bin_index", idx.cast("int")), bins).drop("_lo", "_hi")


def bin_edges(df: DataFrame, bins: int) -> DataFrame:
    w = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))
    i = F.col("bin_index")
    lo = F.when(i == 1, F.col("_lo") - F.lit(0.001) * (F.col("_hi") - F.col("_lo"))).otherwise(
        F.col("_lo") + (i - 1) * w)
    return df.withColumns({"bin_lo": lo, "bin_hi": F.col("_lo") + i * w})


def all_equal_width_bins(span: DataFrame, bins: int) -> DataFrame:
    """Every bin 1..bins with its edges, from a one-row ``_lo``/``_hi`` table."""
    idx = span.select("_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin_index"))
    return bin_edges(idx, bins).select("bin_index", "bin_lo", "bin_hi")


def quantile_edges(df: DataFrame, value: str, bins: int, approx: bool = False,
                   accuracy: int = 10000) -> DataFrame:
    """One row with ``_edges``: the distinct 0, 1/bins, …, 1 percentiles of non-null values.

    Exact edges interpolate linearly; approximate edges come from a sketch
    with exact minimum and maximum.
    """
    probs = [i / bins for i in range(bins + 1)]
    if approx:
        x = F.col(value)
        inner = probs[1:-1]
        agg = df.where(x.isNotNull()).agg(F.min(x).alias("_mn"), F.max(x).alias("_mx"),
                                          F.percentile_approx(x, inner, accuracy).alias("_mid"))
        edges = F.concat(F.array("_mn"), F.col("_mid"), F.array("_mx"))
        return agg.select(F.array_distinct(F.array_sort(edges)).alias("_edges"))
    q = exact_quantiles(df, [], value, [(f"_e{i}", p) for i, p in enumerate(probs)])
    return q.select(F.array_distinct(F.array(*[F.col(f"_e{i}") for i in range(len(probs))])).alias("_edges"))


def quantile_bins(df: DataFrame, value: str, bins: int, approx: bool = False) -> DataFrame:
    """Counts per quantile bin: bin_index = number of edges strictly below x, at least 1."""
    edges = quantile_edges(df, value, bins, approx)
    x = F.col(value)
    rows = attach_scalars(df.where(x.isNotNull()).select(value), edges)
    idx = F.greatest(F.lit(1), F.size(F.filter("_edges", lambda e: e < x)))
    counts = rows.groupBy(idx.cast("int").alias("bin_index")).agg(F.count(F.lit(1)).alias("n"))
    frame = edges.select(F.posexplode(F.slice("_edges", F.lit(2), F.size("_edges"))).alias("_p", "bin_hi"), "_edges").select(
        (F.col("_p") + 1).cast("int").alias("bin_index"), F.col("_edges")[F.col("_p")].alias("bin_lo"), "bin_hi")
    return frame.join(counts, "bin_index", "left").fillna(0, subset=["n"]).select(
        "bin_index", "bin_lo", "bin_hi", "n")
