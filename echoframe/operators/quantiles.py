"""Exact and approximate percentiles and descriptive statistics.

Exact percentiles use linear interpolation between order statistics (the
rule of numpy's default ``percentile`` and of SQL ``quantile_cont``): for
probability p over n values the position is h = p·(n−1) and the result
v[floor h] + (h − floor h)·(v[ceil h] − v[floor h]).

Groups of fewer than ``BRACKET_ACCURACY`` values are gathered and sorted.
Larger ones are neither gathered nor fully sorted, and their values stay where
they are.  A sketch first gives a narrow bracket of values around each wanted
position.  Values between two brackets are then moved to the edge of the
bracket below, which leaves the values at the wanted positions as they are,
equal values are counted together, and running counts over the few
different values that remain find the wanted ones.  Approximate percentiles
use the sketch alone (``percentile_approx``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Percentiles reported by the descriptive statistics, with their column names.
STAT_PERCENTILES = [("p05", 0.05), ("p25", 0.25), ("median", 0.5), ("p75", 0.75), ("p95", 0.95)]

STAT_COLUMNS = ["count", "mean", "std", "min", "p05", "p25", "median", "p75", "p95", "max", "missing"]


# Rank error of the sketch behind exact percentiles is below count / BRACKET_ACCURACY; smaller groups are one bracket.
BRACKET_ACCURACY = 100_000
SKETCHES_PER_CORE = 2


def join_groups(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join two tables on group keys, where NULL keys are a group too; without keys ``right`` is a single row."""
    if not keys:
        return left.join(F.broadcast(right), how=how)
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys])
    return left.join(renamed, same, how).drop(*[f"_right_{k}" for k in keys])


def _move_to_brackets(v: Column, accuracy: int, count: int) -> Column:
    """``v`` inside a bracket, else the upper edge of the bracket below, else the lowest edge."""
    low, high = ([F.col("_edges")[i + at] for i in range(0, 2 * count, 2)] for at in (0, 1))
    inside = reduce(lambda a, b: a | b, [v.between(lo, hi) for lo, hi in zip(low, high)])
    nothing = F.lit(None).cast("double")
    below = F.greatest(nothing, *[F.when(hi < v, hi) for hi in high])
    return F.when((F.col("_n") < accuracy) | inside, v).otherwise(F.coalesce(below, F.least(nothing, *low)))


def _positions(probs: list[tuple[str, float]]) -> dict[str, Column]:
    """Where each percentile lies among ``_n`` ordered values, from 0."""
    return {name: F.lit(float(p)) * (F.col("_n") - 1) for name, p in probs}


def _between(low: Column, high: Column, position: Column) -> Column:
    return low + (position - F.floor(position)) * (high - low)


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[tuple[str, float]],
                    count_name: str = "n", accuracy: int = BRACKET_ACCURACY) -> DataFrame:
    """Exact percentiles of non-null ``value`` per group of ``keys``.

    Returns one row per group with at least one value (without ``keys``
    always one row): keys, ``count_name`` and one column per (name,
    probability).  ``accuracy`` sets how narrow the brackets are, never the
    result: a bracket spans about 10 / ``accuracy`` of a group's values.
    """
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    if not keys:
        return _bracketed_quantiles(vals, keys, probs, count_name, accuracy)
    # At most one row per ``accuracy`` values, so small enough to send to every task.
    large = F.broadcast(vals.groupBy(*keys).agg(F.count("_v").alias("_n")).where(F.col("_n") >= accuracy).drop("_n"))
    small = join_groups(vals, large, keys, "left_anti").groupBy(*keys).agg(F.sort_array(F.collect_list("_v")).alias("_all"))
    small = small.withColumn("_n", F.size("_all").cast("long"))

    def value_at(position: Column) -> Column:
        return F.col("_all")[position.cast("int")]

    small = small.select(*keys, F.col("_n").alias(count_name), *[
        _between(value_at(F.floor(h)), value_at(F.ceil(h)), h).alias(name) for name, h in _positions(probs).items()])
    return small.unionByName(_bracketed_quantiles(join_groups(vals, large, keys, "left_semi"), keys, probs, count_name, accuracy))


def _bracketed_quantiles(vals: DataFrame, keys: list[str], probs: list[tuple[str, float]], count_name: str, accuracy: int) -> DataFrame:
    """Percentiles of ``_v`` by brackets, for few groups: their brackets go to every task."""
    edges = [min(1.0, max(0.0, p + side * 4 / accuracy)) for _, p in probs for side in (-1, 1)]
    # One task merges the sketches of a group, so a few tasks per core make them, however many parts the table has.
    few = vals.coalesce(SKETCHES_PER_CORE * vals.sparkSession.sparkContext.defaultParallelism)
    brackets = few.groupBy(*keys).agg(F.count("_v").alias("_n"), F.percentile_approx("_v", edges, accuracy).alias("_edges"))
    moved = join_groups(vals, F.broadcast(brackets), keys).select(*keys, "_n", _move_to_brackets(F.col("_v"), accuracy, len(probs)).alias("_v"))
    counts = moved.groupBy(*keys, "_n", "_v").agg(F.count(F.lit(1)).alias("_c"))
    end = F.sum("_c").over(Window.partitionBy(*keys).orderBy("_v").rowsBetween(Window.unboundedPreceding, 0))
    placed = counts.withColumn("_end", end)

    def value_at(position: Column) -> Column:
        return F.max(F.when((position < F.col("_end")) & (position >= F.col("_end") - F.col("_c")), F.col("_v")))

    position = _positions(probs)
    found = placed.groupBy(*keys).agg(
        F.coalesce(F.max("_n"), F.lit(0)).alias("_n"),
        *[value_at(F.floor(h)).alias(f"_lo_{name}") for name, h in position.items()],
        *[value_at(F.ceil(h)).alias(f"_hi_{name}") for name, h in position.items()])
    return found.select(
        *keys, F.col("_n").alias(count_name),
        *[_between(F.col(f"_lo_{name}"), F.col(f"_hi_{name}"), h).alias(name) for name, h in position.items()])


def unpivot_measures(df: DataFrame, keys: list[str], variables: list[str]) -> DataFrame:
    """Long form ``(keys..., variable, value)``, NULL values kept."""
    return df.select(*keys, *[F.col(v).cast("double") for v in variables]).unpivot(keys, variables, "variable", "value")


def describe(df: DataFrame, keys: list[str], variables: list[str],
             approx: bool = False, accuracy: int = 10000) -> DataFrame:
    """Descriptive statistics per group and variable.

    One row per (keys..., variable) with at least one non-null value:
    count, mean, sample std (NULL for one value), min, p05, p25, median,
    p75, p95, max and missing (NULL values).  Percentiles are exact, or with
    ``approx=True`` from a sketch whose rank error is below count/accuracy.
    """
    long = unpivot_measures(df, keys, variables)
    gk = keys + ["variable"]
    v = F.col("value")
    moments = [F.count(v).alias("count"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"),
               F.min(v).alias("min"), F.max(v).alias("max"), F.count_if(v.isNull()).alias("missing")]
    if approx:
        sketch = F.percentile_approx(v, [p for _, p in STAT_PERCENTILES], accuracy).alias("_q")
        stats = long.groupBy(*gk).agg(*moments, sketch).withColumns(
            {name: F.col("_q")[i] for i, (name, _) in enumerate(STAT_PERCENTILES)})
    else:
        stats = join_groups(long.groupBy(*gk).agg(*moments), exact_quantiles(long, gk, "value", STAT_PERCENTILES), gk)
    return stats.where(F.col("count") > 0).select(*gk, *STAT_COLUMNS)
