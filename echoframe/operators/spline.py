"""Penalised cubic B-spline (P-spline) trend of a series, per key.

The trend is Σ c_j B_j(x) over uniform cubic B-splines with knots every
``knot_spacing`` units of x, fitted by least squares with a second-difference
penalty λ·Σ (c_j − 2c_{j+1} + c_{j+2})² (Eilers & Marx 1996).  Each point
touches four basis functions, so the normal equations BᵀB and Bᵀy are
banded and follow from fourteen sums per knot interval; only the small
banded system (one row per interval) is solved per key in NumPy, and the
four coefficients of each interval are joined back to evaluate the trend.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echoframe.session import checkpoint_root


def _basis(u):
    """The four uniform cubic B-spline values at local coordinate u in [0, 1)."""
    return [(1 - u) ** 3 / 6, (3 * u ** 3 - 6 * u ** 2 + 4) / 6, (-3 * u ** 3 + 3 * u ** 2 + 3 * u + 1) / 6, u ** 3 / 6]


def _solver(key_names: list[str], penalty: float):
    """Per-key banded solve of (BᵀB + λDᵀD) c = Bᵀy, as a closure shipped by value."""

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        import numpy as np
        m = int(pdf["_m"].iloc[0])
        band = np.zeros((4, m))  # band[d, i] = A[i, i + d]
        rhs = np.zeros(m)
        at = pdf["_k"].to_numpy(np.int64)
        for p in range(4):
            np.add.at(rhs, at + p, pdf[f"_r{p}"])
            for q in range(p, 4):
                np.add.at(band[q - p], at + p, pdf[f"_v{p}{q}"])
        d2 = np.zeros((3, m))  # λ·DᵀD for second differences, bands 0..2
        for k in range(m - 2):
            idx = [k, k + 1, k + 2]
            w = [1.0, -2.0, 1.0]
            for p in range(3):
                for q in range(p, 3):
                    d2[q - p, idx[p]] += penalty * w[p] * w[q]
        band[:3] += d2
        # Banded Cholesky (bandwidth 3), then forward and back substitution.
        lo = np.zeros((4, m))
        for i in range(m):
            s = band[0, i] - sum(lo[d, i - d] ** 2 for d in range(1, 4) if i - d >= 0)
            lo[0, i] = np.sqrt(max(s, 1e-300))
            for d in range(1, 4):
                if i + d < m:
                    t = band[d, i] - sum(lo[d + e, i - e] * lo[e, i - e] for e in range(1, 4 - d) if i - e >= 0)
                    lo[d, i] = t / lo[0, i]
        z = np.zeros(m)
        for i in range(m):
            z[i] = (rhs[i] - sum(lo[d, i - d] * z[i - d] for d in range(1, 4) if i - d >= 0)) / lo[0, i]
        c = np.zeros(m)
        for i in range(m - 1, -1, -1):
            c[i] = (z[i] - sum(lo[d, i] * c[i + d] for d in range(1, 4) if i + d < m)) / lo[0, i]
        out = pd.DataFrame({"_k": np.arange(m - 3, dtype=np.int64)} | {f"_c{p}": c[p:m - 3 + p] for p in range(4)})
        for k in key_names:
            out[k] = pdf[k].iloc[0]
        return out

    return solve


def spline_trend(df: DataFrame, keys: list[str], x_col: str, y_col: str, knot_spacing: float,
                 penalty: float = 1.0, out_col: str = "trend") -> DataFrame:
    """Add ``out_col``: the P-spline trend of y on x per key (NULL where x is NULL or the key has no y)."""
    checkpoint_root(df.sparkSession)
    kept = df.checkpoint(eager=True)
    valid = kept.where(F.col(x_col).isNotNull())
    span = valid.groupBy(*keys).agg(F.min(x_col).alias("_x0"), F.max(x_col).alias("_x1"))
    span = span.withColumn("_m", (F.floor((F.col("_x1") - F.col("_x0")) / F.lit(knot_spacing)) + 4).cast("long"))
    s = (F.col(x_col) - F.col("_x0")) / F.lit(knot_spacing)
    pts = valid.join(span, keys).withColumn("_k", F.floor(s).cast("long")).withColumn("_u", s - F.col("_k"))
    b = _basis(F.col("_u"))
    system = pts.where(F.col(y_col).isNotNull()).groupBy(*keys, "_m", "_k").agg(
        *[F.sum(b[p] * b[q]).alias(f"_v{p}{q}") for p in range(4) for q in range(p, 4)],
        *[F.sum(b[p] * F.col(y_col)).alias(f"_r{p}") for p in range(4)])
    key_fields = [f for f in span.schema.fields if f.name in keys]
    schema = T.StructType([T.StructField("_k", T.LongType())]
                          + [T.StructField(f"_c{p}", T.DoubleType()) for p in range(4)] + key_fields)
    coef = system.groupBy(*keys).applyInPandas(_solver(keys, penalty), schema)
    trend = pts.join(coef, [*keys, "_k"], "left").withColumn(out_col, sum(b[p] * F.col(f"_c{p}") for p in range(4)))
    missing = kept.where(F.col(x_col).isNull()).withColumn(out_col, F.lit(None).cast("double"))
    return trend.select(*df.columns, out_col).unionByName(missing)
