"""Series transform chain: date range, outliers, thresholds, negation and logarithm."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from echoframe.operators.filters import date_range, drop_outliers, thresholds


def negate(df: DataFrame, col: str) -> tuple[DataFrame, str]:
    """Add ``<col>_neg`` = −col (NULL stays NULL)."""
    name = f"{col}_neg"
    return df.withColumn(name, -F.col(col).cast("double")), name


def natural_log(df: DataFrame, col: str) -> tuple[DataFrame, str]:
    """Add ``<col>_log`` = ln(col); NULL for NULL, zero or negative values; rows are kept."""
    name = f"{col}_log"
    return df.withColumn(name, F.ln(F.col(col).cast("double"))), name


@dataclass
class TransformSpec:
    """Options of the series transform chain, applied in the order of the fields."""
    start: str | None = None
    end: str | None = None
    outlier_method: str | None = None
    outlier_threshold: float | None = None
    minimum: float | None = None
    maximum: float | None = None
    negative: bool = False
    log: bool = False


def transform_series(df: DataFrame, col: str, spec: TransformSpec,
                     ts_col: str = "ts") -> tuple[DataFrame, str]:
    """Apply date range → outlier drop → minimum → maximum → negate → log.

    Returns the transformed rows and the name of the resulting value
    column (``col``, ``col_neg``, ``col_log`` or ``col_neg_log``).  The
    derived columns exist even when no row is left.
    """
    if spec.start is not None or spec.end is not None:
        df = date_range(df, ts_col, spec.start, spec.end)
    if spec.outlier_method:
        df = drop_outliers(df, col, spec.outlier_method, spec.outlier_threshold)
    df = thresholds(df, col, spec.minimum, spec.maximum)
    name = col
    if spec.negative:
        df, name = negate(df, name)
    if spec.log:
        df, name = natural_log(df, name)
    return df, name
