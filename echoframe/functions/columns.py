"""Column naming and selection helpers for measurement tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

# Columns that hold time and position, never measurements.
NON_MEASURE_COLUMNS = {"timestamp", "ts", "latitude", "longitude", "position_matched"}


def normalise_names(df: DataFrame) -> DataFrame:
    """Lower-case and trim every column name; two columns mapping to one name is an error."""
    new = [c.strip().lower() for c in df.columns]
    if len(set(new)) != len(new):
        raise ValueError(f"column names collide after normalising: {df.columns}")
    return df.toDF(*new)


def rename_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename columns by a mapping such as ``{"time": "timestamp"}``; missing names are ignored."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def resolve_column(df: DataFrame, name: str, aliases: dict[str, str] | None = None) -> str:
    """An existing column wins; otherwise the alias target; otherwise the name unchanged."""
    if name in df.columns:
        return name
    target = (aliases or {}).get(name)
    return target if target is not None else name


def measurement_columns(df: DataFrame) -> list[str]:
    """Numeric columns that are not time or position fields."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in NON_MEASURE_COLUMNS]


def choose_plot_column(df: DataFrame, requested: str | None, fallback: bool = False) -> str:
    """The requested column; with ``fallback`` a missing one falls back to backscatter, depth, or
    the first measurement column."""
    if requested and requested in df.columns:
        return requested
    if not fallback:
        raise ValueError(f"column {requested!r} not found")
    for candidate in ["backscatter", "depth"] + measurement_columns(df):
        if candidate in df.columns:
            return candidate
    raise ValueError("no measurement column to plot")


def to_number(df: DataFrame, columns: list[str]) -> DataFrame:
    """Coerce columns to double: unparseable text and NaN become NULL."""
    out = df.withColumns({c: F.col(c).cast("string").try_cast("double") for c in columns})
    return out.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in columns})
