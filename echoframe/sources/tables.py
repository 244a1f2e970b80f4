"""Typed survey tables and their current (latest-load) view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from echoframe.schema import PING_COLUMNS
from echoframe.session import checkpoint_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def nan_to_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn floating NaN into NULL so that aggregates skip it."""
    floating = {f.name for f in df.schema.fields if isinstance(f.dataType, (DoubleType, FloatType))}
    targets = [c for c in (columns or df.columns) if c in floating]
    if not targets:
        return df
    return df.withColumns({c: F.when(~F.isnan(F.col(c)), F.col(c)) for c in targets})


def current_pings(pings: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per ping_id: the version with the greatest ``loaded_at``.

    Repeated loads with equal ``loaded_at`` are identical copies, so the
    row picked by ``max_by(..., loaded_at)`` is fully determined.  The
    aggregate has a map-side partial step: copies of a hot ping collapse
    before the shuffle, and only the requested columns travel.  NaN
    measurements become NULL.
    """
    wanted = [c for c in (columns or PING_COLUMNS) if c != "ping_id"]
    payload = ["loaded_at"] + [c for c in wanted if c != "loaded_at"]
    latest = (nan_to_null(pings.select("ping_id", *payload))
              .groupBy("ping_id")
              .agg(F.max_by(F.struct(*payload), F.col("loaded_at")).alias("_v")))
    return latest.select("ping_id", *[F.col(f"_v.{c}").alias(c) for c in wanted])


def load_current_pings(spark: SparkSession, tables_dir: str, columns: list[str] | None = None,
                       materialize: bool = False) -> DataFrame:
    """Current pings of the table folder; ``materialize`` checkpoints them for jobs that read them
    several times, so the dedupe shuffle runs once."""
    cur = current_pings(read_table(spark, tables_dir, "pings"), columns)
    if materialize:
        checkpoint_root(spark)
        cur = cur.checkpoint(eager=True)
    return cur


def coordinate_in_range(lat: Column, lon: Column) -> tuple[Column, Column]:
    """Latitude outside [-90, 90] or longitude outside [-180, 180] becomes NULL."""
    return (F.when(lat.between(-90.0, 90.0), lat), F.when(lon.between(-180.0, 180.0), lon))


def valid_fixes(fixes: DataFrame) -> DataFrame:
    """Fixes with a time and both coordinates present and in range."""
    lat, lon = coordinate_in_range(F.col("lat"), F.col("lon"))
    return (nan_to_null(fixes)
            .withColumns({"lat": lat, "lon": lon})
            .where(F.col("ts").isNotNull() & F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def clean_track(fixes: DataFrame) -> DataFrame:
    """One position per (platform, timestamp).

    Fixes without time drop; out-of-range coordinates count as NULL; fixes
    of equal time are averaged per coordinate over non-null values.  Rows
    with both coordinates NULL stay, so callers can see lost fixes.
    """
    lat, lon = coordinate_in_range(F.col("lat"), F.col("lon"))
    return (nan_to_null(fixes.select("platform", "ts", "lat", "lon"))
            .where(F.col("ts").isNotNull())
            .withColumns({"lat": lat, "lon": lon})
            .groupBy("platform", F.col("ts").alias("timestamp"))
            .agg(F.avg("lat").alias("latitude"), F.avg("lon").alias("longitude"),
                 F.count(F.lit(1)).alias("n_fixes")))
