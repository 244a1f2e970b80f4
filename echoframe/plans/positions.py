"""Position jobs: track cleaning, as-of and interpolated position merges, projection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.functions.hexgrid import add_hex_id
from echoframe.functions.projection import add_sweref, add_wgs84
from echoframe.operators.asof import asof_join, fill_by_position, interpolate_join
from echoframe.plans.common import with_current
from echoframe.schema import MEASURES
from echoframe.session import result_dir, use_utc, work_dir
from echoframe.sources.tables import (clean_track, coordinate_in_range, load_current_pings, nan_to_null,
                                      read_table, valid_fixes)
from echoframe.sources.versions import replace_table

TOLERANCE_US = 5_000_000


def _asof_sql(direction: str) -> str:
    fixes = """, fx AS (SELECT platform, timezone('UTC', ts) AS ts, fix_id, lat, lon FROM fixes WHERE ts IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY platform, ts ORDER BY fix_id) = 1)"""
    back = """, b AS (SELECT p.ping_id, p.platform, p.ts, f.ts AS fts, f.fix_id, f.lat, f.lon
               FROM cur p ASOF LEFT JOIN fx f ON p.platform = f.platform AND p.ts >= f.ts)"""
    fwd = """, f AS (SELECT p.ping_id, p.ts, f.ts AS fts, f.fix_id, f.lat, f.lon
               FROM cur p ASOF LEFT JOIN fx f ON p.platform = f.platform AND p.ts <= f.ts)"""
    tol = "INTERVAL 5 SECOND"
    if direction == "backward":
        pick = f"""SELECT ping_id, platform, ts AS timestamp,
                   CASE WHEN ts - fts <= {tol} THEN fix_id END AS fix_id,
                   CASE WHEN ts - fts <= {tol} THEN lat END AS latitude,
                   CASE WHEN ts - fts <= {tol} THEN lon END AS longitude FROM b"""
        body = fixes + back
    elif direction == "forward":
        pick = f"""SELECT c.ping_id, c.platform, c.ts AS timestamp,
                   CASE WHEN fts - f.ts <= {tol} THEN fix_id END AS fix_id,
                   CASE WHEN fts - f.ts <= {tol} THEN lat END AS latitude,
                   CASE WHEN fts - f.ts <= {tol} THEN lon END AS longitude
                   FROM cur c JOIN f USING (ping_id)"""
        body = fixes + fwd
    else:
        pick = f"""SELECT b.ping_id, b.platform, b.ts AS timestamp,
                   CASE WHEN b.fts IS NOT NULL AND b.ts - b.fts <= {tol}
                             AND (f.fts IS NULL OR b.ts - b.fts <= f.fts - b.ts) THEN 'b'
                        WHEN f.fts IS NOT NULL AND f.fts - b.ts <= {tol} THEN 'f' END AS side,
                   CASE side WHEN 'b' THEN b.fix_id WHEN 'f' THEN f.fix_id END AS fix_id,
                   CASE side WHEN 'b' THEN b.lat WHEN 'f' THEN f.lat END AS latitude,
                   CASE side WHEN 'b' THEN b.lon WHEN 'f' THEN f.lon END AS longitude
                   FROM b JOIN f USING (ping_id)"""
        body = fixes + back + fwd
    return with_current(body + f"""
, picked AS ({pick})
SELECT ping_id, platform, timestamp, fix_id, latitude, longitude,
       latitude IS NOT NULL AND longitude IS NOT NULL AS position_matched FROM picked
""")


# As-of position merges within 5 seconds, checked against DuckDB's ASOF join.
ASOF_NEAREST_POSITIONS_SQL = _asof_sql("nearest")
ASOF_BACKWARD_POSITIONS_SQL = _asof_sql("backward")
ASOF_FORWARD_POSITIONS_SQL = _asof_sql("forward")

POSITION_MATCH_RATE_SQL = with_current("""
, fx AS (SELECT platform, timezone('UTC', ts) AS ts FROM fixes WHERE ts IS NOT NULL AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180)
, b AS (SELECT p.ping_id, p.platform, p.ts, f.ts AS fts FROM cur p ASOF LEFT JOIN fx f ON p.platform = f.platform AND p.ts >= f.ts)
, f AS (SELECT p.ping_id, f.ts AS fts FROM cur p ASOF LEFT JOIN fx f ON p.platform = f.platform AND p.ts <= f.ts)
, m AS (SELECT c.platform, coalesce(b.ts - b.fts <= INTERVAL 5 SECOND, false)
                          OR coalesce(f.fts - c.ts <= INTERVAL 5 SECOND, false) AS matched
        FROM cur c LEFT JOIN b USING (ping_id) LEFT JOIN f USING (ping_id))
SELECT platform, count(*) AS n_pings, count(*) FILTER (WHERE matched) AS n_matched,
       100.0 * count(*) FILTER (WHERE matched) / count(*) AS match_rate
FROM m GROUP BY platform
""")

POSITION_TRACK_CLEAN_SQL = """
SELECT platform, timezone('UTC', ts) AS timestamp,
       avg(CASE WHEN lat BETWEEN -90 AND 90 THEN lat END) AS latitude,
       avg(CASE WHEN lon BETWEEN -180 AND 180 THEN lon END) AS longitude,
       count(*) AS n_fixes
FROM fixes WHERE ts IS NOT NULL GROUP BY ALL
"""


def _asof_positions(spark: SparkSession, tables_dir: str, direction: str) -> DataFrame:
    use_utc(spark)
    pings = load_current_pings(spark, tables_dir, ["ping_id", "platform", "ts"])
    fixes = nan_to_null(read_table(spark, tables_dir, "fixes"))
    merged = asof_join(pings, fixes, ["platform"], "ts", "ts", "ping_id", "fix_id", ["lat", "lon"],
                       direction=direction, tolerance_us=TOLERANCE_US)
    return merged.select(
        "ping_id", "platform", F.col("ts").alias("timestamp"), "fix_id",
        F.col("lat").alias("latitude"), F.col("lon").alias("longitude"),
        (F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("position_matched"))


def asof_nearest_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current ping with the nearest fix of its platform within 5 s (tie: earlier fix)."""
    return _asof_positions(spark, tables_dir, "nearest")


def asof_backward_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current ping with the last fix at or before it within 5 s."""
    return _asof_positions(spark, tables_dir, "backward")


def asof_forward_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current ping with the first fix at or after it within 5 s."""
    return _asof_positions(spark, tables_dir, "forward")


def fill_position_gaps_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest-fix positions with gaps filled over row position, at most 10 rows per gap."""
    nearest = asof_nearest_positions(spark, tables_dir)
    filled = fill_by_position(nearest, ["platform"], ["timestamp", "ping_id"],
                              ["latitude", "longitude"], limit=10)
    return filled.withColumn(
        "position_matched", F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        "ping_id", "platform", "timestamp", "fix_id", "latitude", "longitude", "position_matched")


def position_match_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current pings per platform with a valid fix within 5 s."""
    use_utc(spark)
    pings = load_current_pings(spark, tables_dir, ["ping_id", "platform", "ts"])
    fixes = valid_fixes(read_table(spark, tables_dir, "fixes"))
    merged = asof_join(pings, fixes, ["platform"], "ts", "ts", "ping_id", "fix_id", [],
                       direction="nearest", tolerance_us=TOLERANCE_US)
    return match_rate(merged.withColumn("position_matched", F.col("fix_id").isNotNull()))


def match_rate(merged: DataFrame) -> DataFrame:
    """Per platform: rows, rows with ``position_matched`` and their percentage."""
    return merged.groupBy("platform").agg(
        F.count(F.lit(1)).alias("n_pings"),
        F.count_if(F.col("position_matched")).alias("n_matched")).withColumn(
        "match_rate", F.lit(100.0) * F.col("n_matched") / F.col("n_pings"))


def position_track_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One averaged position per platform and time, written partitioned by UTC date."""
    use_utc(spark)
    track = clean_track(read_table(spark, tables_dir, "fixes"))
    path = f"{work_dir(spark, 'position_track')}/track"
    return write_by_date(track, path, "timestamp")


def write_by_date(df: DataFrame, path: str, ts_col: str) -> DataFrame:
    """Write ``df`` partitioned by the UTC date of ``ts_col`` (overwrite) and read it back."""
    (df.withColumn("date", F.to_date(ts_col)).hint("rebalance", F.col("date"))
     .write.mode("overwrite").partitionBy("date").parquet(path))
    return df.sparkSession.read.parquet(path).select(*df.columns)


def attach_positions(pings: DataFrame, track: DataFrame, time_col: str = "timestamp",
                     id_col: str = "ping_id") -> DataFrame:
    """Interpolated latitude/longitude, match flag, SWEREF 99 TM grid and WGS84 copies."""
    merged = interpolate_join(pings, track, ["platform"], time_col, "timestamp", id_col,
                              ["latitude", "longitude"])
    return add_sweref(merged, "latitude", "longitude").withColumns({
        "position_matched": F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
        "longitude_wgs84": F.col("longitude"), "latitude_wgs84": F.col("latitude")})


SURVEY_COLUMNS = (["ping_id", "platform", "source_file", "timestamp"] + MEASURES
                  + ["latitude", "longitude", "position_matched", "easting", "northing",
                     "longitude_wgs84", "latitude_wgs84"])


def prepared_survey(spark: SparkSession, tables_dir: str, materialize: bool = True,
                    columns: list[str] = SURVEY_COLUMNS) -> DataFrame:
    """Current pings with interpolated positions and grid coordinates; other columns than ``columns`` are not even read.

    Map and workflow jobs read the prepared rows more than once, so by
    default they are checkpointed once; this also keeps the projection
    arithmetic out of the compiled stages of later aggregations.
    """
    use_utc(spark)
    stored = [c for c in ["source_file"] + MEASURES if c in columns]
    pings = (load_current_pings(spark, tables_dir, ["ping_id", "platform", "ts"] + stored)
             .withColumnRenamed("ts", "timestamp"))
    track = clean_track(read_table(spark, tables_dir, "fixes"))
    survey = attach_positions(pings, track).select(*columns)
    return survey.checkpoint(eager=True) if materialize else survey


def prepare_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged survey table: written partitioned by UTC date, match rate reported, read back.

    A rerun on the same input replaces the earlier output; tables read earlier stay readable.
    """
    out = result_dir(spark, "prepared_survey", tables_dir)
    merged = replace_table(prepared_survey(spark, tables_dir, materialize=False), f"{out}/survey", date_of="timestamp")
    replace_table(match_rate(merged), f"{out}/match_rate")
    return merged


def project_sweref(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fix with SWEREF 99 TM easting/northing (NULL when invalid) and its original lat/lon."""
    use_utc(spark)
    fixes = nan_to_null(read_table(spark, tables_dir, "fixes"))
    lat, lon = coordinate_in_range(F.col("lat"), F.col("lon"))
    ranged = fixes.withColumns({"_vlat": F.when(lon.isNotNull(), lat), "_vlon": F.when(lat.isNotNull(), lon)})
    return add_sweref(ranged, "_vlat", "_vlon").select(
        "fix_id", "platform", "easting", "northing",
        F.col("lat").alias("latitude_wgs84"), F.col("lon").alias("longitude_wgs84"))


def inverse_project_sweref(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip of valid fixes: grid coordinates and the latitude/longitude recovered from them."""
    use_utc(spark)
    fixes = valid_fixes(read_table(spark, tables_dir, "fixes"))
    grid = add_sweref(fixes, "lat", "lon").select("fix_id", "easting", "northing")
    return add_wgs84(grid, "easting", "northing", "lat_back", "lon_back")


def hex_cell_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each fix with its grid coordinates and resolution-8 hexagon (NULL when invalid)."""
    projected = project_sweref(spark, tables_dir)
    return add_hex_id(projected, 8).select("fix_id", "platform", "easting", "northing", "hex_id")
