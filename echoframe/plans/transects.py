"""Survey results along the track and for the whole area: echo units, fish patches, total biomass and what it depends on."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from echoframe.functions.hexgrid import cell_size
from echoframe.operators.filters import drop_outliers
from echoframe.operators.hexagg import assign_cells
from echoframe.operators.ordered import mean_ranks, previous_row, running_sum
from echoframe.operators.resample import BIN, bin_rows, first_valid
from echoframe.plans.biomass import MODIFIED_Z_LIMIT, with_biomass
from echoframe.plans.positions import attach_positions
from echoframe.session import use_utc, work_dir
from echoframe.sources.constants import resolve_constants
from echoframe.sources.tables import clean_track, load_current_pings, read_table

NAUTICAL_MILE_M = 1852.0
LEG_GAP = "10 minutes"
# Values that loggers write for a missing depth and a missing position.
NO_DEPTH, NO_COORDINATE = -9999.0, 0.0
COVARIATES = ["depth", "dayofyear", "northing", "easting"]


def located_pings(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    """Current pings with ``columns``, interpolated positions and grid coordinates; loggers' marks for missing values are NULL."""
    use_utc(spark)
    pings = load_current_pings(spark, tables_dir, ["ping_id", "platform", "ts"] + columns).withColumnRenamed("ts", "timestamp")
    if "depth" in columns:
        pings = pings.withColumn("depth", F.when(F.col("depth") != NO_DEPTH, F.col("depth")))
    fixes = read_table(spark, tables_dir, "fixes").withColumns({c: F.when(F.col(c) != NO_COORDINATE, F.col(c)) for c in ("lat", "lon")})
    located = attach_positions(pings, clean_track(fixes))
    return located.select("ping_id", "platform", "timestamp", *columns, "easting", "northing").checkpoint(eager=True)


def along_track(rows: DataFrame, new_part: Column) -> DataFrame:
    """Add ``distance``, in metres along the rows of a platform, and ``start``, the time of the first row of its part.

    ``new_part`` tells from ``step`` (metres from the row before) and ``late`` (more than ten minutes after it)
    where the next part of the track begins.  Rows need a time and grid coordinates.
    """
    order = ["timestamp", "ping_id"]
    located = rows.where("timestamp IS NOT NULL AND easting IS NOT NULL AND northing IS NOT NULL")
    before = previous_row(located, ["platform"], order, ["timestamp", "easting", "northing"], keep_segments=True)
    stepped = before.withColumns({
        "step": F.hypot(F.col("easting") - F.col("_previous.easting"), F.col("northing") - F.col("_previous.northing")),
        "late": F.col("timestamp") > F.col("_previous.timestamp") + F.expr(f"INTERVAL {LEG_GAP}")})
    marked = stepped.withColumn("_first", F.col("step").isNull() | new_part).withColumn("step", F.when(F.col("_first"), 0.0).otherwise(F.col("step")))
    summed = running_sum(marked, ["platform"], order, "step", restart=F.col("_first"), name="distance", start="start")
    return summed.drop("_previous", "_first", "late")


def nasc_per_nautical_mile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean area backscatter, depth and position per nautical mile sailed.

    A leg begins at a platform's first row and after every gap of more than ten minutes; miles count from its start.
    """
    track = along_track(located_pings(spark, tables_dir, ["nasc0", "depth"]), F.col("late"))
    unit = F.floor(F.col("distance") / NAUTICAL_MILE_M).alias("unit")
    return track.groupBy("platform", F.col("start").alias("leg_start"), unit).agg(
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"), F.count(F.lit(1)).alias("n"),
        F.avg("nasc0").alias("nasc_mean"), F.avg("depth").alias("depth_mean"), F.avg("easting").alias("easting"), F.avg("northing").alias("northing"))


def fish_patches(spark: SparkSession, tables_dir: str, least_nasc: float = 100.0, widest_gap_m: float = 100.0) -> DataFrame:
    """Runs of strong echoes, each within 100 m and ten minutes of the one before, with length, strength and place."""
    echoes = located_pings(spark, tables_dir, ["nasc0", "fish_depth0"]).where(F.col("nasc0") >= least_nasc)
    track = along_track(echoes, F.col("late") | (F.col("step") > widest_gap_m))
    return track.groupBy("platform", F.col("start").alias("start_ts")).agg(
        F.max("timestamp").alias("end_ts"), F.count(F.lit(1)).alias("n"), F.sum("step").alias("length_m"),
        F.avg("nasc0").alias("nasc_mean"), F.max("nasc0").alias("nasc_max"), F.avg("fish_depth0").alias("fish_depth_mean"),
        F.avg("easting").alias("easting"), F.avg("northing").alias("northing"))


def _biomass(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    constants = resolve_constants(read_table(spark, tables_dir, "constants"))
    rows = with_biomass(located_pings(spark, tables_dir, ["nasc0"] + columns), constants).where("timestamp IS NOT NULL")
    return rows.select("ping_id", "platform", "timestamp", *columns, "easting", "northing", "dayofyear", "tonnes_km2")


def survey_biomass_total(spark: SparkSession, tables_dir: str, resolution: int = 7) -> DataFrame:
    """Total biomass of the visited area per quarter with its standard error, from the mean density of each hexagon.

    Every cell counts once, however long a platform stayed there.
    """
    rows = assign_cells(_biomass(spark, tables_dir, []).where("tonnes_km2 IS NOT NULL"), resolution)
    kept = drop_outliers(rows.select("hex_id", "timestamp", "tonnes_km2").checkpoint(eager=True), "tonnes_km2", "modified_zscore", MODIFIED_Z_LIMIT)
    cells = kept.groupBy(F.trunc(F.to_date("timestamp"), "quarter").alias("quarter"), "hex_id").agg(
        F.avg("tonnes_km2").alias("density"), F.count(F.lit(1)).alias("rows"))
    cell_km2 = 1.5 * math.sqrt(3.0) * cell_size(resolution) ** 2 / 1e6
    total = cells.groupBy("quarter").agg(F.count(F.lit(1)).alias("n_cells"), F.sum("rows").alias("n"), F.avg("density").alias("density_mean"),
                                         F.when(F.count(F.lit(1)) > 1, F.stddev_samp("density")).alias("sd"))
    area = F.col("n_cells") * F.lit(cell_km2)
    return total.select("quarter", "n_cells", "n", area.alias("area_km2"), "density_mean", (F.col("density_mean") * area).alias("biomass_tonnes"),
                        (area * F.col("sd") / F.sqrt("n_cells")).alias("biomass_se"))


def relate(points: DataFrame, names: list[str]) -> DataFrame:
    """Correlation, rank correlation and slope of ``y`` on ``x`` for each of ``names``; points have ``covariate``, ``x`` and ``y``.

    A covariate without points has a row too.  NULL where x, for correlations also y, has one value only.
    """
    ranked = mean_ranks(mean_ranks(points, ["covariate"], "x", "x_rank"), ["covariate"], "y", "y_rank")
    correlation = lambda a, b: F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    found = ranked.groupBy("covariate").agg(
        F.count(F.lit(1)).alias("n"), correlation("x", "y").alias("pearson"), correlation("x_rank", "y_rank").alias("spearman"),
        F.try_divide(F.covar_pop("x", "y"), F.var_pop("x")).alias("slope"))
    every = points.sparkSession.createDataFrame([(name,) for name in names], "covariate string")
    return every.join(found, "covariate", "left").fillna(0, ["n"])


def biomass_covariates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What biomass density goes along with: depth, day of year, northing and easting against 30-minute means.

    The points behind each row are written as scatter data.
    """
    kept = drop_outliers(_biomass(spark, tables_dir, ["depth"]).checkpoint(eager=True), "tonnes_km2", "modified_zscore", MODIFIED_Z_LIMIT)
    bins = bin_rows(kept, "timestamp", "30min").groupBy("platform", BIN).agg(
        F.avg("tonnes_km2").alias("y"), *[first_valid(c, ["timestamp", "ping_id"]).cast("double").alias(c) for c in COVARIATES])
    each = F.explode(F.array(*[F.struct(F.lit(c).alias("covariate"), F.col(c).alias("x")) for c in COVARIATES]))
    points = bins.select("platform", F.timestamp_micros(BIN).alias("timestamp"), "y", each.alias("_c")).select(
        "_c.covariate", "platform", "timestamp", "_c.x", "y").where("x IS NOT NULL AND y IS NOT NULL")
    out = f"{work_dir(spark, 'biomass_covariates')}/points"
    points.write.parquet(out)
    return relate(spark.read.parquet(out), COVARIATES)
