"""Results along the track against sequential pandas versions; sums that cross segments; rank correlation."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from echoframe.operators.ordered import mean_ranks, previous_row, running_sum
from echoframe.plans import transects


def test_sums_go_on_across_segments(spark):
    rng = np.random.default_rng(2)
    rows = pd.DataFrame({"k": rng.choice(["hot", "a", "b"], 3000, p=[0.9, 0.05, 0.05]), "i": np.arange(3000), "v": rng.integers(0, 9, 3000),
                         "new": rng.random(3000) < 0.002})
    df = spark.createDataFrame(rows)
    before = previous_row(df, ["k"], ["i"], ["i", "v"], partitions=40, keep_segments=True)
    got = running_sum(before, ["k"], ["i"], "v", restart=F.col("new")).toPandas().sort_values("i")
    part = rows.groupby("k")["new"].cumsum()
    assert (got["_sum"].to_numpy() == rows.groupby([rows.k, part])["v"].cumsum().to_numpy()).all()
    starts = rows.i.where(rows.new).groupby(rows.k).ffill()
    assert got["_start"].astype(float).fillna(-1).tolist() == starts.fillna(-1).tolist()
    assert [None if p is None else p["i"] for p in got["_previous"]] == [None if np.isnan(x) else int(x) for x in rows.groupby("k").i.shift()]


def test_equal_values_share_their_mean_rank(spark):
    rows = pd.DataFrame({"k": ["a"] * 7 + ["b"], "v": [2.0, 1.0, 2.0, 0.0, -0.0, 2.0, 9.0, 5.0]})
    got = mean_ranks(spark.createDataFrame(rows), ["k"], "v", "r").toPandas()
    want = rows.assign(r=rows.groupby("k").v.rank())
    assert sorted(map(tuple, got[["k", "v", "r"]].values)) == sorted(map(tuple, want.values))


@pytest.fixture(scope="module")
def track(spark, odd_dir):
    rows = transects.located_pings(spark, odd_dir, ["nasc0", "depth", "fish_depth0"]).toPandas()
    return rows.dropna(subset=["timestamp", "easting", "northing"]).sort_values(["platform", "timestamp", "ping_id"])


def parts(rows: pd.DataFrame, widest: float = np.inf) -> pd.DataFrame:
    by = rows.groupby("platform")
    step = np.hypot(by.easting.diff(), by.northing.diff())
    new = step.isna() | (by.timestamp.diff() > pd.Timedelta(minutes=10)) | (step > widest)
    rows = rows.assign(part=new.cumsum(), step=step.where(~new, 0.0))
    return rows.assign(distance=rows.groupby("part").step.cumsum(), start=rows.groupby("part").timestamp.transform("first"))


def same(got: pd.DataFrame, want: pd.DataFrame, keys: list[str]) -> None:
    got = got.sort_values(keys).reset_index(drop=True)[list(want.columns)]
    pd.testing.assert_frame_equal(got, want.sort_values(keys).reset_index(drop=True), check_dtype=False, rtol=1e-9, check_exact=False)


def test_units_per_mile(spark, odd_dir, track):
    rows = parts(track)
    rows["unit"] = (rows.distance // 1852).astype(int)
    want = rows.groupby(["platform", "start", "unit"], as_index=False).agg(
        start_ts=("timestamp", "min"), end_ts=("timestamp", "max"), n=("ping_id", "size"), nasc_mean=("nasc0", "mean"), depth_mean=("depth", "mean"),
        easting=("easting", "mean"), northing=("northing", "mean")).rename(columns={"start": "leg_start"})
    got = transects.nasc_per_nautical_mile(spark, odd_dir).toPandas()
    assert got.n.sum() == len(track) > 0
    same(got, want, ["platform", "leg_start", "unit"])


def test_patches(spark, odd_dir, track):
    rows = parts(track[track.nasc0 >= 100], 100.0)
    want = rows.groupby(["platform", "start"], as_index=False).agg(
        end_ts=("timestamp", "max"), n=("ping_id", "size"), length_m=("step", "sum"), nasc_mean=("nasc0", "mean"), nasc_max=("nasc0", "max"),
        fish_depth_mean=("fish_depth0", "mean"), easting=("easting", "mean"), northing=("northing", "mean")).rename(columns={"start": "start_ts"})
    assert want.n.max() > 1
    same(transects.fish_patches(spark, odd_dir).toPandas(), want, ["platform", "start_ts"])


def kept_biomass(spark, odd_dir) -> pd.DataFrame:
    rows = transects._biomass(spark, odd_dir, ["depth"]).toPandas()
    off = (rows.tonnes_km2 - rows.tonnes_km2.median()).abs()
    return rows[~(0.6745 * off / off.median() > 10)]


def test_biomass_total(spark, odd_dir):
    rows = spark.createDataFrame(kept_biomass(spark, odd_dir)).where("NOT isnan(tonnes_km2) AND tonnes_km2 IS NOT NULL AND NOT isnan(easting)")
    rows = transects.assign_cells(rows, 7).toPandas()
    rows["quarter"] = rows.timestamp.dt.to_period("Q").dt.start_time.dt.date
    cells = rows.groupby(["quarter", "hex_id"], as_index=False).agg(density=("tonnes_km2", "mean"), n=("ping_id", "size"))
    want = cells.groupby("quarter", as_index=False).agg(n_cells=("n", "size"), n=("n", "sum"), density_mean=("density", "mean"), sd=("density", "std"))
    size = 1281256 / 7 ** 3.5
    want["area_km2"] = want.n_cells * 1.5 * 3 ** 0.5 * size ** 2 / 1e6
    want["biomass_tonnes"] = want.density_mean * want.area_km2
    want["biomass_se"] = want.area_km2 * want.pop("sd") / want.n_cells ** 0.5
    same(transects.survey_biomass_total(spark, odd_dir).toPandas(), want, ["quarter"])


def test_covariates(spark, odd_dir):
    rows = kept_biomass(spark, odd_dir).sort_values(["timestamp", "ping_id"])
    bins = rows.groupby(["platform", rows.timestamp.dt.floor("30min")]).agg(y=("tonnes_km2", "mean"), **{c: (c, "first") for c in transects.COVARIATES})
    got = transects.biomass_covariates(spark, odd_dir).toPandas().set_index("covariate")
    assert len(got) == 4
    for name in transects.COVARIATES:
        both = bins[[name, "y"]].dropna().astype(float)
        want = [len(both), both[name].corr(both.y), both[name].rank().corr(both.y.rank()), np.polyfit(both[name] - both[name].mean(), both.y, 1)[0]]
        assert got.loc[name].tolist() == pytest.approx(want, rel=1e-6)


def test_nothing_to_relate(spark):
    points = spark.createDataFrame([("depth", 1.0, 2.0), ("depth", 1.0, 3.0), ("easting", 1.0, 2.0), ("easting", 3.0, 2.0)], "covariate string, x double, y double")
    got = {r.covariate: tuple(r)[1:] for r in transects.relate(points, ["depth", "easting", "northing"]).collect()}
    assert got == {"depth": (2, None, None, None), "easting": (2, None, None, 0.0), "northing": (0, None, None, None)}
