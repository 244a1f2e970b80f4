"""Jobs without a SQL statement, checked against brute-force pandas/NumPy versions on the smallest tables."""

from __future__ import annotations

import datetime as dt
import hashlib
import math
import os

import numpy as np
import pandas as pd
import pytest

from echoframe.plans import positions, statistics


@pytest.fixture(scope="module")
def tables(sf0001):
    def load(name):
        return pd.read_parquet(os.path.join(sf0001, f"{name}.parquet"))
    return load


def _current(pings: pd.DataFrame) -> pd.DataFrame:
    cur = pings.sort_values("loaded_at").groupby("ping_id").tail(1).copy()
    cur["ts"] = pd.to_datetime(cur["ts"]).dt.tz_convert(None).astype("datetime64[ns]")
    return cur


def test_prepared_positions_equal_numpy_interp(spark, sf0001, tables):
    cur = _current(tables("pings"))
    fixes = tables("fixes").dropna(subset=["ts"]).copy()
    fixes["ts"] = pd.to_datetime(fixes["ts"]).dt.tz_convert(None).astype("datetime64[ns]")
    fixes.loc[~fixes.lat.between(-90, 90), "lat"] = np.nan
    fixes.loc[~fixes.lon.between(-180, 180), "lon"] = np.nan
    track = fixes.groupby(["platform", "ts"], as_index=False)[["lat", "lon"]].mean()
    got = positions.prepared_survey(spark, sf0001).toPandas().set_index("ping_id")
    for _, p in cur.dropna(subset=["ts"]).iterrows():
        tr = track[track.platform == p.platform]
        for col, out in [("lat", "latitude"), ("lon", "longitude")]:
            ok = tr.dropna(subset=[col])
            want = (np.interp(p.ts.value, ok.ts.astype("int64").values, ok[col].values)
                    if len(ok) else np.nan)
            have = got.loc[p.ping_id, out]
            assert (np.isnan(want) and pd.isna(have)) or have == pytest.approx(want, abs=1e-9)


def test_sketch_percentiles_within_rank_error(spark, sf0001, tables):
    got = statistics.descriptive_stats_approx(spark, sf0001).toPandas().set_index("variable")
    cur = _current(tables("pings"))
    for var in got.index:
        vals = np.sort(cur[var].replace([np.inf, -np.inf], np.nan).dropna().values)
        n = len(vals)
        for name, p in [("p05", 0.05), ("p25", 0.25), ("median", 0.5), ("p75", 0.75), ("p95", 0.95)]:
            ranks = np.flatnonzero(vals == got.loc[var, name])
            assert len(ranks), (var, name)
            target = p * (n - 1)
            assert np.min(np.abs(ranks - target)) <= 0.001 * n + 1
