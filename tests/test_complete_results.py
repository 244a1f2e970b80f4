"""Jobs keep platforms without depth, report absent columns, replace earlier output and find gaps at any bin width."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.sql import functions as F
from echoframe.plans import quality, resampling
from echoframe.plans.resampling import aggregate_working_table
from echoframe.sources.tables import load_current_pings


@pytest.fixture(scope="module")
def folder(spark, odd_dir, tmp_path_factory) -> str:
    """The tables with one platform whose depths are all missing."""
    path = str(tmp_path_factory.mktemp("tables"))
    pings = spark.read.parquet(f"{odd_dir}/pings.parquet")
    silent = pings.where("ts IS NOT NULL").agg(F.min("platform")).first()[0]
    pings.withColumn("depth", F.when(F.col("platform") != silent, F.col("depth"))).write.parquet(f"{path}/pings.parquet")
    return path


def test_absent_columns_are_reported(spark, odd_dir):
    pings, fixes = (spark.read.parquet(f"{odd_dir}/{t}.parquet") for t in ("pings", "fixes"))
    got = {r.check: r.n_bad for r in quality.check_rows(pings.drop("ts", "ping_id"), fixes).collect()}
    assert got["pings_required_columns"] == 2 and "pings_ts_null" not in got and "fixes_ts_null" in got


def test_rerun_replaces_the_working_table(spark, odd_dir):
    first, second = (aggregate_working_table(spark, odd_dir) for _ in range(2))
    folder_of = lambda df: {f.rsplit("/version-", 1)[0] for f in df.inputFiles()}
    assert folder_of(first) == folder_of(second) and second.count() > 0


def test_gaps_at_chosen_widths(spark, odd_dir):
    pings = load_current_pings(spark, odd_dir, ["platform", "ts"]).where("ts IS NOT NULL").select("platform", F.unix_micros("ts").alias("t")).toPandas()
    want = set()
    for platform, own in pings.groupby("platform"):
        anchor = own.t.min() // 86_400_000_000 * 86_400_000_000
        for seconds in (10, 420, 3600):
            bins = pd.Series(sorted(set((own.t - anchor) // (seconds * 1_000_000))))
            want |= {(seconds, platform, int(a + 1), int(b - a - 1)) for a, b in zip(bins, bins[1:]) if b - a > 1}
    anchors = {p: o.t.min() // 86_400_000_000 * 86_400_000_000 for p, o in pings.groupby("platform")}
    got = resampling.gap_report_bins(spark, odd_dir).select("bin_seconds", "platform", F.unix_micros("gap_start").alias("s"), "n_missing").collect()
    assert {(r.bin_seconds, r.platform, (r.s - anchors[r.platform]) // (r.bin_seconds * 1_000_000), r.n_missing) for r in got} == want and len(got) == len(want)
