"""Operator tests on small rows built here, including awkward rows (ties, NULL, NaN, copies)."""

from __future__ import annotations

import datetime as dt
import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from echoframe.functions.projection import add_sweref, add_wgs84
from echoframe.operators.asof import asof_join, fill_by_position, interpolate_join
from echoframe.operators.boxplot import box_stats, equal_width_bins, quantile_bins
from echoframe.operators.filters import date_range, drop_outliers, iqr_outlier
from echoframe.operators.ordered import SEG, rank_in_groups, rolling_window, with_segments
from echoframe.operators.quantiles import BRACKET_ACCURACY, describe, exact_quantiles
from echoframe.operators.resample import BIN, bin_rows, fill_bins
from echoframe.operators.spline import spline_trend
from echoframe.sources.tables import current_pings


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_current_pings_keeps_latest_version_and_nulls_nan(spark):
    rows = [(1, "a", ts("2024-01-01 00:00:00"), ts("2024-01-02 00:00:00"), 5.0),
            (1, "a", ts("2024-01-01 00:00:00"), ts("2024-01-02 00:00:00"), 5.0),   # exact copy
            (1, "a", ts("2024-01-01 00:00:00"), ts("2024-01-05 00:00:00"), 7.0),   # corrected re-export
            (2, "b", None, ts("2024-01-02 00:00:00"), float("nan"))]
    df = spark.createDataFrame(rows, "ping_id long, platform string, ts timestamp, loaded_at timestamp, depth double")
    out = {r.ping_id: r for r in current_pings(df, ["ping_id", "platform", "ts", "loaded_at", "depth"]).collect()}
    assert out[1].depth == 7.0 and out[2].depth is None and len(out) == 2


@pytest.mark.parametrize("accuracy", [200, 2_000, BRACKET_ACCURACY])
def test_exact_quantiles_match_numpy_with_ties_and_a_hot_group(spark, accuracy):
    rng = np.random.default_rng(3)
    groups = {"ties": rng.integers(0, 5, 3000).astype(float), "spread": rng.lognormal(3, 2, 20_001),
              "zeros": np.where(rng.random(9_000) < 0.7, 0.0, rng.normal(size=9_000)),
              None: rng.normal(size=250), "small": np.array([1.0, 2.0, 3.0, 4.0, 10.0])}
    df = spark.createDataFrame([(g, float(v)) for g, vals in groups.items() for v in vals] + [("empty", None)],
                               "g string, v double").repartition(7)
    probs = [("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)]
    got = {r.g: r for r in exact_quantiles(df, ["g"], "v", probs, accuracy=accuracy).collect()}
    assert got.keys() == groups.keys()
    for g, vals in groups.items():
        for name, p in probs:
            assert getattr(got[g], name) == pytest.approx(np.percentile(vals, p * 100))
    assert [got["small"].p05, got["small"].p95] == pytest.approx([1.2, 8.8])
    everything = exact_quantiles(df, [], "v", probs, accuracy=accuracy).first()
    assert everything.p75 == pytest.approx(np.percentile(np.concatenate(list(groups.values())), 75))
    assert exact_quantiles(df.where("g = 'empty'"), [], "v", probs).collect()[0].asDict() == {"n": 0} | dict.fromkeys(dict(probs))


def test_rank_in_groups_is_a_dense_row_number(spark):
    pdf = pd.DataFrame({"k": ["x"] * 500 + ["y"] * 3, "v": list(range(500, 0, -1)) + [3, 1, 2]})
    got = rank_in_groups(spark.createDataFrame(pdf), ["k"], ["v"], partitions=7).toPandas()
    for k, part in got.groupby("k"):
        assert sorted(part["_rank"]) == list(range(len(part)))
        assert (part.sort_values("v")["_rank"].values == np.arange(len(part))).all()


def test_describe_counts_missing_and_sample_std(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0), (4, None)], "id long, depth double")
    r = describe(df, [], ["depth"]).collect()[0]
    assert (r["count"], r["missing"], r["mean"]) == (2, 2, 2.0)
    assert r["std"] == pytest.approx(math.sqrt(2.0))
    one = describe(spark.createDataFrame([(1, 5.0)], "id long, depth double"), [], ["depth"]).collect()[0]
    assert one["std"] is None


def test_date_range_end_date_excludes_last_second(spark):
    df = spark.createDataFrame([(ts("2024-06-30 23:59:59"),), (ts("2024-06-30 23:59:59.500000"),),
                                (ts("2024-06-01 00:00:00"),), (None,)], "ts timestamp")
    assert date_range(df, "ts", "2024-06-01", "2024-06-30").count() == 2


def test_zscore_drop_keeps_nulls_and_ignores_zero_sd(spark):
    df = spark.createDataFrame([(float(v),) for v in [1] * 20 + [100]] + [(None,)], "v double")
    assert drop_outliers(df, "v", "zscore", 3.0).count() == 21
    flat = spark.createDataFrame([(1.0,), (1.0,), (None,)], "v double")
    assert drop_outliers(flat, "v", "zscore", 3.0).count() == 3


def test_iqr_flag(spark):
    df = spark.createDataFrame([(float(v),) for v in [1, 2, 3, 4, 100]] + [(None,)], "v double")
    flags = {r.v: r.is_outlier for r in iqr_outlier(df, "v").collect()}
    assert flags[100.0] and not flags[4.0] and flags[None] is False


def test_equal_width_bins_fixture(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "x double")
    got = equal_width_bins(df, "x", 5).groupBy("bin_index", "bin_lo", "bin_hi").count().orderBy("bin_index").collect()
    assert [(r.bin_index, r["count"]) for r in got] == [(1, 3), (2, 2), (5, 1)]
    assert got[0].bin_lo == pytest.approx(-0.01) and got[0].bin_hi == pytest.approx(2.0)


def test_quantile_bins_fixture_and_merged_ties(spark):
    df = spark.createDataFrame([(float(v),) for v in [0, 1, 2, 3, 4, 10]], "x double")
    got = quantile_bins(df, "x", 4).orderBy("bin_index").collect()
    assert [r.n for r in got] == [2, 1, 1, 2]
    assert [r.bin_hi for r in got] == pytest.approx([1.25, 2.5, 3.75, 10.0])
    ties = spark.createDataFrame([(float(v),) for v in [1, 1, 1, 1, 2, 3]], "x double")
    got = quantile_bins(ties, "x", 4).orderBy("bin_index").collect()
    assert [r.bin_hi for r in got] == pytest.approx([1.75, 3.0]) and sum(r.n for r in got) == 6


def test_box_stats_whiskers_and_fliers(spark):
    df = spark.createDataFrame([("a", float(v)) for v in [1, 2, 3, 4, 5, 50]], "g string, v double")
    stats, fliers = box_stats(df, ["g"], "v")
    r = stats.collect()[0]
    assert (r.n, r.whisker_lo, r.whisker_hi, r.n_fliers) == (6, 1.0, 5.0, 1)
    assert [f.v for f in fliers.collect()] == [50.0]


def test_seven_minute_bins_are_anchored_and_gap_filled(spark):
    df = spark.createDataFrame([("p", ts("2024-01-01 00:10:00")), ("p", ts("2024-01-01 00:31:00")),
                                ("p", ts("2024-01-02 00:05:00"))], "platform string, ts timestamp")
    origin = int(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc).timestamp() * 1e6)
    binned = bin_rows(df, "ts", "7min", origin).groupBy("platform", BIN).count()
    full = fill_bins(binned, ["platform"], "7min", zero_fill=["count"]).orderBy("timestamp").collect()
    assert len(full) == 206 and sum(1 for r in full if r["count"] == 0) == 203
    assert full[0].timestamp == ts("2024-01-01 00:07:00")


def test_percentiles_leave_values_of_large_groups_where_they_are(spark, capsys):
    df = spark.range(1000).selectExpr("id % 2 AS g", "CAST(id AS double) AS v")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = exact_quantiles(df, ["g"], "v", [("median", 0.5)], accuracy=100)
        assert {r.g: r.median for r in found.collect()} == {0: 499.0, 1: 500.0}
        found.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rolling_mean_fixture_with_peers(spark):
    rows = [("p", 1, ts("2024-01-01 00:00:00"), 1.0), ("p", 2, ts("2024-01-01 00:05:00"), 2.0),
            ("p", 3, ts("2024-01-01 00:10:00"), 3.0), ("p", 4, ts("2024-01-01 00:30:00"), None),
            ("p", 5, ts("2024-01-01 00:30:00"), None)]
    df = spark.createDataFrame(rows, "platform string, id long, ts timestamp, v double")
    got = {r.id: r.m for r in rolling_window(df, ["platform"], "ts", 600_000_000, {"m": F.avg("v")},
                                             partitions=3).collect()}
    assert got == {1: 1.0, 2: 1.5, 3: 2.5, 4: None, 5: None}


def test_merged_rolling_aggregates_equal_the_whole_window_at_block_borders_and_gaps(spark):
    rng = np.random.default_rng(3)
    times = np.sort(rng.choice(np.concatenate([np.arange(60), np.arange(200, 230)]), 150))
    values = [None if i % 7 == 0 else float(v) for i, v in enumerate(rng.integers(-50, 50, 150))]
    df = spark.createDataFrame([("ab"[i % 2], i, dt.datetime.fromtimestamp(int(t), dt.timezone.utc), v)
                                for i, (t, v) in enumerate(zip(times, values))], "platform string, id long, ts timestamp, v double")
    out = rolling_window(df, ["platform"], "ts", 10_000_000, {k: (k, "v") for k in ("max", "min", "count", "sum")}, partitions=5).collect()
    assert len(out) == 150
    for r in out:
        inside = [v for i, v in enumerate(values) if i % 2 == r.id % 2 and v is not None and times[r.id] - 10 < times[i] <= times[r.id]]
        expected = (max(inside), min(inside), len(inside), sum(inside)) if inside else (None, None, 0, None)
        assert (r["max"], r["min"], r["count"], r["sum"]) == expected


def test_rolling_cost_does_not_grow_with_the_rows_per_window(spark):
    df = spark.range(200_000).selectExpr("'p' AS platform", "id", "timestamp_micros(id * 1000) AS ts", "CAST(-id AS double) AS v")
    start = time.monotonic()
    out = rolling_window(df, ["platform"], "ts", 100_000_000, {"m": ("max", "v"), "n": ("count", "v")}, partitions=4)
    wrong = out.where("m != -greatest(id - 99999, 0) OR n != least(id + 1, 100000)").count()
    assert wrong == 0 and time.monotonic() - start < 60


def test_asof_ties_use_smallest_id_and_inclusive_tolerance(spark):
    left = spark.createDataFrame([("p", 1, ts("2024-01-01 00:00:05")), ("p", 2, None)],
                                 "platform string, ping_id long, ts timestamp")
    right = spark.createDataFrame([("p", 11, ts("2024-01-01 00:00:00"), 1.0), ("p", 10, ts("2024-01-01 00:00:00"), 2.0),
                                   ("p", 21, ts("2024-01-01 00:00:10"), 3.0), ("p", 20, ts("2024-01-01 00:00:10"), 4.0)],
                                  "platform string, fix_id long, ts timestamp, v double")

    def run(direction, tol=5_000_000):
        out = asof_join(left, right, ["platform"], "ts", "ts", "ping_id", "fix_id", ["v"], direction, tol)
        return {r.ping_id: (r.fix_id, r.v) for r in out.collect()}

    assert run("nearest") == {1: (10, 2.0), 2: (None, None)}
    assert run("backward") == {1: (10, 2.0), 2: (None, None)}
    assert run("forward") == {1: (20, 4.0), 2: (None, None)}
    assert run("nearest", 4_999_999) == {1: (None, None), 2: (None, None)}


def test_asof_ties_spread_over_segments_use_the_smallest_id(spark):
    left = spark.createDataFrame([("p", 1, ts("2024-01-01 00:00:02"))], "platform string, id long, ts timestamp")
    right = spark.range(200).select(F.lit("p").alias("platform"), F.col("id").alias("fix_id"), F.lit(ts("2024-01-01 00:00:01")).alias("ts"))
    assert asof_join(left, right, ["platform"], "ts", "ts", "id", "fix_id", []).first()["fix_id"] == 0


def test_interpolation_edges(spark):
    left = spark.createDataFrame([("p", i, ts(f"2024-01-01 00:00:0{s}")) for i, s in enumerate([0, 1, 2, 5, 9])],
                                 "platform string, id long, timestamp timestamp")
    right = spark.createDataFrame([("p", ts("2024-01-01 00:00:01"), 1.0), ("p", ts("2024-01-01 00:00:05"), 3.0),
                                   ("p", ts("2024-01-01 00:00:07"), None)],
                                  "platform string, timestamp timestamp, v double")
    got = {r.id: r.v for r in interpolate_join(left, right, ["platform"], "timestamp", "timestamp", "id", ["v"]).collect()}
    assert got == {0: 1.0, 1: 1.0, 2: 1.5, 3: 3.0, 4: 3.0}


def test_interpolation_computes_its_input_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = [("p", i, ts(f"2024-01-01 00:00:0{i}") if i else None) for i in range(5)]
    left = spark.createDataFrame(rows, "platform string, id long, timestamp timestamp")
    right = spark.createDataFrame([("p", ts("2024-01-01 00:00:01"), 1.0)], "platform string, timestamp timestamp, v double")
    out = interpolate_join(left.mapInArrow(count, left.schema), right, ["platform"], "timestamp", "timestamp", "id", ["v"])
    assert {r.id: r.v for r in out.collect()} == {0: None, 1: 1.0, 2: 1.0, 3: 1.0, 4: 1.0}
    assert computed.value == len(rows)


def test_segments_are_even_and_ordered_without_moving_rows(spark):
    rows = spark.range(0, 5000, 1, 3).select(F.when(F.col("id") % 10 > 0, "hot").alias("k"), (F.col("id") * 7919 % 5000).alias("o"))
    tagged = with_segments(rows, ["k"], ["o"], 16)
    assert tagged.rdd.getNumPartitions() == 3
    found = sorted(((r.k or "", r.o, r[SEG]) for r in tagged.collect()))
    numbers = [segment for _, _, segment in found]
    assert len(found) == 5000 and numbers == sorted(numbers) and len(set(numbers)) == 16
    assert max(numbers.count(n) for n in set(numbers)) < 2.5 * 5000 / 16


def test_fill_by_position_limits_each_gap(spark):
    vals = [None, 1.0] + [None] * 12 + [14.0, None, None]
    df = spark.createDataFrame([("p", i, float(i), v) for i, v in enumerate(vals)], "k string, id long, o double, v double")
    got = {r.id: r.v for r in fill_by_position(df, ["k"], ["o", "id"], ["v"], limit=10).collect()}
    assert got[0] is None and got[2] == pytest.approx(2.0) and got[11] == pytest.approx(11.0)
    assert got[12] is None and got[13] is None and got[15] == 14.0 and got[16] == 14.0


def test_projection_control_points_and_round_trip(spark):
    df = spark.createDataFrame([(60.0, 15.0), (60.0, 18.0), (55.3, 12.1), (61.9, 19.9)], "lat double, lon double")
    out = add_wgs84(add_sweref(df, "lat", "lon"), "easting", "northing", "lat2", "lon2").collect()
    assert (out[0].northing, out[0].easting) == pytest.approx((6651411.190, 500000.000), abs=1e-3)
    assert (out[1].northing, out[1].easting) == pytest.approx((6655205.484, 667294.821), abs=1e-3)
    for r in out:
        assert abs(r.lat2 - r.lat) < 1e-9 and abs(r.lon2 - r.lon) < 1e-9


def test_spline_trend_of_a_line_is_the_line_also_for_repeated_rows(spark):
    rows = [("a", float(i), 2.0 * i + 1.0) for i in range(40)]
    df = spark.createDataFrame(rows + rows[:5], "g string, x double, y double")
    got = spline_trend(df, ["g"], "x", "y", knot_spacing=4.0).collect()
    assert len(got) == 45
    assert all(abs(r.trend - r.y) < 1e-6 for r in got)


def test_percentiles_merge_few_sketches_of_many_parts(spark):
    found = exact_quantiles(spark.range(0, 1001, 1, 200), [], "id", [("median", 0.5)])
    assert f"Repartition {2 * spark.sparkContext.defaultParallelism}, false" in found._jdf.queryExecution().optimizedPlan().toString()
    assert found.first()["median"] == 500.0
