"""Column helpers and named aggregates."""

from __future__ import annotations

import datetime as dt

import pytest

from echoframe.functions.columns import (choose_plot_column, measurement_columns, normalise_names,
                                         rename_columns, resolve_column, to_number)
from echoframe.operators.resample import aggregate_by_time


def test_column_helpers(spark):
    df = spark.createDataFrame([(" Time ", "1.5", 2.0, 3)], ["Raw ", "DEPTH", "Backscatter", "latitude"])
    df = normalise_names(df)
    assert df.columns == ["raw", "depth", "backscatter", "latitude"]
    df = rename_columns(df, {"raw": "timestamp", "missing": "x"})
    assert df.columns[0] == "timestamp"
    assert resolve_column(df, "depth", {"depth": "wave_depth"}) == "depth"
    assert resolve_column(df, "d", {"d": "depth"}) == "depth"
    typed = to_number(df, ["depth"])
    assert measurement_columns(typed) == ["depth", "backscatter"]
    assert choose_plot_column(typed, "nope", fallback=True) == "backscatter"
    with pytest.raises(ValueError):
        choose_plot_column(typed, "nope")
    bad = spark.createDataFrame([("n/a",), ("NaN",), ("4",)], ["v"])
    assert [r.v for r in to_number(bad, ["v"]).collect()] == [None, None, 4.0]


def test_named_aggregates_fill_empty_bins(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [("p", t, 1.0), ("p", t + dt.timedelta(minutes=1), 3.0), ("p", t + dt.timedelta(minutes=20), None),
            ("p", t + dt.timedelta(minutes=21), 5.0)]
    df = spark.createDataFrame(rows, "platform string, ts timestamp, v double")
    out = aggregate_by_time(df.withColumn("w", df.v), ["platform"], "ts", "10min",
                            {"v": "median", "w": "count"}).orderBy("timestamp").collect()
    assert [(r.v, r.w) for r in out] == [(2.0, 2), (None, 0), (5.0, 1)]
