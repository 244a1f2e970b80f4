"""Streaming jobs under corrected loads and failures: the tables equal what a batch job makes of all rows."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from echoframe.schema import PING_COLUMNS
from echoframe.sources.tables import read_table
from echoframe.streaming import bin_means

FIRST_DAY, NEXT_DAY = dt.datetime(2024, 5, 1, 10, 2), dt.datetime(2024, 5, 2, 8, 1)


@pytest.fixture
def arrive(spark, sf0001, tmp_path):
    """Write loads of pings (id, platform, time, depth), made up for these tests, as one arriving file."""
    schema = read_table(spark, sf0001, "pings").select(*PING_COLUMNS).schema
    loads = []

    def write(*pings):
        loads.append(len(loads))
        rows = [{"ping_id": i, "platform": platform, "ts": at, "depth": depth,
                 "loaded_at": dt.datetime(2024, 6, 1 + len(loads))} for i, platform, at, depth in pings]
        rows = [tuple(row.get(name) for name in schema.names) for row in rows]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/landing/arrival={len(loads)}")

    write.schema = schema
    return write


def test_bins_follow_a_ping_to_another_day_also_after_a_failure(spark, arrive, tmp_path, monkeypatch):
    def run():
        bin_means.stream_bins(spark, f"{tmp_path}/landing", arrive.schema, f"{tmp_path}/state", f"{tmp_path}/bins", f"{tmp_path}/checkpoint")

    def bins():
        return sorted((r.platform, r.timestamp, r.n_pings, r.depth_mean) for r in bin_means.read_bins(spark, f"{tmp_path}/bins").collect())

    arrive((1, "a", FIRST_DAY, 10.0), (2, "a", NEXT_DAY, 20.0))
    run()
    assert bins() == [("a", dt.datetime(2024, 5, 1, 10, 0), 1, 10.0), ("a", dt.datetime(2024, 5, 2, 8, 0), 1, 20.0)]

    def fail(_):
        raise RuntimeError("lost between the two writes")

    arrive((1, "a", NEXT_DAY, 30.0))
    with monkeypatch.context() as broken:
        broken.setattr(bin_means, "bin_table", fail)
        with pytest.raises(Exception, match="lost between the two writes"):
            run()
    run()
    assert bins() == [("a", dt.datetime(2024, 5, 2, 8, 0), 2, 25.0)]


def test_bins_of_a_day_share_a_file_however_many_tasks_make_them(spark, arrive, tmp_path):
    arrive(*[(1000 * day.day + i, f"p{i % 7}", day + dt.timedelta(minutes=5 * i), float(i)) for day in (FIRST_DAY, NEXT_DAY) for i in range(60)])
    arrive(*[(100 + i, f"p{i % 7}", FIRST_DAY + dt.timedelta(minutes=5 * i), float(i)) for i in range(60)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        bin_means.stream_bins(spark, f"{tmp_path}/landing", arrive.schema, f"{tmp_path}/state", f"{tmp_path}/bins", f"{tmp_path}/checkpoint")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{tmp_path}/bins/day=*/*.parquet")) == len(glob.glob(f"{tmp_path}/bins/day=*")) == 2
    assert bin_means.read_bins(spark, f"{tmp_path}/bins").agg({"n_pings": "sum"}).first()[0] == 180
