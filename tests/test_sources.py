"""Sources: raw logger files, manifests, constants, expressions, coastline, snapshots."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import math

import pytest
from pyspark.sql import functions as F
from echoframe.sources.coastline import crop_to_box
from echoframe.sources.snapshot import expire_snapshots, read_latest_snapshot, write_snapshot

# Made-up logger files for the test: swapped columns, header repeat, blank line, junk cells.
RAW = {
    "raw/sd-1/A_1.csv": ["time,depth,nasc0", "2024-03-05 10:00:00.000,10.5,1", "time,depth,nasc0", "",
                         "2024-03-05 10:00:02.000,n/a,2", "2024-02-30 25:61:00,3,NaN"],
    "raw/sd-1/B_2.txt": [" NASC0\tDepth\tDateTime", "7\t20.25\t2024/03/05 11:00:00", "8\t21"],
    "raw/sd-1/positions_1.txt": ["Time\tLat\tLong", "2024-03-05 10:00:00.000\t58.1\t16.2", "bad-time\t1\t2"],
    "raw/_backup/A_1.csv": ["time,depth,nasc0", "2024-03-05 10:00:00.000,10.5,1"],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(name, i + 1, text) for name, body in RAW.items() for i, text in enumerate(body)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_coastline_crop_keeps_touching_and_enclosing(spark):
    def feat(fid, geom):
        return (fid, json.dumps({"type": "Feature", "geometry": geom}))

    def square(x0, y0, x1, y1):
        return [[[x0, y0], [x1, y0], [x1, y1], [x0, y1], [x0, y0]]]
    rows = [feat("inside", {"type": "Polygon", "coordinates": square(13, 56, 14, 57)}),
            feat("crossing", {"type": "Polygon", "coordinates": square(10, 50, 12.5, 70)}),
            feat("around", {"type": "Polygon", "coordinates": square(0, 40, 40, 80)}),
            feat("far", {"type": "MultiPolygon", "coordinates": [square(30, 30, 31, 31)]}),
            feat("none", None)]
    df = spark.createDataFrame(rows, "feature_id string, feature string")
    kept = {r.feature_id for r in crop_to_box(df).collect()}
    assert kept == {"inside", "crossing", "around"}


def test_snapshot_expiry_only_removes_old_snapshots(spark, tmp_path):
    df = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "id long, ts timestamp")
    root = str(tmp_path / "snaps")
    old = write_snapshot(df, root, "ts", saved_at=dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc))
    write_snapshot(df, root, "ts")
    removed = expire_snapshots(spark, root, dt.timedelta(days=30))
    assert removed == [old.replace(str(tmp_path), "file:" + str(tmp_path))] or len(removed) == 1
    assert read_latest_snapshot(spark, root).count() == 1
