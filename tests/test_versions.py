"""Tables rebuilt from themselves, failed writes and earlier readers."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from echoframe.operators.resample import resample
from echoframe.plans.positions import prepare_survey
from echoframe.plans.resampling import aggregate_working_table
from echoframe.session import result_dir
from echoframe.sources.versions import read_table_version, replace_table


def test_table_is_rebuilt_from_itself(spark, odd_dir):
    five = aggregate_working_table(spark, odd_dir)
    rows, path = five.count(), result_dir(spark, "working_table", odd_dir)
    hourly = replace_table(resample(read_table_version(spark, path), ["platform"], "timestamp", "1h", {"depth": F.avg("depth")}), path)
    assert 0 < hourly.count() < rows == five.count()
    assert read_table_version(spark, path).count() == hourly.count()


def test_failed_write_keeps_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(FileNotFoundError):
        read_table_version(spark, path)
    replace_table(spark.range(5), path)
    with pytest.raises(Exception, match="made to fail"):
        replace_table(spark.range(9).select(F.when(F.col("id") < 8, F.col("id")).otherwise(F.raise_error(F.lit("made to fail")).cast("long")).alias("id")), path)
    assert read_table_version(spark, path).count() == 5


def test_earlier_survey_stays_readable(spark, odd_dir):
    first = prepare_survey(spark, odd_dir)
    rows = first.count()
    assert prepare_survey(spark, odd_dir).count() == rows == first.count()
    assert read_table_version(spark, result_dir(spark, "prepared_survey", odd_dir) + "/survey").columns[-1] == "date"
