"""Bit marks: a small array that tells which rows of a large table can match a set of keys.

Rows without a set bit skip the join with the set, so their texts are never shuffled.  Where
many keys fill the array, more rows take the join; results stay the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 14


def slot_of(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(WORDS * 64))


def bit_marks(keys: DataFrame) -> Column:
    """The array for all values of the table's only column, as a scalar subquery of fixed size."""
    slots = keys.select(slot_of(F.col(keys.columns[0])).alias("slot")).distinct()
    words = slots.groupBy((F.col("slot") / 64).cast("int").alias("id")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    everywhere = keys.sparkSession.range(WORDS).join(F.broadcast(words), "id", "left")
    in_order = F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits"))))
    return everywhere.agg(F.transform(in_order, lambda w: w["bits"])).scalar()


def is_marked(key: Column, marks: Column) -> Column:
    slot = slot_of(key)
    return F.call_function("getbit", F.get(marks, (slot / 64).cast("int")), (slot % 64).cast("int")) == 1
