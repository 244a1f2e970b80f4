"""Ordered-series primitives that never put a whole series into one task.

A series (all rows of one key, e.g. one platform) can hold a large share of
the data, so ordered work is split into *segments*: a sample of the rows
gives bounds on ``(keys..., order...)``, and the rows of a key between two
bounds are one segment.  Segments are balanced by row count whatever the
skew between keys.  Work inside a segment runs as a window over
``(keys, segment)``; what crosses a segment boundary (row offsets, the last
value seen, the first value ahead) travels through a small per-segment
table, one row per (key, segment), whose own window runs over at most the
number of segments per key.

Rows learn their segment where they are and are moved once, by the window.
They are written with a reliable ``checkpoint()`` in the shared checkpoint
folder first: the in-segment pass and the carry table must see the same
segment ids, which two samples would not guarantee, and the written copy
also cuts lineage so a lost executor does not replay the whole upstream plan.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from echoframe.session import checkpoint_root, shuffle_partitions

SEG = "_seg"
# Rows sampled per segment to find the bounds.
SAMPLED = 20


def _add_segments(df: DataFrame, row: Column, most: int) -> DataFrame:
    """Number each row by how many of its ascending ``_bounds``, at most ``most``, are not above ``row``, found by halving."""
    found = df.withColumns({"_row": row, SEG: F.lit(0)})
    for step in [1 << k for k in reversed(range(most.bit_length()))]:
        reached = F.get("_bounds", F.col(SEG) + (step - 1)) <= F.col("_row")
        found = found.withColumn(SEG, F.col(SEG) + F.when(reached, step).otherwise(0))
    return found.drop("_bounds", "_row")


def with_segments(df: DataFrame, keys: list[str], order: list[str],
                  partitions: int | None = None) -> DataFrame:
    """Tag each row with the segment it lies in by keys + order, and checkpoint; no row is shuffled.

    The input is kept (memory, then disk) while the bounds are sampled and
    the rows written, so its upstream plan runs once.  Rows of equal keys and
    order share a segment.  Rows that still carry segments of the same keys
    and order keep them.
    """
    if SEG in df.columns:
        return df
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or shuffle_partitions(spark)
    row = F.struct(*keys, *order)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        share = n * SAMPLED / max(kept.count(), 1)
        sample = (kept.sample(share, seed=0) if share < 1 else kept).agg(F.sort_array(F.collect_list(row)).alias("_sample"))
        every = F.greatest(F.ceil(F.size("_sample") / n), F.lit(1))
        bounds = sample.select(F.filter("_sample", lambda _, i: (i > 0) & (i % every == 0)).alias("_bounds"))
        return _add_segments(kept.join(F.broadcast(bounds)), row, n).checkpoint(eager=True)
    finally:
        kept.unpersist()


def _segment_window(keys: list[str]) -> Window:
    return Window.partitionBy(*keys, SEG)


def rank_in_groups(df: DataFrame, keys: list[str], order: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Add ``_rank`` (0-based position in ``order`` within ``keys``) and ``_n``.

    ``order`` should end in a column that makes the order total, so that
    equal values of a hot key can be split across segments.
    """
    seg = with_segments(df, keys, order, partitions)
    local = seg.withColumn(
        "_lr", F.row_number().over(_segment_window(keys).orderBy(*order)) - 1)
    counts = seg.groupBy(*keys, SEG).agg(F.count(F.lit(1)).alias("_c"))
    by_key = Window.partitionBy(*keys).orderBy(SEG)
    counts = counts.select(
        *keys, SEG,
        F.coalesce(F.sum("_c").over(by_key.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_c").over(Window.partitionBy(*keys)).alias("_n"))
    return (local.join(counts, [*keys, SEG])
            .withColumn("_rank", F.col("_off") + F.col("_lr"))
            .drop("_off", "_lr", SEG))


def scan_neighbours(df: DataFrame, keys: list[str], order: list[str],
                    before: dict[str, Column] | None = None,
                    after: dict[str, Column] | None = None,
                    partitions: int | None = None) -> DataFrame:
    """Running maximum forward and running minimum backward along ``order``.

    For each name in ``before`` the output holds the greatest value of that
    expression over all rows of the key up to and including this row; for
    each name in ``after`` the least value over this row and all later
    rows.  Callers pass structs that start with the ordering fields (and are
    NULL on rows that should not count), so the maximum is "the last valid
    row at or before" and the minimum "the first valid row at or after".
    ``order`` must be a total order.
    """
    before = before or {}
    after = after or {}
    staged = df.withColumns({f"_b_{k}": v for k, v in before.items()}
                            | {f"_a_{k}": v for k, v in after.items()})
    seg = with_segments(staged, keys, order, partitions)
    fwd = _segment_window(keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    bwd = (_segment_window(keys).orderBy(*[F.col(c).desc() for c in order])
           .rowsBetween(Window.unboundedPreceding, 0))
    local = seg.withColumns({f"_bi_{k}": F.max(f"_b_{k}").over(fwd) for k in before}
                            | {f"_ai_{k}": F.min(f"_a_{k}").over(bwd) for k in after})
    carry = seg.groupBy(*keys, SEG).agg(
        *[F.max(f"_b_{k}").alias(f"_bm_{k}") for k in before],
        *[F.min(f"_a_{k}").alias(f"_am_{k}") for k in after],
        F.count(F.lit(1)).alias("_c"))
    up = Window.partitionBy(*keys).orderBy(SEG).rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy(*keys).orderBy(F.col(SEG).desc()).rowsBetween(Window.unboundedPreceding, -1)
    carry = carry.select(
        *keys, SEG,
        *[F.max(f"_bm_{k}").over(up).alias(f"_bc_{k}") for k in before],
        *[F.min(f"_am_{k}").over(down).alias(f"_ac_{k}") for k in after])
    out = local.join(carry, [*keys, SEG])
    out = out.withColumns({k: F.greatest(f"_bi_{k}", f"_bc_{k}") for k in before}
                          | {k: F.least(f"_ai_{k}", f"_ac_{k}") for k in after})
    helper = [c for c in out.columns if c.startswith(("_b_", "_a_", "_bi_", "_ai_", "_bc_", "_ac_"))]
    return out.drop(*helper, SEG)


def row_positions(df: DataFrame, keys: list[str], order: list[str],
                  name: str = "_pos", partitions: int | None = None) -> DataFrame:
    """0-based row position along ``order`` within ``keys`` (a distributed row_number)."""
    return rank_in_groups(df, keys, order, partitions).withColumnRenamed("_rank", name).drop("_n")


# Aggregates whose results over two parts of a window give the result over both, with the aggregate that merges them.
MERGEABLE = {"max": (F.max, F.max), "min": (F.min, F.min), "count": (F.count, F.sum), "sum": (F.sum, F.sum)}


def _merge_frames(rows: DataFrame, group: list[str], t: str, width_us: int, aggs: dict[str, tuple[str, str]]) -> DataFrame:
    """Aggregates over ``(t - width, t]`` for the own rows of each group, at a cost that doesn't depend on the rows per window.

    Time is cut into blocks as long as the window, so a window is the start of its row's block up to the row
    and the end of the block before.  A copy of the row, placed where the window begins, reads that end.
    """
    begin, block = F.col(t) - F.lit(width_us - 1), F.floor(F.col(t) / F.lit(width_us))
    reaches_back = F.col("_own") & (F.floor(begin / F.lit(width_us)) < block)
    here = F.struct(F.lit(True).alias("row"), F.col(t).alias("at"))
    places = F.when(reaches_back, F.array(here, F.struct(F.lit(False).alias("row"), begin.alias("at")))).otherwise(F.array(here))
    placed = (rows.withColumn("_id", F.monotonically_increasing_id()).withColumn("_place", F.explode(places))
              .select(*rows.columns, "_id", F.col("_place.row").alias("_row"), F.col("_place.at").alias("_at"))
              .withColumn("_block", F.floor(F.col("_at") / F.lit(width_us))).repartition(*group))
    blocks = Window.partitionBy(*group, "_block")
    until, since = blocks.orderBy("_at"), blocks.orderBy(F.col("_at").desc())
    parts = {f"_part_{name}": MERGEABLE[kind][0](F.when(F.col("_row"), F.col(column))) for name, (kind, column) in aggs.items()}
    placed = placed.withColumns({f"{name}_u": part.over(until) for name, part in parts.items()})
    placed = placed.withColumns({f"{name}_s": part.over(since) for name, part in parts.items()})
    both = Window.partitionBy(*group, "_id")
    merged = placed.where("_own").withColumns({
        name: MERGEABLE[kind][1](F.when(F.col("_row"), F.col(f"_part_{name}_u")).otherwise(F.col(f"_part_{name}_s"))).over(both)
        for name, (kind, _) in aggs.items()})
    return merged.where("_row").select(*rows.columns, *aggs)


def rolling_window(df: DataFrame, keys: list[str], time_col: str, width_us: int,
                   aggs: dict[str, Column | tuple[str, str]], partitions: int | None = None) -> DataFrame:
    """Trailing time-range aggregates over ``(t - width, t]`` per key.

    All rows of equal time are peers and included.  Segments are cut by
    (keys, time), so peers never straddle one; each
    segment receives, as a halo, the rows of earlier segments that lie
    within ``width`` of one of its rows, computes the frame, and keeps only
    its own rows.  ``aggs`` maps output names to a pair of aggregate (one of
    ``MERGEABLE``) and column, whose cost per row stays the same however many
    rows a window holds, or to any aggregate expression over the input
    columns, which reads the whole window for every row.
    """
    t = "_t"
    staged = df.withColumn(t, F.unix_micros(F.col(time_col)))
    seg = with_segments(staged, keys, [t], partitions)
    bounds = seg.groupBy(*keys, SEG).agg(F.min(t).alias("_t0"), F.max(t).alias("_t1"))
    starts = (bounds.groupBy(*keys)
              .agg(F.array_sort(F.collect_list(F.struct(F.col(SEG).alias("s"),
                                                        F.col("_t0").alias("t0")))).alias("_starts")))
    # Later segments whose first row lies within the window of this
    # segment's last row: they need some of this segment's rows as halo.
    reach = (bounds.join(starts, keys)
             .select(*keys, SEG,
                     F.filter("_starts", lambda e: (e["s"] > F.col(SEG))
                              & (e["t0"] - F.lit(width_us) < F.col("_t1"))).alias("_later")))
    tagged = seg.join(reach, [*keys, SEG])
    targets = F.concat(
        F.array(F.struct(F.col(SEG).alias("s"), F.lit(True).alias("own"))),
        F.transform(F.filter("_later", lambda e: e["t0"] - F.lit(width_us) < F.col(t)),
                    lambda e: F.struct(e["s"].alias("s"), F.lit(False).alias("own"))))
    spread = (tagged.withColumn("_tg", F.explode(targets))
              .withColumn("_ts", F.col("_tg.s")).withColumn("_own", F.col("_tg.own"))
              .drop("_tg", "_later", SEG))
    merged = {k: v for k, v in aggs.items() if isinstance(v, tuple)}
    frame = (Window.partitionBy(*keys, "_ts").orderBy(t)
             .rangeBetween(-(width_us - 1), 0))
    out = spread.withColumns({k: v.over(frame) for k, v in aggs.items() if k not in merged})
    if merged:
        out = _merge_frames(out, [*keys, "_ts"], t, width_us, merged)
    return out.where(F.col("_own")).drop("_ts", "_own", t)


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, restart: Column | None = None,
                partitions: int | None = None, name: str = "_sum", start: str = "_start") -> DataFrame:
    """Running sum of ``value`` along ``order`` within ``keys``, this row included, beginning anew at rows where ``restart`` is true.

    ``start`` is added too: the first ``order`` column of the row where the sum began (NULL before the first restart).
    Sums run inside segments; the open sum at a segment's end goes on to the
    following ones through the per-segment table.  ``order`` must be a total
    order and ``value`` not NULL.  ``restart`` is an expression over the row alone.
    """
    new = F.coalesce(restart, F.lit(False)) if restart is not None else F.lit(False)
    seg = with_segments(df, keys, order, partitions).withColumn("_new", new)
    inside = _segment_window(keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    part = Window.partitionBy(*keys, SEG, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = seg.withColumns({"_part": F.count_if("_new").over(inside), start: F.max(F.when(F.col("_new"), F.col(order[0]))).over(inside)})
    local = local.withColumn(name, F.sum(value).over(part))
    ends = (local.groupBy(*keys, SEG, "_part").agg(F.sum(value).alias("_tail"), F.max(start).alias("_from"))
            .groupBy(*keys, SEG).agg(F.max(F.struct("_part", "_tail", "_from")).alias("_e")))
    by_segment = Window.partitionBy(*keys).orderBy(SEG)
    before = by_segment.rowsBetween(Window.unboundedPreceding, -1)
    open_sum = F.sum("_e._tail").over(Window.partitionBy(*keys, "_g").orderBy(SEG).rowsBetween(Window.unboundedPreceding, 0))
    carry = (ends.withColumn("_g", F.count_if(F.col("_e._part") > 0).over(by_segment)).withColumn("_open", open_sum)
             .select(*keys, SEG, F.coalesce(F.lag("_open").over(by_segment), F.lit(0)).alias("_carry"), F.max("_e._from").over(before).alias("_from")))
    joined = local.join(carry, [*keys, SEG])
    return joined.withColumns({name: F.when(F.col("_part") == 0, F.col(name) + F.col("_carry")).otherwise(F.col(name)),
                               start: F.coalesce(start, "_from")}).drop("_new", "_part", "_carry", "_from", SEG)


def previous_row(df: DataFrame, keys: list[str], order: list[str], columns: list[str], name: str = "_previous",
                 partitions: int | None = None, keep_segments: bool = False) -> DataFrame:
    """Add the struct ``name`` with ``columns`` of the row before along ``order`` within ``keys`` (NULL on the first row).

    With ``keep_segments`` the next operator of the same keys and order needs no shuffle of its own.
    """
    seg = with_segments(df, keys, order, partitions)
    row = F.struct(*columns)
    local = seg.withColumn("_lag", F.lag(row).over(_segment_window(keys).orderBy(*order)))
    ends = seg.groupBy(*keys, SEG).agg(F.max_by(row, F.struct(*order)).alias("_end"))
    carry = ends.select(*keys, SEG, F.lag("_end").over(Window.partitionBy(*keys).orderBy(SEG)).alias("_before"))
    out = local.join(carry, [*keys, SEG]).withColumn(name, F.coalesce("_lag", "_before")).drop("_lag", "_before")
    return out if keep_segments else out.drop(SEG)


def mean_ranks(df: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Add the rank of ``value`` within ``keys`` from 1; equal values share the mean of their ranks.

    Equal values are counted first, so ranks follow from running counts over different values.
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_equal"))
    summed = running_sum(counts, keys, [value], "_equal")
    ranks = summed.select(*keys, value, (F.col("_sum") - (F.col("_equal") - 1) / 2).alias(name))
    return df.join(ranks, [*keys, value])
