"""Time joins without equality on time: as-of (nearest/backward/forward) and interpolation.

Both sides are unioned into one time-ordered stream per key.  A distributed
ordered scan (:func:`scan_neighbours`) gives every left row the last right
row at or before it and the first right row after it, so no pairs are ever
generated and a hot key never lands in one task.  At equal time right rows
sort before left rows, so an exact time match is the "before" neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from echoframe.operators.ordered import rank_in_groups, scan_neighbours, with_segments

_T = "_t"
_SIDE = "_side"
_ID = "_id"


def _stream(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
            left_id: str, right_id: str, right_payload: dict[str, Column]) -> DataFrame:
    """Both sides in segments of one time order; left rows without time are there too, with a NULL ``_t``."""
    lt = left.withColumns({_T: F.unix_micros(F.col(left_time)), _SIDE: F.lit(1), _ID: F.col(left_id)})
    rt = (right.where(F.col(right_time).isNotNull())
          .select(*keys, F.unix_micros(F.col(right_time)).alias(_T), F.lit(0).alias(_SIDE),
                  F.col(right_id).alias(_ID), *[v.alias(f"_r_{k}") for k, v in right_payload.items()]))
    return with_segments(lt.unionByName(rt, allowMissingColumns=True), keys, [_T, _SIDE, _ID])


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
              left_id: str, right_id: str, right_cols: list[str], direction: str = "nearest",
              tolerance_us: int | None = None, prefix: str = "") -> DataFrame:
    """Left outer as-of join: each left row gets one right row of the same keys.

    ``direction``: ``backward`` (greatest right time <= left time),
    ``forward`` (least right time >= left time) or ``nearest`` (smaller
    distance; a tie goes to the earlier row).  ``tolerance_us`` bounds the
    distance inclusively.  Among right rows of equal time the smallest
    ``right_id`` wins.  Left rows with NULL time keep NULL right columns.
    The right id and ``right_cols`` are added with ``prefix``.
    """
    if direction not in ("nearest", "backward", "forward"):
        raise ValueError("direction must be nearest, backward or forward")
    payload = {c: F.col(c) for c in right_cols}
    stream = _stream(left, right, keys, left_time, right_time, left_id, right_id, payload)
    fields = [F.col(f"_r_{c}").alias(c) for c in right_cols]
    is_right = F.col(_SIDE) == 0
    prev = F.when(is_right, F.struct(F.col(_T).alias("t"), (-F.col(_ID)).alias("nid"),
                                     F.col(_ID).alias("id"), *fields))
    nxt = F.when(is_right, F.struct(F.col(_T).alias("t"), F.col(_ID).alias("id"), *fields))
    scanned = scan_neighbours(stream.where(F.col(_T).isNotNull()), keys, [_T, _SIDE, _ID], before={"_p": prev}, after={"_n": nxt})
    rows = scanned.where(F.col(_SIDE) == 1)
    t = F.col(_T)
    p_ok = F.col("_p").isNotNull()
    # An equal-time right row sorts before the left row: it is the forward match too.
    exact = p_ok & (F.col("_p.t") == t)

    def fwd(field: str) -> Column:
        return F.when(exact, F.col(f"_p.{field}")).otherwise(F.col(f"_n.{field}"))

    fwd_t = fwd("t")
    d_back = t - F.col("_p.t")
    d_fwd = fwd_t - t
    tol = F.lit(tolerance_us) if tolerance_us is not None else None
    back_ok = p_ok & (d_back <= tol if tol is not None else F.lit(True))
    fwd_ok = fwd_t.isNotNull() & (d_fwd <= tol if tol is not None else F.lit(True))
    if direction == "backward":
        use_back, use_fwd = back_ok, F.lit(False)
    elif direction == "forward":
        use_back, use_fwd = F.lit(False), fwd_ok
    else:
        use_back = back_ok & (~fwd_ok | (d_back <= d_fwd))
        use_fwd = fwd_ok & ~use_back
    out_cols = {}
    for c in [("id", right_id)] + [(c, c) for c in right_cols]:
        src, name = c
        out_cols[f"{prefix}{name}"] = (F.when(use_back, F.col(f"_p.{src}"))
                                       .when(use_fwd, fwd(src)))
    matched = rows.withColumns(out_cols)
    helper = [c for c in matched.columns if c.startswith("_r_")] + [_T, _SIDE, _ID, "_p", "_n"]
    matched = matched.drop(*helper)
    unmatched = stream.where(F.col(_T).isNull()).select(left.columns).withColumns(
        {k: F.lit(None).cast(dt) for k, dt in
         [(f"{prefix}{right_id}", right.schema[right_id].dataType)]
         + [(f"{prefix}{c}", right.schema[c].dataType) for c in right_cols]})
    return matched.unionByName(unmatched)


def interpolate_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str,
                     right_time: str, left_id: str, value_cols: list[str]) -> DataFrame:
    """Linear-in-time values of ``value_cols`` from ``right`` at each left row's time.

    ``right`` must hold one row per (keys, time).  Each column is handled
    on its own, from the right rows where it is non-null: linear between
    the last such row at or before and the first at or after (equal time
    gives that row's value); before the first row the first value, after
    the last the last value; no maximum gap.  Left rows with NULL time, or
    whose key has no value, get NULL.
    """
    right_id = "_rid"
    r = right.withColumn(right_id, F.lit(0).cast("bigint"))
    payload = {c: F.col(c) for c in value_cols}
    stream = _stream(left, r, keys, left_time, right_time, left_id, right_id, payload)
    is_right = F.col(_SIDE) == 0
    before, after = {}, {}
    for c in value_cols:
        valid = is_right & F.col(f"_r_{c}").isNotNull()
        before[f"_p_{c}"] = F.when(valid, F.struct(F.col(_T).alias("t"), F.col(f"_r_{c}").alias("v")))
        after[f"_n_{c}"] = F.when(valid, F.struct(F.col(_T).alias("t"), F.col(f"_r_{c}").alias("v")))
    scanned = scan_neighbours(stream.where(F.col(_T).isNotNull()), keys, [_T, _SIDE, _ID], before=before, after=after)
    rows = scanned.where(F.col(_SIDE) == 1)
    t = F.col(_T)
    out = {}
    for c in value_cols:
        p, n = F.col(f"_p_{c}"), F.col(f"_n_{c}")
        frac = (t - p["t"]).cast("double") / (n["t"] - p["t"]).cast("double")
        out[c] = (F.when(p.isNotNull() & (p["t"] == t), p["v"])
                  .when(p.isNotNull() & n.isNotNull(), p["v"] + (n["v"] - p["v"]) * frac)
                  .when(p.isNotNull(), p["v"])
                  .when(n.isNotNull(), n["v"]))
    done = rows.withColumns(out)
    helper = [x for x in done.columns if x.startswith(("_r_", "_p_", "_n_"))] + [_T, _SIDE, _ID]
    done = done.drop(*helper)
    missing = stream.where(F.col(_T).isNull()).select(left.columns).withColumns(
        {c: F.lit(None).cast("double") for c in value_cols})
    return done.unionByName(missing)


def fill_by_position(df: DataFrame, keys: list[str], order: list[str], value_cols: list[str],
                     limit: int | None = None) -> DataFrame:
    """Fill NULLs of ``value_cols`` by linear interpolation over row position.

    Positions 0, 1, 2… follow ``order`` within keys.  A NULL between valid
    rows at positions a < b becomes v_a + (v_b − v_a)(i − a)/(b − a); after
    the last valid row NULLs take its value; leading NULLs stay.  With
    ``limit`` only the first ``limit`` NULLs after a valid row are filled.
    Rows with NULL in an ``order`` column are returned unchanged.
    """
    has_order = F.lit(True)
    for c in order:
        has_order = has_order & F.col(c).isNotNull()
    ordered = df.where(has_order)
    positioned = rank_in_groups(ordered, keys, order).drop("_n").withColumnRenamed("_rank", "_pos")
    before, after = {}, {}
    for c in value_cols:
        valid = F.col(c).isNotNull()
        before[f"_p_{c}"] = F.when(valid, F.struct(F.col("_pos").alias("i"), F.col(c).alias("v")))
        after[f"_n_{c}"] = F.when(valid, F.struct(F.col("_pos").alias("i"), F.col(c).alias("v")))
    scanned = scan_neighbours(positioned, keys, ["_pos"], before=before, after=after)
    i = F.col("_pos")
    out = {}
    for c in value_cols:
        p, n = F.col(f"_p_{c}"), F.col(f"_n_{c}")
        within = (i - p["i"] <= F.lit(limit)) if limit is not None else F.lit(True)
        frac = (i - p["i"]).cast("double") / (n["i"] - p["i"]).cast("double")
        out[c] = (F.when(F.col(c).isNotNull(), F.col(c))
                  .when(p.isNotNull() & n.isNotNull() & within, p["v"] + (n["v"] - p["v"]) * frac)
                  .when(p.isNotNull() & n.isNull() & within, p["v"]))
    filled = scanned.withColumns(out)
    filled = filled.drop(*[x for x in filled.columns if x.startswith(("_p_", "_n_"))], "_pos")
    return filled.unionByName(df.where(~has_order))
