"""Points in polygons by a grid join.

Polygon edges are dealt to the grid cells they pass.  Of every cell and ring it is also known
whether the cell's lower left corner lies inside.  A point then only has to count the edges of
its own cell between itself and that corner: along its latitude to the left border, and along
the border down to the corner.  Cells that no edge passes need no count at all, and cells at
sea have no row.  The cell size is a power of two, so that cells and borders agree exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CELL_DEGREES = 0.125


def _cell(degrees: Column, size: float) -> Column:
    return F.floor(degrees / size)


def _height_at(x: Column) -> Column:
    """Latitude of an edge (x1, y1, x2, y2 with x1 <= x2) at a longitude."""
    return F.when(x <= F.col("x1"), F.col("y1")).when(x >= F.col("x2"), F.col("y2")).otherwise(
        F.col("y1") + (x - F.col("x1")) * (F.col("y2") - F.col("y1")) / (F.col("x2") - F.col("x1")))


def polygon_cells(features: DataFrame, id_col: str, size: float = CELL_DEGREES) -> DataFrame:
    """Cells that a feature touches: ``cell_x``, ``cell_y``, ``id_col`` and ``rings``.

    ``features`` has ``parts``: polygons as arrays of rings of [longitude, latitude].  A ring is in ``rings``
    with its part and ring number, whether the cell's lower left corner is inside it (0 or 1) and its edges in the cell.
    """
    parts = features.select(id_col, F.posexplode("parts").alias("part", "_rings"))
    rings = parts.select(id_col, "part", F.posexplode("_rings").alias("ring", "_points")).where(F.size("_points") > 2)
    following = F.expr("transform(_points, (p, i) -> struct(p as a, _points[(i + 1) % size(_points)] as b))")
    edges = rings.select(id_col, "part", "ring", F.array_min(F.transform("_points", lambda p: p[1])).alias("_low"), F.explode(following).alias("_e"))
    ordered = F.array_sort(F.array("_e.a", "_e.b"))
    edges = edges.select(id_col, "part", "ring", "_low", *[ordered[k // 2][k % 2].alias(c) for k, c in enumerate(("x1", "y1", "x2", "y2"))])
    columns = edges.withColumn("cell_x", F.explode(F.sequence(_cell(F.col("x1"), size), _cell(F.col("x2"), size))))

    left, right, slack = F.col("cell_x") * size, (F.col("cell_x") + 1) * size, 1e-9
    heights = F.when(F.col("x1") == F.col("x2"), F.array("y1", "y2")).otherwise(F.array(_height_at(left), _height_at(right)))
    passed = columns.withColumn("_h", heights).select(
        id_col, "part", "ring", "cell_x",
        F.explode(F.sequence(_cell(F.array_min("_h") - slack, size), _cell(F.array_max("_h") + slack, size))).alias("cell_y"),
        F.lit(0).alias("above"), F.struct("x1", "y1", "x2", "y2").alias("edge"))
    # An edge above a corner, on the corner's longitude, changes whether the corner is inside.
    crossing = columns.where((F.col("x1") <= left) & (left < F.col("x2"))).withColumn("_top", F.ceil(_height_at(left) / size) - 1)
    above = crossing.where(F.col("_top") >= _cell(F.col("_low"), size)).select(
        id_col, "part", "ring", "cell_x", F.explode(F.sequence(_cell(F.col("_low"), size), F.col("_top"))).alias("cell_y"),
        F.lit(1).alias("above"), F.lit(None).cast("struct<x1:double,y1:double,x2:double,y2:double>").alias("edge"))
    found = (passed.unionByName(above).groupBy(id_col, "part", "ring", "cell_x", "cell_y")
             .agg((F.sum("above") % 2).cast("int").alias("corner"), F.collect_list("edge").alias("edges"))
             .where("corner = 1 OR size(edges) > 0"))
    return found.groupBy("cell_x", "cell_y", id_col).agg(F.collect_list(F.struct("part", "ring", "corner", "edges")).alias("rings"))


def points_in_polygons(points: DataFrame, features: DataFrame, id_col: str, lon: str = "lon", lat: str = "lat",
                       size: float = CELL_DEGREES) -> DataFrame:
    """Points with the id of every feature that holds them, one row per pair; points in no feature give none.

    A feature holds a point that lies in the first ring of one of its polygons and in none of this polygon's other rings.
    """
    cells = polygon_cells(features, id_col, size)
    placed = points.withColumns({"cell_x": _cell(F.col(lon), size), "cell_y": _cell(F.col(lat), size)})
    joined = placed.join(cells, ["cell_x", "cell_y"])
    x, y = f"`{lon}`", f"`{lat}`"
    crossings = f"""aggregate(r.edges, r.corner, (n, e) -> n
        + if((e.y1 > {y}) != (e.y2 > {y}) AND e.x1 + ({y} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) > cell_x * {size}D
             AND e.x1 + ({y} - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) <= {x}, 1, 0)
        + if(e.x1 <= cell_x * {size}D AND cell_x * {size}D < e.x2
             AND e.y1 + (cell_x * {size}D - e.x1) * (e.y2 - e.y1) / (e.x2 - e.x1) > cell_y * {size}D
             AND e.y1 + (cell_x * {size}D - e.x1) * (e.y2 - e.y1) / (e.x2 - e.x1) <= {y}, 1, 0))"""
    holding = joined.withColumn("_in", F.expr(f"filter(rings, r -> {crossings} % 2 = 1)"))
    return (holding.where("exists(_in, o -> o.ring = 0 AND NOT exists(_in, h -> h.part = o.part AND h.ring > 0))")
            .drop("cell_x", "cell_y", "rings", "_in"))
