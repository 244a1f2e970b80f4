"""Boundary (coastline) features stored as GeoJSON text: parse, crop to a box, project."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from echoframe.functions.projection import add_sweref

_RING = T.ArrayType(T.ArrayType(T.DoubleType()))
_POLYGON = T.StructType([T.StructField("geometry", T.StructType([
    T.StructField("type", T.StringType()), T.StructField("coordinates", T.ArrayType(_RING))]))])
_MULTI = T.StructType([T.StructField("geometry", T.StructType([
    T.StructField("type", T.StringType()), T.StructField("coordinates", T.ArrayType(T.ArrayType(_RING)))]))])


def feature_parts(features: DataFrame, text_col: str = "feature") -> DataFrame:
    """Polygon parts of each feature: ``parts`` = array of polygons (array of rings of [lon, lat]).

    Polygons become a one-part list; features without a geometry drop.
    """
    kind = F.get_json_object(F.col(text_col), "$.geometry.type")
    poly = F.from_json(F.col(text_col), _POLYGON)["geometry"]["coordinates"]
    multi = F.from_json(F.col(text_col), _MULTI)["geometry"]["coordinates"]
    parts = F.when(kind == "Polygon", F.array(poly)).when(kind == "MultiPolygon", multi)
    return features.withColumn("parts", parts).where(F.col("parts").isNotNull())


def _segment_hits_box(x1: Column, y1: Column, x2: Column, y2: Column,
                      box: tuple[float, float, float, float]) -> Column:
    """Liang–Barsky test: does the segment meet the closed box (x0, x1, y0, y1)?"""
    bx0, bx1, by0, by1 = (F.lit(float(v)) for v in box)
    dx, dy = x2 - x1, y2 - y1
    ps = [-dx, dx, -dy, dy]
    qs = [x1 - bx0, bx1 - x1, y1 - by0, by1 - y1]
    reject = F.lit(False)
    t0s, t1s = [F.lit(0.0)], [F.lit(1.0)]
    for p, q in zip(ps, qs):
        reject = reject | ((p == 0) & (q < 0))
        t0s.append(F.when(p < 0, q / p))
        t1s.append(F.when(p > 0, q / p))
    return ~reject & (F.greatest(*t0s) <= F.least(*t1s))


def crop_to_box(features: DataFrame, box: tuple[float, float, float, float] = (12.0, 20.0, 55.0, 62.0)) -> DataFrame:
    """Features whose geometry meets the closed lon/lat box (lon0, lon1, lat0, lat1).

    A feature is kept when an edge of one of its rings meets the box
    (this covers vertices inside it), or when a box corner lies inside one
    of its polygons (even–odd rule over the polygon's rings), i.e. the box
    is inside the polygon.
    """
    parts = feature_parts(features)
    cx, cy = F.lit(float(box[0])), F.lit(float(box[2]))

    def ring_edges(ring: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(ring) - 1, F.lit(1))),
                           lambda i: F.struct(ring[i - 1][0].alias("x1"), ring[i - 1][1].alias("y1"),
                                              ring[i][0].alias("x2"), ring[i][1].alias("y2")))

    def ring_hits(ring: Column) -> Column:
        return F.exists(ring_edges(ring), lambda e: _segment_hits_box(e["x1"], e["y1"], e["x2"], e["y2"], box))

    def ring_crossings(ring: Column) -> Column:
        # Ray from the box corner towards +x: count edges straddling its latitude to its right.
        return F.aggregate(ring_edges(ring), F.lit(0), lambda acc, e: acc + F.when(
            ((e["y1"] > cy) != (e["y2"] > cy))
            & (cx < (e["x2"] - e["x1"]) * (cy - e["y1"]) / (e["y2"] - e["y1"]) + e["x1"]), 1).otherwise(0))

    touches = F.exists("parts", lambda poly: F.exists(poly, ring_hits))
    contains = F.exists("parts", lambda poly: F.aggregate(
        F.transform(poly, ring_crossings), F.lit(0), lambda a, b: a + b) % 2 == 1)
    return parts.where(touches | contains)


def vertices(features: DataFrame) -> DataFrame:
    """One row per vertex: feature_id, part_no, ring_no, vertex_no, lon, lat (closing vertex kept)."""
    p = features.select("feature_id", F.posexplode("parts").alias("part_no", "poly"))
    r = p.select("feature_id", "part_no", F.posexplode("poly").alias("ring_no", "ring"))
    v = r.select("feature_id", "part_no", "ring_no", F.posexplode("ring").alias("vertex_no", "pt"))
    return v.select("feature_id", "part_no", "ring_no", "vertex_no",
                    F.col("pt")[0].alias("lon"), F.col("pt")[1].alias("lat"))


def projected_vertices(features: DataFrame) -> DataFrame:
    return add_sweref(vertices(features), "lat", "lon").select(
        "feature_id", "part_no", "ring_no", "vertex_no", "lon", "lat", "easting", "northing")


def geojson_lines(projected: DataFrame) -> DataFrame:
    """One GeoJSON MultiPolygon Feature per feature in grid coordinates, as text (``value``).

    Vertices are gathered per ring (bounded by the ring's size), rings per
    polygon and polygons per feature, each step keeping positions sorted.
    """
    rings = (projected.groupBy("feature_id", "part_no", "ring_no")
             .agg(F.array_sort(F.collect_list(F.struct("vertex_no", F.array("easting", "northing").alias("c"))))
                  .alias("_v")))
    rings = rings.select("feature_id", "part_no", "ring_no", F.transform("_v", lambda e: e["c"]).alias("coords"))
    polys = (rings.groupBy("feature_id", "part_no")
             .agg(F.array_sort(F.collect_list(F.struct("ring_no", "coords"))).alias("_r")))
    polys = polys.select("feature_id", "part_no", F.transform("_r", lambda e: e["coords"]).alias("rings"))
    feats = (polys.groupBy("feature_id")
             .agg(F.array_sort(F.collect_list(F.struct("part_no", "rings"))).alias("_p")))
    feature = F.struct(F.lit("Feature").alias("type"), F.struct(F.col("feature_id")).alias("properties"),
                       F.struct(F.lit("MultiPolygon").alias("type"),
                                F.transform("_p", lambda e: e["rings"]).alias("coordinates")).alias("geometry"))
    return feats.select(F.to_json(feature).alias("value"))
