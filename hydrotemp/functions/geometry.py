"""Planar and projected geometry as Spark column expressions.

Points are ``STRUCT<x DOUBLE, y DOUBLE>``, lines and rings are arrays of such
structs.  All distance work happens in a spherical Lambert azimuthal
equal-area plane centred at 100W 45N (Snyder, *Map Projections: A Working
Manual*, 1987, eqs. 24-2, 24-13, 20-14, 20-15 with a sphere), in metres.
Everything compiles to JVM expressions (higher-order functions over arrays), so
no Python runs per row.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from hydrotemp.functions.nulls import col_of

# Projection used for all site and network distance work.
EARTH_RADIUS_M = 6370997.0
CENTRE_LON = -100.0
CENTRE_LAT = 45.0

_SIN0 = math.sin(math.radians(CENTRE_LAT))
_COS0 = math.cos(math.radians(CENTRE_LAT))


def laea_xy(lon: Column | str, lat: Column | str) -> tuple[Column, Column]:
    """Forward projection of degrees (lon, lat) to metres (x, y)."""
    phi = F.radians(col_of(lat))
    dlam = F.radians(col_of(lon) - F.lit(CENTRE_LON))
    k = F.sqrt(F.lit(2.0) / (F.lit(1.0) + F.lit(_SIN0) * F.sin(phi) + F.lit(_COS0) * F.cos(phi) * F.cos(dlam)))
    x = F.lit(EARTH_RADIUS_M) * k * F.cos(phi) * F.sin(dlam)
    y = F.lit(EARTH_RADIUS_M) * k * (F.lit(_COS0) * F.sin(phi) - F.lit(_SIN0) * F.cos(phi) * F.cos(dlam))
    return x, y


def laea_lonlat(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """Inverse projection of metres (x, y) back to degrees (lon, lat)."""
    x, y = col_of(x), col_of(y)
    rho = F.sqrt(x * x + y * y)
    c = F.lit(2.0) * F.asin(rho / F.lit(2.0 * EARTH_RADIUS_M))
    lat = F.when(rho == 0, F.lit(CENTRE_LAT)).otherwise(
        F.degrees(F.asin(F.cos(c) * F.lit(_SIN0) + y * F.sin(c) * F.lit(_COS0) / rho))
    )
    lon = F.when(rho == 0, F.lit(CENTRE_LON)).otherwise(
        F.lit(CENTRE_LON)
        + F.degrees(F.atan2(x * F.sin(c), rho * F.lit(_COS0) * F.cos(c) - y * F.lit(_SIN0) * F.sin(c)))
    )
    return lon, lat


def project_point(lon: Column | str, lat: Column | str) -> Column:
    x, y = laea_xy(lon, lat)
    return F.struct(x.alias("x"), y.alias("y"))


def project_ring(ring: Column | str) -> Column:
    """Project every (lon, lat) vertex of an array to the equal-area plane."""
    def one(v: Column) -> Column:
        x, y = laea_xy(v["x"], v["y"])
        return F.struct(x.alias("x"), y.alias("y"))

    return F.transform(col_of(ring), one)


def unproject_line(line: Column | str) -> Column:
    """Take every (x, y) vertex of an array back to (lon, lat) degrees."""
    def one(v: Column) -> Column:
        lon, lat = laea_lonlat(v["x"], v["y"])
        return F.struct(lon.alias("x"), lat.alias("y"))

    return F.transform(col_of(line), one)


def point_distance(ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    return F.sqrt((ax - bx) * (ax - bx) + (ay - by) * (ay - by))


def point_segment_distance(px: Column, py: Column, ax: Column, ay: Column, bx: Column, by: Column) -> Column:
    """Euclidean distance from point p to the closed segment a-b."""
    dx = bx - ax
    dy = by - ay
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, ((px - ax) * dx + (py - ay) * dy) / len2).otherwise(F.lit(0.0))
    t = F.least(F.greatest(t, F.lit(0.0)), F.lit(1.0))
    cx = ax + t * dx
    cy = ay + t * dy
    return point_distance(px, py, cx, cy)


def segments(line: Column | str, close: bool = False) -> Column:
    """Array of ``STRUCT<a, b>`` consecutive vertex pairs of a line.

    With ``close`` the last vertex is also joined back to the first, so an
    open ring still forms a closed boundary (a closed ring then gets one
    zero-length extra edge, which changes nothing).
    """
    line = col_of(line)
    n = F.size(line)
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(n - 1, F.lit(1))),
        lambda i: F.struct(F.try_element_at(line, i).alias("a"), F.try_element_at(line, i + 1).alias("b")),
    )
    # A line of one vertex is that point: a segment from it to itself.
    first = F.try_element_at(line, F.lit(1))
    pairs = F.when(n == 1, F.array(F.struct(first.alias("a"), first.alias("b")))).otherwise(
        F.filter(pairs, lambda s: s["b"].isNotNull()))
    if close:
        pairs = F.concat(
            pairs,
            F.array(F.struct(F.element_at(line, -1).alias("a"), F.element_at(line, 1).alias("b"))),
        )
    return pairs


def point_line_distance(px: Column, py: Column, line: Column | str, close: bool = False) -> Column:
    """Smallest distance from a point to any segment of a line (or ring)."""
    segs = segments(line, close)
    return F.array_min(
        F.transform(
            segs,
            lambda s: point_segment_distance(px, py, s["a"]["x"], s["a"]["y"], s["b"]["x"], s["b"]["y"]),
        )
    )


def point_vertex_distance(px: Column, py: Column, line: Column | str) -> Column:
    """Smallest distance from a point to any vertex of a line."""
    return F.array_min(F.transform(col_of(line), lambda v: point_distance(px, py, v["x"], v["y"])))


def ring_contains(px: Column, py: Column, ring: Column | str) -> Column:
    """Even-odd (ray casting) point-in-polygon test against one ring."""
    segs = segments(ring, close=True)

    def crossing(s: Column) -> Column:
        ax, ay, bx, by = s["a"]["x"], s["a"]["y"], s["b"]["x"], s["b"]["y"]
        straddles = (ay > py) != (by > py)
        x_at = (bx - ax) * (py - ay) / (by - ay) + ax
        return F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))

    hits = F.aggregate(F.transform(segs, crossing), F.lit(0), lambda acc, v: acc + v)
    return (hits % 2) == 1


def line_bbox(line: Column | str) -> tuple[Column, Column, Column, Column]:
    line = col_of(line)
    xs = F.transform(line, lambda v: v["x"])
    ys = F.transform(line, lambda v: v["y"])
    return F.array_min(xs), F.array_min(ys), F.array_max(xs), F.array_max(ys)


def segment_meets_box(ax: Column, ay: Column, bx: Column, by: Column,
                      xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """True when the segment a-b touches the closed axis-aligned box.

    The segment's own box must overlap the box, and the four box corners must
    not all lie strictly on one side of the segment's line.
    """
    overlap = (F.least(ax, bx) <= xmax) & (F.greatest(ax, bx) >= xmin) & \
              (F.least(ay, by) <= ymax) & (F.greatest(ay, by) >= ymin)

    def side(cx: Column, cy: Column) -> Column:
        return F.signum((bx - ax) * (cy - ay) - (by - ay) * (cx - ax))

    sides = [side(xmin, ymin), side(xmin, ymax), side(xmax, ymin), side(xmax, ymax)]
    all_pos = (sides[0] > 0) & (sides[1] > 0) & (sides[2] > 0) & (sides[3] > 0)
    all_neg = (sides[0] < 0) & (sides[1] < 0) & (sides[2] < 0) & (sides[3] < 0)
    return overlap & ~all_pos & ~all_neg


def line_meets_box(line: Column | str, xmin: Column, ymin: Column, xmax: Column, ymax: Column) -> Column:
    """True when any vertex or segment of the line touches the box."""
    line = col_of(line)
    vertex_in = F.exists(
        line, lambda v: (v["x"] >= xmin) & (v["x"] <= xmax) & (v["y"] >= ymin) & (v["y"] <= ymax)
    )
    seg_in = F.exists(
        segments(line),
        lambda s: segment_meets_box(s["a"]["x"], s["a"]["y"], s["b"]["x"], s["b"]["y"], xmin, ymin, xmax, ymax),
    )
    return vertex_in | seg_in
