"""Spatial joins by grid cells: points against polygons and against polylines.

Spark has no spatial index, and a bare theta join would compare every point
with every shape.  Both joins here turn the geometry into an equi-join on a
grid cell: each shape is listed under the cells that it covers or comes near,
with only the edges around each of them, and each point under the one cell it lies in.
For lines, of which there are more pieces than points, each piece is listed under the
cells that its bounding box touches, and each point under those within the radius.
The exact tests (edge crossings, point-to-segment distance) run only on the
candidate pairs that share a cell.  Cells are square, in projected metres.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hydrotemp.functions.geometry import (
    line_bbox, point_distance, point_segment_distance, ring_contains, segments,
)
from hydrotemp.operators.parts import dealt, parts_for
from hydrotemp.session import fresh_table_path


def cell_of(v: Column, cell: float) -> Column:
    return F.floor(v / F.lit(cell)).cast("long")


def explode_cells(df: DataFrame, xmin: Column, ymin: Column, xmax: Column, ymax: Column, cell: float) -> DataFrame:
    """One row per grid cell that the box touches, as columns ``cx``, ``cy``."""
    return (
        df.withColumn("cx", F.explode(F.sequence(cell_of(xmin, cell), cell_of(xmax, cell))))
        .withColumn("cy", F.explode(F.sequence(cell_of(ymin, cell), cell_of(ymax, cell))))
    )


# ---------------------------------------------------------------------------
# Points in polygons, with buffers around the polygons


def cell_middle(c: Column, cell: float) -> Column:
    return (c + F.lit(0.5)) * F.lit(cell)


def shape_cover(shapes: DataFrame, cell: float) -> DataFrame:
    """The grid cells in which a point can lie inside a shape or within its buffer.

    ``shapes`` needs ``ring`` (projected) and ``buffer`` (metres).  Each row has the
    shape's other columns, the cell (``cx``, ``cy``), whether the cell's middle lies
    inside the ring, and the ring's ``edges`` within ``buffer`` of the cell.  Cells
    wholly inside have no edges.
    """
    b = F.coalesce(F.col("buffer"), F.lit(0.0))
    named = shapes.where(F.col("ring").isNotNull()).withColumn("outline", F.xxhash64("ring", "buffer"))
    edges = named.dropDuplicates(["outline"]).select("outline", "buffer", F.explode(segments("ring", close=True)).alias("edge"))
    ax, ay, bx, by = (F.col(f"edge.{c}") for c in ("a.x", "a.y", "b.x", "b.y"))
    near = explode_cells(edges, F.least(ax, bx) - b, F.least(ay, by) - b, F.greatest(ax, bx) + b, F.greatest(ay, by) + b, cell)
    near = near.groupBy("outline", "cx", "cy").agg(F.collect_list("edge").alias("edges"))
    xmin, ymin, xmax, ymax = line_bbox("ring")
    cells = explode_cells(named, xmin, ymin, xmax, ymax, cell).where(
        ring_contains(cell_middle(F.col("cx"), cell), cell_middle(F.col("cy"), cell), F.col("ring"))
    ).select("outline", "cx", "cy", F.lit(True).alias("middle_inside"))
    attributes = named.drop("ring")
    covered = near.join(cells, ["outline", "cx", "cy"], "full").select(
        "outline", "cx", "cy", F.coalesce("middle_inside", F.lit(False)).alias("middle_inside"),
        F.coalesce("edges", F.array().cast(near.schema["edges"].dataType)).alias("edges"))
    return covered.join(attributes, "outline").drop("outline")


def in_covered_cell(px: Column, py: Column, mx: Column, my: Column, middle_inside: Column, edges: Column) -> Column:
    """Whether a point lies in the ring: as the middle of its cell does, unless the way there crosses an odd number of edges.

    The way goes sideways to below or above the middle, then straight to it, so it never leaves the cell.
    """

    def crossings(s: Column) -> Column:
        ax, ay, bx, by = s["a"]["x"], s["a"]["y"], s["b"]["x"], s["b"]["y"]
        x_at, y_at = (bx - ax) * (py - ay) / (by - ay) + ax, (by - ay) * (mx - ax) / (bx - ax) + ay
        sideways = ((ay > py) != (by > py)) & ((px < x_at) != (mx < x_at))
        upright = ((ax > mx) != (bx > mx)) & ((py < y_at) != (my < y_at))
        return F.when(sideways, 1).otherwise(0) + F.when(upright, 1).otherwise(0)

    return middle_inside != (F.aggregate(edges, F.lit(0), lambda n, s: n + crossings(s)) % 2 == 1)


def shape_candidates(points: DataFrame, shapes: DataFrame, cell: float, max_edges: int = 4_000_000) -> DataFrame:
    """Pairs (point, shape) that share a cell of the shape's cover, with containment and boundary distance.

    ``points`` needs ``px``, ``py``.  ``distance`` is exact up to the shape's buffer;
    beyond it, it is larger than the buffer or null.  The cover depends only on the
    shapes and the cell size, and is broadcast after its edges and cells are counted.
    A point is tested against the edges around its own cell only, so a finer outline
    costs little more.  Points with no candidate keep one row with null shape columns.
    """
    path = fresh_table_path(shapes.sparkSession, "shape_cover")
    cover = shape_cover(shapes, cell)
    cover.write.parquet(path)
    cover = shapes.sparkSession.read.schema(cover.schema).parquet(path)
    if cover.agg(F.coalesce(F.sum(F.size("edges") + 1), F.lit(0))).first()[0] <= max_edges:
        cover = F.broadcast(cover)
    px, py = F.col("px"), F.col("py")
    located = points.withColumn("cx", cell_of(px, cell)).withColumn("cy", cell_of(py, cell))
    pairs = located.join(cover, ["cx", "cy"], "left")
    inside = in_covered_cell(px, py, cell_middle(F.col("cx"), cell), cell_middle(F.col("cy"), cell), F.col("middle_inside"), F.col("edges"))
    dist = F.array_min(F.transform("edges", lambda s: point_segment_distance(
        px, py, s["a"]["x"], s["a"]["y"], s["b"]["x"], s["b"]["y"])))
    return pairs.withColumn("inside", inside).withColumn("distance", dist).drop("cx", "cy", "middle_inside", "edges")


# ---------------------------------------------------------------------------
# Nearest polyline within a radius


def line_pieces(lines: DataFrame, id_col: str, line_col: str, piece_len: float) -> DataFrame:
    """Segments of every line, long segments cut into pieces no longer than ``piece_len``.

    Each piece keeps its whole segment (``ax``..``by``) for exact distances and
    its own end points (``x0``..``y1``) for the cell list.  Cutting keeps the number of cells per piece small even for long diagonal
    segments, whose bounding box would otherwise cover many cells.
    """
    segs = lines.select(F.col(id_col), F.explode(segments(F.col(line_col))).alias("s"))
    ax, ay, bx, by = F.col("s.a.x"), F.col("s.a.y"), F.col("s.b.x"), F.col("s.b.y")
    n = F.greatest(F.ceil(point_distance(ax, ay, bx, by) / F.lit(piece_len)), F.lit(1)).cast("int")
    pieces = segs.select(
        F.col(id_col), ax.alias("ax"), ay.alias("ay"), bx.alias("bx"), by.alias("by"), n.alias("n"),
        F.explode(F.sequence(F.lit(0), n - 1)).alias("i"),
    )
    t0 = F.col("i") / F.col("n")
    t1 = (F.col("i") + 1) / F.col("n")
    return pieces.select(
        F.col(id_col), "ax", "ay", "bx", "by",
        (F.col("ax") + (F.col("bx") - F.col("ax")) * t0).alias("x0"),
        (F.col("ay") + (F.col("by") - F.col("ay")) * t0).alias("y0"),
        (F.col("ax") + (F.col("bx") - F.col("ax")) * t1).alias("x1"),
        (F.col("ay") + (F.col("by") - F.col("ay")) * t1).alias("y1"),
    )


def nearest_line(points: DataFrame, point_key: str, lines: DataFrame, id_col: str, line_col: str,
                 radius: float, carry: list[str] | None = None) -> DataFrame:
    """For each point the nearest line within ``radius`` (ties: lowest line id), with the distance.

    Points with no line within the radius are absent.  Cells are twice the
    radius wide and pieces at most one cell long, so each piece lists one or two
    cells mostly, and each point four; the candidate join is a shuffled equi-join on
    the cell, in parts whose number grows with the lines' vertices.
    ``carry`` names point columns (fixed per point, such as its coordinates)
    to keep in the result, so callers need not join the points back.
    """
    carry = carry or []
    cell = 2.0 * radius
    pieces = line_pieces(lines, id_col, line_col, cell)
    listed = explode_cells(
        pieces, F.least("x0", "x1"), F.least("y0", "y1"), F.greatest("x0", "x1"), F.greatest("y0", "y1"), cell
    ).select(id_col, "ax", "ay", "bx", "by", "cx", "cy")
    parts = parts_for(lines.agg(F.sum(F.size(line_col))).first()[0] or 0)
    if parts > 1:
        # The tables behind the pieces may look short enough to broadcast; the pieces are not.
        listed = dealt(listed, parts, "cx", "cy").hint("merge")
    kept = [c for c in carry if c not in (point_key, "px", "py")]
    px, py = F.col("px"), F.col("py")
    located = explode_cells(points.select(point_key, "px", "py", *kept), px - radius, py - radius, px + radius, py + radius, cell)
    pairs = located.join(listed, ["cx", "cy"])
    dist = point_segment_distance(F.col("px"), F.col("py"), F.col("ax"), F.col("ay"), F.col("bx"), F.col("by"))
    near = pairs.select(point_key, *carry, F.col(id_col), dist.alias("distance")).where(F.col("distance") <= radius)
    best = near.groupBy(point_key, *carry).agg(F.min(F.struct("distance", id_col)).alias("b"))
    return best.select(point_key, *carry, F.col("b")[id_col].alias(id_col), F.col("b.distance").alias("distance"))
