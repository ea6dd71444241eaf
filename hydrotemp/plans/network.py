"""River network: reach direction, outlets, site-to-reach matching and review tables.

Reaches are polylines in the equal-area plane (metres) with a downstream
pointer ``to_seg`` (0 = none).  All joins between reaches are equi-joins on
segment ids; the site match is a grid-cell equi-join followed by exact
point-to-segment distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hydrotemp.functions.geometry import (
    laea_xy, line_bbox, line_meets_box, point_distance, point_vertex_distance, unproject_line,
)
from hydrotemp.operators.contraction import upstream_totals
from hydrotemp.operators.distances import downstream_pairs
from hydrotemp.operators.graph import follow_to_root
from hydrotemp.operators.spatial import nearest_line
from hydrotemp.plans.sites import stream_sites_by_state
from hydrotemp.session import checkpoint_dir
from hydrotemp.sources.sinks import write_table
from hydrotemp.sources.tables import RawTables, read_table

# Sites match the nearest reach within this distance (metres).
MATCH_RADIUS_M = 500.0
# Review tables: how many reaches to rank, how many to sample.
REVIEW_TOP_N = 20
SAMPLE_SIZE = 100
DEFAULT_SEED = 42
# Box around a reach for a local map, in degrees (west/east, south/north).
MAP_PAD_LON_DEG = 0.2
MAP_PAD_LAT_DEG = 0.1
OFFSET_BIN_M = 10.0
DISTANCE_BIN_M = 100.0

MATCH_COLUMNS = ["site_id", "seg_id_orig_match", "seg_id_reassign", "offset", "up_dist", "down_dist", "down_up_ratio"]
CROSSWALK_COLUMNS = [
    "site_id", "site_type", "latitude", "longitude", "source", "original_source", "state_id",
    "seg_id_orig_match", "seg_id_reassign", "offset", "down_up_ratio",
]


def network_edges(reaches: DataFrame) -> DataFrame:
    """Reaches with ``to_seg`` 0 read as "no downstream reach" (null)."""
    return reaches.withColumn("to_seg", F.nullif(F.col("to_seg"), F.lit(0)))


def reach_direction(reaches: DataFrame) -> DataFrame:
    """Which end of each reach is upstream, with the upstream and downstream points.

    With a downstream reach: the end farther from that reach's nearest vertex.
    An outlet with inflowing reaches: the end nearest to any vertex of any of
    them.  Otherwise unknown.  Ties go to the first vertex.
    """
    r = network_edges(reaches).select(
        "seg_id", "to_seg", F.element_at("Shape", 1).alias("p0"), F.element_at("Shape", -1).alias("p1"),
    )
    down = reaches.select(F.col("seg_id").alias("d_seg"), F.col("Shape").alias("d_shape"))
    with_down = r.join(down, r["to_seg"] == down["d_seg"], "left")
    # Only reaches without a downstream one need the shapes of those flowing in.
    drawn = reaches.where(F.col("Shape").isNotNull()).select(F.col("seg_id").alias("next_seg"))
    ends = r.join(drawn, r["to_seg"] == drawn["next_seg"], "left_anti").select(F.col("seg_id").alias("e_seg"), "p0", "p1")
    inflow = reaches.where(F.col("to_seg") != 0).select(F.col("to_seg").alias("parent"), F.col("Shape").alias("u_shape"))
    up = ends.join(inflow, ends["e_seg"] == inflow["parent"]).groupBy("e_seg").agg(
        F.min(point_vertex_distance(F.col("p0.x"), F.col("p0.y"), F.col("u_shape"))).alias("u0"),
        F.min(point_vertex_distance(F.col("p1.x"), F.col("p1.y"), F.col("u_shape"))).alias("u1"),
    )
    j = with_down.join(up, with_down["seg_id"] == up["e_seg"], "left")
    d0 = point_vertex_distance(F.col("p0.x"), F.col("p0.y"), F.col("d_shape"))
    d1 = point_vertex_distance(F.col("p1.x"), F.col("p1.y"), F.col("d_shape"))
    which = (
        F.when(F.col("d_shape").isNotNull(), F.when(d0 >= d1, F.lit("start")).otherwise(F.lit("end")))
        .when(F.col("u0").isNotNull(), F.when(F.col("u0") <= F.col("u1"), F.lit("start")).otherwise(F.lit("end")))
    )
    j = j.withColumn("which_end_up", which)
    up_pt = F.when(F.col("which_end_up") == "start", F.col("p0")).when(F.col("which_end_up") == "end", F.col("p1"))
    down_pt = F.when(F.col("which_end_up") == "start", F.col("p1")).when(F.col("which_end_up") == "end", F.col("p0"))
    return j.select(
        "seg_id", "to_seg", "which_end_up",
        up_pt["x"].alias("up_x"), up_pt["y"].alias("up_y"), down_pt["x"].alias("down_x"), down_pt["y"].alias("down_y"),
    )


def reach_outlets(reaches: DataFrame) -> DataFrame:
    """Per reach, the outlet reached by following ``to_seg`` and the number of steps."""
    edges = network_edges(reaches).select(F.col("seg_id").alias("node"), F.col("to_seg").alias("next"))
    walked = follow_to_root(edges)
    return walked.select(F.col("node").alias("seg_id"), F.col("root").alias("outlet_seg_id"),
                         F.col("steps").cast("int").alias("hops"))


def match_points(sites: DataFrame) -> DataFrame:
    """One point per distinct site id (first by source, then coordinates), projected."""
    first = sites.groupBy("site_id").agg(F.min(F.struct("source", "latitude", "longitude")).alias("f"))
    x, y = laea_xy(F.col("f.longitude"), F.col("f.latitude"))
    return first.select("site_id", x.alias("px"), y.alias("py"))


def match_sites(sites: DataFrame, reaches: DataFrame, radius: float = MATCH_RADIUS_M) -> DataFrame:
    """Nearest reach within ``radius`` per site; sites near an upstream end move to the single inflowing reach."""
    return match_points_to_reaches(match_points(sites), reaches, radius)


def match_points_to_reaches(points: DataFrame, reaches: DataFrame, radius: float = MATCH_RADIUS_M) -> DataFrame:
    """Match projected points (``site_id``, ``px``, ``py``) to reaches and apply the upstream move.

    A site whose distance to the reach's downstream point exceeds its
    distance to the upstream point (ratio > 1) sits near the upstream end; it
    moves to the reach flowing in there when exactly one does.
    """
    # The point coordinates ride along with the nearest reach, so the points
    # (built from the state assignment) are read once.
    nearest = nearest_line(points, "site_id", reaches, "seg_id", "Shape", radius, carry=["px", "py"])
    dirs = reach_direction(reaches).select("seg_id", "up_x", "up_y", "down_x", "down_y")
    inflow = reaches.where(F.col("to_seg") != 0).groupBy(F.col("to_seg").alias("i_seg")).agg(
        F.count(F.lit(1)).alias("n_up"), F.min("seg_id").alias("only_up")
    )
    m = nearest.join(dirs, "seg_id", "left")
    m = m.join(inflow, m["seg_id"] == inflow["i_seg"], "left")
    up_dist = point_distance(F.col("px"), F.col("py"), F.col("up_x"), F.col("up_y"))
    down_dist = point_distance(F.col("px"), F.col("py"), F.col("down_x"), F.col("down_y"))
    m = m.withColumn("up_dist", up_dist).withColumn("down_dist", down_dist)
    ratio = F.when(F.col("up_dist") > 0, F.col("down_dist") / F.col("up_dist"))
    m = m.withColumn("down_up_ratio", ratio)
    move = F.coalesce((F.col("down_up_ratio") > 1) & (F.col("n_up") == 1), F.lit(False))
    return m.select(
        "site_id",
        F.col("seg_id").alias("seg_id_orig_match"),
        F.when(move, F.col("only_up")).otherwise(F.col("seg_id")).alias("seg_id_reassign"),
        F.col("distance").alias("offset"),
        "up_dist", "down_dist", "down_up_ratio",
    )


def match_checks(matches: DataFrame) -> DataFrame:
    """Counts of duplicate sites and null reaches; evaluating the row fails when a check fails."""
    agg = matches.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("site_id").alias("_sites"),
        F.count(F.when(F.col("seg_id_reassign").isNull(), 1)).alias("n_null_reach"),
    )
    checked = agg.select(
        "n_rows", (F.col("n_rows") - F.col("_sites")).alias("n_duplicate_sites"), "n_null_reach",
    ).withColumn("ok", (F.col("n_duplicate_sites") == 0) & (F.col("n_null_reach") == 0))
    guard = F.assert_true(F.col("ok"), F.lit("site-to-reach matches failed validation: duplicate sites or null reaches"))
    return checked.select("n_rows", "n_duplicate_sites", "n_null_reach", F.coalesce(guard.cast("boolean"), F.col("ok")).alias("ok"))


def checked_matches(sites: DataFrame, reaches: DataFrame) -> DataFrame:
    """Matches that fail the job when a site matches twice or a match has no reach.

    One grouped aggregation per site both counts its matches and keeps the
    (single) match row, so the matches are read once.
    """
    m = match_sites(sites, reaches)
    others = [c for c in MATCH_COLUMNS if c != "site_id"]
    per_site = m.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.struct(*others)).alias("_m")
    ).select("site_id", "_n", *[F.col("_m")[c].alias(c) for c in others])
    guard = F.assert_true((F.col("_n") == 1) & F.col("seg_id_reassign").isNotNull(),
                          F.lit("a site matched twice or a match has a null reach"))
    # The guard is null when the check holds; tying it to an output column keeps it in the plan.
    return per_site.withColumn("seg_id_reassign", F.when(guard.isNull(), F.col("seg_id_reassign"))).drop("_n")


def clean_site_type(c: Column) -> Column:
    return F.when(c.isin("ST", "stream", "Stream"), F.lit("ST")).when(c.isin("SP", "Spring"), F.lit("SP")).otherwise(c)


def crosswalk(sites: DataFrame, matches: DataFrame) -> DataFrame:
    """Every stream site row with its match columns (null when unmatched) and a cleaned site type."""
    m = matches.select("site_id", "seg_id_orig_match", "seg_id_reassign", "offset", "down_up_ratio")
    return sites.join(m, "site_id", "left").withColumn("site_type", clean_site_type(F.col("site_type"))).select(
        *CROSSWALK_COLUMNS
    )


def match_share_by_state(crosswalk_rows: DataFrame) -> DataFrame:
    """Per (state_id, source): stream sites, sites matched to a reach, and the matched share.

    Counts distinct site ids over crosswalk rows (a site in two states counts
    in each): per (state, source, site) first, then per (state, source).
    """
    keys = ["state_id", "source"]
    per_site = crosswalk_rows.groupBy(*keys, "site_id").agg(
        F.max(F.col("seg_id_reassign").isNotNull()).alias("_matched")
    )
    site = F.col("site_id").isNotNull()
    return per_site.groupBy(*keys).agg(
        F.count(F.when(site, 1)).alias("n_sites"),
        F.count(F.when(site & F.col("_matched"), 1)).alias("n_matched"),
    ).select("state_id", "source", "n_sites", "n_matched", (F.col("n_matched") / F.col("n_sites")).alias("share"))


def reach_stream_order(reaches: DataFrame) -> DataFrame:
    """Per reach: Strahler ``stream_order``, ``n_upstream`` reaches, and ``upstream_length`` of these and itself (metres).

    Headwaters have order 1; where two or more inflows share the highest order,
    the reach below has one more.  Reaches on a cycle get nulls.
    """
    return upstream_totals(network_edges(reaches), "seg_id", "to_seg", "shape_length").select(
        F.col("node").alias("seg_id"), F.col("order").cast("int").alias("stream_order"), F.col("n").alias("n_upstream"),
        F.col("weight").alias("upstream_length"))


def reach_river_distances(reaches: DataFrame) -> DataFrame:
    """River distance (metres) between the lower ends of every two reaches of which one flows into the other."""
    edges = network_edges(reaches).select(F.col("seg_id").alias("node"), F.col("to_seg").alias("next"),
                                          F.col("shape_length").alias("weight"))
    return downstream_pairs(edges).select(F.col("up").alias("up_seg_id"), F.col("down").alias("down_seg_id"),
                                          F.col("steps").alias("n_steps"), F.col("distance").alias("distance_m"))


def outlet_site_counts(matches: DataFrame, outlets: DataFrame) -> DataFrame:
    """Per river system (network outlet): matched sites and the reaches that carry them.

    ``outlets`` is ``reach_outlets`` output; matches on reaches whose walk
    found no outlet (a cycle) are left out.  An equi-join on the reach id and
    one grouped aggregation; a river system holding most sites is combined
    map-side.
    """
    systems = outlets.where(F.col("outlet_seg_id").isNotNull()).select(
        F.col("seg_id").alias("_o_seg"), "outlet_seg_id"
    )
    on_system = matches.join(systems, matches["seg_id_reassign"] == systems["_o_seg"])
    return on_system.groupBy("outlet_seg_id").agg(
        F.count(F.lit(1)).alias("n_sites"), F.count_distinct("seg_id_reassign").alias("n_reaches")
    )


def reach_site_counts(matches: DataFrame) -> DataFrame:
    return matches.groupBy(F.col("seg_id_reassign").alias("seg_id")).agg(F.count(F.lit(1)).alias("n_sites"))


def top_values_by_rank(rows: DataFrame, value_col: str, order: Column, n: int) -> DataFrame:
    """The values of ``value_col`` whose rank is at most ``n``, with that rank.

    The rank is the SQL ``rank()`` of the rows under ``order`` (one plus the
    rows strictly ahead; ties share it).  Only the first ``n`` distinct
    values can rank within ``n``, so the rows are first counted per value
    (a grouped count, combined map-side), the first ``n`` values are taken
    with a per-partition top-n, and the running sum runs over those at most
    ``n`` rows.  No step gathers the ranked rows themselves into one task.
    """
    per_value = rows.groupBy(value_col).agg(F.count(F.lit(1)).alias("_n"))
    first = per_value.orderBy(order).limit(n)
    ahead = F.sum("_n").over(Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
    return first.select(value_col, (F.coalesce(ahead, F.lit(0)) + 1).alias("rank")).where(F.col("rank") <= n)


def ranked_by_length(matches: DataFrame, reaches: DataFrame, longest: bool, n: int = REVIEW_TOP_N) -> DataFrame:
    """Matches on the longest (or shortest) reaches; ``rank`` shares ties and skips after them.

    The ranked rows are site matches, so one long reach with many sites fills
    several places.  The qualifying lengths (at most ``n`` rows) are found
    first and joined back as a broadcast of that bounded size.
    """
    lengths = reaches.select(F.col("seg_id").alias("seg_id_reassign"), "shape_length")
    rows = matches.join(lengths, "seg_id_reassign")
    order = F.col("shape_length").desc() if longest else F.col("shape_length").asc()
    top = top_values_by_rank(rows, "shape_length", order, n).withColumnRenamed("shape_length", "_len")
    ranked = rows.join(F.broadcast(top), rows["shape_length"].eqNullSafe(top["_len"]))
    return ranked.select(
        "site_id", F.col("seg_id_reassign").alias("seg_id"), "shape_length", F.col("rank").cast("int").alias("rank")
    )


def busiest_reaches(matches: DataFrame, n: int = REVIEW_TOP_N) -> DataFrame:
    """All sites on the ``n`` reaches with most matched sites (ties kept), with the reach rank."""
    counts = reach_site_counts(matches)
    order = F.col("n_sites").desc()
    top_counts = top_values_by_rank(counts, "n_sites", order, n).withColumnRenamed("n_sites", "_k")
    # ``top_counts`` has at most n rows; the chosen reaches may be many when counts tie.
    top = counts.join(F.broadcast(top_counts), counts["n_sites"] == top_counts["_k"]).drop("_k")
    return matches.join(top, matches["seg_id_reassign"] == top["seg_id"]).select(
        "site_id", "seg_id", "n_sites", F.col("rank").cast("int").alias("rank")
    )


def sample_reaches(matches: DataFrame, n: int = SAMPLE_SIZE, seed: int = DEFAULT_SEED) -> DataFrame:
    """All sites on ``n`` matched reaches chosen by a seeded hash order (repeatable, uniform)."""
    reaches = matches.select(F.col("seg_id_reassign").alias("seg_id")).distinct()
    chosen = reaches.orderBy(F.xxhash64(F.col("seg_id"), F.lit(seed)), F.col("seg_id")).limit(n)
    # ``chosen`` has at most n rows by construction.
    return matches.join(F.broadcast(chosen), matches["seg_id_reassign"] == chosen["seg_id"]).select("site_id", "seg_id")


def headwater_sites(matches: DataFrame, reaches: DataFrame) -> DataFrame:
    """Matches on reaches into which no reach flows."""
    inflow_targets = reaches.select(F.col("to_seg").alias("seg_id"))
    heads = reaches.select("seg_id").join(inflow_targets, "seg_id", "left_anti")
    return matches.join(heads, matches["seg_id_reassign"] == heads["seg_id"], "left_semi").select(
        "site_id", F.col("seg_id_reassign").alias("seg_id")
    )


def offset_histogram(matches: DataFrame, width: float = OFFSET_BIN_M) -> DataFrame:
    return (
        matches.groupBy(F.floor(F.col("offset") / width).alias("_bin"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select((F.col("_bin") * width).cast("double").alias("bin_start"), "n")
    )


def site_count_quartiles(counts: DataFrame) -> DataFrame:
    """Five-number summary with linear interpolation between order statistics."""
    q = counts.agg(F.percentile(F.col("n_sites"), [0.0, 0.25, 0.5, 0.75, 1.0]).alias("q"))
    return q.select(*[F.col("q")[i].alias(name) for i, name in enumerate(["min", "q1", "median", "q3", "max"])])


def distance_bins(matches: DataFrame, reaches: DataFrame) -> DataFrame:
    """Counts of up/down end distances (100 m bins) against reach length (1 km bins)."""
    lengths = reaches.select(F.col("seg_id").alias("seg_id_orig_match"), (F.col("shape_length") / 1000.0).alias("km"))
    rows = matches.join(lengths, "seg_id_orig_match")
    long = rows.select("km", F.explode(F.array(
        F.struct(F.lit("up").alias("end"), F.col("up_dist").alias("d")),
        F.struct(F.lit("down").alias("end"), F.col("down_dist").alias("d")),
    )).alias("e")).where(F.col("e.d").isNotNull())
    return long.groupBy(
        F.col("e.end").alias("end"),
        F.floor("km").cast("long").alias("length_bin"),
        F.floor(F.col("e.d") / DISTANCE_BIN_M).cast("long").alias("dist_bin"),
    ).agg(F.count(F.lit(1)).alias("n"))


def reaches_near_reach(reaches: DataFrame, seg_id: int | None = None) -> DataFrame:
    """Reaches with a vertex or segment in the degree box around one reach.

    Without ``seg_id`` the longest reach (lowest id among equals) is the
    chosen one.  The box is computed first (one small aggregate), so the scan
    of all reaches is a plain filter.
    """
    lonlat = reaches.select("seg_id", "to_seg", "shape_length", unproject_line("Shape").alias("ll"))
    if seg_id is None:
        pick = reaches.orderBy(F.col("shape_length").desc(), F.col("seg_id")).select("seg_id").limit(1)
        chosen = lonlat.join(pick, "seg_id", "left_semi")
    else:
        chosen = lonlat.where(F.col("seg_id") == seg_id)
    xmin, ymin, xmax, ymax = line_bbox("ll")
    # The box is four numbers from one reach; they enter the filter as literals.
    box = chosen.agg(
        (F.min(xmin) - MAP_PAD_LON_DEG).alias("x0"), (F.min(ymin) - MAP_PAD_LAT_DEG).alias("y0"),
        (F.max(xmax) + MAP_PAD_LON_DEG).alias("x1"), (F.max(ymax) + MAP_PAD_LAT_DEG).alias("y1"),
    ).first()
    if box is None or box["x0"] is None:
        return lonlat.where(F.lit(False)).select("seg_id", "to_seg", "shape_length")
    bx0, by0, bx1, by1 = (F.lit(float(box[k])) for k in ("x0", "y0", "x1", "y1"))
    return lonlat.where(line_meets_box("ll", bx0, by0, bx1, by1)).select("seg_id", "to_seg", "shape_length")


# ---------------------------------------------------------------------------
# Table jobs.


def _matches(spark: SparkSession, data_dir: str, read_twice: bool = False) -> DataFrame:
    """Site matches for the review tables.

    Some review tables read the matches twice (the ranked values, then the
    rows on them), and the two reads prune different columns, so Spark would
    run the whole site match once per read.  For those (``read_twice``) the
    matches, one row per matched site, are written once to the shared
    checkpoint folder.
    """
    raw = RawTables.from_dir(spark, data_dir)
    matches = match_sites(stream_sites_by_state(raw), raw.reaches)
    if not read_twice:
        return matches
    checkpoint_dir(spark)
    return matches.checkpoint(eager=True)


def reach_direction_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach_direction(read_table(spark, data_dir, "reaches"))


def reach_stream_order_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach_stream_order(read_table(spark, data_dir, "reaches"))


def reach_river_distances_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach_river_distances(read_table(spark, data_dir, "reaches"))


def reach_outlets_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach_outlets(read_table(spark, data_dir, "reaches"))


def site_reach_matches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, data_dir)
    return checked_matches(stream_sites_by_state(raw), raw.reaches).select(*MATCH_COLUMNS)


def site_reach_crosswalk_table(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, data_dir)
    # The sites are both the crosswalk rows and the points matched; they are stored once.
    checkpoint_dir(spark)
    sites = stream_sites_by_state(raw).checkpoint(eager=True)
    return crosswalk(sites, match_sites(sites, raw.reaches))


def site_reach_crosswalk_job(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Write the crosswalk table; returns the written table."""
    write_table(site_reach_crosswalk_table(spark, data_dir), out_path)
    return spark.read.parquet(out_path)


def site_match_share_by_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_share_by_state(site_reach_crosswalk_table(spark, data_dir))


def outlet_site_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return outlet_site_counts(_matches(spark, data_dir), reach_outlets(read_table(spark, data_dir, "reaches")))


def match_checks_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return match_checks(_matches(spark, data_dir))


def reach_site_counts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return reach_site_counts(_matches(spark, data_dir))


def longest_reach_matches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_by_length(_matches(spark, data_dir, read_twice=True), read_table(spark, data_dir, "reaches"),
                            longest=True)


def shortest_reach_matches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ranked_by_length(_matches(spark, data_dir, read_twice=True), read_table(spark, data_dir, "reaches"),
                            longest=False)


def busiest_reaches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return busiest_reaches(_matches(spark, data_dir, read_twice=True))


def sample_reaches_table(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    return sample_reaches(_matches(spark, data_dir, read_twice=True), seed=seed)


def headwater_reach_sites_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return headwater_sites(_matches(spark, data_dir), read_table(spark, data_dir, "reaches"))


def offset_histogram_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return offset_histogram(_matches(spark, data_dir))


def site_count_quartiles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_count_quartiles(reach_site_counts(_matches(spark, data_dir)))


def distance_bins_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return distance_bins(_matches(spark, data_dir), read_table(spark, data_dir, "reaches"))


def reaches_near_reach_table(spark: SparkSession, data_dir: str, seg_id: int | None = None) -> DataFrame:
    return reaches_near_reach(read_table(spark, data_dir, "reaches"), seg_id)


# Reference SQL (DuckDB) for networks without cycles.
REACH_RIVER_DISTANCES_SQL = """
WITH RECURSIVE way AS (
  SELECT r.seg_id AS up_seg_id, d.seg_id AS down_seg_id, 1 AS n_steps, d.shape_length AS distance_m, d.to_seg
  FROM reaches r JOIN reaches d ON r.to_seg = d.seg_id
  UNION ALL
  SELECT up_seg_id, d.seg_id, n_steps + 1, distance_m + d.shape_length, d.to_seg
  FROM way JOIN reaches d ON way.to_seg = d.seg_id)
SELECT up_seg_id, down_seg_id, n_steps, distance_m FROM way
"""
