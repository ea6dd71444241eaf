"""Site table of all sources, and stream sites assigned to states and territories."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hydrotemp.functions.geometry import laea_lonlat, laea_xy, project_ring
from hydrotemp.functions.nulls import paste
from hydrotemp.operators.parts import least_parts
from hydrotemp.operators.spatial import shape_candidates
from hydrotemp.session import checkpoint_dir
from hydrotemp.sources.logger import logger_site_id
from hydrotemp.sources.tables import RawTables

log = logging.getLogger(__name__)

SITE_COLUMNS = ["site_id", "site_type", "latitude", "longitude", "source", "original_source"]

# Site types treated as stream (or spring) sites; the empty text is included.
STREAM_SITE_TYPES = ["ST", "ST-CA", "ST-DCH", "ST-TS", "SP", "Stream", "Spring", "stream", ""]

# How far outside a territory's outline (metres, in the equal-area plane) a
# site is still assigned to it, and the same for the mainland states.
TERRITORY_BUFFERS_M = {"PR": 3_000.0, "AK": 40_000.0, "HI": 4_000.0, "GU": 4_000.0, "VI": 4_000.0,
                       "MP": 4_000.0, "AS": 4_000.0}
MAINLAND_BUFFER_M = 20_000.0
STATE_CELL_M = 50_000.0


def site_catalog(raw: RawTables) -> DataFrame:
    """Distinct sites of the four sources in one schema (site id, type, coordinates, origin)."""
    gauge = raw.gauge_inventory.select(
        F.concat(F.lit("FEDG-"), F.col("site_no")).alias("site_id"),
        F.col("site_tp_cd").alias("site_type"),
        F.col("dec_lat_va").alias("latitude"),
        F.col("dec_long_va").alias("longitude"),
        F.concat(F.lit("nwis_"), F.col("service")).alias("source"),
        F.col("agency_cd").alias("original_source"),
    )
    portal = raw.wq_inventory.select(
        F.col("MonitoringLocationIdentifier").alias("site_id"),
        F.col("ResolvedMonitoringLocationTypeName").alias("site_type"),
        "latitude", "longitude",
        F.lit("wqp").alias("source"),
        F.col("OrganizationIdentifier").alias("original_source"),
    )
    logger = raw.logger_locations.select(
        logger_site_id(F.col("agency_name"), F.col("location_name")).alias("site_id"),
        F.lit("stream").alias("site_type"),
        "latitude", "longitude",
        F.lit("ecosheds").alias("source"),
        F.col("agency_description").alias("original_source"),
    )
    regional = raw.regional_sites.select(
        paste(F.col("region"), F.col("OBSPRED_ID"), sep="_").alias("site_id"),
        F.lit("ST").alias("site_type"),
        "latitude", "longitude",
        F.lit("norwest").alias("source"),
        F.col("Source").alias("original_source"),
    )
    return gauge.unionByName(portal).unionByName(logger).unionByName(regional).distinct()


def stream_sites(catalog: DataFrame) -> DataFrame:
    """Stream and spring sites with both coordinates."""
    return catalog.where(
        F.col("site_type").isin(STREAM_SITE_TYPES) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    )


def projected_states(shapes: DataFrame) -> DataFrame:
    """State outlines in the equal-area plane with the buffer that applies to each."""
    buffers = F.create_map(*[x for k, v in TERRITORY_BUFFERS_M.items() for x in (F.lit(k), F.lit(v))])
    buffer = F.when(F.col("kind") == "mainland", F.lit(MAINLAND_BUFFER_M)).otherwise(buffers[F.col("state_id")])
    return shapes.select("state_id", "kind", project_ring("boundary").alias("ring"), buffer.alias("buffer"))


def state_assignment(sites: DataFrame, shapes: DataFrame) -> DataFrame:
    """Per stream site, the states it is assigned to (empty when outside every state and buffer).

    Containment first (every containing outline counts); otherwise the
    nearest territory whose buffer reaches the site; otherwise the nearest
    mainland state within the mainland buffer.  Ties: lowest state id.
    """
    x, y = laea_xy(F.col("longitude"), F.col("latitude"))
    # A site takes few bytes but long to compare with the outlines, so the sites are dealt out to all cores.
    points = sites.select(*SITE_COLUMNS, x.alias("px"), y.alias("py")).repartition(least_parts(sites.sparkSession), "site_id")
    pairs = shape_candidates(points, projected_states(shapes), STATE_CELL_M)
    outside = ~F.coalesce(F.col("inside"), F.lit(False))
    reach = F.col("distance") <= F.col("buffer")
    territory = F.when((F.col("kind") == "territory") & outside & reach, F.struct("distance", "state_id"))
    mainland = F.when((F.col("kind") == "mainland") & outside & reach, F.struct("distance", "state_id"))
    per_site = pairs.groupBy(*SITE_COLUMNS).agg(
        F.array_sort(F.collect_set(F.when(F.col("inside"), F.col("state_id")))).alias("containing"),
        F.min(territory).alias("territory"),
        F.min(mainland).alias("mainland"),
    )
    states = (
        F.when(F.size("containing") > 0, F.col("containing"))
        .when(F.col("territory").isNotNull(), F.array(F.col("territory.state_id")))
        .when(F.col("mainland").isNotNull(), F.array(F.col("mainland.state_id")))
        .otherwise(F.array().cast("array<string>"))
    )
    return per_site.select(*SITE_COLUMNS, states.alias("state_ids"))


def stream_sites_by_state(raw: RawTables) -> DataFrame:
    """Stream sites with a state or territory id; one row per assigned state."""
    assigned = state_assignment(stream_sites(site_catalog(raw)), raw.state_shapes)
    return assigned.select(*SITE_COLUMNS, F.explode("state_ids").alias("state_id"))


def sites_outside_states(raw: RawTables) -> DataFrame:
    """Stream sites in no state, territory buffer or mainland buffer."""
    assigned = state_assignment(stream_sites(site_catalog(raw)), raw.state_shapes)
    return assigned.where(F.size("state_ids") == 0).select("site_id", "site_type", "latitude", "longitude", "source")


def sites_with_reversed_longitude(raw: RawTables) -> DataFrame:
    """Stream sites outside every state that get one when their longitude's lost sign is restored.

    One row per site row and state, with the coordinates as delivered and the
    mended longitude.
    """
    outside = state_assignment(stream_sites(site_catalog(raw)), raw.state_shapes).where(F.size("state_ids") == 0)
    mended = outside.select(*SITE_COLUMNS).withColumn("longitude", -F.col("longitude"))
    return state_assignment(mended, raw.state_shapes).select(
        "site_id", "site_type", "latitude", (-F.col("longitude")).alias("longitude"), "source",
        F.col("longitude").alias("fixed_longitude"), F.explode("state_ids").alias("state_id"))


def first_sites(sites: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` site rows by site id (then source), for a quick look at a site list.

    ``orderBy(...).limit(n)`` runs as a per-partition top-n followed by a
    merge of at most ``n`` rows per partition.
    """
    return sites.orderBy(F.col("site_id").asc_nulls_last(), F.col("source").asc_nulls_last()).limit(n)


def projected_sites(catalog: DataFrame) -> DataFrame:
    """Sites with coordinates, projected to the equal-area plane and back."""
    with_xy = catalog.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    x, y = laea_xy(F.col("longitude"), F.col("latitude"))
    xy = with_xy.select("site_id", "source", "longitude", "latitude", x.alias("x"), y.alias("y"))
    lon_back, lat_back = laea_lonlat(F.col("x"), F.col("y"))
    return xy.select("*", lon_back.alias("lon_back"), lat_back.alias("lat_back"))


# ---------------------------------------------------------------------------
# Table jobs.


def site_catalog_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return site_catalog(RawTables.from_dir(spark, data_dir))


def stream_sites_by_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = RawTables.from_dir(spark, data_dir)
    # Stored once in the shared checkpoint folder: the drop count and the result both read it.
    checkpoint_dir(spark)
    assigned = state_assignment(stream_sites(site_catalog(raw)), raw.state_shapes).checkpoint(eager=True)
    dropped = assigned.where(F.size("state_ids") == 0).count()
    log.info("stream sites outside every state and buffer: %s", dropped)
    return assigned.select(*SITE_COLUMNS, F.explode("state_ids").alias("state_id"))


def sites_outside_states_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites_outside_states(RawTables.from_dir(spark, data_dir))


def sites_with_reversed_longitude_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sites_with_reversed_longitude(RawTables.from_dir(spark, data_dir))


def project_sites_equal_area_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return projected_sites(site_catalog(RawTables.from_dir(spark, data_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables as views) used by the tests.

SITE_CATALOG_SQL = """
SELECT DISTINCT * FROM (
  SELECT concat('FEDG-', site_no) AS site_id, site_tp_cd AS site_type, dec_lat_va AS latitude, dec_long_va AS longitude,
         concat('nwis_', service) AS source, agency_cd AS original_source FROM gauge_inventory
  UNION ALL
  SELECT MonitoringLocationIdentifier, ResolvedMonitoringLocationTypeName, latitude, longitude, 'wqp',
         OrganizationIdentifier FROM wq_inventory
  UNION ALL
  SELECT concat(COALESCE(agency_name, 'NA'), '-', COALESCE(location_name, 'NA')), 'stream', latitude, longitude,
         'ecosheds', agency_description FROM logger_locations
  UNION ALL
  SELECT concat(COALESCE(region, 'NA'), '_', COALESCE(CAST(OBSPRED_ID AS VARCHAR), 'NA')), 'ST', latitude, longitude,
         'norwest', Source FROM regional_sites)
"""

# Spherical Lambert azimuthal equal-area, centre 100W 45N, radius 6370997 m, and its inverse.
PROJECT_SITES_EQUAL_AREA_SQL = f"""
WITH s AS (SELECT site_id, source, longitude, latitude FROM ({SITE_CATALOG_SQL})
           WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
k AS (SELECT *, radians(latitude) AS phi, radians(longitude + 100) AS dl,
             sin(radians(45)) AS s0, cos(radians(45)) AS c0 FROM s),
p AS (SELECT *, sqrt(2 / (1 + s0 * sin(phi) + c0 * cos(phi) * cos(dl))) AS kp FROM k),
xy AS (SELECT site_id, source, longitude, latitude, s0, c0,
              6370997 * kp * cos(phi) * sin(dl) AS x,
              6370997 * kp * (c0 * sin(phi) - s0 * cos(phi) * cos(dl)) AS y FROM p),
b AS (SELECT *, sqrt(x * x + y * y) AS rho, 2 * asin(sqrt(x * x + y * y) / (2 * 6370997)) AS c FROM xy)
SELECT site_id, source, longitude, latitude, x, y,
       CASE WHEN rho = 0 THEN -100 ELSE -100 + degrees(atan2(x * sin(c), rho * c0 * cos(c) - y * s0 * sin(c))) END AS lon_back,
       CASE WHEN rho = 0 THEN 45 ELSE degrees(asin(cos(c) * s0 + y * sin(c) * c0 / rho)) END AS lat_back
FROM b
"""
