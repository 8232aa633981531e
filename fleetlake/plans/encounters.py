"""Trucks and drivers that met: overlapping shifts on one truck, and trucks close to each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.geo import EARTH_RADIUS_KM, degrees, distance_km
from fleetlake.functions.time import hour_number, seconds_between
from fleetlake.operators.intervals import overlapping_pairs
from fleetlake.operators.sequence import sessions
from fleetlake.plans.telematics import DISTINCT_EVENTS_CTE, timed_events
from fleetlake.sources.parquet import read_table
from fleetlake.workspace import shared_root

SHIFT_GAP_SECONDS = 8 * 3600
NEAR_KM = 1.0
NEAR_SECONDS = 300
# Cells in which positions are compared: so much wider than what counts as near that few positions are filed twice.
CELL_KM = 16.0
CELL_SECONDS = 3600


def shifts(feed: DataFrame, gap_seconds: float = SHIFT_GAP_SECONDS) -> DataFrame:
    """truckId, driverId, start and end of every driver's shifts on a truck."""
    events = timed_events(feed, "truckId", "driverId").where("truckId IS NOT NULL")
    tagged = sessions(events, ["truckId", "driverId"], "ts", gap_seconds, hour_number("ts"))
    return tagged.groupBy("truckId", "driverId", F.col("session_start").alias("start")).agg(F.max("ts").alias("end"))


def overlapping_shifts(feed: DataFrame) -> DataFrame:
    """Pairs of shifts of different drivers on one truck that share an instant at least."""
    day = F.lit("1970-01-01").cast("date")
    pairs = overlapping_pairs(
        shifts(feed), "truckId", "start", "end", F.date_diff(F.to_date("start"), day), F.date_diff(F.to_date("end"), day),
        F.col("a.driverId") < F.col("b.driverId"),
    )
    shared = seconds_between(F.greatest("a.start", "b.start"), F.least("a.end", "b.end"))
    return pairs.select(
        "a.truckId", F.col("a.driverId").alias("driver_a"), F.col("a.start").alias("start_a"), F.col("a.end").alias("end_a"),
        F.col("b.driverId").alias("driver_b"), F.col("b.start").alias("start_b"), F.col("b.end").alias("end_b"),
        shared.alias("overlap_seconds"),
    )


def truck_shift_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers whose shifts on the same truck overlap."""
    return overlapping_shifts(read_table(spark, data_dir, "truck_events"))


TRUCK_SHIFT_OVERLAPS_SQL = DISTINCT_EVENTS_CTE + """
, g AS (SELECT truckId, driverId, ts,
               coalesce(ts - lag(ts) OVER own > INTERVAL 8 HOUR, true) AS starts
        FROM t WHERE ts IS NOT NULL AND truckId IS NOT NULL
        WINDOW own AS (PARTITION BY truckId, driverId ORDER BY ts)),
n AS (SELECT *, sum(starts::INT) OVER (PARTITION BY truckId, driverId ORDER BY ts ROWS UNBOUNDED PRECEDING) AS shift
      FROM g),
s AS (SELECT truckId, driverId, min(ts) AS first, max(ts) AS last FROM n GROUP BY truckId, driverId, shift)
SELECT a.truckId, a.driverId AS driver_a, a.first AS start_a, a.last AS end_a,
       b.driverId AS driver_b, b.first AS start_b, b.last AS end_b,
       (epoch_us(least(a.last, b.last)) - epoch_us(greatest(a.first, b.first))) / 1e6 AS overlap_seconds
FROM s a JOIN s b ON a.truckId = b.truckId AND a.driverId < b.driverId AND a.first <= b.last AND b.first <= a.last
"""


def _cells(value: Column, reach: float, width: float) -> Column:
    """The numbers of all cells of ``width`` that hold something within ``reach`` of ``value``."""
    return F.sequence(F.floor((value - reach) / width), F.floor((value + reach) / width))


def _cell_key(x: Column, y: Column, z: Column, t: Column) -> Column:
    """One number for a cell, different for different cells: at most 2,048 lie along each axis of space."""
    return ((t * 2048 + x + 1024) * 2048 + y + 1024) * 2048 + z + 1024


def trucks_nearby(feed: DataFrame) -> DataFrame:
    """Pairs of trucks with positions at most ``NEAR_KM`` and ``NEAR_SECONDS`` apart.

    Positions are filed in cubes of space and time.  Points on the globe as
    seen from its centre make the cubes equally large everywhere, at the poles
    and across the 180th meridian too.  One side is filed in every cube within
    reach, the other in its own, so each pair meets exactly once.  The parsed
    positions are checkpointed, as both sides read them.
    """
    shared_root(feed.sparkSession)
    positions = timed_events(feed, "truckId", "latitude", "longitude").where("truckId IS NOT NULL").select(
        "truckId", "ts", degrees("latitude", 90).alias("lat"), degrees("longitude", 180).alias("lon"),
    ).where("lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)").checkpoint(eager=True)
    lat, lon = F.radians("lat"), F.radians("lon")
    x, y, z = (EARTH_RADIUS_KM * part for part in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))
    t = seconds_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "ts")
    reach = NEAR_KM * 1.001  # rounding errors stay far below a thousandth
    spans = [_cells(x, reach, CELL_KM), _cells(y, reach, CELL_KM), _cells(z, reach, CELL_KM), _cells(t, NEAR_SECONDS, CELL_SECONDS)]
    every = F.flatten(F.transform(spans[0], lambda i: F.flatten(F.transform(spans[1], lambda j: F.flatten(F.transform(
        spans[2], lambda k: F.transform(spans[3], lambda h: _cell_key(i, j, k, h))))))))
    point = F.struct("truckId", "ts", "lat", "lon")
    wide = positions.select(point.alias("a"), F.explode(every).alias("cell"))
    own = positions.select(point.alias("b"), _cell_key(
        *[F.floor(c / CELL_KM) for c in (x, y, z)], F.floor(t / CELL_SECONDS)).alias("cell"))
    distance = distance_km(*[F.col(c) for c in ("a.lat", "a.lon", "b.lat", "b.lon")])
    met = wide.join(own, "cell").where(
        (F.col("a.truckId") < F.col("b.truckId")) & (F.abs(seconds_between("a.ts", "b.ts")) <= NEAR_SECONDS)
        # One degree of latitude is over 111 km, so this spares most pairs the exact distance.
        & (F.abs(F.col("a.lat") - F.col("b.lat")) <= reach / 111)
    ).select(F.col("a.truckId").alias("truck_a"), F.col("b.truckId").alias("truck_b"),
             F.least("a.ts", "b.ts").alias("time"), distance.alias("km"))
    return met.where(F.col("km") <= NEAR_KM).groupBy("truck_a", "truck_b").agg(
        F.count(F.lit(1)).alias("encounters"), F.min("time").alias("first_time"), F.min("km").alias("closest_km"))


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trucks that came within 1 km and 5 minutes of each other."""
    return trucks_nearby(read_table(spark, data_dir, "truck_events"))


CLOSE_ENCOUNTERS_SQL = DISTINCT_EVENTS_CTE + r"""
, p AS (SELECT truckId, ts, TRY_CAST(latitude AS DOUBLE) AS lat, TRY_CAST(longitude AS DOUBLE) AS lon FROM t
        WHERE ts IS NOT NULL AND truckId IS NOT NULL AND regexp_full_match(latitude, '-?[0-9]+([.][0-9]+)?')
          AND regexp_full_match(longitude, '-?[0-9]+([.][0-9]+)?')),
v AS (SELECT * FROM p WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)),
d AS (SELECT a.truckId AS truck_a, b.truckId AS truck_b, least(a.ts, b.ts) AS time,
             12742 * asin(sqrt(power(sin(radians(b.lat - a.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat))
                               * power(sin(radians(b.lon - a.lon) / 2), 2))) AS km
      FROM v a JOIN v b ON b.ts BETWEEN a.ts - INTERVAL 5 MINUTE AND a.ts + INTERVAL 5 MINUTE AND a.truckId < b.truckId)
SELECT truck_a, truck_b, count(*) AS encounters, min(time) AS first_time, min(km) AS closest_km
FROM d WHERE km <= 1 GROUP BY truck_a, truck_b
"""
