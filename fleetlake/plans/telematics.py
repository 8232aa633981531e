"""Reports over the telematics event feed (``truck_events``).

The feed delivers some events twice; copies share a CorrelationId and are
identical, so every report first collapses exact repeats of the columns it
needs (``distinct_events``), a hash aggregate with map-side combining.  Event times are parsed strictly
(``yyyy-MM-dd HH:mm:ss.SSS``, no zone); rows in other layouts are left out
of time-based reports.  An event is abnormal when its type is present and is
not 'normal' after trimming, ignoring case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.events import event_type_key, is_abnormal
from fleetlake.functions.geo import tenths_below
from fleetlake.functions.text import clean_name, route_endpoints
from fleetlake.functions.time import hour_number, parse_event_time, seconds_between
from fleetlake.operators.dedup import collapse_copies, dedupe_by_key
from fleetlake.operators.sequence import previous_in_order, running_max_before
from fleetlake.plans.timesheets import ranked_top, weekly_hours_per_driver
from fleetlake.schemas import TRUCK_EVENT_COLUMNS
from fleetlake.sources.parquet import read_in_arrival_order, read_table


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "truck_events")


def distinct_events(feed: DataFrame, *cols: str) -> DataFrame:
    """The feed with repeated deliveries collapsed, keeping CorrelationId and ``cols``.

    Deliveries sharing a CorrelationId are identical copies, so collapsing
    exact repeats of the selected columns leaves one row per event.
    """
    keep = ["CorrelationId", *[c for c in cols if c != "CorrelationId"]]
    return collapse_copies(feed.select(*keep))


def timed_events(feed: DataFrame, *cols: str) -> DataFrame:
    """Distinct events whose eventTime parses, with the parsed time as ``ts``."""
    return (
        distinct_events(feed, "eventTime", *cols)
        .withColumn("ts", parse_event_time("eventTime"))
        .where(F.col("ts").isNotNull())
    )


def _abnormal_count(col: str = "eventType"):
    return F.sum(F.when(is_abnormal(col), 1).otherwise(0)).cast("bigint")


# SQL pieces shared by the statements of results below.
DISTINCT_EVENTS_CTE = """
WITH e AS (SELECT DISTINCT ON (CorrelationId) * FROM truck_events),
t AS (
  SELECT *, CASE WHEN regexp_full_match(eventTime,
              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9][.][0-9]{3}')
            THEN try_strptime(eventTime, '%Y-%m-%d %H:%M:%S.%g') END AS ts,
         CASE WHEN eventType IS NOT NULL AND lower(trim(eventType)) <> 'normal'
              THEN 1 ELSE 0 END AS ab
  FROM e)
"""


# ---------------------------------------------------------------- daily counts

def daily_events_per_driver(feed: DataFrame) -> DataFrame:
    """events and abnormal per driverId and event date."""
    return (
        timed_events(feed, "driverId", "eventType")
        .groupBy("driverId", F.to_date("ts").alias("day"))
        .agg(F.count(F.lit(1)).alias("events"), _abnormal_count().alias("abnormal"))
    )


EVENTS_PER_DRIVER_DAY_SQL = DISTINCT_EVENTS_CTE + """
SELECT driverId, CAST(ts AS DATE) AS day, count(*) AS events, CAST(sum(ab) AS BIGINT) AS abnormal
FROM t WHERE ts IS NOT NULL GROUP BY driverId, CAST(ts AS DATE)
"""


def events_per_driver_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telematics events and abnormal events per driver and day."""
    return daily_events_per_driver(_feed(spark, data_dir))


def daily_events_per_type(feed: DataFrame) -> DataFrame:
    """events per event date and event type (trimmed, lower-cased; null is a group)."""
    return (
        timed_events(feed, "eventType")
        .groupBy(F.to_date("ts").alias("day"), event_type_key("eventType").alias("event_type"))
        .agg(F.count(F.lit(1)).alias("events"))
    )


EVENT_TYPE_DAILY_COUNTS_SQL = DISTINCT_EVENTS_CTE + """
SELECT CAST(ts AS DATE) AS day, lower(trim(eventType)) AS event_type, count(*) AS events
FROM t WHERE ts IS NOT NULL GROUP BY 1, 2
"""


def event_type_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day and event type across the fleet."""
    return daily_events_per_type(_feed(spark, data_dir))


def hourly_profile(feed: DataFrame) -> DataFrame:
    """events and abnormal per hour of the day (0 to 23), local time as written."""
    return (
        timed_events(feed, "eventType")
        .groupBy(F.hour("ts").cast("int").alias("hour"))
        .agg(F.count(F.lit(1)).alias("events"), _abnormal_count().alias("abnormal"))
    )


EVENTS_BY_HOUR_OF_DAY_SQL = DISTINCT_EVENTS_CTE + """
SELECT CAST(hour(ts) AS INTEGER) AS hour, count(*) AS events, CAST(sum(ab) AS BIGINT) AS abnormal
FROM t WHERE ts IS NOT NULL GROUP BY 1
"""


def events_by_hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events and abnormal events per hour of the day."""
    return hourly_profile(_feed(spark, data_dir))


# ---------------------------------------------------------------- routes

def route_abnormal_shares(feed: DataFrame) -> DataFrame:
    """events, abnormal and share = abnormal / events per non-null routeId."""
    return (
        distinct_events(feed, "routeId", "eventType")
        .where(F.col("routeId").isNotNull())
        .groupBy("routeId")
        .agg(F.count(F.lit(1)).alias("events"), _abnormal_count().alias("abnormal"))
        .withColumn("share", F.col("abnormal") / F.col("events"))
    )


ABNORMAL_EVENTS_BY_ROUTE_SQL = DISTINCT_EVENTS_CTE + """
SELECT routeId, count(*) AS events, CAST(sum(ab) AS BIGINT) AS abnormal,
       CAST(sum(ab) AS DOUBLE) / count(*) AS share
FROM t WHERE routeId IS NOT NULL GROUP BY routeId
"""


def abnormal_events_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events, abnormal events and the abnormal share per route."""
    return route_abnormal_shares(_feed(spark, data_dir))


def events_per_city(feed: DataFrame) -> DataFrame:
    """Events whose route starts or ends at each endpoint text (both ends count once)."""
    return (
        distinct_events(feed, "routeName")
        .where(F.col("routeName").isNotNull())
        .select(F.explode(F.array_distinct(route_endpoints("routeName"))).alias("city"))
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("events"))
    )


_ENDPOINTS_SQL = """
CASE WHEN position(' to ' IN routeName) > 0
     THEN [trim(substr(routeName, 1, position(' to ' IN routeName) - 1)),
           trim(substr(routeName, position(' to ' IN routeName) + 4))]
     ELSE [trim(routeName)] END
"""

CITY_EVENT_COUNTS_SQL = DISTINCT_EVENTS_CTE + f"""
SELECT city, count(*) AS events
FROM (SELECT unnest(list_distinct({_ENDPOINTS_SQL})) AS city FROM t WHERE routeName IS NOT NULL)
GROUP BY city
"""


def city_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of telematics events whose route starts or ends in each city."""
    return events_per_city(_feed(spark, data_dir))


def busiest_routes(feed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` routeIds with the most events, ranked, ties by routeId."""
    counts = (
        distinct_events(feed, "routeId")
        .where(F.col("routeId").isNotNull())
        .groupBy("routeId")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return ranked_top(counts, "events", "routeId", n)


ROUTE_HEAVY_HITTERS_SQL = DISTINCT_EVENTS_CTE + """
SELECT routeId, events, CAST(row_number() OVER (ORDER BY events DESC, routeId) AS INTEGER) AS rank
FROM (SELECT routeId, count(*) AS events FROM t WHERE routeId IS NOT NULL GROUP BY routeId)
ORDER BY events DESC, routeId LIMIT 10
"""


def route_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten routes with the most telematics events."""
    return busiest_routes(_feed(spark, data_dir))


# Counters of the heavy-hitter sketch; counts are off by less than a thousandth of all events.
TRACKED_ROUTES = 8192


def route_top_k(feed: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest routes with their estimated event counts.

    A task keeps ``TRACKED_ROUTES`` counters at most, however many routes
    there are, and sketches merge in the shuffle.
    """
    top = distinct_events(feed, "routeId").where(F.col("routeId").isNotNull()).agg(
        F.expr(f"approx_top_k(routeId, {int(k)}, {TRACKED_ROUTES})").alias("top"))
    return top.select(F.inline("top").alias("routeId", "events")).orderBy(F.desc("events"), "routeId")


def approx_route_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest routes and their event counts, in bounded memory."""
    return route_top_k(_feed(spark, data_dir))


def drivers_per_route_estimate(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-null driverIds per non-null routeId (HyperLogLog++).

    Each task keeps one fixed-size sketch per route and sketches merge in the
    shuffle, so the cost does not grow with the number of drivers.  With
    ``rsd`` = 1% the 5% bound is five standard errors.
    """
    return (
        feed.select("routeId", "driverId")
        .where(F.col("routeId").isNotNull())
        .groupBy("routeId")
        .agg(F.approx_count_distinct("driverId", rsd).cast("bigint").alias("drivers"))
    )


def approx_distinct_drivers_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct drivers per route."""
    return drivers_per_route_estimate(_feed(spark, data_dir))


# ---------------------------------------------------------------- map

def events_per_map_cell(feed: DataFrame) -> DataFrame:
    """events, abnormal and abnormal_share per cell of a tenth of a degree; invalid positions are left out."""
    def edge(tenths: str):
        return (F.col(tenths) / F.lit(10).cast("decimal(2,0)")).cast("decimal(4,1)")

    return (
        distinct_events(feed, "latitude", "longitude", "eventType")
        .groupBy(tenths_below("latitude", 90).alias("_lat"), tenths_below("longitude", 180).alias("_lon"))
        .agg(F.count(F.lit(1)).alias("events"), _abnormal_count().alias("abnormal"))
        .where("_lat IS NOT NULL AND _lon IS NOT NULL")
        .select(edge("_lat").alias("cell_latitude"), edge("_lon").alias("cell_longitude"), "events", "abnormal",
                (F.col("abnormal") / F.col("events")).alias("abnormal_share"))
    )


def abnormal_event_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where risky driving happens: events, abnormal events and their share per map cell."""
    return events_per_map_cell(_feed(spark, data_dir))


ABNORMAL_EVENT_MAP_SQL = DISTINCT_EVENTS_CTE + """
, p AS (SELECT ab, TRY_CAST(latitude AS DECIMAL(38, 20)) AS lat, TRY_CAST(longitude AS DECIMAL(38, 20)) AS lon
        FROM t WHERE regexp_full_match(latitude, '-?[0-9]+([.][0-9]+)?')
                 AND regexp_full_match(longitude, '-?[0-9]+([.][0-9]+)?'))
SELECT CAST(floor(lat * 10) / 10 AS DECIMAL(4, 1)) AS cell_latitude,
       CAST(floor(lon * 10) / 10 AS DECIMAL(4, 1)) AS cell_longitude,
       count(*) AS events, CAST(sum(ab) AS BIGINT) AS abnormal, sum(ab) / count(*) AS abnormal_share
FROM p WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY ALL
"""


# ---------------------------------------------------------------- trucks

def latest_per_truck(feed: DataFrame) -> DataFrame:
    """The latest event of every truck (ties to the largest numeric CorrelationId).

    A max over a struct ordered by (time, numeric id) is an ordinary
    aggregate: partial maxima per task, one row per truck in the shuffle.
    """
    ev = timed_events(feed, "truckId", "driverId", "latitude", "longitude").where(
        F.col("truckId").isNotNull()
    )
    best = F.max(
        F.struct(
            F.col("ts").alias("eventTime"),
            F.col("CorrelationId").try_cast("bigint").alias("corr_num"),
            "CorrelationId", "driverId", "latitude", "longitude",
        )
    ).alias("best")
    return ev.groupBy("truckId").agg(best).select(
        "truckId", "best.CorrelationId", "best.eventTime", "best.driverId",
        "best.latitude", "best.longitude",
    )


LATEST_EVENT_PER_TRUCK_SQL = DISTINCT_EVENTS_CTE + """
SELECT truckId, CorrelationId, ts AS eventTime, driverId, latitude, longitude
FROM t WHERE ts IS NOT NULL AND truckId IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY truckId
                           ORDER BY ts DESC, TRY_CAST(CorrelationId AS BIGINT) DESC NULLS LAST,
                                    CorrelationId DESC) = 1
"""


def latest_event_per_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last known event, position and driver of every truck."""
    return latest_per_truck(_feed(spark, data_dir))


def gaps_per_truck(feed: DataFrame) -> DataFrame:
    """events, longest and mean gap in seconds between consecutive events per truck."""
    ev = timed_events(feed, "truckId").where(F.col("truckId").isNotNull())
    with_prev = previous_in_order(ev, ["truckId"], "ts", hour_number("ts"))
    gap = seconds_between("prev_ts", "ts")
    return (
        with_prev.groupBy("truckId")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max(gap).alias("max_gap_seconds"),
            F.min("ts").alias("_first"),
            F.max("ts").alias("_last"),
        )
        .withColumn(
            "mean_gap_seconds",
            F.when(
                F.col("events") > 1,
                seconds_between("_first", "_last") / (F.col("events") - 1),
            ),
        )
        .drop("_first", "_last")
    )


EVENT_GAPS_PER_TRUCK_SQL = DISTINCT_EVENTS_CTE + """
, g AS (
  SELECT truckId, ts,
         epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY truckId ORDER BY ts)) AS gap
  FROM t WHERE ts IS NOT NULL AND truckId IS NOT NULL)
SELECT truckId, count(*) AS events, max(gap) / 1e6 AS max_gap_seconds,
       CASE WHEN count(*) > 1
            THEN (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 / (count(*) - 1) END
         AS mean_gap_seconds
FROM g GROUP BY truckId
"""


def event_gaps_per_truck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per truck, the number of events and the longest and mean time between events."""
    return gaps_per_truck(_feed(spark, data_dir))


# ---------------------------------------------------------------- drivers

def driver_activity_span(feed: DataFrame) -> DataFrame:
    """First and last event time, events and active days per driverId."""
    return (
        timed_events(feed, "driverId")
        .groupBy("driverId")
        .agg(
            F.min("ts").alias("first_event"),
            F.max("ts").alias("last_event"),
            F.count(F.lit(1)).alias("events"),
            F.countDistinct(F.to_date("ts")).alias("days"),
        )
    )


DRIVER_FIRST_LAST_EVENT_SQL = DISTINCT_EVENTS_CTE + """
SELECT driverId, min(ts) AS first_event, max(ts) AS last_event, count(*) AS events,
       count(DISTINCT CAST(ts AS DATE)) AS days
FROM t WHERE ts IS NOT NULL GROUP BY driverId
"""


def driver_first_last_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver, first and last event time, events and active days."""
    return driver_activity_span(_feed(spark, data_dir))


def abnormal_ranking(feed: DataFrame, min_events: int = 50, n: int = 20) -> DataFrame:
    """The ``n`` drivers with at least ``min_events`` events and the highest abnormal share."""
    per_driver = (
        distinct_events(feed, "driverId", "eventType")
        .groupBy("driverId")
        .agg(F.count(F.lit(1)).alias("events"), _abnormal_count().alias("abnormal"))
        .where(F.col("events") >= min_events)
        .withColumn("share", F.col("abnormal") / F.col("events"))
    )
    order = [F.col("share").desc(), F.col("events").desc(), F.col("driverId").asc()]
    top = per_driver.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))


DRIVER_ABNORMAL_RANKING_SQL = DISTINCT_EVENTS_CTE + """
SELECT driverId, events, abnormal, share,
       CAST(row_number() OVER (ORDER BY share DESC, events DESC, driverId) AS INTEGER) AS rank
FROM (SELECT driverId, count(*) AS events, CAST(sum(ab) AS BIGINT) AS abnormal,
             CAST(sum(ab) AS DOUBLE) / count(*) AS share
      FROM t GROUP BY driverId HAVING count(*) >= 50)
ORDER BY share DESC, events DESC, driverId LIMIT 20
"""


def driver_abnormal_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most dangerous drivers by abnormal share, among drivers with 50+ events."""
    return abnormal_ranking(_feed(spark, data_dir))


def week_activity(timesheets: DataFrame, feed: DataFrame) -> DataFrame:
    """Logged hours and miles beside telematics events per driverId and week.

    Both sides are aggregated to one row per (driverId, week) before the
    full outer join, so the join moves only summaries.  Event weeks are
    ISO-8601 weeks of the event date.
    """
    sheets = weekly_hours_per_driver(timesheets).select("driverId", "week", "hours", "miles")
    events = (
        timed_events(feed, "driverId")
        .groupBy("driverId", F.weekofyear(F.to_date("ts")).cast("int").alias("week"))
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return (
        sheets.join(events, ["driverId", "week"], "full")
        .select("driverId", "week", "hours", "miles",
                F.coalesce("events", F.lit(0)).cast("bigint").alias("events"))
    )


def driver_week_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and week, logged hours and miles beside recorded events."""
    return week_activity(read_table(spark, data_dir, "timesheets"), _feed(spark, data_dir))


DRIVER_WEEK_ACTIVITY_SQL = DISTINCT_EVENTS_CTE + """
, ev AS (SELECT driverId, CAST(weekofyear(CAST(ts AS DATE)) AS INTEGER) AS week,
                count(*) AS events
         FROM t WHERE ts IS NOT NULL GROUP BY 1, 2),
d AS (SELECT DISTINCT driverId, week, hours_logged, miles_logged FROM timesheets),
v AS (
  SELECT driverId,
         CASE WHEN regexp_full_match(trim(week), '[0-9]+')
              THEN TRY_CAST(trim(week) AS BIGINT) END AS wk,
         CASE WHEN regexp_full_match(trim(hours_logged), '[0-9]+')
              THEN TRY_CAST(trim(hours_logged) AS BIGINT) END AS h,
         CASE WHEN regexp_full_match(trim(miles_logged), '[0-9]+')
              THEN TRY_CAST(trim(miles_logged) AS BIGINT) END AS m
  FROM d),
sh AS (SELECT driverId, CAST(wk AS INTEGER) AS week, CAST(sum(h) AS BIGINT) AS hours,
              CAST(sum(m) AS BIGINT) AS miles
       FROM v WHERE wk BETWEEN 1 AND 53 GROUP BY driverId, wk)
SELECT coalesce(sh.driverId, ev.driverId) AS driverId, coalesce(sh.week, ev.week) AS week,
       sh.hours, sh.miles, coalesce(ev.events, 0) AS events
FROM sh FULL OUTER JOIN ev ON sh.driverId = ev.driverId AND sh.week = ev.week
"""


# ---------------------------------------------------------------- roster checks

def uncertified_activity(drivers: DataFrame, feed: DataFrame) -> DataFrame:
    """events and abnormal for every driverId with a row certified 'N'."""
    uncertified = (
        drivers.where(F.upper(F.trim("certified")) == F.lit("N")).select("driverId").distinct()
    )
    counts = (
        distinct_events(feed, "driverId", "eventType")
        .groupBy("driverId")
        .agg(F.count(F.lit(1)).alias("events"), _abnormal_count().alias("abnormal"))
    )
    return uncertified.join(counts, "driverId", "left").select(
        "driverId",
        F.coalesce("events", F.lit(0)).cast("bigint").alias("events"),
        F.coalesce("abnormal", F.lit(0)).cast("bigint").alias("abnormal"),
    )


UNCERTIFIED_DRIVER_EVENTS_SQL = DISTINCT_EVENTS_CTE + """
, u AS (SELECT DISTINCT driverId FROM drivers WHERE upper(trim(certified)) = 'N'),
c AS (SELECT driverId, count(*) AS events, CAST(sum(ab) AS BIGINT) AS abnormal
      FROM t GROUP BY driverId)
SELECT u.driverId, coalesce(c.events, 0) AS events, coalesce(c.abnormal, 0) AS abnormal
FROM u LEFT JOIN c ON u.driverId = c.driverId
"""


def uncertified_driver_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telematics activity of drivers marked as not certified."""
    return uncertified_activity(read_table(spark, data_dir, "drivers"), _feed(spark, data_dir))


def name_key(col: str):
    """Comparison key of a person's name: cleaned, composed (NFC), lower-cased."""
    return F.lower(clean_name(col))


def name_mismatches(drivers: DataFrame, feed: DataFrame) -> DataFrame:
    """Events whose driverName matches none of the roster names for their driverId.

    Names are compared once per distinct (driverId, driverName) pair, so the
    Unicode normalization runs on the few distinct names rather than on every
    event; only mismatching pairs go back to the events.
    """
    roster_ids = drivers.select("driverId").distinct()
    roster_names = (
        drivers.where(F.col("name").isNotNull())
        .select("driverId", name_key("name").alias("nkey"))
        .distinct()
    )
    events = distinct_events(feed, "driverId", "driverName").where(
        F.col("driverName").isNotNull()
    )
    pairs = (
        events.select("driverId", "driverName").distinct()
        .join(roster_ids, "driverId", "left_semi")
        .withColumn("nkey", name_key("driverName"))
    )
    bad_pairs = pairs.join(roster_names, ["driverId", "nkey"], "left_anti").drop("nkey")
    return events.join(bad_pairs, ["driverId", "driverName"], "left_semi").select(
        "CorrelationId", "driverId", "driverName"
    )


EVENT_NAME_MISMATCH_SQL = DISTINCT_EVENTS_CTE + """
, r AS (SELECT DISTINCT driverId,
               lower(nfc_normalize(trim(regexp_replace(name, '\\s+', ' ', 'g')))) AS nkey
        FROM drivers WHERE name IS NOT NULL)
SELECT CorrelationId, driverId, driverName FROM t
WHERE driverName IS NOT NULL
  AND driverId IN (SELECT driverId FROM drivers)
  AND NOT EXISTS (
    SELECT 1 FROM r WHERE r.driverId = t.driverId
      AND r.nkey = lower(nfc_normalize(trim(regexp_replace(t.driverName, '\\s+', ' ', 'g')))))
"""


def event_name_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telematics events whose driver name disagrees with the roster."""
    return name_mismatches(read_table(spark, data_dir, "drivers"), _feed(spark, data_dir))


# ---------------------------------------------------------------- arrival order

def late_arrivals(feed_in_order: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Events more than ``max_lag_seconds`` older than the newest event delivered before them.

    ``feed_in_order`` carries ``_file`` and ``_row`` (storage position).  The
    newest earlier time is a running maximum in table order, computed in
    blocks so no task holds more than one block.  Each delivery is assessed on
    its own; the first late delivery of each CorrelationId is kept.
    """
    rows = feed_in_order.select(
        "_file", "_row", "CorrelationId", "driverId",
        parse_event_time("eventTime").alias("eventTime"),
    )
    with_max = running_max_before(rows, ["_file", "_row"], "eventTime")
    lag = seconds_between("eventTime", "max_before")
    late = (
        with_max.where(F.col("eventTime").isNotNull())
        .withColumn("lag_seconds", lag)
        .where(F.col("lag_seconds") > max_lag_seconds)
    )
    first = F.min(F.struct("_file", "_row", "driverId", "eventTime", "lag_seconds")).alias("f")
    return late.groupBy("CorrelationId").agg(first).select(
        "CorrelationId", "f.driverId", "f.eventTime", "f.lag_seconds"
    )


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truck events that arrived more than an hour behind the feed."""
    return late_arrivals(read_in_arrival_order(spark, data_dir, "truck_events"))


# ---------------------------------------------------------------- truck sharing

def shared_trucks(feed: DataFrame) -> DataFrame:
    """Trucks driven by two or more drivers, with each driver's share of the truck's events.

    Distinct events with a truck are counted per (truck, driver); the
    per-truck totals and driver counts come from those counts with a window
    over each truck's drivers (a few rows per truck), never over events.
    """
    per_pair = (
        distinct_events(feed, "truckId", "driverId")
        .where(F.col("truckId").isNotNull())
        .groupBy("truckId", "driverId")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    truck = Window.partitionBy("truckId")
    return (
        per_pair.withColumn("drivers", F.count(F.lit(1)).over(truck))
        .withColumn("share", F.col("events") / F.sum("events").over(truck))
        .where(F.col("drivers") >= 2)
        .select("truckId", "driverId", "events", "share", "drivers")
    )


def truck_sharing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trucks shared by several drivers and each driver's share of their events."""
    return shared_trucks(_feed(spark, data_dir))


TRUCK_SHARING_REPORT_SQL = DISTINCT_EVENTS_CTE + """
, p AS (SELECT truckId, driverId, count(*) AS events FROM t WHERE truckId IS NOT NULL
        GROUP BY truckId, driverId)
SELECT truckId, driverId, events,
       events / sum(events) OVER (PARTITION BY truckId) AS share,
       count(*) OVER (PARTITION BY truckId) AS drivers
FROM p QUALIFY count(*) OVER (PARTITION BY truckId) >= 2
"""


# ---------------------------------------------------------------- stored feed

def store_distinct_feed(feed: DataFrame, table: str, location: str, buckets: int = 64) -> DataFrame:
    """Write the feed once with repeats collapsed, as a table bucketed by CorrelationId.

    Every report over the stored table collapses repeats again (it must not
    assume its input is clean), but on a table bucketed by CorrelationId that
    collapse needs no shuffle: the bucketed scan is already partitioned by a
    column of the rows being compared.  Bucketing by driver instead would
    put the busiest driver in one task.  Write cost: one de-duplication
    (map-side combined) and one shuffle into the buckets.
    """
    distinct = dedupe_by_key(feed.select(*TRUCK_EVENT_COLUMNS), "CorrelationId")
    (
        distinct.repartition(buckets, "CorrelationId")
        .write.bucketBy(buckets, "CorrelationId").sortBy("CorrelationId")
        .option("path", location).saveAsTable(table)
    )
    return feed.sparkSession.table(table)
