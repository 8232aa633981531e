"""Driving sessions from the telematics feed, and recorded driving time beside logged hours.

A driver's events form one session while each follows the previous one by
at most thirty minutes; a longer pause starts a new session.  Sessions are
computed in batch with bucketed scans (``fleetlake.operators.sequence``),
so the busiest driver's events are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.time import hour_number
from fleetlake.operators.sequence import sessions
from fleetlake.plans.telematics import timed_events
from fleetlake.plans.timesheets import weekly_hours_per_driver
from fleetlake.sources.parquet import read_table

SESSION_GAP_SECONDS = 30 * 60


def sessions_per_driver(feed: DataFrame, gap_seconds: float = SESSION_GAP_SECONDS) -> DataFrame:
    """driverId, session_start, session_end (last event) and events of every session."""
    ev = timed_events(feed, "driverId")
    tagged = sessions(ev, ["driverId"], "ts", gap_seconds, hour_number("ts"))
    return tagged.groupBy("driverId", "session_start").agg(
        F.max("ts").alias("session_end"), F.count(F.lit(1)).alias("events")
    ).select("driverId", "session_start", "session_end", "events")


def driver_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driving sessions of every driver from the feed of a data folder."""
    return sessions_per_driver(read_table(spark, data_dir, "truck_events"))


def driving_time_per_week(feed: DataFrame, timesheets: DataFrame) -> DataFrame:
    """Per driverId and ISO week: sessions, recorded driving hours, logged hours and miles.

    A session belongs to the ISO week of its start; its driving time is from
    its first to its last event.  Logged hours and miles are the weekly sums
    of ``driver_weekly_hours``.  Both sides are one row per driver and week
    before the full outer join.
    """
    per_session = sessions_per_driver(feed)
    recorded = per_session.groupBy(
        "driverId", F.weekofyear(F.to_date("session_start")).cast("int").alias("week")
    ).agg(
        F.count(F.lit(1)).alias("sessions"),
        (F.sum(F.timestamp_diff("MICROSECOND", "session_start", "session_end")) / 1e6 / 3600.0)
        .alias("driving_hours"),
    )
    logged = weekly_hours_per_driver(timesheets).select(
        "driverId", "week", F.col("hours").alias("logged_hours"), F.col("miles").alias("logged_miles")
    )
    return recorded.join(logged, ["driverId", "week"], "full").select(
        "driverId", "week",
        F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
        F.coalesce("driving_hours", F.lit(0.0)).alias("driving_hours"),
        "logged_hours", "logged_miles",
    )


def driver_driving_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recorded driving hours beside logged hours per driver and week."""
    return driving_time_per_week(read_table(spark, data_dir, "truck_events"),
                                 read_table(spark, data_dir, "timesheets"))


_SESSIONS_CTE = """
WITH e AS (SELECT DISTINCT ON (CorrelationId) * FROM truck_events),
t AS (SELECT driverId, CASE WHEN regexp_full_match(eventTime,
              '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-5][0-9][.][0-9]{3}')
            THEN try_strptime(eventTime, '%Y-%m-%d %H:%M:%S.%g') END AS ts FROM e),
g AS (SELECT driverId, ts,
             CASE WHEN lag(ts) OVER (PARTITION BY driverId ORDER BY ts) IS NULL
                    OR ts - lag(ts) OVER (PARTITION BY driverId ORDER BY ts) > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS starts
      FROM t WHERE ts IS NOT NULL),
s AS (SELECT driverId, ts, sum(starts) OVER (PARTITION BY driverId ORDER BY ts
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
      FROM g),
ss AS (SELECT driverId, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events
       FROM s GROUP BY driverId, sid)
"""

DRIVER_SESSIONS_SQL = _SESSIONS_CTE + "SELECT * FROM ss"

DRIVER_DRIVING_HOURS_SQL = _SESSIONS_CTE + """
, rec AS (SELECT driverId, CAST(weekofyear(CAST(session_start AS DATE)) AS INTEGER) AS week,
                 count(*) AS sessions,
                 sum(epoch_us(session_end) - epoch_us(session_start)) / 1e6 / 3600.0 AS driving_hours
          FROM ss GROUP BY 1, 2),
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
lg AS (SELECT driverId, CAST(wk AS INTEGER) AS week, CAST(sum(h) AS BIGINT) AS logged_hours,
              CAST(sum(m) AS BIGINT) AS logged_miles
       FROM v WHERE wk BETWEEN 1 AND 53 GROUP BY driverId, wk)
SELECT coalesce(rec.driverId, lg.driverId) AS driverId, coalesce(rec.week, lg.week) AS week,
       coalesce(rec.sessions, 0) AS sessions, coalesce(rec.driving_hours, 0.0) AS driving_hours,
       lg.logged_hours, lg.logged_miles
FROM rec FULL OUTER JOIN lg ON rec.driverId = lg.driverId AND rec.week = lg.week
"""
