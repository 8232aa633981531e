"""Jobs over the keyed dangerous-driving event table.

The keyed table holds one row per ``eventId`` (compared as exact text) with
the driver, event, route and truck column groups.  Jobs load it from an
export, upsert late batches, insert extra events under fresh keys, reroute
events and search them by route text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.text import route_endpoints
from fleetlake.operators import keyed
from fleetlake.operators.basic import (
    drop_column, filter_contains, filter_expr, preview, set_constant,
)
from fleetlake.operators.keyed import KeyedTable
from fleetlake.operators.sequence import number_in_order
from fleetlake.schemas import EVENT_FAMILIES, EVENT_KEY, KEYED_EVENT_COLUMNS
from fleetlake.sources.parquet import read_table
from fleetlake.workspace import new_work_dir, unique_name

# Parameters of the registered jobs: an event key, route texts to set and a
# city to search for ('Saiquyv' is also the prefix of 'Saiquyv Junction').
LOOKUP_KEY = "4"
UPDATE_ROUTE = "Los Angeles to Santa Clara"
NEW_ROUTE = "Saiquyv to Port Eloniart"
SEARCH_CITY = "Saiquyv"
REKEY_KEY = "900000000000"


# Key buckets of the event table: a change rewrites only the buckets its keys
# fall into.  Small tables have this many, larger ones as many as keep a
# bucket at this number of events (a few GB).
LEAST_BUCKETS = 16
EVENTS_PER_BUCKET = 20_000_000


def buckets_for(events: int) -> int:
    """Key buckets of a table that holds so many events."""
    return max(LEAST_BUCKETS, -(-events // EVENTS_PER_BUCKET))


def event_table(spark: SparkSession, name: str | None = None, home: str | None = None,
                buckets: int = LEAST_BUCKETS) -> KeyedTable:
    """A (not yet created) keyed event table with a unique name and a fresh home folder."""
    return KeyedTable(
        name=name or unique_name("dangerous_driving"),
        key=EVENT_KEY,
        columns=tuple(KEYED_EVENT_COLUMNS),
        home=home or new_work_dir(spark, "keyed-events"),
        buckets=buckets,
    )


def load_event_table(spark: SparkSession, events: DataFrame, table: KeyedTable | None = None) -> KeyedTable:
    """Create a keyed event table, bucketed by its size, from an export with one row per eventId."""
    table = table or event_table(spark, buckets=buckets_for(events.count()))
    keyed.upsert(spark, table, events)
    return table


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed event export of a data folder (one row per eventId)."""
    return read_table(spark, data_dir, "dangerous_driving")


def load_events(spark: SparkSession, data_dir: str) -> KeyedTable:
    """A new keyed event table loaded from the export of a data folder."""
    return load_event_table(spark, read_events(spark, data_dir))


# ---------------------------------------------------------------- plain operators

def column_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events as the key plus driver, event, route and truck column groups."""
    return keyed.to_families(read_events(spark, data_dir), EVENT_KEY, EVENT_FAMILIES)


def keyed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the keyed table and return the current row of every key, flat."""
    return keyed.keyed_scan(spark, load_events(spark, data_dir))


KEYED_TABLE_SQL = "SELECT * FROM dangerous_driving"


def preview_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 events with the smallest eventId in text order, values untruncated."""
    return preview(read_events(spark, data_dir), EVENT_KEY, 20)


PREVIEW_SQL = "SELECT * FROM dangerous_driving ORDER BY eventId LIMIT 20"


def drop_route_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events without the routeName column."""
    return drop_column(read_events(spark, data_dir), "routeName")


DROP_COLUMN_SQL = "SELECT * EXCLUDE (routeName) FROM dangerous_driving"


def constant_route_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with routeName set to 'X to Y' everywhere."""
    return set_constant(read_events(spark, data_dir), "routeName", "X to Y")


SET_CONSTANT_SQL = "SELECT * REPLACE ('X to Y' AS routeName) FROM dangerous_driving"


def numeric_key_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events selected by the SQL predicate text 'eventId = 4' (numeric comparison)."""
    return filter_expr(read_events(spark, data_dir), "eventId = 4", integers=["eventId"])


FILTER_EXPR_SQL = "SELECT * FROM dangerous_driving WHERE TRY_CAST(eventId AS BIGINT) = 4"


def key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event with key '4' as an exact string, or nothing; the filter reaches the scan."""
    return read_events(spark, data_dir).where(F.col("eventId") == LOOKUP_KEY)


KEY_LOOKUP_SQL = f"SELECT * FROM dangerous_driving WHERE eventId = '{LOOKUP_KEY}'"


def search_routes(events: DataFrame, text: str) -> DataFrame:
    """Events whose routeName contains ``text`` (literal, case-sensitive substring)."""
    return filter_contains(events, "routeName", text)


def route_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed events whose route name contains the search city."""
    return search_routes(read_events(spark, data_dir), SEARCH_CITY)


ROUTE_SEARCH_SQL = (
    f"SELECT * FROM dangerous_driving WHERE contains(routeName, '{SEARCH_CITY}')"
)


def endpoint_events(events: DataFrame, city: str) -> DataFrame:
    """eventId, driverName, eventType, eventTime of events starting or ending at ``city``.

    The route splits at its first ' to '; endpoints are trimmed and compared
    exactly, so 'X' does not match 'X Falls'.
    """
    return events.where(
        F.array_contains(route_endpoints("routeName"), F.lit(city))
    ).select("eventId", "driverName", "eventType", "eventTime")


def route_endpoint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose route starts or ends at the search city."""
    return endpoint_events(read_events(spark, data_dir), SEARCH_CITY)


ROUTE_ENDPOINT_REPORT_SQL = f"""
SELECT eventId, driverName, eventType, eventTime FROM dangerous_driving
WHERE routeName IS NOT NULL AND list_contains(
  CASE WHEN position(' to ' IN routeName) > 0
       THEN [trim(substr(routeName, 1, position(' to ' IN routeName) - 1)),
             trim(substr(routeName, position(' to ' IN routeName) + 4))]
       ELSE [trim(routeName)] END, '{SEARCH_CITY}')
"""


# ---------------------------------------------------------------- writes

def keyed_create(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the table from every event but key '4', then write key '4' into it."""
    events = read_events(spark, data_dir)
    table = event_table(spark, buckets=buckets_for(events.count()))
    keyed.upsert(spark, table, events.where(F.col(EVENT_KEY) != F.lit(LOOKUP_KEY)))
    keyed.upsert(spark, table, events.where(F.col(EVENT_KEY) == F.lit(LOOKUP_KEY)))
    return keyed.keyed_scan(spark, table)


def upsert_extra_events(spark: SparkSession, events: DataFrame, extra: DataFrame) -> tuple[KeyedTable, str]:
    """Load ``events`` as a keyed table and upsert ``extra`` into it.

    Exact repeated rows of ``extra`` collapse; keys still carrying several
    distinct rows are ambiguous and rejected (not applied).  Returns the
    table and its new location.
    """
    table = load_event_table(spark, events)
    location = keyed.upsert(spark, table, extra, on_repeat="reject")
    return table, location


def keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table after upserting the extra events batch."""
    table, _ = upsert_extra_events(
        spark, read_events(spark, data_dir), read_table(spark, data_dir, "extra_driving")
    )
    return keyed.keyed_scan(spark, table)


KEYED_UPSERT_SQL = """
WITH x AS (SELECT DISTINCT * FROM extra_driving),
ok AS (SELECT * FROM x WHERE eventId IN (SELECT eventId FROM x GROUP BY eventId HAVING count(*) = 1))
SELECT coalesce(b.eventId, ok.eventId) AS eventId,
       coalesce(ok.driverId, b.driverId) AS driverId,
       coalesce(ok.driverName, b.driverName) AS driverName,
       coalesce(ok.eventTime, b.eventTime) AS eventTime,
       coalesce(ok.eventType, b.eventType) AS eventType,
       coalesce(ok.latitudeColumn, b.latitudeColumn) AS latitudeColumn,
       coalesce(ok.longitudeColumn, b.longitudeColumn) AS longitudeColumn,
       coalesce(ok.routeId, b.routeId) AS routeId,
       coalesce(ok.routeName, b.routeName) AS routeName,
       coalesce(ok.truckId, b.truckId) AS truckId
FROM dangerous_driving b FULL OUTER JOIN ok ON b.eventId = ok.eventId
"""


def keyed_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys inserted or updated by the extra-events upsert, with the changed columns."""
    before = read_events(spark, data_dir)
    extra = read_table(spark, data_dir, "extra_driving")
    table, _ = upsert_extra_events(spark, before, extra)
    return snapshot_diff(before, keyed.keyed_scan(spark, table), EVENT_KEY,
                         candidates=extra.select(EVENT_KEY).distinct())


def snapshot_diff(before: DataFrame, after: DataFrame, key: str,
                  candidates: DataFrame | None = None) -> DataFrame:
    """eventId, change ('inserted' or 'updated') and the changed column names in order.

    Columns compare null-safely.  One left join of the new snapshot with the
    old one on the key; unchanged keys are dropped.  Keys deleted between the
    snapshots are not reported (upserts never delete).  When ``candidates``
    holds every key a change batch could have touched, both snapshots are
    first cut down to those keys with a semi-join, so the comparison moves
    only the batch's keys instead of both whole tables.
    """
    if candidates is not None:
        before = before.join(candidates, key, "left_semi")
        after = after.join(candidates, key, "left_semi")
    values = [c for c in after.columns if c != key]
    b = before.select(key, F.lit(True).alias("_in_before"),
                      *[F.col(c).alias(f"_b_{c}") for c in values])
    j = after.join(b, key, "left")
    changed = F.filter(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_b_{c}")), F.lit(c)) for c in values]),
        lambda x: x.isNotNull(),
    )
    return (
        j.select(
            key,
            F.when(F.col("_in_before").isNull(), F.lit("inserted")).otherwise(F.lit("updated"))
            .alias("change"),
            F.when(F.col("_in_before").isNull(), F.array(*[F.lit(c) for c in values]))
            .otherwise(changed).alias("changed"),
        )
        .where(F.size("changed") > 0)
    )


def rekey_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the first extra event under the new key REKEY_KEY."""
    table = load_events(spark, data_dir)
    extra = read_table(spark, data_dir, "extra_driving")
    first = first_in_key_order(extra).limit(1)
    insert_under_key(spark, table, first, REKEY_KEY)
    return keyed.keyed_scan(spark, table)


def first_in_key_order(rows: DataFrame) -> DataFrame:
    """Rows ordered by numeric eventId, then eventTime, then the other columns (nulls first)."""
    others = [c for c in rows.columns if c not in (EVENT_KEY, "eventTime")]
    return rows.orderBy(
        F.col(EVENT_KEY).try_cast("decimal(38,0)").asc_nulls_first(),
        F.col("eventTime").asc_nulls_first(),
        *[F.col(c).asc_nulls_first() for c in [EVENT_KEY, *others]],
    )


def insert_under_key(spark: SparkSession, table: KeyedTable, row: DataFrame, new_key: str) -> str:
    """Insert exactly one row under ``new_key``; more rows or a taken key are errors."""
    if row.limit(2).count() != 1:
        raise ValueError("rekeyed insert takes exactly one row")
    return keyed.insert_new_rows(
        spark, table, row.withColumn(EVENT_KEY, F.lit(new_key)), check_absent=True
    )


REKEY_INSERT_SQL = f"""
SELECT * FROM dangerous_driving
UNION ALL
SELECT * REPLACE ('{REKEY_KEY}' AS eventId) FROM (
  SELECT * FROM extra_driving
  ORDER BY TRY_CAST(eventId AS DECIMAL(38,0)) NULLS FIRST, eventTime NULLS FIRST,
           eventId NULLS FIRST, driverId NULLS FIRST, driverName NULLS FIRST,
           eventType NULLS FIRST, latitudeColumn NULLS FIRST, longitudeColumn NULLS FIRST,
           routeId NULLS FIRST, routeName NULLS FIRST, truckId NULLS FIRST
  LIMIT 1)
"""


def update_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table after setting the route name of key '4'."""
    table = load_events(spark, data_dir)
    keyed.update_by_key(spark, table, LOOKUP_KEY, "routeName", UPDATE_ROUTE)
    return keyed.keyed_scan(spark, table)


UPDATE_BY_KEY_SQL = f"""
SELECT * REPLACE (CASE WHEN eventId = '{LOOKUP_KEY}' THEN '{UPDATE_ROUTE}' ELSE routeName END
                  AS routeName)
FROM dangerous_driving
"""


# ---------------------------------------------------------------- fresh keys

def largest_numeric_key(events: DataFrame, key: str = EVENT_KEY) -> DataFrame:
    """One row, one column ``m``: the largest all-digit key as an integer, 0 if none."""
    k = F.col(key)
    return events.agg(
        F.coalesce(F.max(F.when(k.rlike(r"^[0-9]+\z"), k.try_cast("decimal(38,0)"))),
                   F.lit(0).cast("decimal(38,0)")).alias("m")
    )


def next_key_order(rows: DataFrame) -> list:
    """Order of incoming rows for new keys: eventTime, original eventId, then the rest."""
    others = [c for c in rows.columns if c not in ("eventTime", EVENT_KEY)]
    return [F.col(c).asc_nulls_first() for c in ["eventTime", EVENT_KEY, *others]]


def with_next_keys(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """``incoming`` rows renumbered M+1, M+2, ... above the largest existing all-digit key."""
    m = largest_numeric_key(existing).first()["m"]
    numbered = number_in_order(incoming, next_key_order(incoming), out="_seq")
    return numbered.withColumn(
        EVENT_KEY,
        (F.lit(m).cast("decimal(38,0)") + F.col("_seq")).cast("decimal(38,0)").cast("string"),
    ).select(*incoming.columns)


def assign_next_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every extra event (repeats included) under a fresh consecutive key."""
    return with_next_keys(read_events(spark, data_dir), read_table(spark, data_dir, "extra_driving"))


NEXT_KEY_ORDER_SQL = """eventTime NULLS FIRST, eventId NULLS FIRST, driverId NULLS FIRST,
  driverName NULLS FIRST, eventType NULLS FIRST, latitudeColumn NULLS FIRST,
  longitudeColumn NULLS FIRST, routeId NULLS FIRST, routeName NULLS FIRST, truckId NULLS FIRST"""

MAX_KEY_SQL = """(SELECT coalesce(max(CASE WHEN regexp_full_match(eventId, '[0-9]+')
                  THEN TRY_CAST(eventId AS DECIMAL(38,0)) END), 0) FROM dangerous_driving)"""

ASSIGN_NEXT_KEYS_SQL = f"""
SELECT * REPLACE (CAST(CAST({MAX_KEY_SQL} + row_number() OVER (ORDER BY {NEXT_KEY_ORDER_SQL})
                  AS DECIMAL(38,0)) AS VARCHAR) AS eventId)
FROM extra_driving
"""


def add_extra_events(spark: SparkSession, table: KeyedTable, extra: DataFrame) -> DataFrame:
    """Insert the distinct extra rows under fresh keys; returns the inserted rows.

    The numbering is checkpointed by ``number_in_order``, so the returned
    rows are the ones inserted, however often they are read again.
    """
    fresh = with_next_keys(keyed.keyed_scan(spark, table), extra.distinct())
    keyed.insert_new_rows(spark, table, fresh, check_absent=False)
    return fresh


def extra_events_with_next_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table after adding the distinct extra events under fresh keys."""
    table = load_events(spark, data_dir)
    add_extra_events(spark, table, read_table(spark, data_dir, "extra_driving"))
    return keyed.keyed_scan(spark, table)


EXTRA_EVENTS_WITH_NEXT_KEYS_SQL = f"""
SELECT * FROM dangerous_driving
UNION ALL
SELECT * REPLACE (CAST(CAST({MAX_KEY_SQL} + row_number() OVER (ORDER BY {NEXT_KEY_ORDER_SQL})
                  AS DECIMAL(38,0)) AS VARCHAR) AS eventId)
FROM (SELECT DISTINCT * FROM extra_driving)
"""


# ---------------------------------------------------------------- route changes

def winning_requests(updates: DataFrame) -> DataFrame:
    """The winning route request per eventId.

    Latest requestedAt wins; among equal times the greatest routeName in
    text order, null lowest.  A max over a (requestedAt, has-route,
    routeName) struct is a plain aggregate with map-side partial maxima, so
    a key requested very often is combined inside each task.
    """
    best = F.max(
        F.struct(
            F.col("requestedAt"),
            F.col("routeName").isNotNull().alias("has_route"),
            F.col("routeName"),
        )
    ).alias("w")
    return updates.groupBy(EVENT_KEY).agg(best).select(
        EVENT_KEY, F.col("w.routeName").alias("routeName"), F.col("w.requestedAt").alias("requestedAt")
    )


def apply_route_updates(spark: SparkSession, table: KeyedTable, updates: DataFrame,
                        source: str | None = None) -> str:
    """Set each requested key's routeName to its winning request (null included)."""
    wins = winning_requests(updates).select(EVENT_KEY, "routeName")
    return keyed.set_values(spark, table, wins, source)


def batch_route_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table after applying the route-change batch."""
    table = load_events(spark, data_dir)
    apply_route_updates(spark, table, read_table(spark, data_dir, "route_updates"))
    return keyed.keyed_scan(spark, table)


_WINNERS_SQL = """
w AS (SELECT eventId, routeName, requestedAt FROM route_updates
      QUALIFY row_number() OVER (PARTITION BY eventId
                                 ORDER BY requestedAt DESC, routeName DESC NULLS LAST) = 1)
"""

BATCH_ROUTE_UPDATES_SQL = f"""
WITH {_WINNERS_SQL}
SELECT b.* REPLACE (CASE WHEN w.eventId IS NOT NULL THEN w.routeName ELSE b.routeName END
                    AS routeName)
FROM dangerous_driving b LEFT JOIN w ON b.eventId = w.eventId
"""


def route_change_audit(events: DataFrame, updates: DataFrame) -> DataFrame:
    """Per event with a winning request: old route, new route and the request time."""
    wins = winning_requests(updates)
    return events.select(EVENT_KEY, F.col("routeName").alias("old_route")).join(
        wins, EVENT_KEY, "inner"
    ).select(EVENT_KEY, "old_route", F.col("routeName").alias("new_route"), "requestedAt")


def reroute_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Old route, new route and winning request time per changed event."""
    return route_change_audit(read_events(spark, data_dir), read_table(spark, data_dir, "route_updates"))


REROUTE_AUDIT_SQL = f"""
WITH {_WINNERS_SQL}
SELECT b.eventId, b.routeName AS old_route, w.routeName AS new_route, w.requestedAt
FROM dangerous_driving b JOIN w ON b.eventId = w.eventId
"""


_VALUE_COLUMNS = KEYED_EVENT_COLUMNS[1:]

KEYED_SNAPSHOT_DIFF_SQL = f"""
WITH after AS ({KEYED_UPSERT_SQL}),
d AS (
  SELECT a.eventId,
         CASE WHEN b.eventId IS NULL THEN 'inserted' ELSE 'updated' END AS change,
         CASE WHEN b.eventId IS NULL THEN [{", ".join(f"'{c}'" for c in _VALUE_COLUMNS)}]
              ELSE list_filter([{", ".join(
                  f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _VALUE_COLUMNS)}],
                  lambda x: x IS NOT NULL) END AS changed
  FROM after a LEFT JOIN dangerous_driving b ON a.eventId = b.eventId)
SELECT * FROM d WHERE len(changed) > 0
"""


# ---------------------------------------------------------------- history

def write_in_versions(spark: SparkSession, events: DataFrame, extra: DataFrame,
                      updates: DataFrame) -> tuple[KeyedTable, str]:
    """Load events, upsert extra ones, then apply the route changes month by month.

    Each write makes one version.  Returns the table and the last manifest.
    """
    table = event_table(spark, buckets=buckets_for(events.count()))
    keyed.upsert(spark, table, events, source="dangerous_driving")
    last = keyed.upsert(spark, table, extra, on_repeat="reject", source="extra_driving")
    month = F.date_trunc("month", "requestedAt")
    # One row for each calendar month with requests.
    for row in updates.select(month.alias("month")).distinct().orderBy("month").collect():
        last = apply_route_updates(spark, table, updates.where(month == F.lit(row.month)), "route_updates")
    return table, last


def keyed_table_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each write changed in the keyed event table: rows, inserted and updated keys per version."""
    table, last = write_in_versions(
        spark, read_events(spark, data_dir), read_table(spark, data_dir, "extra_driving"),
        read_table(spark, data_dir, "route_updates"),
    )
    return keyed.version_history(spark, table, last)


# The winning request for an event up to each month decides its route in that month's version.
KEYED_TABLE_HISTORY_SQL = f"""
WITH second AS ({KEYED_UPSERT_SQL}),
counted AS (
  SELECT count(*) FILTER (WHERE b.eventId IS NULL) AS inserted,
         count(*) FILTER (WHERE b.eventId IS NOT NULL AND ({" OR ".join(
             f"a.{c} IS DISTINCT FROM b.{c}" for c in _VALUE_COLUMNS)})) AS updated
  FROM second a LEFT JOIN dangerous_driving b ON a.eventId = b.eventId),
months AS (SELECT month, 2 + row_number() OVER (ORDER BY month) AS version
           FROM (SELECT DISTINCT date_trunc('month', requestedAt) AS month FROM route_updates)),
wins AS (SELECT eventId, routeName, date_trunc('month', requestedAt) AS month FROM route_updates
         QUALIFY row_number() OVER (PARTITION BY eventId, date_trunc('month', requestedAt)
                                    ORDER BY requestedAt DESC, routeName DESC NULLS LAST) = 1),
steps AS (SELECT wins.month, wins.routeName, CASE
            WHEN row_number() OVER (PARTITION BY wins.eventId ORDER BY wins.month) = 1 THEN second.routeName
            ELSE lag(wins.routeName) OVER (PARTITION BY wins.eventId ORDER BY wins.month) END AS old
          FROM wins JOIN second ON wins.eventId = second.eventId)
SELECT 1 AS version, 'dangerous_driving' AS source, count(*) AS rows, count(*) AS inserted, 0 AS updated
FROM dangerous_driving
UNION ALL
SELECT 2, 'extra_driving', (SELECT count(*) FROM second), inserted, updated FROM counted
UNION ALL
SELECT version, 'route_updates', (SELECT count(*) FROM second), 0,
       count(*) FILTER (WHERE steps.month IS NOT NULL AND routeName IS DISTINCT FROM old)
FROM months LEFT JOIN steps USING (month) GROUP BY version
"""
