"""Column layouts of the fleet tables.

All raw columns are strings, as a header-read CSV file gives them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Roster: one row per driver (the raw file may repeat or correct drivers).
DRIVER_COLUMNS = ["driverId", "name", "ssn", "location", "certified", "wage_plan"]

# Weekly timesheets.
TIMESHEET_COLUMNS = ["driverId", "week", "hours_logged", "miles_logged"]

# Telematics event feed, twelve columns.
TRUCK_EVENT_COLUMNS = [
    "driverId", "truckId", "eventTime", "eventType", "longitude", "latitude",
    "eventKey", "CorrelationId", "driverName", "routeId", "routeName", "eventDate",
]

# Keyed dangerous-driving events: the row key, then the value columns.
EVENT_KEY = "eventId"
KEYED_EVENT_COLUMNS = [
    "eventId", "driverId", "driverName", "eventTime", "eventType",
    "latitudeColumn", "longitudeColumn", "routeId", "routeName", "truckId",
]

# Column groups of the keyed event table, in declared order.
EVENT_FAMILIES = {
    "driver": ["driverId", "driverName"],
    "event": ["eventTime", "eventType", "latitudeColumn", "longitudeColumn"],
    "route": ["routeId", "routeName"],
    "truck": ["truckId"],
}

# Layout of event times in the feeds.
EVENT_TIME_LAYOUT = "yyyy-MM-dd HH:mm:ss.SSS"


def string_schema(columns: list[str]) -> T.StructType:
    """A schema of nullable string columns, in the given order."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
