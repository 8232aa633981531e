"""Route networks: which cities routes connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.text import route_endpoints
from fleetlake.operators.graph import connected_components, fewest_links
from fleetlake.plans.telematics import DISTINCT_EVENTS_CTE, distinct_events
from fleetlake.sources.parquet import read_table
from fleetlake.workspace import shared_root


def city_links(route_names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cities and links from a column ``routeName``.

    Names split at the first ' to '; endpoints are trimmed and empty ones
    dropped.  Route names are made distinct first, so the graph is built
    from the (small) set of routes, not from every event.
    """
    ends = (
        route_names.where(F.col("routeName").isNotNull()).select("routeName").distinct()
        .select(route_endpoints("routeName").alias("e"))
        .select(F.filter("e", lambda x: x != F.lit("")).alias("e"))
    )
    cities = ends.select(F.explode("e").alias("node")).distinct()
    links = ends.where(F.size("e") == 2).select(
        F.col("e")[0].alias("src"), F.col("e")[1].alias("dst")
    ).distinct()
    return cities, links


def city_components(*route_tables: DataFrame) -> DataFrame:
    """city and component (smallest city name of its network, code-point order)."""
    names = None
    for t in route_tables:
        part = t.select("routeName")
        names = part if names is None else names.unionByName(part)
    cities, links = city_links(names)
    return connected_components(cities, links).select(
        F.col("node").alias("city"), "component"
    )


def route_city_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """City networks of the routes in the feed and in the keyed event export."""
    return city_components(read_table(spark, data_dir, "truck_events"),
                           read_table(spark, data_dir, "dangerous_driving"))


ROUTE_CITY_COMPONENTS_SQL = """
WITH RECURSIVE r AS (
  SELECT DISTINCT routeName FROM (
    SELECT routeName FROM truck_events UNION ALL SELECT routeName FROM dangerous_driving)
  WHERE routeName IS NOT NULL),
e AS (
  SELECT CASE WHEN position(' to ' IN routeName) > 0
              THEN trim(substr(routeName, 1, position(' to ' IN routeName) - 1))
              ELSE trim(routeName) END AS a,
         CASE WHEN position(' to ' IN routeName) > 0
              THEN trim(substr(routeName, position(' to ' IN routeName) + 4)) END AS b
  FROM r),
nodes AS (SELECT a AS city FROM e WHERE a <> '' UNION SELECT b FROM e WHERE b <> ''),
links AS (SELECT a, b FROM e WHERE a <> '' AND b <> ''
          UNION SELECT b, a FROM e WHERE a <> '' AND b <> ''),
reach(city, other) AS (
  SELECT city, city FROM nodes
  UNION
  SELECT reach.city, links.b FROM reach JOIN links ON reach.other = links.a)
SELECT city, min(other) AS component FROM reach GROUP BY city
"""


def hops_from_depot(feed: DataFrame) -> DataFrame:
    """city, hops and previous_city: the fewest routes that lead from the busiest origin to every city.

    Route names are lower-cased and split at the first ' to '; routes lead from
    origin to destination only.  The way itself is found on the distinct
    routes, which are few, however many events there are.
    """
    ends = route_endpoints(F.lower("routeName"))
    routes = distinct_events(feed, "routeName").groupBy("routeName").agg(F.count(F.lit(1)).alias("events"))
    links = routes.where(F.size(ends) == 2).select(
        ends[0].alias("src"), ends[1].alias("dst"), "events").where("src != '' AND dst != ''").groupBy(
        "src", "dst").agg(F.sum("events").alias("events")).checkpoint()
    depot = links.groupBy(F.col("src").alias("node")).agg(F.sum("events").alias("events")).orderBy(
        F.desc("events"), "node").limit(1).select("node")
    cities = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return cities.join(fewest_links(links, depot), "node", "left").select(
        F.col("node").alias("city"), "hops", F.col("previous").alias("previous_city"))


def route_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fewest routes from the busiest depot city to every other city, and the last city before it."""
    shared_root(spark)
    return hops_from_depot(read_table(spark, data_dir, "truck_events"))


ROUTE_HOPS_SQL = "WITH RECURSIVE" + DISTINCT_EVENTS_CTE.strip().removeprefix("WITH") + """
, r AS (SELECT trim(substr(lower(routeName), 1, position(' to ' IN lower(routeName)) - 1)) AS src,
               trim(substr(lower(routeName), position(' to ' IN lower(routeName)) + 4)) AS dst
        FROM e WHERE contains(lower(routeName), ' to ')),
l AS (SELECT src, dst, count(*) AS events FROM r WHERE src <> '' AND dst <> '' GROUP BY src, dst),
depot AS (SELECT src FROM l GROUP BY src ORDER BY sum(events) DESC, src LIMIT 1),
way(city, hops) AS (SELECT src, 0 FROM depot
                    UNION SELECT dst, hops + 1 FROM way JOIN l ON way.city = l.src WHERE hops < 50),
best AS (SELECT city, min(hops) AS hops FROM way GROUP BY city),
cities AS (SELECT src AS city FROM l UNION SELECT dst FROM l)
SELECT cities.city, best.hops, min(before.city) AS previous_city
FROM cities LEFT JOIN best ON cities.city = best.city
     LEFT JOIN l ON l.dst = cities.city LEFT JOIN best before ON before.city = l.src AND before.hops = best.hops - 1
GROUP BY cities.city, best.hops
"""
