"""City networks of routes."""

from __future__ import annotations

import random

import pytest

from fleetlake.operators.graph import connected_components
from fleetlake.plans import routes
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_components_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(routes.route_city_components(spark, data_dir), routes.ROUTE_CITY_COMPONENTS_SQL,
                data_dir)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_hops_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(routes.route_hops(spark, data_dir), routes.ROUTE_HOPS_SQL, data_dir)


def test_hops_over_long_ways_and_one_way_routes(spark):
    names = ["A to b", "a to C", "b to d", "c TO d", "C to d", "d to a", "x to a", "a to b", "Yard", None, " to a", "a to  "]
    names += [f"n{i:02} to n{i + 1:02}" for i in range(12)] + ["d to n00"]
    feed = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "CorrelationId string, routeName string")
    got = {r.city: (r.hops, r.previous_city) for r in routes.hops_from_depot(feed).collect()}
    assert got == {"a": (0, None), "b": (1, "a"), "c": (1, "a"), "d": (2, "b"), "x": (None, None), "n00": (3, "d"),
                   **{f"n{i:02}": (3 + i, f"n{i - 1:02}") for i in range(1, 13)}}
    assert routes.hops_from_depot(feed.limit(0)).count() == 0


def test_long_chain_and_isolated_cities(spark):
    n = 200
    chain = [(f"c{i:04d}", f"c{i + 1:04d}") for i in range(n - 1)]
    edges = spark.createDataFrame(chain[::-1] + [("b", "a")], "src string, dst string")
    nodes = spark.createDataFrame([(f"c{i:04d}",) for i in range(n)] + [("a",), ("b",), ("z",)],
                                  "node string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert all(got[f"c{i:04d}"] == "c0000" for i in range(n))
    assert got["a"] == got["b"] == "a" and got["z"] == "z"


@pytest.mark.parametrize("order", ["falling", "shuffled"])
def test_chains_in_any_order_of_names(spark, order):
    names = [f"c{i:04d}" for i in range(199, 0, -1)] + ["c0000"]
    if order == "shuffled":
        random.Random(4).shuffle(names)
    chain = [*zip(names, names[1:])]
    edges = spark.createDataFrame(chain, "src string, dst string")
    nodes = spark.createDataFrame([(n,) for n in names], "node string")
    assert {r.component for r in connected_components(nodes, edges).collect()} == {"c0000"}


def test_route_text_rules(spark):
    df = spark.createDataFrame(
        [("X to X Falls",), ("Y to ",), ("  ",), ("x to Q",), ("Yard transfer",), (None,)],
        "routeName string")
    got = {r.city: r.component for r in routes.city_components(df).collect()}
    assert got == {"X": "X", "X Falls": "X", "Y": "Y", "x": "Q", "Q": "Q",
                   "Yard transfer": "Yard transfer"}
