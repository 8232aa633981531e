"""Connected components and shortest paths of graphs held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.workspace import shared_root


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node of its component.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` (either
    direction, between known nodes).  Each round offers every neighbour's label
    to the node and to the node that its present label names, takes the
    smallest, and then jumps to the label's own label.  Whole trees of labels
    are hooked together this way, so long chains need few rounds in any order.
    Labels only decrease and stay inside the component; when a round changes
    nothing, every label is its component's minimum.  Labels are checkpointed
    each round to cut the lineage.
    """
    shared_root(nodes.sparkSession)
    und = edges.select(F.col("src").alias("a"), F.col("dst").alias("b")).where(F.col("a") != F.col("b"))
    und = und.unionByName(und.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        own = labels.select(F.col("node").alias("a"), F.col("label").alias("own"))
        near = labels.select(F.col("node").alias("b"), F.col("label").alias("offer"))
        offers = und.join(near, "b").join(own, "a").where(F.col("offer") < F.col("own")).select(
            F.explode(F.array("a", "own")).alias("node"), F.col("offer").alias("label")
        )
        hooked = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
        hooked = hooked.checkpoint()
        up = hooked.select(F.col("node").alias("label"), F.col("label").alias("above"))
        jumped = hooked.join(up, "label").select("node", F.col("above").alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where("label != old")
        labels = jumped
        if changed.isEmpty():
            return labels.withColumnRenamed("label", "component")


def fewest_links(links: DataFrame, start: DataFrame) -> DataFrame:
    """(node, hops, previous) of every node that directed ``links`` (src, dst) reach from ``start`` (node).

    ``hops`` is the fewest links that lead there, ``previous`` the last node
    before it on such a way, the smallest if there are several.  Each round
    follows the links of the nodes found last, and the nodes found so far are
    checkpointed, so there is no limit on hops.
    """
    shared_root(links.sparkSession)
    links = links.select("src", "dst").distinct().checkpoint()
    previous = F.lit(None).cast(links.schema["src"].dataType)
    reached = start.select("node", F.lit(0).alias("hops"), previous.alias("previous")).distinct().checkpoint()
    hops = 0
    while True:
        newest = reached.where(F.col("hops") == hops).select(F.col("node").alias("src"))
        hops += 1
        found = links.join(newest, "src").groupBy(F.col("dst").alias("node")).agg(
            F.lit(hops).alias("hops"), F.min("src").alias("previous")
        ).join(reached.select("node"), "node", "left_anti").checkpoint()
        if found.isEmpty():
            return reached
        reached = reached.unionByName(found).checkpoint()
