"""Nearest neighbours by cosine through cross-polytope hashing.

A hash rotates unit vectors pseudo-randomly (three rounds of random signs and
a fast Hadamard transform) and assigns each to the signed axis it comes
nearest to.  A table combines ``HASHES`` of them into fine buckets.  A query
looks into every bucket within its ``reach``: those whose axes are together
not much farther from it than its nearest ones.  The vectors found there are
ranked by their exact cosine, in double precision on the original components.

The reach is measured, not guessed: the true neighbours of at most ``SAMPLE``
queries are found by comparing these with all vectors, and the reach is what
finds ``SHARE_FOUND`` of them.  As a table grows, neighbours come nearer, so
queries look at a smaller share of it.  A query that still finds fewer than it
asks for, as in small tables, then looks into all buckets of one table, which
hold every vector.

Equal vectors are filed once, with the few smallest ids that can matter, so
thousands of copies cost no more than one.  Vectors move to the cell of their
first axis, in blocks of bounded size.  A task holds one block of a cell at a
time and reads its queries past it in batches, however many there are.

Vectors that are null, zero, or hold a null or non-finite component, and rows
without an id, take no part.  Vectors of different lengths are never compared.
Rows that repeat an id count as one neighbour, at the best of their scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.corpus import read_corpus_table
from fleetlake.workspace import new_work_dir

TABLES = 8
HASHES = 3
SAMPLE = 200
SHARE_FOUND = 0.95
ROWS_PER_BLOCK = 2_000_000
CELL = ["size", "cell", "block"]


def hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row; its length is a power of two."""
    rows, n = x.shape
    width = 1
    while width < n:
        pairs = x.reshape(rows, -1, 2, width)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        x = x.reshape(rows, n)
        width *= 2
    return x / np.sqrt(n)


def stacked(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.stack(vectors.to_numpy()).astype(np.float64)


def units(x: np.ndarray) -> np.ndarray:
    """The rows scaled to length one."""
    x = x / np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def detours(x: np.ndarray, table: int, number: int) -> np.ndarray:
    """How much farther than its nearest axis each unit vector is from every signed axis of a hash.

    These are squared differences of coordinates, in units of their mean square.
    """
    n = 1 << (x.shape[1] - 1).bit_length()
    turned = np.zeros((len(x), n))
    turned[:, :x.shape[1]] = x
    random = np.random.default_rng([table, number, n])
    for _ in range(3):
        turned = hadamard(turned * random.choice([-1.0, 1.0], n))
    signed = np.concatenate([-turned, turned], axis=1)
    return n * (signed.max(axis=1, keepdims=True) - signed) ** 2


def nearest_axes(x: np.ndarray, table: int) -> np.ndarray:
    """The nearest signed axis of each unit vector by every hash of a table."""
    return np.stack([detours(x, table, number).argmin(axis=1) for number in range(HASHES)], axis=1)


def _usable(vectors: DataFrame) -> DataFrame:
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(
        F.col("id").isNotNull() & finite & F.exists("vector", lambda v: v != 0)
    )


def _filed(vectors: DataFrame, blocks: int) -> DataFrame:
    """Each vector under the cell of its first axis in every table, dealt to one block."""

    def file(frames):
        for frame in frames:
            for size, part in frame.groupby(frame["vector"].map(len)):
                x = units(stacked(part["vector"]))
                for table in range(TABLES):
                    axes = nearest_axes(x, table)
                    yield part.assign(size=size, cell=table * 4 * size + axes[:, 0], asks=False, axes=list(axes))

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("vector", "ids", F.pmod(F.xxhash64("vector"), F.lit(blocks)).alias("block")).mapInPandas(
        file, f"size int, cell int, block int, asks boolean, axes array<int>, vector {kind}, ids array<long>")


def _asking(queries: DataFrame, blocks: int, tables: int, reach: float) -> DataFrame:
    """Each query under the cells within its reach, in all their blocks; columns as for ``_filed``."""

    def ask(frames):
        for frame in frames:
            for size, part in frame.groupby(frame["vector"].map(len)):
                x = units(stacked(part["vector"]))
                for table in range(tables):
                    row, axis = np.nonzero(detours(x, table, 0) <= reach)
                    yield part.iloc[row].assign(size=size, cell=table * 4 * size + axis)

    kind = queries.schema["vector"].dataType.simpleString()
    asking = queries.select("vector", "ids").mapInPandas(ask, f"size int, cell int, vector {kind}, ids array<long>")
    return asking.select(
        "size", "cell", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        F.lit(True).alias("asks"), F.lit(None).cast("array<int>").alias("axes"), "vector", "ids",
    )


class Cell:
    """One block of the vectors in a cell, ready to be searched."""

    def __init__(self, table: int, filed: pd.DataFrame):
        self.table, self.ids = table, filed["ids"].to_numpy()
        self.axes, self.vectors = np.stack(filed["axes"].to_numpy()), stacked(filed["vector"])
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))

    def search(self, asked: pd.DataFrame, k: int, reach: float) -> pd.DataFrame:
        """The best ``k`` of the vectors within reach of each query."""
        found = {"query_id": [], "vec_id": [], "score": []}
        x = stacked(asked["vector"])
        norms = np.sqrt((x * x).sum(axis=1))
        away = [detours(units(x), self.table, number) for number in range(HASHES)]
        for row, ids in enumerate(asked["ids"]):
            near = np.flatnonzero(sum(d[row][self.axes[:, number]] for number, d in enumerate(away)) <= reach)
            scores = (self.vectors[near] * x[row]).sum(axis=1) / (self.norms[near] * norms[row])
            # One more than k, as the query itself may be among them; ties stay together.
            best = np.flatnonzero(scores >= np.partition(scores, -k - 1)[-k - 1]) if len(near) > k else range(len(near))
            pairs = sorted((-scores[i], vec_id) for i in best for vec_id in self.ids[near[i]] if vec_id != ids[0])[:k]
            found["query_id"] += [ids[0]] * len(pairs)
            found["vec_id"] += [vec_id for _, vec_id in pairs]
            found["score"] += [-score for score, _ in pairs]
        return pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def _search(filed: DataFrame, asking: DataFrame, k: int, reach: float) -> DataFrame:
    """The best ``k`` vectors that each query finds in each cell it looks into."""

    def search(frames):
        held, waiting, cell = None, [], None
        for frame in frames:
            for key, part in frame.groupby(CELL):
                if key != held:
                    held, waiting, cell = key, [], None
                asks = part["asks"].to_numpy(dtype=bool)
                if not asks.all():
                    waiting.append(part[~asks])
                if asks.any() and waiting:
                    cell, waiting = Cell(key[1] // (4 * key[0]), pd.concat(waiting)), []
                if asks.any() and cell:
                    yield cell.search(part[asks], k, reach)

    # A cell's vectors come before its queries.
    return filed.unionByName(asking).repartition(*CELL).sortWithinPartitions(*CELL, "asks").mapInPandas(
        search, "query_id long, vec_id long, score double")


def measured_reach(distinct: DataFrame, queries: DataFrame, k: int) -> float:
    """The reach within which a sample of ``queries`` finds ``SHARE_FOUND`` of its true neighbours."""
    sample = queries.orderBy(F.xxhash64("ids"), "ids").limit(SAMPLE).toPandas()["vector"]
    by_size = {size: (part.index.to_numpy(), units(stacked(part))) for size, part in sample.groupby(sample.map(len))}

    def closest(frames):
        best = pd.DataFrame({"query": [], "score": [], "vector": []}, dtype=object)
        for frame in frames:
            for size, part in frame["vector"].groupby(frame["vector"].map(len)):
                if size in by_size:
                    index, x = by_size[size]
                    scores = x @ units(stacked(part)).T
                    scores[scores > 1 - 1e-12] = -2  # the query itself and its copies are always found
                    top = np.argsort(-scores, axis=1)[:, :k]
                    best = pd.concat([best, pd.DataFrame({
                        "query": np.repeat(index, top.shape[1]), "vector": part.to_numpy()[top.ravel()],
                        "score": np.take_along_axis(scores, top, axis=1).ravel(),
                    })]).sort_values("score").groupby("query").tail(k)
        yield best[best["score"] > -2].astype({"query": "int64", "score": "float64"})

    kind = distinct.schema["vector"].dataType.simpleString()
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vector"))
    pairs = distinct.select("vector").mapInPandas(closest, f"query long, score double, vector {kind}").withColumn(
        "place", place).where(F.col("place") <= k).toPandas()
    needed = []
    for _, part in pairs.groupby(pairs["vector"].map(len)):
        x, y = units(stacked(sample[part["query"]])), units(stacked(part["vector"]))
        rows = np.arange(len(part))
        needed.append(np.min([
            sum(detours(x, table, number)[rows, axis] for number, axis in enumerate(nearest_axes(y, table).T))
            for table in range(TABLES)
        ], axis=0))
    return float(np.quantile(np.concatenate(needed), SHARE_FOUND, method="higher")) if needed else 0.0


def nearest(vectors: DataFrame, is_query, k: int) -> DataFrame:
    """The ``k`` nearest neighbours found for every row of ``vectors`` (id, vector) that ``is_query`` selects.

    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller
    id, and a query is never its own neighbour.
    """
    spark = vectors.sparkSession
    kind = vectors.schema["vector"].dataType.simpleString()
    vector = F.col("vector").cast(kind if kind == "array<float>" else "array<double>")
    usable = _usable(vectors.select("id", vector.alias("vector"))).distinct()
    copies = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    path = new_work_dir(spark, "distinct-vectors")
    usable.withColumn("copy", copies).where(F.col("copy") <= k + 1).groupBy("vector").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    ).write.parquet(path)
    distinct = spark.read.parquet(path)
    blocks = max(1, -(-distinct.count() // ROWS_PER_BLOCK))
    queries = usable.where(is_query).select("vector", F.array("id").alias("ids"))
    filed = _filed(distinct, blocks)

    def ranked(found: DataFrame) -> DataFrame:
        best = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
        place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        return best.select("query_id", place.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)

    path = new_work_dir(spark, "neighbours")
    reach = measured_reach(distinct, queries, k)
    ranked(_search(filed, _asking(queries, blocks, TABLES, reach), k, reach)).write.parquet(path)
    found = spark.read.parquet(path)
    served = found.where(F.col("rank") == k).select(F.array("query_id").alias("ids"))
    short = queries.join(served, "ids", "left_anti").select("vector", "ids")
    if short.isEmpty():
        return found
    everywhere = _asking(short, blocks, 1, float("inf"))
    return ranked(found.drop("rank").unionByName(_search(filed, everywhere, k, float("inf"))))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth embedding among all others."""
    table = read_corpus_table(spark, data_dir, "embeddings")
    vectors = table.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest(vectors, F.col("id") % 50 == 0, 5)
