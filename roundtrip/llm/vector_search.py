"""Exact nearest vectors by inner product, as a Voronoi join.

Vectors belong to the cell of their nearest pivot. How far a cell's vectors
lie from its pivot bounds their scores for a group of queries, so data that
can't reach a group's best scores isn't sent there. The rest is scored in
blocks of queries against blocks of data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roundtrip.llm.tables import stored

# Sums of products below this are exact as 64-bit floats.
EXACT = float(1 << 53)
CELLS = "id long, vector array<long>, cell int, away double, turn long"


def best_products(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 512,
                  query_block: int = 2_048, data_block: int = 16_384) -> DataFrame:
    """``query_id``, ``rank``, ``vector_id``, ``score``: each query's ``k`` best vectors.

    Both tables have an integer ``id`` and a ``vector`` of integers. A vector
    with the query's own id is no candidate; ties go to the smaller id; with
    fewer candidates all are returned. Shorter vectors count as if filled with
    zeros. Rows with a null id, vector or component take no part. Queries must
    have distinct ids; repeated data rows are candidates each. Other columns
    are ignored, and empty tables give no rows.

    The number of cells grows with the root of the data, up to ``pivots``;
    what is broadcast has at most ``pivots`` squared rows.
    """
    usable = F.col("id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    data = vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<long>")).where(usable)
    asked = queries.select(F.col("id").cast("long"), F.col("vector").cast("array<long>")).where(usable)
    # A bounded sample, the same on every run.
    chosen = data.orderBy(F.xxhash64("id"), "id", "vector").limit(
        min(pivots, math.isqrt(data.count()) + 1)).collect()
    centres = _neighbours_together(_matrix([row.vector for row in chosen]) if chosen else np.zeros((1, 1)))
    data = stored(_in_cells(data, centres), "vectors")
    asked = stored(_in_cells(asked, centres), "queries")

    routes, visits = map(vectors.sparkSession.createDataFrame,
                         _plan(data, asked, centres, k, query_block, data_block))
    needed = (
        data.join(F.broadcast(routes), "cell").where("away >= within")
        .withColumn("slice", F.col("turn") % F.col("slices"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    placed = (
        asked.join(F.broadcast(visits), "cell")
        .withColumn("block", F.col("turn") % F.col("blocks"))
        .withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))))
    keys = ["group", "block", "shelf", "slice"]

    def solve(ours: pa.Table, theirs: pa.Table) -> pa.Table:
        found = _top(ours, theirs, k)
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(
            ("query_id", "vector_id", "score"), found)})

    left, right = (side.select("id", "vector", *(F.col(key).cast("long").alias(key) for key in keys)).groupBy(*keys)
                   for side in (placed, needed))
    partial = left.cogroup(right).applyInArrow(solve, "query_id long, vector_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vector_id")
    return partial.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vector_id", "score")


def _matrix(vectors: list) -> np.ndarray:
    """Rows of equal length, filled with zeros."""
    width = max(map(len, vectors), default=0)
    result = np.zeros((len(vectors), max(1, width)), np.int64)
    for row, vector in zip(result, vectors):
        row[:len(vector)] = vector
    return result


def _fit(matrix: np.ndarray, width: int) -> np.ndarray:
    return np.pad(matrix, ((0, 0), (0, width - matrix.shape[1])))


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return ((pivots ** 2).sum(axis=1) - 2 * vectors @ pivots.T).argmin(axis=1)


def _neighbours_together(centres: np.ndarray) -> np.ndarray:
    """Pivots in an order that keeps near ones together, as cells are bundled in it."""
    centres = centres.astype(float)
    leaders = centres[:math.isqrt(len(centres)) + 1]
    return centres[np.argsort(_nearest(centres, leaders), kind="stable")]


def _in_cells(vectors: DataFrame, centres: np.ndarray) -> DataFrame:
    """Each vector's nearest pivot, how far it is away, and a running number."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            own = _matrix(batch["vector"].to_pylist())
            width = max(own.shape[1], centres.shape[1])
            own, pivots = _fit(own, width).astype(float), _fit(centres, width)
            cell = _nearest(own, pivots)
            away = np.linalg.norm(own - pivots[cell], axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["vector"], pa.array(cell.astype(np.int32)), pa.array(away),
                 pa.array(np.arange(seen, seen + len(cell)))], names=["id", "vector", "cell", "away", "turn"])
            seen += len(cell)

    return vectors.mapInArrow(assign, CELLS)


def _summary(vectors: DataFrame, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """How many vectors each cell has, and how far the farthest is from its pivot."""
    counts, radii = np.zeros(cells, np.int64), np.zeros(cells)
    for row in vectors.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect():
        counts[row.cell], radii[row.cell] = row.n, row.radius
    return counts, radii


def _bundles(counts: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Bundles of neighbouring cells with up to ``most`` rows: each cell's bundle,
    and each bundle's number of parts, as a larger cell is divided."""
    numbers, parts, size = np.zeros(len(counts), np.int64), [], 0
    for cell in np.flatnonzero(counts):
        if not parts or size + counts[cell] > most:
            parts.append(math.ceil(counts[cell] / most))
            size = 0
        size += counts[cell]
        numbers[cell] = len(parts) - 1
    return numbers, np.array(parts, np.int64)


def _plan(data: DataFrame, asked: DataFrame, centres: np.ndarray, k: int, query_block: int,
          data_block: int) -> tuple[pa.Table, pa.Table]:
    """Which groups of queries each data cell is sent to, and which shelves of data each query cell visits.

    Works on a few numbers per cell. For a query q in a cell with pivot c and
    radius r, and a vector x at distance d from its pivot p, the product q.x
    differs from c.p by at most r|p| + |q|d. Vectors nearer to their pivot than
    ``within`` can't be among the group's best.
    """
    held, reach = _summary(data, len(centres))
    wanted, spread = _summary(asked, len(centres))
    shelf, slices = _bundles(held, data_block)
    group, blocks = _bundles(wanted, query_block)
    lengths = np.linalg.norm(centres, axis=1)
    within = np.full((len(blocks), len(centres)), np.inf)
    for cell in np.flatnonzero(wanted):
        longest = lengths[cell] + spread[cell]
        middle = centres @ centres[cell]
        slack = spread[cell] * lengths + 1e-6 * (1 + abs(middle))
        # The least score of the k-th best vector, a query's own left out.
        sure = np.where(held > 0, middle - slack - longest * reach, -np.inf)
        order = np.argsort(-sure)
        enough = np.searchsorted(held[order].cumsum(), k + 1)
        least = sure[order[enough]] if enough < len(order) else -np.inf
        limits = (least - middle - slack) / longest if longest else -np.inf
        within[group[cell]] = np.minimum(within[group[cell]], limits)

    to, cell = np.nonzero((held > 0) & (reach >= within))
    routes = pa.table({"cell": cell, "group": to, "within": within[to, cell], "blocks": blocks[to],
                       "shelf": shelf[cell], "slices": slices[shelf[cell]]})
    open_shelves = np.zeros((len(blocks), len(slices)), bool)
    open_shelves[to, shelf[cell]] = True
    asking = np.flatnonzero(wanted)
    at, visited = np.nonzero(open_shelves[group[asking]])
    own = group[asking[at]]
    return routes, pa.table({"cell": asking[at], "group": own, "blocks": blocks[own],
                             "shelf": visited, "slices": slices[visited]})


def _top(ours: pa.Table, theirs: pa.Table, k: int) -> tuple[list[int], list[int], list[int]]:
    """The ``k`` best of ``theirs`` for each of ``ours``."""
    asked, ids = ours["id"].to_numpy(), theirs["id"].to_numpy()
    found: tuple[list[int], list[int], list[int]] = ([], [], [])
    if not len(asked) or not len(ids):
        return found
    left, right = _matrix(ours["vector"].to_pylist()), _matrix(theirs["vector"].to_pylist())
    width = max(left.shape[1], right.shape[1])
    left, right = _fit(left, width), _fit(right, width)
    largest = [np.linalg.norm(side.astype(float), axis=1).max() for side in (left, right)]
    if largest[0] * largest[1] < EXACT:
        left, right = left.astype(float), right.astype(float)
    for at in range(0, len(asked), 256):
        scores = (left[at:at + 256] @ right.T).astype(np.int64)
        for query, row in zip(asked[at:at + 256], scores):
            others = np.flatnonzero(ids != query)
            if len(others) > k:
                own = row[others]
                others = others[own >= np.partition(own, len(own) - k)[len(own) - k]]
            best = others[np.lexsort((ids[others], -row[others]))][:k]
            for column, values in zip(found, ([query] * len(best), ids[best], row[best])):
                column.extend(int(value) for value in values)
    return found
