"""Nearest neighbours by largest inner product, searched in learned partitions.

A sample of the vectors is linked to a graph of neighbours, and the graph is
cut into equal parts that keep neighbours together.  A small classifier learns
in which parts a vector's neighbours lie.  It puts every vector of the table
in a partition and sends every query to the most probable ones, where all
vectors are compared exactly.  How many partitions a query needs is measured
on the sample.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyfall.llm.storage import staged
from keyfall.llm.vectors import usable, vector_length

# Vectors that the partitions are learned from, at most, and neighbours that each is linked to.
SAMPLE_ROWS = 8192
LINKS = 10
# Vectors in a partition, about; the sample bounds how many partitions can be told apart.
PARTITION_ROWS = 4096
FEWEST_PARTITIONS, MOST_PARTITIONS = 4, 256
# Share of the sample's neighbours that the chosen number of partitions must hold.
RECALL = 0.95
# One in so many sampled vectors only measures and is not learned from.
MEASURING = 8
# Vectors and queries that a task compares, and queries that it compares at once.
CELL_ROWS, CELL_QUERIES, QUERIES_AT_ONCE = 8192, 8192, 256


def closest(queries: np.ndarray, rows: np.ndarray, k: int) -> np.ndarray:
    """Numbers of the ``k`` rows (all, if fewer) with the largest inner product for each query, in no order."""
    found = [np.empty((0, min(k, len(rows))), int)]
    for start in range(0, len(queries), 1024):
        scores = queries[start:start + 1024] @ rows.T
        found.append(np.argpartition(-scores, k, axis=1)[:, :k] if k < len(rows)
                     else np.tile(np.arange(len(rows)), (len(scores), 1)))
    return np.concatenate(found)


def halved(nodes: np.ndarray, links: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Cut part of a graph into two equal halves with few links between them.

    Repeated averaging over the links brings linked nodes to similar values;
    the half with the smaller values is one part.
    """
    place = np.full(len(links), -1)
    place[nodes] = np.arange(len(nodes))
    a, b = np.repeat(np.arange(len(nodes)), links.shape[1]), place[links[nodes]].ravel()
    a, b, own = a[b >= 0], b[b >= 0], np.arange(len(nodes))
    a, b = np.concatenate([a, b, own]), np.concatenate([b, a, own])
    degree = np.bincount(a, minlength=len(nodes))
    value = np.random.default_rng(len(nodes)).standard_normal(len(nodes))
    for _ in range(steps if len(nodes) > 2 else 0):
        value = np.bincount(a, (value - (value * degree).sum() / degree.sum())[b], len(nodes)) / degree
        value /= np.abs(value).max() or 1
    order = nodes[np.argsort(value, kind="stable")]
    return order[:len(nodes) // 2], order[len(nodes) // 2:]


@dataclass
class Router:
    """A linear classifier of vectors by partition, and the number of partitions that a query is sent to."""

    weights: np.ndarray
    scale: float
    probes: int = 1

    def chances(self, vectors: np.ndarray) -> np.ndarray:
        """Chances in an order-keeping form; the largest is the most probable partition."""
        return vectors @ self.weights[:-1] * self.scale + self.weights[-1]


def _trained(vectors: np.ndarray, shares: np.ndarray, steps: int = 300, rate: float = 0.05) -> Router:
    """Fit the classifier to the share of each vector's neighbours in each partition."""
    scale = 1 / (vectors.std() or 1)
    inputs = np.column_stack([vectors * scale, np.ones(len(vectors))])
    weights, moment, square = np.zeros((inputs.shape[1], shares.shape[1])), 0.0, 0.0
    for step in range(1, steps + 1):
        scores = inputs @ weights
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        gradient = inputs.T @ (chance - shares) / len(inputs) + 1e-4 * weights
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
        weights -= rate * moment / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return Router(weights, scale)


def learn(sample: np.ndarray, partitions: int, k: int) -> Router:
    """Learn partitions from a sample and measure how many of them hold a query's ``k`` neighbours."""
    sample = np.unique(sample, axis=0)
    measuring = np.arange(len(sample)) % MEASURING == MEASURING - 1
    known = sample[~measuring]
    partitions = min(partitions, len(known))
    if partitions < 2:
        return Router(np.zeros((sample.shape[1] + 1, 1)), 1.0)
    links = closest(known, known, LINKS + 1)
    parts = [np.arange(len(known))]
    while len(parts) < partitions:
        parts.sort(key=len)
        parts += halved(parts.pop(), links)
    part = np.empty(len(known), int)
    for number, nodes in enumerate(parts):
        part[nodes] = number
    shares = np.zeros((len(known), partitions))
    np.add.at(shares, (np.arange(len(known))[:, None], part[links]), 1 / links.shape[1])
    router = _trained(known, shares)
    queries = sample[measuring]
    own = router.chances(known).argmax(axis=1)
    order = np.argsort(-router.chances(queries), axis=1, kind="stable")
    place = np.argsort(order, axis=1)
    needed = np.take_along_axis(place, own[closest(queries, known, k)], axis=1)
    found = np.bincount(needed.ravel(), minlength=partitions).cumsum() / max(needed.size, 1)
    router.probes = int(np.searchsorted(found, RECALL)) + 1 if needed.size else partitions
    return router


def fit(vectors: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding") -> Router:
    """Learn partitions from the ``SAMPLE_ROWS`` vectors with the smallest hashes of their ids."""
    length = vector_length(vectors, id_col, vector_col)
    present = vectors.where(F.col(vector_col).isNotNull())
    sample = present.orderBy(F.xxhash64(id_col), vector_col).limit(SAMPLE_ROWS).select(vector_col).toArrow()
    _, values = usable(sample.column(0).combine_chunks(), length)
    wanted = FEWEST_PARTITIONS
    count = present.count()
    while wanted < MOST_PARTITIONS and wanted * PARTITION_ROWS < count:
        wanted *= 2
    return learn(values[values.any(axis=1)], wanted, k)


def _routed(vectors: DataFrame, router: Router, length: int, targets) -> DataFrame:
    """``part``, ``id`` and ``vector`` of every usable vector that isn't zero, once for each of its partitions."""

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, values = usable(batch.column(1), length)
            rows, values = rows[values.any(axis=1)], values[values.any(axis=1)]
            at, part = targets(router.chances(values))
            for start in range(0, len(at), CELL_ROWS):
                taken = pa.array(rows[at[start:start + CELL_ROWS]])
                yield pa.RecordBatch.from_arrays([pa.array(part[start:start + CELL_ROWS].astype(np.int32)),
                                                  *(column.take(taken) for column in batch.columns)],
                                                 ["part", "id", "vector"])

    kinds = vectors.schema
    return vectors.mapInArrow(routed, f"part int, id {kinds[0].dataType.simpleString()}, "
                                      f"vector {kinds[1].dataType.simpleString()}")


def best_rows(queries: np.ndarray, rows: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Query number, row number and inner product of each query's ``k`` nearest rows; ties go to the earlier row.

    ``own`` marks the pairs that don't count.  A fast product finds who can be
    among the nearest.  Their products are then summed in one order for all,
    so that equal vectors have equal scores.
    """
    rough = queries @ rows.T
    rough[own] = -np.inf
    least = np.partition(rough, -k, axis=1)[:, -k] if k < len(rows) else np.full(len(queries), -np.inf)
    slack = 1e-9 * np.abs(queries).max() * np.abs(rows).max() * queries.shape[1]
    query, row = np.nonzero((rough >= least[:, None] - slack) & (rough > -np.inf))
    score = np.concatenate([np.empty(0), *((queries[query[at:at + 65536]] * rows[row[at:at + 65536]]).sum(axis=1)
                                           for at in range(0, len(query), 65536))])
    order = np.lexsort((row, -score, query))
    query, row, score = query[order], row[order], score[order]
    near = np.arange(len(query)) - np.searchsorted(query, query) < k
    return query[near], row[near], score[near]


def first_copies(numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Places of the rows that no earlier row equals in number and values."""
    if len(np.unique(numbers)) == len(numbers):
        return np.arange(len(numbers))
    return np.sort(np.unique(np.column_stack([numbers, values]), axis=0, return_index=True)[1])


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", router: Router | None = None) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Returns ``query_id``, ``rank`` (from 1), the id column and ``score``; ties
    go to the smaller id.  A row is never its own neighbour, nor is another row
    with its id.  Queries with fewer than ``k`` other rows get them all.  Null
    and zero vectors, those with null or non-finite components and those of
    another length than the first take no part; neither do rows without an id.
    Equal rows count once.

    A partition of any size is compared in cells of bounded size, vectors
    against queries, so neither copies of one vector nor a popular partition
    end up in one task.
    """
    router = router or fit(vectors, k, id_col, vector_col)
    length = vector_length(vectors, id_col, vector_col)
    partitions = router.weights.shape[1]
    vectors, queries = (df.where(F.col(id_col).isNotNull()).select(id_col, vector_col) for df in (vectors, queries))

    def home(chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(chances)), chances.argmax(axis=1)

    rows = staged(_routed(vectors, router, length, home), "placed_vectors")
    sizes = np.zeros(partitions, np.int64)
    for found in rows.groupBy("part").count().collect():
        sizes[found["part"]] = found["count"]

    def probable(chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The most probable partitions: as many as measured, and more while they hold too few rows."""
        order = np.argsort(-chances, axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        query, place = np.nonzero((np.arange(partitions) < router.probes) | (before <= k))
        return query, order[query, place]

    asked = staged(_routed(queries, router, length, probable), "routed_queries")
    chunks = asked.groupBy("part").count().select("part", F.ceil(F.col("count") / CELL_QUERIES).alias("query_chunks"))
    cells = vectors.sparkSession.createDataFrame(
        [(part, -(-int(size) // CELL_ROWS)) for part, size in enumerate(sizes) if size], "part int, row_chunks bigint")
    cells = F.broadcast(cells.join(chunks, "part"))

    def dealt(df: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in its own chunk, once for each chunk of the other side."""
        return df.join(cells, "part").select(
            "part", F.pmod(F.xxhash64("id"), f"{own}_chunks").alias(own),
            F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(f"{other}_chunks") - 1)).alias(other), "id", "vector")

    def compared(_, rows: pa.Table, asked: pa.Table) -> pa.Table:
        rows, asked = (table.sort_by("id").combine_chunks() for table in (rows, asked))
        ids = pa.concat_arrays([table["id"].combine_chunks() for table in (rows, asked)]).dictionary_encode()
        number = ids.indices.to_numpy()
        sides = []
        for table, numbers in ((rows, number[:len(rows)]), (asked, number[len(rows):])):
            _, values = usable(table["vector"].combine_chunks(), length)
            first = first_copies(numbers, values)
            sides.append((table["id"].take(pa.array(first)), numbers[first], values[first]))
        (row_ids, row_numbers, row_values), (query_ids, query_numbers, query_values) = sides
        found = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for at in range(0, len(query_values) if len(row_values) else 0, QUERIES_AT_ONCE):
            tile = slice(at, at + QUERIES_AT_ONCE)
            query, row, score = best_rows(query_values[tile], row_values, query_numbers[tile, None] == row_numbers, k)
            found.append((query + at, row, score))
        query, row, score = (np.concatenate(column) for column in zip(*found))
        return pa.table({"query_id": query_ids.take(pa.array(query)), id_col: row_ids.take(pa.array(row)),
                         "score": pa.array(score)})

    cell = ["part", "row", "query"]
    query_kind, row_kind = (df.schema[id_col].dataType.simpleString() for df in (queries, vectors))
    found = dealt(rows, "row", "query").groupBy(*cell).cogroup(dealt(asked, "query", "row").groupBy(*cell)).applyInArrow(
        compared, f"query_id {query_kind}, `{id_col}` {row_kind}, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), id_col)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", id_col, "score")
