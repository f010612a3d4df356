"""Approximate nearest neighbours by cosine through an inverted multi-index."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from retail_mart.llm.common import cut, direction, mixed, packed_rows, table, unit_rows, unpacked_rows, usual_length

NEIGHBOURS = 5
#: Centroids for each half of a vector; the index has their square as cells.
CENTROIDS = 64
#: Vectors that the centroids are fitted on, at most. Every vector is indexed.
FIT_ROWS = 8192
#: Share of the true neighbours that lie in the visited cells, measured on some of those vectors.
RECALL = 0.985
RECALL_QUERIES = 512
#: Entries and queries that are compared in one group, at most.
ENTRY_BLOCK = 16_384
QUERY_BLOCK = 2_048


def nearest_centroids(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distance of each row to each centroid, less the row's own square."""
    return (centroids * centroids).sum(axis=1) - 2 * rows @ centroids.T


def fit_centroids(rows: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """k-means centroids of `rows`; starts from rows spread over the sample."""
    centroids = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)].copy()
    for _ in range(rounds):
        near = nearest_centroids(rows, centroids).argmin(axis=1)
        sizes = np.bincount(near, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, near, rows)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def visited_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Flags of the cells that a query visits: centroid pairs by summed distance, until they hold `wanted` vectors.

    `first` and `second` are the query's distances to the centroids of each half, and
    `sizes` the vectors of each pair. A heap holds the frontier of the sorted distances.
    """
    order1, order2 = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    a, b = first[order1].tolist(), second[order2].tolist()
    count = sizes[order1][:, order2].tolist()
    seen, total = np.zeros(sizes.shape, bool), 0
    heap = [(a[0] + b[0], 0, 0)]
    while heap and total < wanted:
        _, i, j = heapq.heappop(heap)
        seen[i, j] = True
        total += count[i][j]
        if j + 1 < len(b):
            heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
    flags = np.zeros(sizes.shape, bool)
    flags[np.ix_(order1, order2)] = seen
    return flags.ravel()


def share_to_visit(rows: np.ndarray, sums: np.ndarray, cells: np.ndarray, count: int, recall: float) -> float:
    """The share of all vectors that queries must visit to meet `recall` of their `count` nearest ones.

    It is measured by brute force on a sample: `rows` with their `cells`, of which the first
    ones are queries, and `sums`, the queries' summed distances to the centroid pairs. In the
    whole table neighbours are nearer than in the sample, so they need no larger share.
    """
    if len(rows) <= count + 1:
        return 1.0
    scores = rows[:len(sums)] @ rows.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argpartition(-scores, count, axis=1)[:, :count]
    order = np.argsort(sums, axis=1, kind="stable")
    visited = np.cumsum(np.bincount(cells, minlength=sums.shape[1])[order], axis=1)
    place = np.argsort(order, axis=1)
    needed = np.take_along_axis(visited, np.take_along_axis(place, cells[near], axis=1), axis=1)
    return float(np.quantile(needed, recall, method="higher")) / len(rows)


class CellBlocks:
    """Runs of neighbouring cells that hold about ENTRY_BLOCK entries; a larger cell has several blocks of its own."""

    def __init__(self, sizes: np.ndarray, block_rows: int) -> None:
        self.first, self.parts = np.zeros(len(sizes), np.int64), np.maximum(1, -(-sizes // block_rows))
        low, high, held = [], [], block_rows
        for cell in np.flatnonzero(sizes):
            if held + sizes[cell] > block_rows:
                self.first[cell] = len(low)
                low += [cell] * self.parts[cell]
                high += [cell] * self.parts[cell]
                held = sizes[cell]
            else:
                self.first[cell] = len(low) - 1
                high[-1] = cell
                held += sizes[cell]
        self.low, self.high, self.filled = np.array(low, np.int64), np.array(high, np.int64), sizes > 0

    def of_entries(self, cells: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The block of each entry."""
        return self.first[cells] + mixed(ids) % self.parts[cells]

    def of_queries(self, visited: np.ndarray) -> np.ndarray:
        """Flags of the blocks that hold entries of the cells that each query visits."""
        before = np.pad(np.cumsum(visited & self.filled, axis=1), ((0, 0), (1, 0)))
        return before[:, self.high + 1] > before[:, self.low]


def cell_flags(column: pa.ChunkedArray | pa.Array, cells: int) -> np.ndarray:
    """The visited cells of each query, from their packed bits."""
    packed = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)
    return np.unpackbits(packed, axis=1, count=cells).astype(bool)


def best_in_block(queries: pa.Table, entries: pa.Table, cells: int, count: int) -> pa.Table:
    """Each query's `count` nearest entries of one block; only cells that a query visits are compared with it."""
    entries = entries.sort_by("cell")
    ids, rows = entries["vec_id"].to_numpy(), unpacked_rows(entries["unit"]) if len(entries) else np.zeros((0, 1))
    present, starts = np.unique(entries["cell"].to_numpy(), return_index=True)
    ends = np.append(starts[1:], len(ids))
    out: list[tuple[np.ndarray, ...]] = []
    for start in range(0, len(queries) if len(ids) else 0, 256):
        part = queries.slice(start, 256)
        own, vectors, visited = part["query_id"].to_numpy(), unpacked_rows(part["unit"]), cell_flags(part["visited"], cells)
        scores = np.full((len(part), len(ids)), -np.inf)
        for cell, low, high in zip(present, starts, ends):
            visitors = np.flatnonzero(visited[:, cell])
            scores[visitors, low:high] = vectors[visitors] @ rows[low:high].T
        scores[own[:, None] == ids[None, :]] = -np.inf
        for q, row in enumerate(scores):
            least = np.partition(row, -count)[-count] if len(row) > count else -np.inf
            near = np.flatnonzero((row >= least - 1e-12) & (row > -np.inf))
            exact = (rows[near] * vectors[q]).sum(axis=1)
            best = np.lexsort((ids[near], -exact))[:count]
            out.append((np.full(len(best), own[q]), ids[near][best], exact[best]))
    columns = [np.concatenate(c) if out else np.array([], kind) for c, kind in zip(zip(*out) if out else [()] * 3, (np.int64, np.int64, float))]
    return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS, centroids: int = CENTROIDS,
                       visit_share: float | None = None) -> DataFrame:
    """The `count` vectors with the largest cosine to each query vector, as far as the index finds them.

    Rows out: (query_id, rank from 1, vec_id, score), ties to the smaller vec_id. Null and
    zero vectors, those with null or non-finite components and those that are longer or
    shorter than most take no part, neither does a query in its own answer. Each half of a
    vector is quantised on its own; a query visits pairs of centroids by summed distance,
    until they hold `visit_share` of all vectors, and is compared exactly with what lies
    there. Without a given share, it is the one that a sample needs for RECALL: over half
    for vectors without any grouping, little for clustered ones. Of identical vectors only
    the count + 1 smallest ids can be in an answer, so the index leaves the others out.
    Queries go to the blocks of the cells that they visit, and a block is copied only if
    more than QUERY_BLOCK queries come to it.
    """
    embedding = direction("embedding", usual_length(vectors, "embedding"))
    valid = cut(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), embedding.alias("embedding"))
                .where("vec_id is not null and embedding is not null"))
    same = Window.partitionBy("embedding").orderBy("vec_id")
    entries = valid.withColumn("copy", F.dense_rank().over(same)).where(F.col("copy") <= count + 1).drop("copy").distinct()
    sample = valid.orderBy(F.xxhash64("vec_id"), "vec_id").limit(FIT_ROWS).select("embedding").toArrow()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample.num_rows:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = unit_rows(sample["embedding"].combine_chunks())
    rows = rows[np.sort(np.unique(rows, axis=0, return_index=True)[1])]  # the index has few copies of a vector, however often it is given
    half = rows.shape[1] // 2
    books = fit_centroids(rows[:, :half], centroids), fit_centroids(rows[:, half:], centroids)
    shape = len(books[0]), len(books[1])

    def halves(units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return nearest_centroids(units[:, :half], books[0]), nearest_centroids(units[:, half:], books[1])

    if visit_share is None:
        first, second = halves(rows)
        sums = first[:RECALL_QUERIES, :, None] + second[:RECALL_QUERIES, None, :]
        cells = first.argmin(axis=1) * shape[1] + second.argmin(axis=1)
        visit_share = share_to_visit(rows, sums.reshape(len(sums), -1), cells, count, RECALL)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_rows(batch["embedding"])
            first, second = halves(units)
            cell = first.argmin(axis=1) * shape[1] + second.argmin(axis=1)
            yield pa.record_batch({"vec_id": batch["vec_id"], "cell": pa.array(cell.astype(np.int32)), "unit": packed_rows(units)})

    index = cut(entries.mapInArrow(place, "vec_id long, cell int, unit binary"))
    sizes = np.zeros(shape[0] * shape[1], np.int64)
    for cell, size in index.groupBy("cell").count().collect():  # one row for each cell
        sizes[cell] = size
    total = int(sizes.sum())
    wanted = max(visit_share * total, count + 1)  # the query itself may be among them

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_rows(batch["embedding"])
            visited = [np.packbits(visited_cells(a, b, sizes.reshape(shape), wanted)).tobytes() for a, b in zip(*halves(units))]
            yield pa.record_batch({"query_id": batch["vec_id"], "unit": packed_rows(units), "visited": pa.array(visited, pa.binary())})

    queries = cut(valid.where(is_query).distinct().mapInArrow(route, "query_id long, unit binary, visited binary"))
    blocks = CellBlocks(sizes, ENTRY_BLOCK)

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        visits = np.zeros(len(blocks.low), np.int64)
        for batch in batches:
            visits += blocks.of_queries(cell_flags(batch["visited"], len(sizes))).sum(axis=0)
        yield pa.record_batch({"block": np.flatnonzero(visits), "visits": visits[visits > 0]})

    parts = np.zeros(len(blocks.low), np.int64)  # groups of queries that come to each block
    for block, visits in queries.select("visited").mapInArrow(count_visits, "block long, visits long").groupBy("block").agg(F.sum("visits")).collect():
        parts[block] = -(-visits // QUERY_BLOCK)

    def send_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                row, block = np.nonzero(blocks.of_queries(cell_flags(some["visited"], len(sizes))))
                for at in range(0, len(row), 4096):
                    here, to = row[at:at + 4096], block[at:at + 4096]
                    sent = some.take(pa.array(here))
                    part = mixed(sent["query_id"].to_numpy()) % parts[to]
                    yield pa.record_batch([*sent.columns, pa.array(to), pa.array(part)], [*sent.schema.names, "block", "part"])

    def send_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block = blocks.of_entries(batch["cell"].to_numpy(), batch["vec_id"].to_numpy())
            for part in range(parts[block].max(initial=0)):
                rows = np.flatnonzero(parts[block] > part)
                sent = batch.take(pa.array(rows))
                yield pa.record_batch([*sent.columns, pa.array(block[rows]), pa.array(np.full(len(rows), part))], [*sent.schema.names, "block", "part"])

    left = queries.mapInArrow(send_queries, "query_id long, unit binary, visited binary, block long, part long").groupBy("block", "part")
    right = index.mapInArrow(send_entries, "vec_id long, cell int, unit binary, block long, part long").groupBy("block", "part")
    found = left.cogroup(right).applyInArrow(lambda q, e: best_in_block(q, e, len(sizes), count), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
