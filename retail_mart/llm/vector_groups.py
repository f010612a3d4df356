"""Near-duplicate vectors by an exact metric range join."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_mart.llm.common import cut, direction, mixed, packed_rows, table, unit_rows, unpacked_rows, usual_length
from retail_mart.llm.components import connected_components

MIN_COSINE = 0.95
#: Own vectors of a cell that are compared in one group, with up to four times as many others.
CELL_ROWS = 8192
MAX_PIVOTS = 1024
#: Vectors that the pivots are chosen from, at most. Every vector is compared, whatever they are.
SAMPLE_ROWS = 8192
#: What moving a vector and starting a group cost, in comparisons of two vectors; only used to choose how many pivots pay off.
MOVE_COST, GROUP_COST = 4e3, 1e6
#: Added to every distance bound, so that rounding never drops a link.
SLACK = 1e-6
#: A vector's role in a comparison: at home, met by those at home in its own cell, or sent from another cell.
HOME, MATE, GUEST = 0, 1, 2


def distances(rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Euclidean distances between unit vectors."""
    return np.sqrt(np.maximum(0, 2 - 2 * rows @ pivots.T))


def spread_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Up to `count` rows of the sample, each the farthest from those before it, so that every cluster soon has one."""
    chosen, far = [0], distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(far.argmax()))
        far = np.minimum(far, distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


def pivots_that_pay(sample: np.ndarray, pivots: np.ndarray, total: int, radius: float, cell_rows: int) -> int:
    """How many of the pivots make comparing `total` vectors like the sample's cheapest.

    Many cells save comparisons where vectors form clusters; without clusters every vector
    goes to about half of the cells, so that few large ones are better.
    """
    far, costs = distances(sample, pivots), {}
    for count in {min(4 ** i, len(pivots)) for i in range(7)}:
        near = far[:, :count]
        cell = near.argmin(axis=1)
        reach = np.full(count, -np.inf)
        np.maximum.at(reach, cell, near[np.arange(len(near)), cell])
        scale = total / len(sample)
        own = np.bincount(cell, minlength=count) * scale
        met = own + visits(near, cell, reach, radius).sum(axis=0) * scale
        home_blocks, met_blocks = block_counts(own, met, cell_rows)
        moved = own * met_blocks + met * home_blocks
        costs[count] = (own * met + MOVE_COST * moved + GROUP_COST * home_blocks * met_blocks).sum()
    return min(costs, key=lambda count: (costs[count], count))


def block_counts(own: np.ndarray, met: np.ndarray, cell_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks of each cell's own vectors, and of all that they are compared with."""
    return tuple(np.maximum(1, np.ceil(rows / size)).astype(np.int64) for rows, size in ((own, cell_rows), (met, 4 * cell_rows)))


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that connect the same numbers: each to the smallest that it reaches."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        least = np.minimum(label[x], label[y])
        new = label.copy()
        for side in (label[x], label[y], x, y):
            np.minimum.at(new, side, least)
        new = new[new]
        if (new == label).all():
            break
        label = new
    moved = label != np.arange(len(nodes))
    return nodes[moved], nodes[label[moved]]


def visits(far: np.ndarray, own: np.ndarray, reach: np.ndarray, radius: float) -> np.ndarray:
    """Flags of the cells that each vector is sent to besides its own: those that may hold a neighbour.

    `far` has its distances to the pivots and `reach` each cell's farthest member. By the
    triangle inequality, a neighbour's pivot is at most two radii farther than the own
    one, and at most one radius beyond the neighbour's cell. Of two cells only one sends
    vectors to the other, by turns, so that no pair meets twice.
    """
    step = np.arange(far.shape[1])[None, :] - own[:, None]
    sends = (step != 0) & ((step > 0) == (step % 2 == 1))
    return sends & (far <= reach + radius) & (far <= far.min(axis=1, keepdims=True) + 2 * radius)


def cell_links(cell: pa.Table, min_cosine: float) -> pa.Table:
    """Compare a block of a cell's own vectors with a block of all that may lie near them.

    Rows out: (node, other, n): n counts the copies linked to `node` (other null), or
    `other` is a link that keeps components connected (n null). Guests from other cells
    get their counts here too; the cell's own vectors get theirs where they are at home.
    """
    role = cell["role"].to_numpy()
    ids, copies, units = cell["node"].to_numpy(), cell["copies"].to_numpy().astype(float), unpacked_rows(cell["unit"])
    left, right = np.flatnonzero(role == HOME), np.flatnonzero(role != HOME)
    rough_left, rough_right = units[left].astype(np.float32), units[right].astype(np.float32).T
    nodes, others, counts = [], [], np.zeros(len(ids))
    for start in range(0, len(left), 512):
        near = rough_left[start:start + 512] @ rough_right >= min_cosine - 1e-4
        rows, columns = np.flatnonzero(near.any(axis=1)), np.flatnonzero(near.any(axis=0))
        here, there = left[start + rows], right[columns]
        linked = (units[here] @ units[there].T >= min_cosine) & (ids[here][:, None] != ids[there][None, :])
        counts[here] += linked @ copies[there]
        counts[there] += np.where(role[there] == GUEST, copies[here] @ linked, 0)
        i, j = np.nonzero(linked)
        a, b = forest(ids[here][i], ids[there][j])
        nodes.append(a)
        others.append(b)
    counted = np.flatnonzero(counts)
    node, other = np.concatenate([ids[counted], *nodes]), np.concatenate([np.zeros(len(counted), np.int64), *others])
    is_count = np.arange(len(node)) < len(counted)
    n = np.r_[counts[counted].astype(np.int64), np.zeros(len(node) - len(counted), np.int64)]
    return pa.table({"node": node, "other": pa.array(other, mask=is_count), "n": pa.array(n, mask=~is_count)})


def near_vector_groups(vectors: DataFrame, min_cosine: float = MIN_COSINE, cell_rows: int = CELL_ROWS, pivot_count: int | None = None) -> DataFrame:
    """Link all vectors with a cosine of at least `min_cosine` and label what they connect.

    Rows out, one for each vector: (vec_id, n_links, component_id, kept). Null and zero
    vectors, those with null or non-finite components and those that are longer or shorter
    than most link with nothing. Identical
    vectors are merged and counted, so a large group of copies costs one row. A repeated row
    counts as a link of its copies.

    Unit vectors with that cosine lie within a radius. Each vector belongs to its nearest
    pivot's cell and also goes to those cells where `visits` expects neighbours. Each cell
    is compared on its own, in blocks if it or what is sent to it is large; how often a
    vector is copied depends on the cells that it goes to, not on the size of the table.
    Without a `pivot_count`, a sample tells how many pivots pay off; it changes no result.
    """
    vector = direction("embedding", usual_length(vectors, "embedding"))
    keyed = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector"))
    classes = cut(keyed.where("vector is not null").groupBy("vector")
                  .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")))
    total = classes.count()
    if not total:
        return keyed.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    radius = float(np.sqrt(2 - 2 * min_cosine)) + SLACK
    sample = unit_rows(classes.orderBy(F.xxhash64("node")).limit(SAMPLE_ROWS).select("vector").toArrow()["vector"].combine_chunks())
    pivots = spread_pivots(sample, pivot_count or MAX_PIVOTS)
    if pivot_count is None:
        pivots = pivots[:pivots_that_pay(sample, pivots, total, radius, cell_rows)]

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = unit_rows(batch["vector"])
            far = distances(units, pivots)
            yield pa.record_batch({"node": batch["node"], "copies": batch["copies"], "unit": packed_rows(units),
                                   "cell": pa.array(far.argmin(axis=1)), "reach": pa.array(far.min(axis=1))})

    settled = cut(classes.mapInArrow(settle, "node long, copies long, unit binary, cell long, reach double"))
    reach, own = np.full(len(pivots), -np.inf), np.zeros(len(pivots), np.int64)
    for cell, farthest, size in settled.groupBy("cell").agg(F.max("reach"), F.count("*")).collect():  # one row for each pivot
        reach[cell], own[cell] = farthest, size

    def count_guests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        guests = np.zeros(len(pivots), np.int64)
        for batch in batches:
            guests += visits(distances(unpacked_rows(batch["unit"]), pivots), batch["cell"].to_numpy(), reach, radius).sum(axis=0)
        yield pa.record_batch({"cell": np.flatnonzero(guests), "guests": guests[guests > 0]})

    met = own.copy()
    for cell, guests in settled.select("unit", "cell").mapInArrow(count_guests, "cell long, guests long").groupBy("cell").agg(F.sum("guests")).collect():
        met[cell] += guests
    home_blocks, met_blocks = block_counts(own, met, cell_rows)

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, cells = batch["node"].to_numpy(), batch["cell"].to_numpy()
            every = np.arange(len(nodes))
            guest, to = np.nonzero(visits(distances(unpacked_rows(batch["unit"]), pivots), cells, reach, radius))
            for rows, cell, role in ((every, cells, HOME), (every, cells, MATE), (guest, to, GUEST)):
                blocks, others = (home_blocks, met_blocks) if role == HOME else (met_blocks, home_blocks)
                times = others[cell]  # once for each block of the other side
                rows, cell = np.repeat(rows, times), np.repeat(cell, times)
                other = np.arange(len(rows)) - np.repeat(np.cumsum(times) - times, times)
                block = mixed(nodes[rows]) % blocks[cell]
                home, met = (block, other) if role == HOME else (other, block)
                for start in range(0, len(rows), 4096):
                    part = slice(start, start + 4096)
                    taken = batch.select(["node", "copies", "unit"]).take(pa.array(rows[part]))
                    yield pa.record_batch([*taken.columns, *map(pa.array, (cell[part], home[part], met[part], np.full(len(taken), role)))],
                                          ["node", "copies", "unit", "cell", "home_block", "met_block", "role"])

    dealt = settled.mapInArrow(spread, "node long, copies long, unit binary, cell long, home_block long, met_block long, role long")
    found = cut(dealt.groupBy("cell", "home_block", "met_block")
                .applyInArrow(lambda t: cell_links(t, min_cosine), "node long, other long, n long"))
    groups = connected_components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    counts = found.where("n is not null").groupBy("node").agg(F.sum("n").alias("n"))
    named = (classes.join(counts, "node", "left").join(groups, "node", "left")
             .select("vector", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "node").alias("c")))
    component = F.coalesce("c", "vec_id")
    return keyed.join(named, "vector", "left").select(
        "vec_id", F.coalesce("n", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))


def vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every vector."""
    return near_vector_groups(table(spark, folder, "embeddings"))
