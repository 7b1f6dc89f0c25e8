"""Approximate nearest neighbours by cross-polytope hashing.

A table of the index rotates every vector with a fast pseudo-rotation (random
signs and a Hadamard transform, three times) and files it under the signed axis
that is nearest to it. A query looks into the buckets of the axes nearest to
itself, in every table, and what it finds there is ranked by the exact inner
product.

How many buckets a query must try depends on the data. It is measured: a
bounded sample of the queries is compared with all rows, and the smallest
number that finds the wanted share of their true neighbours is used for all.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Values of the vectors that a task holds at a time, as rows and as products with queries.
CELL_VALUES, BLOCK_VALUES = 8_000_000, 4_000_000
SAMPLE_QUERIES = 200


class Index(NamedTuple):
    """What tasks need to know: ``cells[table][bucket]`` are the tasks that share a bucket, none if it is empty."""

    signs: np.ndarray
    cells: list[list[list[int]]]
    probes: int


def rotated(vectors: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Unit vectors after one table's pseudo-rotation; ``signs`` has three rows of a power of two of signs."""
    size = signs.shape[1]
    x = np.zeros((len(vectors), size))
    x[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True, initial=1e-300)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    for s in signs:
        x = (x * s).reshape(-1, size)
        half = 1
        while half < size:
            pairs = x.reshape(len(x), -1, 2, half)
            x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), size)
            half *= 2
        x = x / np.sqrt(size)
    return x


def nearest_axis(turned: np.ndarray) -> np.ndarray:
    """Bucket of each rotated vector: twice its largest coordinate's number, plus 1 if that is negative."""
    axis = np.abs(turned).argmax(axis=1)
    return 2 * axis + (turned[np.arange(len(turned)), axis] < 0)


def probe_ranks(turned: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """For each rotated query the place (from 0) of every bucket in the order it tries them; empty buckets come last."""
    nearness = np.stack([turned, -turned], axis=2).reshape(len(turned), -1)
    order = np.argsort(np.where(filled, -nearness, np.inf), axis=1, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(order.shape[1])[None, :], axis=1)
    return ranks


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A column of lists of ``size`` numbers as a matrix of doubles."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def usable(vectors: DataFrame, id_column: str, column: str) -> DataFrame:
    """id and vector of the rows that take part: with an id, finite numbers only and not all of them zero."""
    v = F.col(column)
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    return vectors.select(F.col(id_column).cast("long").alias("id"), v.alias("vector")).where(F.col("id").isNotNull() & fine)


def bucket_sizes(rows: DataFrame, size: int, signs: np.ndarray) -> np.ndarray:
    """Rows in each bucket of each table."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(signs), 2 * signs.shape[2]), np.int64)
        for batch in batches:
            for t, s in enumerate(signs):
                counts[t] += np.bincount(nearest_axis(rotated(matrix(batch["vector"], size), s)), minlength=counts.shape[1])
        table, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(table), pa.array(bucket), pa.array(counts[table, bucket])], ["t", "b", "n"])

    found = np.zeros((len(signs), 2 * signs.shape[2]), np.int64)
    for r in rows.mapInArrow(run, "t long, b long, n long").groupBy("t", "b").agg(F.sum("n").alias("n")).collect():
        found[r.t, r.b] = r.n
    return found


def needed_probes(rows: DataFrame, size: int, signs: np.ndarray, filled: np.ndarray, sample: list, k: int, recall: float) -> int:
    """Buckets that a query must try to find the share ``recall`` of its k nearest, measured on ``sample``."""
    ids = np.array([r.id for r in sample])
    wanted = np.array([r.vector for r in sample], float)
    ranks = [probe_ranks(rotated(wanted, s), f) for s, f in zip(signs, filled, strict=True)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.full((len(ids), k), -np.inf)
        places = np.full((len(ids), k), -1)
        for batch in batches:
            x = matrix(batch["vector"], size)
            scores = np.where(ids[:, None] == batch["id"].to_numpy()[None, :], -np.inf, wanted @ x.T)
            place = np.min([r[:, nearest_axis(rotated(x, s))] for r, s in zip(ranks, signs, strict=True)], axis=0)
            scores, place = np.hstack([best, scores]), np.hstack([places, place])
            top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            best, places = np.take_along_axis(scores, top, 1), np.take_along_axis(place, top, 1)
        q, j = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays([pa.array(q), pa.array(best[q, j]), pa.array(places[q, j])], ["q", "score", "place"])

    first = F.row_number().over(Window.partitionBy("q").orderBy(F.desc("score")))
    nearest = rows.mapInArrow(run, "q long, score double, place long").withColumn("rank", first).where(F.col("rank") <= k)
    found = sorted(r.place for r in nearest.select("place").collect())
    return found[min(len(found) - 1, int(np.ceil(recall * len(found))))] + 1 if found else 1


def share_out(sizes: np.ndarray, n_cells: int, first: int) -> list[list[int]]:
    """Deals the buckets of a table to ``n_cells`` tasks of nearly equal size; a large bucket is cut into parts."""
    target = max(1, -(-int(sizes.sum()) // n_cells))
    parts = [(n / -(-n // target), b) for b, n in enumerate(sizes.tolist()) if n for _ in range(-(-n // target))]
    cells: list[list[int]] = [[] for _ in sizes]
    load = [(0.0, first + c) for c in range(n_cells)]
    for n, b in sorted(parts, reverse=True):
        full, cell = heapq.heappop(load)
        cells[b].append(cell)
        heapq.heappush(load, (full + n, cell))
    return cells


def _build(rows: DataFrame, queries: DataFrame, size: int, k: int, tables: int, recall: float, seed: int) -> Index:
    width = 1 << max(1, (size - 1).bit_length())
    signs = np.random.default_rng(seed).choice([-1.0, 1.0], (tables, 3, width))
    sizes = bucket_sizes(rows, size, signs)
    sample = queries.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_QUERIES).collect()
    probes = needed_probes(rows, size, signs, sizes > 0, sample, k, recall) if sample else 1
    # However small the buckets that a query meets, together they must hold k rows besides its own.
    for row in sizes:
        smallest = np.cumsum(np.sort(row[row > 0]))
        probes = max(probes, min(len(smallest), int(np.searchsorted(smallest, k + 1)) + 1))
    tasks = rows.sparkSession.sparkContext.defaultParallelism
    n_cells = max(tasks, -(-int(sizes[0].sum()) * size // CELL_VALUES)) if len(sizes) else 1
    return Index(signs, [share_out(row, n_cells, t * n_cells) for t, row in enumerate(sizes)], probes)


def _placed(rows: DataFrame, size: int, index: Index, query: bool) -> DataFrame:
    """Every vector once for each task that needs it: rows go to their buckets, queries to all that they try."""
    filled = [np.array([bool(c) for c in cells]) for cells in index.cells]

    def cells_of(ids: np.ndarray, x: np.ndarray) -> list[set[int]]:
        found: list[set[int]] = [set() for _ in ids]
        for s, cells, f in zip(index.signs, index.cells, filled, strict=True):
            turned = rotated(x, s)
            if query:
                for i, b in zip(*np.nonzero((probe_ranks(turned, f) < index.probes) & f), strict=True):
                    found[i].update(cells[b])
            else:
                for i, b in enumerate(nearest_axis(turned).tolist()):
                    found[i].add(cells[b][hash(int(ids[i])) % len(cells[b])])
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = cells_of(batch["id"].to_numpy(), matrix(batch["vector"], size))
            take = pa.array(np.repeat(np.arange(len(found)), [len(c) for c in found]))
            cell = pa.array([c for cells in found for c in cells], pa.int32())
            role = pa.array(np.full(len(cell), query))
            yield pa.RecordBatch.from_arrays([cell, role, batch["id"].take(take), batch["vector"].take(take)], ["cell", "query", "id", "vector"])

    return rows.mapInArrow(run, f"cell int, query boolean, id long, vector {rows.schema['vector'].dataType.simpleString()}")


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of paired rows, added up in the order of the coordinates, so equal vectors score alike."""
    total = np.zeros(len(a))
    for d in range(a.shape[1]):
        total += a[:, d] * b[:, d]
    return total


def _search_cell(ids: np.ndarray, x: np.ndarray, q_ids: np.ndarray, q: np.ndarray, cell: int, index: Index, k: int) -> tuple[np.ndarray, ...]:
    """The k best rows of a task for each of some queries: query id, row id, score."""
    table = next(t for t, cells in enumerate(index.cells) if any(cell in c for c in cells))
    signs = index.signs[table]
    filled = np.array([bool(c) for c in index.cells[table]])
    buckets = nearest_axis(rotated(x, signs))
    tried = (probe_ranks(rotated(q, signs), filled) < index.probes) & filled
    repeats = len(ids) - len(np.unique(ids))
    pairs = []
    for b in np.unique(buckets):
        asking, here = np.flatnonzero(tried[:, b]), np.flatnonzero(buckets == b)
        step = max(1, BLOCK_VALUES // len(here))
        for block in (asking[i : i + step] for i in range(0, len(asking), step)):
            scores = q[block] @ x[here].T
            scores[q_ids[block][:, None] == ids[here][None, :]] = -np.inf
            last = len(here) - min(len(here), k + repeats)
            # Rounding differs between this product and the exact one, so near ties stay in.
            bound = np.partition(scores, last, axis=1)[:, last]
            i, j = np.nonzero((scores >= (bound - 1e-9 * np.abs(bound))[:, None]) & (scores > -np.inf))
            pairs.append((block[i], here[j]))
    i, j = (np.concatenate(p) if pairs else np.zeros(0, int) for p in (zip(*pairs, strict=True) if pairs else ((), ())))
    step = max(1, BLOCK_VALUES // x.shape[1])
    scores = np.concatenate([np.zeros(0), *[_exact(q[i[s : s + step]], x[j[s : s + step]]) for s in range(0, len(i), step)]])
    order = np.lexsort((ids[j], -scores, i))
    i, j, scores = i[order], j[order], scores[order]
    first = np.searchsorted(i, i)
    best = np.arange(len(i)) - first < k + repeats
    return q_ids[i[best]], ids[j[best]], scores[best]


def _search(placed: DataFrame, size: int, index: Index, k: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, held = None, [], None
        for batch in batches:
            cells = batch["cell"].to_numpy()
            roles = batch["query"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(cells) != 0) | (np.diff(roles.astype(np.int8)) != 0)) + 1), len(cells)]
            for a, b in zip(cuts, cuts[1:], strict=False):
                piece = batch.slice(a, b - a)
                if not len(piece):
                    continue
                if cells[a] != current:
                    current, parts, held = cells[a], [], None
                ids, x = piece["id"].to_numpy(), matrix(piece["vector"], size)
                if not roles[a]:
                    parts.append((ids, x))
                    continue
                if held is None:
                    if not parts:
                        continue
                    held, parts = tuple(np.concatenate(p) for p in zip(*parts, strict=True)), []
                found = _search_cell(*held, ids, x, int(current), index, k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "id", "score"])

    together = placed.repartition("cell").sortWithinPartitions("cell", "query")
    return together.mapInArrow(run, "query_id long, id long, score double")


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, id_column: str = "vec_id", column: str = "embedding",
    tables: int = 2, recall: float = 0.95, seed: int = 1,
) -> DataFrame:
    """The k rows with the largest inner product found for each row where ``is_query`` holds.

    Columns: query_id, rank (from 1), vec_id, score; equal scores go by the
    smaller vec_id. Every query gets k rows, or all others if there are fewer.
    ``recall`` is the share of the true neighbours to be found; it is kept on a
    sample of ``SAMPLE_QUERIES`` queries, and 1.0 finds all of theirs.

    Rows without an id take no part, nor do vectors that are null or zero or
    hold null or non-finite numbers, or whose length isn't the most frequent
    one (the longer one if equal). Rows with the query's own id are left out,
    and an id is listed once, with its best score. An empty table gives no rows.
    """
    rows = usable(vectors, id_column, column)
    lengths = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths.size if lengths else 1
    rows = rows.where(F.size("vector") == size)
    queries = usable(vectors.where(is_query), id_column, column).where(F.size("vector") == size)
    index = _build(rows, queries, size, k, tables, recall, seed)
    found = _search(_placed(rows, size, index, False).unionByName(_placed(queries, size, index, True)), size, index, k)
    best = found.repartition("query_id").groupBy("query_id", "id").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
