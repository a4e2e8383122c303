"""Vectors compressed to one code a part, with codebooks learnt by Lloyd's rounds on cover trees.

Every block of vectors gets a cover tree for each part position, built once and
stored. The rows below a node lie side by side and their cumulative sums are known,
so a round moves a whole subtree to an entry at once where the triangle inequality
shows that this entry is the nearest to all of it. Only the other nodes are opened,
and only rows in undecided leaves are compared one by one. What a round sends to the
driver is the sum and count of each entry, whatever the number of vectors.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadscope.llm.tables import stored

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Vector components are whole multiples of 1/SCALE, and at most LARGEST in size, so
#: that squared distances are exact in double precision.
SCALE = 4096
LARGEST = 1024.0
#: Components that one block of trees holds, and rows below a node that is not split.
BLOCK_COMPONENTS = 1 << 20
LEAF_ROWS = 24


class Forest(NamedTuple):
    """Cover trees over the rows of ``points``; a node's first row is its centre.

    ``row`` tells where a row stood before it was sorted into its tree. Nodes have
    their rows (``start`` to ``end``), ``radius``, and children (from ``child`` on,
    ``children`` of them, none for a leaf); the first ``PARTS`` nodes are the roots.
    """

    points: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    radius: np.ndarray
    child: np.ndarray
    children: np.ndarray


def _spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``start`` on, ``size`` of them, in one array."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def _children(points: np.ndarray, at: np.ndarray, node: np.ndarray, reach: np.ndarray):
    """Child and squared distance to its centre for each row ``at`` of the nodes to split.

    A row that no centre of its node covers yet becomes the next one. Centres are
    thus further apart than ``reach`` and every row is within it.
    """
    child, gap = np.empty(len(at), np.int64), np.empty(len(at))
    left, made = np.arange(len(at)), 0
    while len(left):
        owner = node[left]
        lead = np.append(True, owner[1:] != owner[:-1])
        group = np.cumsum(lead) - 1
        rows = points[at[left]]
        apart = np.square(rows - rows[lead][group]).sum(axis=1)
        near = apart <= np.square(reach[owner])
        child[left[near]], gap[left[near]] = made + group[near], apart[near]
        made += int(lead.sum())
        left = left[~near]
    return child, gap


def cover_trees(points: np.ndarray, start: np.ndarray) -> Forest:
    """One cover tree for each run of ``points`` that begins at ``start``.

    Children cover their rows within a power of two that is less than their parent's
    radius. Equal rows are never split.
    """
    points, row = points.copy(), np.arange(len(points))
    end = np.append(start[1:], len(points))
    gap = np.square(points - np.repeat(points[start], end - start, axis=0)).sum(axis=1)
    radius = np.sqrt(np.maximum.reduceat(gap, start))
    levels, known = [], 0
    while len(start):
        split = np.flatnonzero((end - start > LEAF_ROWS) & (radius > 0))
        known += len(start)
        child, children = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        levels.append((start, end, radius, child, children))
        size = end[split] - start[split]
        at, node = _spread(start[split], size), np.repeat(np.arange(len(split)), size)
        reach = np.exp2(np.ceil(np.log2(radius[split])) - 1)
        own, gap = _children(points, at, node, reach)
        order = np.lexsort((own, node))
        points[at], row[at] = points[at[order]], row[at[order]]
        own, gap, node = own[order], gap[order], node[order]
        begin = np.flatnonzero(np.append(True, own[1:] != own[:-1])[: len(own)])
        children[split] = np.bincount(node[begin], minlength=len(split))
        child[split] = known + np.cumsum(children[split]) - children[split]
        start, end = at[begin], at[begin] + np.diff(np.append(begin, len(own)))
        radius = np.sqrt(np.maximum.reduceat(gap, begin)) if len(begin) else np.zeros(0)
    return Forest(points, row, *(np.concatenate(c) for c in zip(*levels)))


def squared_distances(points: np.ndarray, part: np.ndarray, books: np.ndarray) -> np.ndarray:
    """Exact squared distances of each point to all entries of its part's codebook."""
    out = np.empty((len(points), books.shape[1]))
    for p in np.unique(part):
        own = part == p
        rows = points[own]
        out[own] = (
            np.square(rows).sum(axis=1)[:, None] - 2 * rows @ books[p].T + np.square(books[p]).sum(axis=1)
        )
    return out


def nearest_entries(forest: Forest, books: np.ndarray):
    """Nodes whose rows all have one nearest entry, with it; other rows, each with its own.

    Together they cover every row once. Ties go to the entry with the lower number.
    """
    each = len(forest.points) // len(books)
    node = np.arange(len(books))
    whole, loose = [], []
    while len(node):
        centre = forest.start[node]
        apart = squared_distances(forest.points[centre], centre // each, books)
        nearest = apart.argmin(axis=1)
        radius, decided = forest.radius[node], np.ones(len(node), bool)
        if apart.shape[1] > 1:
            first, second = np.sqrt(np.partition(apart, 1, axis=1)[:, :2]).T
            # Far above the rounding of the roots, and far below any real difference.
            decided = (radius == 0) | (second - first > 2 * radius + 1e-6)
        whole.append((node[decided], nearest[decided]))
        node = node[~decided]
        leaf = node[forest.children[node] == 0]
        rows = _spread(forest.start[leaf], forest.end[leaf] - forest.start[leaf])
        loose.append((rows, squared_distances(forest.points[rows], rows // each, books).argmin(axis=1)))
        node = _spread(forest.child[node], forest.children[node])
    return *(np.concatenate(c) for c in zip(*whole)), *(np.concatenate(c) for c in zip(*loose))


def _entry_sums(forest: Forest, books: np.ndarray) -> np.ndarray:
    """Component sums, and then the count, of the rows nearest to each entry."""
    parts, entries, width = books.shape
    each = len(forest.points) // parts
    counted = np.column_stack([forest.points, np.ones(len(forest.points))]).astype(np.int64)
    until = np.concatenate([np.zeros((1, width + 1), np.int64), np.cumsum(counted, axis=0)])
    node, moved, row, own = nearest_entries(forest, books)
    sums = np.zeros((parts * entries, width + 1), np.int64)
    start, end = forest.start[node], forest.end[node]
    np.add.at(sums, start // each * entries + moved, until[end] - until[start])
    np.add.at(sums, row // each * entries + own, counted[row])
    return sums


def _scaled(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as whole numbers, zeros added so that all parts are equally long."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.floor(np.clip(flat, -LARGEST, LARGEST) * SCALE).reshape(len(column), -1)
    return np.pad(rows, ((0, 0), (0, PARTS * width - rows.shape[1])))


def plant_trees(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of ``ids`` with their pickled ``forest``, one tree for each part position."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = max(BLOCK_COMPONENTS // (PARTS * width), 1)
        for whole in batches:
            for begin in range(0, whole.num_rows, most):
                batch = whole.slice(begin, most)
                rows = _scaled(batch["vector"], width).reshape(-1, PARTS, width)
                points = rows.swapaxes(0, 1).reshape(-1, width)
                forest = cover_trees(points, np.arange(PARTS) * len(rows))
                small = forest._replace(points=forest.points.astype(np.int32), row=forest.row.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch["id"].to_pylist()], pa.list_(pa.int64())),
                     pa.array([pickle.dumps(tuple(small), protocol=5)], pa.binary())],
                    names=["ids", "forest"],
                )

    return vectors.mapInArrow(run, "ids array<long>, forest binary")


def _grown(column: pa.Array) -> Iterator[Forest]:
    for value in column:
        forest = Forest(*pickle.loads(value.as_py()))
        yield forest._replace(points=forest.points.astype(np.float64))


def next_codebooks(trees: DataFrame, books: np.ndarray) -> np.ndarray:
    """Codebooks after one round: floored means of what each entry is nearest to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = sum(
            (_entry_sums(f, books) for batch in batches for f in _grown(batch["forest"])),
            start=np.zeros(1, np.int64),
        )
        held = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays(
            [pa.array(held, pa.int64()), pa.array(sums.ravel()[held], pa.int64())], names=["place", "total"]
        )

    totals = trees.select("forest").mapInArrow(run, "place long, total long")
    sums = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
    for r in totals.groupBy("place").agg(F.sum("total").alias("total")).collect():
        sums.flat[r["place"]] = r["total"]
    count = sums[..., -1:]
    return np.where(count > 0, sums[..., :-1] // np.maximum(count, 1), books).astype(np.float64)


def encode(trees: DataFrame, books: np.ndarray) -> DataFrame:
    """``id``, ``codes`` (one byte a part) and ``error`` of every vector in ``trees``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, forest in zip(batch["ids"], _grown(batch["forest"])):
                node, moved, row, own = nearest_entries(forest, books)
                size = forest.end[node] - forest.start[node]
                entry = np.empty(len(forest.points), np.int64)
                entry[_spread(forest.start[node], size)], entry[row] = np.repeat(moved, size), own
                part = np.arange(len(entry)) // len(ids)
                apart = np.square(forest.points - books[part, entry]).sum(axis=1)
                codes, errors = np.empty(len(entry), np.uint8), np.empty(len(entry), np.int64)
                codes[forest.row], errors[forest.row] = entry, apart
                codes = np.ascontiguousarray(codes.reshape(PARTS, -1).T)
                yield pa.RecordBatch.from_arrays(
                    [ids.values, pa.array([c.tobytes() for c in codes], pa.binary()),
                     pa.array(errors.reshape(PARTS, -1).sum(axis=0))],
                    names=["id", "codes", "error"],
                )

    return trees.mapInArrow(run, "id long, codes binary, error long")


def compress_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", rounds: int = ROUNDS
) -> tuple[np.ndarray, DataFrame]:
    """Codebooks (part, entry, component; in units of 1/4096) and every vector's ``codes``.

    The codebooks start as the parts of the vectors with the smallest ids. The table has
    the id, ``codes`` and ``error``, the squared distance to the coded vector. Vectors
    that are null, or hold a null, NaN or infinite component, have no row; nor have
    those whose length is not that of the smallest id's vector. Components beyond 1024
    count as 1024. Repeated rows each have a row; other columns are ignored. Without
    any vector both results are empty.
    """
    whole = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")).filter(
        F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & whole
    )
    first = kept.orderBy("id", "vector").limit(ENTRIES).collect()
    length = len(first[0]["vector"]) if first else PARTS
    kept = kept.filter(F.size("vector") == length)
    width = -(-length // PARTS)
    start = pa.array([r["vector"] for r in first if len(r["vector"]) == length], pa.list_(pa.float64()))
    books = _scaled(start, width).reshape(-1, PARTS, width).swapaxes(0, 1) if first else np.zeros((PARTS, 0, width))
    trees = stored(plant_trees(kept, width))
    for _ in range(rounds if first else 0):
        books = next_codebooks(trees, books)
    return books.astype(np.int64), encode(trees, books).withColumnRenamed("id", id_col)


def compressed_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's code and error, its label's total error, and a digest of the codebooks."""
    embeddings = spark.read.parquet(f"{source_dir}/embeddings.parquet")
    books, codes = compress_vectors(embeddings)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    coded = stored(codes.join(embeddings.select("vec_id", "label"), "vec_id"))
    totals = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return coded.join(totals, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
