"""Groups vectors around centroids with the help of a file of approximations.

Each dimension's range is cut into 16 cells, and a vector's cells, two dimensions a byte, stand beside
it in a written table. For every centroid a lookup table says how near and how far a vector in those
cells may be. Where the nearest centroid's interval lies clear of all others it is chosen on the cells
alone; only where intervals overlap are distances worked out on the full vector.

The cells and the vector are columns of one table, since each round's exact means need every vector
once anyway: one scan a round and no shuffle of vectors. Tasks send on sums per centroid, never rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.sources.storage import new_folder, read_written, write_table

CELLS = 16
#: Components beyond this count as this much, so that distances of up to 64 dimensions fit a long.
LARGEST = 1 << 27


def _matrix(column: pa.Array) -> np.ndarray:
    """The vectors of an array column, one a row."""
    values = column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
    return np.clip(values, -LARGEST, LARGEST)


def _stored(column: pa.Array, kind: type) -> np.ndarray:
    """The vectors or cells of a binary column, one a row."""
    values = np.frombuffer(b"".join(column.to_pylist()), kind)
    return values.reshape(len(column), len(values) // max(1, len(column)))


class CellGrid:
    """Equally wide cells between the least and the greatest value of each dimension."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray) -> None:
        self.lows, self.widths = lows, (highs - lows) // CELLS + 1

    def pack(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's cells; the dimensions pair up to one byte."""
        cells = ((vectors - self.lows) // self.widths).astype(np.uint8)
        if cells.shape[1] % 2:
            cells = np.pad(cells, ((0, 0), (0, 1)))
        return cells[:, ::2] * np.uint8(CELLS) + cells[:, 1::2]

    def intervals(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest squared distance to each centroid, by byte of cells and its value."""
        starts = self.lows[:, None] + self.widths[:, None] * np.arange(CELLS)
        below = starts[:, :, None] - centroids.T[:, None, :]
        above = below + self.widths[:, None, None] - 1
        most = np.maximum(below**2, above**2)
        least = np.where((below <= 0) & (above >= 0), 0, np.minimum(below**2, above**2))
        return tuple(self._paired(table) for table in (least, most))

    @staticmethod
    def _paired(table: np.ndarray) -> np.ndarray:
        if len(table) % 2:
            table = np.concatenate([table, np.zeros_like(table[:1])])
        return (table[::2, :, None] + table[1::2, None, :]).reshape(len(table) // 2, CELLS * CELLS, -1)


def nearest_centroids(cells: np.ndarray, vectors: np.ndarray, centroids: np.ndarray, grid: CellGrid) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and whether cells told it."""
    least, most = grid.intervals(centroids)
    low, high = np.zeros((2, len(cells), len(centroids)), np.int64)
    for at in range(cells.shape[1]):
        low += least[at][cells[:, at]]
        high += most[at][cells[:, at]]
    nearest = high.argmin(1)
    overlap = np.flatnonzero((low <= high.min(1)[:, None]).sum(1) > 1)
    full = vectors[overlap]
    # The vector's own square is the same for all centroids.
    nearest[overlap] = ((centroids**2).sum(1) - 2 * full @ centroids.T).argmin(1)
    told = np.ones(len(cells), bool)
    told[overlap] = False
    return nearest, told


def first_centroids(vectors: DataFrame, n: int, seed: int) -> np.ndarray:
    """``n`` vectors picked by a seeded hash of their id, in the order of the hashes."""
    picked = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select("vector").orderBy(picked, "vector").limit(n).collect()
    return np.clip(np.array([row.vector for row in rows], np.int64), -LARGEST, LARGEST)


def cell_grid(vectors: DataFrame) -> CellGrid:
    """Cells between the least and greatest values of all vectors."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch["vector"])
                columns = [np.arange(values.shape[1]), values.min(0), values.max(0)]
                yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["dimension", "low", "high"])

    found = vectors.select("vector").mapInArrow(ranges, "dimension long, low long, high long")
    rows = found.groupBy("dimension").agg(F.min("low"), F.max("high")).orderBy("dimension").collect()
    _, lows, highs = np.array([tuple(row) for row in rows], np.int64).T
    return CellGrid(lows, highs)


def _approximated(vectors: DataFrame, grid: CellGrid) -> DataFrame:
    """The written table of ids, cells and full vectors."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = _matrix(batch["vector"])
                cells, full = ([row.tobytes() for row in table] for table in (grid.pack(values), values.astype(np.int32)))
                yield pa.record_batch([batch["vec_id"], pa.array(cells), pa.array(full)], names=["vec_id", "cells", "vector"])

    path = new_folder(vectors.sparkSession, "vector-cells")
    write_table(vectors.mapInArrow(pack, "vec_id long, cells binary, vector binary"), path)
    return read_written(vectors.sparkSession, path)


def _moved(table: DataFrame, centroids: np.ndarray, grid: CellGrid) -> np.ndarray:
    """Each centroid's mean vector, rounded down; a centroid without vectors stays."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            cells, vectors = _stored(batch["cells"], np.uint8), _stored(batch["vector"], np.int32).astype(np.int64)
            nearest, _ = nearest_centroids(cells, vectors, centroids, grid)
            for cluster in np.unique(nearest):
                totals[cluster] += vectors[nearest == cluster].sum(0)
            counts += np.bincount(nearest, minlength=len(counts))
        clusters, dimensions = np.indices(totals.shape).reshape(2, -1)
        columns = [clusters, dimensions, totals.ravel(), counts[clusters]]
        yield pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["cluster", "dimension", "total", "n"])

    found = table.select("cells", "vector").mapInArrow(sums, "cluster long, dimension long, total long, n long")
    moved = centroids.copy()
    for cluster, dimension, total, n in found.groupBy("cluster", "dimension").agg(F.sum("total"), F.sum("n")).collect():
        if n:
            moved[cluster, dimension] = total // n
    return moved


def cluster_vectors(vectors: DataFrame, n_clusters: int = 16, rounds: int = 3, seed: int = 1) -> tuple[DataFrame, DataFrame]:
    """Vectors with their ``cluster`` and squared ``distance``, and the clusters with their ``centroid``.

    Reads ``vec_id`` and ``vector``, an array of whole numbers as long in every row and without nulls.
    The centroids start as vectors picked by ``seed`` and move to their vectors' means, rounded down,
    ``rounds`` times. Of equally near centroids the first is taken. Repeated rows and missing ids
    count like any others; with fewer vectors than ``n_clusters`` there are fewer clusters, and
    from an empty table come two empty ones.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    centroids = first_centroids(vectors, n_clusters, seed)
    if not len(centroids):
        none = vectors.filter("false")
        return (
            none.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")),
            none.select(F.lit(0).alias("cluster"), F.col("vector").alias("centroid")),
        )
    grid = cell_grid(vectors)
    table = _approximated(vectors, grid)
    for _ in range(rounds):
        centroids = _moved(table, centroids, grid)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, full = _stored(batch["cells"], np.uint8), _stored(batch["vector"], np.int32).astype(np.int64)
            nearest, _ = nearest_centroids(cells, full, centroids, grid)
            distances = ((full - centroids[nearest]) ** 2).sum(1)
            columns = [batch["vec_id"], pa.array(nearest, pa.int32()), pa.array(distances, pa.int64())]
            yield pa.record_batch(columns, names=["vec_id", "cluster", "distance"])

    clusters = spark.createDataFrame(list(enumerate(centroids.tolist())), "cluster int, centroid array<long>")
    return table.mapInArrow(assign, "vec_id long, cluster int, distance long"), clusters
