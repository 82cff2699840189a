"""k-means over integer vectors, with a progressive search for the nearest centroid.

Vectors are scaled to integers and turned by a Walsh-Hadamard transform, which needs only sums
and differences and keeps all distances, times the vector's size. Its coefficients are ordered
from coarse to fine: the first 2**j tell the sums over 2**j equal stretches of the vector. The
search adds up squared differences in that order and drops a centroid as soon as its part
exceeds the whole distance of a better one; those that are left are compared in full. So the
result is exact, ties included.

Only the transformed vectors are stored. A round reads them once, and its tasks return sums for
each cluster; centroids and sums are all that the driver holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from logloom.llm.tables import stored
from logloom.session import ship_package

#: Largest sum of scaled components: up to it, no squared distance leaves 64 bits.
LARGEST = 1 << 30
#: Coefficients that every centroid is compared on, and vectors that are compared at once.
_COARSE, _ROWS = 8, 1024


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """The transform of each row, coarse coefficients first; twice gives the row times its size."""
    rows, size = vectors.shape
    bits = size.bit_length() - 1
    cube = vectors.reshape(rows, *[2] * bits)
    for axis in range(1, bits + 1):
        low, high = np.split(cube, 2, axis)
        cube = np.concatenate([low + high, low - high], axis)
    return cube.transpose(0, *range(bits, 0, -1)).reshape(rows, size)


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    difference = a - b
    return np.einsum("...i,...i->...", difference, difference)


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest of some transformed centroids for each transformed point, the first of equal ones.

    Also returns the squared distances between the vectors themselves.
    """
    size = points.shape[1]
    done = min(_COARSE, size)
    part = _squares(points[:, None, :done], centroids[None, :, :done])
    limit = _squares(points, centroids[part.argmin(axis=1)])
    row, centre = np.nonzero(part <= limit[:, None])
    part = part[row, centre]
    while done < size:
        part += _squares(points[row, done:2 * done], centroids[centre, done:2 * done])
        left = part <= limit[row]
        row, centre, part, done = row[left], centre[left], part[left], 2 * done
    first = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
    least = np.minimum.reduceat(part, first)
    hits = np.flatnonzero(part == least[row])
    return centre[hits[np.searchsorted(row[hits], np.arange(len(points)))]], least // size


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _transformed(size: int):
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            flat = walsh_hadamard(_matrix(batch.column(1), size).astype(np.int64)).astype(np.int32).reshape(-1)
            offsets = np.arange(0, len(flat) + 1, size, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(offsets, flat)],
                                             names=["id", "point"])
    return transform


def _nearest_in(column: pa.Array, centroids: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    points = _matrix(column, centroids.shape[1]).astype(np.int64)
    for begin in range(0, len(points), _ROWS):
        part = points[begin:begin + _ROWS]
        yield part, *nearest(part, centroids)


def _sums(centroids: np.ndarray):
    """Sums of a task's points for each cluster: one row for each coefficient, and one, -1, for the number of points."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = centroids.shape
        sums, counts = np.zeros((k, size), np.int64), np.zeros(k, np.int64)
        for batch in batches:
            for points, cluster, _ in _nearest_in(batch.column(0), centroids):
                sums += (cluster == np.arange(k)[:, None]).astype(np.int64) @ points
                counts += np.bincount(cluster, minlength=k)
        values = np.column_stack([counts, sums]).reshape(-1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(k), size + 1)), pa.array(np.tile(np.arange(-1, size), k)), pa.array(values)],
            names=["cluster", "place", "total"])
    return add


def _assigned(centroids: np.ndarray):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [part[1:] for part in _nearest_in(batch.column(1), centroids)]
            if found:
                cluster, distance = (np.concatenate(side) for side in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    names=["id", "cluster", "distance"])
    return assign


def usable(vector: Column, size: int, scale: int) -> Column:
    """Whether a vector has ``size`` components, all of them numbers below ``LARGEST / size`` once scaled."""
    return F.coalesce((F.size(vector) == size) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST // size, F.lit(False))), F.lit(False))


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = 64,
                    clusters: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2) -> tuple[DataFrame, np.ndarray]:
    """``(<key>, cluster, distance)`` for every usable vector, and the centroids, one in each row.

    Components are floored after multiplication by ``scale``. ``size`` is a power of two. The
    first centroids are the vectors with the smallest hashes of ``seed`` and key. Each round moves
    every centroid that has vectors to their mean, floored; distances are squared and belong to
    the last centroids. Of equally near centroids the first counts.

    Vectors of another size, and those with a component that is null, not finite or, once scaled,
    ``LARGEST / size`` or more, have no row. Fewer vectors than ``clusters`` give fewer centroids, no
    vectors none. Repeated rows count as often as they occur. Other columns are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.transform(F.col(vector), lambda x: F.floor(x.cast("double") * scale).cast("int"))
    id_type = vectors.schema[key].dataType.simpleString()
    points = stored(vectors.filter(usable(F.col(vector), size, scale)).select(F.col(key).alias("id"), whole.alias("v"))
                    .mapInArrow(_transformed(size), f"id {id_type}, point array<int>"), "points")
    lot = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    start = points.orderBy(lot.asc_nulls_last(), "point").limit(clusters).select("point").collect()
    centroids = walsh_hadamard(np.array([r.point for r in start], np.int64).reshape(-1, size)) // size
    for _ in range(rounds if start else 0):
        totals = points.select("point").mapInArrow(_sums(walsh_hadamard(centroids)), "cluster long, place long, total long") \
            .groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect()
        sums = np.zeros((len(centroids), size + 1), object)
        for r in totals:
            sums[r.cluster, r.place + 1] = r.total
        filled = sums[:, 0] > 0
        means = walsh_hadamard(sums[filled, 1:]) // size // sums[filled, :1]
        centroids[filled] = means.astype(np.int64)
    found = points.mapInArrow(_assigned(walsh_hadamard(centroids)), f"id {id_type}, cluster int, distance long")
    return found.withColumnRenamed("id", key), centroids
