"""Near-duplicate vectors by cosine, through low-dimensional blocks.

Unit vectors with a cosine of at least ``c`` are at most ``2 - 2c`` apart in squared
distance. A rotation spreads a vector's length evenly, and the rotated vector is cut into
``BLOCKS`` blocks; in one block at least, a pair's squared distance is at most its share of
the whole. So every block is range-joined by itself: vectors are dealt into slabs as wide as
the block's radius along the block's first axis, each slab meets its neighbour, and pairs
within the radius are verified exactly on the whole vectors.

A slab with many vectors is dealt out as square tiles of bounded size. A task returns counts
and one link per vector, never its pairs. Equal vectors are compared once.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from logloom.llm.components import connected_components
from logloom.llm.tables import stored
from logloom.session import ship_package

#: Blocks of a rotated vector, and vectors on each side of a tile.
BLOCKS, TILE = 8, 4096
_SLACK = 1e-9  # for rounding
_ROWS = 256  # of a tile compared at once


@cache
def _rotation(size: int) -> np.ndarray:
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _cuts(size: int) -> np.ndarray:
    """Where the blocks of a vector begin, and its end."""
    return np.unique(np.linspace(0, size, min(BLOCKS, size) + 1).astype(int))


def _rotated(unit: np.ndarray) -> np.ndarray:
    """The same result for a vector whatever others it comes with."""
    return np.einsum("ij,kj->ik", unit, _rotation(unit.shape[1]), optimize=False)


def _radius(cosine: float, cuts: np.ndarray) -> np.ndarray:
    """Squared distance allowed in each block."""
    return (2 - 2 * cosine + _SLACK) * np.diff(cuts) / cuts[-1]


def _unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _slabs(cosine: float):
    def batches(parts):
        for part in parts:
            sizes = part.column("size").to_numpy(zero_copy_only=False)
            for size in np.unique(sizes):
                rows = part.filter(pa.array(sizes == size))
                cuts = _cuts(int(size))
                turned = _rotated(_unit(_matrix(rows.column("embedding"), int(size))))
                for b, radius in enumerate(_radius(cosine, cuts)):
                    slab = np.floor(turned[:, cuts[b]] / np.sqrt(radius)).astype(np.int64)
                    for guest in (False, True):  # a guest meets the slab below its own
                        yield pa.RecordBatch.from_arrays(
                            [*rows.columns, pa.array(np.full(len(slab), b)), pa.array(slab - guest),
                             pa.array(np.full(len(slab), guest))],
                            names=[*rows.schema.names, "block", "slab", "guest"])
    return batches


def _joined(cosine: float):
    """Links of one tile: each linked vector's number of partners, and one vector it is connected to."""
    def tile(table: pa.Table) -> pa.Table:
        size, block = table.column("size")[0].as_py(), table.column("block")[0].as_py()
        guest = table.column("guest").to_numpy()
        part, low, high = (table.column(c).to_numpy() for c in ("part", "low", "high"))
        ids, copies = table.column("vec_id").to_numpy(), table.column("copies").to_numpy()
        unit = _unit(_matrix(table.column("embedding"), size))
        turned, cuts = _rotated(unit), _cuts(size)
        radius = _radius(cosine, cuts)
        near = turned[:, cuts[block]:cuts[block + 1]]
        square = (near * near).sum(axis=1)
        # residents of the lower part meet everyone of the higher part; between two parts,
        # residents of the higher one also meet guests of the lower one
        left, right = [], []
        sides = [((part == low) & ~guest, part == high)]
        if low[0] != high[0]:
            sides.append(((part == high) & ~guest, (part == low) & guest))
        for one, other in sides:
            one, other = np.flatnonzero(one), np.flatnonzero(other)
            for k in range(0, len(one), _ROWS):
                rows = one[k:k + _ROWS]
                apart = square[rows, None] + square[other] - 2 * near[rows] @ near[other].T
                i, j = np.nonzero(apart <= radius[block] + _SLACK)
                i, j = rows[i], other[j]
                if low[0] == high[0]:  # residents of one part meet each other in both orders
                    fresh = guest[j] | (ids[i] < ids[j])
                    i, j = i[fresh], j[fresh]
                alike = np.einsum("ij,ij->i", unit[i], unit[j]) >= cosine
                i, j = i[alike], j[alike]
                # a pair that is near in several blocks counts in the first of them
                within = np.add.reduceat((turned[i] - turned[j]) ** 2, cuts[:-1], axis=1) <= radius
                first = within.argmax(axis=1) == block
                left.append(i[first])
                right.append(j[first])
        a, b = (np.concatenate([*x, np.zeros(0, int)]).astype(int) for x in (left, right))
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        # rows of one vector (as resident and guest) never link, so labels go by row and end by id
        label = ids.copy()
        while True:
            least = label.copy()
            np.minimum.at(least, a, label[b])
            np.minimum.at(least, b, label[a])
            if (least == label).all():
                break
            label = least
        linked = links > 0
        return pa.table({"vec_id": ids[linked], "n_links": links[linked].astype(np.int64), "near_id": label[linked]})
    return tile


def embedding_duplicates(embeddings: DataFrame, cosine: float = 0.93) -> DataFrame:
    """The group of near-duplicates that each vector belongs to.

    ``embeddings`` has ``vec_id``, ``embedding`` (array of float or double) and ``label``;
    other columns are ignored. Vectors of one label and length are linked when their cosine,
    in double precision, is at least ``cosine``. Returns one row per input row: ``vec_id``,
    ``n_links`` (other vectors linked directly, equal ones included), ``component_id``
    (smallest id of the group) and ``kept`` (whether that is this vector). A vector that is
    null, empty, all zero or holds a null or non-finite number, and one without a label,
    links with nothing.
    """
    ship_package(embeddings.sparkSession)
    embeddings = embeddings.select("vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    distinct = stored(embeddings.filter(usable).groupBy("label", "embedding")
                      .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")), "distinct-vectors")
    rows = distinct.withColumn("size", F.size("embedding"))
    kind = dict(distinct.dtypes)["embedding"]
    label = dict(distinct.dtypes)["label"]
    dealt = stored(rows.select("vec_id", "copies", "size", "label", "embedding").mapInArrow(
        _slabs(cosine), f"vec_id long, copies long, size int, label {label}, embedding {kind}, "
                        "block long, slab long, guest boolean"), "slabs")
    slab = ["label", "size", "block", "slab"]
    parts = dealt.groupBy(*slab).agg(F.ceil(F.count("*") / TILE).cast("int").alias("parts"), F.count_if(~F.col("guest")).alias("home")) \
        .filter("home > 0").drop("home")
    tiles = dealt.join(parts, slab).withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")) \
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other"))
    found = stored(tiles.groupBy(*slab, "low", "high").applyInArrow(
        _joined(cosine), "vec_id long, n_links long, near_id long"), "vector-links")
    groups = connected_components(found, "vec_id", "near_id").withColumnRenamed("node", "vec_id")
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    firsts = distinct.join(links, "vec_id", "left").join(groups, "vec_id", "left").select(
        "label", "embedding", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "vec_id").alias("component_id"))
    return embeddings.join(firsts, ["label", "embedding"], "left") \
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component_id", "vec_id").alias("component_id")) \
        .withColumn("kept", F.col("vec_id") == F.col("component_id"))
