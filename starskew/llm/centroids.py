"""Centroid clustering of embedding vectors, with exact distances from bit planes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starskew.sinks.storage import materialize

# Components of a vector; one bit of each fills a 64-bit word.
COMPONENTS = 64
# Larger integer components are cut to this, so that every squared distance fits 64 bits.
LARGEST = 1 << 27


def bit_planes(vectors: np.ndarray) -> np.ndarray:
    """(plane, vector): for each binary digit, that digit of all 64 components in one word.

    There are as many planes as the largest component needs; the last one holds the signs.
    """
    highest = max(int(vectors.max(initial=0)), ~int(vectors.min(initial=0)))
    planes = [
        np.packbits((vectors >> digit & 1).astype(np.uint8), axis=1, bitorder="little").view(np.uint64)[:, 0]
        for digit in range(highest.bit_length() + 1)
    ]
    return np.stack(planes)


def plane_weights(planes: np.ndarray) -> list[int]:
    """What a digit of each plane is worth; the signs count negative."""
    return [1 << digit for digit in range(len(planes) - 1)] + [-1 << (len(planes) - 1)]


def component_sums(planes: np.ndarray, cluster: np.ndarray, count: int) -> np.ndarray:
    """The componentwise sum of the vectors of each cluster."""
    order = np.argsort(cluster, kind="stable")
    held, starts = np.unique(cluster[order], return_index=True)
    sums = np.zeros((count, COMPONENTS), np.int64)
    for weight, plane in zip(plane_weights(planes), planes, strict=True):
        digits = np.unpackbits(plane[order].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        sums[held] += weight * np.add.reduceat(digits, starts, axis=0, dtype=np.int64)
    return sums


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each vector's nearest centroid and its squared distance.

    A dot product is the weighted number of ones that two vectors' planes share.
    Of equally near centroids the first wins.
    """
    others = bit_planes(centroids)
    weights, other_weights = plane_weights(planes), plane_weights(others)
    squares = np.zeros(planes.shape[1], np.int64)
    products = np.zeros((planes.shape[1], len(centroids)), np.int64)
    for weight, plane in zip(weights, planes, strict=True):
        for second, other in zip(weights, planes, strict=True):
            squares += weight * second * np.bitwise_count(plane & other).astype(np.int64)
        for second, other in zip(other_weights, others, strict=True):
            products += weight * second * np.bitwise_count(plane[:, None] & other).astype(np.int64)
    distances = squares[:, None] + (centroids**2).sum(axis=1) - 2 * products
    cluster = distances.argmin(axis=1)
    return cluster, distances[np.arange(len(cluster)), cluster]


def _stored_planes(column: pa.ListArray) -> np.ndarray:
    """Planes of a batch; vectors packed with fewer planes repeat their signs."""
    lengths = column.value_lengths().to_numpy()
    starts = np.cumsum(lengths) - lengths
    digits = np.minimum(np.arange(lengths.max(initial=1))[:, None], lengths - 1)
    return column.flatten().to_numpy().view(np.uint64)[starts + digits]


@dataclass(frozen=True)
class Clustering:
    """Final centroids, and each vector's cluster and squared distance to it."""

    centroids: np.ndarray
    assigned: DataFrame


def cluster_vectors(vectors: DataFrame, count: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> Clustering:
    """Cluster rows of (vec_id, embedding) around ``count`` centroids.

    Components become integers, ``floor(scale * x)``, so equal input gives equal
    results however Spark deals the rows. The first centroids are the vectors whose
    ids have the smallest salted hashes. Each round assigns all vectors and moves
    each centroid to its vectors' mean, rounded down; a centroid without vectors
    stays. ``assigned`` has vec_id, cluster and distance.

    Vectors without exactly 64 finite components are left out. Repeated rows each
    count and get a row. With fewer vectors than ``count`` there are fewer centroids,
    and none for an empty table. Components beyond 2**27 in size are cut to that.
    Other columns are ignored. Only sums for each cluster reach the driver.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < math.inf))
    kept = vectors.where((F.size("embedding") == COMPONENTS) & finite)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = batch["embedding"].flatten().to_numpy().reshape(-1, COMPONENTS)
                planes = bit_planes(np.clip(np.floor(scale * values), -LARGEST, LARGEST).astype(np.int64))
                lists = pa.ListArray.from_arrays(
                    np.arange(batch.num_rows + 1, dtype=np.int32) * len(planes), planes.T.ravel().view(np.int64)
                )
                yield pa.RecordBatch.from_arrays([batch["vec_id"], lists], names=["vec_id", "planes"])

    columns = kept.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    packed = materialize(columns.mapInArrow(pack, "vec_id long, planes array<long>"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = packed.orderBy(order, "planes").limit(count).select("planes").collect()
    centroids = np.zeros((len(first), COMPONENTS), np.int64)
    for number, row in enumerate(first):
        planes = np.array(row["planes"], np.int64).view(np.uint64)[:, None]
        centroids[number] = component_sums(planes, np.zeros(1, np.int64), 1)[0]

    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(packed, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                cluster, distance = nearest(_stored_planes(batch["planes"]), centroids)
                yield pa.RecordBatch.from_arrays(
                    [batch["vec_id"], pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["vec_id", "cluster", "distance"]
                )

    return Clustering(centroids, packed.mapInArrow(assign, "vec_id long, cluster int, distance long"))


def _moved(packed: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each task adds up its vectors, Spark adds up the tasks."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((len(centroids), COMPONENTS), np.int64), np.zeros(len(centroids), np.int64)
        for batch in batches:
            if batch.num_rows:
                planes = _stored_planes(batch["planes"])
                cluster, _ = nearest(planes, centroids)
                sums += component_sums(planes, cluster, len(centroids))
                sizes += np.bincount(cluster, minlength=len(centroids))
        cluster, component = np.divmod(np.arange(sums.size), COMPONENTS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(cluster), pa.array(component), pa.array(sums.ravel()), pa.array(sizes[cluster])],
            names=["cluster", "component", "total", "size"],
        )

    parts = packed.mapInArrow(add_up, "cluster long, component long, total long, size long")
    moved = centroids.copy()
    for row in parts.groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("size").alias("size")).collect():
        if row["size"]:
            moved[row["cluster"], row["component"]] = row["total"] // row["size"]
    return moved
