"""Clustering of vectors around centroids, in whole numbers, with an exact progressive search.

Components are scaled and rounded down, so every sum and distance is a whole
number and a run gives the same clusters on any cluster. To find the nearest
centroid, vectors and centroids go through a Walsh-Hadamard transform. It keeps
squared distances but for a constant factor and gathers most of them in the
coefficients with few sign changes. Squared differences are added up coarse to
fine; a centroid whose part alone exceeds a known full distance is out. Ties are
never out, so the result is that of a full search.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.texts import record_batches
from starmart.session import new_work_dir
from starmart.sources.tables import read_table

DIMENSIONS = 64
SCALE = 64
#: Up to this size, squared distances of transformed vectors fit 64 bits; larger components use Python's integers.
SAFE = 1 << 20
#: Vectors compared at a time.
ROWS = 4096


def integer_vectors(column: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """``(rows, vectors)``: the rows of a list column that are complete and finite, as ``floor(scale * x)``."""
    rows = np.flatnonzero(pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False) == dimensions)
    values = column.take(pa.array(rows)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    finite = np.isfinite(values).all(axis=1)
    scaled = np.floor(values[finite] * scale)
    small = not len(scaled) or np.abs(scaled).max() <= SAFE
    return rows[finite], scaled.astype(np.int64) if small else np.vectorize(int, otypes=[object])(scaled)


def walsh_hadamard(vectors: np.ndarray) -> np.ndarray:
    """The transform of each row, coefficients by number of sign changes; the row length is a power of two."""
    size = vectors.shape[1]

    def transform(rows: np.ndarray) -> np.ndarray:
        half = 1
        while half < size:
            pairs = rows.reshape(len(rows), -1, 2, half)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(rows), size)
            half *= 2
        return rows

    basis = transform(np.eye(size, dtype=np.int64))
    changes = (basis[:, 1:] != basis[:, :-1]).sum(axis=1)
    return transform(vectors)[:, np.argsort(changes)]


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(number, squared distance)`` of the nearest row of ``centroids`` for each vector; of ties, the first."""
    if not len(vectors):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    if vectors.dtype == object or np.abs(centroids).max() > SAFE:
        vectors, centroids = vectors.astype(object), centroids.astype(object)
    size = vectors.shape[1]
    fine, goals = walsh_hadamard(vectors), walsh_hadamard(centroids)

    def part(row: np.ndarray, goal: np.ndarray, start: int, end: int) -> np.ndarray:
        difference = fine[row, start:end] - goals[goal, start:end]
        return (difference * difference).sum(axis=1)

    steps = [size // 8, size // 4, size // 2, size]
    row, goal = (x.ravel() for x in np.indices((len(vectors), len(centroids))))
    total = part(row, goal, 0, steps[0])
    # The full distance to the centroid that looks best so far is a limit for the others.
    guess = np.argmin(total.reshape(len(vectors), -1), axis=1)
    limit = part(np.arange(len(vectors)), guess, 0, size)
    for start, end in zip(steps, steps[1:], strict=False):
        left = total <= limit[row]
        row, goal, total = row[left], goal[left], total[left]
        total = total + part(row, goal, start, end)
    order = np.lexsort((goal, total, row)) if total.dtype != object else np.array(
        sorted(range(len(row)), key=lambda i: (row[i], total[i], goal[i])))
    first = order[np.append(True, np.diff(row[order]) > 0)]
    return goal[first], total[first] // size


def _assigned(column: pa.Array, centroids: np.ndarray, scale: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``(rows, vectors, clusters, distances)`` of the usable vectors in a column, a few thousand at a time."""
    for at in range(0, len(column), ROWS):
        rows, vectors = integer_vectors(column.slice(at, ROWS), centroids.shape[1], scale)
        yield rows + at, vectors, *nearest(vectors, centroids)


def first_centroids(vectors: DataFrame, count: int, seed: int, dimensions: int, scale: int) -> np.ndarray:
    """The ``count`` vectors whose ids have the smallest SHA-256 together with the seed."""
    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, scaled = integer_vectors(batch["vector"], dimensions, scale)
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows)), pa.array(scaled.tolist(), pa.list_(pa.int64()))], ["id", "vector"])

    kind = vectors.schema["id"].dataType.simpleString()
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    chosen = (vectors.mapInArrow(usable, f"id {kind}, vector array<long>")
              .orderBy(rank.asc_nulls_last(), "vector").limit(count).collect())
    return np.array([r["vector"] for r in chosen], np.int64).reshape(-1, dimensions)


def moved_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid at the mean of the vectors nearest to it, rounded down; those without vectors stay."""
    count, dimensions = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, sizes = np.zeros((count, dimensions), object), np.zeros(count, np.int64)
        for batch in batches:
            for _, scaled, clusters, _ in _assigned(batch["vector"], centroids, scale):
                for c in np.unique(clusters).tolist():
                    members = scaled[clusters == c]
                    sums[c] += members.sum(axis=0)
                    sizes[c] += len(members)
        used = np.flatnonzero(sizes)
        yield from record_batches({
            "cluster": (np.repeat(used, dimensions), pa.int32()), "component": (np.tile(np.arange(dimensions), len(used)), pa.int32()),
            "total": (sums[used].ravel().tolist(), pa.int64()), "size": (np.repeat(sizes[used], dimensions), pa.int64())})

    sums = (vectors.select("vector").mapInArrow(add_up, "cluster int, component int, total long, size long")
            .groupBy("cluster", "component").agg(F.sum("total").alias("total"), F.sum("size").alias("size")))
    moved = centroids.copy()
    for r in sums.collect():  # at most one row for each component of each centroid
        moved[r["cluster"], r["component"]] = r["total"] // r["size"]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1,
                    dimensions: int = DIMENSIONS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Group ``vectors`` (columns ``id`` and ``vector``, an array of numbers) around centroids.

    Returns ``(assigned, centroids)``: a stored table of ``id``, ``cluster`` and
    ``distance`` (squared, in scaled units), and the last centroids. Vectors that
    are NULL, of another length, or hold a NULL or infinite component are left
    out. With fewer usable vectors than ``clusters`` there are fewer clusters.
    Repeated rows are kept and count each time; a NULL id starts a cluster only
    when others are lacking. Distances beyond 64 bits raise an error.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("id", "vector")
    centroids = first_centroids(vectors, clusters, seed, dimensions, scale)
    kind = vectors.schema["id"].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"id {kind}, cluster int, distance long"), centroids
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids, scale)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, _, numbers, distances in _assigned(batch["vector"], centroids, scale):
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].take(pa.array(rows)), pa.array(numbers, pa.int32()), pa.array(distances.tolist(), pa.int64())],
                    ["id", "cluster", "distance"])

    path = new_work_dir(spark, "clusters")
    vectors.mapInArrow(assign, f"id {kind}, cluster int, distance long").write.parquet(path)
    return spark.read.parquet(path), centroids


def clustered_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable embedding with its cluster, its squared distance and how tight the clusters are."""
    embeddings = read_table(spark, data_dir, "embeddings")
    assigned, centroids = cluster_vectors(embeddings.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")))
    inertias = {r["cluster"]: r["inertia"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    total = sum(inertias.values())
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    table = spark.createDataFrame([(c, inertia, total, digests[c]) for c, inertia in inertias.items()],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(table), "cluster")  # one row for each cluster
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
