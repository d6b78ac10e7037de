"""Clusters of vectors around centroids, in exact integer arithmetic.

The dot products of a vector with all centroids are stored with it. When a centroid moves, only
the components that changed are multiplied again and added to the stored products; with the
lengths of vector and centroid these give all squared distances, and the nearest centroid.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.common import read_table, write_and_read

COMPONENTS = 64
CENTROIDS = 16
ROUNDS = 3

# Components become integers in steps of 1 / STEPS.
STEPS = 64
# Vectors with larger integers are left out: the sums of their squared distances may not fit a long.
LARGEST = 1 << 20


def rows_of(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width).astype(np.int64)


def lists_of(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """One list for each row of a matrix."""
    ends = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel(), kind))


def integer_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """`vec_id, vector`: the vectors with exactly `components` finite numbers, as integers.

    Missing and shorter or longer vectors, and those with a missing or infinite component, are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            batch = batch.filter(pa.array(lists.value_lengths().fill_null(-1).to_numpy() == components))
            numbers = batch.column(1).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, components)
            with np.errstate(invalid="ignore", over="ignore"):
                numbers = np.floor(STEPS * numbers)
                fine = (np.abs(numbers) <= LARGEST).all(axis=1)
            ids = batch.column(0).filter(pa.array(fine))
            yield pa.RecordBatch.from_arrays([ids, lists_of(numbers[fine].astype(np.int32), pa.int32())], ["vec_id", "vector"])

    columns = vectors.select("vec_id", F.col("embedding").cast("array<double>"))
    return columns.mapInArrow(run, f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, vector array<int>")


def assign(stored: DataFrame, before: np.ndarray, centroids: np.ndarray) -> DataFrame:
    """Add `cluster` and `distance` to stored vectors, and bring `products` up to date.

    The stored products are those with the centroids `before`; without such a column these are zero.
    """
    change, squares = centroids - before, (centroids**2).sum(axis=1)
    changed = [np.flatnonzero(row) for row in change]
    fields = {field.name: field.dataType.simpleString() for field in stored.schema}
    new = {"products": "array<bigint>", "cluster": "int", "distance": "bigint"}
    schema = ", ".join(f"{name} {kind}" for name, kind in ({k: fields[k] for k in ("vec_id", "vector")} | new).items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = rows_of(batch.column("vector"), centroids.shape[1])
            if "products" in fields:
                products = rows_of(batch.column("products"), len(centroids))
            else:
                products = np.zeros((len(vectors), len(centroids)), np.int64)
            for k, places in enumerate(changed):
                products[:, k] += vectors[:, places] @ change[k, places]
            distances = (vectors**2).sum(axis=1)[:, None] - 2 * products + squares
            nearest = distances.argmin(axis=1)
            columns = [
                batch.column("vec_id"),
                batch.column("vector"),
                lists_of(products, pa.int64()),
                pa.array(nearest, pa.int32()),
                pa.array(distances[np.arange(len(nearest)), nearest], pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "vector", *new])

    known = [name for name in ("vec_id", "vector", "products") if name in fields]
    return stored.select(*known).mapInArrow(run, schema)


def moved(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"s{i}") for i in range(centroids.shape[1])]
    after = centroids.copy()
    for row in assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *sums).collect():
        after[row.cluster] = [total // row.n for total in row[2:]]
    return after


def cluster_vectors(
    vectors: DataFrame, n_centroids: int = CENTROIDS, rounds: int = ROUNDS, components: int = COMPONENTS
) -> tuple[DataFrame, np.ndarray]:
    """`vec_id, cluster, distance` of each usable vector, and the final centroids.

    The first centroids are the vectors with the smallest hashes of their ids, of equal ids those
    with the smaller vector, missing ids last. Fewer vectors than centroids give fewer centroids, and an empty
    table none. Rows that repeat an id are vectors of their own.
    """
    stored = write_and_read(integer_vectors(vectors, components), "vectors")
    by_hash = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256).asc_nulls_last()
    first = stored.orderBy(by_hash, "vector").limit(n_centroids).collect()
    if not first:
        return stored.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("bigint").alias("distance")), np.zeros((0, components), np.int64)
    centroids = np.array([row.vector for row in first], np.int64)
    before = np.zeros_like(centroids)
    for _ in range(rounds):
        stored = write_and_read(assign(stored, before, centroids), "assigned")
        before, centroids = centroids, moved(stored, centroids)
    final = assign(stored, before, centroids).select("vec_id", "cluster", "distance")
    return write_and_read(final, "clusters"), centroids


def vector_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every vector, with the inertia of each cluster and of all, and a digest of its centroid."""
    clusters, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    inertia = {row.cluster: row.inertia for row in clusters.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, row)).encode()).hexdigest() for row in centroids.tolist()]
    about = [(k, inertia[k], sum(inertia.values()), digests[k]) for k in inertia]
    about = spark.createDataFrame(about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return clusters.join(F.broadcast(about), "cluster").select("vec_id", *clusters.columns[1:], *about.columns[1:])
