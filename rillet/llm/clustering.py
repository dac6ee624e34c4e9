"""K-means clustering of embeddings in exact integers, so that the same vectors always give the same clusters.

Components are turned into integers once. In each round the centroids, of which there are only as many as clusters, go to
the tasks as a vantage-point tree; tasks return sums for each cluster, and Spark adds them up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.stored import stored
from rillet.llm.vantage import VantageTree
from rillet.sources.tables import read_table

SCALE = 1024
CLUSTERS = 8
ROUNDS = 10
SEED = 3
#: Integer components stay below this size, so that squared distances of up to 64 components fit into 64 bits.
LARGEST = 1 << 27
#: Vectors searched at a time.
BLOCK = 4096


def integer_vectors(vectors: DataFrame, id_column: str, column: str, dimensions: int) -> DataFrame:
    """``id`` and ``v``, the components times 1,024 rounded down, of every vector that has ``dimensions`` finite components.

    A vector with a component of 131,072 or more, whose distances would not fit into 64 bits, counts as not finite.
    """
    scaled = F.transform(column, lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST // SCALE, F.lit(False)))  # NaN is larger than any number
    return vectors.filter((F.size(column) == dimensions) & usable).select(F.col(id_column).alias("id"), scaled.cast("array<int>").alias("v"))


def first_centroids(vectors: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The ``clusters`` vectors whose seeded ids have the smallest SHA-256, in this order; a null id comes last."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    return np.array([row.v for row in vectors.select("v", digest.alias("digest")).orderBy(F.asc_nulls_last("digest"), "v").limit(clusters).collect()], np.int64)


def _blocks(batches: Iterable[pa.RecordBatch], dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            block = batch.slice(start, BLOCK)
            yield block, block.column("v").flatten().to_numpy().astype(np.int64).reshape(-1, dimensions)


def _sums(tree: VantageTree):
    """Task: how many vectors each centroid has, and the sums of their components."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, dimensions = tree.centroids.shape
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dimensions), np.int64)
        for _, block in _blocks(batches, dimensions):
            cluster, _ = tree.nearest(block)
            counts += np.bincount(cluster, minlength=k)
            order = np.argsort(cluster, kind="stable")
            present, starts = np.unique(cluster[order], return_index=True)
            sums[present] += np.add.reduceat(block[order], starts, axis=0)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))], names=["cluster", "n", "sums"])

    return add


def next_centroids(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid replaced by the mean of the vectors nearest to it, rounded down; one without vectors stays."""
    parts = vectors.select("v").mapInArrow(_sums(VantageTree(centroids)), "cluster bigint, n bigint, sums array<bigint>")
    exact = F.sum(F.col("part").cast("decimal(38,0)"))
    totals = parts.select("cluster", "n", F.posexplode("sums").alias("place", "part")).groupBy("cluster", "place").agg(exact.alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in totals.collect():  # one row for each component of each centroid
        moved[row.cluster, row.place] = int(row.total) // row.n
    return moved


def assign(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """``id``, ``cluster`` and squared ``distance`` of every vector."""
    tree = VantageTree(centroids)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, block in _blocks(batches, tree.centroids.shape[1]):
            cluster, distance = tree.nearest(block)
            yield pa.RecordBatch.from_arrays([rows.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], names=["id", "cluster", "distance"])

    return vectors.select("id", "v").mapInArrow(search, f"id {vectors.schema['id'].dataType.simpleString()}, cluster int, distance bigint")


def cluster_vectors(
    vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding", dimensions: int = 64, clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = SEED
) -> tuple[DataFrame, np.ndarray]:
    """The cluster and distance of every usable vector (see ``integer_vectors``), and the centroids.

    ``rounds`` times, every vector goes to its nearest centroid (the one with the smaller number on ties) and centroids
    move to the mean. Repeated rows count each time. With fewer vectors than clusters there are as many centroids as
    vectors; an empty table gives no centroids and no rows.
    """
    whole = stored(integer_vectors(vectors, id_column, column, dimensions), "vectors")
    centroids = first_centroids(whole, clusters, seed)
    if not len(centroids):
        return whole.selectExpr("id", "0 AS cluster", "0L AS distance"), np.zeros((0, dimensions), np.int64)
    for _ in range(rounds):
        moved = next_centroids(whole, centroids)
        if np.array_equal(moved, centroids):
            break  # further rounds would change nothing
        centroids = moved
    return stored(assign(whole, centroids), "clusters"), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding, with the squared distances summed over the cluster and over all, and a digest of its centroid."""
    assigned, centroids = cluster_vectors(read_table(spark, data_dir, "embeddings"))
    inertia = {row.cluster: row.inertia for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    # One row for each cluster.
    facts = [(k, inertia[k], sum(inertia.values()), ",".join(map(str, centroids[k].tolist()))) for k in inertia]
    clusters = spark.createDataFrame(facts, "cluster int, cluster_inertia bigint, inertia bigint, components string")
    found = assigned.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256"))
