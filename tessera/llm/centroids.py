"""Cluster vectors around centroids with whole-number arithmetic, in Spark expressions alone.

Vectors are clustered as integers, floor(64 x) of each component. A round writes
the centroids into the query as literal arrays: ``zip_with`` and ``aggregate``
give each vector's squared distance to every centroid, and the least struct of
(distance, number) names its cluster. One column sum per component then moves
the centroids, so a round sends the driver one row per cluster, however many
vectors there are, and a cluster that holds most vectors is summed up before
anything is shuffled. Integer sums don't depend on the order of rows, so the
same vectors always give the same clusters.

Defined results for odd rows: vectors that are null, of another length, or hold
a null or non-finite component take no part; components beyond 2**27 in size
count as 2**27, so that every distance fits a long; equal distances go to the
smaller cluster number; repeated rows count each; a vector without an id is
clustered but never a first centroid; with fewer vectors than centroids each is
one; an empty table gives an empty result. Columns other than id and vector are
not read.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder
from tessera.sources.tables import read_table

SCALE = 64
LIMIT = float(1 << 27)
LARGEST = (1 << 63) - 1


def whole_vectors(vectors: DataFrame, dims: int) -> DataFrame:
    """vec_id and integer components ``v`` of every usable vector."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = lambda x: F.floor(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), SCALE * x.cast("double"))))
    return (vectors.filter((F.size("embedding") == dims) & finite)
            .select("vec_id", F.transform("embedding", whole).alias("v")))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The k vectors whose seeded id hashes are smallest, in the order of their hashes."""
    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = vectors.filter(F.col("vec_id").isNotNull()).orderBy(key, "v").limit(k)
    return [list(row["v"]) for row in chosen.select("v").collect()]


def nearest_centroid(v: Column, centroids: list[list[int]]) -> Column:
    """Struct of the squared distance to the nearest centroid and its number."""
    def distance(centroid: list[int]) -> Column:
        literal = F.expr(f"array({', '.join(f'{c}L' for c in centroid)})")
        squares = F.zip_with(v, literal, lambda x, c: (x - c) * (x - c))
        return F.aggregate(squares, F.lit(0).cast("bigint"), lambda total, x: total + x)

    return F.array_min(F.array(*(
        F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids))))


def move_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid as the rounded-down mean of its vectors; one without vectors stays."""
    dims = len(centroids[0])
    assigned = vectors.select(nearest_centroid(F.col("v"), centroids)["cluster"].alias("cluster"),
                              *(F.col("v")[i].alias(f"v{i}") for i in range(dims)))
    sums = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"), *(F.sum(f"v{i}") for i in range(dims)))
    moved = {row[0]: [total // row[1] for total in row[2:]] for row in sums.collect()}
    return [moved.get(i, centroid) for i, centroid in enumerate(centroids)]


def cluster(vectors: DataFrame, k: int = 16, rounds: int = 3, dims: int = 64, seed: int = 1) -> DataFrame:
    """vec_id, cluster and squared distance of every usable vector, with the sums of distances
    over its cluster and over all vectors, and the SHA-256 of its centroid."""
    whole = whole_vectors(vectors, dims)
    centroids = first_centroids(whole, k, seed) or [[0] * dims]
    for _ in range(rounds):
        centroids = move_centroids(whole, centroids)

    spark, folder = vectors.sparkSession, run_folder(vectors.sparkSession, "clusters")
    whole.select("vec_id", nearest_centroid(F.col("v"), centroids).alias("near")).select(
        "vec_id", "near.cluster", "near.distance").write.parquet(folder)
    assigned = spark.read.parquet(folder)
    # Sums are decimals, as those of far vectors may exceed a long.
    totals = dict(assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(19,0)"))).collect())
    fit = lambda total: min(int(total), LARGEST)
    facts = [(i, fit(totals.get(i, 0)), fit(sum(totals.values())),
              hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids)]
    about = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per centroid: bounded, so it is broadcast.
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding with its cluster, out of sixteen."""
    return cluster(read_table(spark, root, "embeddings"))
