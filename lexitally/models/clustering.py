"""Cluster files with k-means on the relative frequencies of the corpus's top words."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexitally.functions.arithmetic import euclidean_distance, vector_literal
from lexitally.models.features import top_word_frequencies, mean_vectors
from lexitally.sources.scratch import materialize

Centres = Sequence[Sequence[float]]

MAX_ITERATIONS = 100
# Clustering has converged once at most this fraction of files is closer to another cluster's centroid.
CONVERGENCE_FRACTION = 0.01
# Distances to a centre within this tolerance are treated as floating-point error.
DISTANCE_TOLERANCE = 1e-13


def cluster_files(
    file_counts: DataFrame, clusters: int = 8, features: int = 100, seed: int = 0
) -> DataFrame:
    """Return each file's total ``words``, its ``cluster_no`` and its ``distance`` to the cluster centroid.

    No cluster is left empty if there are enough distinct files.
    """
    file_vectors = top_word_frequencies(file_counts, features)
    if file_vectors.isEmpty():
        null_columns = {
            "cluster_no": F.lit(None).cast("long"),
            "distance": F.lit(None).cast("double"),
        }
        return file_vectors.drop("vector").withColumns(null_columns)
    k_means = KMeans(k=clusters, maxIter=MAX_ITERATIONS, tol=1e-5, seed=seed)
    model = k_means.fit(
        file_vectors.select(array_to_vector("vector").alias("features"))
    )
    assignments, centroids = _finalize_clusters(
        file_vectors, model.clusterCenters(), clusters
    )
    distance = _distances_to_centres(centroids)[F.col("cluster_no").cast("int")]
    return assignments.select(
        "file_name", "words", "cluster_no", distance.alias("distance")
    )


def _finalize_clusters(
    file_vectors: DataFrame, centres: Centres, num_clusters: int
) -> tuple[DataFrame, Centres]:
    """Return cluster assignments and recomputed centroids, reseeding any cluster that k-means left empty."""
    for _ in range(MAX_ITERATIONS):
        assignments = materialize(
            file_vectors.withColumn("cluster_no", _nearest_centre(centres))
        )
        centroids = [
            vector
            for _, vector in sorted(mean_vectors(assignments, "cluster_no").collect())
        ]
        if len(centroids) < num_clusters and (
            outlier := _farthest_vector(file_vectors, centroids)
        ):
            centroids.append(outlier)
        elif len(centroids) == len(centres):
            reassigned_fraction = F.avg(
                (_nearest_centre(centroids) != F.col("cluster_no")).cast("double")
            )
            if assignments.agg(reassigned_fraction).first()[0] <= CONVERGENCE_FRACTION:
                return assignments, centroids
        centres = centroids
    raise RuntimeError(f"the clusters did not settle in {MAX_ITERATIONS} iterations")


def _farthest_vector(file_vectors: DataFrame, centres: Centres) -> list[float] | None:
    distances = file_vectors.withColumn(
        "gap", F.array_min(_distances_to_centres(centres))
    )
    distance, vector = distances.agg(F.max(F.struct("gap", "vector"))).first()[0]
    return vector if distance > DISTANCE_TOLERANCE else None


def _distances_to_centres(centres: Centres) -> Column:
    centre_vectors = F.array(*map(vector_literal, centres))
    return F.transform(
        centre_vectors, lambda centre: euclidean_distance(F.col("vector"), centre)
    )


def _nearest_centre(centres: Centres) -> Column:
    indexed = F.transform(
        _distances_to_centres(centres),
        lambda dist, index: F.struct(dist, index.alias("index")),
    )
    return F.array_min(indexed)["index"].cast("long")
