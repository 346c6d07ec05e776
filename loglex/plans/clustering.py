"""Request clustering jobs over the ``request_export`` table (all columns text)."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglex.functions.numeric import ip_number
from loglex.operators import clustering as cl
from loglex.operators.sampling import sample_rows
from loglex.plans.access import clean_log
from loglex.plans.tables import load
from loglex.sources.files import read_log_csv, write_log_csv
from loglex.workspace import fresh_path

SCALED = tuple(f"scaled_{n}" for n in cl.FEATURES)


def requests(spark: SparkSession, tables: str) -> DataFrame:
    return load(spark, tables, "request_export")


def request_features(spark, tables):
    return cl.request_features(requests(spark, tables))


def ip_feature(spark, tables):
    return requests(spark, tables).select("host").distinct().select("host", ip_number("host").alias("ip_num"))


def assembled_features(spark, tables):
    return cl.assemble_features(request_features(spark, tables)).select(*cl.FEATURES)


def scaled_vectors(feats: DataFrame) -> DataFrame:
    """Assembled and scaled feature rows with the vector ``features`` kept for fitting."""
    return cl.scale_features(cl.assemble_features(feats)).drop("raw_features")


def scaled_features(spark, tables):
    scaled = scaled_vectors(request_features(spark, tables))
    return cl.flatten_vector(scaled, "features", SCALED)


def bernoulli_request_sample(spark, tables):
    return sample_rows(requests(spark, tables), 0.01, 123)


def fit_input(spark, tables, sample: bool = False) -> DataFrame:
    """Scaled feature vectors of the request export (optionally a 1% seeded sample), persisted for fitting."""
    rows = requests(spark, tables)
    if sample:
        rows = sample_rows(rows, 0.01, 123)
    # Iterative fits reread their input many times: keep it in executor memory (spilling to disk).
    return scaled_vectors(cl.request_features(rows)).persist(StorageLevel.MEMORY_AND_DISK)


def kmeans_request_clusters(spark, tables):
    data = fit_input(spark, tables)
    return cl.cluster_summary(cl.assign_clusters(cl.fit_kmeans(data, 3, 123), data))


def kmeans_assignments(spark, tables):
    data = fit_input(spark, tables)
    model = cl.fit_kmeans(data, 3, 123)
    assigned = cl.assign_clusters(model, data)
    return cl.flatten_vector(assigned, "features", SCALED).withColumn("cluster", F.col("prediction").cast("int")).drop("prediction")


def bisecting_request_clusters(spark, tables):
    data = fit_input(spark, tables)
    model = cl.fit_bisecting_kmeans(data, 3, 1)
    return cl.cluster_summary(cl.assign_clusters(model, data))


def _quality_row(spark, name: str, model, data: DataFrame) -> DataFrame:
    """One row ``model, silhouette, wssse``; both scores are distributed aggregates read as numbers."""
    assigned = cl.assign_clusters(model, data).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        wssse = cl.within_cluster_sse(assigned, cl.cluster_centers(spark, model, cl.FEATURES)).first().wssse
        score = cl.silhouette(assigned)
    finally:
        assigned.unpersist()
    return spark.createDataFrame([(name, score, wssse)], "model string, silhouette double, wssse double")


FITS = {
    "kmeans": lambda data: cl.fit_kmeans(data, 3, 123),
    "bisecting_kmeans": lambda data: cl.fit_bisecting_kmeans(data, 3, 1),
}
QUALITY = "model string, silhouette double, wssse double"
CENTRES = "cluster int, center_ip_num double, center_response_code double, center_content_size double, size bigint"


def quality_of(data: DataFrame) -> DataFrame:
    """Silhouette and within-cluster sum of squares of both clusterings of ``data``; no rows without data."""
    spark = data.sparkSession
    out = spark.createDataFrame([], QUALITY)
    if not data.isEmpty():
        for name, fit in FITS.items():
            out = out.unionByName(_quality_row(spark, name, fit(data), data))
    return out


def cluster_quality(spark, tables):
    """Silhouette and within-cluster sum of squares of both fitted clusterings."""
    data = fit_input(spark, tables)
    try:
        return quality_of(data)
    finally:
        data.unpersist()


def clusterings_of(data: DataFrame) -> DataFrame:
    """Centres, sizes and scores of both clusterings of ``data``; no rows without data."""
    spark = data.sparkSession
    out = spark.createDataFrame([], f"model string, {CENTRES}, silhouette double, wssse double")
    if not data.isEmpty():
        for name, fit in FITS.items():
            model = fit(data)
            summary = cl.cluster_summary(cl.assign_clusters(model, data)).withColumn("model", F.lit(name))
            out = out.unionByName(summary.join(F.broadcast(_quality_row(spark, name, model, data)), "model"))
    return out


def request_clustering_run(spark, tables):
    """The whole run on a 1% seeded sample: features, scaling, both fits, centres and scores."""
    return clusterings_of(fit_input(spark, tables, sample=True))


def cluster_csv_export(spark, tables):
    """Export the clean access log as CSV, read it back and cluster all its requests into three groups."""
    path = fresh_path(spark, "clean-log-csv")
    write_log_csv(clean_log(spark, tables).withColumnRenamed("status", "response_code"), path)
    data = scaled_vectors(cl.request_features(read_log_csv(spark, path))).persist(StorageLevel.MEMORY_AND_DISK)
    if data.isEmpty():
        return spark.createDataFrame([], CENTRES)
    return cl.cluster_summary(cl.assign_clusters(FITS["kmeans"](data), data))
