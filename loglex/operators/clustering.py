"""Request clustering with Spark ML: features, scaling, k-means and bisecting k-means.

Features of a request: ``ip_num`` (a number made from the IPv4 parts of the
host, 0 for names), the response code and the response size, all doubles.
Rows with a missing feature are skipped when the vector is assembled. The
scaler divides by the sample standard deviation without centring.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import BisectingKMeans, BisectingKMeansModel, KMeans, KMeansModel
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglex.functions.numeric import digits_to_double, ip_number

FEATURES = ("ip_num", "response_code", "content_size")


def with_ip_feature(df: DataFrame, col: str = "host", out: str = "ip_num") -> DataFrame:
    """Add ``1000a + 100b + 10c + d`` of the host's first four numeric parts (else 0)."""
    return df.withColumn(out, ip_number(col))


def request_features(
    df: DataFrame,
    host: str = "host",
    response_code: str = "response_code",
    content_size: str = "content_size",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Three numeric features per request, plus the ``keep`` columns.

    Codes and sizes count only when they are ASCII digits (spaces at the ends
    ignored); ``-`` and words give null.
    """
    return df.select(
        *keep,
        ip_number(host).alias("ip_num"),
        digits_to_double(response_code).alias("response_code"),
        digits_to_double(content_size).alias("content_size"),
    )


def assemble_features(feats: DataFrame, cols: Sequence[str] = FEATURES, out: str = "raw_features") -> DataFrame:
    """Add the feature vector, skipping rows with a null or NaN feature."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip").transform(feats)


def scale_features(df: DataFrame, col: str = "raw_features", out: str = "features") -> DataFrame:
    """Divide each feature by its sample standard deviation (0 where the deviation is 0).

    Fitting takes one distributed pass for the column statistics; means are
    not subtracted. Without rows there is nothing to scale and the result is empty.
    """
    if df.isEmpty():
        return df.withColumn(out, F.col(col))
    model = StandardScaler(inputCol=col, outputCol=out, withMean=False, withStd=True).fit(df)
    return model.transform(df)


def flatten_vector(df: DataFrame, col: str, names: Sequence[str], drop: bool = True) -> DataFrame:
    """Spread a vector column into named double columns."""
    arr = vector_to_array(F.col(col))
    out = df.select("*", *[arr[i].alias(n) for i, n in enumerate(names)])
    return out.drop(col) if drop else out


def fit_kmeans(
    df: DataFrame, k: int = 3, seed: int = 123, col: str = "features", max_iter: int = 100, tol: float = 1e-6
) -> KMeansModel:
    """Euclidean k-means with k-means|| seeding, iterated to convergence.

    Rows that are all alike form one cluster.
    """
    point = vector_to_array(F.col(col))
    first = df.select(point.alias("point")).first()
    # Spark's block solver needs two different points to start from; the search stops at the first that differs
    alike = first is None or df.where(point != F.lit(first["point"])).isEmpty()
    solver = "row" if alike else "auto"
    return KMeans(featuresCol=col, k=k, seed=seed, maxIter=max_iter, tol=tol, solver=solver).fit(df)


def fit_bisecting_kmeans(df: DataFrame, k: int = 3, seed: int = 1, col: str = "features") -> BisectingKMeansModel:
    """Divisive (bisecting) k-means; may return fewer than ``k`` clusters."""
    return BisectingKMeans(featuresCol=col, k=k, seed=seed).fit(df)


def assign_clusters(model, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Label each row with its nearest cluster."""
    return model.setPredictionCol(out).transform(df)


def cluster_centers(spark: SparkSession, model, names: Sequence[str] = FEATURES, prefix: str = "center_") -> DataFrame:
    """The model's centres as a k-row DataFrame ``cluster, center_<feature>...``."""
    rows = [(i, *[float(x) for x in c]) for i, c in enumerate(model.clusterCenters())]
    schema = "cluster int, " + ", ".join(f"{prefix}{n} double" for n in names)
    return spark.createDataFrame(rows, schema)


def cluster_summary(
    assigned: DataFrame, vector_col: str = "features", names: Sequence[str] = FEATURES, pred: str = "prediction"
) -> DataFrame:
    """Per non-empty cluster: the mean of its rows (the centre) and its size.

    Computed from the assignments in one aggregation, so each centre is
    exactly the mean of the rows labelled with it.
    """
    arr = vector_to_array(F.col(vector_col))
    return (
        assigned.select(F.col(pred).cast("int").alias("cluster"), *[arr[i].alias(n) for i, n in enumerate(names)])
        .groupBy("cluster")
        .agg(*[F.avg(n).alias(f"center_{n}") for n in names], F.count(F.lit(1)).alias("size"))
        .orderBy("cluster")
    )


def silhouette(assigned: DataFrame, col: str = "features", pred: str = "prediction") -> float | None:
    """Mean squared-Euclidean silhouette of clustered rows; null for fewer than two clusters, where it is undefined."""
    if assigned.select(pred).distinct().count() < 2:
        return None
    evaluator = ClusteringEvaluator(featuresCol=col, predictionCol=pred, distanceMeasure="squaredEuclidean")
    return float(evaluator.evaluate(assigned))


def within_cluster_sse(
    assigned: DataFrame, centers: DataFrame, col: str = "features", pred: str = "prediction", names: Sequence[str] = FEATURES
) -> DataFrame:
    """One row ``wssse``: sum of squared distances of rows to their cluster centre.

    ``centers`` has one row per cluster, so it is broadcast to the rows.
    """
    arr = vector_to_array(F.col(col))
    rows = assigned.select(F.col(pred).cast("int").alias("cluster"), *[arr[i].alias(n) for i, n in enumerate(names)])
    joined = rows.join(F.broadcast(centers), "cluster")
    sq = sum((F.col(n) - F.col(f"center_{n}")) ** 2 for n in names)
    return joined.agg(F.sum(sq).alias("wssse"))
