"""Request features and clustering: made-up hosts, and k-means checked by brute force on sf0.01."""

import numpy as np
import pytest

from loglex.functions.numeric import digits_to_double, ip_number
from loglex.operators import clustering as cl
from loglex.plans import clustering as jobs


def test_ip_number_on_made_up_hosts(spark):
    hosts = [
        ("10.1.2.3", 10123.0),
        ("1.0.0.0", 1000.0),
        ("0.10.0.0", 1000.0),
        ("1.2.3.4.example.com", 1234.0),
        ("a.example.com", 0.0),
        ("1.2.3", 0.0),
        ("1d.2.3.4", 0.0),
        ("2001:db8::1", 0.0),
        ("", 0.0),
        (None, 0.0),
    ]
    df = spark.createDataFrame([(h,) for h, _ in hosts], "host string")
    got = [r.n for r in df.select(ip_number("host").alias("n")).collect()]
    assert got == [v for _, v in hosts]


def test_digits_to_double(spark):
    vals = [("200", 200.0), (" 12 ", 12.0), ("-", None), (None, None), ("1e3", None), ("-5", None), ("", None)]
    df = spark.createDataFrame([(v,) for v, _ in vals], "v string")
    assert [r.n for r in df.select(digits_to_double("v").alias("n")).collect()] == [w for _, w in vals]


@pytest.fixture(scope="module")
def fitted(spark, sf001):
    data = jobs.fit_input(spark, sf001)
    model = cl.fit_kmeans(data, 3, 123)
    assigned = cl.assign_clusters(model, data)
    points = np.array([r.features.toArray() for r in assigned.select("features").collect()])
    summary = cl.cluster_summary(assigned).collect()
    return data, model, assigned, points, summary


def test_kmeans_sizes_cover_every_row(fitted):
    data, _, _, points, summary = fitted
    assert len(summary) == 3
    assert sum(r["size"] for r in summary) == data.count() == len(points)


def test_kmeans_centres_are_means_and_rows_sit_at_a_nearest_centre(fitted):
    _, _, assigned, points, summary = fitted
    names = [f"center_{n}" for n in cl.FEATURES]
    centres = {r.cluster: np.array([r[n] for n in names]) for r in summary}
    labels = np.array([r.prediction for r in assigned.select("prediction").collect()])
    for c, centre in centres.items():
        np.testing.assert_allclose(points[labels == c].mean(axis=0), centre, rtol=1e-3, atol=1e-9)
    ids = sorted(centres)
    dist = np.stack([((points - centres[c]) ** 2).sum(axis=1) for c in ids], axis=1)
    own = dist[np.arange(len(points)), [ids.index(c) for c in labels]]
    assert np.all(own <= dist.min(axis=1) * (1 + 1e-3) + 1e-9)


def test_within_cluster_sse_matches_brute_force(spark, fitted):
    _, model, assigned, points, _ = fitted
    centres = np.array([c for c in model.clusterCenters()])
    labels = np.array([r.prediction for r in assigned.select("prediction").collect()])
    want = float(((points - centres[labels]) ** 2).sum())
    got = cl.within_cluster_sse(assigned, cl.cluster_centers(spark, model)).first().wssse
    assert got == pytest.approx(want, rel=1e-6)


def test_bisecting_clusters_cover_every_row(spark, sf001):
    data = jobs.fit_input(spark, sf001)
    summary = cl.cluster_summary(cl.assign_clusters(cl.fit_bisecting_kmeans(data, 3, 1), data)).collect()
    assert 1 <= len(summary) <= 3
    assert sum(r["size"] for r in summary) == data.count()


def test_cluster_quality_is_in_range(spark, sf001):
    rows = jobs.cluster_quality(spark, sf001).collect()
    assert {r.model for r in rows} == {"kmeans", "bisecting_kmeans"}
    for r in rows:
        assert -1.0 <= r.silhouette <= 1.0
        assert r.wssse >= 0.0
