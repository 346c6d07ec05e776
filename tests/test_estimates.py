"""Estimates and samples against exact brute-force counts on the sf0.01 tables."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loglex.operators import words as w
from loglex.plans import access, clustering, words

# What users of the estimates are promised.
TOL = 0.15


def close(est, exact):
    return abs(est - exact) <= TOL * max(exact, 1)


def test_approx_unique_hosts(spark, sf001):
    est = access.approx_unique_hosts(spark, sf001).first().approx_hosts
    exact = access.unique_host_count(spark, sf001).first()["count"]
    assert close(est, exact), (est, exact)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_approx_daily_unique_hosts(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    est = {r.day: r.approx_hosts for r in access.approx_daily_unique_hosts(spark, tables).collect()}
    exact = {r.day: r["count"] for r in access.daily_unique_hosts(spark, tables).collect()}
    assert est.keys() == exact.keys()
    assert all(close(est[d], exact[d]) for d in exact), [(d, est[d], exact[d]) for d in exact]


def test_approx_daily_requests_by_date(spark, sf001):
    got = access.approx_daily_requests_by_date(spark, sf001).collect()
    assert [r.date for r in got] == sorted(r.date for r in got)
    exact = {r.date: r for r in access.daily_requests_by_date(spark, sf001).collect()}
    assert {r.date for r in got} == exact.keys()
    for r in got:
        assert r.total_reqs == exact[r.date].total_reqs
        assert r.avg_reqs == r.total_reqs / r.approx_hosts
    # of a thousand small days, a few may miss
    missed = [r.date for r in got if not close(r.approx_hosts, exact[r.date].total_hosts)]
    assert len(missed) <= 0.01 * len(got), missed


def test_approx_distinct_words(spark, sf001):
    est = words.approx_distinct_words(spark, sf001).first().approx_words
    clean = w.remove_stop_words(w.words(words.corpus(spark, sf001), "clean"), words.stop_list(spark, sf001, "clean"), "word")
    exact = clean.agg(F.count_distinct("word")).first()[0]
    assert close(est, exact), (est, exact)


def test_bernoulli_sample_is_a_sub_bag_of_about_one_percent(spark, sf001):
    sample = Counter(tuple(r) for r in clustering.bernoulli_request_sample(spark, sf001).collect())
    whole = Counter(tuple(r) for r in clustering.requests(spark, sf001).collect())
    n = sum(whole.values())
    assert not sample - whole
    assert 0.002 * n <= sum(sample.values()) <= 0.03 * n
