"""Every deterministic job against the DuckDB SQL that states its result, on the sf0.01 tables and on a small copy with nulls, repeated rows and repeated keys."""

import os

import pytest

from loglex.plans import access, clustering, ingest, traffic, words
from loglex.plans.oracle import oracle_queries
from oracle_compare import compare, duck_connection

# Jobs whose table-folder function is named differently from the job.
JOB_FUNCTIONS = {
    "response_code_distribution": ingest.response_code_distribution_job,
    "method_distribution": ingest.method_distribution_job,
    "ingest_report": ingest.ingest_report_job,
}
NUMERIC_TEXT = {"describe_content_size"}


def job(name):
    if name in JOB_FUNCTIONS:
        return JOB_FUNCTIONS[name]
    for module in (access, words, ingest, clustering, traffic):
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql(spark, sf001, duck, name):
    problems = compare(job(name)(spark, sf001), duck, oracle_queries()[name], numeric_text=name in NUMERIC_TEXT)
    assert not problems, problems


@pytest.fixture(scope="module")
def odd_tables(data_root):
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no table copy with nulls and repeated keys")
    return path


@pytest.fixture(scope="module")
def odd_duck(odd_tables):
    return duck_connection(odd_tables)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_matches_sql_on_odd_rows(spark, odd_tables, odd_duck, name):
    problems = compare(job(name)(spark, odd_tables), odd_duck, oracle_queries()[name], numeric_text=name in NUMERIC_TEXT)
    assert not problems, problems
